"""Property test: Spark's CSV splitting and typing agree with the character-by-character reader.

Each example is a set of made-up department files with random quoting,
embedded commas, quotes and line breaks, CRLF or LF line ends, blank and
quoted-empty fields, extra columns, short rows and non-numeric ids.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import csv_rules as ref
from comparing import normalize
from hirelake.sources.csv_files import file_verdicts, records
from hirelake.tables import CSV_UPLOADS_SCHEMA, DEPARTMENTS

ids = st.one_of(st.integers(-10 ** 6, 10 ** 6).map(str), st.just("99999999999999999999"),
                st.sampled_from(["", "zz", "1.5", " 7", "+3"]))
labels = st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8"), max_size=10),
                   st.sampled_from(['a,b', 'say "hi"', "two\nlines", "cr\rin", "", "  pad  "]))


@st.composite
def field_text(draw, value):
    if value is None:
        return ""
    must_quote = value == "" or any(c in value for c in ',"\n\r')
    if must_quote or draw(st.booleans()):
        return '"' + value.replace('"', '""') + '"'
    return value


@st.composite
def csv_file(draw):
    eol = draw(st.sampled_from(["\n", "\r\n"]))
    lines = ["id,department"] if draw(st.booleans()) else ["0,first line is data"]
    for _ in range(draw(st.integers(0, 12))):
        width = draw(st.sampled_from([2, 2, 2, 3, 1]))
        values = [draw(ids)] + [draw(labels) for _ in range(width - 1)]
        lines.append(",".join(draw(field_text(v)) for v in values))
    text = eol.join(lines)
    return text + (eol if draw(st.booleans()) else "")


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(csv_file(), min_size=5, max_size=30))
def test_csv_agrees_with_reader(spark, contents):
    rows = [(f"f{i}.csv", "departments", None, c) for i, c in enumerate(contents)]
    files = spark.createDataFrame(rows, CSV_UPLOADS_SCHEMA)
    got_verdicts = file_verdicts(files, {"departments": DEPARTMENTS}).collect()
    got_rows = records(files, DEPARTMENTS).select("file_path", "record", "ok", "id", "department").collect()
    expected_verdicts, expected_rows = [], []
    for path, _, _, content in rows:
        status, n, first_bad, typed = ref.check_file(content, "departments")
        expected_verdicts.append((path, "departments", status, n, first_bad))
        for number, fields in enumerate(ref.split_records(content)[1:], start=2):
            ok = len(fields) >= 2
            values = []
            for k, kind in enumerate(ref.SCHEMAS["departments"]):
                good, v = ref.cast(fields[k] if k < len(fields) else None, kind)
                ok = ok and good
                values.append(v)
            expected_rows.append((path, number, ok, *values))
    assert normalize(got_verdicts) == normalize(expected_verdicts)
    assert normalize(got_rows) == normalize(expected_rows)
