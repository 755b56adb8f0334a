"""Property test: Spark's typing of JSON values agrees with the plain-Python rules.

Each example is one made-up batch of hire records whose field values are
drawn from integers (in and out of 64 bits), fractions, whole numbers written
with a decimal point, digit and non-digit strings, ISO-8601 times in several
forms, epoch seconds, booleans, nulls, nested values and missing keys.
"""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import ingest_rules as ref
from comparing import normalize
from hirelake.plans import ingest_reports
from hirelake.tables import HIRE_BATCHES_SCHEMA

LIMIT = 2 ** 63

integers = st.one_of(st.integers(-LIMIT - 5, LIMIT + 5), st.integers(-1000, 1000),
                     st.integers(min_value=LIMIT, max_value=10 ** 40))
fractions = st.floats(allow_nan=False, allow_infinity=False, width=64)
digit_strings = st.from_regex(r"\A[+-]?[0-9]{1,20}\Z")
texts = st.text(max_size=12)
instants = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1))
offsets = st.sampled_from(["", "Z", "+00:00", "-05:00", "+0530", "+01", "-0300"])


@st.composite
def iso_times(draw):
    t = draw(instants)
    sep = draw(st.sampled_from(["T", " "]))
    form = draw(st.sampled_from(["date", "minutes", "seconds", "micros", "nanos"]))
    if form == "date":
        return t.strftime("%Y-%m-%d")
    text = t.strftime(f"%Y-%m-%d{sep}%H:%M" + ("" if form == "minutes" else ":%S"))
    if form == "micros":
        text += t.strftime(".%f")
    if form == "nanos":
        text += t.strftime(".%f") + "123"
    return text + draw(offsets)


odd_times = st.sampled_from(["2021-02-30T00:00:00Z", "2021", "yesterday", "2021-05-19t10:00:00z",
                             "2021-05-19T25:00:00Z", "", " 2021-05-19"])
values = st.one_of(st.none(), st.booleans(), integers, fractions, digit_strings, texts, iso_times(),
                   odd_times, st.lists(st.integers(), max_size=2),
                   st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))
FIELDS = ["id", "name", "datetime", "department_id", "job_id"]


@st.composite
def records(draw):
    rec = {}
    for field in FIELDS:
        if draw(st.integers(0, 19)) > 0:
            rec[field] = draw(values)
    return rec


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(records(), min_size=50, max_size=200))
def test_typing_agrees_with_rules(spark, batch):
    # One batch per record, so one untypable record does not hide the others.
    rows = [(f"p-{i}", "hired_employees", dt.datetime(2024, 1, 1), json.dumps([rec]))
            for i, rec in enumerate(batch)]
    df = spark.createDataFrame(rows, HIRE_BATCHES_SCHEMA)
    got = ingest_reports.typed_records(df).collect()
    expected = []
    for batch_id, _, _, payload in rows:
        element = ref.parse(payload)[1][0]
        typed = ref.type_element(element, "hired_employees")
        expected.append((batch_id, 0, typed is not None) + (typed or (None,) * 5))
    assert normalize(got) == normalize(expected)
