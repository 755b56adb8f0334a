"""One CSV file in many pieces gives the records of the whole, whatever the pieces."""

from __future__ import annotations

import random

import pytest
from comparing import normalize

import csv_rules
from hirelake.catalog import HiringCatalog
from hirelake.operators import bulk
from hirelake.sources.csv_split import read_single_file
from hirelake.tables import DEPARTMENTS


def made_up_file(seed: int) -> str:
    rng = random.Random(seed)
    values = ["plain", "", '""', '"a ""b"" c"', '"two\nlines"', '"carriage\r\nreturn"', '"' + "x,\n" * 40 + '"', "é漢", '"\n\n"']
    return "id,department\n" + "".join(
        f"{i},{rng.choice(values)}{rng.choice(['', ',extra'])}{rng.choice([chr(10), chr(13) + chr(10)])}{rng.choice(['', '', chr(10)])}"
        for i in range(150)) + "999,last"


def expected(text):
    """Typed records and the lines they start on, from a reader that counts line feeds."""
    out, line, at = [], 1, 0
    while at < len(text):
        end, quoted = at, False
        while end < len(text) and (quoted or text[end] != "\n"):
            quoted ^= text[end] == '"'
            end += 1
        record = csv_rules.split_records(text[at:end + 1])
        if record and line > 1:
            out.append((line, int(record[0][0]), record[0][1]))
        line += text.count("\n", at, end + 1)
        at = end + 1
    return out


@pytest.mark.parametrize("piece", ["199b", "1k", "128m"])
def test_pieces_change_nothing(spark, tmp_path, piece):
    text = made_up_file(len(piece))
    path = tmp_path / "departments.csv"
    path.write_bytes(text.encode())
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, piece)
        got = read_single_file(spark, str(path), DEPARTMENTS)
        assert normalize(got.where("ok").drop("ok").collect()) == normalize(expected(text))
        assert got.where("not ok").count() == 0
        if piece == "199b":
            assert spark.read.text(str(path)).rdd.getNumPartitions() > 10
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_load_of_one_file(spark, tmp_path):
    catalog = HiringCatalog(spark, "one_file", location=f"{tmp_path}/wh")
    good, bad, unclosed = tmp_path / "good.csv", tmp_path / "bad.csv", tmp_path / "open.csv"
    good.write_text('id,department\n1,"a\nb"\n2,c\n')
    bad.write_text('id,department\n1,"a\nb"\n2\n')
    unclosed.write_text('id,department\n1,a\n2,"b\n3,c\n')
    for _ in range(2):
        assert normalize(bulk.load_single_file(catalog, "departments", str(good)).collect()) == [(2, 1, "a\nb"), (4, 2, "c")]
        for path, line in ((bad, 4), (unclosed, 2)):
            with pytest.raises(ValueError, match=f"line {line} "):
                bulk.load_single_file(catalog, "departments", str(path))
        assert normalize(catalog.table("departments").collect()) == [(1, "a\nb"), (2, "c")]
    (tmp_path / "empty.csv").write_text("")
    assert bulk.load_single_file(catalog, "departments", str(tmp_path / "empty.csv")).count() == 0
