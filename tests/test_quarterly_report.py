"""The quarterly report by stream: late hires, expiring state, restarts and crashes."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from comparing import normalize
from pyspark.sql import functions as F

from hirelake.operators.batches import explode_typed, gate, type_items
from hirelake.sources.batches import spread
from hirelake.streaming import quarterly_report
from hirelake.tables import HIRE_BATCHES_SCHEMA, HIRED_EMPLOYEES


def requests(seed: int = 4, n: int = 60):
    """Made-up hire requests: times from all over two years, some long after the hire, some ids sent again."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        received = dt.datetime(2021, 1, 1) + dt.timedelta(days=i * 12, hours=rng.randrange(24))
        records = []
        for _ in range(6):
            hired = received - dt.timedelta(days=rng.choice([0, 1, 5, 20, 40, 120, 300]))
            records.append({"id": rng.randrange(60), "name": "N", "datetime": hired.isoformat(),
                            "department_id": rng.randint(1, 3), "job_id": 1})
        out.append((f"b{i}", "hired_employees", received, json.dumps(records)))
    return out


def expected(rows, lateness=30):
    ids, early = {}, {}
    for _, _, received, payload in rows:
        for r in json.loads(payload):
            hired = dt.datetime.fromisoformat(r["datetime"])
            quarter = (hired.month + 2) // 3
            ends = dt.datetime(hired.year + quarter // 4, quarter % 4 * 3 + 1, 1)
            if r["department_id"] == 3:
                continue
            key = (hired.year, quarter, f"D{r['department_id']}", f"J{r['department_id']}")
            ids.setdefault(key, set()).add(r["id"])
            early.setdefault(key, set())
            if received <= ends + dt.timedelta(days=lateness):
                early[key].add(r["id"])
    return [(*key, len(found), len(early[key])) for key, found in ids.items()]


@pytest.fixture(scope="module")
def labels(spark):
    return (spark.createDataFrame([(1, "D1"), (2, "D2"), (3, None)], "id long, department string"),
            spark.createDataFrame([(1, "J1"), (2, "J2"), (3, "J3")], "id long, job string"))


@pytest.mark.parametrize("shuffled", [False, True])
def test_late_hires_count_after_their_state_is_gone(spark, tmp_path, labels, monkeypatch, shuffled):
    rows = requests()
    order = list(rows)
    if shuffled:
        random.Random(1).shuffle(order)
    source, state, log = f"{tmp_path}/in", f"{tmp_path}/cp", f"{tmp_path}/report"
    start = lambda: quarterly_report.start_quarterly_report(spark, source, state, log, *labels, files_per_trigger=1)
    sizes = []
    for i in range(0, 60, 20):
        # The last request of the wave before is delivered again.
        wave = order[max(0, i - 1):i + 20]
        spark.createDataFrame(wave, HIRE_BATCHES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i == 20:
            rename = quarterly_report._files
            monkeypatch.setattr(quarterly_report, "_files", lambda s, p: (_ for _ in ()).throw(RuntimeError("made-up crash"))
                                if "attempt" in p else rename(s, p))
            with pytest.raises(Exception, match="made-up crash"):
                start().awaitTermination()
            monkeypatch.undo()
        query = start()
        query.awaitTermination()
        sizes.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    got = quarterly_report.quarterly_report(spark, log)
    assert normalize(got.collect()) == normalize(expected(rows))
    quarters = len({(r.year, r.quarter) for r in got.collect()})
    parts = len({(r["id"], r["department_id"], (h := dt.datetime.fromisoformat(r["datetime"])).year, (h.month + 2) // 3)
                 for _, _, _, p in rows for r in json.loads(p)})
    # Of nine quarters or more, two at most are open at the end.
    assert quarters >= 9 and sizes[-1] < parts / 3
    # A restart without new requests changes nothing.
    start().awaitTermination()
    assert normalize(quarterly_report.quarterly_report(spark, log).collect()) == normalize(expected(rows))


def test_no_requests_yet(spark, tmp_path):
    assert quarterly_report.quarterly_report(spark, f"{tmp_path}/none").count() == 0


def test_batches_are_read_and_typed_once_by_all_workers(spark):
    one_file = spark.createDataFrame(requests(), HIRE_BATCHES_SCHEMA).coalesce(1)
    dealt = spread(one_file)
    sizes = dealt.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) >= spark.sparkContext.defaultParallelism
    hires = explode_typed(type_items(gate(dealt), HIRED_EMPLOYEES), HIRED_EMPLOYEES, ["received_at"])
    assert hires.count() == 360
    plan = hires._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
