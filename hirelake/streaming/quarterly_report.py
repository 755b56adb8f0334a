"""Report 1 per calendar quarter as a running stream whose state for old quarters goes away.

While a quarter is open, that is until ``lateness`` days after its end, Spark's
state store holds the ids counted in it, so a request that repeats or corrects
them adds nothing.  Once arrivals have passed that bound, the state expires.
Late hires still count: as their quarter's state is gone, they are compared
with the ids kept on disk for that quarter, and its stored figures are corrected.

Every micro-batch writes one folder ``epoch=<n>`` with the ids it counted and the
whole report as it then stands.  A folder appears by one rename, so a
micro-batch that runs again after a crash finds its own and adds nothing.

Requests drive the clock by ``received_at``.  Spark drops rows that are older than
its watermark, so the watermark trails the clock by ``MARGIN_DAYS`` and expiry
times are moved back by as much: nothing younger than that is ever dropped.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hirelake.functions.predicates import all_present
from hirelake.operators.batches import explode_typed, gate, type_items
from hirelake.plans import reports
from hirelake.sources.batches import spread
from hirelake.streaming.ingest_stream import _trigger, batch_stream
from hirelake.tables import HIRED_EMPLOYEES

MARGIN_DAYS = 7300
#: Parts that the ids of one department, job and quarter are kept in, so that a large one is no single state.
STATE_PARTS = 32
KEYS = ["year", "quarter", "department", "job"]

_DAY_MS = 86_400_000
_COUNTED = "year int, quarter int, department string, job string, id long, hires int, on_time int, settled boolean"


def _count_new(lateness: int):
    """The state function: which ids of a group are new, and which are now known to have come in time."""
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ends, department, job, _ = key
        if state.hasTimedOut:
            state.remove()
            return
        expires = int(pd.Timestamp(ends, tz="UTC").timestamp() * 1000) + (lateness - MARGIN_DAYS) * _DAY_MS
        is_open = expires > max(0, state.getCurrentWatermarkMs())
        early, late = (set(ids) for ids in state.get) if state.exists else (set(), set())
        new_early: set[int] = set()
        new_late: set[int] = set()
        for frame in frames:
            new_early.update(frame.loc[frame["on_time"], "id"].tolist())
            new_late.update(frame.loc[~frame["on_time"], "id"].tolist())
        new_early -= early
        new_late -= early | late | new_early
        first_month = ends - _dt.timedelta(days=1)
        rows = [(first_month.year, (first_month.month + 2) // 3, department, job, i, int(i not in late), 1, is_open) for i in new_early]
        rows += [(first_month.year, (first_month.month + 2) // 3, department, job, i, 1, 0, is_open) for i in new_late]
        if is_open:
            state.update((sorted(early | new_early), sorted((late | new_late) - new_early)))
            state.setTimeoutTimestamp(expires)
        elif state.exists:
            state.remove()
        if rows:
            yield pd.DataFrame(rows, columns=[*KEYS, "id", "hires", "on_time", "settled"])
    return run


class _Reporter:
    """Adds a micro-batch's newly counted ids to the stored report."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        done = _epochs(self._spark, self._folder)
        if epoch_id in done:
            return
        attempt = f"{self._folder}/attempt-{epoch_id}-{uuid.uuid4().hex[:8]}"
        # Written once: reading the batch again would run the stateful step again.
        batch.write.parquet(f"{attempt}/counted")
        counted = self._spark.read.parquet(f"{attempt}/counted")
        quarters = [tuple(r) for r in counted.where("not settled").select("year", "quarter").distinct().collect()]
        fresh = counted.where("settled").drop("settled")
        if quarters:
            fresh = fresh.unionByName(self._late(counted.where("not settled"), quarters, done))
        # In order of quarters, so that a reader of some skips the rest.
        fresh.repartition("year", "quarter").sortWithinPartitions("year", "quarter").write.parquet(f"{attempt}/ids")
        totals = self._spark.read.parquet(f"{attempt}/ids").select(*KEYS, "hires", "on_time")
        if done:
            totals = totals.unionByName(self._spark.read.parquet(f"{self._folder}/epoch={max(done)}/totals"))
        (totals.groupBy(*KEYS).agg(F.sum("hires").alias("hires"), F.sum("on_time").alias("on_time"))
         .write.parquet(f"{attempt}/totals"))
        files, source = _files(self._spark, attempt)
        if not files.rename(source, _files(self._spark, f"{self._folder}/epoch={epoch_id}")[1]):
            raise OSError(f"cannot rename {attempt}")

    def _late(self, counted: DataFrame, quarters: list[tuple], done: list[int]) -> DataFrame:
        """What ids of closed quarters add to those stored before."""
        if not done:
            return counted.drop("settled")
        wanted = F.lit(False)
        for year, quarter in quarters:
            wanted = wanted | (F.col("year") == year) & (F.col("quarter") == quarter)
        known = (self._spark.read.parquet(f"{self._folder}/epoch=*/ids")
                 .where(wanted).groupBy(*KEYS, "id").agg(F.max("on_time").alias("known")))
        return (counted.drop("settled").join(known, [*KEYS, "id"], "left")
                .withColumn("hires", F.when(F.col("known").isNull(), F.col("hires")).otherwise(0))
                .withColumn("on_time", F.when(F.col("known") == 1, 0).otherwise(F.col("on_time")))
                .where("hires + on_time > 0").drop("known"))


def _files(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _epochs(spark: SparkSession, folder: str) -> list[int]:
    files, path = _files(spark, folder)
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return sorted(int(name[6:]) for name in names if name.startswith("epoch="))


def start_quarterly_report(spark: SparkSession, source: str, checkpoint: str, folder: str, departments: DataFrame,
                           jobs: DataFrame, lateness: int = 30, available_now: bool = True,
                           files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the report below ``folder`` up to date with the requests landing in ``source``.

    Labels match as in Report 1.  A hire is on time if its request came at most
    ``lateness`` days after the end of its quarter.  Requests delivered twice need
    no state of their own, as ids are counted once.
    """
    stream = batch_stream(spark, source, files_per_trigger).withWatermark("received_at", f"{MARGIN_DAYS} days")
    hires = explode_typed(type_items(gate(spread(stream)), HIRED_EMPLOYEES), HIRED_EMPLOYEES, ["received_at"]).where(
        all_present(HIRED_EMPLOYEES.columns))
    hires = hires.withColumn("ends", F.date_trunc("quarter", "datetime") + F.expr("INTERVAL 3 MONTHS"))
    matches = reports.labelled_hires(hires, departments, jobs, extra=("ends", "received_at"))
    keyed = matches.select(
        "ends", "department", "job", F.pmod(F.xxhash64("id"), F.lit(STATE_PARTS)).alias("part"), "id", "received_at",
        (F.unix_micros("received_at") <= F.unix_micros("ends") + lateness * _DAY_MS * 1000).alias("on_time"))
    counted = keyed.groupBy("ends", "department", "job", "part").applyInPandasWithState(
        _count_new(lateness), _COUNTED, "early array<long>, late array<long>", "append", GroupStateTimeout.EventTimeTimeout)
    writer = (counted.writeStream.outputMode("append").foreachBatch(_Reporter(spark, folder))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def quarterly_report(spark: SparkSession, folder: str) -> DataFrame:
    """``(year, quarter, department, job, hires, on_time_hires)`` as last stored; empty before the first request."""
    epochs = _epochs(spark, folder.rstrip("/"))
    if not epochs:
        return spark.createDataFrame([], "year int, quarter int, department string, job string, hires long, on_time_hires long")
    return spark.read.parquet(f"{folder.rstrip('/')}/epoch={epochs[-1]}/totals").withColumnRenamed("on_time", "on_time_hires")
