"""Reports over received batches: shapes, typing failures, lateness, replays and daily health.

All of them start from one delivery per ``batch_id`` and the gate and typing
rules of batch ingest, so they agree with what ingest would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.operators.batches import OK, elements, gate, type_items
from hirelake.operators.ingest import IngestPlan, plan_ingest
from hirelake.session import new_work_dir, stage
from hirelake.sources.batches import one_delivery_per_batch
from hirelake.tables import HIRED_EMPLOYEES, HIRING_TABLES

MICROS_PER_DAY = 86_400 * 1_000_000


def batch_gate(batches: DataFrame) -> DataFrame:
    """``(batch_id, target, status, elements)`` from the shape checks alone."""
    return gate(one_delivery_per_batch(batches)).select("batch_id", "target", "status", "elements")


def batch_records(batches: DataFrame) -> DataFrame:
    """One row per element of shape-valid batches: position, object flag and JSON text."""
    return elements(gate(one_delivery_per_batch(batches)))


def typed_records(batches: DataFrame, spec=HIRED_EMPLOYEES) -> DataFrame:
    """Every element of shape-valid batches of ``spec``'s target, typed onto its schema.

    ``typed`` is false when the element is not an object with every key whose
    values all type; the fields are then all NULL.
    """
    typed = type_items(gate(one_delivery_per_batch(batches)), spec).where(F.col("status") == OK)
    exploded = typed.select("batch_id", F.posexplode("_typed").alias("position", "_t"))
    ok = F.col("_t._ok")
    return exploded.select(
        "batch_id", F.col("position").cast("bigint"), ok.alias("typed"),
        *[F.when(ok, F.col(f"_t.{c}")).alias(c) for c in spec.columns])


def batch_type_reject(batches: DataFrame) -> DataFrame:
    """``(batch_id, target, first_bad, bad_elements)`` for shape-valid batches with an untypable element."""
    gated = gate(one_delivery_per_batch(batches))
    parts = [type_items(gated, spec).where((F.col("status") == OK) & (F.col("bad_elements") > 0))
             .select("batch_id", "target", "first_bad", "bad_elements")
             for spec in HIRING_TABLES.values()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def late_records(plan: IngestPlan, days: int = 30) -> DataFrame:
    """Hire records of accepted batches that arrive more than ``days`` days after their hire time.

    Complete and incomplete records both count.  ``lag_days`` is the whole
    number of days between hire and arrival, rounded down.
    """
    rows = plan.records("hired_employees").where(F.col("datetime").isNotNull())
    lag = F.unix_micros("received_at") - F.unix_micros("datetime")
    return (rows.where(lag > days * MICROS_PER_DAY)
                .select("batch_id", "position", "id", "datetime", "received_at",
                        F.floor(lag / MICROS_PER_DAY).cast("bigint").alias("lag_days")))


def daily_summary(plan: IngestPlan, period: str = "day") -> DataFrame:
    """Ingest health per arrival period and target: batches, rejected, inserted, quarantined.

    ``period='day'`` gives ``received_date`` (UTC date); ``period='hour'``
    gives ``window_start`` (UTC clock hour).
    """
    counts = plan.batch_counts()
    if period == "day":
        key = F.to_date("received_at").alias("received_date")
    else:
        key = F.date_trunc("hour", "received_at").alias("window_start")
    return (counts.groupBy(key, "target")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.count_if(F.col("status") != OK).alias("rejected"),
                 F.sum("complete_records").cast("bigint").alias("inserted"),
                 F.sum("incomplete_records").cast("bigint").alias("quarantined")))


def quarantine_reasons(plan: IngestPlan) -> DataFrame:
    """``(target, field, records)``: incomplete records of accepted batches per null field."""
    parts = []
    for name, spec in plan.specs.items():
        q = plan.quarantined(name)
        stacked = ", ".join(f"'{c}', `{c}` IS NULL" for c in spec.columns)
        parts.append(q.selectExpr(f"stack({len(spec.columns)}, {stacked}) AS (field, is_null)")
                     .where("is_null")
                     .groupBy("field").agg(F.count(F.lit(1)).alias("records"))
                     .select(F.lit(name).alias("target"), "field", "records"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def resent_employee_ids(plan: IngestPlan, hires: DataFrame) -> DataFrame:
    """``(id, stored_rows, batch_records)`` for incoming complete-record ids already stored."""
    incoming = (plan.appended("hired_employees").groupBy("id")
                .agg(F.count(F.lit(1)).alias("batch_records")))
    stored = (hires.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.count(F.lit(1)).alias("stored_rows")))
    return stored.join(incoming, "id").select("id", "stored_rows", "batch_records")


def replayed_batches(batches: DataFrame) -> DataFrame:
    """Payload texts received two or more times, redelivered or resent under new batch ids.

    Rows are grouped by the exact payload text, compared through its SHA-256
    digest and length so that only 40 bytes per row are shuffled rather than
    the whole body.
    """
    keyed = batches.select(F.sha2("payload", 256).alias("_digest"),
                           F.length("payload").alias("_len"), "batch_id", "received_at")
    grouped = (keyed.groupBy("_digest", "_len")
               .agg(F.count(F.lit(1)).alias("deliveries"),
                    F.array_sort(F.collect_set("batch_id")).alias("batch_ids"),
                    F.min("received_at").alias("first_received")))
    return (grouped.where(F.col("deliveries") >= 2)
            .select(F.col("batch_ids")[0].alias("first_batch_id"), "batch_ids",
                    "deliveries", "first_received"))


def ingest_plan(batches: DataFrame) -> IngestPlan:
    """The ingest outcome of ``batches`` with the hiring schemas (nothing written)."""
    return plan_ingest(batches, HIRING_TABLES)


def hourly_volume(plan: IngestPlan) -> DataFrame:
    """``(window_start, target, batches, records, rejected)`` per UTC arrival hour with any batch."""
    counts = plan.batch_counts()
    return (counts.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "target")
            .agg(F.count(F.lit(1)).alias("batches"),
                 F.sum(F.col("complete_records") + F.col("incomplete_records")).cast("bigint")
                 .alias("records"),
                 F.count_if(F.col("status") != OK).alias("rejected")))


def volume_anomalies(plan: IngestPlan, z: float = 3.5) -> DataFrame:
    """Hours whose ingest volume or rejection rate departs from the target's normal.

    Normal volume is the median of records per active hour for the target,
    with the median absolute deviation (scaled by 1.4826) as its spread; an
    hour is a volume anomaly when its robust z-score exceeds ``z``.  The
    normal rejection rate is the target's overall share of rejected batches;
    an hour is a rejection anomaly when its rejected count exceeds the
    binomial expectation by more than ``z`` standard deviations.

    Every hour between a target's first and last arrival is returned with its
    scores and ``is_anomaly``.  An hour without any batch counts as an outage
    by the same volume score, but only where the target is active in more than
    half of its hours: elsewhere silence is normal.
    """
    hourly = stage(hourly_volume(plan), new_work_dir(plan.other.sparkSession, "hourly-volume"))
    active = hourly.groupBy("target").agg(
        F.min("window_start").alias("first"), F.max("window_start").alias("last"),
        F.count("window_start").alias("active_hours"))
    hours = active.where("first IS NOT NULL").select("target", F.explode(
        F.sequence("first", "last", F.expr("INTERVAL 1 HOUR"))).alias("window_start"))
    none = F.lit(0).cast("bigint")
    silent = hours.join(hourly, ["target", "window_start"], "left_anti").select(
        "window_start", "target", none.alias("batches"), none.alias("records"), none.alias("rejected"))
    all_hours = (F.unix_seconds("last") - F.unix_seconds("first")) / 3600 + 1
    centre = hourly.groupBy("target").agg(
        F.percentile_approx("records", 0.5, 10_000).alias("median_records"),
        (F.sum("rejected") / F.sum("batches")).alias("reject_rate"))
    spread = (hourly.join(centre, "target")
              .groupBy("target")
              .agg(F.percentile_approx(F.abs(F.col("records") - F.col("median_records")), 0.5, 10_000)
                   .alias("mad")))
    steady = active.select("target", (2 * F.col("active_hours") > all_hours).alias("steady"))
    scored = hourly.unionByName(silent).join(centre, "target").join(spread, "target").join(steady, "target")
    sigma = F.greatest(F.col("mad") * 1.4826, F.lit(1.0))
    volume_score = (F.col("records") - F.col("median_records")) / sigma
    expected_rejects = F.col("batches") * F.col("reject_rate")
    reject_sd = F.sqrt(F.greatest(expected_rejects * (1 - F.col("reject_rate")), F.lit(0.25)))
    reject_score = (F.col("rejected") - expected_rejects) / reject_sd
    return scored.select(
        "window_start", "target", "batches", "records", "rejected",
        F.col("median_records").cast("double").alias("expected_records"),
        volume_score.alias("volume_score"),
        F.try_divide("rejected", "batches").alias("reject_rate"),
        F.col("reject_rate").alias("expected_reject_rate"),
        reject_score.alias("reject_score"),
        (((F.abs(volume_score) > z) & ((F.col("batches") > 0) | F.col("steady")))
         | (reject_score > z)).alias("is_anomaly"))


# Check SQL (DuckDB dialect) for the reports that need no record typing, over
# views named after the tables.  Tests compare the DataFrame reports with them.
REPLAYED_BATCHES_SQL = """
SELECT min(batch_id) AS first_batch_id, list_sort(list(DISTINCT batch_id)) AS batch_ids,
       count(*) AS deliveries, min(received_at) AS first_received
FROM hire_batches GROUP BY payload HAVING count(*) >= 2
"""


def arrival_lag_by_month(plan: IngestPlan, days: int = 30) -> DataFrame:
    """How stale arriving hire records are, per UTC arrival month.

    Over records of accepted hire batches with a hire time: ``records``,
    ``late_records`` (arriving more than ``days`` days after the hire time),
    ``late_share``, and the estimated median and 90th percentile lag in days.
    """
    rows = plan.records("hired_employees").where(F.col("datetime").isNotNull())
    lag_days = (F.unix_micros("received_at") - F.unix_micros("datetime")) / MICROS_PER_DAY
    q = F.percentile_approx(lag_days, [0.5, 0.9], 10_000)
    return (rows.groupBy(F.trunc(F.to_date("received_at"), "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(lag_days > days).alias("late_records"),
                 q.alias("_q"))
            .select("arrival_month", "records", "late_records",
                    (F.col("late_records") / F.col("records")).alias("late_share"),
                    F.col("_q")[0].alias("median_lag_days"), F.col("_q")[1].alias("p90_lag_days")))
