"""Forecasting quarterly hires per department from its history.

The history is the dense quarterly series of hire rows per department over the
whole time of the data (quarters without hires count as 0).  Each department
gets a linear trend by weighted least squares plus its weighted average offset
per calendar quarter; a quarter's weight halves every ``HALF_LIFE`` quarters,
so that stray rows of decades ago hardly count.  Forecasts are never negative.  All of
it runs on the small aggregated series, one row per department and quarter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.time import quarter_of, year_of


HALF_LIFE = 6


def quarterly_series(hires: DataFrame) -> DataFrame:
    """``(department_id, q_index, hires)`` over all quarters from the first hire to the last, zeros filled.

    ``q_index`` counts quarters since year 0 (``year * 4 + quarter - 1``).
    """
    q_index = year_of("datetime") * 4 + quarter_of("datetime") - 1
    counts = (hires.where(F.col("department_id").isNotNull() & F.col("datetime").isNotNull())
              .groupBy("department_id", q_index.alias("q_index"))
              .agg(F.count(F.lit(1)).alias("hires")))
    # The last quarter of the data, taken over the aggregated rows (one per
    # department and quarter), so the fact table is scanned once.
    everyone = Window.partitionBy()
    spans = (counts.withColumn("last", F.max("q_index").over(everyone))
             .withColumn("first", F.min("q_index").over(everyone))
             .select("department_id", "first", "last").distinct())
    grid = spans.select(
        "department_id",
        F.explode(F.sequence(F.col("first"), F.col("last"))).alias("q_index"))
    return (grid.join(counts, ["department_id", "q_index"], "left")
            .select("department_id", "q_index", F.coalesce("hires", F.lit(0)).alias("hires")))


def forecast_hires(hires: DataFrame, horizon: int = 4, half_life: float = HALF_LIFE) -> DataFrame:
    """``(department_id, year, quarter, forecast_hires, trend, seasonal)`` for the next quarters."""
    last = F.max("q_index").over(Window.partitionBy("department_id"))
    series = (quarterly_series(hires).withColumn("age", last - F.col("q_index"))
              .withColumn("weight", F.pow(F.lit(0.5), F.col("age") / half_life)))
    w, x, y = F.col("weight"), -F.col("age"), F.col("hires")
    sums = series.groupBy("department_id").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"), F.sum(w * x * x).alias("wxx"),
        F.sum(w * x * y).alias("wxy"), F.max("q_index").alias("last_q"))
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = F.when(spread > 0, (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / spread).otherwise(0.0)
    fit = (sums.withColumn("slope", slope)
           .withColumn("level", (F.col("wy") - F.col("slope") * F.col("wx")) / F.col("w"))
           .select("department_id", "slope", "level", "last_q"))
    trend_at = F.col("level") + F.col("slope") * (F.col("q_index") - F.col("last_q"))
    residuals = (series.join(fit, "department_id")
                 .withColumn("resid", F.col("hires") - trend_at)
                 .groupBy("department_id", (F.col("q_index") % 4).alias("season"))
                 .agg((F.sum(w * F.col("resid")) / F.sum(w)).alias("seasonal")))
    ahead = fit.select("department_id", "slope", "level", "last_q",
                       F.explode(F.sequence(F.col("last_q") + 1, F.col("last_q") + horizon)).alias("q_index"))
    season = residuals.withColumnRenamed("department_id", "_dept")
    matched = (F.col("department_id") == F.col("_dept")) & ((F.col("q_index") % 4) == F.col("season"))
    out = (ahead.join(season, matched, "left")
           .select("department_id", "q_index", trend_at.alias("trend"),
                   F.coalesce("seasonal", F.lit(0.0)).alias("seasonal")))
    return out.select(
        "department_id",
        (F.floor(F.col("q_index") / 4)).cast("int").alias("year"),
        ((F.col("q_index") % 4) + 1).cast("int").alias("quarter"),
        F.greatest(F.col("trend") + F.col("seasonal"), F.lit(0.0)).alias("forecast_hires"),
        "trend", "seasonal")
