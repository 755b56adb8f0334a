"""Gating, unpacking and typing of received JSON batches.

A batch passes the gate when its body is valid JSON, its top value is an
array, and the array holds 1 to ``max_records`` elements (tested in that
order).  Each element of a gated batch is then typed onto the schema of the
batch's target table; one element that cannot be typed rejects the whole batch
before anything is written.

All work is per batch row: the body is parsed once into a VARIANT, and typing
runs over the element array with higher-order functions, so no shuffle or
sort is needed to decide a batch's outcome, and the same code runs on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.typing import is_object, type_array
from hirelake.tables import HIRING_TABLES, TableSpec

MAX_RECORDS = 1000

# Receipt statuses, in the order the checks run.
MALFORMED, NOT_ARRAY, EMPTY, TOO_LARGE, BAD_RECORD, OK = (
    "malformed", "not_array", "empty", "too_large", "bad_record", "ok")
UNKNOWN_TARGET = "unknown_target"


def gate(batches: DataFrame, max_records: int = MAX_RECORDS) -> DataFrame:
    """Add ``status`` (shape checks only), ``elements`` and the parsed ``_items`` array.

    ``status`` is 'malformed', 'not_array', 'empty', 'too_large' or 'ok';
    ``elements`` is the array length, NULL when the body is malformed or not
    an array.  ``_items`` is the ARRAY<VARIANT> of elements (NULL when not an
    array).
    """
    # The JSON reader stops after the first value, so the body is read as the
    # first of exactly two elements: anything else after it shows.
    wrapped = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(', "end"]'))),
                                "$", "array<variant>")
    df = (batches.withColumn("_wrapped", wrapped)
          .withColumn("_parsed", F.when(F.size("_wrapped") == 2, F.get("_wrapped", F.lit(0))))
          .withColumn("_items", F.try_variant_get("_parsed", "$", "array<variant>")).drop("_wrapped"))
    n = F.size("_items")
    status = (F.when(F.col("_parsed").isNull(), F.lit(MALFORMED))
              .when(F.col("_items").isNull(), F.lit(NOT_ARRAY))
              .when(n == 0, F.lit(EMPTY))
              .when(n > max_records, F.lit(TOO_LARGE))
              .otherwise(F.lit(OK)))
    return (df.withColumn("status", status)
              .withColumn("elements", F.when(F.col("_items").isNotNull(), n.cast("bigint")))
              .drop("_parsed"))


def type_items(gated: DataFrame, spec: TableSpec, missing: str = "reject") -> DataFrame:
    """Type every element of the gated batches of ``spec``'s target.

    Adds ``_typed``: an array of structs ``(_ok, <schema columns>)`` in element
    order, plus ``bad_elements`` and ``first_bad`` (0-based position of the
    first untypable element, NULL when all type).
    """
    df = gated.where(F.col("target") == spec.name)
    typed = F.when(F.col("status") == OK, type_array(F.col("_items"), spec, missing))
    return add_verdict(df.withColumn("_typed", typed))


def typed_column(spec: TableSpec, missing: str = "reject") -> Column:
    """The ``_typed`` array of one target, NULL for batches of other targets or not ok."""
    return F.when((F.col("target") == spec.name) & (F.col("status") == OK),
                  type_array(F.col("_items"), spec, missing))


def add_verdict(typed: DataFrame) -> DataFrame:
    """Add ``bad_elements`` and ``first_bad`` from a ``_typed`` array column."""
    oks = F.transform("_typed", lambda t: t["_ok"])
    pos = F.array_position(oks, False)
    return (typed.withColumn("bad_elements", F.size(F.filter(oks, lambda ok: ~ok)).cast("bigint"))
                 .withColumn("first_bad", F.when(pos > 0, pos - 1).cast("bigint")))


def final_status(typed: DataFrame) -> Column:
    """Gate status, turned into 'bad_record' when an element cannot be typed."""
    return (F.when((F.col("status") == OK) & (F.col("bad_elements") > 0), F.lit(BAD_RECORD))
             .otherwise(F.col("status")))


def explode_typed(typed: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """One row per element of the accepted batches: ``keep`` columns, position and fields."""
    # A filter on the verdict would move down to the scan and type every batch a second time there.
    accepted = F.when(final_status(typed) == OK, F.col("_typed"))
    exploded = typed.select(*keep, F.posexplode(accepted).alias("position", "_t"))
    return exploded.select(*keep, F.col("position").cast("bigint").alias("position"),
                           *[F.col(f"_t.{c}").alias(c) for c in spec.columns])


def elements(gated: DataFrame) -> DataFrame:
    """One row per element of batches with status 'ok': position, object flag and JSON text."""
    ok = gated.where(F.col("status") == OK)
    exploded = ok.select("batch_id", "target", F.posexplode("_items").alias("position", "_e"))
    return exploded.select(
        "batch_id", "target",
        F.col("position").cast("bigint").alias("position"),
        is_object(F.col("_e")).alias("is_object"),
        F.to_json(F.col("_e")).alias("element"),
    )
