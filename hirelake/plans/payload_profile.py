"""Which fields and value types senders really put into their records.

Ingest only looks at the columns it knows.  This profile looks at every key of
every record, so a renamed field, a new one or a number that became a string
shows, and since when.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.typing import is_object
from hirelake.operators.batches import MALFORMED, gate
from hirelake.sources.batches import one_delivery_per_batch
from hirelake.tables import HIRING_TABLES, TableSpec

MISSING = "missing"


def _kind(value: Column) -> Column:
    """The JSON type of a value."""
    first = F.substring(F.to_json(value), 1, 1)
    return (F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
            .when(first.isin("t", "f"), "boolean").when(first == "n", "null").otherwise("number"))


def _columns_of(target: Column, specs: dict[str, TableSpec]) -> Column:
    """The columns of a batch's table; none for an unknown table."""
    columns = F.array().cast("array<string>")
    for name, spec in specs.items():
        columns = F.when(target == name, F.array(*[F.lit(c) for c in spec.columns])).otherwise(columns)
    return columns


def payload_fields(batches: DataFrame, specs: dict[str, TableSpec] = HIRING_TABLES) -> DataFrame:
    """``(target, field, kind, records, batches, first_received, last_received)`` over all readable request bodies.

    Records are the objects in a body's array, or the body itself if it is one
    object; whether ingest takes or rejects the batch doesn't matter.  ``field``
    is a key as sent, ``kind`` its value's JSON type, or 'missing' where a record
    lacks a column of its table.  A key repeated in a record counts with its last
    value.  Each batch is counted by itself before counts meet.
    """
    readable = gate(one_delivery_per_batch(batches)).where(F.col("status") != MALFORMED)
    items = F.coalesce("_items", F.array(F.try_parse_json("payload")))
    records = readable.select("batch_id", "target", "received_at", F.explode(items).alias("record")).where(is_object(F.col("record")))
    sent = F.try_variant_get("record", "$", "map<string,variant>")
    kinds = F.transform(F.map_entries(sent), lambda e: F.struct(e["key"].alias("field"), _kind(e["value"]).alias("kind")))
    absent = F.transform(F.array_except(_columns_of(F.col("target"), specs), F.map_keys(sent)),
                         lambda c: F.struct(c.alias("field"), F.lit(MISSING).alias("kind")))
    fields = records.select("batch_id", "target", "received_at", F.explode(F.concat(kinds, absent)).alias("seen"))
    by_batch = (fields.groupBy("batch_id", "target", "received_at", "seen.field", "seen.kind")
                .agg(F.count(F.lit(1)).alias("records")))
    return by_batch.groupBy("target", "field", "kind").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("batches"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
