"""Recover the good records of batches that ingest rejected whole.

Ingest turns down a batch if one record can't be typed, if it has too many
records, or if its body is a single value instead of an array.  Here each of its
elements is judged alone: complete records are appended to their table,
incomplete ones go to quarantine, and what can't be typed is kept as it came.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.catalog import HiringCatalog
from hirelake.functions.predicates import all_present
from hirelake.functions.typing import type_array
from hirelake.operators.batches import BAD_RECORD, NOT_ARRAY, OK, TOO_LARGE, gate
from hirelake.operators.ingest import quarantine_file_name, quarantine_rows, write_quarantine
from hirelake.operators.publishing import Publisher, ensure_table, not_in_table
from hirelake.session import new_work_dir, stage
from hirelake.sources.batches import one_delivery_per_batch
from hirelake.tables import TableSpec

RECOVERED, QUARANTINED, UNTYPABLE = "recovered", "quarantined", "untypable"
#: Every judged element: where it stood, what became of it, and its JSON text if it couldn't be typed.
SALVAGED = "salvaged_elements"
SALVAGED_SCHEMA = "batch_id string, position long, target string, id long, outcome string, element string"


def rejected_elements(batches: DataFrame, spec: TableSpec, max_records: int = 1000) -> DataFrame:
    """One row per element of the rejected batches of ``spec``'s table: place, outcome, JSON text and typed fields.

    Malformed and empty bodies have no elements.
    """
    gated = gate(batches.where(F.col("target") == spec.name), max_records)
    alone = F.when(F.col("status") == NOT_ARRAY, F.array(F.try_parse_json("payload"))).otherwise(F.col("_items"))
    typed = (gated.where(F.col("status").isin(OK, TOO_LARGE, NOT_ARRAY)).withColumn("_items", alone)
             .withColumn("_typed", type_array(F.col("_items"), spec)))
    rejected = typed.where((F.col("status") != OK) | F.exists("_typed", lambda t: ~t["_ok"]))
    rows = rejected.select("batch_id", "target", F.posexplode(F.arrays_zip("_items", "_typed")).alias("position", "_e"))
    fields = rows.select("batch_id", F.col("position").cast("long").alias("position"), "target", F.col("_e._typed._ok").alias("ok"),
                         F.to_json("_e._items").alias("element"), *[F.col(f"_e._typed.{c}").alias(c) for c in spec.columns])
    outcome = F.when(~F.col("ok"), UNTYPABLE).when(all_present(spec.columns), RECOVERED).otherwise(QUARANTINED)
    return fields.withColumn("outcome", outcome).drop("ok")


def salvage(catalog: HiringCatalog, batches: DataFrame, quarantine_root: str, pending: str, max_records: int = 1000) -> DataFrame:
    """Recover what rejected ``batches`` hold and return ``(batch_id, position, target, id, outcome)`` of all ever judged.

    Batches salvaged before are left alone, so running it again adds nothing,
    and a crash leaves either nothing or a change that the next call completes.
    """
    spark = catalog.spark
    ensure_table(catalog, SALVAGED, SALVAGED_SCHEMA)
    for name in catalog.specs:
        catalog.create_empty(name)
    publisher = Publisher(catalog, pending, [*catalog.specs, SALVAGED], {"quarantine": quarantine_root})
    publisher.settle()
    fresh = one_delivery_per_batch(not_in_table(batches, catalog, SALVAGED, "batch_id"))
    staging = new_work_dir(spark, "salvage")
    judged = {name: stage(rejected_elements(fresh, spec, max_records), f"{staging}/{name}") for name, spec in catalog.specs.items()}
    stamp, token = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d-%H%M%S"), uuid.uuid4().hex

    def prepare(folder: str) -> None:
        parts, quarantined = [], []
        for name, spec in catalog.specs.items():
            rows = judged[name]
            catalog.conform(name, rows.where(F.col("outcome") == RECOVERED)).write.parquet(f"{folder}/{name}")
            quarantined.append(quarantine_rows(rows.where(F.col("outcome") == QUARANTINED), spec,
                                               quarantine_file_name(F.lit(name), stamp, token, F.col("batch_id"))))
            untypable = F.col("outcome") == UNTYPABLE
            parts.append(rows.select("batch_id", "position", "target", F.when(~untypable, F.col("id")).alias("id"), "outcome",
                                     F.when(untypable, F.col("element")).alias("element")))
        write_quarantine(quarantined, f"{folder}/quarantine", unseen=True)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        out.write.parquet(f"{folder}/{SALVAGED}")

    if any(rows.head(1) for rows in judged.values()):
        publisher.publish(prepare)
    return catalog.table(SALVAGED).drop("element")
