"""Uploaded CSV files, parsed and validated against a table schema.

A file arrives as one row ``(file_path, target, content)``: its whole text.
That is what ``spark.read.text(path, wholetext=True)`` yields for files in a
landing folder (see :func:`read_landing_files`), and what an upload table
holds.  Each file is split into records on Spark's executors:

* the first line of every file is skipped, header or not, even a blank one;
  other blank lines hold no record;
* a quote that is never closed makes every record of the file bad;
* records end at LF or CRLF outside double quotes; a final line break adds no
  record; quoted fields may hold commas, line breaks and doubled quotes;
* fields bind to the schema's columns by position; extra trailing fields are
  ignored;
* an unquoted empty field is NULL, a quoted empty field is ''; nothing is
  trimmed;
* integers are an optional sign and digits within 64 bits; times are ISO-8601
  with ``T`` or a space, optional fraction, ``Z`` or an offset (none is UTC).

A record with fewer fields than the schema, or a value that cannot be cast,
rejects its whole file.  A file is one row, so a file's records are split and
typed in one task, and only one small verdict row per file is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.typing import parse_iso_time
from hirelake.tables import TableSpec

# One CSV record: a run of quoted fields (doubled quotes inside) and unquoted
# text, up to an unquoted LF or CRLF.  Possessive quantifiers keep the Java
# regex engine from backtracking or recursing per character.
RECORD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^"\r\n]++|\r(?!\n))++'
# One field with the comma before it; commas within quotes belong to the field.
FIELD_PATTERN = r',((?:"[^"]*+"|[^,"]++)*+)'
# A whole quoted field (line breaks allowed inside).
QUOTED = r'(?s)\A".*"\z'

ACCEPTED, REJECTED = "loaded", "rejected"


def read_landing_files(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Files in a landing folder as ``(file_path, target, uploaded_at, content)`` rows."""
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.lit(target).alias("target"),
                     F.col("_metadata.file_modification_time").alias("uploaded_at"),
                     F.col("value").alias("content"))


def _field_value(token: Column) -> Column:
    """An unquoted empty field is NULL; a quoted one loses its quotes and doubled quotes."""
    unquoted = F.regexp_replace(token.substr(F.lit(2), F.length(token) - 2), '""', '"')
    return F.when(token == "", F.lit(None).cast("string")).when(token.rlike(QUOTED), unquoted).otherwise(token)


def _cast(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, ok) for one raw CSV field; NULL stays NULL and is fine."""
    if kind == "int":
        value = F.when(raw.rlike(r"\A[+-]?[0-9]+\z"), raw.try_cast("bigint"))
    elif kind == "timestamp":
        value = parse_iso_time(raw)
    else:
        value = raw
    return value, raw.isNull() | value.isNotNull()


def records(files: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record after the first line of every file, typed onto ``spec``.

    Columns: ``file_path``, ``record`` (1-based record number, the first line
    being record 1), ``ok`` (the record has enough fields and every value
    casts), then the schema's columns.
    """
    # Blank lines hold no record, but a blank first line is still the one to skip.
    blank_first = F.col("content").rlike(r"\A\r?\n").cast("int")
    quotes = F.length("content") - F.length(F.replace("content", F.lit('"'), F.lit("")))
    # What reads the whole text is computed before its records become rows, so once a file.
    whole = files.select("file_path", blank_first.alias("blank"), (quotes % 2 == 0).alias("closed"),
                         F.regexp_extract_all("content", F.lit(RECORD_PATTERN), 0).alias("texts"))
    split = whole.select("file_path", "blank", "closed", F.posexplode("texts").alias("pos", "text"))
    body = split.where(F.col("pos") + F.col("blank") > 0)
    return typed_fields(body.select("file_path", (F.col("pos") + F.col("blank") + 1).cast("bigint").alias("record"),
                                    "closed", "text"), spec, ["file_path", "record"])


def typed_fields(rows: DataFrame, spec: TableSpec, keep: list[str]) -> DataFrame:
    """``keep``, ``ok`` and the schema's columns from rows with a record's ``text``, and ``closed`` if all its quotes are."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "text"), F.lit(FIELD_PATTERN), 1)
    parsed = rows.select(*keep, "closed", fields.alias("tokens"))
    values, ok = [], F.col("closed") & (F.size("tokens") >= len(spec.columns))
    for i, name in enumerate(spec.columns):
        raw = _field_value(F.try_element_at("tokens", F.lit(i + 1)))
        value, good = _cast(raw, spec.kind(name))
        values.append(value.cast(spec.schema[name].dataType).alias(name))
        ok = ok & good
    return parsed.select(*keep, ok.alias("ok"), *values)


def verdicts_from_records(files: DataFrame, recs: DataFrame, target: str) -> DataFrame:
    """Per-file verdicts of one target from its typed records (see :func:`records`)."""
    per_file = recs.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.when(~F.col("ok"), F.col("record"))).alias("first_bad"))
    mine = files.where(F.col("target") == target).select("file_path", "target")
    return mine.join(per_file, "file_path", "left").select(
        "file_path", "target",
        F.when(F.col("first_bad").isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.col("first_bad").cast("bigint"))


def file_verdicts(files: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """``(file_path, target, status, records, first_bad)``: whether a load would take each file.

    ``records`` counts the records after the first line; ``first_bad`` is the
    number of the first bad record (the first line being 1), NULL when the
    file loads.  A target outside ``specs`` is rejected with NULL first_bad.
    """
    parts = [verdicts_from_records(files, records(files.where(F.col("target") == name), spec), name)
             for name, spec in specs.items()]
    other = files.where(~F.col("target").isin(*specs.keys()) | F.col("target").isNull())
    content = F.coalesce(F.col("content"), F.lit(""))
    n = F.size(F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0))
    parts.append(other.select("file_path", "target", F.lit(REJECTED).alias("status"),
                              F.greatest(n - 1, F.lit(0)).cast("bigint").alias("records"),
                              F.lit(None).cast("bigint").alias("first_bad")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rows_of_good_files(recs: DataFrame, spec: TableSpec) -> DataFrame:
    """The records of files that hold no bad record, as ``spec``'s columns."""
    bad_files = recs.where(~F.col("ok")).select("file_path").distinct()
    return recs.join(bad_files, "file_path", "left_anti").select(*spec.columns)

