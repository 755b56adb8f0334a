"""Typing JSON values (Spark VARIANT) onto the hiring schemas.

A received record is a JSON object.  Each schema field must be present as a
key; its value is typed by these rules:

* JSON null is SQL NULL.
* Integers accept whole numbers (``2.0`` too) and strings of digits, and
  reject fractions, other strings, booleans and values outside 64 bits.
* Strings accept only JSON strings, kept exactly as sent.
* Times accept ISO-8601 date-times (``T`` or space, optional fraction, ``Z``
  or an offset, no zone meaning UTC), bare dates (midnight UTC) and integer
  epoch seconds.

Every rule is a built-in column expression evaluated on the JVM, with no
Python on the rows.  A batch's element array is typed with higher-order
functions in stages (raw field values, their JSON type tags, typed values,
then the verdict), so each tag and value is computed once per element:
expressions inside a lambda get no common-subexpression elimination.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.tables import TableSpec

# ISO-8601 forms accepted for a hire time: a date, optionally followed by a
# time with optional seconds, fraction and zone (Z, +HH, +HHMM or +HH:MM).
ISO_TIME_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?\z"
)

_INTEGER_TAGS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the years
# an ISO-8601 time can write.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799
_TWO_POW_63 = 9.223372036854775808e18


def integer_value(v: Column, tag: Column) -> Column:
    """BIGINT of a JSON value with type ``tag``; NULL when it cannot be an integer."""
    as_string = F.variant_get(v, "$", "string")
    # Numbers in exponent form are held as doubles, as a float-based JSON
    # reader holds them: whole when the double is, and within 64 bits.
    as_double = F.try_variant_get(v, "$", "double")
    return (
        F.when(tag.isin(*_INTEGER_TAGS), F.try_variant_get(v, "$", "bigint"))
        # A JSON number with a zero scale is whole; it may still overflow.
        .when(tag.rlike(r"^DECIMAL\(\d+,0\)$"), F.try_variant_get(v, "$", "bigint"))
        .when(tag.isin("DOUBLE", "FLOAT"),
              F.when((as_double == F.floor(as_double))
                     & (as_double >= F.lit(-_TWO_POW_63)) & (as_double < F.lit(_TWO_POW_63)),
                     as_double.cast("bigint")))
        .when(tag == "STRING", F.when(as_string.rlike(r"\A[0-9]+\z"), as_string.try_cast("bigint")))
    )


def string_value(v: Column, tag: Column) -> Column:
    """The text of a JSON string; NULL for any other type."""
    return F.when(tag == "STRING", F.variant_get(v, "$", "string"))


def parse_iso_time(text: Column) -> Column:
    """UTC instant of an ISO-8601 date or date-time string; NULL when unreadable.

    A time given to the minute gets ``:00`` seconds first, which Spark's cast
    needs when an offset follows.
    """
    with_seconds = F.regexp_replace(
        text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(Z|[+-][0-9:]*)?$", "$1:00$2")
    return F.when(text.rlike(ISO_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def timestamp_value(v: Column, tag: Column) -> Column:
    """UTC instant of a JSON ISO-8601 string or integer epoch seconds; NULL otherwise."""
    seconds = F.try_variant_get(v, "$", "bigint")
    return (
        F.when(tag.isin(*_INTEGER_TAGS),
               F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
                      F.timestamp_seconds(seconds)))
        .when(tag == "STRING", parse_iso_time(F.variant_get(v, "$", "string")))
    )


_VALUES = {"int": integer_value, "string": string_value, "timestamp": timestamp_value}


def is_object(element: Column) -> Column:
    """True when a variant element is a JSON object."""
    return F.coalesce(F.schema_of_variant(element).startswith("OBJECT"), F.lit(False))


def type_array(items: Column, spec: TableSpec, missing: str = "reject") -> Column:
    """Type an ARRAY<VARIANT> of JSON elements onto ``spec``'s columns.

    Returns an array of structs ``(_ok, <schema columns>)`` in element order.
    ``_ok`` is true when the element holds every schema key (so it is an
    object; extra keys are ignored) and each value types; a JSON null types
    as NULL.  A missing key does not type, unless ``missing="null"``, which
    reads it as NULL (the element must still be an object).
    """
    if missing not in ("reject", "null"):
        raise ValueError("missing must be 'reject' or 'null'")
    cols = spec.columns
    raw = F.transform(items, lambda e: F.struct(
        *[F.variant_get(e, f"$.{c}", "variant").alias(c) for c in cols]))
    tagged = F.transform(raw, lambda r: F.struct(
        *[r[c].alias(c) for c in cols],
        *[F.schema_of_variant(r[c]).alias(f"{c}__tag") for c in cols]))
    typed = F.transform(tagged, lambda r: F.struct(
        # A missing key gives SQL NULL; a JSON null gives a variant null.
        *[r[c].isNotNull().alias(f"{c}__present") for c in cols],
        *[(r[f"{c}__tag"] == "VOID").alias(f"{c}__null") for c in cols],
        *[_VALUES[spec.kind(c)](r[c], r[f"{c}__tag"]).cast(spec.schema[c].dataType).alias(c)
          for c in cols]))

    def verdict(t: Column) -> Column:
        ok = F.lit(True)
        for c in cols:
            typed_ok = t[f"{c}__null"] | t[c].isNotNull()
            ok = ok & (t[f"{c}__present"] & typed_ok if missing == "reject"
                       else ~t[f"{c}__present"] | typed_ok)
        return F.struct(ok.alias("_ok"), *[t[c].alias(c) for c in cols])

    if missing == "reject":
        return F.transform(typed, verdict)
    objects = F.transform(items, lambda e: is_object(e))
    return F.transform(F.arrays_zip(F.transform(typed, verdict).alias("t"), objects.alias("o")),
                       lambda z: F.struct((z["t"]["_ok"] & z["o"]).alias("_ok"),
                                          *[z["t"][c].alias(c) for c in cols]))
