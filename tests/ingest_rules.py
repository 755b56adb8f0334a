"""A plain-Python restatement of the batch ingest rules, used to check the Spark jobs.

It reads every received batch into memory, so it is only for small test
tables.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
from decimal import Decimal

SCHEMAS = {
    "hired_employees": [("id", "int"), ("name", "string"), ("datetime", "timestamp"),
                        ("department_id", "int"), ("job_id", "int")],
    "departments": [("id", "int"), ("department", "string")],
    "jobs": [("id", "int"), ("job", "string")],
}

BAD = object()
ISO = re.compile(
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}(?::?\d{2})?)?)?$")
LO, HI = -2 ** 63, 2 ** 63 - 1


def _number(text: str):
    """Exponent forms read as floats, other fractions as exact decimals."""
    return float(text) if ("e" in text or "E" in text) else Decimal(text)


def parse(payload: str):
    """(readable, value); a repeated object key keeps its last value."""
    try:
        return True, json.loads(payload, parse_float=_number)
    except (ValueError, RecursionError):
        return False, None


def type_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return BAD
    if isinstance(v, int):
        return v if LO <= v <= HI else BAD
    if isinstance(v, Decimal):
        if v != v.to_integral_value():
            return BAD
        i = int(v)
        return i if LO <= i <= HI else BAD
    if isinstance(v, float):
        if not v.is_integer():
            return BAD
        i = int(v)
        return i if LO <= i <= HI else BAD
    if isinstance(v, str):
        if re.fullmatch(r"[0-9]+", v) and int(v) <= HI:
            return int(v)
        return BAD
    return BAD


def type_str(v):
    if v is None or isinstance(v, str):
        return v
    return BAD


def parse_time(s: str):
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac, zone = m.groups()
    try:
        t = _dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                         int((frac or "0").ljust(6, "0")[:6]))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        digits = zone[1:].replace(":", "")
        offset = _dt.timedelta(hours=int(digits[:2]), minutes=int(digits[2:4] or 0))
        t = t - sign * offset
    return t


def type_time(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return BAD
    if isinstance(v, int):
        # Years 1 to 9999 only, the ones an ISO-8601 time can write.
        if not -62_135_596_800 <= v <= 253_402_300_799:
            return BAD
        return _dt.datetime(1970, 1, 1) + _dt.timedelta(seconds=v)
    if isinstance(v, str):
        t = parse_time(v)
        return BAD if t is None else t
    return BAD


TYPERS = {"int": type_int, "string": type_str, "timestamp": type_time}


def type_element(element, target):
    """Tuple of typed fields, or None when the element cannot be typed."""
    if not isinstance(element, dict):
        return None
    out = []
    for name, kind in SCHEMAS[target]:
        if name not in element:
            return None
        value = TYPERS[kind](element[name])
        if value is BAD:
            return None
        out.append(value)
    return tuple(out)


def outcome(row, max_records: int = 1000):
    """(status, elements, typed element list or None) for one batch row."""
    ok, value = parse(row["payload"])
    if not ok:
        return "malformed", None, None
    if not isinstance(value, list):
        return "not_array", None, None
    if len(value) == 0:
        return "empty", 0, None
    if len(value) > max_records:
        return "too_large", len(value), None
    typed = [type_element(e, row["target"]) for e in value]
    if any(t is None for t in typed):
        return "bad_record", len(value), typed
    return "ok", len(value), typed


def one_per_batch(rows):
    seen = {}
    for row in rows:
        seen.setdefault(row["batch_id"], row)
    return list(seen.values())


def expected_receipts(rows):
    out = []
    for row in one_per_batch(rows):
        status, _, typed = outcome(row)
        inserted = invalid = None
        if status == "ok":
            complete = sum(1 for t in typed if all(v is not None for v in t))
            inserted = complete or None
            invalid = (len(typed) - complete) or None
        out.append((row["batch_id"], row["target"], status, inserted, invalid))
    return out


def expected_records(rows, target, complete: bool | None):
    out = []
    for row in one_per_batch(rows):
        if row["target"] != target:
            continue
        status, _, typed = outcome(row)
        if status != "ok":
            continue
        for pos, t in enumerate(typed):
            is_complete = all(v is not None for v in t)
            if complete is None or complete == is_complete:
                out.append((row["batch_id"], pos) + t)
    return out
