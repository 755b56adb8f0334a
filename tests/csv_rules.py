"""A character-by-character CSV reader restating the bulk-load rules, for checking the Spark jobs."""

from __future__ import annotations

import re

from ingest_rules import LO, HI, parse_time

SCHEMAS = {
    "hired_employees": ["int", "string", "timestamp", "int", "int"],
    "departments": ["int", "string"],
    "jobs": ["int", "string"],
}


def split_records(text: str):
    """Records as lists of fields; None marks an unquoted empty field."""
    records, fields, buf, quoted, in_quotes, i = [], [], [], False, False, 0
    started = False

    def end_field():
        nonlocal buf, quoted
        value = "".join(buf)
        fields.append(value if (value or quoted) else None)
        buf, quoted = [], False

    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == '"':
                if i + 1 < len(text) and text[i + 1] == '"':
                    buf.append('"')
                    i += 1
                else:
                    in_quotes = False
            else:
                buf.append(ch)
        elif ch == '"':
            in_quotes, quoted, started = True, True, True
        elif ch == ",":
            end_field()
            started = True
        elif ch == "\n" or (ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n"):
            if ch == "\r":
                i += 1
            if started or buf or fields:
                end_field()
                records.append(fields)
            fields, started = [], False
        else:
            buf.append(ch)
            started = True
        i += 1
    if started or buf or fields:
        end_field()
        records.append(fields)
    return records


def cast(value, kind):
    if value is None:
        return True, None
    if kind == "int":
        if re.fullmatch(r"[+-]?[0-9]+", value) and LO <= int(value) <= HI:
            return True, int(value)
        return False, None
    if kind == "timestamp":
        t = parse_time(value)
        return (t is not None), t
    return True, value


def check_file(content: str, target: str):
    """(status, records, first_bad, typed rows) for one uploaded file."""
    kinds = SCHEMAS.get(target)
    recs = split_records(content)[1:]
    if kinds is None:
        return "rejected", len(recs), None, []
    rows, first_bad = [], None
    for number, fields in enumerate(recs, start=2):
        ok = len(fields) >= len(kinds)
        values = []
        for k, kind in enumerate(kinds):
            good, v = cast(fields[k] if k < len(fields) else None, kind)
            ok = ok and good
            values.append(v)
        if not ok and first_bad is None:
            first_bad = number
        rows.append(tuple(values))
    status = "loaded" if first_bad is None else "rejected"
    return status, len(recs), first_bad, rows
