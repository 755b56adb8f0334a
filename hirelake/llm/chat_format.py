"""Chats as one training text each, in a template that can be read back exactly.

A turn is its marker, its text and an end marker:

    [INST] a user's text [/INST]
    <s> an assistant's text </s>
    [ROLE] any other role [/ROLE] its text [/ROLE]

A chat is first written with its texts as they are, parsed again and compared
with its turns.  If they differ, because a text holds a marker, a backslash is
put into every marker within the texts (``</s>`` becomes ``<\\/s>``, which in
turn becomes ``<\\\\/s>``), after which the parser always gets the turns back.

Everything here is made of Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKER = r"(/?(?:s>|INST\]|ROLE\]))"
#: One turn: none of its parts can hold a marker.
_TURN = (r"(?s)\[INST\] .*? \[/INST\]|<s> .*? </s>"
         r"|\[ROLE\] .*? \[/ROLE\] .*? \[/ROLE\]")


def escape(text: F.Column) -> F.Column:
    """Put one more backslash into everything that looks like a marker."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _MARKER, r"$1\\$2$3")


def unescape(text: F.Column) -> F.Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _MARKER, "$1$2$3")


def _render(turns: F.Column, change) -> F.Column:
    def turn(t: F.Column) -> F.Column:
        text = change(t["text"])
        return (F.when(t["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
                .when(t["role"] == "assistant", F.concat(F.lit("<s> "), text, F.lit(" </s>")))
                .otherwise(F.concat(F.lit("[ROLE] "), change(t["role"]), F.lit(" [/ROLE] "), text, F.lit(" [/ROLE]"))))
    return F.array_join(F.transform(turns, turn), "\n")


def parse(formatted: F.Column) -> F.Column:
    """The turns of a formatted chat: an array of ``(role, text, start, length)``.

    ``start`` and ``length`` say where the text stands, still escaped, in characters.
    """
    parts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))

    def turn(part: F.Column) -> F.Column:
        role_end = F.instr(part, " [/ROLE] ")
        user, assistant = part.startswith("[INST] "), part.startswith("<s> ")
        role = F.when(user, "user").when(assistant, "assistant").otherwise(
            unescape(F.substring(part, F.lit(8), role_end - 8)))
        before = F.when(user, 7).when(assistant, 4).otherwise(role_end + 8)
        after = F.when(user, 8).when(assistant, 5).otherwise(8)
        length = F.length(part) - before - after
        return F.struct(role.alias("role"), unescape(F.substring(part, before + 1, length)).alias("text"),
                        before.alias("start"), length.alias("length"), F.length(part).alias("whole"))

    turns = F.transform(parts, turn)
    # Turns are one line feed apart.
    state = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<role:string,text:string,start:int,length:int>>").alias("turns"))
    placed = F.aggregate(turns, state, lambda s, t: F.struct(
        (s["at"] + t["whole"] + 1).alias("at"),
        F.concat(s["turns"], F.array(F.struct(t["role"].alias("role"), t["text"].alias("text"),
                                              (s["at"] + t["start"]).cast("int").alias("start"),
                                              t["length"].cast("int").alias("length")))).alias("turns")))
    return placed["turns"]


def format_chats(rows: DataFrame) -> DataFrame:
    """One row per chat: ``(conv_id, formatted, loss_mask)``.

    ``rows`` holds ``(conv_id, turn, role, text)``.  Turns stand in order of
    ``turn`` (null first), then role and text; repeated rows all stay.  A null
    role or text is empty, rows with a null ``conv_id`` are one chat, and other
    columns are ignored.  ``loss_mask`` lists the ranges ``(start, length)`` of
    the assistant's texts in ``formatted``, in characters.
    """
    turns = rows.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))),
        lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = turns.withColumn("plain", _render(F.col("turns"), lambda text: text))
    back = F.transform(parse(F.col("plain")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    written = plain.select("conv_id", F.when(back == F.col("turns"), F.col("plain")).otherwise(
        _render(F.col("turns"), escape)).alias("formatted"))
    return written.withColumn("loss_mask", F.transform(
        F.filter(parse(F.col("formatted")), lambda t: t["role"] == "assistant"),
        lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))))


def chat_digest(rows: DataFrame) -> DataFrame:
    """Format chats and read turns and loss text back from the result: counts and digests of both."""
    chats = format_chats(rows).withColumn("turns", parse(F.col("formatted")))
    learned = F.array_join(F.transform("loss_mask", lambda m: unescape(
        F.substring(F.col("formatted"), m["start"] + 1, m["length"]))), "")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars")))
