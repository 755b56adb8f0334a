"""Jobs over a folder of Parquet tables: each applies one text operator to a whole table.

``documents(doc_id, text, lang, source)`` holds the texts, ``labels(doc_id,
quality, toxic)`` judges some of them, ``benchmark(item_id, text)`` holds test
items, and ``pages(page_id, url, html)`` holds web pages.  Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (byte_bpe, decontamination, exact_duplicates, fill_in_middle, language_id, near_duplicates, page_text,
                          quality, repeated_passages, token_files, toxicity)
from hirelake.llm.learning import is_held_out
from hirelake.session import configure, new_work_dir

#: From which score on a document counts as good, and as toxic.
GOOD, TOXIC = 0.7, 0.3
#: What ends a document in token files.
END_TOKEN = 1


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> bytes:
    """The content of a tokenizer file, which tasks get with their code."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: place, size and checksum of each document's ids."""
    target = new_work_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"),
                                  tokenizer_file("word_bpe_49k.json").decode(), target, END_TOKEN)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those whose language is known."""
    docs = read(spark, folder, "documents")
    model = language_id.fit_languages(docs)
    return language_id.label_languages(docs.select("doc_id", "text"), model).select(
        "document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"), "result.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE tokens, and of the text decoded from them."""
    return byte_bpe.round_trip_digest(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of those with the same text."""
    return exact_duplicates.find_exact_duplicates(read(spark, folder, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the group of those that share four fifths of their word pairs."""
    return near_duplicates.find_near_duplicates(read(spark, folder, "documents"), words=2).drop("text_hash")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes that an earlier one holds."""
    rest = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["length"])
    return rest.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, with the most similar labelled examples."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    index = toxicity.fit_toxicity(docs, read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")))
    return toxicity.score_toxicity(docs, index).select(
        "document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"), "result.score",
        (F.col("result.score") >= TOXIC).cast("int").alias("predicted"), "result.evidence")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs, model).select(
        "document.doc_id", is_held_out(F.col("document.doc_id")).alias("held_out"), "result.score",
        (F.col("result.score") >= GOOD).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text: its form, sizes and digest, and that of the text restored from it."""
    made = fill_in_middle.fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    restored = fill_in_middle.restored_text(F.col("result.output"), F.col("result.form"))
    return made.select("document.doc_id", "result.n", "result.form", "result.prefix_chars", "result.middle_chars",
                       F.sha2("result.output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page as plain text."""
    found = page_text.extract_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
