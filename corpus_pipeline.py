"""Prepare a text corpus for training: filter, deduplicate, decontaminate and tokenize it.

``run`` takes a folder with the Parquet tables ``documents``, ``labels`` and
``benchmark`` (see ``hirelake.llm.queries``).  Each stage takes the rows that
the one before it kept, and returns them with their columns; the last one adds
the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.byte_bpe import encode_texts
from hirelake.llm.decontamination import drop_contaminated
from hirelake.llm.exact_duplicates import drop_exact_duplicates
from hirelake.llm.near_duplicates import drop_near_duplicates
from hirelake.llm.quality import fit_quality, score_quality
from hirelake.llm.queries import GOOD, read, tokenizer_file
from hirelake.session import configure, new_work_dir, stage


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, doesn't reject; a null text counts as empty."""
    labels = read(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    configure(spark)
    return score_quality(docs, fit_quality(docs, labels)).where(F.col("result.score") >= GOOD).select("document.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; null, empty and blank texts are one group."""
    return drop_exact_duplicates(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8), also where ids repeat or are null.

    Texts without words are no one's duplicates.
    """
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; rows with a null text or id are judged like others."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with its ``token_ids`` (packed, 4 bytes each) and ``n_tokens``, in place of columns so named before.

    A null or empty text has no tokens.
    """
    encoded = encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return encoded.select(*kept, "result.token_ids", "result.n_tokens")


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", keep_clear_of_benchmark),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), new_work_dir(spark, name.replace(" ", "-")))
    return docs
