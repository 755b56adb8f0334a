"""The corpus pipeline on odd rows, samples for classifiers, lists of near duplicates, and token ids of unusual texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from hirelake.llm import near_duplicates
from hirelake.llm.learning import is_held_out, sample_by_class
from hirelake.llm.queries import tokenizer_file
from hirelake.llm.token_files import WordwiseEncoder

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "re", "tu", "wo") for b in ("na", "so", "ti", "vu", "xe", "za")]


def test_pipeline_stages(spark, tmp_path):
    """Made-up documents: good ones are prose, bad ones repeat a sign."""
    rng = random.Random(9)
    prose = lambda n=60: " ".join(rng.choices(WORDS, k=n))
    rows = [(i, prose() if i % 3 else "$$ " * 50 + str(i)) for i in range(240)]
    kept = [i for i in range(240) if i % 3]
    item = prose(12)
    near = rows[1][1].rsplit(" ", 1)[0] + " changed"
    rows += [(300, rows[1][1]), (301, near), (302, prose() + " " + item + " " + prose()), (303, None), (304, ""), (None, prose()), (None, prose()),
             (2, rows[2][1])]
    names = ["token_ids", "n_tokens", "hit_id", "hit_hash", "found_id", "found_hash", "node", "result"]
    docs = spark.createDataFrame([(i, t, *names) for i, t in rows], "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(240)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(out.columns) == sorted(docs.columns)
    got = [r.doc_id for r in out.select("doc_id").collect()]
    # Copies of 1 and 2 are gone, and so is the document with the benchmark's passage; texts without an id stay.
    assert sorted(i for i in got if i is not None and i < 303) == kept and got.count(None) == 2
    assert out.where("n_tokens = 0 and length(text) > 0").count() == 0


def test_pipeline_without_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, str(tmp_path)).count() == 0, name


def test_long_texts_teach(spark):
    rows = [(i, "word " * (100_000 if i % 50 == 0 else 5), "a" if i % 4 else "b") for i in range(2000)] + [(5000, None, "a"), (5001, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    may_teach = {r.doc_id: r.label for r in docs.where(~is_held_out(docs["doc_id"])).collect()}
    whole = sample_by_class(docs, docs.select("doc_id", "label"), 5000).to_pylist()
    assert {r["doc_id"] for r in whole} == {i for i, label in may_teach.items() if label and i != 5000}
    assert all(1 <= r["weight"] < 1.01 for r in whole) and max(len(r["text"]) for r in whole) == 500_000
    some = sample_by_class(docs, docs.select("doc_id", "label"), 100).to_pylist()
    for label in "ab":
        mine = [r for r in some if r["label"] == label]
        n = sum(found == label for found in may_teach.values())
        assert 99 <= len(mine) <= 100 and sum(r["weight"] for r in mine) == pytest.approx(n)
    few = sample_by_class(docs, docs.select("doc_id", "label"), 5000, text_bytes=600_000).to_pylist()
    assert 500_000 < sum(len(r["text"]) for r in few if r["label"] == "a") < 1_200_000


def test_similar_sets_share_a_list():
    """Pairs just at the threshold, of sizes around that of a sketch and far beyond, one inside the other or side by side."""
    rng = np.random.default_rng(3)
    for n in [*range(1, 40), *range(140, 260, 3), 400, 900, 3000] * 3:
        values = np.unique(rng.integers(0, 1 << 63, 2 * n + 8, dtype=np.uint64))
        rng.shuffle(values)
        extra = n // 4
        swapped = n // 9
        for a, b in ((values[:n], values[:n + extra]), (values[:n], np.concatenate([values[swapped:n], values[n:n + swapped]]))):
            assert len(np.intersect1d(a, b)) >= 0.8 * len(np.union1d(a, b))
            counts = {v: rng.integers(1, 5) for v in np.union1d(a, b).tolist()}
            lists = [sorted(sorted(x.tolist())[:near_duplicates.SKETCH], key=lambda v: (counts[v], v))[
                :near_duplicates.lists_needed(len(x), 0.8)] for x in (a, b)]
            assert set(lists[0]) & set(lists[1]), n
            if n > near_duplicates.COARSE:
                bits = [np.unpackbits(near_duplicates.outline(np.sort(x)).view(np.uint8)) for x in (a, b)]
                assert (bits[0] != bits[1]).sum() <= 43, n


def test_long_sets_share_a_band_only_if_similar():
    """Made-up sets just at the threshold agree in a band; those that have a long phrase in common hardly ever do."""
    rng, chance = np.random.default_rng(8), 0
    bands = near_duplicates.bands_needed(0.8)
    assert bands == near_duplicates.BANDS < near_duplicates.bands_needed(0.7)
    for n in [*range(120, 400, 5), 3000]:
        values = np.unique(rng.integers(0, 1 << 63, 3 * n, dtype=np.uint64))
        rng.shuffle(values)
        one, other, unrelated = values[:n], values[:n + n // 4], np.concatenate([values[:n // 10], values[2 * n:3 * n - n // 10]])
        a, b, c = near_duplicates.band_keys([np.sort(x) for x in (one, other, unrelated)], bands)
        assert (a == b).any(), n
        chance += (a == c).any()
    assert chance <= 3


def test_ids_equal_the_librarys():
    from tokenizers import Tokenizer
    definition = tokenizer_file("word_bpe_49k.json").decode()
    library, encoder = Tokenizer.from_str(definition), WordwiseEncoder(definition)
    rng = random.Random(6)
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "J\u030c", "T\u0308", "H\u0331", "word", "Word", "WORD,", "it's", "IT'S", "don't.",
              "a.b,", "\u00a0", "\u2003", "\x1c", "İ", "ẞ", "ﬁ", "e\u0301", "\u0301", "漢字", "12,5", "😀", ",", ".", "..", "\u1e9e", "Å", "\u212b"]
    texts = pieces + ["".join(rng.choice(pieces) + rng.choice(["", " ", "\n", "\t "]) for _ in range(12)) for _ in range(1500)]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x300, 0x370), rng.randrange(0x1e00, 0x2100)])) for _ in range(20))
              for _ in range(1500)]
    kind = "<u2" if encoder.width == 2 else "<u4"
    for text, ids in zip(texts, encoder(texts)):
        assert np.frombuffer(ids, kind).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    other = definition.replace('"type":"Lowercase"', '"type":"NFKC"').replace('"type": "Lowercase"', '"type": "NFKC"')
    whole = Tokenizer.from_str(other)
    assert [np.frombuffer(x, kind).tolist() for x in WordwiseEncoder(other)(["Two Words, \u00bd"])] == [
        whole.encode("Two Words, \u00bd", add_special_tokens=False).ids]
