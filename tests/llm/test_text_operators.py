"""Text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirelake.llm import (byte_bpe, chat_format, decontamination, exact_duplicates, language_id, near_duplicates,
                          quality, repeated_passages, token_files, toxicity)
from hirelake.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, result string, document string, node long"


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random words with copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "re", "é", "tu"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=25))
    rows = []
    for i in range(120):
        body = rng.choices(words, k=rng.choice([3, 9, 30, 120]))
        if i % 6 == 1:
            body = rows[-1][1].split()
            body[rng.randrange(len(body))] = "changed"
        if i % 7 == 2:
            body.insert(rng.randrange(len(body)), passage)
        rows.append((i, " ".join(body)))
    rows += [(200, rows[3][1]), (201, rows[3][1].replace(" ", "\n ")), (202, None), (203, ""), (204, " \t\n"),
             (205, "x"), (206, "x"), (207, "a" * 4000), (208, "a" * 3000), (209, "漢字 かな 😀"), (None, "no id here")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "d", 1) for i, t in texts], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, none, texts):
    groups: dict[str, list] = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is not None, i))
    expected = {i: (min(g)[2], len(g), min(g)[2] == i, hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, _, i in g}
    got = exact_duplicates.find_exact_duplicates(docs)
    assert {r.doc_id: tuple(r)[1:] for r in got.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()} == expected
    kept = exact_duplicates.drop_exact_duplicates(docs.unionAll(docs))
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_duplicates.find_exact_duplicates(none).count() == 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(docs, none, texts, words):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    label = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and None not in (a, b):
                    label[a] = label[b] = min(label[a], label[b])
    got = near_duplicates.find_near_duplicates(docs.unionAll(docs), words)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == {
        i: (len(s), label[i], label[i] == i) for i, s in sets.items()}
    assert near_duplicates.find_near_duplicates(none).count() == 0


def test_one_near_duplicate_stays_where_ids_repeat_or_are_null(spark):
    words = [f"word{i}" for i in range(40)]
    one, other, third = " ".join(words), " ".join([*words, "more"]), " ".join(reversed(words))
    rows = [(1, one), (1, other), (1, third), (None, third), (None, "a b c d e f"), (None, "A b c d e f"),
            (2, "x y z"), (2, "x y z"), (3, None), (3, None)]
    left = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.text in (one, other) for r in left) == 1
    assert [r.doc_id for r in left if r.text == third] == [1]
    assert sorted((r.text or "").lower() for r in left if r.text not in (one, other, third)) == [
        "", "", "a b c d e f", "x y z"]


def test_groups_are_the_same_however_long_a_short_list_is(spark, monkeypatch):
    words = [f"word{i}" for i in range(60)]
    # Made-up texts: chains of copies with ever more changes, and copies of one text that each change another word.
    chain = [" ".join([*(f"new{k}" for k in range(i)), *words[i:]]) for i in range(0, 30, 2)]
    star = [" ".join([*words[::-1][:i], f"own{i}", *words[::-1][i + 1:]]) for i in range(30)]
    docs = spark.createDataFrame(list(enumerate([*chain, *star, "", None])), "doc_id long, text string")
    found = []
    for size in (0, 1000):
        monkeypatch.setattr(near_duplicates, "SHORT_LIST", size)
        found.append(sorted(map(tuple, near_duplicates.find_near_duplicates(docs, 2).select("doc_id", "component_id").collect())))
    assert found[0] == found[1]
    assert {c for _, c in found[0]} == {0, len(chain), len(chain) + len(star), len(chain) + len(star) + 1}


def test_large_groups_of_near_copies_make_few_pairs(spark, monkeypatch):
    """Made-up copies of one text with few or many changed words; most of the latter are similar to some copies or to none."""
    rng, docs = random.Random(4), []
    for i in range(240):
        words = [f"word{k}" for k in range(200)]
        for k in rng.sample(range(200), rng.randrange(4, 12) if i % 3 else rng.randrange(14, 22)):
            words[k] = f"new{i}x{k}"
        docs.append(words)
    sets = [set(zip(w, w[1:])) for w in docs]
    label = list(range(len(docs)))
    links = [(a, b) for b in label for a in range(b) if 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b]))]
    for _ in range(10):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    made, stage = {}, near_duplicates.stage

    def counting(rows, folder):
        written = stage(rows, folder)
        made[folder.rsplit("/", 1)[1].rsplit("-", 1)[0]] = written.count()
        return written

    monkeypatch.setattr(near_duplicates, "stage", counting)
    monkeypatch.setattr(near_duplicates, "ROUNDS", 1)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.find_near_duplicates(table, 2).collect()}
    assert got == dict(enumerate(label)) and 10 < len(set(label)) < 200
    assert made["remaining-pairs"] < 2 * len(docs)


def test_repeated_passages(docs, none, texts, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_DOCUMENTS", 9)
    first: dict[bytes, int] = {}
    order = sorted((-1 if i is None else i, (t or "").encode()) for i, t in texts)
    for i, t in order:
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    expected = {}
    for i, t in order:
        gone = set()
        for k in range(len(t) - 49):
            if first[t[k:k + 50]] < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(t), len(gone), bytes(c for k, c in enumerate(t) if k not in gone))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert {-1 if r.doc_id is None else r.doc_id: (r.n_bytes, sum(s.length for s in r.removed), bytes(r.kept))
            for r in got} == expected
    assert repeated_passages.remove_repeated_passages(none).count() == 0


def test_decontamination(spark, docs, none, texts):
    items = [(1, texts[2][1]), (2, "x"), (3, None), (4, "!!"), (5, texts[20][1].upper()), (None, "a b"), (None, texts[5][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, t in items:
        w = find(t)
        for k in range(max(1, len(w) - 9)) if w else []:
            windows.setdefault(tuple(w[k:k + 10]), set()).update([str(i)] if i else [])
    expected = {}
    for i, t in texts:
        w, hit, own = find(t), set(), set()
        for window, of in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    own |= of
        expected[i] = (len(w), len(hit), sorted(own), bool(hit))
    got = decontamination.find_contamination(docs.unionAll(docs), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in got.collect()} == expected
    assert got.count() == 2 * len(texts)
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == sum(not x[3] for x in expected.values())
    assert decontamination.find_contamination(none, benchmark).count() == 0
    loose = decontamination.find_contamination(docs, benchmark, least_share=0.6)
    assert loose.where("contaminated").count() >= sum(x[3] for x in expected.values())


def test_byte_bpe_is_what_tiktoken_gives(docs, texts):
    import tiktoken
    content = tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = byte_bpe.parse_ranks(content)
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, content).select("document.doc_id", "document.text", "result.*")
    for r in encoded.collect():
        assert np.frombuffer(r.token_ids, "<u4").tolist() == reference.encode_ordinary(r.text or "")
    back = byte_bpe.decode_tokens(encoded, content).select("document.text", "result.bytes")
    assert all(bytes(r.bytes) == (r.text or "").encode() for r in back.collect())
    rng, encoder = random.Random(3), byte_bpe.TreeEncoder(ranks)
    for _ in range(500):
        text = "".join(rng.choice(["a", "aa", "the", " ", "\n", "\x1c", "\xa0", "é", "=", "ing", "'s", "1"]) for _ in range(90))
        for t in (text, re.sub(r"\s", "", text)):
            assert np.frombuffer(encoder.encode(t), "<u4").tolist() == reference.encode_ordinary(t)


def test_token_files(spark, docs, none, texts, tmp_path):
    from tokenizers import Tokenizer
    definition = tokenizer_file("word_bpe_49k.json").decode()
    reference = Tokenizer.from_str(definition)
    token_files.write_token_files(docs, definition, f"{tmp_path}/all", end_token=1)
    got = token_files.read_token_files(spark, f"{tmp_path}/all").orderBy("start").collect()
    start = 0
    for r, (i, t) in zip(got, sorted(texts, key=lambda x: (x[0] is not None, x[0])), strict=True):
        ids = [*reference.encode(t or "", add_special_tokens=False).ids, 1]
        assert (r.doc_id, r.start, np.frombuffer(r.token_ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    some = token_files.read_token_files(spark, f"{tmp_path}/all", wanted=[3, 207, 999])
    assert sorted(r.doc_id for r in some.collect()) == [3, 207]
    path = spark.read.parquet(f"{tmp_path}/all/manifest").head().path
    place = path.removeprefix("file:")
    content = bytearray(open(place, "rb").read())
    content[9] ^= 255
    open(f"{tmp_path}/damaged", "wb").write(content)
    with pytest.raises(Exception):
        token_files.TokenFile(f"{tmp_path}/damaged").read(0)
    token_files.write_token_files(none, definition, f"{tmp_path}/none", end_token=1)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_chats_come_back(spark):
    # Made-up turns that hold the template's own markers.
    tricky = ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST] <s> ", "", None, "line\nfeed ", " [ROLE] a [/ROLE] "]
    rows = [(c, n, role, text) for c in range(5) for n, (role, text) in enumerate(
        [(("user", "assistant", "system", None, "[/ROLE]")[(n + c) % 5], t) for n, t in enumerate(tricky)])]
    df = spark.createDataFrame([*rows, (None, None, None, None)], "conv_id int, turn int, role string, text string")
    chats = chat_format.format_chats(df).withColumn("turns", chat_format.parse(F.col("formatted")))
    for r in chats.collect():
        own = [(x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id] or [("", "")]
        assert [(t.role, t.text) for t in r.turns] == own
        learned = [r.formatted[m.start:m.start + m.length] for m in r.loss_mask]
        assert len(learned) == sum(role == "assistant" for role, _ in own)
    assert chat_format.format_chats(df.limit(0)).count() == 0


def test_classifiers_on_held_out_rows(spark, none):
    rng = random.Random(9)
    common = {"xx": ["der", "und", "nicht", "schon"], "yy": ["los", "que", "para", "esta"]}
    rows = []
    for i in range(600):
        lang, bad, rude = rng.choice(["xx", "yy"]), rng.random() < 0.3, rng.random() < 0.3
        words = rng.choices(common[lang], k=40)
        words[5:5] = ["blockhead"] * (2 * rude)
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), lang, int(not bad), int(rude)))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "12 !", None, 1, 0)],
                                 "doc_id long, text string, lang string, good int, rude int")
    languages = language_id.fit_languages(docs)
    good = quality.fit_quality(docs, docs.select("doc_id", F.col("good").alias("label")))
    rude = toxicity.fit_toxicity(docs, docs.select("doc_id", F.col("rude").alias("label")))
    scored = language_id.label_languages(docs, languages).select("document.*", F.col("result.lang_pred").alias("lang_pred"))
    scored = quality.score_quality(scored, good).select("document.*", F.col("result.score").alias("good_score"))
    scored = toxicity.score_toxicity(scored, rude).select("document.*", F.col("result.score").alias("rude_score"))
    got = {r.doc_id: r for r in scored.collect()}
    assert got[900].lang_pred == got[901].lang_pred == "und"
    held = [got[i] for i in range(600)]
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.99
    assert np.mean([(r.good_score > 0.5) == r.good for r in held]) > 0.97
    assert np.mean([(r.rude_score > 0.3) == r.rude for r in held]) > 0.97
    mixed = spark.createDataFrame([(1, " ".join(common["xx"] * 9 + common["yy"] * 9))], "doc_id long, text string")
    spans = language_id.label_languages(mixed, languages).select("result.spans").head().spans
    assert [s.lang for s in spans] == ["xx", "yy"]
    empty = none.withColumn("lang", F.lit("xx"))
    assert quality.fit_quality(none, none.select("doc_id", F.lit(1).alias("label"))).prior == 0.5
    assert language_id.label_languages(docs, language_id.fit_languages(empty)).head().result.lang_pred == "und"
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(none, none.select(
        "doc_id", F.lit(1).alias("label")))).head().result.score == 0


def test_scores_keep_the_class_ratio_of_bounded_samples(spark):
    # Made-up texts: 96% of the rude tenth and 8% of the others hold the word.
    rng = random.Random(6)
    rows = []
    for i in range(6000):
        rude = int(rng.random() < 0.1)
        rows.append((i, "der und nicht schon" + " blockhead" * (rng.random() < (0.96 if rude else 0.08)), rude))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").cache()
    labels = docs.select("doc_id", "label")
    share = np.mean([rude for _, text, rude in rows if "blockhead" in text])
    for scored in (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels, per_class=300)),
                   quality.score_quality(docs, quality.fit_quality(docs, labels, per_class=300))):
        got = scored.where(F.col("document.text").contains("blockhead")).agg(F.avg("result.score")).head()[0]
        assert abs(got - share) < 0.12


def test_nearest_examples_are_exact():
    rng = np.random.default_rng(1)
    dense = rng.random((30, 1000)) * (rng.random((30, 1000)) < 0.2)
    at, examples = np.nonzero(dense)
    index = toxicity.ExampleIndex.of(np.arange(30), np.ones(30), np.zeros(1000), examples, at, dense[at, examples])
    for _ in range(50):
        terms, weights = rng.choice(30, 4, replace=False), rng.random(4)
        numbers, found = index.nearest(terms, weights)
        assert np.allclose(found, np.sort(weights @ dense[terms])[::-1][:toxicity.NEIGHBOURS])


def test_texts_without_telling_words_have_real_neighbours(spark):
    """Made-up words in two languages; only the common one's rude words occur often enough to tell classes apart."""
    rng = np.random.default_rng(3)
    words = lambda start, n: " ".join(f"{start}{chr(97 + a)}{chr(97 + b)}" for a, b in rng.integers(0, 26, (n, 2)))
    rows = [(4 * i, words("mo", 30) + (" gruk" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(300)]
    rows += [(5000 + i, words("zü", 30) + (" vrelk" if i % 2 else ""), i % 2) for i in range(8)]
    rows += [(9000, words("mo", 60_000), 0), (9001, rows[1][1], 0), (9002, rows[1][1], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "label"))
    texts = [r[1] for r in rows[1:40]] + [words("mo", 12), words("zü", 5) + " vrelk", "", None, "7 !"]
    scores, evidence = (a.to_pylist() for a in model.score(pa.array(texts)))
    assert [bool(e) for e in evidence] == [True] * 41 + [False] * 3 and scores[-3:] == [model.silent] * 3

    # The same by comparing with every example, for texts that hold no telling term.
    learned = sorted(r for r in rows if zlib.crc32(str(r[0]).encode()) % 4 != 2)
    held = Counter(w for r in learned for w in set(re.findall(r"[a-z\x80-\U0010ffff]+", r[1])))
    idf = {w: math.log((1 + len(learned)) / (1 + n)) + 0.1 for w, n in held.items() if 2 <= n <= max(20, 0.02 * len(learned))}

    def vector(text):
        weights = {w: (1 + math.log(n)) * idf[w] for w, n in Counter(re.findall(r"[a-z\x80-\U0010ffff]+", text)).items() if w in idf}
        length = math.sqrt(sum(x * x for x in weights.values()))
        return {w: x / length for w, x in weights.items()}

    examples = [(r[0], vector(r[1])) for r in learned]
    for text, found in zip(texts[:41], evidence):
        if "gruk" not in text:
            own = vector(text)
            best = sorted((-sum(x * v.get(w, 0) for w, x in own.items()), i) for i, v in examples if own.keys() & v.keys())[:3]
            assert np.allclose([e["similarity"] for e in found], [-s for s, _ in best])
            assert found[0]["doc_id"] == best[0][1] or np.isclose(best[0][0], best[1][0])
    assert scores[40] > max(s for s, text in zip(scores, texts[:39]) if "gruk" not in text)
