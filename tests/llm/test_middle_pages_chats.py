"""Fill-in-the-middle texts, page texts and repaired conversations against plain restatements, on small made-up rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from hirelake.llm import chat_repair, fill_in_middle, page_text


# -- fill in the middle ----------------------------------------------------------------------------------

def expected_middle(doc_id, text):
    text = text or ""
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(tokens)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", text, None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle), text
    return n, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle), text


def test_fill_in_middle(spark):
    rng = random.Random(3)
    shared = "".join(rng.choice("abc dé\n😀.") for _ in range(3000))
    rows = [(i, "".join(rng.choice("abcXYZ  é漢.<>\n") for _ in range(rng.choice([1, 5, 80, 900]))) +
             (shared if i % 3 == 0 else "")) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "has <S> inside"), (303, "a" * 300_000), (304, "é" * 50_000), (None, "no id"),
             (305, " "), (306, "<P"), (5, rows[5][1]), (5, "another text")]
    docs = spark.createDataFrame([(t, i, "extra", 1) for i, t in rows], "text string, doc_id long, result string, n long")
    made = fill_in_middle.fill_in_middle(docs.repartition(3))
    got = made.select("document.doc_id", "document.text", "result.*",
                      fill_in_middle.restored_text(made["result.output"], made["result.form"])).collect()
    assert sorted(((r[0], r[1]), tuple(r)[2:]) for r in got if r[0] is not None and r[1] is not None) == sorted(
        ((i, t), expected_middle(i, t)) for i, t in rows if i is not None and t is not None)
    assert {tuple(r)[2:] for r in got if r[1] is None} == {expected_middle(300, None)}
    assert {tuple(r)[2:] for r in got if r[0] is None} == {expected_middle(None, "no id")}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_shared_chunks_are_counted_once():
    counter = fill_in_middle.TokenCounter()
    text = " ".join(str(random.Random(1).random()) + "word" for _ in range(5000)).encode()
    for lead in (b"", b"another beginning "):
        whole = lead + text
        borders = fill_in_middle.chunk_borders(__import__("numpy").frombuffer(whole, "uint8"))
        counter.count(whole, [b for b in borders.tolist() if fill_in_middle.WINDOW <= b < len(whole)])
    assert len(counter._known) < 1.2 * (len(borders) + 1)


# -- page texts ---------------------------------------------------------------------------------------------

STORY = ["The first paragraph says what happened.", "A second one, with <b>bold</b> words &amp; signs, explains&nbsp;why it did.",
         "The third is about what <a href='/x'>others</a> think of it\n and   ends the story."]
STORY_TEXT = ("A title The first paragraph says what happened. A second one, with bold words & signs, explains why it did. "
              "The third is about what others think of it and ends the story.")


def page(body: str) -> str:
    return (f'<!DOCTYPE html><html><head><title>A title</title><style>p {{}}</style><script>var a = "</p><p>no";</script></head>'
            f'<body class="has-sidebar"><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>'
            f'<div class="cookie-notice">We use cookies.</div>{body}<div id="sidebar">Older stories</div>'
            f'<!-- a > comment --><section class="comments"><p>{"I disagree with all of it. " * 30}</p></section>'
            f'<form>Search <input name="q"></form><footer>All rights reserved</footer></body></html>')


def story(tag: str, name: str) -> str:
    return f"<{tag} {name}><h1>A title</h1>" + "".join(f"<p>{p}" for p in STORY) + f"</{tag}>"


def test_page_text(spark):
    rows = [(i, f"http://News.example.org/{i}", page(story("article", f'class="post-{i}"'))) for i in range(6)]
    rows += [(10 + i, f"https://plain.example.org:80/{i}", page("<div><div>" + story("div", "class='c7'") + "</div></div>")) for i in range(6)]
    # The host's pages agree on a container, so a long unmarked list on one of them is left out.
    odd_list = "<div class='zz'>" + "<p>An unmarked list of other things to read.</p>" * 40 + "</div>"
    rows += [(20, "https://plain.example.org/20", page("<div><div>" + story("div", "class='c7'") + "</div></div>" + odd_list)),
             (21, None, page(story("article", ""))), (22, "not a url", None), (23, "http://x.example.org", ""),
             (24, "http://y.example.org", "<p>Only 1 < 2 & a cut<!-- open"), (25, "http://z.example.org", "<nav>menu</nav>")]
    pages = spark.createDataFrame([(*r, "extra", "more") for r in rows], "page_id long, url string, html string, host string, path string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages.repartition(4)).select("page.page_id", "text").collect()}
    assert {i: t for i, t in got.items() if i < 22} == {i: STORY_TEXT for i, _, _ in rows if i < 22}
    assert [got[i] for i in (22, 23, 24, 25)] == ["", "", "Only 1 < 2 & a cut", ""]
    assert page_text.extract_text(pages.limit(0)).count() == 0


def test_page_text_of_a_very_long_page():
    body = "".join(f"<p>Sentence {i} of a long page.</p>" for i in range(50_000))
    text = page_text.main_text(page(f"<article>{body}</article>"), None)
    assert text.startswith("Sentence 0 of") and text.endswith("Sentence 49999 of a long page.") and text.count("Sentence") == 50_000


# -- conversations ---------------------------------------------------------------------------------------------

AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns):
    """The least (cost, edits) over all edits, by a search over (turns done, state), and the turns that they leave."""
    heap, settled = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, done, state, left = heapq.heappop(heap)
        if (done, state, "end") in settled:
            continue
        if done == len(turns) and state in ("", "a"):
            return cost, edits, left
        settled.add((done, state, "end"))
        due = {"": "user", "s": "user", "u": "assistant", "a": "user"}[state]
        heapq.heappush(heap, (cost + 3, edits + "I", done, due[0], (*left, (due, ""))))
        if done < len(turns):
            role, text, fault = turns[done]
            heapq.heappush(heap, (cost + 4, edits + "D", done + 1, state, left))
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + 3 + extra, edits + "R", done + 1, due[0], (*left, (due, text))))
                if (state, role[:1]) in AFTER:
                    heapq.heappush(heap, (cost + extra, edits + "K", done + 1, AFTER[state, role[:1]], (*left, (role, text))))


def expected_chat(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    turns, seen, counts = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = [t for known, t, _, _ in rows if known]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, edits, left = cheapest(turns)
    return (gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in left).encode()).hexdigest())


@pytest.mark.parametrize("segment", [2, 512])
def test_chat_repair(spark, monkeypatch, segment):
    monkeypatch.setattr(chat_repair, "SEGMENT", segment)
    rng = random.Random(11)
    chats = {i: [(rng.choice([k, k, k, k + 1, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                  rng.choice(["Yes.", "No!", "cut off", "", " \n", None, f"Text {rng.randrange(9)}?", "é。"])) for k in range(rng.randint(1, 9))]
             for i in range(150)}
    chats[500] = [(k, "user" if k % 2 else "assistant", f"Long {k}.") for k in range(1300)]
    chats[501] = [(0, "user", "Same.")] * 700
    chats[None] = [(0, "user", "Hello."), (1, "assistant", "Hello?")]
    turns = spark.createDataFrame([(i, *row, "extra", 2) for i, rows in chats.items() for row in rows],
                                  "conv_id long, turn long, role string, text string, place string, cost long").repartition(4)
    repair = chat_repair.repair_chats(turns)
    digests = {r.id: r.sha256 for r in chat_repair.chat_digests(repair.turns).collect()}
    got = {r.conv_id: (*tuple(r)[1:], digests[r.conv_id]) for r in repair.report.collect()}
    assert got.keys() == chats.keys()
    for i, rows in chats.items():
        assert got[i] == expected_chat(rows), (i, rows)


def test_chat_repair_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    repair = chat_repair.repair_chats(turns)
    assert repair.report.count() == 0 and chat_repair.chat_digests(repair.turns).count() == 0
