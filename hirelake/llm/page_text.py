"""The main text of web pages, found by what the pages of a host have in common.

1. Every page's containers are scored by how much of the page's prose they hold.
   A container is named by its path of tags and classes, with digits
   generalised, so that it has the same name on all pages of a template.
2. The scores are votes: summed by host and path, they elect each host's path.
3. Every page is read again, and the text of the elected containers is taken.
   A page that lacks them falls back to its own best container.

What tags or class names mark as menus, headers, footers, sidebars, notices,
adverts, forms or reader comments counts for nothing and is left out.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.llm.rows import text_slices
from hirelake.operators.joins import small_side

#: Elements whose content is no text of the page.
UNREAD = frozenset("script style noscript template iframe svg math object canvas video audio head title".split())
#: Elements that hold no part of an article.
BOILERPLATE = frozenset("nav header footer aside form button select textarea menu dialog".split())
#: Elements that group others and so have a place in a path.
CONTAINERS = BOILERPLATE | frozenset("body main article section div center table tr td th ul ol dl blockquote figure details fieldset".split())
#: Elements within a line; all others end the block of text before them.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark what isn't part of an article.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login "
    "share sharing social sidebar widget widgets related recommended recommendations teaser teasers "
    "comment comments commentlist disqus replies respond nav navbar navigation menu menus breadcrumb breadcrumbs "
    "pagination pager header masthead topbar footer copyright search toolbar complementary contentinfo".split())
#: Words in a class or id that mark an article.
ARTICLE_WORDS = frozenset("article content post entry story main text body".split())
#: How much more a container counts that its tag, or a word in its class or id, marks as an article.
TAG_BONUS, WORD_BONUS = 2.0, 1.5
#: What holding the page's main heading adds.
HEADING_BONUS = 0.4
#: Of the paths with at least this share of the highest score, the innermost is elected.
NEARLY_BEST = 0.85
#: Share of a page's prose from which on a container is voted for.
LEAST_SHARE = 0.3

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<[!?/][^>]*>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ABOUT_OTHERS = re.compile(r"\b(?:has|with|no|without)[-_]\w+", re.I)
_DIGITS = re.compile(r"\d+")


@dataclass
class Container:
    tag: str
    path: str
    parent: int
    left_out: bool
    bonus: float = 1.0
    heading: bool = False
    #: Characters of prose in it, links not counted.
    prose: int = 0


@dataclass
class Page:
    """A page's containers in order, and its pieces of text with the container that each stands in."""

    containers: list[Container] = field(default_factory=lambda: [Container("html", "html", -1, False)])
    pieces: list[tuple[int, str]] = field(default_factory=list)


def _open(page: Page, parent: int, tag: str, attributes: str) -> Container:
    names = {name.lower(): a or b or c for name, a, b, c in _NAMES.findall(attributes)}
    words = {w.lower() for w in _WORD.findall(_ABOUT_OTHERS.sub("", " ".join(names.values())))}
    above = page.containers[parent]
    bonus = TAG_BONUS if tag in ("article", "main") else WORD_BONUS if words & ARTICLE_WORDS else 1.0
    # An article's own header holds its title.
    plain = tag in ("body", "main", "article") or tag == "header" and above.bonus > 1
    left_out = above.left_out or not plain and (tag in BOILERPLATE or bool(words & BOILERPLATE_WORDS))
    kind = names.get("class", "").split()
    label = f"{tag}.{_DIGITS.sub('#', kind[0])}" if kind else tag
    return Container(tag, f"{above.path}/{label}", parent, left_out, bonus)


def read_page(source: str) -> Page:
    """Divide a page's source into containers and pieces of text; unclosed and misplaced tags do no harm."""
    page, stack, links, at = Page(), [0], 0, 0

    def add(piece: str) -> None:
        if piece:
            inside = page.containers[stack[-1]]
            if not inside.left_out:
                page.pieces.append((stack[-1], html.unescape(piece) if "&" in piece else piece))
                inside.prose += 0 if links else len(piece)

    while found := _MARKUP.search(source, at):
        add(source[at:found.start()])
        at, tag = found.end(), (found[2] or "").lower()
        if tag in UNREAD:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
                # A page cut off within a script ends there; other elements may just lack their end.
                at = end.end() if end else len(source) if tag in ("script", "style") else at
            continue
        if tag == "a":
            links = 0 if found[1] else 1
        if tag and tag not in INLINE:
            page.pieces.append((stack[-1], " "))
        if tag == "h1":
            page.containers[stack[-1]].heading = True
        if tag not in CONTAINERS:
            continue
        open_tags = [page.containers[i].tag for i in stack]
        if found[1]:
            if tag in open_tags:
                del stack[len(open_tags) - 1 - open_tags[::-1].index(tag):]
                links = 0
        else:
            if tag in ("td", "th", "tr") and open_tags[-1] in ("td", "th"):
                stack.pop()
            if tag == "tr" and page.containers[stack[-1]].tag == "tr":
                stack.pop()
            page.containers.append(_open(page, stack[-1], tag, found[3]))
            stack.append(len(page.containers) - 1)
    add(source[at:])
    return page


def container_scores(page: Page) -> dict[str, float]:
    """By path, the share of the page's prose that its containers hold, more for articles and with the main heading."""
    totals = [c.prose for c in page.containers]
    headings = [c.heading and not c.left_out for c in page.containers]
    for i in range(len(totals) - 1, 0, -1):
        totals[page.containers[i].parent] += totals[i]
        headings[page.containers[i].parent] |= headings[i]
    scores: dict[str, float] = {}
    for container, prose, heading in zip(page.containers, totals, headings):
        if prose and prose >= LEAST_SHARE * totals[0]:
            score = prose / totals[0] * container.bonus + HEADING_BONUS * heading
            scores[container.path] = scores.get(container.path, 0) + score
    return scores


def text_at(page: Page, path: str | None) -> str:
    """The text of all containers with this path, white space turned into single spaces."""
    inside = [False] * len(page.containers)
    for i, container in enumerate(page.containers):
        inside[i] = container.path == path or container.parent >= 0 and inside[container.parent]
    return " ".join("".join(piece for i, piece in page.pieces if inside[i]).split())


def main_text(source: str | None, elected: str | None) -> str:
    """The text at the host's elected path, or else in the page's own best container; empty if there is none."""
    page = read_page(source or "")
    if text := text_at(page, elected):
        return text
    scores = container_scores(page)
    best = [path for path in scores if scores[path] >= NEARLY_BEST * max(scores.values())]
    return text_at(page, max(best, key=lambda path: (path.count("/"), scores[path], path))) if best else ""


def elect_paths(pages: DataFrame) -> DataFrame:
    """``(host, path)``: for each host the innermost of the paths that its pages vote for most."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in text_slices(batch.column(1)):
                votes: dict[tuple, float] = {}
                for host, source in zip(batch.column(0)[start:end].to_pylist(), batch.column(1)[start:end].to_pylist()):
                    for path, score in container_scores(read_page(source or "")).items():
                        votes[host, path] = votes.get((host, path), 0) + score
                yield pa.RecordBatch.from_arrays(
                    [pa.array([h for h, _ in votes], pa.string()), pa.array([p for _, p in votes], pa.string()),
                     pa.array(votes.values(), pa.float64())], ["host", "path", "score"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    # Rounded, as the order of a sum's parts changes its last digits.
    summed = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    depth = F.size(F.split("path", "/"))
    return (summed.withColumn("top", F.max("score").over(Window.partitionBy("host")))
            .where(F.col("score") >= NEARLY_BEST * F.col("top"))
            .groupBy("host").agg(F.max(F.struct(depth, "score", "path")).alias("best")).select("host", F.col("best.path").alias("path")))


def extract_text(pages: DataFrame) -> DataFrame:
    """Rows ``(page, text)``: every row of ``pages(url, html, ...)`` as a struct, and its article's text.

    Blocks are joined by one space.  A page without html or prose has an empty
    text.  Pages without a host in their url, or without a url, vote together.
    """
    host = F.coalesce(F.regexp_extract(F.lower(pages["url"]), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))
    elected = small_side(elect_paths(pages.select(host.alias("host"), pages["html"].alias("html"))))
    source = (pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), host.alias("host"))
              .join(elected, "host", "left").select("page", "path"))
    position = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column(0).field(position)
            for start, end in text_slices(sources):
                texts = [main_text(s, p) for s, p in zip(sources[start:end].to_pylist(), batch.column(1)[start:end].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), pa.array(texts, pa.string())], ["page", "text"])

    return source.mapInArrow(run, T.StructType([source.schema["page"], T.StructField("text", T.StringType())]))
