"""Main text of web pages: what a page declares as its article, less what it shares with its neighbours.

Pages of a host that lie next to each other by URL path are usually made from one template.  The text lines of a
page are aligned with those of its nearest neighbour by their longest common subsequence, and shared lines are
deleted.  Lines within a declared article are the page's own even if a neighbour quotes or copies them, so they are
protected; lines in elements that never hold an article (menus, footers, forms, adverts, ...) go even if no
neighbour has them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.text import slices
from stratum.session import scratch_path
from stratum.sources.tables import read_table

# A comment, an element whose content is no text, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|math|iframe|object|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements and class, id or role words that mark what is not the article.
CHROME = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
CHROME_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "contentinfo", "cookie",
    "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search",
    "share", "sidebar", "social", "sponsored", "subscribe", "widget",
}
OTHER, ARTICLE, DROPPED = range(3)


def text_lines(html: str) -> list[tuple[int, str]]:
    """The text blocks of a page in order, with white space collapsed, each with where it stands."""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    # Of the outermost element of each kind that is open: its name and how many of that name are open in it.
    dropped, article = ["", 0], ["", 0]

    def end_block() -> None:
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append((DROPPED if dropped[1] else ARTICLE if article[1] else OTHER, text))
        parts.clear()

    at = 0
    for tag in MARKUP.finditer(html):
        parts.append(html[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name, closes = tag[3].lower(), bool(tag[2])
        if name not in INLINE:
            end_block()
        if name in VOID:
            continue
        if closes:
            for held in (dropped, article):
                if held[1] and held[0] == name:
                    if held[1] == 1:
                        end_block()
                    held[1] -= 1
            continue
        words = {w for value in NAMED.findall(tag[4]) for w in re.split(r"[^a-z0-9]+", value.lower())} if tag[4] else set()
        for held, opens in (
            (dropped, name in CHROME or name == "header" and not article[1] or name not in ("html", "body") and words & CHROME_WORDS),
            (article, name in ("article", "main") or "main" in words),
        ):
            if held[1]:
                held[1] += held[0] == name
            elif opens:
                end_block()
                held[:] = [name, 1]
    parts.append(re.sub(r"<[a-zA-Z/!][^>]*\Z", "", html[at:]))  # a tag that the end of the page cuts off
    end_block()
    return lines


def shared_lines(page: list[int], other: list[int]) -> set[int]:
    """Positions in ``page`` of its longest common subsequence with ``other``.

    The n-th repeat of a line is aligned with its n-th repeat only, which keeps the work near the number of lines.
    """
    seen: Counter = Counter()
    where = {}
    for i, line in enumerate(other):
        where[line, seen[line]] = i
        seen[line] += 1
    seen.clear()
    tails, last, before = [], [], {}
    for i, line in enumerate(page):
        j = where.get((line, seen[line]))
        seen[line] += 1
        if j is not None:
            k = bisect_left(tails, j)
            before[i] = last[k - 1] if k else None
            tails[k : k + 1], last[k : k + 1] = [j], [i]
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def _frame(lines: list[tuple[int, str]]) -> list[int]:
    """Digests of the lines outside the article."""
    return [xxhash.xxh64_intdigest(text) - 2**63 for kind, text in lines if kind != ARTICLE]


def _frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        frames = [_frame(text_lines(html or "")) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_key", "host", "path")), pa.array(frames, pa.list_(pa.int64()))], ["page_key", "host", "path", "frame"])


def with_neighbours(spark: SparkSession, frames: DataFrame) -> DataFrame:
    """Each page's neighbours before and after it by path within its host.

    Pages are sorted into ranges first, so that a host with most of the pages is spread over many tasks; only the
    outermost pages of a range look for their neighbours in other ranges.
    """
    path = scratch_path(spark, "frames")
    frames.repartitionByRange("host", "path", "page_key").withColumn("part", F.spark_partition_id()).write.parquet(path)
    order, page = ("path", "page_key"), F.struct("path", "frame")
    near, far = Window.partitionBy("part", "host").orderBy(*order), Window.partitionBy("host").orderBy(*order)
    placed = spark.read.parquet(path).withColumns({"previous": F.lag(page).over(near), "next": F.lead(page).over(near)})
    outermost = F.col("previous").isNull() | F.col("next").isNull()
    edges = placed.where(outermost).withColumns({"previous": F.coalesce("previous", F.lag(page).over(far)), "next": F.coalesce("next", F.lead(page).over(far))})
    return placed.where(~outermost).union(edges).select("page_key", "previous", "next")


def _common(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _main_text(html: str, path: str, neighbours: list[dict]) -> tuple[str, int]:
    """The main text, and how many lines were deleted because the nearest neighbour has them too."""
    lines = text_lines(html)
    frame = _frame(lines)
    # A neighbour with all the same lines is a copy; it doesn't tell the template from the text.
    others = [n for n in neighbours if n and n["frame"] != frame]
    shared = shared_lines(frame, max(others, key=lambda n: _common(n["path"], path))["frame"]) if others else set()
    outside = [i for i, (kind, _) in enumerate(lines) if kind != ARTICLE]
    gone = {outside[i] for i in shared}
    declared = any(kind == ARTICLE for kind, _ in lines)
    keep = [text for i, (kind, text) in enumerate(lines) if kind == ARTICLE or not declared and kind == OTHER and i not in gone]
    return " ".join(keep), len(gone)


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The main text of every page of (``page_id``, ``url``, ``html``).

    Columns: ``page_id``, ``url``, ``text`` (empty if there is none, and for NULL pages), ``n_chars`` and
    ``n_shared`` (lines outside the article that the nearest page has too).  Pages without URL are one host.
    Repeated rows get equal results; other columns are ignored; an empty table gives no rows.
    """
    url = F.coalesce("url", F.lit(""))
    keyed = pages.select(
        "page_id",
        "url",
        "html",
        F.md5(F.concat_ws(" ", url, "html")).alias("page_key"),
        F.lower(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, r"^(?:[^:/?#]+://[^/?#]*)?([^?#]*)", 1).alias("path"),
    )
    frames = keyed.select("page_key", "host", "path", "html").mapInArrow(_frames, "page_key string, host string, path string, frame array<long>")
    neighbours = with_neighbours(spark, frames.dropDuplicates(["page_key"]))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = zip(*(batch.column(c).to_pylist() for c in ("html", "path", "previous", "next")))
            texts, shared = zip(*(_main_text(html or "", path, near) for html, path, *near in rows))
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64()), pa.array(shared, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars", "n_shared"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long, n_shared int"
    return keyed.join(neighbours, "page_key", "left").select("page_id", "url", "html", "path", "previous", "next").mapInArrow(extract, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return extract_main_text(spark, read_table(spark, folder, "pages"))
