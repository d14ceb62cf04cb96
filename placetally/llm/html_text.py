"""Main text of web pages, by comparing each page with its nearest neighbour on the site.

Pages of a host are put in order of their URL path. A page's text lines are
aligned with its neighbour's by their longest common subsequence, and lines
that both show are page furniture: they are deleted. Copies of a page share its
text too, so the neighbour is the nearest page that isn't one. Where a page
marks articles, their lines are aligned with those of its neighbour's articles:
an article that both show in full, like a teaser on every page, is furniture,
and any other keeps all its lines, as two stories may well share some. Parts
marked as menus, adverts and the like are never text.
"""

from __future__ import annotations

import html
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from placetally.llm.tables import saved, shuffle_partitions

TEXTS = ArrayType(StringType())
ARTICLE = {"article", "main"}
FURNITURE = {
    "head", "script", "style", "noscript", "template", "iframe", "svg", "nav", "footer", "aside", "form", "button",
    "select", "textarea", "dialog",
}
RAW = "script|style|textarea|title|iframe|noscript|template"
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "area", "base", "col", "embed", "source", "track"}
# What follows may end an element without its end tag; any block ends a paragraph.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}
# Classes and roles of furniture; an id names what a part is about as often as what it is.
LABELS = regex.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    regex.IGNORECASE,
)
VALUES = r"""(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+"""  # a quote only opens a value right after its equals sign
TOKEN = regex.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?P<raw>{RAW})\b{VALUES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9-]*)(?P<attributes>{VALUES})(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    regex.IGNORECASE | regex.DOTALL,
)
ATTRIBUTE = regex.compile(r"\b(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", regex.IGNORECASE)


class OpenElements(list):
    """Names of the elements that are open at a place in a page, outermost first."""

    def __init__(self) -> None:
        self.times: Counter[str] = Counter()
        self.articles: list[tuple[int, int]] = []  # number and place of those that are open
        self.seen = 0

    def open(self, name: str) -> None:
        if name in ARTICLE:
            self.seen += 1
            self.articles.append((self.seen, len(self)))
        self.append(name)
        self.times[name] += 1

    def article(self) -> int:
        """The number of the innermost article that is open."""
        while self.articles[-1][1] >= len(self):
            self.articles.pop()
        return self.articles[-1][0]

    def close(self, size: int) -> None:
        while len(self) > size:
            self.times[self.pop()] -= 1

    def end(self, name: str) -> None:
        """An end tag closes what is open inside its element, too; without such an element it does nothing."""
        if self.times[name]:
            while self.times[name]:
                last = self.pop()
                self.times[last] -= 1
                if last == name:
                    break

    def make_way(self, name: str) -> None:
        """Close the elements that the start of a block ends."""
        while self:
            size = len(self)
            while size and self[size - 1] in INLINE:
                size -= 1
            if not size or not (self[size - 1] == "p" or name in ENDED_BY.get(self[size - 1], ())):
                return
            self.close(size - 1)


def text_lines(page: str) -> tuple[list[str], list[str]]:
    """The text blocks inside the page's articles, and those of the rest that aren't marked as furniture."""
    return text_parts(page)[:2]


def text_parts(page: str) -> tuple[list[str], list[str], list[int]]:
    """The lines of :func:`text_lines`, and for each one inside an article the number of the innermost.

    A block ends where a block element begins or ends; white space in it is
    one space. End tags that HTML leaves out are filled in, so a hidden part
    ends with its element, and with the article at the latest. A page that
    breaks off counts up to there.
    """
    inside: list[str] = []
    rest: list[str] = []
    numbers: list[int] = []
    parts: list[str] = []
    elements = OpenElements()
    shown = None  # while a part is hidden, the number of elements around it

    def in_article() -> bool:
        return any(elements.times[name] for name in ARTICLE)

    def end_block() -> None:
        if parts and (line := " ".join(html.unescape("".join(parts)).split())):
            if in_article():
                inside.append(line)
                numbers.append(elements.article())
            else:
                rest.append(line)
        parts.clear()

    for token in TOKEN.finditer(page):
        if (text := token["text"]) is not None:
            if shown is None:
                parts.append(text)
            continue
        if (name := token["name"]) is None:
            continue
        name, closing, inline = name.lower(), bool(token["close"]), name.lower() in INLINE
        if not inline and shown is None:
            end_block()
        if closing:
            elements.end(name)
        elif not inline:
            elements.make_way(name)
        if shown is not None and len(elements) <= shown:
            shown = None
        if closing:
            continue
        if name in VOID:
            if name == "br" and shown is None:
                parts.append(" ")
            continue
        marked = shown is None and (
            name in FURNITURE
            or name == "header" and not in_article()
            or any(LABELS.search(a or b or c) for a, b, c in ATTRIBUTE.findall(token["attributes"]))
        )
        if marked:
            shown = len(elements)
        if not inline or shown is not None:
            elements.open(name)
    end_block()
    return inside, rest, numbers


def unshared(lines: Sequence[str], other: Sequence[str]) -> list[str]:
    """``lines`` without those of a longest common subsequence with ``other``.

    Row ``i`` of the usual table is one number here: its bit ``j`` is 0 where
    the subsequence of the first ``i`` lines and the first ``j + 1`` others is
    longer than that without the last of them. One row comes from the one
    before in a few operations. Every so many rows one is kept, and those in
    between are worked out again on the way back, so memory stays small.
    """
    places: dict[str, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1

    def row_after(row: int, line: str) -> int:
        same = row & places.get(line, 0)
        return (row + same | row - same) & full

    step = max(1, int(len(lines) ** 0.5))
    marks = [full]
    row = full
    for i, line in enumerate(lines, 1):
        row = row_after(row, line)
        if i % step == 0:
            marks.append(row)
    kept, j = [], len(other)
    for block in range(len(lines) // step, -1, -1):
        rows = [marks[block]]
        for line in lines[block * step : (block + 1) * step]:
            rows.append(row_after(rows[-1], line))
        for i in range(len(rows) - 1, 0, -1):
            line, before = lines[block * step + i - 1], rows[i - 1]
            longer = ~rows[i] & ((1 << j) - 1)
            j = longer.bit_length()  # the first others that are needed for this length
            if j and (~before & ((1 << j) - 1)).bit_count() < longer.bit_count():
                j -= 1  # the line is matched with the last of them
            else:
                kept.append(line)
    return kept[::-1]


@F.pandas_udf(StructType([StructField("article", TEXTS), StructField("rest", TEXTS), StructField("numbers", ArrayType(IntegerType()))]))
def _lines(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        yield pd.DataFrame([text_parts(p or "") for p in pages], columns=["article", "rest", "numbers"])


def are_copies(lines: Sequence[int], chars: Sequence[int], other: Sequence[int], other_chars: Sequence[int]) -> bool:
    """Whether the lines that only one of two pages shows hold at most a fifth of their text.

    Lines count by their length: pages of one template share many short menu
    lines, copies share the long ones.
    """
    own, others = set(lines), set(other)
    apart = sum(n for line, n in zip(lines, chars, strict=True) if line not in others)
    apart += sum(n for line, n in zip(other, other_chars, strict=True) if line not in own)
    return 5 * apart <= sum(chars) + sum(other_chars)


@F.pandas_udf(BooleanType())
def _are_copies(lines: pd.Series, chars: pd.Series, other: pd.Series, other_chars: pd.Series) -> pd.Series:
    pairs = zip(lines, chars, other, other_chars, strict=True)
    return pd.Series([a is not None and b is not None and are_copies(a.tolist(), n.tolist(), b.tolist(), m.tolist())
                      for a, n, b, m in pairs], dtype=bool)


@F.pandas_udf(TEXTS)
def _unshared(lines: pd.Series, hashes: pd.Series, other: pd.Series) -> pd.Series:
    def kept(lines: Sequence[str], own: Sequence[int], other: Sequence[int] | None) -> list[str]:
        if other is None:
            return list(lines)
        text = dict(zip(own, lines, strict=True))
        return [text[line] for line in unshared(own, other)]

    return pd.Series([
        kept(a, h.tolist() if len(a) else [], None if b is None or not len(a) else b.tolist())
        for a, h, b in zip(lines, hashes, other, strict=True)
    ])


def own_articles(lines: Sequence[int], numbers: Sequence[int], other: Sequence[int]) -> set[int]:
    """Numbers of the articles with a line that ``other`` doesn't share, or of all if there is none."""
    left = Counter(unshared(lines, other))
    own = {number for line, number in zip(lines, numbers, strict=True) if left[line]}
    return own or set(numbers)


@F.pandas_udf(TEXTS)
def _own_articles(lines: pd.Series, numbers: pd.Series, hashes: pd.Series, other: pd.Series) -> pd.Series:
    def kept(lines: Sequence[str], numbers: Sequence[int], own: Sequence[int], other: Sequence[int] | None) -> list[str]:
        if other is None or not len(lines):
            return list(lines)
        chosen = own_articles(own.tolist(), numbers.tolist(), other.tolist())
        return [line for line, number in zip(lines, numbers, strict=True) if number in chosen]

    return pd.Series([kept(*page) for page in zip(lines, numbers, hashes, other, strict=True)])


def _copy(page: str, other: str) -> Column:
    plain = ~F.col(f"{page}.marked") & ~F.col(f"{other}.marked")
    return plain & (F.col(f"{page}.host") == F.col(f"{other}.host")) & _are_copies(
        f"{page}.hashes", f"{page}.chars", f"{other}.hashes", f"{other}.chars"
    )


def _compared(pages: DataFrame) -> DataFrame:
    """key and ``other``, the line hashes of the page to compare with, for those of ``pages`` without a marked article.

    ``pages`` has key, marked, hashes and chars. A page with a marked article
    shows its neighbours only the lines outside it, so it is nobody's copy.
    Pages in order of ``key`` fall into runs of copies. A page's neighbour is
    the first page after its run, or else the last before it. Runs may be long,
    so pages are dealt over blocks of the order, and only the pages at the ends
    of blocks and runs are passed from block to block.
    """
    spark = pages.sparkSession
    dealt = saved(
        pages.dropDuplicates(["key"])
        .where(F.size("hashes") > 0)
        .repartitionByRange(max(2, 2 * shuffle_partitions(spark)), "key")
        .select("key", F.struct("key.host", "marked", "hashes", "chars").alias("page"), F.spark_partition_id().alias("block")),
        "page_lines",
    )
    down, up = Window.partitionBy("block").orderBy("key"), Window.partitionBy("block").orderBy(F.desc("key"))
    blocks_down, blocks_up = Window.orderBy("block"), Window.orderBy(F.desc("block"))  # one row a block

    edges = dealt.groupBy("block").agg(F.min_by("page", "key").alias("first"), F.max_by("page", "key").alias("last"))
    edges = edges.select("block", F.lag("last").over(blocks_down).alias("above"), F.lag("first").over(blocks_up).alias("below"))
    within = dealt.select("key", "page", "block", F.lag("page").over(down).alias("before"), F.lead("page").over(down).alias("after"))
    beside = within.join(F.broadcast(edges), "block").select(
        "key", "page", "block", F.coalesce("before", "above").alias("above"), F.coalesce("after", "below").alias("below")
    )
    runs = saved(
        beside.select(
            "key", "page", "block",
            (~F.coalesce(_copy("page", "above"), F.lit(False))).alias("starts"),
            (~F.coalesce(_copy("page", "below"), F.lit(False))).alias("ends"),
        ),
        "page_runs",
    )

    def latest(value: Column | str, order: Window) -> Column:
        return F.last(value, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))

    outer = runs.groupBy("block").agg(
        F.min_by("page", F.when(F.col("starts"), F.col("key"))).alias("start"),
        F.max_by("page", F.when(F.col("ends"), F.col("key"))).alias("end"),
    )
    outer = outer.select("block", latest("end", blocks_down).alias("above"), latest("start", blocks_up).alias("below"))
    nearest = runs.select(
        "key", "page", "block",
        latest(F.when(F.col("ends"), F.col("page")), down).alias("before"),
        latest(F.when(F.col("starts"), F.col("page")), up).alias("after"),
    )
    found = nearest.join(F.broadcast(outer), "block").select(
        "key", "page", F.coalesce("before", "above").alias("before"), F.coalesce("after", "below").alias("after")
    )

    def usable(other: str) -> Column:
        return (F.col(f"{other}.host") == F.col("page.host")) & ~_copy("page", other)

    other = F.when(usable("after"), F.col("after.hashes")).when(usable("before"), F.col("before.hashes"))
    return saved(found.where("NOT page.marked").select("key", other.alias("other")), "page_neighbours")


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of each row of ``pages`` (page_id, url, html), one block a line.

    The neighbour is the next page of the host in order of path and page_id
    that isn't a copy, or else the nearest one before; a page without any such
    page on its host keeps all its lines. Pages are copies when they share four
    fifths of their text. Pages with marked articles have their articles compared
    with each other, and drop those that the neighbour shows in full, unless
    none would be left. They show other pages the lines outside their articles;
    a page without such lines is no neighbour to those. A NULL url belongs to a host of its own name, a NULL
    or empty page has an empty text, and so has one without text. Repeated rows
    count as one page and have the same text. Other columns go.
    """
    site = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    read = pages.select(
        "page_id", "url", F.lower(F.regexp_extract(url, site, 1)).alias("host"), F.regexp_extract(url, site, 2).alias("path"),
        _lines("html").alias("lines"),
    ).select("page_id", "url", "host", "path", "lines.*")
    def hashes(lines: str) -> Column:
        return F.transform(lines, lambda line: F.xxhash64(line))

    read = read.withColumn("marked", F.size("article") > 0)
    read = read.withColumn("key", F.struct("host", "path", "page_id", "marked", F.xxhash64(hashes("rest"), hashes("article")).alias("lines")))
    lines = saved(read.select(
        "key", "marked", hashes("rest").alias("hashes"), F.transform("rest", F.length).alias("chars"),
        hashes("article").alias("article_hashes"), F.transform("article", F.length).alias("article_chars"),
    ), "page_hashes")
    others = _compared(lines.select("key", "marked", "hashes", "chars"))
    articles = _compared(lines.where("marked").select(
        "key", F.lit(False).alias("marked"), F.col("article_hashes").alias("hashes"), F.col("article_chars").alias("chars")
    ))

    # Lines outside the articles only serve the neighbours.
    own: Column = F.when(F.col("marked"), F.array().cast(TEXTS)).otherwise(F.col("rest"))
    compared = read.select("url", "key", "article", "numbers", own.alias("rest")).join(others.unionByName(articles), "key", "left")
    kept = compared.withColumns({"hashes": hashes("rest"), "article_hashes": hashes("article")}).withColumns({
        "kept": _unshared("rest", "hashes", "other"),
        "told": _own_articles("article", "numbers", "article_hashes", "other"),
    })
    return kept.select("key.page_id", "url", F.array_join(F.concat("told", "kept"), "\n").alias("text"))
