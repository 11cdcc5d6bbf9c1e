"""Main text of web pages, found by scoring the element tree.

Every paragraph earns points for its length and its commas, less the share of
it that is link text. The points go to the elements above it, fewer the
further up. The element with the most points is the article's container. What
stands beside it is kept with it: headings, and paragraphs and sections unless
most of their text is links.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never belong to the article.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog fieldset footer head header iframe input menu nav noscript object script select style svg template textarea title video".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("p pre blockquote li dd dt td th figcaption".split())
# Start tags that end an open paragraph or an open element of their own kind.
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
ENDS_ITSELF = frozenset("li dd dt td th tr option".split())

def _named(words: str) -> re.Pattern[str]:
    return re.compile(rf"(^|[\s_-])({words})($|[\s_-])", re.IGNORECASE)


# Words in class, id or role that mark page furniture.
FURNITURE = _named(
    r"ads?|advert\w*|breadcrumbs?|comments?|consent|cookies?|disqus|footer|modal|nav\w*|newsletter|popup|replies|respond|sidebar|signup|subscribe|toolbar"
)
# These may as well name what an article is about. So do forms: some pages stand in one as a whole.
DOUBTFUL = _named(r"banner|header|menu|notice|promo\w*|related|share|sharing|social|sponsor\w*|widget")
# A doubtful element stays if it holds so many times the text that stands outside such elements.
OUTWEIGHS = 3

MAX_LINK_SHARE = 0.5  # of what stands beside the container


class PageTree(HTMLParser):
    """Elements in page order with their parents, and the text blocks they hold."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.left_out, self.doubtful = ["html"], [-1], [False], [False]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []
        self.text: list[str] = []
        self.links = self.link_chars = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            self.blocks.append((self.open[-1], words, self.link_chars))
        self.text, self.link_chars = [], 0

    def _close_to(self, tags: frozenset[str] | set[str], stop: frozenset[str] | set[str] = frozenset()) -> None:
        """End the innermost open element of ``tags`` and all inside it, unless one of ``stop`` stands before it."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                self._end_block()
                del self.open[k:]
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        if tag in ENDS_PARAGRAPH:
            self._close_to({"p"}, {"td", "th", "button", "object"})
        elif tag in ENDS_ITSELF:
            self._close_to({tag}, {"ul", "ol", "dl", "table", "select"})
        self._end_block()
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        out = tag in LEFT_OUT or (tag not in ("html", "body", "article", "main") and bool(FURNITURE.search(named)))
        out |= tag == "article" and bool(re.search(r"\bcomment", named, re.IGNORECASE))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.left_out.append(out or self.left_out[self.open[-1]])
        self.doubtful.append(tag == "form" or (tag not in ("html", "body", "article", "main") and bool(DOUBTFUL.search(named))))
        self.open.append(len(self.tags) - 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self._close_to({tag})

    def handle_data(self, data: str) -> None:
        if not self.left_out[self.open[-1]]:
            self.text.append(data)
            if self.links:
                self.link_chars += len(data)


def drop_doubtful(page: PageTree) -> None:
    """Leave out the blocks of doubtful elements, but for an element that holds nearly all of the page's text."""
    while any(page.doubtful):
        # The innermost doubtful element around each element, or 0.
        within = [0] * len(page.tags)
        for k in range(1, len(within)):
            within[k] = k if page.doubtful[k] else within[page.parents[k]]
        chars, link_chars = [0] * len(within), [0] * len(within)
        for at, words, links in page.blocks:
            chars[within[at]] += len(words)
            link_chars[within[at]] += links
        most = max(range(len(chars)), key=chars.__getitem__)
        if most == 0 or chars[most] <= OUTWEIGHS * chars[0] or link_chars[most] > MAX_LINK_SHARE * chars[most]:
            page.blocks = [b for b in page.blocks if not within[b[0]]]
            return
        while most > 0:
            page.doubtful[most] = False
            most = page.parents[most]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line feeds between them; empty if there is no text."""
    page = PageTree(html or "")
    drop_doubtful(page)
    if not page.blocks:
        return ""
    scores = [0.0] * len(page.tags)
    for at, words, link_chars in page.blocks:
        points = (1 + words.count(",") + min(len(words) / 100, 3)) * max(0.0, 1 - link_chars / len(words))
        node, level = (page.parents[at] if page.tags[at] in PARAGRAPHS else at), 1
        while node > 0:
            scores[node] += points / level
            node, level = page.parents[node], level + 1
    best = max(range(len(scores)), key=scores.__getitem__)
    above = best
    while above > 0:  # a section's score can pass that of the article around it
        if page.tags[above] == "article":
            best = above
        above = page.parents[above]
    chars, link_chars = [0] * len(scores), [0] * len(scores)
    for at, words, links in page.blocks:
        while at >= 0:
            chars[at] += len(words)
            link_chars[at] += links
            at = page.parents[at]
    while page.tags[best] != "article" and best > 0 and chars[page.parents[best]] == chars[best]:
        best = page.parents[best]  # a wrapper, whose siblings are the container's
    around = page.parents[best]
    kept = [
        k == best or (page.parents[k] == around and (page.tags[k] in HEADINGS or link_chars[k] <= MAX_LINK_SHARE * chars[k]))
        for k in range(len(scores))
    ]
    for k in range(1, len(kept)):
        kept[k] |= kept[page.parents[k]]
    return "\n\n".join(
        words for at, words, links in page.blocks if kept[at] or (at == around and links <= MAX_LINK_SHARE * len(words))
    )


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with a column ``text``, the main text of the HTML in ``column``, in place of that column.

    Null and empty pages, and pages without text, give an empty string. A
    column already named ``text`` is replaced. Broken markup is read the way
    browsers do: unclosed paragraphs end where the next block starts.
    """
    kept = pages.drop(*{"text", column} - {column}).withColumn(column, F.col(column).cast("string"))
    others = [c for c in kept.columns if c != column]
    schema = kept.select(*others, F.lit("").alias("text")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(column).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in others], texts], [*others, "text"])

    return kept.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
