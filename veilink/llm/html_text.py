"""Main text of web pages: what is left without a site's template and without marked side matter.

A template repeats: its menus, banners and footers stand on many pages of a
host with the same content.  Every block element outside the article is
hashed with all it holds, Spark counts on how many pages of the host each
hash occurs, and elements that recur are deleted from the page.  Pages
without an article that have the same main text count as one, or a text found
under many addresses would itself be taken for template.  Elements
that say themselves that they are side matter (by tag, class, id or role) go
even where their content differs from page to page.  Articles are never
searched for templates: a passage that several articles share is text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from veilink.llm.arrays import other_columns
from veilink.llm.url_filter import url_parts
from veilink.sources.storage import shared_root, stored

MIN_PAGES = 10

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo br cite code data dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
# Elements that hold the main text; where a page has several kinds, only the last of these counts.
MAIN = {"main": 1, "article": 2}
# Elements whose content is never part of the text.
SIDE_TAGS = set(
    "aside button canvas datalist dialog footer form head iframe math menu nav noscript object script select style svg template textarea title".split()
)
# Words in the class, id or role of menus, notices, adverts, forms and reader comments.
SIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Boxes, and the words of a name that make one side matter inside an article too.
BOXES = {"div", "section", "ul", "ol"}
SIDE_BOX_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "comment", "comments", "disqus", "newsletter", "sponsored"}
# Words that name the box around side matter, as in "share-buttons".
BOX_WORDS = set("area bar block box button buttons container inner item items link links list panel posts section wrap wrapper".split())
# An element of these closes an open one of its kind.
SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_UNFINISHED = re.compile(r"<(?:[a-zA-Z/?][^<>]*|!(?:-(?!.*-->).*|[^<>-]*))?$", re.S)


def _is_side(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element says itself that it is side matter.

    Inside articles a whole name has to say so, not one word of it:
    "notice-period" is text.  Ids there are mostly link targets named after
    headings, so only those of plain boxes count.  Boxes of adverts, forms
    and reader comments are told by one word: "user-comments" is no text.
    """
    if tag in SIDE_TAGS:
        return True
    if tag in MAIN or tag in ("html", "body"):
        return False
    named = dict(attrs)
    if "hidden" in named or named.get("aria-hidden") == "true":
        return True
    if in_article and tag in BOXES:
        words = re.split(r"[^a-z]+", " ".join(named.get(k) or "" for k in ("class", "role", "id")).lower())
        if not SIDE_BOX_WORDS.isdisjoint(words):
            return True
    names = " ".join(named.get(k) or "" for k in ("class", "role")).lower().split()
    if not in_article or (tag == "div" and "section" not in names):
        names += (named.get("id") or "").lower().split()
    for name in names:
        words = set(re.split(r"[^a-z]+", name)) - {""}
        if not SIDE_WORDS.isdisjoint(words) and (not in_article or words <= SIDE_WORDS | BOX_WORDS):
            return True
    return False


def _number(content: str) -> int:
    return int.from_bytes(hashlib.blake2b(content.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


class PageText(HTMLParser):
    """Reads one page; ``hashes`` are those of its block elements outside articles, ``has_article`` says if it has any.
    Text outside an article counts only on pages without one.

    Elements whose hash is in ``template`` are deleted.  Broken markup is read
    as browsers do: an end tag closes all that is open inside its element.
    """

    def __init__(self, html: str, template: Collection[int] = (), hashing: bool = True):
        super().__init__(convert_charrefs=True)
        self.template = template
        self.hashing = hashing or bool(template)
        self.hashes: set[int] = set()
        self._main = 0  # the highest kind of main element so far, see MAIN
        self._open: list[tuple[str, bool, int, int, int]] = []  # tag, side matter, kind of main element around, first text, first content
        self._texts: list[tuple[str, int] | None] = []  # text and the kind around it; None: a block ends
        self._content: list[str] = []
        self.feed(_UNFINISHED.sub("", html))
        self.close()
        while self._open:
            self._end()

    @property
    def has_article(self) -> bool:
        return self._main > 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in SELF_CLOSING:
            for i in range(len(self._open) - 1, -1, -1):
                other = self._open[i][0]
                if other in SELF_CLOSING[tag]:
                    while len(self._open) > i:
                        self._end()
                elif other not in INLINE:
                    break
        side, main = self._open[-1][1:3] if self._open else (False, 0)
        self._main = max(self._main, MAIN.get(tag, 0))
        if tag not in INLINE:
            self._texts.append(None)
        elif tag == "br" and not side:
            self._texts.append((" ", main))
        if self.hashing and not main:
            self._content.append(f"<{tag}>")
        if tag not in VOID:
            head_only = tag == "header" and not main  # the header of a page, not that of an article
            self._open.append((tag, side or head_only or _is_side(tag, attrs, main > 0), max(main, MAIN.get(tag, 0)), len(self._texts), len(self._content)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if any(o[0] == tag for o in self._open):
            while self._open[-1][0] != tag:
                self._end()
            self._end()
        elif tag not in INLINE:
            self._texts.append(None)

    def handle_data(self, data: str) -> None:
        side, main = self._open[-1][1:3] if self._open else (False, 0)
        if not side:
            self._texts.append((data, main))
        if self.hashing and not main:
            self._content.append(data)

    def _end(self) -> None:
        tag, _, main, first, content = self._open.pop()
        if tag in INLINE:
            return
        if self.hashing and not main and tag not in ("html", "body", "head"):
            number = _number("\0".join(self._content[content - 1 :]))
            self.hashes.add(number)
            if number in self.template:
                del self._texts[first:]
        self._texts.append(None)

    def text(self) -> str:
        """The blocks in page order, one per line, white space inside each as one space."""
        blocks, block = [], []
        for part in [*self._texts, None]:
            if part is not None:
                block += [part[0]] if part[1] >= self._main else []
            elif block:
                blocks.append(" ".join("".join(block).split()))
                block = []
        return "\n".join(b for b in blocks if b)


def _parts(html: str | None) -> list[tuple[int, int | None]]:
    page = PageText(html or "")
    blocks = {} if page.has_article else {_number(b): len(b) for b in page.text().split("\n") if b}
    return [*((h, None) for h in page.hashes), *blocks.items()]


@F.arrow_udf(ArrayType(StructType().add("element", LongType()).add("chars", IntegerType())))
def page_parts(html: pa.Array) -> pa.Array:
    """Hashes of a page's block elements outside articles, each once; without an article also those of its text's blocks, with their length."""
    return pa.array([_parts(h.as_py()) for h in html], pa.list_(pa.struct([("element", pa.int64()), ("chars", pa.int32())])))


@F.pandas_udf(StringType())
def text_without(html: pd.Series, template: pd.Series) -> pd.Series:
    """Main text of a page from which the elements with these hashes are deleted."""
    return pd.Series([PageText(h or "", () if t is None else set(t), hashing=False).text() for h, t in zip(html, template)], dtype=object)


def _page_key(url: Column, html: Column) -> Column:
    return F.md5(F.concat_ws("\n", F.coalesce(url, F.lit("")), F.coalesce(html, F.lit(""))))


def _main_blocks(blocks: DataFrame, folder: str) -> DataFrame:
    """``main``, the block that stands for a page's main text: a long one that few other pages of the host have."""
    pages = stored(blocks.groupBy("host", "_page").count().groupBy("host").agg(F.count(F.lit(1)).alias("of")), "hosts", folder)
    spread = stored(blocks.groupBy("host", "element").agg(F.count(F.lit(1)).alias("on")), "blocks", folder)
    weighed = blocks.join(spread, ["host", "element"]).join(pages, "host")
    weight = F.struct(F.col("chars") * F.log1p(F.col("of") / F.col("on")), "element")
    return stored(weighed.groupBy("_page").agg(F.max_by("element", weight).alias("main")), "mains", folder)


def extract_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, url: str = "url", html: str = "html", folder: str | None = None
) -> DataFrame:
    """``pages`` without its html, plus ``text``: each page's main text (empty if none).

    A block element outside articles is template when it occurs with the same
    content on ``min_pages`` pages of the host or more, where pages without an
    article count once for each main text.  Rows that repeat count once and each
    get the text; null html is empty; pages without a host are
    counted together.  The recurring elements of each page are kept in
    ``folder``, by default in the session's shared storage.
    """
    spark = pages.sparkSession
    keyed = pages.withColumn("_page", _page_key(F.col(url), F.col(html)))
    host, _ = url_parts(F.col(url))
    elements = keyed.select("_page", F.xxhash64(host).alias("host"), F.inline(page_parts(html))).distinct()
    kept = f"{folder or shared_root(spark, 'templates')}"
    elements.write.parquet(f"{kept}/elements")
    parts = spark.read.parquet(f"{kept}/elements")
    elements = parts.where("chars IS NULL").drop("chars")
    beside = elements.join(_main_blocks(parts.where("chars IS NOT NULL"), kept), "_page", "left")
    count = F.count_if(F.col("main").isNull()) + F.count_distinct("main")
    recurring = beside.groupBy("host", "element").agg(count.alias("count")).where(F.col("count") >= min_pages).drop("count")
    recurring.write.parquet(f"{kept}/recurring")
    found = elements.join(spark.read.parquet(f"{kept}/recurring"), ["host", "element"]).groupBy("_page")
    found.agg(F.collect_set("element").alias("_template")).write.parquet(f"{kept}/pages")
    joined = keyed.join(spark.read.parquet(f"{kept}/pages"), "_page", "left")
    rest = other_columns(pages, html, "text")
    return joined.select(*rest, text_without(html, "_template").alias("text"))


def run_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
