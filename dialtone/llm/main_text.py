"""The main text of web pages, by a style tree of each host.

The pages of one host are merged into a tree of containers: elements such as
``div`` or ``section`` under their parents, told apart by name and class.  For
each container the tree knows how varied its layout (the elements in it) and
its content (its own text) are over the host's pages, as entropies between 0
and 1.  Templates repeat themselves; the text of containers with little variety
is removed.  For hosts with few pages the variety of equal containers on all
hosts counts as well.

Some elements count for what they are: ``nav``, ``aside`` and the like are
always removed, and an ``article`` with most of a page's text is always
important; any other is judged like a ``div``.  A telling name, as of a
``div`` of class ``comments``, only weighs: readers' comments vary as much as
articles do, so the variety of a named container counts by the share of the
page's text that it holds.  Names never remove what holds the page's article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dialtone.sources.workspace import materialize

#: Containers less varied than this are removed.
MIN_IMPORTANCE = 0.6
#: The containers of all hosts weigh as much as this many pages of one host.
SHARED_PAGES = 10

#: Comments, tags and declarations. A quote opens a value only right after ``=``.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|<[!?/][^>]*>""", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Parts of a name with a digit number the element, so they differ from page to page.
_NUMBER = re.compile(r"[a-z]*\d[a-z\d]*")
_PART = re.compile(r"[a-z]+")
#: Elements whose content is skipped, up to the end of the page if the first ones are never closed.
_RAW = ("script", "style", "textarea", "title")
_SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in (*_RAW, "template", "noscript", "svg", "iframe", "select", "button")}

CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table figure details dialog menu".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr address figcaption caption thead tbody tfoot summary fieldset legend center".split())
#: Elements that never hold main text.
DROPPED = frozenset("head nav footer aside menu dialog".split())
KEPT = frozenset(("article", "main"))
#: What a container is by its place and names, from the least to the most important.
OUTSIDE, NAMED, OPEN, INSIDE, ARTICLE = range(5)
#: Words in a class, id or role that name a part other than the main text.
PARTS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer "
    "header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())


class Container:
    """An open element that can hold blocks."""

    __slots__ = ("tag", "key", "parent", "named", "role", "share", "size", "texts", "layout")

    def __init__(self, tag: str, attributes: str, parent: Container | None):
        names = " ".join(m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)).lower() if attributes else ""
        self.tag = tag
        self.key = f"{parent.key if parent else ''}/{tag}.{_NUMBER.sub('#', names)}" if names else f"{parent.key if parent else ''}/{tag}"
        self.parent = parent
        self.named = tag == "form" or (tag not in ("html", "body") and not PARTS.isdisjoint(_PART.findall(names)))
        within = parent.role if parent else OPEN
        if within == OUTSIDE or tag in DROPPED or (tag == "header" and within < INSIDE):
            self.role = OUTSIDE
        else:
            self.role = ARTICLE if tag in KEPT and not self.named else INSIDE if within >= INSIDE else OPEN
        #: Of the page's text outside dropped elements, the share in the named container around this one.
        self.share = 1.0
        self.size = 0
        self.texts: list[str] = []
        self.layout: list[str] = []


def _weigh_names(containers: list[Container]) -> None:
    """Find the element that holds the page's article and mark what lies in named containers, except for those around it."""
    for c in containers:
        c.size = sum(map(len, c.texts)) if c.role != OUTSIDE else 0
    for c in reversed(containers[1:]):
        c.parent.size += c.size
    holder = min((c for c in containers if c.role == ARTICLE and 2 * c.size >= containers[0].size > 0), key=lambda c: c.size, default=None)
    for c in containers[1:]:
        if c.role >= INSIDE and c is not holder:
            c.role = INSIDE if c.parent.role >= INSIDE else OPEN
    while holder:
        holder.named = False
        holder = holder.parent
    for c in containers[1:]:
        if c.role != OUTSIDE and c.named:
            c.role, c.share = NAMED, c.size / max(containers[0].size, 1)
        elif c.role != OUTSIDE and c.parent.role == NAMED:
            c.role, c.share = NAMED, c.parent.share


def page_blocks(page: str) -> tuple[list[tuple[Container, str]], list[Container]]:
    """The text blocks of a page with the container of each, and all containers.

    Character references are decoded and white space in a block becomes one
    space.  End tags that are missing or out of place close what they can.
    """
    root = Container("", "", None)
    open_ones, seen = [root], [root]
    blocks: list[tuple[Container, str]] = []
    run: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            blocks.append((open_ones[-1], text))
            open_ones[-1].texts.append(text)

    last = 0
    unclosed: set[str] = set()
    while m := _TOKEN.search(page, last):
        if m.start() > last:
            run.append(page[last:m.start()])
        last = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in _SKIPPED:
            if not m[1] and tag not in unclosed and not (tag == "svg" and m[3].endswith("/")):
                end = _SKIPPED[tag].search(page, last)
                if end or tag in _RAW:
                    last = end.end() if end else len(page)
                else:
                    unclosed.add(tag)
        elif tag == "br":
            run.append(" ")
        elif tag in BLOCKS or tag == "head":
            end_block()
            if tag not in CONTAINERS and tag != "head":
                if not m[1]:
                    open_ones[-1].layout.append(tag)
            elif m[1]:
                if any(c.tag == tag for c in open_ones[1:]):
                    while open_ones.pop().tag != tag:
                        pass
            else:
                open_ones[-1].layout.append(tag)
                open_ones.append(Container(tag, m[3], open_ones[-1]))
                seen.append(open_ones[-1])
    run.append(page[last:])
    end_block()
    _weigh_names(seen)
    return blocks, seen


def _page_digest(containers: list[Container]) -> int:
    """Equal for copies of a page: of its blocks outside dropped elements, those at least a quarter as long as the longest."""
    texts = [t for c in containers if c.role != OUTSIDE for t in c.texts]
    longest = max(map(len, texts), default=0)
    return xxh3_64_intdigest("\n".join(t for t in texts if 4 * len(t) >= longest)) >> 1


def main_text(page: str | None, unimportant: frozenset[str] | set[str]) -> str:
    """The blocks of a page that lie in no dropped element and directly in no unimportant container, joined by line feeds."""
    if not page:
        return ""
    blocks, _ = page_blocks(page)
    return "\n".join(text for c, text in blocks if c.role == ARTICLE or (c.role != OUTSIDE and c.key not in unimportant))


def _container_values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which layout and content each container has on which page, copies of a page being one."""
    columns = ["host", "container", "kind", "value", "page", "role", "share"]
    for batch in batches:
        found: dict[tuple, tuple[int, float]] = {}
        for host, page in zip(batch["host"], batch["html"]):
            containers = page_blocks(page)[1]
            digest = _page_digest(containers)
            for c in containers:
                if c.texts and c.role != OUTSIDE:
                    layout = [tag for k, tag in enumerate(c.layout) if not k or tag != c.layout[k - 1]]
                    found[host, c.key, "layout", xxh3_64_intdigest(" ".join(layout)) >> 1, digest] = c.role, c.share
                    found[host, c.key, "content", xxh3_64_intdigest("\n".join(c.texts)) >> 1, digest] = c.role, c.share
        yield pd.DataFrame([(*key, *weight) for key, weight in found.items()], columns=columns)


def style_tree(pages: DataFrame) -> DataFrame:
    """``host, container, importance`` of all containers with text of their own, from ``host, html``.

    Variety is entropy relative to its greatest possible value; a container is
    important if its layout or its content varies.  Copies of a page count as
    one page of their host, else a page copied often would look like a template.
    Containers inside an article have half of their importance from it.
    """
    values = pages.mapInPandas(
        _container_values, "host string, container string, kind string, value long, page long, role int, share double")
    once = values.groupBy("host", "container", "kind", "value", "page").agg(F.max("role").alias("role"), F.max("share").alias("share"))
    counts = materialize(pages.sparkSession, once.groupBy("host", "container", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"), F.max("role").alias("role"), F.sum("share").alias("share")), "main_text/counts")

    def variety(by: list[str]) -> DataFrame:
        rows = counts.groupBy(*by, "kind", "value").agg(
            F.sum("n").alias("n"), F.max("role").alias("role"), F.sum("share").alias("share")).groupBy(*by, "kind").agg(
            F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("nlogn"), F.max("role").alias("role"), F.sum("share").alias("share"))
        entropy = F.when(F.col("pages") > 1, 1 - F.col("nlogn") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
        return rows.groupBy(*by).agg(
            F.max("pages").alias("pages"), F.max(entropy).alias("variety"), F.max("role").alias("role"), F.max(F.col("share") / F.col("pages")).alias("share"))

    shared = variety(["container"]).select("container", F.col("variety").alias("shared"))
    own = variety(["host", "container"]).join(shared, "container")
    varied = (F.col("pages") * F.col("variety") + SHARED_PAGES * F.col("shared")) / (F.col("pages") + SHARED_PAGES)
    return own.select("host", "container", F.when(F.col("role") == ARTICLE, 1.0).when(F.col("role") == INSIDE, (1 + varied) / 2).when(
        F.col("role") == NAMED, varied * F.col("share")).otherwise(varied).alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``page_id, url, html``.

    A NULL or empty page, or one without main text, has the text ``''``.  Pages
    without a host in their ``url`` are judged together.  One row per input row.
    """
    spark = pages.sparkSession
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    poor = style_tree(pages.where("html IS NOT NULL").select("host", "html")).where(F.col("importance") < MIN_IMPORTANCE)
    # Written first, so that Spark knows its size and need not shuffle the pages to meet a small table.
    poor = materialize(spark, poor.groupBy("host").agg(F.collect_set("container").alias("unimportant")), "main_text/unimportant")

    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, poor_ones in batches:
            yield pd.Series([main_text(t, set() if p is None else set(p)) for t, p in zip(texts, poor_ones)], dtype=object)

    text = F.pandas_udf(extract, "string")("html", "unimportant")
    return pages.join(poor, "host", "left").select("page_id", "url", text.alias("text")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
