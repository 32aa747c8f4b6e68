"""The main text of web pages: the article without menus, adverts, notices, forms and comments.

Most pages say where their article stands, and then nothing in it is dropped for being common: quotes, licences and standing phrases
belong to articles too. Pages that do not say it are judged by their host. A host's pages share their menus, notices and footers
word for word, so long word sequences that stand on several pages of a host are boilerplate, and what is left of a page is its own.

To find them, the text around the articles is one stream of words per host, and all its suffixes are compared. Two suffixes whose
first words agree are neighbours in the sorted suffix array, so it is enough to bring equal beginnings together. Spark does that for
all hosts at once: no host, however many pages it has, must fit into one task. Texts that a host repeats as a whole are counted first
and enter only once.
"""

from __future__ import annotations

import hashlib
import html
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.tables import slices
from gatehouse.operators.joins import join_spread
from gatehouse.session import run_folder, ship_package

# Words that must agree for a repeated sequence; shorter texts must agree as a whole.
REPEATED_WORDS = 5
PAGES = 200

# A tag with its attributes; quotes may hide a `>`. Neither part looks beyond the next `<`, so the scan stays linear.
TAG = re.compile(r"""<(?:(!--)|[!?][^<>]*+>|(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^<>]*+)>)""")
LABELS = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# Elements whose content is no markup.
RAW = {name: re.compile(rf"</{name}\b[^>]*>?", re.IGNORECASE) for name in ("script", "style", "title", "textarea", "noscript", "template", "iframe")}
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that are closed by a tag of their own and may hold others.
CONTAINERS = frozenset(
    "div section article main nav header footer aside form ul ol dl menu table figure blockquote details dialog button select svg object fieldset".split()
)
NEVER_TEXT = frozenset("nav footer aside dialog menu button select svg object".split())
# Parts of class names, ids and roles that mark text around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs cookie cookies consent footer form header login menu modal nav navbar "
    "navigation newsletter notice notices popup promo promotion related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENTS = frozenset("comment comments disqus discussion replies respond".split())
NEGATIONS = frozenset("has have hide no not with without".split())

OPEN, AROUND_TEXT, NO_TEXT, MAIN, ARTICLE = range(5)


def marked(attributes: str) -> int:
    """What the labels of an element say about it: AROUND_TEXT, NO_TEXT for comments, or OPEN."""
    found = OPEN
    for value in LABELS.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = re.split(r"[-_]+", name)
            if parts[0] in NEGATIONS:
                continue
            if not COMMENTS.isdisjoint(parts):
                return NO_TEXT
            if not AROUND.isdisjoint(parts):
                found = AROUND_TEXT
    return found


def region_of(name: str, attributes: str, outer: int) -> int:
    """The region inside an element, given the one around it."""
    if outer == NO_TEXT:
        return NO_TEXT
    if name in ("article", "main"):
        return NO_TEXT if marked(attributes) == NO_TEXT else max(outer, ARTICLE if name == "article" else MAIN)
    inside = outer in (MAIN, ARTICLE)
    if name in NEVER_TEXT:
        return NO_TEXT
    # Some pages stand in one big form or a labelled box as a whole, so outside an article these can still hold one.
    said = AROUND_TEXT if name == "form" or (name == "header" and not inside) else marked(attributes) if name != "header" else OPEN
    if said == OPEN:
        return outer
    return NO_TEXT if inside else max(said, outer) if said == AROUND_TEXT else said


def blocks(page: str) -> list[tuple[int, str]]:
    """The page's blocks of text in order, each with the region it stands in."""
    found, pieces = [], []
    stack, opened, region, own = [], Counter(), OPEN, OPEN

    def close_block() -> None:
        nonlocal own
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((NO_TEXT if own == NO_TEXT or (own and region >= MAIN) else own or region, text))
        pieces.clear()
        own = OPEN

    at = 0
    while match := TAG.search(page, at):
        pieces.append(page[at : match.start()])
        at = match.end()
        comment, closing, name, attributes = match.groups()
        if comment:
            end = page.find("-->", at)
            at = len(page) if end < 0 else end + 3
            continue
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            continue
        if name == "br":
            pieces.append(" ")
            continue
        if name in RAW and not closing:
            end = RAW[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        close_block()
        if name not in CONTAINERS:
            own = OPEN if closing or not attributes else marked(attributes)
        elif not closing:
            stack.append((name, region))
            opened[name] += 1
            region = region_of(name, attributes, region)
        elif opened[name]:
            while True:
                last, region = stack.pop()
                opened[last] -= 1
                if last == name:
                    break
    pieces.append(page[at:])
    close_block()
    return found


def main_blocks(page: str) -> tuple[list[str] | None, list[str], list[str]]:
    """The article's blocks, or None where the page does not mark one; its unmarked blocks; and the text around them."""
    found = blocks(page)
    for wanted in (ARTICLE, MAIN):
        if any(region == wanted for region, _ in found):
            return [text for region, text in found if region == wanted], [], [text for region, text in found if region < MAIN]
    return None, [text for region, text in found if region == OPEN], [text for region, text in found if region != OPEN]


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, PAGES):
        texts, unmarked, around, keys, hosts = [], [], [], [], []
        for i, url, page in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), strict=True):
            article, own, other = main_blocks(page or "")
            texts.append("\n\n".join(article) if article is not None else None if own else "")
            unmarked.append(own)
            around.append(other)
            keys.append(hashlib.sha256(f"{i}\n{url}\n{page}".encode()).hexdigest())
            hosts.append(re.split(r"[/?#]", (url or "").partition("://")[2])[0].lower())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("page_id"),
                batch.column("url"),
                pa.array(texts, pa.string()),
                pa.array(keys, pa.string()),
                pa.array(hosts, pa.string()),
                pa.array(unmarked, pa.list_(pa.string())),
                pa.array(around, pa.list_(pa.string())),
            ],
            ["page_id", "url", "text", "page", "host", "unmarked", "around"],
        )


def _own_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block without the words that a repeated sequence covers."""
    for batch in batches:
        kept = []
        for text, starts in zip(batch.column("block").to_pylist(), batch.column("starts").to_pylist(), strict=True):
            words = text.split(" ")
            depth = np.zeros(len(words) + REPEATED_WORDS + 1, np.int64)
            np.add.at(depth, np.array(starts or [], np.int64), 1)
            np.add.at(depth, np.array(starts or [], np.int64) + REPEATED_WORDS, -1)
            kept.append(" ".join(w for w, d in zip(words, np.cumsum(depth).tolist(), strict=False) if not d))
        yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("place"), pa.array(kept, pa.string())], ["page", "place", "block"])


def _suffixes(texts: DataFrame) -> DataFrame:
    """(text_key, start, prefix): every suffix of each text by its first words, which carry the host in front."""
    words = F.split("block", " ")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - REPEATED_WORDS, F.lit(0)))
    first = F.concat_ws(" ", F.slice(words, F.col("start") + 1, REPEATED_WORDS))
    # A text that is shorter than a sequence only equals texts that are as short.
    end = F.when(F.size(words) < REPEATED_WORDS, "\n").otherwise("")
    return texts.withColumn("start", F.explode(starts)).withColumn("prefix", F.concat("host", F.lit("\n"), first, end)).drop("block")


def _judged_by_host(parsed: DataFrame) -> DataFrame:
    """(page, own_text) of the pages that do not mark their article."""
    text_key = F.sha2(F.concat("host", F.lit("\n"), "block"), 256)
    everything = parsed.select("page", "host", F.explode(F.concat("unmarked", "around")).alias("block"))
    once = everything.groupBy("host", "block").agg(F.min("page").alias("low"), F.max("page").alias("high"))
    repeated = (
        _suffixes(once).groupBy("prefix").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low <> high").select(F.col("prefix").alias("known"))
    )
    placed = parsed.filter("text is null").dropDuplicates(["page"]).select("page", "host", F.posexplode("unmarked").alias("place", "block"))
    placed = placed.withColumn("text_key", text_key)
    asked = _suffixes(placed.select("host", "block", "text_key").dropDuplicates(["text_key"]))
    covers = join_spread(asked, repeated, "prefix", "known", spread_by="text_key", how="left_semi").groupBy(F.col("text_key").alias("covered")).agg(F.collect_list("start").alias("starts"))
    left = join_spread(placed, covers, "text_key", "covered", spread_by="page").select("page", "place", "block", "starts")
    left = left.mapInArrow(_own_words, "page string, place int, block string").filter("block <> ''")
    text = F.concat_ws("\n\n", F.transform(F.array_sort(F.collect_list(F.struct("place", "block"))), lambda x: x["block"]))
    return left.groupBy("page").agg(text.alias("own_text"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Every page's `page_id`, `url` and `text`: its article's blocks in order, with an empty line between them.

    `pages` has `page_id`, `url` and `html`. Character references are decoded, white space within a block becomes one space, and
    line breaks are white space. If a page marks an article, or else a main part, its text is all that stands in it but menus,
    side notes, forms, adverts and comments. Otherwise it is the page's text without what its labels or its host's other pages
    show to be boilerplate. Null or empty pages and pages without such text get an empty text. Repeated rows and null ids are
    returned as given; pages without a host are judged together.
    """
    spark = pages.sparkSession
    ship_package(spark)
    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, url string, text string, page string, host string, unmarked array<string>, around array<string>"
    out = os.path.join(run_folder(spark, "main-text"), "parsed.parquet")
    pages.select("page_id", "url", "html").mapInArrow(_parse, schema).write.parquet(out)
    parsed = spark.read.parquet(out)
    marked_pages = parsed.filter("text is not null").select("page_id", "url", "text")
    others = parsed.filter("text is null").select("page_id", "url", "page").join(_judged_by_host(parsed), "page", "left")
    return marked_pages.unionByName(others.select("page_id", "url", F.coalesce("own_text", F.lit("")).alias("text")))
