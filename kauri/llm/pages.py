"""Main text of web pages, with the help of their site's style tree.

The documents of all pages of a host are merged into one tree: elements at the same path with the same
tag and class names are one node. A node whose layout and texts hardly vary from page to page
carries little information, as menus, notices and banners do; entropy over the pages measures that.
Branches of low importance are cut from each page, and so are those that their tag or
class name gives away. What is left is the article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kauri.llm.storage import stored

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?][^>]*>|</?[a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[0-9A-Fa-f:.]+\]|[^/?#:\[\]]*)"
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

#: Elements without content, those that run on inside a line of text, and those that end a paragraph or item before them.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div section article main aside nav header footer body td blockquote".split())

#: Elements that never hold the article, and words in class names, ids and roles that mark such parts of a page.
NOISE_TAGS = frozenset("head nav footer aside form button select iframe object dialog menu".split())
NOISE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination pager popup promo promotion related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split()
)

#: Names with one of these words tell how a page is laid out, such as "no-sidebar" or "share-enabled"; they mark no noise.
STATES = frozenset("no not non without with has have enabled disabled hide hides toggled layout".split())

#: Elements with one of these as a whole name hold the article, whatever their other names.
ARTICLE_NAMES = frozenset("content article post entry main story".split())

#: A node is judged from this many pages on; below this importance it goes.
LEAST_PAGES, LEAST_IMPORTANCE = 8, 0.6

#: What the counts of a style node are about: its layouts, its texts, or the frames of the pages that hold it.
LAYOUT, TEXT, FRAME = 0, 1, 2

#: Node counts that one task adds up before it passes them on.
AT_ONCE = 200_000


def _signature(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's tag and names without digits, and whether they mark it as noise."""
    names = [name for found in NAMES.findall(attributes) for name in "".join(found).split()] if attributes else []
    words = [[w.lower() for w in re.findall(r"[^\W\d_]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name))] for name in names]
    marked = any(not NOISE_NAMES.isdisjoint(name) and STATES.isdisjoint(name) for name in words)
    noise = tag in NOISE_TAGS or marked and ARTICLE_NAMES.isdisjoint(names) or bool(HIDDEN.search(attributes))
    return ".".join([tag, *(word for name in words for word in name)]), noise


def page_blocks(html: str) -> tuple[list[tuple[tuple[int, ...], str, bool]], dict[int, list[str]]]:
    """A page's blocks of text in order, and every style node's children.

    Each block comes with the style nodes above it, which are hashes of paths, and with whether a tag or
    name gives it away as noise.
    """
    stack: list[tuple[str, int, bool]] = [("", 0, False)]
    blocks: list[tuple[tuple[int, ...], str, bool]] = []
    layout: dict[int, list[str]] = {}
    text: list[str] = []
    at, muted, inside = 0, "", 0  # ``muted`` is an inline element marked as noise, ``inside`` its depth

    def end_block() -> None:
        if text:
            words = unescape("".join(text)).split()
            if words:
                blocks.append((tuple(node for _, node, _ in stack[1:]), " ".join(words), stack[-1][2]))
            text.clear()

    for found in MARKUP.finditer(html):
        if found.start() > at and not muted:
            text.append(html[at : found.start()])
        at = found.end()
        if found[3] is None:
            continue
        tag, closing = found[3].lower(), bool(found[2])
        if tag in INLINE:
            if tag == "br":
                text.append(" ")
            elif tag == muted:
                inside += -1 if closing else 1
                muted = muted if inside else ""
            elif not muted and not closing and tag not in EMPTY and found[4] and _signature(tag, found[4])[1]:
                muted, inside = tag, 1
            continue
        end_block()
        muted = ""  # an element left open mutes no further than its block
        if closing:
            if tag == "p" or any(name == tag for name, *_ in stack):
                while len(stack) > 1 and any(name == tag for name, *_ in stack):
                    if stack.pop()[0] == tag:
                        break
            continue
        if stack[-1][0] == "p":
            stack.pop()
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in CLOSES.get(tag, ()):
                del stack[depth:]
                break
            if stack[depth][0] in SCOPES:
                break
        if tag in EMPTY:
            continue
        signature, noise = _signature(tag, found[4] or "")
        if tag == "header" and not any(name in ("article", "main") for name, *_ in stack):
            noise = True
        if tag in ("html", "body", "article", "main"):
            noise = False
        layout.setdefault(stack[-1][1], []).append(signature)
        node = xxhash.xxh64_intdigest(f"{stack[-1][1]}>{signature}".encode("utf-8", "replace")) >> 1
        stack.append((tag, node, noise or stack[-1][2]))
    if at < len(html) and not muted:
        text.append(html[at:])
    end_block()
    return blocks, layout


def page_frame(blocks: list[tuple[tuple[int, ...], str, bool]]) -> tuple[int, set[int]]:
    """The style nodes above a page's blocks that are not noise by name, and a hash of them that pages built alike share."""
    nodes = {node for above, _, marked in blocks if not marked for node in above}
    return xxhash.xxh64_intdigest(" ".join(map(str, sorted(nodes)))) >> 1, nodes


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), HOST, 1))


def _page_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many pages of a host each style node has each text, layout and frame; a page counts as much as its ``weight``."""
    counts: defaultdict[tuple[str, int, int, int], float] = defaultdict(float)

    def rows() -> pa.RecordBatch:
        host, node, kind, feature = zip(*counts, strict=True)
        out = pa.RecordBatch.from_pydict({"host": pa.array(host, pa.string()), "node": node, "kind": pa.array(kind, pa.int32()), "feature": feature, "pages": list(counts.values())})
        counts.clear()
        return out

    for batch in batches:
        for host, html, weight in zip(*(batch[name].to_pylist() for name in ("host", "html", "weight")), strict=True):
            blocks, layout = page_blocks(html)
            seen = {(host, node, TEXT, xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) >> 1) for nodes, text, _ in blocks for node in nodes}
            seen |= {(host, node, LAYOUT, xxhash.xxh64_intdigest(" ".join(parts).encode("utf-8", "replace")) >> 1) for node, parts in layout.items()}
            frame, framed = page_frame(blocks)
            seen |= {(host, node, FRAME, frame) for node in framed}
            for key in seen:
                counts[key] += weight
            if len(counts) >= AT_ONCE:
                yield rows()
    if counts:
        yield rows()


def noise_nodes(pages: DataFrame) -> DataFrame:
    """The style nodes of low importance in each page frame of a host: ``host``, ``frame``, ``nodes``.

    Pages of a host with the same HTML count as one, or else an article stored many times would look like a
    menu: each of c copies weighs 1 / c. A text found on d of a host's m pages has entropy log d / log m, and a node's content importance is
    1 less the mean over its different texts. Its presentation importance is the entropy of its
    layouts over the pages. A node counts as noise if both are low. Each list holds only nodes of its
    frame, so it is never longer than a page, however many nodes the host has.
    """
    sites = pages.select(host_of(F.col("url")).alias("host"), "html").filter("host <> '' and html <> ''").withColumn("page", F.xxhash64("html"))
    copies = stored(sites.groupBy("host", "page").count().filter("count > 1"), "page-copies")
    weighed = sites.join(copies, ["host", "page"], "left").select("host", "html", (1 / F.coalesce("count", F.lit(1))).alias("weight"))
    features = weighed.mapInArrow(_page_features, "host string, node long, kind int, feature long, pages double")
    features = stored(features.groupBy("host", "node", "kind", "feature").agg(F.round(F.sum("pages")).cast("long").alias("pages")), "style-features")
    is_text, is_layout = F.col("kind") == TEXT, F.col("kind") == LAYOUT
    nodes = features.filter(is_text | is_layout).groupBy("host", "node").agg(
        F.avg(F.when(is_text, F.log("pages"))).alias("spread"),
        F.sum(F.when(is_layout, F.col("pages"))).alias("laid_out"),
        F.sum(F.when(is_layout, F.col("pages") * F.log("pages"))).alias("weighted"),
        F.sum(F.when(is_text, F.col("pages"))).alias("texts"),
    )
    hosts = features.filter((F.col("node") == 0) & is_layout).groupBy("host").agg(F.sum("pages").alias("host_pages"))
    content = 1 - F.col("spread") / F.log("host_pages")
    presentation = F.coalesce((F.log("laid_out") - F.col("weighted") / F.col("laid_out")) / F.log("host_pages"), F.lit(0.0))
    common = (F.col("host_pages") >= LEAST_PAGES) & (F.coalesce("laid_out", "texts") >= LEAST_PAGES)
    low = nodes.join(hosts, "host").filter(common & F.col("spread").isNotNull()).filter(F.greatest(content, presentation) < LEAST_IMPORTANCE)
    low = stored(low.select("host", "node"), "style-low")
    frames = features.filter(F.col("kind") == FRAME).select("host", "node", F.col("feature").alias("frame"))
    return frames.join(low, ["host", "node"]).groupBy("host", "frame").agg(F.collect_list("node").alias("nodes"))


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text``, the article's blocks with an empty line between them.

    ``pages`` needs ``page_id``, ``url``, ``html``; other columns are ignored. Null and empty pages and pages
    without an article give an empty text. Pages without a readable address are judged by their own tags
    and names alone. Repeated rows are extracted one by one.
    """
    noise = stored(noise_nodes(pages), "style-noise")

    @F.pandas_udf("frame long, blocks array<struct<above: array<long>, text: string>>")
    def parsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for html in batches:
            frames, kept = [], []
            for page in html:
                blocks = page_blocks(page or "")[0]
                frames.append(page_frame(blocks)[0])
                kept.append([{"above": above, "text": text} for above, text, marked in blocks if not marked])
            yield pd.DataFrame({"frame": frames, "blocks": kept})

    known = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), parsed("html").alias("page")).select("page_id", "url", "host", "page.frame", "page.blocks")
    article = F.filter("blocks", lambda block: F.col("nodes").isNull() | ~F.arrays_overlap(block["above"], F.col("nodes")))
    return known.join(noise, ["host", "frame"], "left").select("page_id", "url", F.array_join(F.transform(article, lambda block: block["text"]), "\n\n").alias("text"))
