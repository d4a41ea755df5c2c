"""Main text of web pages, by the names of their elements and the template that the pages of a host share.

Tags and pieces of text are tokens.  Each token has an occurrence vector: how
often it stands on each page of its host.  Tokens with equal vectors form an
equivalence class, and the classes found on every page are the host's template.
Nested on a page, the template's elements hold it together where authors left
others open.  Menus, notices, adverts, forms and the like are told by their tags
and class words and left out.  Text that all pages of a host share is left out
where it frames a page's own text, never within a marked article.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import BROADCAST_ROWS, saved
from tessera.llm.url_filter import canonical_parts
from tessera.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|svg|textarea|title|select|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?[a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?[a-z][^\s/>]*+)([^>]*+)>"
    r"|<[!?][^>]*+>", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements that never end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
ASIDE = frozenset("head nav footer aside form button menu dialog datalist audio video canvas map".split())
#: Words in class, id or role that name such parts.
ASIDE_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo banner menu nav navbar navigation breadcrumb "
                        "breadcrumbs sidebar complementary footer contentinfo cookie cookies consent gdpr notice notices notification popup modal "
                        "overlay newsletter subscribe subscription signup login share sharing social related recommended comment comments reply "
                        "replies respond disqus toolbar pagination pager search".split())
ARTICLE = frozenset(("article", "main"))
#: Elements that hold several blocks of text.
SECTIONS = frozenset("html body main article section div table ul ol dl blockquote center".split())


def parse(page: str) -> Iterator[tuple[str, str, str]]:
    """``(tag, names, "")`` for each tag, with class, id and role, and ``("", "", text)`` for text between tags."""
    at = 0
    for found in TOKEN.finditer(page):
        if found.start() > at:
            yield "", "", page[at: found.start()]
        at = found.end()
        tag = found[2] or found[4]
        if tag:
            attributes = found[3] or found[5] or ""
            names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)) if "=" in attributes else ""
            yield tag.lower(), names, ""
    if at < len(page):
        yield "", "", page[at:]


def _clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _signed(digest: int) -> int:
    return digest - (1 << 64) if digest >> 63 else digest


def _hash(kind: str, text: str) -> int:
    return _signed(xxhash.xxh64_intdigest(f"{kind}\n{text}"))


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and token of the task: its pages, and a digest of the occurrence vector on them."""
    for batch in batches:
        found: dict[tuple[str, int, bool], list[int]] = defaultdict(lambda: [0, 0])
        for row, host, page in zip(*(batch.column(i).to_pylist() for i in range(3))):
            counts = Counter((_hash("text", t), True) if not tag else (_hash(tag, names), False)
                             for tag, names, text in parse(page or "") if (t := _clean(text)) or tag)
            counts[0, False] = 1  # stands for the page itself
            for (token, is_text), n in counts.items():
                entry = found[host, token, is_text]
                entry[0] += 1
                entry[1] ^= xxhash.xxh64_intdigest(f"{row} {n}")
        keys = list(found)
        yield pa.RecordBatch.from_arrays([
            pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.int64()), pa.array([k[2] for k in keys], pa.bool_()),
            pa.array([v[0] for v in found.values()], pa.int64()), pa.array([_signed(v[1]) for v in found.values()], pa.int64())],
            ["host", "token", "is_text", "pages", "vector"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the tokens of the equivalence classes that cover all of a host's pages.

    ``pages`` has ``row`` (unique), ``host`` and ``html``.
    """
    tokens = pages.select("row", "host", "html").mapInArrow(_occurrences, "host string, token long, is_text boolean, pages long, vector long")
    tokens = tokens.groupBy("host", "token", "is_text").agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"))
    tokens = saved(tokens.where((F.col("pages") > 1) | (F.col("token") == 0)), "page-tokens")
    whole = tokens.where("token = 0 AND NOT is_text").select("host", F.col("pages").alias("all_pages"))
    covering = tokens.where("token != 0").join(whole, "host").where(F.col("pages") == F.col("all_pages"))
    classes = covering.groupBy("host", "vector").agg(F.collect_list("token").alias("members"))
    # a lone token is no class: an opening tag comes with its end, a notice with its frame
    return classes.where(F.size("members") > 1).groupBy("host").agg(F.flatten(F.collect_list("members")).alias("template"))


@dataclass
class Block:
    """A run of text without a break, and the elements around it."""

    text: str
    repeated: bool  # on all pages of the host
    section: int  # the nearest element that can hold several blocks
    named: int  # the nearest element with a word of ASIDE_WORDS, 0 for none
    in_article: bool


def article_blocks(blocks: list[Block], titled: set[int]) -> list[Block]:
    """The blocks of the article; ``titled`` has the named elements that hold an article or a main heading.

    A named element such as ``<div class="has-sidebar">`` may be the frame of
    the whole page.  It is taken for the article where no marked article lies
    outside such elements and it holds more text than they leave over.
    """
    plain = [b for b in blocks if not b.named]
    marked = [b for b in plain if b.in_article]
    if marked:
        return marked
    sizes: Counter[int] = Counter()
    for block in blocks:
        if not plain or block.named in titled:
            sizes[block.named] += len(block.text)
    sizes[0] = sum(len(b.text) for b in plain)
    largest = max(sizes, key=lambda named: (sizes[named], -named))
    framed = [b for b in blocks if b.named == largest]
    return [b for b in framed if b.in_article] or [b for b in blocks if b.named in (0, largest)]


def without_frame(blocks: list[Block]) -> list[Block]:
    """``blocks`` without the repeated ones before and after the page's own text, in sections that hold none of it.

    A marked article is kept whole.
    """
    own = [i for i, b in enumerate(blocks) if not b.repeated]
    if not own:
        return blocks
    sections = {blocks[i].section for i in own}
    return [b for i, b in enumerate(blocks) if b.in_article or own[0] <= i <= own[-1] or b.section in sections]


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The blocks of the article on one page, one to a line."""
    open_elements: list[tuple[str, bool, tuple[bool, bool, int, int]]] = []  # tag, of the template, state
    blocks: list[Block] = []
    titled: set[int] = set()
    parts: list[str] = []
    outside = (False, False, 0, 0)
    state = outside  # aside, within an article, named element, section
    count = 0

    def close_block() -> None:
        if parts:
            text = _clean("".join(parts))
            if text and not state[0]:
                blocks.append(Block(text, _hash("text", text) in template, state[3], state[2], state[1]))
            parts.clear()

    for tag, names, text in parse(page):
        if not tag:
            parts.append(text)
        elif tag == "br":
            parts.append(" ")
        elif tag[0] == "/":
            name = tag[1:]
            if name not in INLINE:
                close_block()
            fixed = _hash(tag, names) in template
            for i in range(len(open_elements) - 1, -1, -1):
                if open_elements[i][0] == name:
                    if name not in INLINE or i == len(open_elements) - 1:
                        del open_elements[i:]
                    break
                if open_elements[i][1] and not fixed:
                    break  # a stray end tag closes nothing outside its slot
            state = open_elements[-1][2] if open_elements else outside
        elif tag not in VOID:
            if tag not in INLINE:
                close_block()
            count += 1
            aside, within, named, section = state
            within = within or tag in ARTICLE
            aside = aside or tag in ASIDE or (tag == "header" and not within)
            if tag == "main":
                named = 0  # a page has one, and it holds the article
            elif names and tag not in INLINE and tag not in ("html", "body", "article") and not ASIDE_WORDS.isdisjoint(w.lower() for w in WORD.findall(names)):
                named = count
            if tag in ARTICLE or tag == "h1":
                titled.add(named)
            state = (aside, within, named, count if tag in SECTIONS else section)
            open_elements.append((tag, _hash(tag, names) in template, state))
        elif tag == "hr":
            close_block()
    close_block()
    return "\n".join(b.text for b in without_frame(article_blocks(blocks, titled)))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[tuple, frozenset[int]] = {}
    for batch in batches:
        texts = []
        for page, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            key = tuple(template or ())
            if key not in known:
                known.clear() if len(known) > 1000 else None
                known[key] = frozenset(key)
            texts.append(main_text(page or "", known[key]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                         ["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages(page_id, url, html)``.

    White space within a block becomes one space.  A null page has no text; one
    without a URL belongs to a host of its own name, the empty one.  Repeated
    rows are pages of their own.
    """
    host, _ = canonical_parts(F.col("url"))
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), "html").withColumn("host", host)
    templates = saved(host_templates(pages.withColumn("row", F.xxhash64("page_id", "url"))), "host-templates")
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_ROWS:
        templates = F.broadcast(templates)
    return pages.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, folder, "pages"))
