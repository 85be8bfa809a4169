"""Main text of web pages: element subtrees that recur across a host's pages are taken for its template and removed."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lakeingest.session import Scratch
from .url_filter import url_parts

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
_NAME = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
# Elements that end when a sibling of the same kind starts, as HTML lets authors leave out their end tags.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main menu nav ol optgroup option p pre section summary table tbody td tfoot th thead tr ul".split()
)
_RAW_END = {tag: re.compile(rf"</{tag}[^>]*>", re.I) for tag in _RAW}
_WORD = re.compile(r"[a-z0-9]+")
#: Elements that by their HTML meaning stand beside the article, whatever the host.
ASIDE = frozenset("head nav header footer aside form button select dialog menu".split()) | _RAW
#: Words that sites use in class, id and role names of what isn't the article.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer header menu modal nav navbar "
    "navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# First words of names that tell how a page is laid out ("no-sidebar"), and last words that only say where or how large something is ("social-links").
_LAYOUT = frozenset("has no with without".split())
_PARTS = frozenset("area bar block bottom box buttons container content form icons inner left links list right section slot text top wrap wrapper".split())

@dataclass
class Page:
    """A page's elements in page order, each with its parent, and its runs of text with the block they stand in."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    names: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    runs: list[tuple[int, int, str]] = field(default_factory=list)


def parse(source: str) -> Page:
    """Read a page. Missing and stray end tags are mended as browsers do; comments and raw-text elements have no text."""
    page, open_now, block, at = Page(), [0], 0, 0
    count = Counter()  # open elements by tag; a stray end tag isn't looked for
    last_end = source.rfind(">")

    def close(first: int) -> None:
        count.subtract(page.tags[i] for i in open_now[first:])
        del open_now[first:]

    while True:
        m, text_from = None, at
        while m is None and (at := source.find("<", at)) >= 0:
            m = _TAG.match(source, at) if at < last_end or source.startswith("<!--", at) else None
            at += 1
        text = source[text_from:m.start() if m else len(source)]
        if text:
            page.runs.append((open_now[-1], block, html.unescape(text)))
        if not m:
            return page
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        block += tag in _BLOCKS
        tags = page.tags
        if m[1]:
            if count[tag]:
                close(next(i for i in range(len(open_now) - 1, 0, -1) if tags[open_now[i]] == tag))
            continue
        if tag in _BLOCKS:  # a block ends an open paragraph, and with it the inline elements inside
            found = next((i for i in range(len(open_now) - 1, 0, -1) if tags[open_now[i]] in _BLOCKS), 0)
            if found and tags[open_now[found]] == "p":
                close(found)
        if tag in _SIBLINGS and tags[open_now[-1]] in _SIBLINGS[tag]:
            close(len(open_now) - 1)
        tags.append(tag)
        page.names.append(" ".join(n.strip("\"'") for n in _NAME.findall(m[3])).lower() if m[3] else "")
        page.parents.append(open_now[-1])
        if tag == "br":
            page.runs.append((open_now[-1], block, " "))
        elif tag in _RAW:
            end = _RAW_END[tag].search(source, at)
            at = end.end() if end else len(source)
        elif tag not in _VOID and not m[3].endswith("/"):
            open_now.append(len(tags) - 1)
            count[tag] += 1


def _one_line(text: str) -> str:
    return " ".join(text.split())


def named_aside(names: str, in_article: bool) -> bool:
    """Whether class, id and role names say that an element isn't part of the article.

    Within one, the word that says what the element is must do so: ``social-links`` are links to leave out, a ``social-policy`` is a section.
    """
    for name in names.split():
        words = _WORD.findall(name)
        if not words or words[0] in _LAYOUT:
            continue
        while in_article and len(words) > 1 and (words[-1] in _PARTS or words[-1].isdigit()):
            words.pop()
        if not ASIDE_NAMES.isdisjoint(words[-1:] if in_article else words):
            return True
    return False


def beside(page: Page) -> list[bool]:
    """For each element whether its tag or names set it, and all below it, beside the article.

    What holds the article isn't judged by its names, nor is a form around it or around most paragraphs of a page that
    marks no article, as some servers wrap whole pages. A header within an article holds its title.
    """
    n, tags = len(page.tags), page.tags
    around = {0, *(i for i, tag in enumerate(tags) if tag in ("body", "article", "main"))}
    for i in sorted(around, reverse=True):
        while i and page.parents[i] not in around:
            i = page.parents[i]
            around.add(i)
    if "form" in tags and "article" not in tags and "main" not in tags:
        paragraph, size = [False] * n, [0] * n
        for i in range(1, n):
            paragraph[i] = paragraph[page.parents[i]] or tags[i] == "p"
        for node, _, text in page.runs:
            size[node] += len(_one_line(text)) if paragraph[node] else 0
        for i in range(n - 1, 0, -1):
            size[page.parents[i]] += size[i]
        around.update(i for i in range(1, n) if tags[i] == "form" and 2 * size[i] > size[0])
    within, out = [False] * n, [False] * n
    for i in range(1, n):
        within[i] = within[page.parents[i]] or tags[page.parents[i]] == "article"
        kept = tags[i] == "form" and i in around or tags[i] == "header" and within[i]
        out[i] = tags[i] in ASIDE and not kept or i not in around and page.names[i] != "" and named_aside(page.names[i], within[i])
    return out


def outside(page: Page) -> tuple[list[bool], bool]:
    """For each element whether it stands wholly outside the article, and whether the page marks one.

    One ``article`` or ``main`` element must hold half of the page's text or more: smaller ones are teasers beside the article.
    """
    n = len(page.tags)
    inside = [t in ("article", "main") for t in page.tags]
    elements = [i for i, x in enumerate(inside) if x]
    for i in range(1, n):
        inside[i] |= inside[page.parents[i]]
    for i in range(n - 1, 0, -1):
        if inside[i]:
            inside[page.parents[i]] = True
    aside, size = beside(page), [0] * n
    for i in range(1, n):
        aside[i] |= aside[page.parents[i]]
    for node, _, text in page.runs:
        size[node] += 0 if aside[node] else len(_one_line(text))
    for i in range(n - 1, 0, -1):
        size[page.parents[i]] += size[i]
    marked = any(2 * size[i] >= size[0] for i in elements)
    if not marked:
        inside = [False] * n
    return [not x and i > 0 and page.tags[i] != "body" for i, x in enumerate(inside)], marked


def subtree_hashes(page: Page, content: bool) -> list[int]:
    """A hash per element of its tag, names and everything below it: the texts themselves, or only where texts stand."""
    below = [0] * len(page.tags)
    texts: dict[int, list[str]] = {}
    for node, _, text in page.runs:
        if text := _one_line(text):
            texts.setdefault(node, []).append(text if content else "")
    for i in range(len(page.tags) - 1, -1, -1):  # children come after their parents
        own = "\x00".join([page.tags[i], page.names[i], *texts.get(i, ())])
        below[i] = xxh64_intdigest(own, below[i])
        if i:
            below[page.parents[i]] = (below[page.parents[i]] * 1_000_003 + below[i]) & 0xFFFFFFFFFFFFFFFF
    return below


def template_candidates(page: Page) -> dict[int, int]:
    """Elements that may belong to a template, with the hash under which to count them.

    Around a marked article, a menu or advert keeps its form while its texts change, so elements are known by
    their form. Without one, the article itself is among them, and only equal texts tell a template.
    """
    out, marked = outside(page)
    hashes = subtree_hashes(page, content=not marked)
    return {i: hashes[i] - (1 << 63) for i, x in enumerate(out) if x and page.tags[i] not in _RAW}


def main_text(page: Page, template: set[int]) -> str:
    """The text left without the host's template and the elements that by their meaning aren't part of an article."""
    candidates = template_candidates(page) if template else {}
    gone = beside(page)
    for i in range(1, len(page.tags)):
        gone[i] |= gone[page.parents[i]] or candidates.get(i) in template
    blocks: dict[int, list[str]] = {}
    for node, block, text in page.runs:
        if not gone[node]:
            blocks.setdefault(block, []).append(text)
    return "\n".join(filter(None, (_one_line("".join(b)) for b in blocks.values())))


def extract_main_text(pages: DataFrame, min_pages: int = 5, min_share: float = 0.1) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Subtrees outside the article are hashed and counted per host; those on ``min_pages`` or more pages of the host, and on
    ``min_share`` of them, are its template and are deleted, together with elements that HTML or their class names mark as menus, headers, footers, sidebars,
    notices, adverts, forms or comments. What is left is decoded, white space in each block becomes one space, and blocks are
    joined by line feeds. Only hashes are counted, and each page gets back those of its own that recur, so a host of any
    size is spread over all tasks. Null and empty pages have an empty text; pages of a host with the same text count as one.
    """
    pages = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found, bodies = [], [], []
            for row, source in enumerate(batch.column(2)):
                page = parse(source.as_py() or "")
                own = {None, *template_candidates(page).values()}  # None counts the page itself
                rows += [row] * len(own)
                found += own
                bodies += [xxh64_intdigest(_one_line(" ".join(text for _, _, text in page.runs))) - (1 << 63)] * len(own)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(bodies, pa.int64()), pa.array(found, pa.int64())], ["page", "host", "body", "subtree"]
            )

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(parse(source.as_py() or ""), set(own.as_py() or ())) for source, own in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"]
            )

    scratch = Scratch(pages.sparkSession, "main-text")
    subtrees = scratch.store(pages.select("page", url_parts(F.col("url"))[0].alias("host"), "html").mapInArrow(hashed, "page long, host string, body long, subtree long").distinct())
    counts = subtrees.select("host", "subtree", "body").distinct().groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    hosts = counts.where("subtree IS NULL").select("host", F.col("count").alias("pages"))
    recurring = counts.where("subtree IS NOT NULL").join(hosts, "host").where(F.col("count") >= min_share * F.col("pages")).select("host", "subtree")
    template = subtrees.join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_set("subtree").alias("template"))
    return pages.join(template, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        extracted, "page_id long, url string, text string, n_chars long"
    )
