"""Main text of web pages by composite text density.

For every block of the page the density is its characters per tag, adjusted by
how much of it is link text. The block whose children have the largest sum of
densities is the core of the content. The least density on the path from there
to the body is the threshold at which blocks beside the path also belong to it.
An article or main element around the core is kept whole; in it, the threshold
only holds for blocks that are mostly links. On pages without one, parts built like
the core (the same element, and text blocks at least ``ALIKE`` times as long on
average) are further sections of the same article, and plain text beside the core
in the element that holds it introduces or ends it.

Parts that are never main text by their tag, role or class (menus, headers,
footers, sidebars, notices, adverts, forms, scripts, reader comments) are left
out before densities are computed, unless they wrap the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.tables import read_table

#: Elements whose content is no markup.
RAW_TEXT = "script|style|textarea|title|noscript|template|iframe|xmp"
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split())
#: Start tags that close an open paragraph.
CLOSES_P = BLOCKS - frozenset("body html tbody td tfoot th thead tr".split())
#: Start tags that close an open element of the listed kinds, up to the element that holds them.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
LEFT_OUT = frozenset("head nav footer aside form button select dialog menu search svg object audio video canvas".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold running text of an article rather than group parts of a page.
RUNNING_TEXT = frozenset("blockquote dl figure ol p pre table ul".split())
#: Least average length of the text blocks of a further section, as a share of that in the core.
ALIKE = 0.25
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Words of a class or id that mark a part beside the main text.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that make a name tell what is around or missing, as in "has-sidebar" and "no-comments".
ABOUT_OTHERS = frozenset("has no with without".split())
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW_TEXT})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S | re.I)


class Block:
    """A block element with what it and everything in it add up to."""

    __slots__ = ("beside", "children", "chars", "link_chars", "link_tags", "parent", "tag", "tags", "texts")

    def __init__(self, tag: str, parent: Block | None, beside: bool = False):
        self.tag, self.parent, self.beside = tag, parent, beside
        self.children: list[Block] = []
        self.texts: list[str | Block] = []
        self.chars = self.link_chars = self.tags = self.link_tags = 0


def _is_left_out(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_article:
        return True
    if not attributes or tag in ("body", "html", "article", "main"):
        return False
    values: dict[str, str] = {}
    for name, *value in ATTRIBUTE.findall(attributes):
        values.setdefault(name.lower(), "".join(value).strip().lower())
    if (values.get("hidden", "until-found") != "until-found" or values.get("aria-hidden") == "true"
            or LEFT_OUT_ROLES.intersection(values.get("role", "").split()[:1])):
        return True
    names = (set(re.split(r"[^a-z]+", name)) for key in ("class", "id") for name in values.get(key, "").split())
    return any(words & LEFT_OUT_NAMES and not words & ABOUT_OTHERS for words in names)


def parse(page: str) -> Block:
    """The tree of blocks, without the parts that are never main text."""
    root = Block("body", None)
    at, open_tags, links = root, [], 0
    position = 0

    def text(raw: str) -> None:
        if raw:
            words = html.unescape(raw)
            at.texts.append(words)
            size = len("".join(words.split()))
            at.chars += size
            at.link_chars += size * (links > 0)

    def close(index: int) -> None:
        nonlocal at, links
        for tag, block in reversed(open_tags[index:]):
            links -= tag == "a"
            if block:
                at = block.parent
        del open_tags[index:]

    def last(tags: set[str] | frozenset[str], within: set[str] | frozenset[str] = frozenset()) -> int:
        for i in range(len(open_tags) - 1, -1, -1):
            if open_tags[i][0] in tags:
                return i
            if open_tags[i][0] in within:
                break
        return -1

    for m in TOKEN.finditer(page):
        text(page[position:m.start()])
        position = m.end()
        end, tag, attributes = m.group(2), (m.group(3) or "").lower(), m.group(4) or ""
        if not tag:
            continue
        if end:
            if (i := last({tag}, frozenset() if tag in BLOCKS else BLOCKS)) >= 0:
                close(i)
            continue
        if tag in ("html", "body"):
            continue
        if open_tags and open_tags[0][0] == "head" and tag in BLOCKS:
            close(0)
        if tag in CLOSES_P and (i := last({"p"}, {"td", "th", "button", "object"})) >= 0:
            close(i)
        if tag in SIBLINGS and (i := last(*SIBLINGS[tag])) >= 0:
            close(i)
        at.tags += 1
        at.link_tags += tag == "a"
        if tag == "br":
            at.texts.append(" ")
        if tag in VOID or attributes.endswith("/") and tag not in BLOCKS and tag != "a":
            continue
        left_out = _is_left_out(tag, attributes, last({"article", "main"}) >= 0)
        block = None
        if tag in BLOCKS or left_out:
            block = Block(tag, at, left_out)
            at.children.append(block)
            at.texts.append(block)
            at = block
        open_tags.append((tag, block))
        links += tag == "a"
    text(page[position:])
    _leave_out(root)
    return root


def _walk(root: Block) -> list[Block]:
    """All blocks, each before its children."""
    out, stack = [], [root]
    while stack:
        out.append(block := stack.pop())
        stack.extend(reversed(block.children))
    return out


def _leave_out(root: Block) -> None:
    """Take the parts beside the main text out of the tree, but none that wraps the main text.

    That is one around a main element, around the longest article if all articles are in such parts
    and no more text is outside them, or, on pages without either, a form or named part with most of
    the unlinked text. An article elsewhere tells that a longer part, such as comments, is none.
    """
    blocks = _walk(root)
    plain = {id(b): b.chars - b.link_chars for b in blocks}
    inside: dict[int, bool] = {}
    outside = 0
    for b in blocks:
        inside[id(b)] = b.beside or b.parent is not None and inside[id(b.parent)]
        outside += 0 if inside[id(b)] else plain[id(b)]
    for b in reversed(blocks):
        if b.parent:
            plain[id(b.parent)] += plain[id(b)]
    articles = [b for b in blocks if b.tag in ("article", "main") and plain[id(b)]]
    wrapped = [b for b in articles if b.tag == "main"]
    if not wrapped and articles and all(inside[id(b)] for b in articles):
        longest = max(articles, key=lambda b: plain[id(b)])
        wrapped = [longest] if plain[id(longest)] >= outside else []
    if not wrapped and all(inside[id(b)] for b in articles):
        wrapped = [b for b in blocks if b.beside and (b.tag == "form" or b.tag not in LEFT_OUT | {"header"})
                   and 2 * plain[id(b)] > plain[id(root)]]
    around = {id(b) for b in wrapped}
    for b in reversed(blocks):
        if id(b) in around:
            b.beside = False
            around.add(id(b.parent))
    for b in {id(b.parent): b.parent for b in blocks if b.beside}.values():
        b.children = [c for c in b.children if not c.beside]
        b.texts = [t for t in b.texts if isinstance(t, str) or not t.beside]


def density(block: Block, link_share: float) -> float:
    """Characters per tag, scaled by a logarithm whose base grows with link text."""
    if not block.chars:
        return 0.0
    linked, tags, link_tags = max(block.link_chars, 1), max(block.tags, 1), max(block.link_tags, 1)
    plain = max(block.chars - block.link_chars, 1)
    base = math.log(block.chars / plain * block.link_chars + link_share * block.chars + math.e)
    ratio = block.chars / linked * tags / link_tags
    return block.chars / tags * math.log(max(ratio, 1.0) + 1) / math.log(base + 1)


def _text_lengths(blocks: list[Block]) -> dict[int, float]:
    """Average unlinked characters of the innermost text blocks in each block, without headings."""
    total = {id(b): (0, 0) for b in blocks}
    for b in reversed(blocks):
        if not b.children and b.chars and b.tag not in HEADINGS:
            total[id(b)] = (b.chars - b.link_chars, 1)
        if b.parent:
            chars, count = total[id(b.parent)]
            total[id(b.parent)] = (chars + total[id(b)][0], count + total[id(b)][1])
    return {key: chars / max(count, 1) for key, (chars, count) in total.items()}


def content_blocks(root: Block) -> tuple[set[int], set[int]]:
    """Identities of the topmost blocks of the main content, and of blocks in them that are no part of it."""
    blocks = _walk(root)
    for block in reversed(blocks):
        if block.parent:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(block.parent, name, getattr(block.parent, name) + getattr(block, name))
    share = root.link_chars / max(root.chars, 1)
    dense = {id(b): density(b, share) for b in blocks}
    core = max(blocks, key=lambda b: sum(dense[id(c)] for c in b.children))
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(dense[id(b)] for b in path)
    whole = max((i for i, b in enumerate(path) if b.tag in ("article", "main")), default=0)
    chosen, dropped = {id(path[whole])}, set()
    lengths = {} if whole else _text_lengths(blocks)

    def continues(c: Block, below: Block) -> bool:
        """Whether a part beside ``below``, which holds the core, is more of an article that no element marks."""
        if whole or path[0].tag in ("article", "main") or 2 * c.link_chars > c.chars:
            return False
        if c.tag in RUNNING_TEXT:
            return below is core and c.parent is not root
        return c.tag == below.tag and 0 < ALIKE * lengths[id(core)] <= lengths[id(c)]

    for i, (below, block) in enumerate(zip(path, path[1:], strict=False)):
        for c in block.children:
            belongs = c is below or dense[id(c)] >= threshold or c.tag in HEADINGS or continues(c, below)
            if i >= whole and belongs and c is not below:
                chosen.add(id(c))
            elif i < whole and not belongs and 2 * c.link_chars > c.chars:
                dropped.add(id(c))
    return chosen, dropped


def _texts(root: Block, chosen: set[int], dropped: set[int]) -> list[str]:
    """Texts of the blocks inside the chosen ones, without the dropped ones, in page order."""
    out: list[str] = []
    parts: list[str] = []

    def flush() -> None:
        line = " ".join("".join(parts).split())
        if line:
            out.append(line)
        parts.clear()

    stack: list[tuple[Block, bool, Iterator]] = [(root, id(root) in chosen, iter(root.texts))]
    while stack:
        _, inside, rest = stack[-1]
        part = next(rest, None)
        if part is None:
            flush()
            stack.pop()
        elif isinstance(part, Block):
            flush()
            if id(part) not in dropped:
                stack.append((part, inside or id(part) in chosen, iter(part.texts)))
        elif inside:
            parts.append(part)
    return out


def main_text(page: str | None) -> str:
    """The main text of a page: one line for each block; empty if there is none."""
    if not page:
        return ""
    root = parse(page)
    return "\n".join(_texts(root, *content_blocks(root)))


def page_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``, taken from the whole ``html``.

    Character references are decoded and white space within a block becomes one space. A null,
    empty or contentless page has an empty text. Repeated rows stay.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return page_texts(read_table(spark, tables_dir, "pages"))
