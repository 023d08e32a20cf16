"""The main text of web pages, by deducing the templates of each host.

Pages of one host come from templates.  A token (an element with the chain of
elements around it, or a block of text in its place) has an occurrence vector:
how often it occurs on each page.  Text that occurs as often as an element
around it, on most pages that have this element, is in one equivalence class
with it.  The classes nest as their elements do and make up the template:
their text is the template's own, like a slogan or a menu entry, and what
fills the slots between is the page's own.  As vectors are compared only on
the pages that share an element, or the frame of the whole page, each layout
of a host has its own template and odd pages void none.

Of the slots, those of menus, adverts, comments and the like are left out,
unless they hold what the page is about.  Where an article holds more of the
page's own text than any slot beside it, only articles are taken.

Vectors are compared by counting pages, so they are added up before any
shuffle and no host has to fit into one task.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Set
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.sources.scratch import stored

#: Different pages that must have a text before it counts as template.
LEAST_PAGES = 3
#: Share of the pages with an element that must have a text of its class.
MOST_PAGES = 0.75
#: Browsers nest elements no deeper than this.
DEEPEST = 512

#: Comments, elements whose content is no text, tags and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][\w:-]*)([^>]*)>"
    r"|<[!?][^>]*>", re.S | re.I)

#: Elements that only style text; all others begin a new block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark "
             "q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements of running text, which differ between pages of one frame.
FLOW = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tbody tr blockquote pre figure hr center".split()) | INLINE

LEFT_OUT = set("nav footer aside button head dialog menu".split())
ROLES = set("navigation banner complementary contentinfo search dialog alert menu".split())

#: Words of a class or id that mark a part as no main text.
SIDE_WORDS = set(
    "ad ads adv advert adverts advertisement promo promotion sponsor sponsored cookie cookies "
    "gdpr newsletter subscribe subscription signup login sidebar nav "
    "navbar navigation breadcrumb breadcrumbs popup modal pagination pager masthead".split())
#: Words that an article may also use for its own sections; there only lists of links are left out.
UNSURE_WORDS = set(
    "banner consent notice notices notification widget menu footer related recommended share sharing "
    "social overlay toolbar".split())
#: The same for what readers write, which is often longer than the story.
TALK_WORDS = set("comment comments disqus replies respond".split())
#: Names such as "has-sidebar" tell of other parts and count as one word.
WORDS = re.compile(r"\b(?:has|no|with)[-_][\w-]+|[a-z]+[-_](?:open|closed)\b|[A-Za-z][a-z]*|[A-Z]+")
ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")


@dataclass(slots=True)
class Element:
    """An element of a page; ``path`` is the same for equal chains of elements."""

    parent: int
    name: str
    path: int
    left_out: bool
    mark: str
    region: str


@dataclass(slots=True)
class Block:
    """A block of text, the number of the element it stands in, and its length with links counted little."""

    text: str
    at: int
    weight: float


def _hashed(path: int, text: str) -> int:
    key = path.to_bytes(8, "little", signed=True)
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8, key=key).digest(),
                          "little", signed=True)


@lru_cache(4096)
def _step(path: int, token: str) -> int:
    return _hashed(path, f"<{token}>")


@lru_cache(1024)
def _element(name: str, attributes: str) -> tuple[str, bool, str, str]:
    """Token of an element, whether it is left out, its mark as a side part, and the region it opens."""
    found: dict[str, str] = {}
    for k, v in ATTRIBUTE.findall(attributes):
        found.setdefault(k.lower(), v.strip("\"'"))
    words = {w.lower() for k in ("class", "id") for w in WORDS.findall(found.get(k, ""))}
    classes = [c for c in found.get("class", "").split() if not re.search(r"\d", c)]
    role = found.get("role", "").lower()
    mark = ""
    if name not in ("html", "body"):
        mark = "talk" if words & TALK_WORDS else "side" if words & SIDE_WORDS or name == "form" else (
            "unsure" if words & UNSURE_WORDS else "")
    region = next((r for r in ("main", "article") if r in (name, role)), "")
    return ".".join([name, *classes]), name in LEFT_OUT or "hidden" in found or role in ROLES, mark, region


def read_page(source: str) -> tuple[list[Element], list[Block]]:
    """Elements and blocks of text of a page, both in order."""
    elements = [Element(0, "", 0, False, "", "")]
    blocks: list[Block] = []
    open_ = [0]
    regions = [False]
    text: list[str] = []
    at = linked = 0
    in_link = False

    def close_block() -> None:
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append(Block(joined, open_[-1], max(len(joined) - 0.9 * linked, 0.1 * len(joined))))
        linked = 0

    for m in MARKUP.finditer(source):
        text.append(source[at:m.start()])
        linked += in_link * (m.start() - at)
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        end, attributes = m[2] or m[5], m[4] or m[7] or ""
        if name == "a":
            in_link = not end
        if name in INLINE:
            if name in ("br", "td", "th"):
                text.append(" ")
            if not attributes or end or name in VOID:
                if end and len(open_) > 1 and elements[open_[-1]].name == name:
                    close_block()
                    open_.pop()
                    regions.pop()
                continue
            if not any(_element(name, attributes)[1:3]):
                continue
        close_block()
        if end:
            for k in range(len(open_) - 1, 0, -1):
                if elements[open_[k]].name == name:
                    del open_[k:], regions[k:]
                    break
            continue
        if name in ("p", "li", "dt", "dd", "tr", "option") and elements[open_[-1]].name == name:
            open_.pop()  # such elements end where the next one begins
            regions.pop()
        if name in VOID or attributes.rstrip().endswith("/") or len(open_) > DEEPEST:
            continue
        token, left_out, mark, region = _element(name, attributes)
        around = elements[open_[-1]]
        left_out |= around.left_out or name == "header" and not regions[-1]
        elements.append(Element(open_[-1], name, _step(around.path, token), left_out, mark, region))
        open_.append(len(elements) - 1)
        regions.append(regions[-1] or bool(region))
    text.append(source[at:])
    close_block()
    return elements, [b for b in blocks if not elements[b.at].left_out]


def _chain(elements: list[Element], at: int) -> Iterator[int]:
    while at:
        yield at
        at = elements[at].parent


def class_members(source: str) -> tuple[int, set[tuple[int, int]]]:
    """What a page adds to the classes: pairs of an element's path and a text that occurs as often as it.

    An element is paired with itself, too.  The number in front is the same for
    pages with the same longest texts: copies of a page tell nothing of its template.
    """
    elements, blocks = read_page(source)
    longest = sorted({b.text for b in blocks}, key=lambda t: (-len(t), t))[:3]
    often = Counter(e.path for e in elements)
    depth = [0] * len(elements)
    outline = set()
    for i, e in enumerate(elements[1:], 1):
        depth[i] = depth[e.parent] + 1
        if depth[i] <= 3 and e.name not in FLOW:
            outline.add(e.path)
    frame = _hashed(1, " ".join(map(str, sorted(outline))))
    often[frame] = 1
    texts = Counter(_hashed(elements[b.at].path, b.text) for b in blocks)
    pairs = set()
    for b in blocks:
        token = _hashed(elements[b.at].path, b.text)
        for path in (frame, *(elements[i].path for i in _chain(elements, b.at))):
            pairs.add((path, path))
            if often[path] == texts[token]:
                pairs.add((path, token))
    return _hashed(2, "\n".join(longest)), pairs


def templates(pages: DataFrame) -> DataFrame:
    """Per ``host``: the ``tokens`` of all text that belongs to its templates.

    ``pages`` has ``host`` and ``html``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                out = [(p["host"], path, token, page) for p in batch.slice(row, 200).to_pylist()
                       for page, pairs in [class_members(p["html"])] for path, token in pairs]
                hosts, *numbers = zip(*out) if out else ((), (), (), ())
                yield pa.record_batch([pa.array(hosts, pa.string()), *(pa.array(n, pa.int64()) for n in numbers)],
                                      names=["host", "path", "token", "page"])

    found = pages.select("host", "html").mapInArrow(run, "host string, path long, token long, page long")
    counted = stored(found.groupBy("host", "path", "token").agg(
        F.count_distinct("page").alias("n")).where(F.col("n") >= LEAST_PAGES), "classes")
    elements = counted.where("path = token").select("host", "path", F.col("n").alias("all"))
    members = counted.where("path <> token").join(elements, ["host", "path"]).where(
        F.col("n") >= MOST_PAGES * F.col("all"))
    return members.groupBy("host").agg(F.collect_set("token").alias("tokens"))


def _marks(elements: list[Element], blocks: list[Block]) -> list[str]:
    """The mark of each element, without those of an article's own sections."""
    length, weight = [0.0] * len(elements), [0.0] * len(elements)
    for b in blocks:
        length[b.at] += len(b.text)
        weight[b.at] += b.weight
    for i in range(len(elements) - 1, 0, -1):
        length[elements[i].parent] += length[i]
        weight[elements[i].parent] += weight[i]
    marks, inside = [""] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        inside[i] = inside[e.parent] or e.region == "article"
        # A text that is half links weighs 0.55 of its length.
        own = e.mark == "unsure" and inside[e.parent] and weight[i] > 0.55 * length[i]
        marks[i] = "" if own else e.mark
    return marks


def _without_side_parts(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Leave out marked parts, but none that holds the page's article or most of its text."""
    marks = _marks(elements, blocks)
    talk = [False] * len(elements)
    held = [0.0] * len(elements)
    marked = [False] * len(elements)
    for i, e in enumerate(elements):
        talk[i] = talk[e.parent] or marks[i] == "talk"
        marked[i] = marked[e.parent] or bool(marks[i])
    whole = held.copy()
    has_article = any(not marked[b.at] and _region(elements, b, "article") for b in blocks)
    for b in blocks:
        whole[b.at] += b.weight
        # Beside an article, bare text in a marked element is an advert or the like, however long.
        if not (has_article and marks[b.at]):
            held[b.at] += b.weight
    total = sum(b.weight for b in blocks if not talk[b.at])
    side = [bool(m) for m in marks]
    for i in range(len(elements) - 1, 0, -1):
        e = elements[i]
        whole[e.parent] += whole[i]
        if marks[i] == "talk":
            side[i] = held[i] <= 9 * total
        elif marks[i]:
            side[i] = 2 * held[i] <= total
        if not side[i]:
            held[e.parent] += held[i]

    def kept() -> list[Block]:
        out = side.copy()
        for i, e in enumerate(elements):
            out[i] |= out[e.parent]
        return [b for b in blocks if not out[b.at]]

    articles = [i for i, e in enumerate(elements) if e.region and not side[i] and whole[i]]
    if articles:
        largest = max(articles, key=lambda i: whole[i])
        if whole[largest] >= _largest_slot(elements, [b for b in kept() if not _region(elements, b, "article")]):
            for i in _chain(elements, largest):
                side[i] = False
    return kept()


def _region(elements: list[Element], block: Block, region: str) -> int:
    """The outermost element of this region around a block, or 0."""
    return next((i for i in reversed([*_chain(elements, block.at)]) if elements[i].region == region), 0)


def _largest_slot(elements: list[Element], blocks: list[Block]) -> float:
    """Length of the text that the fullest element holds in its paragraphs."""
    slots: defaultdict[int, float] = defaultdict(float)
    for b in blocks:
        slots[elements[b.at].parent if elements[b.at].name in FLOW else b.at] += b.weight
    return max(slots.values(), default=0.0)


def _fullest(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Choose between articles and the slots beside them by the text that each holds."""
    in_main = [b for b in blocks if _region(elements, b, "main")]
    beside = [b for b in blocks if not _region(elements, b, "main")]
    has_main = bool(in_main) and sum(b.weight for b in in_main) >= _largest_slot(elements, beside)
    if has_main:
        blocks = in_main
    sizes: defaultdict[int, float] = defaultdict(float)
    for b in blocks:
        sizes[_region(elements, b, "article")] += b.weight
    sizes.pop(0, None)
    if not sizes:
        return blocks
    others = [b for b in blocks if not _region(elements, b, "article")]
    if max(sizes.values()) < _largest_slot(elements, others):
        return others
    return blocks if has_main else [b for b in blocks if _region(elements, b, "article")]


def page_text(source: str, template: Set[int] = frozenset()) -> str:
    """The main text of a page, given the tokens of its host's templates."""
    elements, blocks = read_page(source)
    own = [b for b in blocks if _hashed(elements[b.at].path, b.text) not in template] if template else blocks
    # A page that only has text of its template has no slots; then all of its text counts.
    chosen = _without_side_parts(elements, own) or _without_side_parts(elements, blocks)
    return "\n".join(b.text for b in _fullest(elements, chosen))


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (``page_id``, ``url``, ``html``): ``page_id``, ``url``, ``text``, ``n_chars``.

    White space inside a block is one space, blocks are joined by line ends.  A
    null page is empty, a null address is a host of its own; further columns
    are ignored and repeated rows repeat.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    found = stored(templates(pages), "templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, template = None, frozenset()
        for batch in batches:
            for row in range(0, batch.num_rows, 200):
                part = batch.slice(row, 200)
                texts = []
                for host, source, tokens in zip(*(part.column(k) for k in ("host", "html", "tokens"))):
                    if host != last:
                        last, template = host, frozenset(tokens.as_py() or ())
                    texts.append(page_text(source.as_py(), template))
                yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                      names=["page_id", "url", "text"])

    rows = pages.join(found, "host", "left").select("page_id", "url", "host", "html", "tokens")
    return rows.mapInArrow(run, "page_id long, url string, text string").withColumn(
        "n_chars", F.char_length("text").cast("long"))
