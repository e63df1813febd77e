"""Main text of web pages by scoring the element tree.

Each text block passes points for its length and commas to the elements around
it, less the share of its text that is link text. The element with the most
points holds the main text; siblings that score well or read like prose belong
to it too. Menus, notices, forms and similar parts are left out beforehand by
element name, role, class and id, unless they hold the article themselves.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.common import read_table

#: Elements whose content is raw text up to their own end tag.
RAW = "script|style|noscript|template|textarea|title|iframe|svg"
#: Elements that seldom hold main text.
LEFT_OUT = frozenset("head nav footer aside form button select dialog menu object audio video canvas".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math semantics annotation maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover".split()
)
#: Elements inside a line that stand apart from the text before them.
SPACED = frozenset("br annotation mtd".split())
#: Elements that a new block element of the given name closes when they are still open.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
#: Elements that are text themselves: their points go to what holds them.
PROSE = frozenset("p pre h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper than this are attached to the one at this depth, as browsers do.
DEEPEST = 256
#: A role, class or id that marks parts other than the main text; words for a place or a form may go with it.
_PLACE = "site|page|main|top|bottom|primary|secondary|area|list|box|bar|links?|buttons?|posts|form|section"
_ASIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|"
    r"disqus|footer|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|"
    r"promo\w*|related|replies|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|"
    r"tags|toolbar|widget)"
)
ASIDE_NAME = re.compile(rf"(?:(?:{_PLACE})[_-])*{_ASIDE}(?:[_-](?:{_PLACE}|{_ASIDE}))*", re.I)
#: Words that mark such a part whatever else its name holds.
STRONG_NAME = re.compile(r"(?:.*[_-])?(?:sidebar|banner|cookies?|consent)(?:[_-].*)?", re.I)
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-z][^\s/>]*)[^>]*(?:>|\Z)",
    re.I | re.S,
)
NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass(eq=False)
class Element:
    """An element of the page; ``aside`` says that its name marks it as not main text."""

    tag: str
    parent: Element | None
    aside: bool = False
    depth: int = 0
    points: float = 0.0
    letters: int = 0
    linked: int = 0


@dataclass
class Block:
    """A run of text between block borders, and the element that holds it."""

    holder: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _named_aside(tag: str, attrs: str, parent: Element) -> bool:
    if tag in LEFT_OUT:
        return True
    if tag == "header" and not _within(parent, ("article", "main")):
        return True
    if tag in ("html", "body", "main") or not attrs:
        return False
    names = " ".join(next(filter(None, m.groups()), "") for m in NAMING.finditer(attrs))
    return any(ASIDE_NAME.fullmatch(name) or STRONG_NAME.fullmatch(name) for name in names.split())


def _within(element: Element | None, tags: tuple[str, ...]) -> Element | None:
    found = None
    while element is not None:
        if element.tag in tags:
            found = element
        element = element.parent
    return found


def _blocks(page: str) -> list[Block]:
    """All text blocks in page order."""
    root = here = Element("", None)
    blocks, at, in_link = [Block(root)], 0, 0

    def add(piece: str) -> None:
        if piece:
            text = html.unescape(piece)
            blocks[-1].pieces.append(text)
            if in_link:
                blocks[-1].linked += len(text.strip())

    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link = int(not m["end"])
        if tag in INLINE:
            if tag in SPACED:
                add(" ")
            continue
        if m["end"] or m["end2"]:
            open_one = here
            while open_one is not root and open_one.tag != tag:
                open_one = open_one.parent
            if open_one is not root:
                here = open_one.parent
        elif tag not in VOID:
            # A paragraph ends where any block begins; list items and cells end where the next begins.
            while here.tag == "p" or here.tag in CLOSES.get(tag, ()):
                here = here.parent
            while here.depth >= DEEPEST:
                here = here.parent
            here = Element(tag, here, _named_aside(tag, m["attrs"] or "", here), here.depth + 1)
        blocks.append(Block(here))
        in_link = in_link if tag == "a" else 0
    add(page[at:])
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text]


def _outside_asides(blocks: list[Block]) -> list[Block]:
    """The blocks that no element named as an aside holds.

    The name does not count for an element that holds the article or most of the
    page's prose, such as a form around the whole page. Where an article stands
    outside all asides, those inside are comments or teasers and go with them.
    """
    asides, articles = [], []
    for block in blocks:
        around, article, element = [], 0, block.holder
        while element is not None:
            if element.aside:
                around.append(element)
            if element.tag == "article" and not article:
                article = element.depth
            element = element.parent
        asides.append(around)
        articles.append(article)
    clear = [4 * b.linked < len(b.text) for b in blocks]
    prose = [len(b.text) if c and len(b.text) > 80 else 0 for b, c in zip(blocks, clear)]
    # From the outside in: each turn looks at the outermost asides that are left.
    while not any(c and article and not around for c, article, around in zip(clear, articles, asides)):
        held: dict[Element, int] = {}
        wrappers = set()
        for around, article, c, size in zip(asides, articles, clear, prose):
            if around:
                held[around[-1]] = held.get(around[-1], 0) + size
                if c and article >= around[-1].depth:
                    wrappers.add(around[-1])
        wrappers.update(e for e, size in held.items() if 2 * size > sum(prose))
        if not wrappers:
            break
        for around in asides:
            if around and around[-1] in wrappers:
                around.pop()
    return [b for b, around in zip(blocks, asides) if not around]


def _score(blocks: list[Block]) -> list[Element]:
    """Pass each block's points upwards: in full to its container, then ever less."""
    scored: dict[int, Element] = {}
    for block in blocks:
        size = len(block.text)
        clear = 1 - min(1.0, block.linked / size)
        points = (1 + block.text.count(",") + min(size / 100, 3)) * clear
        holder, level = block.holder, 0
        if holder.tag in PROSE and holder.parent:
            holder = holder.parent
        while holder is not None:
            holder.letters += size
            holder.linked += min(size, block.linked)
            holder.points += points / (1, 2, 6, 9, 12)[level] if level < 5 else 0
            scored[id(holder)] = holder
            holder, level = holder.parent, level + 1
    for element in scored.values():
        element.points *= 1 - element.linked / element.letters
    return list(scored.values())


def main_text(page: str | None) -> str:
    """The main text of one page: its blocks, joined by empty lines."""
    blocks = _outside_asides(_blocks(page or ""))
    if not blocks:
        return ""
    elements = _score(blocks)
    best = max(elements, key=lambda e: e.points)
    # An article may be made of sections: all of it is main text.
    best = _within(best, ("article", "main")) or best
    kept = {id(best)}
    if best.tag not in ("article", "main"):
        for e in elements:
            prose = e.letters > 80 and e.linked < 0.25 * e.letters
            if e.parent is best.parent and (e.points >= 0.2 * best.points or prose):
                kept.add(id(e))

    beside = best.parent if len(kept) > 1 or best.tag not in ("article", "main") else None

    def inside(block: Block) -> bool:
        element = block.holder
        if beside is not None and element.parent is beside and element.tag in PROSE:
            return True
        while element is not None:
            if id(element) in kept:
                return True
            element = element.parent
        return False

    return "\n\n".join(b.text for b in blocks if inside(b))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page from its whole ``html``.

    A NULL or empty page, and one with nothing but menus and the like, gives an
    empty text. Each input row gives one result row with ``page_id`` and
    ``url`` as they were; other columns are ignored.
    """

    @F.pandas_udf("string")
    def text_of(page: pd.Series) -> pd.Series:
        return page.map(lambda x: main_text(x if isinstance(x, str) else None))

    found = pages.select("page_id", "url", text_of("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, location, "pages"))
