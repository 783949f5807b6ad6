"""Main text of web pages by scoring the element tree.

Paragraphs pass points for their length and commas to the elements around them, fewer the
further up; an element's points shrink with the share of its text that is links. The best
element is kept with those siblings that score well enough; if it stands in an article or main
element that is not mostly links, that whole element is kept. Elements that never hold an
article's text (menus, forms, adverts, comments, ...), by tag or by class and id, are left
out before scoring. Unclosed and wrongly nested tags are read as browsers do in common cases.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup.
_RAW = frozenset("script style textarea title noscript iframe template svg object annotation".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img "
    "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msub msup msubsup munder mover munderover mstyle".split()
)
#: Elements without article text, by tag and by a word in their class, id or role.
_OTHER_TAGS = frozenset("nav aside footer form button select dialog menu head".split())
_OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice notices alert menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar comment comments disqus replies respond share sharing social related recommended newsletter subscribe signup login "
    "popup modal overlay widget pagination pager footer copyright search complementary contentinfo".split()
)
#: Left out too, unless they stand in an article, where they hold its title.
_PAGE_HEADS = frozenset("header masthead".split())
#: An opening tag ends an open element of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PARAGRAPHS = frozenset("p pre blockquote li td th dd dt h1 h2 h3 h4 h5 h6 figcaption".split())
_HEAD_START = {"article": 30.0, "main": 10.0}
_LEVELS = 4
_SIBLING_SHARE = 0.2
_MOST_LINKED = 0.5
_FEW_LINKS = 0.25
#: An element named like something else is the article's own if it holds most of the text and the
#: title, or nearly all of the text: its name then says what the page has or lacks beside it.
_MOST_TEXT, _NEARLY_ALL = 0.5, 0.8


class _Element:
    __slots__ = ("tag", "parent", "other", "named", "titled", "points", "length", "linked")

    def __init__(self, tag: str, parent: _Element | None, other: bool, named: bool):
        self.tag, self.parent, self.other = tag, parent, other
        # The innermost element from here up whose name says that it is no article text.
        self.named = self if named else parent.named if parent else None
        self.titled = False
        self.points = self.length = self.linked = 0.0


def _named_other(tag: str, attributes: str, inside_article: bool) -> bool:
    names = {word for values in _NAMES.findall(attributes) for word in _WORD.findall("".join(values).lower())} if "=" in attributes else set()
    if tag in ("article", "main", "body", "html"):
        return bool(names & {"comment", "comments", "reply", "replies"})
    return bool(names & _OTHER_NAMES) or not inside_article and (tag in _PAGE_HEADS or bool(names & _PAGE_HEADS))


def _own_blocks(blocks: list[tuple[_Element, str, int]]) -> list[tuple[_Element, str, int]]:
    """The blocks outside elements that are named like something else, and are."""
    held: dict[_Element, int] = {}
    for owner, text, _ in blocks:
        element = owner.named
        while element:
            held[element] = held.get(element, 0) + len(text)
            element = element.parent.named if element.parent else None
    total = sum(len(text) for _, text, _ in blocks)
    left_out = {e for e, length in held.items() if length <= total * (_MOST_TEXT if e.titled else _NEARLY_ALL)}

    def is_own(element: _Element | None) -> bool:
        while element and element not in left_out:
            element = element.parent.named if element.parent else None
        return element is None

    return [block for block in blocks if is_own(block[0].named)] if left_out else blocks


def _blocks(page: str) -> list[tuple[_Element, str, int]]:
    """Blocks of text in page order: the element, the text, and characters in links."""
    root = _Element("html", None, False, False)
    path, blocks, parts, linked, at = [root], [], [], 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        owner = next(e for e in reversed(path) if e.tag not in _INLINE)
        if text and not owner.other:
            blocks.append((owner, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not path[-1].other:
            parts.append(text)
            if any(e.tag == "a" for e in path[-3:]):
                linked += len(text)

    while match := _TAG.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        closing, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            add(" ")
        if tag not in _INLINE:
            end_block()
        if closing:
            for k in range(len(path) - 1, 0, -1):
                if path[k].tag == tag:
                    del path[k:]
                    break
                if tag in _INLINE and path[k].tag not in _INLINE:
                    break
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            ended = {"p"} if tag not in _INLINE else set()
            ended |= _ENDS.get(tag, set())
            for k in range(len(path) - 1, 0, -1):
                if path[k].tag in ended:
                    del path[k:]
                    break
                if path[k].tag not in _INLINE:
                    break
            parent = path[-1]
            inside = any(e.tag == "article" for e in path)
            path.append(_Element(tag, parent, parent.other or tag in _OTHER_TAGS, _named_other(tag, attributes, inside)))
            if tag in ("h1", "article", "main") and not path[-1].other:
                for element in path:
                    element.titled = True
    add(page[at:])
    end_block()
    return blocks


def _whole_around(best: _Element) -> _Element | None:
    """The outermost article around an element (or the element itself), or else the main part."""
    found, element = None, best
    while element:
        if element.tag in _HEAD_START and element.linked < _MOST_LINKED * element.length and (element.tag == "article" or found is None):
            found = element
        element = element.parent
    return found


def main_text(page: str) -> str:
    """The article's blocks, each with single spaces, joined by empty lines; or nothing."""
    blocks = _own_blocks(_blocks(page))
    touched: dict[int, _Element] = {}
    for owner, text, linked in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3.0)
        element, level = (owner.parent if owner.tag in _PARAGRAPHS and owner.parent else owner), 0
        while element:
            if id(element) not in touched:
                touched[id(element)] = element
                element.points = _HEAD_START.get(element.tag, 0.0)
            if level < _LEVELS:
                element.points += points / (1, 2, 6, 9)[level]
            element.length += len(text)
            element.linked += linked
            element, level = element.parent, level + 1
    if not touched:
        return ""

    def score(element: _Element) -> float:
        return element.points * (1 - element.linked / element.length)

    best = max(touched.values(), key=score)
    least = max(score(best) * _SIBLING_SHARE, 3.0)
    whole = _whole_around(best)
    kept = {id(whole or best)}
    alone = best.tag == "article" or whole not in (None, best)
    around = best.parent
    if not alone and around and around.tag not in ("body", "html") and around.linked < _FEW_LINKS * around.length:
        # A title or paragraphs beside the best part: both belong to what holds them.
        alone = any(owner.tag in _PARAGRAPHS and owner.parent is around for owner, _, _ in blocks)
        kept = {id(around)} if alone else kept
    if not alone:
        kept |= {key for key, element in touched.items() if element.parent is best.parent and score(element) >= least}

    def belongs(owner: _Element, text: str, linked: int) -> bool:
        if owner.tag in _PARAGRAPHS and owner.parent is best.parent and not alone:
            return linked < _FEW_LINKS * len(text)
        element: _Element | None = owner
        while element:
            if id(element) in kept:
                return True
            element = element.parent
        return False

    return "\n\n".join(text for owner, text, linked in blocks if belongs(owner, text, linked))


@arrow_udf(StringType())
def page_main_text(pages: pa.Array) -> pa.Array:
    """Main text of each whole page; empty for a null page or one without an article."""
    return pa.array((main_text(page.as_py() or "") for page in pages), pa.string())


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", page_main_text("html").alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
