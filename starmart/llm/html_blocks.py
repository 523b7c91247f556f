"""Text blocks of an HTML page with the elements around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select|button)\b
        .*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][\w:-]*)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>?
    |<[!?][^>]*>?
    |(?P<text>[^<]+|<)""",
    re.S | re.I | re.X,
)
_LABEL = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_ARTICLE = re.compile(r"/(?:article|main)(?=[./]|$)")

INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meta link "
    "q s samp small span strike strong sub sup time tt u var wbr".split()
)
BOILERPLATE_TAGS = frozenset("head nav footer aside form menu dialog".split())
# Words in an element's class, id or role that mark what stands around an article, if it holds none.
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disclaimer footer menu modal nav navbar navigation "
    "newsletter notice popup promo related search share sharing sidebar social sponsored subscribe "
    "widget".split()
)
# Whole classes and roles of the containers inside an article that hold adverts, comments and the like.
INSERT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo comment comments comment-list comment-section "
    "comments-area disqus_thread share sharing share-box share-buttons social social-share newsletter "
    "subscribe complementary".split()
)
INSERT_TAGS = frozenset("div section ul ol table".split())
_HOLDS_ONE = {"li": "ul ol", "td": "tr", "th": "tr", "tr": "table", "dt": "dl", "dd": "dl"}


@dataclass
class Block:
    """A stretch of text without a block boundary, white space made single spaces."""

    path: str
    text: str
    boilerplate: bool
    linked: int


@dataclass
class Page:
    """The blocks of a page in order, and how often each element path outside boilerplate starts."""

    blocks: list[Block] = field(default_factory=list)
    elements: dict[str, int] = field(default_factory=dict)


def in_article(path: str) -> bool:
    """Whether the path is that of an article or main element, or leads through one."""
    return _ARTICLE.search(path) is not None


def _is_boilerplate(tag: str, names: list[str], path: str) -> bool:
    """Whether the element is left out wherever it stands, or for a whole name where it lies in an article."""
    if tag in BOILERPLATE_TAGS or (tag == "header" and not in_article(path)):
        return True
    return tag in INSERT_TAGS and in_article(path) and not INSERT_NAMES.isdisjoint(names)


def _is_marked(tag: str, words: list[str], path: str) -> bool:
    """Whether a word marks the element as boilerplate, should it hold no article."""
    if tag in ("html", "body", "article", "main") or in_article(path):
        return False
    return not BOILERPLATE_WORDS.isdisjoint(words)


def parse_page(source: str) -> Page:
    """Reads ``source`` leniently: unclosed, misnested and cut-off elements are all accepted.

    Words in names mark boilerplate only around articles: an element that holds an article or main
    element is never left out for its name, and one that lies in an article only if it is a container and
    its whole class or role names an advert, comments or the like.
    """
    page, stack = Page(), [("", "", False, ())]
    # Marked elements by number, those of them that hold an article, and what lies in marked ones.
    marked, holders = 0, set()
    block_marks: list[tuple[int, ...]] = []
    elements: list[tuple[str, tuple[int, ...]]] = []
    parts: list[str] = []
    links = linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            page.blocks.append(Block(stack[-1][1], text, stack[-1][2], linked))
            block_marks.append(stack[-1][3])
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(source):
        text, tag = token["text"], token["tag"]
        if text is not None:
            text = html.unescape(text)
            parts.append(text)
            linked += len(text) if links else 0
        elif tag is not None:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if token["end"] else 1
                elif tag == "br":
                    parts.append(" ")
                continue
            flush()
            links = 0
            if token["end"]:
                if any(name == tag for name, *_ in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            if stack[-1][0] == "p":
                stack.pop()
            if tag in _HOLDS_ONE:
                inner = [name for name, *_ in stack]
                holder = max((i for i, n in enumerate(inner) if n in _HOLDS_ONE[tag].split()), default=0)
                if tag in inner[holder:]:
                    del stack[holder + inner[holder:].index(tag) :]
            if token["attributes"].endswith("/") or tag == "hr":
                continue
            labels = [(a.lower(), (b or c or d).lower()) for a, b, c, d in _LABEL.findall(token["attributes"])]
            words = _WORDS.findall(" ".join(label for _, label in labels))
            names = [name for kind, label in labels if kind != "id" for name in label.split()]
            _, above, outside, marks = stack[-1]
            path = f"{above}/{'.'.join([tag, *words])}"
            outside = outside or _is_boilerplate(tag, names, above)
            if _is_marked(tag, words, above):
                marked += 1
                marks = (*marks, marked)
            elif tag in ("article", "main") and not outside:
                holders.update(marks)
            stack.append((tag, path, outside, marks))
            if not outside:
                elements.append((path, marks))
    flush()
    for block, marks in zip(page.blocks, block_marks, strict=True):
        block.boilerplate = block.boilerplate or not holders.issuperset(marks)
    for path, marks in elements:
        if holders.issuperset(marks):
            page.elements[path] = page.elements.get(path, 0) + 1
    return page
