"""Split an HTML page into its blocks of text, and tell article from surroundings."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from typing import NamedTuple

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)([^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_LETTERS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section select "
    "summary table tbody tfoot thead tr ul".split()
)
# elements that never hold the article's own text
SURROUNDINGS = frozenset("nav footer aside form button select dialog menu".split())
# words in a class, id or role that mark such an element
MARKS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer gdpr login menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion recommended related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split()
)
# words that may stand beside them in an id, as in "related-posts"; other ids, as "related-work", name a topic
BESIDE = frozenset("area bar block box button buttons container form links list posts section top bottom".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# elements whose nesting tells where one without a closing tag ends
NESTED = (BLOCKS | {"td", "th"}) - {"body", "head", "html"}
CELLS = ("td", "th", "caption")
ROWS = (*CELLS, "tr")
# open elements that end where one of these starts
SIBLINGS = {
    "li": ("li",), "dd": ("dd", "dt"), "dt": ("dd", "dt"), "option": ("option",), "optgroup": ("option", "optgroup"),
    "td": CELLS, "th": CELLS, "tr": ROWS, **dict.fromkeys(("tbody", "thead", "tfoot"), (*ROWS, "tbody", "thead", "tfoot")),
}


# elements that only shape the text of the element around them
TEXT = frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 hr ul ol li dl dt dd dir figure figcaption center address".split())


class Block(NamedTuple):
    text: str
    in_article: bool
    marked: bool
    container: int = 0  # number of the section, table or the like that it stands in


class _Open:
    """The open elements around a place on the page; those without a closing tag end where HTML ends them."""

    def __init__(self) -> None:
        self.names: list[str] = []
        self.nearest: list[int] = []  # for each, the innermost one up to it that is not just a div or an address
        self.places: dict[str, list[int]] = defaultdict(list)
        self.containers: list[int] = [0]  # for each, the innermost one up to it that is not TEXT
        self.started = 0

    def _last(self, *names: str) -> int:
        return max(self.places[n][-1] if self.places[n] else -1 for n in names)

    def _cut(self, size: int) -> None:
        while len(self.names) > size:
            self.places[self.names.pop()].pop()
            self.nearest.pop()
            self.containers.pop()

    def start(self, name: str) -> int:
        """Open an element; the number of elements around it."""
        if self.names and self.names[-1] == "p":
            self._cut(len(self.names) - 1)
        siblings = SIBLINGS.get(name, ())
        if "td" in siblings:
            table = self._last("table")
            ended = [at for n in siblings if (at := self._last(n)) > table]
            if ended:
                self._cut(min(ended))
        while siblings and self.nearest and self.nearest[-1] >= 0 and self.names[self.nearest[-1]] in siblings:
            self._cut(self.nearest[-1])
        at = len(self.names)
        if name in VOID:
            return at
        self.nearest.append(at if name not in ("div", "address") else self.nearest[-1] if at else -1)
        self.places[name].append(at)
        self.started += 1
        self.containers.append(self.containers[-1] if name in TEXT else self.started)
        self.names.append(name)
        return at

    def end(self, name: str) -> int:
        """End an element and all that is open in it, unless a table cell or list is in between; the number still open."""
        wall = -1
        if name == "li":
            wall = self._last("ul", "ol", "table", *CELLS)
        elif name in ROWS or name in ("tbody", "thead", "tfoot"):
            wall = self._last("table")
        elif name != "table":
            wall = self._last("table", *CELLS)
        if (at := self._last(name)) > wall:
            self._cut(at)
        return len(self.names)


def _is_marked(name: str, attributes: str, in_article: bool) -> bool:
    if name in SURROUNDINGS or (name == "header" and not in_article):
        return True
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        if key == "style" and "display:none" in value.replace(" ", ""):
            return True
        if key in ("class", "id", "role") and name not in ("body", "head", "html", "article", "main"):
            words = set(_LETTERS.findall(value))
            if words & MARKS and (key != "id" or not in_article or words <= MARKS | BESIDE):
                return True
    return False


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, with character references decoded and white space made single.

    Scripts, styles, comments and markup are gone.  A marked element ends at
    its own closing tag or, without one, where HTML ends it: where a sibling or
    a block that it cannot hold starts, or where the element around it closes.
    """
    out, words, at = [], [], 0
    article = 0
    around = _Open()
    # a marked element lasts while ``floor`` elements are open; one that is not NESTED also ends by its own tags
    marked, floor, own, depth = False, 0, "", 0

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(words))).strip()
        if text:
            out.append(Block(text, article > 0, marked, around.containers[-1]))
        words.clear()

    for tag in _TAG.finditer(page):
        words.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        ends = tag[2] == "/"
        if name in BLOCKS:
            close()
        elif name in ("br", "td", "th"):
            words.append(" ")
        left = len(around.names)
        if name in NESTED:
            left = around.end(name) if ends else around.start(name)
        if marked:
            if name == own and name not in NESTED:
                depth += -1 if ends else 1
            if depth and left >= floor:
                continue
            close()
            marked = False
            if ends and name == own:
                continue
        if not ends and name not in VOID and "/" != tag[4][-1:] and _is_marked(name, tag[4], article > 0):
            close()
            marked, floor, own, depth = True, len(around.names), name, 1
        elif name in ("article", "main"):
            article = max(0, article + (-1 if ends else 1))
    words.append(page[at:])
    close()
    return out
