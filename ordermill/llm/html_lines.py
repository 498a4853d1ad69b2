"""Strip HTML markup from a page, producing lines of text separated by blank lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from enum import IntEnum
from itertools import count
from typing import NamedTuple

# HTML elements grouped by their effect on text flow.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr li p pre summary td th "
    "tr".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div dl fieldset figure footer form header html main "
    "menu nav ol section table ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset({"div", "main", "td"})
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript object select svg template".split()
)

# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?"
    r"|complementary|consent|contentinfo|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|popup|promo|related|share|sidebar|sponsored|subscribe)(?![a-z])"
)
_PAGE_HEADER_NAME = re.compile(r"(?<![\w-])(?:site-|page-)?header(?![\w-])")

# Elements that some sites wrap an entire article in, and the text length needed to qualify.
_WRAPPER_TAGS = frozenset({"article", "div", "form", "section"})
_WRAPPED_CHARS = 400

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|iframe)(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8}+|(?<=0))\d*+")


class PageRegion(IntEnum):
    """A semantic region of the page, as declared by ``<main>`` and ``<article>`` tags."""

    UNDECLARED = 0
    MAIN = 1
    ARTICLE = 2


class Line(NamedTuple):
    """A block of text with its non-link character count and container id (``box``).

    Sibling containers share a ``parent``: the enclosing ``<main>`` element if there is one,
    otherwise the nearest enclosing container.
    """

    text: str = ""
    plain_chars: int = 0
    standing: PageRegion = PageRegion.UNDECLARED
    box: int | None = None
    parent: int | None = None
    is_heading: bool = False


class _Element(NamedTuple):
    tag: str = ""
    is_furniture: bool = False
    standing: PageRegion = PageRegion.UNDECLARED
    box: int = 0
    number: int = 0
    chars_before: int = 0
    parent: int = 0


def strip_markup(page: str, gap: int) -> list[Line]:
    """Return one line per text block, with character references decoded and whitespace collapsed.

    Scripts, styles, comments and elements marked as boilerplate are dropped with their content.
    Outside articles, each layout tag emits a blank line. Articles and other multi-line containers
    are padded with ``gap`` more blank lines on each side. Unclosed and stray tags are tolerated.

    Boilerplate detection has false positives, such as a form wrapping the whole page or a container
    named ``sidebar-layout``. If no ``<main>`` or ``<article>`` text remains, the page is parsed
    again, keeping the wrappers that contain the first ``<h1>`` and most of the text.
    """
    parser = _read(page, wrappers=set())
    if wrappers := parser.mistaken_wrappers():
        parser = _read(page, wrappers)
    return list(_with_container_gaps(parser.lines, gap))


def _read(page: str, wrappers: set[int]) -> _LineParser:
    parser, position = _LineParser(wrappers), 0
    for markup in _MARKUP.finditer(page):
        parser.add_text(page[position : markup.start()])
        position = markup.end()
        if markup["closes"]:
            parser.close(markup["tag"].lower())
        elif markup["tag"]:
            parser.open(markup["tag"].lower(), markup["attributes"].lower())
    parser.add_text(page[position:])
    parser.end_line()
    return parser


def _with_container_gaps(lines: list[Line], gap: int) -> Iterator[Line]:
    last_index = {line.box: i for i, line in enumerate(lines)}
    first_index: dict[int | None, int] = {}
    for i, line in enumerate(lines):
        is_multiline = first_index.setdefault(line.box, i) < last_index[line.box]
        needs_padding = line.text and (
            is_multiline or line.standing == PageRegion.ARTICLE
        )
        padding = [Line()] * gap if needs_padding else []
        yield from padding if i == first_index[line.box] else ()
        yield line
        yield from padding if i == last_index[line.box] else ()


class _LineParser:
    def __init__(self, wrappers: set[int]) -> None:
        self.lines: list[Line] = []
        self._wrappers = wrappers
        self._elements = [_Element()]
        self._numbers = count(1)
        self._open_tags: Counter[str] = Counter()
        self._fragments: list[str] = []
        self._plain_chars = 0
        self._page_chars = 0
        self._around_headline: list[_Element] = []
        self._furniture_ends: dict[int, int] = {}

    def mistaken_wrappers(self) -> set[int]:
        """Return the ids of article wrappers that were misclassified as boilerplate."""
        if any(line.standing for line in self.lines):
            return set()
        threshold = max(_WRAPPED_CHARS, self._page_chars / 2)
        return {
            el.number
            for el in self._around_headline
            if el.is_furniture and el.tag in _WRAPPER_TAGS
            if self._furniture_ends.get(el.number, self._page_chars) - el.chars_before
            > threshold
        }

    def add_text(self, raw_text: str) -> None:
        current = self._elements[-1]
        self._page_chars += len(raw_text.strip())
        if raw_text and not current.is_furniture:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", raw_text))
            self._fragments.append(text)
            if current.standing == PageRegion.ARTICLE or not self._open_tags["a"]:
                self._plain_chars += len(text.strip())

    def end_line(self) -> None:
        if text := " ".join("".join(self._fragments).split()):
            # Zero the count for link-heavy lines so that menu separators do not count as content.
            plain_chars = min(self._plain_chars, len(text)) * (
                3 * self._plain_chars > len(text)
            )
            current = self._elements[-1]
            location = current.standing, current.box, current.parent
            self.lines.append(
                Line(text, plain_chars, *location, current.tag in _HEADING_TAGS)
            )
        self._fragments, self._plain_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if _is_block(tag):
            self.end_line()
            self._leave("p")
            self._leave_gap(tag)
        if tag == "a" or tag in _PARAGRAPH_TAGS and self._elements[-1].tag == tag:
            self._leave(tag)
        if tag in _VOID_TAGS or attributes.endswith("/") and not _is_block(tag):
            return
        if tag == "h1" and not self._around_headline:
            self._around_headline = self._elements.copy()
        el_id, (_, is_boilerplate, region, container, *_) = (
            next(self._numbers),
            self._elements[-1],
        )
        if tag == "main":
            is_boilerplate = False
        elif not is_boilerplate and el_id not in self._wrappers:
            is_boilerplate = _is_boilerplate(tag, attributes, region)
        parent = el_id if tag == "main" else self._elements[-1].parent
        if tag == "article" or tag in _CONTAINER_TAGS and region < PageRegion.ARTICLE:
            if tag != "main" and region == PageRegion.UNDECLARED:
                parent = container
            container = el_id
        if tag in ("article", "main"):
            region = max(region, PageRegion[tag.upper()])
        self._elements.append(
            _Element(
                tag, is_boilerplate, region, container, el_id, self._page_chars, parent
            )
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if _is_block(tag):
            self.end_line()
        self._leave(tag)
        self._leave_gap(tag)

    def _leave(self, tag: str) -> None:
        """Close the innermost element with this tag, if any, and its unclosed descendants."""
        still_open = self._open_tags[tag] - 1
        while self._open_tags[tag] > max(still_open, 0):
            closed = self._elements.pop()
            self._open_tags[closed.tag] -= 1
            if closed.is_furniture:
                self._furniture_ends[closed.number] = self._page_chars

    def _leave_gap(self, tag: str) -> None:
        current = self._elements[-1]
        if (
            tag in _LAYOUT_TAGS
            and current.standing < PageRegion.ARTICLE
            and not current.is_furniture
        ):
            self.lines.append(Line())


def _is_block(tag: str) -> bool:
    return tag in _PARAGRAPH_TAGS or tag in _LAYOUT_TAGS


def _is_boilerplate(tag: str, attributes: str, region: PageRegion) -> bool:
    is_page_level = region == PageRegion.UNDECLARED
    if tag in _BOILERPLATE_TAGS or tag == "header" and is_page_level:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    attrs = dict(_ATTRIBUTE.findall(attributes))
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_page_header = is_page_level and _PAGE_HEADER_NAME.search(names)
    return bool(is_hidden or is_page_header or _BOILERPLATE_NAME.search(names))
