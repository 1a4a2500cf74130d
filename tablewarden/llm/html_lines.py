"""Strip the markup from a web page and extract its lines of text, grouped into regions.

Line breaks follow the page's block elements, regardless of how the source is wrapped. Containers emit blank lines.
An element marked as an article or as boilerplate gets its own region and leaves no gap in the surrounding text.
No text that a browser would display is dropped here.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple

# HTML elements grouped by their effect on line extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | {"p"}
_TEXT_BLOCK_TAGS = _PARAGRAPH_TAGS | frozenset(
    "address blockquote br caption dd details dl dt figcaption figure hgroup hr li ol pre summary td th tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article aside dialog div fieldset footer form main menu nav".split()
)
_CONTAINER_TAGS = _LAYOUT_TAGS | frozenset("body center header section table".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())

# Matches comments, elements whose content is never rendered as text, tags and declarations, even if unterminated.
_MARKUP_RE = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Keywords in class names, ids and roles that commonly mark boilerplate, and affixes that only give position or layout.
_BOILERPLATE_WORD_PATTERN = (
    r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|reply"
    r"|responses|share|sidebar|social|sponsor[a-z]*|subscribe|teaser|widget)(?![a-z])"
)
_POSITION_PREFIX_PATTERN = r"(?:(?:site|page|main|top|bottom|left|right|side|post|article|inline|user|reader)[-_]*)?"
_LAYOUT_SUFFIX_PATTERN = (
    r"(?:area|articles|bar|block|bottom|box|buttons|container|left|links|list|posts|right|section|slot|stories|thread"
    r"|top|wrapper)"
)
_BOILERPLATE_NAME_RE = re.compile(
    rf"(?<!\S){_POSITION_PREFIX_PATTERN}{_BOILERPLATE_WORD_PATTERN}(?:[-_0-9]|{_BOILERPLATE_WORD_PATTERN}|{_LAYOUT_SUFFIX_PATTERN})*+(?!\S)"
)
_BOILERPLATE_PREFIX_RE = re.compile(
    rf"(?<!\S){_POSITION_PREFIX_PATTERN}{_BOILERPLATE_WORD_PATTERN}"
)
_HEADER_NAME_RE = re.compile(r"(?<!\S)(?:(?:site|page|main|top)[-_]*)?header(?![a-z])")
_CONTENT_NAME_RE = re.compile(
    r"(?<!\S)(?:(?:article|entry|main|page|post)[-_])?(?:content|layout|story)(?!\S)"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python refuses to parse very long decimal integers, and none of them is a valid code point.
_OVERSIZED_CHAR_REF_RE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A line of extracted text, blank by default."""

    # Increases in document order.
    number: int = -1
    text: str = ""
    # The enclosing paragraph or heading tag, if any, and the id of the enclosing layout box (0 for the page itself).
    tag: str = ""
    box: int = -1
    # The number of links if the line is mostly link text, otherwise 0.
    links: int = 0


@dataclass(eq=False)
class TextRegion:
    """The lines of one element, excluding those of nested articles and boilerplate."""

    tag: str = ""
    is_furniture: bool = False
    lines: list[Line] = field(default_factory=list)
    # The number of container boundaries since the last line of text, and whether that line was in a paragraph.
    edges: int = 0
    after_paragraph: bool = False


def columns_of(page: str, gap_lines: int) -> list[TextRegion]:
    """Parse an HTML page into text regions. Malformed markup is parsed on a best-effort basis.

    The start and end of a container each emit a blank line. Where containers separate a paragraph from other text,
    ``gap_lines`` more blank lines are inserted. No blank lines are emitted inside an ``article``.
    """
    parser = _HtmlTextParser(gap_lines)
    position = int(page.startswith("\ufeff"))
    for match in _MARKUP_RE.finditer(page):
        parser.text(page[position : match.start()])
        position = match.end()
        if match["end"]:
            parser.end(match["tag"].lower())
        elif match["tag"]:
            parser.start(match["tag"].lower(), match["attributes"].lower())
    parser.text(page[position:])
    parser.break_line()
    return parser.columns


class _Element(NamedTuple):
    """An open element and the state that its descendants inherit."""

    tag: str
    column: TextRegion
    is_shown: bool = True
    paragraph: str = ""
    box: int = 0
    # A table cell counts as a layout box only for paragraphs, as in table-based page layouts.
    box_or_cell: int = 0


class _HtmlTextParser:
    def __init__(self, gap_lines: int):
        self.gap, self.numbers = gap_lines, count(1)
        self.columns = [TextRegion()]
        self.stack = [_Element("", self.columns[0])]
        self.open = Counter()
        self.pieces: list[str] = []
        self.linked: list[int] = []

    def text(self, raw_text: str) -> None:
        if raw_text and self.stack[-1].is_shown:
            self.pieces.append(
                html.unescape(_OVERSIZED_CHAR_REF_RE.sub(r"&#\1", raw_text))
            )
            if self.open["a"] and (link_text := self.pieces[-1].strip()):
                self.linked.append(len(link_text))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS:
            self.break_line()
            if self.open["p"] and tag != "br":
                self.end("p")
        if tag in _SIBLING_CLOSED_TAGS and self.stack[-1].tag == tag:
            self.end(tag)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and (tag == "svg" or self.open["svg"])
        ):
            return
        self.stack.append(self._enter(self.stack[-1], tag, raw_attributes))
        self.open[tag] += 1
        self._cross(self.stack[-1])

    def end(self, tag: str) -> None:
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            self.break_line()
        # An inline element's end tag does not close containers that were opened inside it.
        while self.open[tag] and (
            is_block or self.stack[-1].tag not in _CONTAINER_TAGS
        ):
            if self.stack[-1].column is not self.stack[-2].column:
                self.break_line()
            self._cross(closed_element := self.stack.pop())
            self.open[closed_element.tag] -= 1
            if closed_element.tag == tag:
                break

    def break_line(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            _, region, _, paragraph_tag, box_id, box_or_cell_id = self.stack[-1]
            if region.edges > 1 and (paragraph_tag or region.after_paragraph):
                region.lines += [Line()] * self.gap
            link_count = len(self.linked) if 2 * sum(self.linked) > len(text) else 0
            region.lines.append(
                Line(
                    next(self.numbers),
                    text,
                    paragraph_tag,
                    box_or_cell_id if paragraph_tag else box_id,
                    link_count,
                )
            )
            region.edges, region.after_paragraph = 0, bool(paragraph_tag)
        self.pieces, self.linked = [], []

    def _cross(self, element: _Element) -> None:
        """Emit a blank line at a container boundary. Sections only subdivide a text, so ``edges`` excludes them."""
        if (
            element.tag in _CONTAINER_TAGS
            and element.is_shown
            and element.column.tag != "article"
        ):
            element.column.lines.append(Line())
            element.column.edges += element.tag != "section"

    def _enter(self, parent: _Element, tag: str, raw_attributes: str) -> _Element:
        attributes = {
            name: "".join(values)
            for name, *values in _ATTRIBUTE_RE.findall(raw_attributes)
        }
        region = parent.column
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
        if (is_boilerplate := _classify_region(tag, attributes, region)) is not None:
            self.break_line()
            self.columns.append(region := TextRegion(tag, is_boilerplate))
        paragraph_tag = tag if tag in _PARAGRAPH_TAGS else parent.paragraph
        box_or_cell_id = (
            next(self.numbers)
            if tag in _LAYOUT_TAGS or tag == "td"
            else parent.box_or_cell
        )
        box_id = box_or_cell_id if tag in _LAYOUT_TAGS else parent.box
        return _Element(
            tag,
            region,
            parent.is_shown and not is_hidden,
            paragraph_tag,
            box_id,
            box_or_cell_id,
        )


def _classify_region(
    tag: str, attributes: dict[str, str], parent_region: TextRegion
) -> bool | None:
    """Return whether an element's region is boilerplate, or None if the element does not start a new region."""
    names = " ".join(
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    is_content = bool(names and _CONTENT_NAME_RE.search(names))
    if tag in ("html", "body"):
        return None
    if tag == "main" or attributes.get("role") == "main":
        return False
    if tag in _BOILERPLATE_TAGS or (
        parent_region.tag not in ("article", "main")
        and (tag == "header" or _HEADER_NAME_RE.search(names))
    ):
        return True
    if names and not is_content:
        # Skip prefix matching for ids and an article's own parts, where names like "related-work" are false positives.
        class_names = (
            ""
            if tag in _HEADING_TAGS or tag in ("article", "section")
            else attributes.get("class", "")
        )
        if _BOILERPLATE_NAME_RE.search(names) or _BOILERPLATE_PREFIX_RE.search(
            class_names
        ):
            return True
    # Some sites wrap the whole page in a form, so a form can contain the main content.
    if parent_region.tag == "form" and (is_content or tag == "article"):
        return False
    return parent_region.is_furniture if tag == "article" else None
