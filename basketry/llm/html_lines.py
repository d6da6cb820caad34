"""Parse a web page into text lines with tag counts, using the standard library's HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Container elements group blocks into page sections; every block element starts a new line.
CONTAINER_TAGS = frozenset("body main article div td center".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li menu nav ol p pre section summary table tbody
    tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from the page text.
IGNORED_TAGS = frozenset(
    "script style title noscript template svg canvas iframe object select textarea button".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu breadcrumb breadcrumbs pagination masthead topbar header footer sidebar widget
    related recommended share sharing social cookie cookies consent notice newsletter subscribe
    signup popup modal comment comments replies copyright""".split()
)
_LAYOUT_MODIFIER_PATTERN = re.compile(r"\b(has|with|without|no)[-_]\S*")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Container:
    """An element spanning the lines from `first` (inclusive) to `stop` (exclusive)."""

    tag: str
    parent: "Container | None"
    first: int
    stop: int = 0


@dataclass(slots=True)
class Line:
    """A block of text, with the tag count since the previous line and its link text length.

    `heading` is the heading tag, such as h1, or empty for any other block.
    """

    text: str
    tags: int
    linked: int
    furniture: bool
    heading: str
    container: Container


@dataclass(slots=True)
class _OpenElement:
    """An open element and the parser state that applies to its content."""

    tag: str
    container: Container
    block: str = ""
    silent: bool = False
    furniture: str = ""


def _get_boilerplate_tag(
    tag: str, attributes: dict, inherited_tag: str, in_article: bool
) -> str:
    """Return the tag that marks this element's content as boilerplate, or an empty string."""
    role = attributes.get("role")
    if tag in ("html", "body", "main") or role == "main":
        return ""
    if inherited_tag and (tag, inherited_tag) != ("article", "form"):
        return inherited_tag
    markers = {tag} & BOILERPLATE_TAGS
    if "class" in attributes or "id" in attributes:
        names = _LAYOUT_MODIFIER_PATTERN.sub(
            "", f"{attributes.get('class')} {attributes.get('id')}"
        )
        markers |= BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(names))
        )
    if in_article or tag in HEADING_TAGS:
        markers.discard("header")
    return tag if markers or role in BOILERPLATE_ROLES else ""


class _LineParser(HTMLParser):
    """Streaming parser that keeps only the open-element stack and completed lines, not a DOM."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_OpenElement("", Container("", None, 0))]
        self._depths = Counter()
        self._pieces, self._tags, self._linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._stack[-1].block in {
                "p",
                *IMPLIED_END_TAGS.get(tag, ()),
            }:
                self._close(self._stack[-1].block)
        self._tags += 1
        if tag in VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        ignored = parent.silent or tag in IGNORED_TAGS or bool(hidden)
        boilerplate_tag = _get_boilerplate_tag(
            tag, attributes, parent.furniture, self._depths["article"] > 0
        )
        if tag in BLOCK_TAGS:
            element = _OpenElement(tag, parent.container, tag, ignored, boilerplate_tag)
        else:
            skip_text = ignored or boilerplate_tag != parent.furniture
            element = _OpenElement(
                tag, parent.container, parent.block, skip_text, parent.furniture
            )
        if tag in CONTAINER_TAGS:
            element.container = Container(tag, parent.container, len(self.lines))
        self._stack.append(element)
        self._depths[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close(tag)
        elif tag in BLOCK_TAGS:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].silent:
            self._pieces.append(data)
            if self._depths["a"]:
                self._linked += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, like a browser; the base class rejects unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # If the page is truncated inside a tag or comment, discard the remainder as markup.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._close("")

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            if self._stack[-1].tag == self._stack[-1].block:
                self._end_line()
            element = self._stack.pop()
            element.container.stop = len(self.lines)
            self._depths[closed_tag := element.tag] -= 1

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            line_attrs = bool(element.furniture), (
                element.block if element.block in HEADING_TAGS else ""
            )
            self.lines.append(
                Line(text, self._tags, self._linked, *line_attrs, element.container)
            )
            self._tags = 0
        self._pieces, self._linked = [], 0


def parse_lines(html: str) -> list[Line]:
    """Return a page's lines in order, with entities decoded and whitespace collapsed and trimmed."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines
