"""Parse HTML, including malformed markup, into lines of text in linear time."""

import re
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Block elements end a line, and prose elements are the blocks that hold body text. Void elements have no end tag.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header hr html legend
    main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements whose content is not parsed as markup, and elements whose content is not visible page text.
RAW_TEXT_TAGS = frozenset("script style title textarea".split())
HIDDEN_TAGS = frozenset(
    "button canvas iframe noscript object select svg template".split()
)
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies footer header menu nav navbar navigation newsletter notice promo related share sidebar social
    sponsored""".split()
)

ELSEWHERE, IN_MAIN, IN_ARTICLE = range(3)

_TOKEN_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?) ([A-Za-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Python's int() rejects strings with thousands of digits. References that long are not valid code points anyway.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Line(NamedTuple):
    text: str
    zone: int
    container: int
    is_prose: bool
    is_furniture: bool


@dataclass(slots=True)
class _Element:
    """An open element and the state inherited by the text inside it."""

    tag: str = ""
    block: str = ""
    zone: int = ELSEWHERE
    container: int = 0
    is_furniture: bool = False
    is_unseen: bool = False
    is_link: bool = False

    def child(self, tag: str, attribute_text: str, offset: int) -> "_Element":
        attributes = {}
        is_hidden = self.is_unseen or tag in HIDDEN_TAGS
        is_link = self.is_link
        if attribute_text:
            for (
                name,
                double_quoted,
                single_quoted,
                unquoted,
            ) in _ATTRIBUTE_PATTERN.findall(attribute_text.lower()):
                attributes[name] = double_quoted or single_quoted or unquoted
            has_display_none = "style" in attributes and "display:none" in attributes[
                "style"
            ].replace(" ", "")
            is_hidden = is_hidden or has_display_none or "hidden" in attributes
            is_link = is_link or "href" in attributes
        if tag not in BLOCK_TAGS:
            return _Element(
                tag,
                self.block,
                self.zone,
                self.container,
                self.is_furniture,
                is_hidden,
                is_link,
            )
        zone = self.zone
        is_boilerplate = self.is_furniture
        if not is_boilerplate and (attributes or tag in BOILERPLATE_TAGS):
            is_boilerplate = _is_boilerplate_element(tag, attributes, zone)
        if tag == "main" or (attributes and attributes.get("role") == "main"):
            zone, is_boilerplate = max(zone, IN_MAIN), False
        elif tag == "article":
            # Treat a nested article as a comment on the outer one.
            zone, is_boilerplate = IN_ARTICLE, is_boilerplate or zone == IN_ARTICLE
        return _Element(
            tag,
            tag,
            zone,
            self.container if tag in PROSE_TAGS else offset,
            is_boilerplate,
            is_hidden,
            is_link,
        )


def _is_boilerplate_element(tag: str, attributes: dict[str, str], zone: int) -> bool:
    markers = {tag} & BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body"):
        for attribute in ("class", "id", "role"):
            for name in attributes.get(attribute, "").split():
                parts = name.replace("_", "-").split("-")
                if parts[0] not in ("has", "with", "no", "tag", "category"):
                    markers |= BOILERPLATE_KEYWORDS.intersection(parts)
    # A header inside the main content holds the title, so it is not boilerplate.
    return bool(markers - {"header"} if zone != ELSEWHERE else markers)


def _normalize_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so text that passes this check needs no split.
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


class _PageParser:
    def __init__(self):
        self.lines: list[Line] = []
        self.inside = _Element()
        self.ancestors = []
        self.open_tags = {}
        self.parts = []
        self.has_plain_text = False
        self.after_break = False

    def add_text(self, text: str) -> None:
        if self.inside.is_unseen:
            return
        if not text.isspace():
            self.parts.append(
                unescape(_OVERSIZED_CHAR_REF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            self.has_plain_text, self.after_break = (
                self.has_plain_text or not self.inside.is_link,
                False,
            )
        elif self.parts:
            self.parts.append(" ")

    def end_line(self) -> None:
        element = self.inside
        if element.is_unseen:
            return
        if text := _normalize_whitespace("".join(self.parts)):
            is_menu = (
                not self.has_plain_text
                and element.zone != IN_ARTICLE
                and element.block != "h1"
            )
            line = Line(
                text,
                element.zone,
                element.container,
                element.block in PROSE_TAGS,
                element.is_furniture or is_menu,
            )
            self.lines.append(line)
        self.parts, self.has_plain_text, self.after_break = [], False, False

    def start(self, tag: str, attribute_text: str, offset: int) -> None:
        if tag in BLOCK_TAGS:
            if self.parts:
                self.end_line()
            block = self.inside.block
            if (
                block == "p" or block == tag in ("li", "dt", "dd", "td", "th")
            ) and not self.inside.is_unseen:
                self.end(block)
        elif tag == "br" and self.after_break:
            self.end_line()
        elif tag == "br":
            self.parts.append(" ")
            self.after_break = True
        if tag not in VOID_TAGS and not (
            tag in HIDDEN_TAGS and attribute_text.endswith("/")
        ):
            self.ancestors.append(self.inside)
            self.inside = self.inside.child(tag, attribute_text, offset)
            self.open_tags[tag] = self.open_tags.get(tag, 0) + 1

    def end(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An inline end tag never closes a block element."""
        while self.open_tags.get(tag):
            current_tag = self.inside.tag
            if current_tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in HIDDEN_TAGS:
                    return
                if self.parts:
                    self.end_line()
            self.inside = self.ancestors.pop()
            self.open_tags[current_tag] -= 1
            if current_tag == tag:
                return


def lines_of(html: str) -> list[Line]:
    """Return each block's text in document order, with character references decoded and whitespace collapsed."""
    parser, offset = _PageParser(), 0
    while token := _TOKEN_PATTERN.search(html, offset):
        start, end = token.span()
        if start > offset:
            parser.add_text(html[offset:start])
        slash, name, attribute_text = token.groups("")
        tag, offset = name.lower(), end
        if slash:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            end_tag = _RAW_TEXT_END_PATTERNS[tag].search(html, offset)
            offset = end_tag.end() if end_tag else len(html)
        elif tag:
            parser.start(tag, attribute_text, offset)
    parser.add_text(html[offset:])
    while parser.inside.is_unseen:
        parser.inside = parser.ancestors.pop()
    parser.end_line()
    return parser.lines
