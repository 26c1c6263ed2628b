"""Parse possibly malformed HTML into block elements and the text between their tags."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup li main menu nav ol p pre section summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = frozenset("html head body".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, and keywords in classes, ids and roles, that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement alert alertdialog banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu menubar modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply search share sharing sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
# Python won't parse integers with thousands of digits. Browsers render such references as the replacement character.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{1000,};?")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|style")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_ARTICLE_HEADER_PATTERN = re.compile(r"(?:article|content|entry|post|story)[-_]+header")
_STATE_OR_TOPIC_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*|\d+"
)


@dataclass(slots=True)
class Element:
    """A block element. `label` is its tag, classes, id and role; `marks` holds the boilerplate markers among them."""

    parent: int
    tag: str
    label: str
    marks: frozenset[str] = frozenset()


@dataclass(slots=True)
class Block:
    element: int
    text: str
    link_chars: int


@dataclass
class Outline:
    """A parsed page. Elements are in document order, so parents precede their children. The first is the page root."""

    elements: list[Element] = field(
        default_factory=lambda: [Element(0, "body", "body")]
    )
    blocks: list[Block] = field(default_factory=list)


def _parse_attributes(tag: str, attributes: str) -> tuple[str, frozenset[str], bool]:
    """Return an element's label, its boilerplate markers and whether it is hidden."""
    markers = _BOILERPLATE_TAGS & {tag}
    if not _RELEVANT_ATTRIBUTE_PATTERN.search(attributes := attributes.lower()):
        return tag, markers, False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    label_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = _STATE_OR_TOPIC_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in label_attrs)
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    markers |= _BOILERPLATE_KEYWORDS.intersection(re.findall("[a-z]+", names))
    if _ARTICLE_HEADER_PATTERN.search(names):
        markers -= {"header"}
    return " ".join([tag, *sorted(names.split())]), markers, bool(hidden)


class _OutlineParser:
    def __init__(self) -> None:
        self.outline = Outline()
        self.open = [
            (0, False)
        ]  # stack of (element index, hidden) for open block elements
        self.open_tags = Counter()
        self.skipped: list[tuple[str, int]] = (
            []
        )  # stack of (tag, depth) for open inline elements whose text is skipped
        self.link_depth = 0
        self.texts: list[str] = []
        self.link_chars = 0
        self.after_line_break = (
            False  # a second consecutive <br> leaves a blank line, which ends the block
        )

    def text(self, text: str) -> None:
        self.after_line_break = self.after_line_break and text.isspace()
        if not (self.skipped or self.open[-1][1]):
            self.texts.append(text := unescape(text))
            # Headlines often link to their own page but are still content, so don't count them as link text.
            self.link_chars += (
                len(text) if self.link_depth and not self.open_tags["h1"] else 0
            )

    def end_block(self) -> None:
        if self.texts:
            if text := " ".join("".join(self.texts).split()):
                self.outline.blocks.append(
                    Block(self.open[-1][0], text, min(self.link_chars, len(text)))
                )
            self.texts, self.link_chars = [], 0

    def close_innermost(self) -> str:
        """Close the innermost block element, along with any unclosed inline elements in it, and return its tag."""
        self.end_block()
        tag = self.outline.elements[self.open.pop()[0]].tag
        self.open_tags[tag] -= 1
        while self.skipped and self.skipped[-1][1] > len(self.open):
            self.skipped.pop()
        if self.link_depth > len(self.open):
            self.link_depth = 0
        return tag

    def start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        elements = self.outline.elements
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (innermost := elements[self.open[-1][0]].tag) == "p"
            or innermost in HEADING_TAGS
            or innermost in tags_to_close
        ):
            self.close_innermost()
        label, markers, hidden = _parse_attributes(tag, attributes)
        if markers and (self.open_tags["article"] or self.open_tags["main"]):
            markers -= {"header"}
        parent, parent_hidden = self.open[-1]
        self.open.append((len(elements), hidden or parent_hidden))
        self.open_tags[tag] += 1
        elements.append(Element(parent, tag, label, markers))

    def hides_text(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element's text should be skipped.

        Inside a skipped element, only tags of the same name are tracked, to find the matching end tag. Boilerplate
        markers are ignored inside <pre>, where a class such as "comment" describes code.
        """
        if self.skipped:
            return tag == self.skipped[-1][0]
        _, markers, hidden = _parse_attributes(tag, attributes)
        return (
            tag in _NON_TEXT_TAGS
            or hidden
            or bool(markers)
            and not self.open_tags["pre"]
        )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.start_block(tag, attributes)
        elif tag == "hr" or tag == "br" and self.after_line_break:
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self.after_line_break = True
        elif (
            tag in _VOID_TAGS
            or tag in _PAGE_TAGS
            or (tag != "a" and attributes.endswith("/"))
        ):
            return
        elif self.hides_text(tag, attributes):
            self.skipped.append((tag, len(self.open)))
        elif tag == "a" and "href" in attributes.lower():
            self.link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if (
            tag in HEADING_TAGS
            and self.outline.elements[self.open[-1][0]].tag in HEADING_TAGS
        ):
            self.close_innermost()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while self.open_tags[tag] and self.close_innermost() != tag:
                continue
        elif self.skipped and self.skipped[-1][0] == tag:
            self.skipped.pop()
        elif tag == "a":
            self.link_depth = 0


def parse_outline(html: str) -> Outline:
    """Parse HTML into an `Outline`, decoding character references and collapsing whitespace.

    Text in scripts, styles, comments, form controls and hidden elements is skipped.
    """
    parser = _OutlineParser()
    parts = _MARKUP_PATTERN.split(
        _OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html)
    )
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            parser.text(text)
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
    parser.text(parts[-1])
    parser.end_block()
    return parser.outline
