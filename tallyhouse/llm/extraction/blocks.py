"""Parse HTML into leaf blocks: runs of visible text between block element boundaries.

The parser accepts any input, runs in linear time and does not recurse. As in a browser, paragraphs,
list items and table cells may be left unclosed, and unmatched end tags are ignored.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# TEXT_TAGS structure the text; BLOCK_TAGS adds the page layout elements.
TEXT_TAGS = HEADINGS | set("""p pre blockquote ul ol li dl dt dd figure figcaption
    table caption thead tbody tfoot tr th""".split())
BLOCK_TAGS = TEXT_TAGS | set(
    """html body main article section div td header footer nav aside menu form fieldset legend
    address center details summary dialog hgroup hr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "noscript template svg canvas audio video object select button".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICIT_END_TAGS = defaultdict(
    lambda: HEADINGS | {"p"},
    li={"p", "li"},
    dt={"p", "dt", "dd"},
    dd={"p", "dt", "dd"},
    td={"p", "td", "th"},
    th={"p", "td", "th"},
    tr={"p", "td", "th", "tr"},
)

_TOKEN = re.compile(
    r"""(?P<text>[^<]++)
    | <!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|iframe)(?=[\s/>])[^>]*+
        (?:(?<=/)>|>?(?P<content>.*?)(?:</(?P=raw)\b[^>]*+>?|\Z))
    | <(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?
    | (?P<bracket><)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_PREFILTER = re.compile("hidden|none", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block element containing the page's blocks with indices in `[first, last)`."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    last: int = 0

    def holds(self, block_idx: int) -> bool:
        return self.first <= block_idx < self.last


@dataclass(slots=True)
class Block:
    """Text with HTML entities decoded and whitespace collapsed. `linked` is its link density."""

    text: str
    linked: float
    element: Element


@dataclass
class Page:
    """A parsed page, with blocks in document order and parent elements before their children."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str) -> Page:
    parser = _PageParser()
    tokens = _TOKEN.findall(html.lstrip("\ufeff"))
    for text, raw_tag, content, slash, tag, attributes, bracket in tokens:
        if text or bracket:
            parser.add_text(text or bracket)
        elif slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw_tag.lower() == "title" and not parser.page.title:
            parser.page.title = " ".join(_decode_entities(content).split())
    parser.close_down_to(0)
    return parser.page


def parse_attributes(attributes: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE.findall(attributes)
    }


class _PageParser:
    """Tracks open elements on a stack of (tag, nearest block element, in link, hidden) tuples."""

    def __init__(self):
        root = Element("", "", None, 0)
        self.page = Page(elements=[root])
        self._open = [("", root, False, False)]
        self._depths = defaultdict(list, {"": [0]})
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def add_text(self, text: str) -> None:
        _, _, in_link, hidden = self._open[-1]
        if not hidden:
            self._pieces.append(_decode_entities(text))
            self._linked += in_link and len(self._pieces[-1].strip())
            self._after_break &= text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            self._end_block()
            while (enclosing_tag := self._open[-1][1].tag) in _IMPLICIT_END_TAGS[tag]:
                self.close_down_to(self._depths[enclosing_tag][-1])
        if (
            tag in _VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        _, element, in_link, hidden = self._open[-1]
        if tag in BLOCK_TAGS:
            element = Element(tag, attributes, element, len(self.page.blocks))
            self.page.elements.append(element)
        hidden = hidden or tag in _INVISIBLE_TAGS or _is_hidden(tag, attributes)
        self._depths[tag].append(len(self._open))
        self._open.append(
            (
                tag,
                element,
                in_link or tag == "a" and "href" in attributes.lower(),
                hidden,
            )
        )

    def end(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            _, element, _, hidden = self._open[depths[-1]]
            # An inline formatting end tag does not close blocks opened inside that element.
            if (
                tag in BLOCK_TAGS
                or tag == "a"
                or hidden
                or element is self._open[-1][1]
            ):
                self.close_down_to(depths[-1])

    def close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, element, _, _ = self._open[-1]
            if tag == element.tag:
                self._end_block()
                element.last = len(self.page.blocks)
            self._open.pop()
            self._depths[tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(self._linked / len(text), 1.0)
                self.page.blocks.append(Block(text, link_density, self._open[-1][1]))
            self._pieces, self._linked, self._after_break = [], 0, False


def _is_hidden(tag: str, attributes: str) -> bool:
    # Assume a hidden <html> or <body> is made visible by a script.
    if tag in ("html", "body") or not _HIDDEN_PREFILTER.search(attributes):
        return False
    values = parse_attributes(attributes)
    return "hidden" in values or bool(_HIDDEN_STYLE.search(values.get("style", "")))


def _decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. They are not valid code points anyway.
        return unescape(re.sub(r"&#[0-9]{100,};?", "\ufffd", text))
