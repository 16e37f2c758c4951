"""Split HTML, including malformed HTML, into text blocks in a single linear pass."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

ARTICLE = "article"
MAIN = "main"
CONTENT = "content"
HEADER = "header"
FORM = "form"
FURNITURE = "furniture"

# HTML elements grouped by how they affect text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= {"td": ("td", "th"), "th": ("td", "th")}

# Tags, ARIA roles and class/id keywords used to classify page regions.
_KIND_BY_TAG = {"article": ARTICLE, "main": MAIN, "header": HEADER, "form": FORM}
_KIND_BY_TAG |= dict.fromkeys("aside dialog footer menu nav search".split(), FURNITURE)
_KIND_BY_ROLE = {"article": ARTICLE, "main": MAIN} | dict.fromkeys(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split(),
    FURNITURE,
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer discussion
    disqus foot footer gdpr login masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_STATE_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_MARKUP = re.compile(
    r"""<(?: !--(?:-?> | .*?(?:--!?>|\Z))
           | [!?][^>]*+>?
           | (/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+)>? )""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"(?i)</{tag}(?![^\s/>])[^>]*>?|\Z") for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"(?i)\b(?:class|id|role|hidden|style|itemprop)\b")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#\d{1000,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class Block:
    """The text between two block boundaries."""

    text: str
    link_density: float
    tag: str
    shared_depth: int
    """Number of block-level ancestors shared with the previous block."""

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


@dataclass
class Region:
    """An element classified by its markup, spanning blocks ``first`` to ``stop`` (exclusive)."""

    kind: str
    first: int
    stop: int = 0


@dataclass
class _Element:
    tag: str
    hidden: bool
    linked: bool
    depth: int
    """Number of block elements on the path from the root to this element, inclusive."""
    block_place: int
    """Stack index of the innermost block element on that path."""
    region: Region | None = None


def split_blocks(html: str) -> tuple[list[Block], list[Region]]:
    """Return a page's visible text blocks in document order, and its non-empty regions."""
    html = _OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html)
    parser, position = _PageParser(), 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in _RAW_TEXT_END:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    parser.add_text(html[position:])
    parser.end_block()
    parser.close_down_to(1)
    return parser.blocks, [
        region for region in parser.regions if region.first < region.stop
    ]


class _PageParser:
    """Tracks the stack of open elements and collects a page's blocks and regions."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._stack = [_Element("", False, False, 0, 0)]
        self._open = Counter()
        self._parts: list[str] = []
        self._link_parts: list[str] = []
        self._after_line_break = False
        self._lowest_depth = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.hidden:
            text = unescape(text)
            self._parts.append(text)
            if element.linked:
                self._link_parts.append(text)
            self._after_line_break = self._after_line_break and text.isspace()

    def end_block(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            container = self._stack[self._stack[-1].block_place]
            link_chars = len("".join("".join(self._link_parts).split()))
            link_density = link_chars / (len(text) - text.count(" "))
            self.blocks.append(
                Block(text, link_density, container.tag, self._lowest_depth)
            )
            self._lowest_depth = container.depth
        self._parts, self._link_parts = [], []

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._close_implied(tag)
        elif tag == "a":
            self.close(tag)
        parent = self._stack[-1]
        if not parent.hidden and (is_block or tag == "br" and self._after_line_break):
            self.end_block()
        if tag == "br":
            self.add_text(" ")
            self._after_line_break = True
        if tag in _VOID_TAGS or attributes.endswith("/") and tag != "a":
            return

        kind, hidden = _classify_element(tag, attributes)
        element = _Element(
            tag,
            parent.hidden or hidden,
            # Count inline boilerplate as link text, so it only excludes blocks that it dominates.
            parent.linked
            or (kind == FURNITURE and not is_block)
            or _is_link(tag, attributes),
            parent.depth + is_block,
            len(self._stack) if is_block else parent.block_place,
        )
        if kind and is_block:
            element.region = Region(kind, len(self.blocks))
            self.regions.append(element.region)
        self._stack.append(element)
        self._open[self._scope(tag)] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag``. An inline element cannot close blocks nested in it."""
        if self._open[self._scope(tag)]:
            index = len(self._stack) - 1
            while self._stack[index].tag != tag:
                index -= 1
            self.close_down_to(index)
        elif tag == "p":
            self.end_block()

    def close_down_to(self, stack_size: int) -> None:
        while len(self._stack) > stack_size:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS and not element.hidden:
                self.end_block()
                self._lowest_depth = min(self._lowest_depth, element.depth - 1)
            if element.region:
                element.region.stop = len(self.blocks)
            self._open[self._scope(element.tag)] -= 1
            self._stack.pop()

    def _scope(self, tag: str) -> str | tuple[str, int]:
        return (
            tag
            if tag in _BLOCK_TAGS or tag in _IGNORED_TAGS
            else (tag, self._stack[-1].block_place)
        )

    def _close_implied(self, tag: str) -> None:
        """Close any paragraph, list item or table cell implicitly ended by this start tag."""
        tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
        while self._stack[index := self._stack[-1].block_place].tag in tags_to_close:
            self.close_down_to(index)


def _is_link(tag: str, attributes: str) -> bool:
    return tag == "a" and "href" in attributes.lower()


def _classify_element(tag: str, attributes: str) -> tuple[str | None, bool]:
    """Return an element's region kind, if any, and whether it is hidden."""
    kind = _KIND_BY_TAG.get(tag)
    hidden = tag in _IGNORED_TAGS
    if tag in ("html", "body") or not _RELEVANT_ATTRIBUTE.search(attributes):
        return kind, hidden
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    hidden = (
        hidden
        or "hidden" in values
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    kind = _KIND_BY_ROLE.get(values.get("role", "").lower(), kind)

    # Ignore heading ids: they are usually slugs of the heading text and do not indicate its role.
    names = f"{values.get('class', '')} {'' if tag in HEADING_TAGS else values.get('id', '')}".split()
    semantic_names = " ".join(
        name for name in names if not name.startswith(_STATE_PREFIXES)
    )
    words = {word.lower() for word in _NAME_WORD.findall(semantic_names)}
    if words & _BOILERPLATE_WORDS and kind != MAIN:
        return FURNITURE, hidden
    if words & _HEADER_WORDS:
        return kind or HEADER, hidden
    if words & _CONTENT_WORDS or values.get("itemprop") == "articleBody":
        return kind or CONTENT, hidden
    return kind, hidden
