"""Parse HTML into text blocks, each with its DOM position and a zone derived from the markup."""

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# Block zones, derived from the enclosing elements. The last three indicate content with
# increasing confidence.
ASIDE, FORM, LEAD_IN, PLAIN, NAMED_CONTENT, MAIN, ARTICLE = range(7)

# HTML tags grouped by how they are handled during extraction.
_RAW_TEXT_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noframes",
}
_SKIPPED_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "select",
    "button",
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_INLINE_TAGS = {
    *"a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s".split(),
    *"samp small span strike strong sub sup time tt u var".split(),
}
# Maps a start tag to (tags it implicitly closes, container tags that limit the scope).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "dialog", "menu"}
_ROOT_TAGS = {"html", "body"}

# Keywords in class names, ids and roles that indicate boilerplate or main content.
_BOILERPLATE_WORDS = {
    *"ad ads adv advert adverts advertisement advertising alert banner breadcrumb".split(),
    *"breadcrumbs comment comments complementary consent contentinfo cookie cookies".split(),
    *"copyright dialog discussion foot footer gdpr login masthead menu modal nav navbar".split(),
    *"navigation newsletter notice pager pagination popup promo related replies reply".split(),
    *"search share sharing side sidebar signup social sponsor sponsored subscribe".split(),
    *"toolbar topbar widget".split(),
}
_CONTENT_WORDS = {"article", "content", "entry", "main", "post", "story"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HINT_ATTRIBUTE = re.compile(r"class|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_ENDS = {
    name: re.compile(rf"</{name}\b|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes such as has-sidebar describe an element's state, not its role in the page.
_STATE_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")


class BlockElement(NamedTuple):
    """A block-level element. `parent` is the index of its parent in `Page.boxes`."""

    name: str
    parent: int
    depth: int
    zone: int


class TextBlock(NamedTuple):
    """Whitespace-normalised text. `box` is the index of its element in `Page.boxes`."""

    text: str
    words: int
    link_share: float
    box: int
    zone: int
    is_heading: bool


class _OpenElement(NamedTuple):
    name: str
    box: int
    is_unseen: bool
    is_link: bool


class Page:
    """A parsed HTML page. Malformed markup is tolerated.

    `blocks` holds the visible text blocks in document order and `boxes` the block-level elements.
    """

    def __init__(self, markup: str):
        self.blocks: list[TextBlock] = []
        self.boxes = [BlockElement("", 0, 0, PLAIN)]
        self._path = [_OpenElement("", 0, False, False)]
        self._open = defaultdict(list)
        self._parts, self._link_chars = [], 0
        for text, closing, tag, attributes in _tokens(markup):
            if text and not self._path[-1].is_unseen:
                self._parts.append(text := html.unescape(text))
                self._link_chars += self._path[-1].is_link * len(text.strip())
            if tag in _VOID_TAGS or closing and not self._open[tag]:
                self._separate(tag)
            elif closing:
                self._close(tag)
            elif tag:
                self._start(tag, attributes)
        self._end_block()

    def distance(self, left: TextBlock, right: TextBlock, limit: int) -> int:
        """Return the tree distance between two blocks, capped at `limit`."""
        node, other_node, steps = left.box, right.box, 0
        while node != other_node and steps < limit:
            if self.boxes[node].depth < self.boxes[other_node].depth:
                node, other_node = other_node, node
            node, steps = self.boxes[node].parent, steps + 1
        return steps

    def _start(self, tag: str, attributes: str) -> None:
        has_hints = tag not in _ROOT_TAGS and _HINT_ATTRIBUTE.search(attributes)
        keywords, is_hidden = (
            _parse_attribute_hints(attributes) if has_hints else (set(), False)
        )
        is_inline = tag in _INLINE_TAGS or tag in _SKIPPED_TAGS
        if not is_inline and self.boxes[self._path[-1].box].name == "p":
            self._close("p")
        if tag in _IMPLIED_END_TAGS:
            sibling_depth, parent_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if sibling_depth > parent_depth:
                self._close(self._path[sibling_depth].name)
        _, box, is_skipped, is_link = self._path[-1]
        is_skipped = is_skipped or is_hidden or tag in _SKIPPED_TAGS
        if not is_inline and not is_skipped:
            self._end_block()
            parent = self.boxes[box]
            self.boxes.append(
                BlockElement(
                    tag,
                    box,
                    parent.depth + 1,
                    _classify_zone(parent.zone, tag, keywords),
                )
            )
            box = len(self.boxes) - 1
        if not (tag == "svg" and attributes.endswith("/")):
            self._open[tag].append(len(self._path))
            self._path.append(
                _OpenElement(tag, box, is_skipped, is_link or "href" in attributes)
            )

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max((self._open[tag][-1] for tag in tags if self._open[tag]), default=0)

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._path[-1].box != self._path[-2].box:
                self._end_block()
            closed_tag = self._path.pop().name
            self._open[closed_tag].pop()

    def _separate(self, tag: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag in ("hr", "p"):
            self._end_block()

    def _end_block(self) -> None:
        if self._parts and (words := "".join(self._parts).split()):
            text, box = " ".join(words), self._path[-1].box
            tag, _, _, zone = self.boxes[box]
            link_density = min(self._link_chars / len(text), 1.0)
            self.blocks.append(
                TextBlock(
                    text, len(words), link_density, box, zone, tag in _HEADING_TAGS
                )
            )
        self._parts, self._link_chars = [], 0


def _tokens(markup: str) -> Iterator[tuple[str, str, str, str]]:
    """Tokenize HTML into (preceding text, closing slash, tag name, attributes) tuples."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        closing, tag, attributes = match.groups("")
        text = markup[pos : match.start()]
        tag = tag.lower()
        pos = match.end()
        if tag in _RAW_TEXT_ENDS and not closing:
            pos = _RAW_TEXT_ENDS[tag].search(markup, pos).start()
            tag = ""
        yield text, closing, tag, attributes
    yield markup[pos:], "", "", ""


def _parse_attribute_hints(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    hint_text = " ".join(
        label for label in labels if not label.startswith(_STATE_PREFIXES)
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return {word.lower() for word in _NAME_WORD.findall(hint_text)}, is_hidden


def _classify_zone(parent_zone: int, tag: str, keywords: set[str]) -> int:
    """Return an element's zone. Descendants of boilerplate inherit ASIDE, except for `<main>`."""
    if tag == "main":
        return max(parent_zone, MAIN)
    if (
        parent_zone == ASIDE
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_WORDS
    ):
        return ASIDE
    if tag == "header" or "header" in keywords:
        return (
            LEAD_IN if parent_zone in (LEAD_IN, NAMED_CONTENT, MAIN, ARTICLE) else ASIDE
        )
    if tag in ("article", "form"):
        return ARTICLE if tag == "article" else FORM
    return (
        NAMED_CONTENT
        if parent_zone in (FORM, PLAIN) and keywords & _CONTENT_WORDS
        else parent_zone
    )
