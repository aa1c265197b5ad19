"""Parse HTML into a simplified DOM tree of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

TEXT_TAG = "#text"
HIDDEN_MARKER = "#hidden"

# HTML tags grouped by how they are parsed.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"blockquote caption dd dl dt figcaption figure li ol p pre ul".split(),
}
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside center details dialog div fieldset footer form header hgroup main menu nav section
    summary table td th tr""".split()
)
CONTAINER_TAGS = BLOCK_TAGS - PROSE_TAGS | {"body"}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element with its class, role, ID and ARIA label, or a text block with features of its inline markup."""

    tag: str
    classes: str
    ids: str
    children: list[Node]
    text: str = ""
    link_chars: int = 0
    has_byline: bool = False

    @property
    def plain_chars(self) -> int:
        """The number of non-link characters minus link characters, floored at zero."""
        return max(len(self.text) - 2 * self.link_chars, 0)


def parse_html(html: str) -> Node:
    """Parse a page of any nesting depth into a block tree, dropping scripts, controls, and hidden or empty elements.

    Inline markup is also dropped, except for custom or named elements that wrap entire blocks.
    """
    builder = _TreeBuilder()
    # Browsers treat marked sections as comments; some HTMLParser versions raise on malformed ones.
    builder.feed(html.replace("<![", "<!"))
    builder.close()
    return builder.finish()


def iter_text_blocks(nodes: list[Node]) -> Iterator[Node]:
    """Yield the text blocks of the given trees in document order."""
    stack = nodes[::-1]
    while stack:
        if (node := stack.pop()).text:
            yield node
        else:
            stack += node.children[::-1]


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Node("body", "", "", [])]
        self._open_tags: Counter[str] = Counter()
        self._unread: list[str] = []
        self._in_link = False
        self._start_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = (
            "hidden" in attributes
            or "style" in attributes
            and HIDDEN_STYLE_PATTERN.search(attributes["style"] or "")
        )
        if tag in BLOCK_TAGS and not self._unread:
            self._end_block()
            self._end_implied(tag)
            self._push(
                Node(tag, HIDDEN_MARKER, "", [])
                if is_hidden
                else _create_element(tag, attributes)
            )
            # Reset link state so an unclosed <a> does not make the article look like navigation.
            self._in_link &= tag not in ("article", "h1", "main")
        elif tag in ("html", "body"):
            return
        elif self._unread or tag in IGNORED_TAGS or is_hidden:
            if tag not in VOID_TAGS:
                self._unread.append(tag)
        elif tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in VOID_TAGS:
            self._start_inline(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._unread:
            while self._unread.pop() != tag:
                pass
            return
        self._in_link &= tag != "a"
        current_node = self._open[-1]
        if self._inline_tags.get(tag):
            self._inline_tags[tag] -= 1
        elif (
            tag not in BLOCK_TAGS
            and self._open_tags.get(tag)
            and current_node.tag == tag
            and not current_node.children
        ):
            self._open_tags[tag] -= 1
            self._wrapper = self._open.pop()
        elif tag in BLOCK_TAGS or self._open_tags.get(tag):
            self._end_block()
            self._end_element(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        if not self._unread and (self._pieces or not data.isspace()):
            self._pieces.append(data)
            if not data.isspace():
                self._link_chars += len(data.strip()) if self._in_link else 0
                self._after_break, self._wrapper = False, None

    def finish(self) -> Node:
        self._end_block()
        self._close(1)
        return self._open[0]

    def _start_inline(self, tag: str, attributes: dict[str, str | None]) -> None:
        """Open a node for a custom or named element between blocks. It is kept only if no text follows in its block."""
        parent_tag = self._open[-1].tag
        if tag == "a":
            # Headlines often link to their own page and should not count as navigation.
            self._in_link = "href" in attributes and parent_tag != "h1"
        self._has_byline |= tag in ("cite", "time")
        is_named = (
            "-" in tag
            or parent_tag in CONTAINER_TAGS
            and ("class" in attributes or "id" in attributes)
        )
        if is_named and not self._pieces and parent_tag not in PROSE_TAGS:
            self._push(_create_element(tag, attributes))
        else:
            self._inline_tags[tag] = self._inline_tags.get(tag, 0) + 1

    def _start_block(self) -> None:
        self._pieces: list[str] = []
        self._inline_tags: dict[str, int] = {}
        self._wrapper: Node | None = None
        self._link_chars, self._has_byline, self._after_break = 0, False, False

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            block = Node(TEXT_TAG, "", "", [], text, self._link_chars, self._has_byline)
            self._open[-1].children.append(
                self._wrapper._replace(children=[block]) if self._wrapper else block
            )
        self._start_block()

    def _end_implied(self, tag: str) -> None:
        """Close the elements implicitly ended by a start tag, looking past at most one unclosed inline element."""
        while len(self._open) > 1:
            depth = len(self._open) - (1 if self._open[-1].tag in BLOCK_TAGS else 2)
            if self._open[depth].tag != "p" and self._open[
                depth
            ].tag not in IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close(depth)

    def _end_element(self, tags: Collection[str]) -> None:
        if any(map(self._open_tags.get, tags)):
            self._unread.clear()
            self._in_link = False
            self._close(
                next(
                    depth
                    for depth in reversed(range(len(self._open)))
                    if self._open[depth].tag in tags
                )
            )

    def _push(self, node: Node) -> None:
        self._open.append(node)
        self._open_tags[node.tag] += 1

    def _close(self, depth: int) -> None:
        while len(self._open) > depth:
            node = self._open.pop()
            self._open_tags[node.tag] -= 1
            if node.children and node.classes != HIDDEN_MARKER:
                self._open[-1].children.append(node)


def _create_element(tag: str, attributes: dict[str, str | None]) -> Node:
    """Create an element node, treating a custom tag name as a class and a single-word ARIA label as an ID."""
    if not attributes and "-" not in tag:
        return Node(tag, "", "", [])
    label = attributes.get("aria-label") or ""
    classes = (
        attributes.get("class"),
        attributes.get("role"),
        tag if "-" in tag else None,
    )
    ids = attributes.get("id"), label if label.isalpha() else None
    return Node(tag, " ".join(filter(None, classes)), " ".join(filter(None, ids)), [])
