"""Parse HTML pages into array-backed element trees with text nodes as leaves.

Every block element becomes a node, as does any custom element or element with a class, id or role.
The tokens in those names are hashed into features, whose meaning is left for a model to learn. An
element with the ARIA role of a semantic tag, such as `<div role="navigation">`, counts as that tag.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Block-level tags, grouped by category. All other tags are inline.
TAGS = {
    "article": "article main",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote",
    "code": "pre",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "figure": "figure figcaption",
    "section": "section",
    "box": "div center details summary hgroup address",
    "header": "header",
    "footer": "footer",
    "menu": "nav menu",
    "sidebar": "aside",
    "form": "form fieldset legend button label",
    "notice": "dialog",
}
NODE_FLAGS = {
    name: 1 << n
    for n, name in enumerate(["text", "inline", "custom", "classed", *TAGS])
}
# The ARIA roles that map to those categories.
ROLES = {
    "article": "article main",
    "header": "banner",
    "footer": "contentinfo",
    "menu": "navigation menu menubar toolbar",
    "sidebar": "complementary",
    "form": "form search",
    "notice": "dialog alertdialog",
}
# Long name tokens are also hashed by a prefix of this length, so that inflected forms share a hash.
STEM_LENGTH = 5

_NAME_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_NON_RENDERED_TAGS = {
    "audio",
    "iframe",
    "noscript",
    "object",
    "script",
    "select",
    "style",
    "svg",
    "template",
    "textarea",
    "title",
    "video",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
# Maps an unclosed element to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
_TAG_FLAGS = {
    tag: NODE_FLAGS[kind] for kind, tags in TAGS.items() for tag in tags.split()
}
_ROLE_FLAGS = {
    role: NODE_FLAGS[kind] for kind, roles in ROLES.items() for role in roles.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_Attributes = list[tuple[str, str | None]]


@dataclass(frozen=True)
class Nodes:
    """The nodes of a batch of pages, in document order. A page's root is its own `parent`.

    A node's descendants are the nodes after it and before its `end` index. Only leaves have `text`.
    Leaves with the same `block` are on one line, and leaves with the same `gap` have no whitespace
    between them. Each entry of `tokens` is the hash of a word in the names of its `owner` node: odd
    for a stem, even for a full word.
    """

    roots: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    depth: np.ndarray
    marks: np.ndarray
    link_chars: np.ndarray
    block: np.ndarray
    gap: np.ndarray
    text: list[str]
    tokens: np.ndarray
    owner: np.ndarray

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum integer `values` over each node and its ancestors."""
        closed_sums = np.bincount(self.end, values, len(values) + 1)[:-1]
        return np.cumsum(values - closed_sums)

    def joined(self, leaves: Sequence[int]) -> str:
        """Join the text of the given leaves of a page, one line per block."""
        separator_ids = np.where(
            np.diff(self.block[leaves]), 2, np.diff(self.gap[leaves]) > 0
        ).tolist()
        return "".join(
            ("", " ", "\n")[n] + self.text[leaf]
            for n, leaf in zip([0, *separator_ids], leaves)
        )


class _OpenElement(NamedTuple):
    """An open element, the nearest `node` at or above it, and the tag of the nearest block."""

    tag: str
    node: int
    is_node: bool
    block_tag: str


class _TreeBuilder(HTMLParser):
    """A lenient parser that, like a browser, accepts unclosed, doubly closed and truncated tags."""

    def __init__(self):
        super().__init__()
        self.rows: list[list] = []
        self.tokens: list[int] = []
        self.owners: list[int] = []
        self.hashed: dict[str, list[int]] = {}
        self.block = self.gap = 0

    def add_page(self, html: str) -> None:
        self.reset()
        self.stack = [_OpenElement("", len(self.rows), True, "")]
        self.rows.append([len(self.rows), 0, 0, 0, 0, self.block, self.gap, ""])
        self.open: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.link_chars = self.link_depth = self.unseen_depth = 0
        self.feed(html)
        self.close()
        while self.stack:
            self._pop()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is unused here and takes about 10% of parse time."""
        return end

    def handle_starttag(self, tag: str, attrs: _Attributes) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self.unseen_depth:
                self._end_leaf(True)
            return
        if is_block := tag in _TAG_FLAGS:
            while (
                open_block := self.stack[-1].block_tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_block, ()):
                self._pop()
            if "-" in self.stack[-1].tag and not self.unseen_depth:
                self._lift_out_of_paragraph()
        names = (
            " ".join(value for key, value in attrs if value and key in _NAME_ATTRIBUTES)
            if attrs
            else ""
        )
        if (
            self.unseen_depth
            or tag in _NON_RENDERED_TAGS
            or (attrs and _is_hidden(attrs))
        ):
            self.unseen_depth = self.unseen_depth or len(self.stack)
            return self._push(tag)
        if is_block or names or "-" in tag:
            flags = _TAG_FLAGS.get(tag, NODE_FLAGS["inline"]) | NODE_FLAGS["custom"] * (
                "-" in tag
            )
            flags = (names and _get_role_flag(attrs)) or flags
            self._end_leaf(not flags & NODE_FLAGS["inline"])
            flags |= NODE_FLAGS["classed"] * any(
                key == "class" and value for key, value in attrs
            )
            self._push(tag, self._add(flags))
            self._name(f"{names} {tag}" if "-" in tag else names)
        elif self.open[tag]:
            self._push(tag)
        if tag == "a":
            self.link_depth = len(self.stack)

    def handle_endtag(self, tag: str) -> None:
        if self.open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "a":
            self.link_depth = 0
        elif tag in ("p", "br") and not self.unseen_depth:
            self._end_leaf(True)

    def handle_data(self, data: str) -> None:
        if not self.unseen_depth:
            self.pieces.append(data)
            self.link_chars += len(data.strip()) if self.link_depth else 0

    def _lift_out_of_paragraph(self) -> None:
        """Move the open custom element out of its paragraph, since a `<p>` can't contain blocks."""
        if self.stack[-2].block_tag != "p":
            return
        custom_element = self.stack.pop()
        while self.stack[-1].block_tag == "p":
            tag, node, is_node, _ = self.stack.pop()
            self.open[tag] -= 1
            if is_node:
                self.rows[node][1] = custom_element.node
        self.rows[custom_element.node][0] = self.stack[-1].node
        for row in self.rows[custom_element.node :]:
            row[2] = self.rows[row[0]][2] + 1
        self.stack.append(custom_element)
        self.link_depth = min(self.link_depth, len(self.stack))

    def _name(self, names: str) -> None:
        if names not in self.hashed:
            words = {
                word.lower().encode() for word in _NAME_TOKEN_PATTERN.findall(names)
            }
            stems = {word[:STEM_LENGTH] for word in words if len(word) >= STEM_LENGTH}
            hashes = [2 * crc32(word) for word in words] + [
                2 * crc32(stem) + 1 for stem in stems
            ]
            self.hashed[names] = sorted(hashes)
        self.tokens += self.hashed[names]
        self.owners += [len(self.rows) - 1] * len(self.hashed[names])

    def _add(self, flags: int, link_chars: int = 0, text: str = "") -> int:
        parent, node = self.stack[-1].node, len(self.rows)
        depth = self.rows[parent][2] + 1
        self.rows.append(
            [parent, node + 1, depth, flags, link_chars, self.block, self.gap, text]
        )
        return node

    def _push(self, tag: str, node: int | None = None) -> None:
        parent = self.stack[-1]
        # A tag inside a custom or non-rendered element must not close it along with an outer `<p>`.
        block_tag = (
            tag
            if tag in _TAG_FLAGS or tag in _NON_RENDERED_TAGS or "-" in tag
            else parent.block_tag
        )
        self.stack.append(
            _OpenElement(tag, node or parent.node, node is not None, block_tag)
        )
        self.open[tag] += 1

    def _pop(self) -> str:
        tag, node, is_node, _ = self.stack[-1]
        if is_node:
            self._end_leaf(not self.rows[node][3] & NODE_FLAGS["inline"])
            self.rows[node][1] = len(self.rows)
        self.stack.pop()
        self.open[tag] -= 1
        if len(self.stack) <= self.unseen_depth:
            self.unseen_depth = 0
        if len(self.stack) < self.link_depth:
            self.link_depth = 0
        return tag

    def _end_leaf(self, ends_block: bool) -> None:
        if self.pieces:
            raw_text = "".join(self.pieces)
            self.gap += raw_text[:1].isspace()
            if text := " ".join(raw_text.split()):
                self._add(NODE_FLAGS["text"], min(self.link_chars, len(text)), text)
            self.gap += raw_text[-1:].isspace()
            self.pieces, self.link_chars = [], 0
        self.block += ends_block


def _get_role_flag(attrs: _Attributes) -> int:
    """Return the flag for the element's first recognized ARIA role, or 0 if it has none."""
    roles = (dict(attrs).get("role") or "").lower().split()
    return next(filter(None, map(_ROLE_FLAGS.get, roles)), 0)


def _is_hidden(attrs: _Attributes) -> bool:
    return any(
        key == "hidden"
        or (key == "style" and _HIDDEN_STYLE_PATTERN.search(value or ""))
        for key, value in attrs
    )


def parse_pages(pages: Iterable[str]) -> Nodes:
    """Parse one or more pages into nodes, skipping content that a browser would not render."""
    builder = _TreeBuilder()
    for html in pages:
        builder.add_page(html.removeprefix("\ufeff"))
    *int_columns, text = zip(*builder.rows)
    parent, *other_arrays = (np.array(column, np.int64) for column in int_columns)
    token_arrays = (
        np.array(column, np.int64) for column in (builder.tokens, builder.owners)
    )
    roots = np.flatnonzero(parent == np.arange(len(parent)))
    return Nodes(roots, parent, *other_arrays, list(text), *token_arrays)
