"""Separate a page's *layout* from its text content.

The layout is the page's full block tree with repeated siblings, such as the paragraphs of an article, merged
into one *layout node*. Pages that differ only in text content and repetition counts have the same layout.
It is stored as a flat list with parents before children, so deep or wide trees need no special handling.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from keyloom.llm.dom import HEADING_TAGS, PROSE_TAGS, Node
from keyloom.llm.side_parts import BoilerplateHint, has_boilerplate_caption

NodeDescriber = Callable[[str, str, str], tuple[tuple[str, ...], BoilerplateHint]]
DIGIT_PATTERN = re.compile(r"\d")


class LayoutNode(NamedTuple):
    """A node of a layout. The root is at index 0, and its ``parent`` is -1."""

    parent: int
    tag: str
    names: tuple[str, ...]
    hint: int


class PageLayout(NamedTuple):
    """A page's ``layout`` and its text ``blocks``, each paired with its layout index.

    For each layout node, ``nodes`` counts the DOM nodes merged into it and ``signed`` counts those with a byline.
    """

    layout: list[LayoutNode]
    nodes: list[int]
    signed: list[int]
    blocks: list[tuple[int, Node]]


def build_page_layout(tree: Node, describe_node: NodeDescriber) -> PageLayout:
    """Build a layout by merging siblings that agree on tag, names and whether they contain an ``h1``.

    Containers that are unnamed, or have a digit in a class name, must also have the same child structure.
    """
    nodes, parents, stack = [], [], [(tree, -1)]
    while stack:
        node, parent = stack.pop()
        stack += [(child, len(nodes)) for child in reversed(node.children)]
        nodes.append(node)
        parents.append(parent)

    # Bottom-up pass: collect each node's child signatures and child text lengths, and compute its own signature.
    signature_ids = [0] * len(nodes)
    child_signature_ids = [set() for _ in nodes]
    child_lengths = [[] for _ in nodes]
    signature_to_id: dict[tuple, int] = {}
    has_h1 = [node.tag == "h1" for node in nodes]
    for index in reversed(range(1, len(nodes))):
        node = nodes[index]
        names, hint = describe_node(node.tag, node.classes, node.ids)
        ignore_structure = (
            node.tag in PROSE_TAGS or names and not DIGIT_PATTERN.search(node.classes)
        )
        shape = (
            has_h1[index] if ignore_structure else frozenset(child_signature_ids[index])
        )
        has_h1[parents[index]] |= has_h1[index]
        signature = (
            node.tag,
            names,
            int(BoilerplateHint.DECLARED if has_boilerplate_caption(node) else hint),
            shape,
        )
        signature_ids[index] = signature_to_id.setdefault(
            signature, len(signature_to_id)
        )
        child_signature_ids[parents[index]].add(signature_ids[index])
        child_lengths[parents[index]].append(
            len(node.text) or sum(child_lengths[index])
        )

    page = PageLayout([LayoutNode(-1, tree.tag, (), 0)], [1], [0], [])
    signatures = list(signature_to_id)
    layout_indices = [0] * len(nodes)
    index_by_key = {}
    for index, node in enumerate(nodes[1:], 1):
        parent = layout_indices[parents[index]]
        layout_index = layout_indices[index] = index_by_key.setdefault(
            (parent, signature_ids[index]), len(page.layout)
        )
        if layout_index == len(page.layout):
            page.layout.append(
                LayoutNode(parent, *signatures[signature_ids[index]][:3])
            )
            page.nodes.append(0)
            page.signed.append(0)
        page.nodes[layout_index] += 1
        if node.text:
            page.blocks.append((layout_index, node))
        elif node.tag in ("article", "blockquote", "div", "li"):
            page.signed[layout_index] += _has_byline(node, child_lengths[index][::-1])
    return page


def build_child_lists(layout: list[LayoutNode]) -> list[list[int]]:
    """Return the child indices of each layout node, in document order."""
    children: list[list[int]] = [[] for _ in layout]
    for index in range(1, len(layout)):
        children[layout[index].parent].append(index)
    return children


def propagate_to_descendants(layout: list[LayoutNode], flags: list[bool]) -> list[bool]:
    """Flag every descendant of a flagged layout node. Update ``flags`` in place and return it."""
    for index in range(1, len(layout)):
        flags[index] = flags[index] or flags[layout[index].parent]
    return flags


def sum_subtrees(layout: list[LayoutNode], values: list[float]) -> list[float]:
    """Sum the values of each layout node and its descendants. Update ``values`` in place and return it."""
    for index in reversed(range(1, len(layout))):
        values[layout[index].parent] += values[index]
    return values


def _has_byline(node: Node, child_lengths: list[int]) -> bool:
    """Return whether a node starts or ends with a byline.

    A byline is neither a heading nor a sentence, and is much shorter than the adjacent text.
    """
    if len(node.children) == 1 or any(
        child.tag in HEADING_TAGS for child in node.children
    ):
        return node.tag == "li" and node.children[0].has_byline
    for edge_index, sibling_index in ((0, 1), (-1, -2)):
        candidate = node.children[edge_index]
        sibling = node.children[sibling_index]
        line = candidate.text or candidate.children[-1].text
        is_distinct = (
            candidate[:2] != sibling[:2] or node.tag == "li"
        ) and sibling.tag in ("blockquote", "div", "p")
        if (
            line
            and is_distinct
            and 3 * child_lengths[edge_index] <= sum(child_lengths)
            and not line.endswith((".", "?", "!"))
        ):
            return True
    return False
