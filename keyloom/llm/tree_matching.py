"""Align layouts into a single tree of *slots*, the wrapper, using simple tree matching (Yang, 1991)."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from keyloom.llm.layouts import LayoutNode, build_child_lists


@dataclass(eq=False, slots=True)
class Slot:
    """A node in a wrapper tree, or in a layout being aligned with one."""

    tag: str
    names: frozenset[str]
    key: int = 0
    children: list[Slot] = field(default_factory=list, repr=False)


class _MatchChain(NamedTuple):
    """Linked list of matched child pairs: last right child index, total weight, last pair index and previous link."""

    end: int
    weight: int
    pair: int
    earlier: _MatchChain | None


def stable_text_hash(text: str, seed: int = 0) -> int:
    """Return a hash that is deterministic across processes and fits in a signed long."""
    return xxhash.xxh64_intdigest(text.encode(), seed) >> 1


def align_layouts(layouts: list[list[LayoutNode]], site_key: int) -> list[list[int]]:
    """Return the key of the aligned wrapper slot for every node of each layout.

    Layouts are matched against the wrapper in order, and unmatched nodes are added to it. A new slot's key depends
    only on its path in its own layout, so independently induced wrappers use the same keys for shared structure.
    """
    wrapper = Slot("body", frozenset(), site_key)
    slot_keys = []
    for layout in layouts:
        slots = _build_slots(layout, site_key)
        matches = match(wrapper, slots[0])[1]
        slot_keys.append([matches.get(slot, slot).key for slot in slots])
        for slot, wrapper_slot in matches.items():
            _insert_unmatched_children(wrapper_slot, slot.children, matches)
    return slot_keys


def match(left: Slot, right: Slot) -> tuple[int, dict[Slot, Slot]]:
    """Find the maximum-weight matching of two trees that preserves parents and sibling order.

    Returns the total weight and a mapping from matched right nodes to left nodes. The roots always match. Other
    nodes can match if they have the same tag and either share a name or both have no names. A pair has weight 1,
    or 2 if its names are equal. Only candidate pairs are visited, breadth-first, which avoids recursion on deep
    trees and skips incompatible siblings.
    """
    pairs, candidates = [(left, right)], []
    for left_node, right_node in pairs:
        child_pairs = _find_candidate_pairs(left_node.children, right_node.children)
        candidates.append(
            [(j, len(pairs) + offset) for offset, (_, j) in enumerate(child_pairs)]
        )
        pairs += [
            (left_node.children[i], right_node.children[j]) for i, j in child_pairs
        ]
    weights = [0] * len(pairs)
    chains = [None] * len(pairs)
    for pair_index in reversed(range(len(pairs))):
        chains[pair_index] = _find_max_weight_chain(candidates[pair_index], weights)
        weights[pair_index] = (
            chains[pair_index].weight
            + 1
            + (pairs[pair_index][0].names == pairs[pair_index][1].names)
        )

    matches, stack = {right: left}, [chains[0]]
    while stack:
        if (chain := stack.pop()).earlier:
            matches[pairs[chain.pair][1]] = pairs[chain.pair][0]
            stack += [chain.earlier, chains[chain.pair]]
    return weights[0], matches


def _find_candidate_pairs(
    left_nodes: list[Slot], right_nodes: list[Slot]
) -> list[tuple[int, int]]:
    """Return index pairs of compatible siblings, sorted by left index ascending, then right index descending."""
    inverted_index = defaultdict(list)
    for j, slot in enumerate(right_nodes):
        for name in slot.names or [None]:
            inverted_index[slot.tag, name].append(j)
    return [
        (i, j)
        for i, slot in enumerate(left_nodes)
        for j in sorted(
            {
                j
                for name in slot.names or [None]
                for j in inverted_index.get((slot.tag, name), ())
            },
            reverse=True,
        )
    ]


def _find_max_weight_chain(
    candidates: list[tuple[int, int]], weights: list[int]
) -> _MatchChain:
    """Find the best chain by sparse dynamic programming, storing only the chains where a row's weight increases."""
    frontier = [_MatchChain(-1, 0, 0, None)]
    for end, pair_index in candidates:
        position = bisect_left(frontier, end, key=lambda chain: chain.end)
        extended = _MatchChain(
            end,
            frontier[position - 1].weight + weights[pair_index],
            pair_index,
            frontier[position - 1],
        )
        if (
            position == len(frontier)
            or frontier[position].end > end
            or frontier[position].weight < extended.weight
        ):
            frontier[
                position : bisect_right(
                    frontier, extended.weight, key=lambda chain: chain.weight
                )
            ] = [extended]
    return frontier[-1]


def _insert_unmatched_children(
    slot: Slot, children: list[Slot], matches: dict[Slot, Slot]
) -> None:
    """Insert unmatched ``children`` into a wrapper slot, each after its nearest preceding matched sibling."""
    insertions, anchor = defaultdict(list), None
    for child in children:
        if child in matches:
            anchor = matches[child]
        else:
            insertions[anchor].append(child)
    if insertions:
        slot.children = insertions[None] + [
            child
            for existing in slot.children
            for child in (existing, *insertions[existing])
        ]


def _build_slots(layout: list[LayoutNode], site_key: int) -> list[Slot]:
    """Build the slot tree for a layout, keying each node by a hash of its path.

    A path segment is the tag and first name, since additional names often vary between pages. Siblings with the
    same tag and first name are disambiguated by all their names and their subtree structure.
    """
    children = build_child_lists(layout)
    subtree_hashes = [0] * len(layout)
    for index, node in reversed(list(enumerate(layout))):
        subtree_hashes[index] = stable_text_hash(
            f"{node.tag} {node.names[:1]} {sorted(subtree_hashes[child] for child in children[index])}"
        )
    sibling_counts = Counter(
        (node.parent, node.tag, *node.names[:1]) for node in layout
    )
    slots = [Slot("body", frozenset(), site_key)]
    for index, (parent, tag, names, hint) in enumerate(layout[1:], 1):
        segment = (
            f"{tag} {names[:1]}"
            if sibling_counts[parent, tag, *names[:1]] == 1
            else f"{names} {hint} {subtree_hashes[index]}"
        )
        slots.append(
            Slot(tag, frozenset(names), stable_text_hash(segment, slots[parent].key))
        )
        slots[parent].children.append(slots[-1])
    return slots
