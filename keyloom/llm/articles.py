"""Infer which layout nodes contain the article, using slot statistics across a host's pages.

A slot whose text recurs across pages is template content. The varying slot with the most text is the *core*.
The article is the content around the core, up to the container that also holds the headline. This excludes varying
content further away, such as rotating ads. Boilerplate hints in the markup are soft signals: they lower a slot's
score, but a headline with body text, or long varying prose, overrides them.
"""

from __future__ import annotations

from itertools import compress
from math import prod
from typing import NamedTuple

from keyloom.llm.dom import HEADING_TAGS, PROSE_TAGS, TEXT_TAG
from keyloom.llm.host_counts import CONSTANT_SHARE
from keyloom.llm.layouts import (
    PageLayout,
    LayoutNode,
    build_child_lists,
    propagate_to_descendants,
    sum_subtrees,
)
from keyloom.llm.side_parts import (
    ARTICLE_NAMES,
    ARTICLE_TAGS,
    BOILERPLATE_TAGS,
    BoilerplateHint,
)

# A subtree is template content if at least this fraction of its text is in slots duplicated on another page.
TEMPLATE_SHARE = 0.8
# Weights applied to a slot's text when selecting the core: next to a headline; under a name with a boilerplate
# keyword; in a list of multi-field records, such as teasers; and in a list of comments with author attribution.
HEADED_WEIGHT = 4
SUGGESTED_WEIGHT = 0.5
RECORD_WEIGHT = 0.1
REMARK_WEIGHT = 0.01


class SlotStats(NamedTuple):
    """Totals over all ``pages`` containing a slot. ``signed`` counts the ``nodes`` with author attribution.

    A block's non-link text is ``varying`` if it appears on only one page and ``recurring`` otherwise. It is also
    ``repeated`` if the whole slot is duplicated on another page; sharing individual lines is not enough.
    ``constants`` holds a (hash, page count) pair for each block that appears on nearly all pages.
    """

    pages: int
    nodes: int
    signed: int
    varying: int
    recurring: int
    repeated: int
    constants: list[list[int]] | None


class ExtractionRule(NamedTuple):
    """A rule selecting the blocks at the node indices in ``places``, except those whose hash is in ``notices``.

    Blocks at the nodes in ``remarks``, or whose hash is in ``constants``, are dropped unless they occur mid-article.
    """

    places: list[int]
    notices: list[int]
    remarks: list[int]
    constants: list[int]


def compute_novelty_scores(page: PageLayout) -> list[float]:
    """Score each block as evidence that the page is not a duplicate, assuming no earlier page contains the block.

    A top-level heading scores 1; other text scores its fraction of the candidate article text, or 1 without headings.
    """
    layout = page.layout
    top_heading_tag = min(
        (node.tag for node in layout if node.tag in HEADING_TAGS), default=None
    )
    is_heading = propagate_to_descendants(
        layout, [node.tag == top_heading_tag for node in layout]
    )
    heading_counts = sum_subtrees(
        layout, [node.tag == top_heading_tag for node in layout]
    )
    in_boilerplate = propagate_to_descendants(
        layout,
        [
            node.hint == BoilerplateHint.DECLARED and not heading_counts[idx]
            for idx, node in enumerate(layout)
        ],
    )
    in_article = propagate_to_descendants(
        layout,
        [
            node.tag == "article" and heading_counts[idx] > 0
            for idx, node in enumerate(layout)
        ],
    )
    use_whole_page = not any(in_article)
    char_counts = [
        (
            block.plain_chars
            if (use_whole_page or in_article[idx]) and not in_boilerplate[idx]
            else 0
        )
        for idx, block in page.blocks
    ]
    total_chars = sum(char_counts)
    return [
        size and (1 if is_heading[idx] or not top_heading_tag else size / total_chars)
        for (idx, _), size in zip(page.blocks, char_counts, strict=True)
    ]


def infer_extraction_rule(
    layout: list[LayoutNode], slot_stats: list[SlotStats]
) -> ExtractionRule:
    """Infer the extraction rule for all pages with this layout from each node's slot statistics."""
    scorer = _LayoutScorer(layout, slot_stats)
    core = scorer.core()
    return ExtractionRule([], [], [], []) if core is None else scorer.rule(core)


class _LayoutScorer:
    """Layout metrics, stored as lists indexed by node. Text lengths are per-page averages and include descendants.

    ``text`` counts all text, ``filled`` the non-repeated text, and ``varying`` the text unique to one page. ``body``
    is the varying text outside headings, ``unsigned`` the body text outside comments, and ``prose`` the non-repeated
    text in paragraphs and lists.
    """

    def __init__(self, layout: list[LayoutNode], slot_stats: list[SlotStats]) -> None:
        self.layout = layout
        self.totals = slot_stats
        self.children = build_child_lists(layout)
        self.places = indices = range(len(layout))
        varying_chars = [stats.varying / stats.pages for stats in slot_stats]
        self.in_heading = propagate_to_descendants(
            layout, [node.tag in HEADING_TAGS for node in layout]
        )
        self.in_article = propagate_to_descendants(
            layout, [node.tag in ARTICLE_TAGS for node in layout]
        )
        self.in_remark = propagate_to_descendants(
            layout,
            [
                stats.nodes > stats.pages and 2 * stats.signed > stats.nodes
                for stats in slot_stats
            ],
        )
        self.in_prose = propagate_to_descendants(
            layout, [node.tag in PROSE_TAGS - {TEXT_TAG} for node in layout]
        )

        def sum_body_chars(chars: list[float], mask: list[bool]) -> list[float]:
            return sum_subtrees(
                layout,
                [
                    chars[idx] if mask[idx] and not self.in_heading[idx] else 0
                    for idx in indices
                ],
            )

        text_chars = [
            (stats.varying + stats.recurring) / stats.pages for stats in slot_stats
        ]
        non_repeated_chars = [
            (stats.varying + stats.recurring - stats.repeated) / stats.pages
            for stats in slot_stats
        ]
        self.body, self.prose = sum_body_chars(
            varying_chars, [True] * len(layout)
        ), sum_body_chars(non_repeated_chars, self.in_prose)
        self.unsigned = sum_body_chars(
            varying_chars, [not is_comment for is_comment in self.in_remark]
        )
        self.varying, self.text, self.filled = (
            sum_subtrees(layout, chars)
            for chars in (varying_chars, text_chars, non_repeated_chars)
        )
        self.blocks = sum_subtrees(
            layout,
            [
                self._is_body_text(idx) * slot_stats[idx].nodes / slot_stats[idx].pages
                for idx in indices
            ],
        )

        self.headlines = self._headlines()
        self.headed = sum_subtrees(layout, [idx in self.headlines for idx in indices])
        self.encloses = sum_subtrees(
            layout,
            [idx in self.headlines or layout[idx].tag == "main" for idx in indices],
        )
        self.aside = propagate_to_descendants(
            layout,
            [
                layout[idx].hint == BoilerplateHint.DECLARED and not self.encloses[idx]
                for idx in indices
            ],
        )

    def core(self) -> int | None:
        """Return the index of the text slot most likely to be the article body, or None if there is no candidate."""
        layout, weights = self.layout, self._weights()
        in_article, in_main = (
            propagate_to_descendants(
                layout,
                [
                    layout[idx].tag == tag and self.headed[idx] > 0
                    for idx in self.places
                ],
            )
            for tag in ARTICLE_TAGS
        )
        in_header = propagate_to_descendants(
            layout, list(map(self._is_header, self.places))
        )
        in_boilerplate_tag = propagate_to_descendants(
            layout,
            [
                layout[idx].tag in BOILERPLATE_TAGS and self.aside[idx]
                for idx in self.places
            ],
        )

        def is_eligible(idx: int) -> bool:
            # Multi-paragraph prose next to a headline is a fallback candidate, regardless of its CSS class.
            is_headline_prose = (
                self.blocks[idx] > 1
                and self.prose[idx] > 0
                and weights[idx] > 1
                and not in_boilerplate_tag[idx]
            )
            return layout[idx].tag == TEXT_TAG and (
                not self.aside[idx] or is_headline_prose
            )

        def score_candidate(idx: int) -> tuple:
            priority = (
                in_article[idx],
                in_main[idx],
                self.body[idx] > 0 and not in_header[idx],
                not self.aside[idx],
            )
            return priority, weights[idx] * self.varying[idx], self.text[idx], -idx

        return max(filter(is_eligible, self.places), key=score_candidate, default=None)

    def rule(self, core: int) -> ExtractionRule:
        """Build the rule by collecting subtrees along the core's ancestor path and descending to their text nodes."""
        layout, path = self.layout, [core]
        while path[-1]:
            path.append(layout[path[-1]].parent)
        inner_level = next(
            level for level, idx in enumerate(path) if not self._is_part(idx)
        )
        outer_level = next(iter(self._tops(path, inner_level)), inner_level)

        candidates = []
        for level in range(1, outer_level + 1):
            candidates += self._beside(
                path[level - 1],
                is_own=level <= inner_level,
                is_top=level == outer_level,
            )
        selected = [core]
        while candidates:
            if self._belongs(idx := candidates.pop(), core):
                if self._is_header(idx):
                    selected += (
                        text_idx
                        for text_idx in self._texts(idx)
                        if self.in_heading[text_idx]
                    )
                elif (
                    layout[idx].tag == TEXT_TAG
                    or layout[idx].tag == "table"
                    and not self.headed[idx]
                ):
                    selected += self._texts(idx)
                else:
                    candidates += self.children[idx]
        # If there is no other text, records with author attribution are the article itself, as in an interview.
        only_comments = propagate_to_descendants(
            layout,
            [self.body[idx] > 0 and not self.unsigned[idx] for idx in self.places],
        )
        comment_indices = [
            idx for idx in selected if only_comments[idx] and not only_comments[core]
        ]
        standalone_indices = [
            idx
            for idx in selected
            if not self.in_prose[idx] and len(self.children[layout[idx].parent]) == 1
        ]
        notice_hashes, constant_hashes = (
            self._constants(indices, self.totals[core].pages)
            for indices in (standalone_indices, selected)
        )
        return ExtractionRule(selected, notice_hashes, comment_indices, constant_hashes)

    def _headlines(self) -> set[int]:
        """Return the varying ``h1`` nodes, excluding those in boilerplate unless other signals override the hint."""
        layout = self.layout
        under_article_name = propagate_to_descendants(
            layout, [not ARTICLE_NAMES.isdisjoint(node.names) for node in layout]
        )

        def excludes_headlines(idx: int) -> bool:
            if layout[idx].hint != BoilerplateHint.DECLARED or layout[
                idx
            ].tag in BOILERPLATE_TAGS - {"form", "header"}:
                return layout[idx].hint == BoilerplateHint.DECLARED
            if self.totals[idx].pages > 1:
                return False
            return (
                not (self.in_article[idx] or under_article_name[idx])
                if self._is_header(idx)
                else 2 * self.body[idx] < self.body[0]
            )

        excluded = propagate_to_descendants(
            layout, list(map(excludes_headlines, self.places))
        )
        return {
            idx
            for idx in self.places
            if layout[idx].tag == "h1" and self.varying[idx] and not excluded[idx]
        }

    def _weights(self) -> list[float]:
        layout, headline_containers = self.layout, set()
        for idx in self.headlines:
            while idx and (
                not self.body[idx] or self._is_header(idx) or self._is_standfirst(idx)
            ):
                idx = layout[idx].parent
            headline_containers.add(idx)
        masks_by_weight = {
            HEADED_WEIGHT: [
                idx > 0 and idx in headline_containers for idx in self.places
            ],
            SUGGESTED_WEIGHT: [
                layout[idx].hint == BoilerplateHint.SUGGESTED and not self.encloses[idx]
                for idx in self.places
            ],
            RECORD_WEIGHT: list(map(self._is_record, self.places)),
            REMARK_WEIGHT: self.in_remark,
        }
        flags_by_node = zip(
            *(
                propagate_to_descendants(layout, mask)
                for mask in masks_by_weight.values()
            ),
            strict=True,
        )
        return [prod(compress(masks_by_weight, flags)) for flags in flags_by_node]

    def _tops(self, path: list[int], inner_level: int) -> list[int]:
        """Return the ancestor levels that may be the article root, based on a headline, a tag or a subheading."""
        levels = range(inner_level, len(path))

        def has_title(level: int) -> bool:
            preceding_siblings = (
                idx
                for idx in self.children[path[level]]
                if idx < path[level - 1] and not self.aside[idx]
            )
            return any(
                self.varying[idx] and not self.blocks[idx] for idx in preceding_siblings
            )

        return (
            [
                level
                for level in levels
                if self.headed[path[level]]
                and self.layout[path[level]].tag == "article"
            ]
            or [level for level in levels if self.headed[path[level]]]
            or [
                level
                for level in levels
                if self.layout[path[level]].tag in ARTICLE_TAGS
            ]
            or list(filter(has_title, levels))
        )

    def _beside(self, branch: int, is_own: bool, is_top: bool) -> list[int]:
        """Return the siblings of the core's ``branch`` that may be article content, in its container or higher up."""
        layout = self.layout
        parent = self.layout[branch].parent
        siblings = [idx for idx in self.children[parent] if idx != branch]
        starts_at_headline = is_top and layout[parent].tag != "article"
        start_idx = (
            next((idx for idx in siblings if self.headed[idx] and idx < branch), 0)
            if starts_at_headline
            else 0
        )

        def is_continuation(idx: int) -> bool:
            if layout[idx].tag in PROSE_TAGS or is_own and parent > 0:
                return is_own or parent > 0
            matches_branch = (
                layout[idx].tag == layout[branch].tag
                and layout[idx].names[:1] == layout[branch].names[:1]
            )
            has_prose = (
                self.prose[idx] > 0
                or layout[idx].tag in ("table", "td", "th", "tr")
                and self.in_article[idx]
            )
            return has_prose and (
                self.in_article[parent] or matches_branch and parent > 0
            )

        return [
            idx
            for idx in siblings
            if (start_idx <= idx if idx < branch else is_continuation(idx))
        ]

    def _belongs(self, idx: int, core: int) -> bool:
        """Return whether a subtree within the article is content rather than template, navigation or boilerplate."""
        node = self.layout[idx]
        if self.encloses[idx]:
            return True
        if self._is_header(idx):
            return self.in_article[idx] and self.varying[idx] > self.body[idx]
        if node.hint == BoilerplateHint.DECLARED:
            return False
        # Varying paragraphs more than half as long as the core's override a boilerplate keyword.
        has_short_paragraphs = (
            2 * self.prose[idx] * self.blocks[core]
            <= self.varying[core] * self.blocks[idx]
        )
        if (
            node.hint == BoilerplateHint.SUGGESTED
            and self.blocks[idx]
            and has_short_paragraphs
        ):
            return False
        # Subheadings, lists and table cells can legitimately repeat across articles, so skip the template check.
        if (
            not self.blocks[idx]
            or node.tag in PROSE_TAGS
            and not node.names
            or node.tag == "table"
        ):
            return self.text[idx] > 0 or self.blocks[idx] <= 1
        return self.filled[idx] > (1 - TEMPLATE_SHARE) * self.text[idx]

    def _constants(self, indices: list[int], total_pages: int) -> list[int]:
        """Return the hashes of blocks found on nearly all pages, except headlines and items of varying lists."""
        layout = self.layout
        list_tags = ("dl", "ol", "table", "ul")
        exempt = [
            layout[idx].tag == "h1"
            or layout[idx].tag in list_tags
            and self.filled[idx] > 0
            for idx in self.places
        ]
        propagate_to_descendants(layout, exempt)
        candidates = (
            pair
            for idx in indices
            if not exempt[idx]
            for pair in self.totals[idx].constants or ()
        )
        return sorted(
            {
                block_hash
                for block_hash, page_count in candidates
                if page_count >= CONSTANT_SHARE * total_pages
            }
        )

    def _texts(self, root: int) -> list[int]:
        subtree = [root]
        for idx in subtree:
            subtree += self.children[idx]
        return [idx for idx in subtree if self.layout[idx].tag == TEXT_TAG]

    def _is_body_text(self, idx: int) -> bool:
        return self.layout[idx].tag == TEXT_TAG and not self.in_heading[idx]

    def _is_header(self, idx: int) -> bool:
        node = self.layout[idx]
        is_declared = node.hint == BoilerplateHint.DECLARED and "header" in (
            node.tag,
            *node.names,
        )
        return is_declared and (
            node.tag == "header" or 2 * self.body[idx] <= self.body[0]
        )

    def _is_standfirst(self, idx: int) -> bool:
        """Return whether a container within an article has at most one block besides its headings."""
        return self.in_article[self.layout[idx].parent] and self.blocks[idx] <= 1

    def _is_part(self, idx: int) -> bool:
        """Return whether a node is part of the body text rather than its container."""
        tag = self.layout[idx].tag
        return tag in PROSE_TAGS or tag == "section" and not self.headed[idx]

    def _is_record(self, idx: int) -> bool:
        stats = self.totals[idx]
        fields = self.children[idx]
        is_list = (
            self.layout[idx].tag in ("article", "div", "li")
            and stats.nodes > stats.pages
            and len(fields) > 1
        )
        has_title = self.headed[idx] or any(
            self.in_heading[field] and self.varying[field] for field in fields
        )
        return is_list and not has_title
