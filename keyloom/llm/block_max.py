"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index.

Examples are ordered so that similar ones are adjacent, then split into blocks. A *run* is the part of a term's
posting list in one block. The index stores each run's maximum weight, giving an upper bound on similarity per block
(Ding and Suel, 2011). Blocks are scanned in descending bound order until the bound falls below the k-th best score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from keyloom.llm.arrays import concat_ranges, find_run_starts

EXAMPLES_PER_BLOCK = 16
# Round similarities and upper bounds to this many digits so that floating-point summation order cannot break ties.
ROUNDING_DIGITS = 12


class Neighbours(NamedTuple):
    """The nearest examples and their cosine similarities, best first, plus the number of postings scanned."""

    examples: np.ndarray
    cosines: np.ndarray
    postings_read: int


class BlockMaxIndex(NamedTuple):
    """Inverted index: term t has runs ``term_runs[t]:term_runs[t + 1]``; run r starts at posting ``run_postings[r]``."""

    term_runs: np.ndarray
    run_postings: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        vocabulary: int,
    ) -> BlockMaxIndex:
        """Index non-empty unit vectors with positive weights. Example i spans ``offsets[i]:offsets[i + 1]``."""
        examples = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
        )
        max_weight_indices = np.lexsort((-weights, examples))[offsets[:-1]]
        ranks = np.argsort(
            np.lexsort((weights[max_weight_indices], terms[max_weight_indices]))
        )
        blocks = (ranks // EXAMPLES_PER_BLOCK).astype(np.int32)[examples]

        order = np.lexsort((blocks, terms))
        terms = terms[order]
        blocks = blocks[order]
        weights = weights[order]
        run_starts = find_run_starts(terms, blocks)
        term_runs = np.searchsorted(terms[run_starts], np.arange(vocabulary + 1))
        run_maxima = np.maximum.reduceat(weights, run_starts)
        return cls(
            term_runs,
            np.append(run_starts, len(terms)),
            blocks[run_starts],
            run_maxima,
            examples[order],
            weights,
        )

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> Neighbours:
        """Return the top ``k`` examples by positive cosine similarity to a unit vector. Ties go to the lower index."""
        run_counts = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = concat_ranges(self.term_runs[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        blocks = self.run_blocks[runs]
        upper_bounds = np.bincount(blocks, query_weights * self.run_maxima[runs]).round(
            ROUNDING_DIGITS
        )
        pending_blocks = np.flatnonzero(upper_bounds)
        pending_blocks = pending_blocks[np.argsort(-upper_bounds[pending_blocks])]

        top_k = Neighbours(self.examples[:0], self.weights[:0], 0)
        batch_size = k
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            top_k = self._improved(
                top_k, runs[in_batch[blocks]], query_weights[in_batch[blocks]], k
            )
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_k.examples) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_k.cosines[-1]
                ]
        return top_k

    def _improved(
        self, top_k: Neighbours, runs: np.ndarray, query_weights: np.ndarray, k: int
    ) -> Neighbours:
        """Score the examples in a batch of blocks from all their ``runs`` and merge them into the current ``top_k``."""
        run_lengths = self.run_postings[runs + 1] - self.run_postings[runs]
        postings = concat_ranges(self.run_postings[runs], run_lengths)
        examples, inverse_indices = np.unique(
            self.examples[postings], return_inverse=True
        )
        cosines = np.bincount(
            inverse_indices,
            np.repeat(query_weights, run_lengths) * self.weights[postings],
        ).round(ROUNDING_DIGITS)
        examples = np.concatenate([top_k.examples, examples])
        cosines = np.concatenate([top_k.cosines, cosines])
        order = np.lexsort((examples, -cosines))[:k]
        return Neighbours(
            examples[order], cosines[order], top_k.postings_read + len(postings)
        )
