"""An exact set containment join with prefix, length and positional filters (Xiao et al., 2008).

Token IDs follow a global order, rarest first. A block containing `k` of a template's `n` tokens
must contain one of its `n - k + 1` rarest tokens, so only those are indexed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ourives.llm.ragged import RaggedArray, find, concat_ranges


class TemplateIndex:
    """An inverted index of non-empty template token sets.

    A block matches a template if it contains at least the fraction `threshold` of its tokens.
    """

    def __init__(
        self, templates: Sequence[np.ndarray], vocab_size: int, threshold: float
    ) -> None:
        token_sets = [np.unique(template) for template in templates]
        self.sizes = np.array([len(token_set) for token_set in token_sets])
        self._needed = np.ceil(np.round(threshold * self.sizes, 9)).astype(np.int64)
        self._tokens = vocab_size

        tokens = RaggedArray.of_lengths(np.concatenate(token_sets), self.sizes)
        template_ids = tokens.owners().astype(np.int64)
        self._memberships = template_ids * vocab_size + tokens.values
        prefix_indices = concat_ranges(
            tokens.bounds[:-1], self.sizes - self._needed + 1
        )
        prefix_indices = prefix_indices[
            np.argsort(tokens.values[prefix_indices], kind="stable")
        ]
        posting_counts = np.bincount(
            tokens.values[prefix_indices], minlength=vocab_size
        )
        self._postings = RaggedArray.of_lengths(
            template_ids[prefix_indices], posting_counts
        )
        self.is_prefix_token = posting_counts > 0

    def join(self, blocks: RaggedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block index, template index and containment score of every match.

        Each block must contain distinct token IDs in ascending order.
        """
        # Prefix filter: generate candidates from each template's rarest tokens only.
        fan_out = self._postings.lengths[blocks.values]
        positions = np.repeat(np.arange(len(blocks.values)), fan_out)
        template_ids = self._postings.values[
            concat_ranges(self._postings.bounds[blocks.values], fan_out)
        ]
        block_ids = blocks.owners_of(positions)
        # Length filter: the block must have at least `min_overlap` tokens. Positional filter: so
        # must its suffix from the matched token, which holds at a true match's first shared token.
        min_overlap = self._needed[template_ids]
        is_candidate = (blocks.lengths[block_ids] >= min_overlap) & (
            blocks.bounds[block_ids + 1] - positions >= min_overlap
        )
        pairs = np.unique(
            block_ids[is_candidate] * len(self.sizes) + template_ids[is_candidate]
        )
        block_ids, template_ids = np.divmod(pairs, len(self.sizes))

        lengths = blocks.lengths[block_ids]
        tokens = blocks.values[concat_ranges(blocks.bounds[block_ids], lengths)]
        is_shared = (
            find(
                self._memberships,
                np.repeat(template_ids, lengths) * self._tokens + tokens,
            )
            >= 0
        )
        overlap = RaggedArray.of_lengths(is_shared, lengths).sums(np.int64)
        is_match = overlap >= self._needed[template_ids]
        return (
            block_ids[is_match],
            template_ids[is_match],
            overlap[is_match] / self.sizes[template_ids[is_match]],
        )
