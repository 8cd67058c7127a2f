"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if each token encodes to itself and no
merge would cross the boundary between adjacent tokens. All words are therefore tokenized by greedy
longest match, the boundaries are validated in one batch, and only words with an invalid boundary
fall back to sequential BPE.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import chain, pairwise

import numpy as np
import pandas as pd

from lendscope.llm.arrays import lengths_to_offsets, lengths_to_row_indices

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeRules:
    """BPE merge rules for a vocabulary. A symbol is the ID of a token that no merge produces."""

    def __init__(
        self, vocabulary: Mapping[str, int], rules: Sequence[Sequence[str]]
    ) -> None:
        self._size = vocab_size = max(vocabulary.values()) + 1
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in rules]
        self._made = [merged_id for _, _, merged_id in rules]
        self._rank_of_pair = {
            a * vocab_size + b: rank for rank, (a, b, _) in enumerate(rules)
        }
        self._pairs = pd.Index(list(self._rank_of_pair), dtype=np.int64)
        self._ranks = np.array([*self._rank_of_pair.values(), _NO_MERGE_RANK])

        # For each token, record the rank and input pair of the first merge that produces it.
        self._birth, self._left, self._right = np.full((3, vocab_size), -1)
        for rank, (a, b, merged_id) in reversed(list(enumerate(rules))):
            self._birth[merged_id], self._left[merged_id], self._right[merged_id] = (
                rank,
                a,
                b,
            )
        self._edges, self._token_at = self._trie(self._self_encoding_spellings())

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the token IDs and the token count per word.

        ``lengths`` gives the number of symbols in each word. Words must be non-empty.
        """
        tokens, word_ids = self.propose(symbols, lengths)
        boundaries = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_compatible = self.compatible(tokens[boundaries], tokens[boundaries + 1])
        failed_ids = np.unique(word_ids[boundaries[~is_compatible]])

        offsets = lengths_to_offsets(lengths)
        reencoded = [
            self.merge(symbols[offsets[i] : offsets[i + 1]].tolist())
            for i in failed_ids
        ]
        is_valid = ~np.isin(word_ids, failed_ids)
        tokens = np.append(
            tokens[is_valid], np.fromiter(chain.from_iterable(reencoded), np.int64)
        )
        word_ids = np.append(
            word_ids[is_valid],
            np.repeat(failed_ids, np.fromiter(map(len, reencoded), int)),
        )
        sort_indices = np.argsort(word_ids, kind="stable")
        return tokens[sort_indices], np.bincount(word_ids, minlength=len(lengths))

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match and return the token IDs and their word indices."""
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_row_indices(lengths)
        word_ends = offsets[1:][word_ids]
        longest_matches = symbols.copy()
        match_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        nodes = symbols
        depth = 1
        while len(starts):
            in_bounds = starts + depth < word_ends[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
            edges = self._edges.get_indexer(
                nodes * self._size + symbols[starts + depth]
            )
            starts = starts[edges >= 0]
            edges = edges[edges >= 0]
            depth = depth + 1
            tokens = self._token_at[edges]
            nodes = edges + self._size
            match_starts = starts[tokens >= 0]
            longest_matches[match_starts], match_ends[match_starts] = (
                tokens[tokens >= 0],
                match_starts + depth,
            )

        is_selected = np.zeros(len(symbols), bool)
        starts = offsets[:-1]
        while len(starts):
            is_selected[starts] = True
            starts = match_ends[starts][match_ends[starts] < word_ends[starts]]
        return longest_matches[is_selected], word_ids[is_selected]

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs that no merge ranked below ``rank_limit`` would cross.

        Undoes the merges that produced both tokens in reverse order. After each step, the two
        tokens at the boundary must not have a rule that applies before the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            crosses_boundary = (
                self._ranks[self._pairs.get_indexer(left * self._size + right)]
                < rank_limit
            )
            is_compatible[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.maximum(self._birth[left], self._birth[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            # A rule applies left to right, so it merges across the boundary before forming `right`.
            undo_left = self._birth[left] > self._birth[right]
            rank_limit = np.where(undo_left, self._birth[left], self._birth[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Encode one word with sequential BPE, applying the lowest-ranked, leftmost merge first."""
        get_rank = self._rank_of_pair.get
        vocab_size = self._size
        tokens = list(symbols)
        end = len(tokens)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = (get_rank(a * vocab_size + b) for a, b in pairwise(tokens))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank is not None)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if (
                right_pos == end
                or get_rank(tokens[pos] * vocab_size + tokens[right_pos]) != rank
            ):
                continue
            tokens[pos], tokens[right_pos] = self._made[rank], -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for a, b in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                rank = (
                    get_rank(tokens[a] * vocab_size + tokens[b])
                    if a >= 0 and b < end
                    else None
                )
                if rank is not None:
                    heapq.heappush(heap, (rank, a))
        return [token for token in tokens if token >= 0]

    def _self_encoding_spellings(self) -> dict[int, tuple[int, ...]]:
        """Return the symbol sequence of each token that encodes to itself."""
        token_symbols = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._birth < 0).tolist()
        }
        tokens = np.argsort(self._birth)[len(token_symbols) :]
        left = self._left[tokens]
        right = self._right[tokens]
        is_compatible = self.compatible(left, right, self._birth[tokens])
        for token, a, b in np.column_stack([tokens, left, right])[
            is_compatible
        ].tolist():
            if a in token_symbols and b in token_symbols:
                token_symbols[token] = token_symbols[a] + token_symbols[b]
        return token_symbols

    def _trie(
        self, token_symbols: Mapping[int, tuple[int, ...]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie over the tokens' symbol sequences.

        Returns the edges, keyed by node and symbol, and the token ending at each edge (-1 if none).
        A sequence's first symbol is its own node ID, and edge ``e`` leads to node ``_size + e``.
        """
        edges: dict[int, int] = {}
        token_by_node = {}
        for token, (node, *suffix) in token_symbols.items():
            for symbol in suffix:
                node = edges.setdefault(
                    node * self._size + symbol, self._size + len(edges)
                )
            token_by_node[node] = token
        edge_tokens = np.array(
            [token_by_node.get(node, -1) for node in edges.values()], np.int64
        )
        return pd.Index(list(edges), dtype=np.int64), edge_tokens
