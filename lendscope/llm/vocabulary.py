"""Vocabulary and term weights for toxicity scoring: predictive stems plus all other words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.block_max import SparseVectors
from lendscope.llm.stems import find_first_stem_indices, compute_association_strengths
from lendscope.llm.tasks import Columns, map_slices
from lendscope.llm.texts import split_words
from lendscope.storage.workspace import materialize, release

# Weight of a word unrelated to the label. Kept low so that many such words cannot outweigh a stem.
_BASE_WEIGHT = 0.02

# Document frequency of each word in clean texts, toxic texts, and toxic texts with no predictive
# stem. The null word is counted in every text, so its row holds the totals.
_WORD_COUNTS_SCHEMA = "word bigint, clean bigint, toxic bigint, unexplained bigint"


@dataclass(frozen=True)
class Vocabulary:
    """Term ids, in order: stems, length, other known words (most frequent first), unseen words."""

    stems: list[str]
    # Sorted 64-bit word hashes and their corresponding term ids.
    hashes: np.ndarray
    terms: np.ndarray

    @property
    def unseen(self) -> int:
        """The last term id, reserved for out-of-vocabulary words."""
        return len(self.stems) + 1 + len(self.hashes)

    def count(self, texts: pa.Array) -> SparseVectors:
        """Return term frequencies per text. A word counts toward its strongest stem, if any.

        Each out-of-vocabulary word gets a separate entry under the ``unseen`` term. A text with a
        stem also gets a length term, which distinguishes incidental from frequent use of the stem.
        """
        words = split_words(texts)
        hashes = words.hashes().view(np.int64)
        terms = self.unseen + np.arange(len(hashes))
        vocab_idx = np.searchsorted(self.hashes, hashes)
        known_idx = np.flatnonzero(vocab_idx < len(self.hashes))
        known_idx = known_idx[self.hashes[vocab_idx[known_idx]] == hashes[known_idx]]
        terms[known_idx] = self.terms[vocab_idx[known_idx]]
        stems = find_first_stem_indices(words, self.stems)
        terms = np.where(stems < len(self.stems), stems, terms)
        text_idx, terms = words.owners, terms[words.codes]
        is_stem = terms < len(self.stems)
        lengths = text_idx[~is_stem & np.isin(text_idx, text_idx[is_stem])] << 32 | len(
            self.stems
        )
        keys, counts = np.unique(
            np.append(text_idx << 32 | terms, lengths), return_counts=True
        )
        text_idx, terms = np.divmod(keys, 2**32)
        return SparseVectors(
            len(texts), text_idx, np.minimum(terms, self.unseen), counts
        )


def compute_term_weights(
    examples: DataFrame, stems: list[str], min_lift: float
) -> tuple[Vocabulary, np.ndarray]:
    """Build the vocabulary and positive term weights from rows of ``text`` and ``toxic``.

    Stems have weight 1. Each other word is also tested on only the toxic texts that contain no
    stem, so a rare insult is detected however many texts contain the common ones.
    """

    def count_words(texts: pa.Array, toxic: pa.Array) -> Columns:
        words = split_words(texts)
        no_stem = find_first_stem_indices(words, stems) == len(stems)
        keys, _ = np.unique(words.owners << 32 | words.codes, return_counts=True)
        text_idx, codes = np.divmod(keys, 2**32)
        is_toxic = toxic.to_numpy(zero_copy_only=False)[text_idx]
        masks = (
            ~is_toxic,
            is_toxic,
            is_toxic & ~np.isin(text_idx, text_idx[~no_stem[codes]]),
        )
        freqs = [
            np.bincount(codes[mask], minlength=len(no_stem))[no_stem] for mask in masks
        ]
        n_texts = [len(np.unique(text_idx[mask])) for mask in masks]
        hashes = pa.array(words.hashes().view(np.int64)[no_stem])
        return pa.concat_arrays([hashes, pa.nulls(1, hashes.type)]), *map(
            np.append, freqs, n_texts
        )

    partials = map_slices(
        examples.select("text", "toxic"), count_words, _WORD_COUNTS_SCHEMA
    )
    count_cols = partials.columns[1:]
    is_total = F.col("word").isNull()
    doc_freqs = materialize(
        partials.groupBy("word").agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    totals = (
        F.sum(F.when(cond, F.col(c)))
        for cond in (is_total, ~is_total)
        for c in count_cols
    )
    n_texts, n_words = np.reshape(
        [total or 0 for total in doc_freqs.agg(*totals).first()], (2, -1)
    )

    def compute_weights(words: pa.Array, *counts: pa.Array) -> Columns:
        clean, *toxic = (column.to_numpy() for column in counts)
        weights = np.full(len(words), _BASE_WEIGHT)
        for group, freqs in enumerate(toxic, 1):
            # Short texts inflate the per-word rate and long ones the per-text rate; use the lower.
            per_word = compute_association_strengths(
                freqs, clean, n_words[group], n_words[0], min_lift
            )
            per_text = compute_association_strengths(
                freqs, clean, n_texts[group], n_texts[0], min_lift
            )
            weights = np.maximum(weights, np.minimum(per_word, per_text))
        return words, weights, clean + toxic[0]

    weighted = map_slices(
        doc_freqs.filter(~is_total),
        compute_weights,
        "word bigint, weight double, n_texts int",
    )
    hashes, weights, text_counts = (
        c.to_numpy() for c in weighted.toArrow().sort_by("word").columns
    )
    release(doc_freqs)
    order = np.argsort(-text_counts, kind="stable")
    vocabulary = Vocabulary(
        stems, hashes, (len(stems) + 1 + np.argsort(order)).astype(np.int32)
    )
    return vocabulary, np.concatenate(
        [np.ones(len(stems) + 1), weights[order], [_BASE_WEIGHT]]
    )
