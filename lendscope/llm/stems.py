"""Select stems that predict toxicity, and score other words by their association with the label.

With uniform word weights, nearest neighbours match on topic rather than tone. A likelihood-ratio
test (G-test) is therefore used to measure how strongly each stem or word is associated with the
label.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tasks import Columns, map_slices
from lendscope.llm.texts import TokenizedTexts, split_words
from lendscope.storage.workspace import materialize

# Stems are prefixes of the word with a trailing space appended; None means the whole word.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, None)

# About one stem in 100,000 reaches this G statistic by chance.
_MIN_G_STATISTIC = 18.0
_MIN_TOXIC_TEXTS = 3

# Per stem: occurrences in toxic and clean texts (each word counted once per text) and the number of
# toxic texts containing it. The empty stem holds the totals over all words.
_STEM_COUNTS_SCHEMA = "stem string, toxic int, clean int, toxic_texts int"


def select_stems(examples: DataFrame, min_lift: float) -> list[str]:
    """Return the stems in ``text`` most associated with the ``toxic`` label, strongest first.

    A stem must be at least ``min_lift`` times as frequent in toxic texts as in clean ones. It is
    then retested on only the words that match no stronger stem; otherwise "wor" would be selected
    because of "worthless" and wrongly flag "work". All qualifying stems are returned, so their
    number is bounded only by the size of ``examples``.
    """
    examples = examples.select("text", "toxic")
    candidates = _select_significant_stems(
        map_slices(examples, _count_all_stems, _STEM_COUNTS_SCHEMA), min_lift
    )
    stem_counts = map_slices(
        examples, partial(_count_matched_stems, stems=candidates), _STEM_COUNTS_SCHEMA
    )
    confirmed = set(_select_significant_stems(stem_counts, min_lift))
    return [stem for stem in candidates if stem in confirmed]


def compute_association_strengths(
    toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int, min_lift: float
) -> np.ndarray:
    """Score how close each word is to the selection thresholds, from 0 to 1.

    ``toxic`` and ``clean`` are per-word counts; ``n_toxic`` and ``n_clean`` are the label totals.
    """
    if not n_toxic or not n_clean:
        return np.zeros(len(toxic))
    pooled_rate = np.maximum(toxic + clean, 1) / (n_toxic + n_clean)
    g_statistic = sum(
        2 * observed * np.log(np.maximum(observed, 1) / (total * pooled_rate))
        for observed, total in ((toxic, n_toxic), (clean, n_clean))
    )
    lift = toxic / n_toxic / ((clean + 0.5) / n_clean)
    threshold_ratios = (
        g_statistic / _MIN_G_STATISTIC,
        lift / min_lift,
        toxic / _MIN_TOXIC_TEXTS,
    )
    # Many words get halfway to the thresholds by chance, so the score decays steeply.
    return np.clip(threshold_ratios, 0, 1).prod(axis=0) ** 4


def _generate_stems(words: TokenizedTexts) -> Iterator[pa.Array]:
    space, separator = (pa.scalar(text, words.distinct.type) for text in (" ", ""))
    padded_words = pc.binary_join_element_wise(words.distinct, space, separator)
    for length in _STEM_LENGTHS:
        yield (
            pc.utf8_slice_codeunits(padded_words, 0, length) if length else padded_words
        )


def find_first_stem_indices(words: TokenizedTexts, stems: list[str]) -> np.ndarray:
    """Return the index of each distinct word's first matching stem, or ``len(stems)`` if none."""
    stem_array = pa.array(stems, words.distinct.type)
    stem_indices = (
        pc.index_in(stem, stem_array).fill_null(len(stems))
        for stem in _generate_stems(words)
    )
    return pc.min_element_wise(*stem_indices).to_numpy()


def _count_all_stems(texts: pa.Array, toxic: pa.Array) -> Columns:
    words = split_words(texts)
    stems = pa.concat_arrays(list(_generate_stems(words))).dictionary_encode()
    stem_indices = stems.indices.to_numpy().reshape(len(_STEM_LENGTHS), -1)
    # Short words produce the same stem at several lengths; count it only once.
    stem_indices = np.where(
        np.diff(stem_indices, axis=0, prepend=-1) == 0,
        len(stems.dictionary),
        stem_indices,
    )
    return _count_occurrences(words, toxic, stems.dictionary, stem_indices)


def _count_matched_stems(texts: pa.Array, toxic: pa.Array, stems: list[str]) -> Columns:
    words = split_words(texts)
    return _count_occurrences(
        words,
        toxic,
        pa.array(stems, pa.string()),
        find_first_stem_indices(words, stems)[None],
    )


def _count_occurrences(
    words: TokenizedTexts, toxic: pa.Array, stems: pa.Array, stem_indices: np.ndarray
) -> Columns:
    """Count stem occurrences per label.

    Each row of ``stem_indices`` maps distinct words to stems; an out-of-range index means no stem.
    """

    def count_with_total(indices: np.ndarray, total: int) -> np.ndarray:
        return np.append(
            np.bincount(indices.ravel(), minlength=len(stems))[: len(stems)], total
        )

    text_indices, codes = np.divmod(_distinct(words.owners << 32 | words.codes), 2**32)
    is_toxic = toxic.to_numpy(zero_copy_only=False)[text_indices]
    counts = [
        count_with_total(stem_indices[:, codes[mask]], mask.sum())
        for mask in (is_toxic, ~is_toxic)
    ]
    toxic_text_stems = (
        _distinct(text_indices[is_toxic] << 32 | stem_indices[:, codes[is_toxic]])
        % 2**32
    )
    return (
        pa.concat_arrays([stems, pa.array([""], stems.type)]),
        *counts,
        count_with_total(toxic_text_stems, 0),
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[np.diff(values, prepend=-1) > 0]


def _select_significant_stems(stem_counts: DataFrame, min_lift: float) -> list[str]:
    is_total = F.col("stem") == ""
    agg_df = stem_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in stem_counts.columns[1:])
    )
    agg_df = materialize(
        agg_df.filter(is_total | (F.col("toxic_texts") >= _MIN_TOXIC_TEXTS))
    )
    n_toxic, n_clean = agg_df.filter(is_total).select("toxic", "clean").first() or (
        0,
        0,
    )
    if not n_toxic or not n_clean:
        return []
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    g_statistic = _g_statistic_term(toxic, n_toxic * pooled_rate) + _g_statistic_term(
        clean, n_clean * pooled_rate
    )
    lift = toxic / n_toxic / ((clean + 0.5) / n_clean)
    significant_df = agg_df.filter(
        (g_statistic >= _MIN_G_STATISTIC) & (lift >= min_lift)
    )
    ranked_df = significant_df.orderBy(
        g_statistic.desc(), F.length(F.rtrim("stem")).desc(), "stem"
    )
    return [row.stem for row in ranked_df.select("stem").collect()]


def _g_statistic_term(observed: Column, expected: Column) -> Column:
    """Return one label's contribution to the G statistic."""
    return F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0)
