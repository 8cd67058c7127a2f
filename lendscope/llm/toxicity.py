"""Toxicity scoring by k-nearest neighbours (kNN), using exact TF-IDF cosine similarity.

The labelled examples are a bounded sample, so their index is broadcast and scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import to_list_array, lengths_to_offsets, splitmix64
from lendscope.llm.calibration import Calibration
from lendscope.llm.example_index import (
    MAX_INDEX_BYTES,
    ExampleIndex,
    TfIdfVectorizer,
    index_examples,
    inverse_document_frequencies,
    unpack_vectors,
)
from lendscope.llm.stems import select_stems
from lendscope.llm.tasks import (
    Columns,
    map_slices,
    spent_shuffles_freed,
    with_computed_columns,
)
from lendscope.llm.texts import readable, split_words
from lendscope.llm.vocabulary import compute_term_weights
from lendscope.storage.workspace import materialize, release

MAX_EXAMPLES = 40_000
MAX_EXAMPLE_BYTES = 256 * 2**20
THRESHOLD = 0.5

# Each neighbour's vote is weighted by 1 / (cosine distance + _VOTE_SMOOTHING).
_VOTE_SMOOTHING = 0.05

# MinHash LSH: examples are near-duplicates if any band (a pair of shingle min-hashes) matches.
_NUM_BANDS = 6
_SHINGLE_WORDS = 5

_SCORES_SCHEMA = (
    "score double, stems array<string>, "
    "neighbours array<struct<doc_id: bigint, cosine: double, toxic_share: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN model: the broadcast example index and the calibration that maps votes to scores."""

    examples: Broadcast[ExampleIndex]
    # Stems that predict toxicity, strongest first.
    stems: list[str]
    k: int
    calibration: Calibration

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's score, matched stems and voting neighbours."""
        index = self.examples.value
        vectors = index.tf_idf(texts)
        cosines, entries = index.vectors.nearest(vectors, self.k)
        votes, is_voter = _compute_knn_vote(cosines, index.counts[entries], self.k)
        counts = index.counts[entries[is_voter]]
        neighbours = pa.StructArray.from_arrays(
            [
                index.doc_ids[entries[is_voter]],
                cosines[is_voter],
                counts[:, 1] / counts.sum(axis=1),
            ],
            ["doc_id", "cosine", "toxic_share"],
        )
        is_stem = vectors.terms < len(self.stems)
        stems = pa.array(self.stems, pa.string()).take(vectors.terms[is_stem])
        return (
            self.calibration(votes),
            to_list_array(
                np.searchsorted(vectors.owners[is_stem], np.arange(len(texts) + 1)),
                stems,
            ),
            to_list_array(lengths_to_offsets(is_voter.sum(axis=1)), neighbours),
        )

    def release(self) -> None:
        """Destroy the broadcast index on all nodes. The model cannot be used afterwards."""
        self.examples.destroy()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 15,
    max_examples: int = MAX_EXAMPLES,
    min_lift: float = 8.0,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> ToxicityModel:
    """Fit a model on the ``text`` of the ``docs`` whose ``doc_id`` has a ``toxic`` label.

    Training uses a hash-based sample of at most ``max_examples`` documents and
    ``max_example_bytes`` of text, with both limits split evenly between the labels. Texts are never
    truncated: if a label exceeds its byte budget, its longest texts are dropped. This bounds the
    model size, since every word in an example either becomes a term or maps to a stem. An index
    larger than ``max_index_bytes`` raises an error. Document frequencies are computed over all of
    ``docs``. Scores are calibrated on leave-one-out votes, weighted to the true class distribution.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. Exact
    and near-duplicates count as one example. If there are no toxic examples, every score is 0.
    """
    texts = docs.select("doc_id", readable())
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    with spent_shuffles_freed(docs.sparkSession):
        examples = _build_training_examples(
            texts, doc_labels, max_examples // 2, max_example_bytes // 2
        )
        stems = select_stems(examples, min_lift)
        vocabulary, weights = compute_term_weights(examples, stems, min_lift)
        vectorizer = TfIdfVectorizer(
            vocabulary, weights * inverse_document_frequencies(texts, vocabulary)
        )
        index, vectors = index_examples(examples, vectorizer, max_index_bytes)
        class_counts = doc_labels.agg(
            F.count_if(~F.col("toxic")), F.count_if("toxic")
        ).first()
        calibration = _calibrate(index, vectors, k, np.array(class_counts))
    release(examples, vectors)
    return ToxicityModel(index, stems, k, calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` with its toxicity probability, ``score``, and columns explaining the score.

    ``stems`` lists the predictive stems found in the text. ``neighbours`` lists the voting
    examples, nearest first, with ties broken deterministically. The score depends only on the text,
    which is never truncated. A text that shares no terms with any example, such as a null or empty
    one, gets no toxic votes. Rows are scored independently, so duplicates are preserved. Existing
    columns with the same name as an output column are replaced; others pass through.
    """
    return with_computed_columns(
        docs.withColumn("text", readable()), "text", model.score, _SCORES_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores below ``threshold``, with all columns unchanged."""
    scored_df = score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model)
    return scored_df.filter(F.col("score") < threshold).select("doc.*")


def _build_training_examples(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample labelled texts within per-label row and byte limits, dropping near-duplicates."""
    sample = materialize(_sample_per_label(texts, labels, max_rows))
    sizes = sample.select("doc_id", "toxic", F.octet_length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy("toxic").orderBy("size", "doc_id")
    )
    over_budget_df = sizes.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") > max_bytes
    )
    excluded_ids = materialize(
        _find_near_duplicates(sample).union(over_budget_df.select("doc_id"))
    )
    examples = materialize(sample.join(F.broadcast(excluded_ids), "doc_id", "anti"))
    release(sample, excluded_ids)
    return examples


def _sample_per_label(
    texts: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    toxic_df, clean_df = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label in (True, False)
    )
    sample = texts.join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
    return sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _find_near_duplicates(sample: DataFrame) -> DataFrame:
    """Return near-duplicate ids to drop; many copies would make all their words look predictive."""
    bands_df = with_computed_columns(
        sample, "text", _compute_lsh_bands, "bands array<bigint>"
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "band"))
    exploded_df = bands_df.withColumn("band", F.explode("bands")).withColumn(
        "first", min_doc_id
    )
    return (
        exploded_df.filter(F.col("doc_id") > F.col("first")).select("doc_id").distinct()
    )


def _compute_lsh_bands(texts: pa.Array) -> Columns:
    words = split_words(texts)
    hashes = words.hashes()[words.codes]
    text_indices = words.owners
    shingles = hashes.copy()
    for lag in range(1, _SHINGLE_WORDS):
        lagged_hashes = np.where(
            text_indices[lag:] == text_indices[:-lag], hashes[:-lag], 0
        )
        shingles[lag:] += lagged_hashes * (2 * lag + 1)
    min_hashes = np.full((2 * _NUM_BANDS, len(texts)), np.iinfo(np.uint64).max)
    for seed, row in enumerate(min_hashes):
        np.minimum.at(row, text_indices, splitmix64(shingles + seed))
    bands = (splitmix64(min_hashes[::2]) + min_hashes[1::2]).astype(np.int64)
    return [to_list_array(np.arange(len(texts) + 1) * _NUM_BANDS, bands.T.ravel())]


def _compute_knn_vote(
    cosines: np.ndarray, counts: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance-weighted toxic fraction of the k nearest examples, and a voter mask."""
    entry_sizes = counts.sum(axis=2)
    n_voters = np.clip(
        k - (np.cumsum(entry_sizes, axis=1) - entry_sizes), 0, entry_sizes
    )
    weights = n_voters / (1 - cosines + _VOTE_SMOOTHING)
    toxic_weight = (weights * counts[:, :, 1] / np.maximum(entry_sizes, 1)).sum(axis=1)
    return (
        toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny),
        n_voters > 0,
    )


def _calibrate(
    index: Broadcast[ExampleIndex], vectors: DataFrame, k: int, class_counts: np.ndarray
) -> Calibration:
    """Fit the calibration curve on the examples' leave-one-out kNN votes."""

    def compute_votes(
        self_entries: pa.Array, toxic: pa.Array, packed_vectors: pa.Array
    ) -> Columns:
        cosines, entries = index.value.vectors.nearest(
            unpack_vectors(packed_vectors), k + 1
        )
        is_self_match = entries == self_entries.to_numpy()[:, None]
        self_counts = (
            is_self_match[:, :, None] * np.eye(2, dtype=int)[toxic.to_numpy()][:, None]
        )
        return (
            toxic,
            _compute_knn_vote(cosines, index.value.counts[entries] - self_counts, k)[0],
        )

    labelled_df = vectors.select("entry", F.col("toxic").cast("int"), "vector")
    votes_table = map_slices(
        labelled_df, compute_votes, "toxic int, vote double"
    ).toArrow()
    votes_table = votes_table.sort_by([("toxic", "ascending"), ("vote", "ascending")])
    toxic, votes = (column.to_numpy() for column in votes_table.columns)
    class_weights = class_counts / np.maximum(1, np.bincount(toxic, minlength=2))
    return Calibration.fit(
        votes, toxic * class_weights[1], (1 - toxic) * class_weights[0]
    )
