"""A TF-IDF search index over labelled examples, built by Spark tasks.

Tasks vectorize the texts, deduplicate the vectors and build the index shards, which are written to
shared storage. The driver only collects the compressed shards and broadcasts them once.
"""

from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import lengths_to_row_indices, text_bytes
from lendscope.llm.block_max import (
    BLOCK_SIZE,
    BlockMaxIndex,
    SparseVectors,
    build_shard,
)
from lendscope.llm.tasks import Columns, map_groups, map_slices, with_computed_columns
from lendscope.llm.vocabulary import Vocabulary
from lendscope.operators.joins import broadcast_if_small
from lendscope.storage.workspace import materialize, release

# Maximum total size of the compressed shards broadcast to each executor.
MAX_INDEX_BYTES = 512 * 2**20

_SHARD_ENTRIES = 256 * BLOCK_SIZE

# Number of most frequent terms that get block-max bounds. A rarer term has about one posting per
# block, so its block maxima would just duplicate its postings.
_COMMON_TERMS = 128

# Weights are multiples of this step, so cosine sums are exact regardless of summation order.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24

# One term of a packed vector. Big-endian, so that packed vectors sort by their terms.
_PACKED_DTYPE = np.dtype([("term", ">i4"), ("weight", ">f4")])


@dataclass(frozen=True)
class TfIdfVectorizer:
    """Converts texts to L2-normalised TF-IDF vectors."""

    vocabulary: Vocabulary
    # Each term's inverse document frequency times its weight.
    scales: np.ndarray

    def __call__(self, texts: pa.Array) -> SparseVectors:
        counts = self.vocabulary.count(texts)
        weights = (1 + np.log(counts.weights)) * self.scales[counts.terms]
        norms = np.sqrt(np.bincount(counts.owners, weights**2))
        quantized = np.maximum(
            1, np.floor(weights / norms[counts.owners] / _WEIGHT_QUANTIZATION_STEP)
        )
        return replace(
            counts, weights=(quantized * _WEIGHT_QUANTIZATION_STEP).astype(np.float32)
        )


@dataclass(frozen=True)
class ExampleIndex:
    """An index of examples. Identical vectors share one entry, with a count for each label."""

    tf_idf: TfIdfVectorizer
    vectors: BlockMaxIndex
    # For each entry, the smallest doc id among the examples with its majority label.
    doc_ids: np.ndarray
    # Clean and toxic example counts per entry, followed by a sentinel row of zeros for "no match".
    counts: np.ndarray


def inverse_document_frequencies(
    texts: DataFrame, vocabulary: Vocabulary
) -> np.ndarray:
    """Compute each term's IDF over all texts. Out-of-vocabulary words get document frequency 1."""
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)
    oov_id = vocabulary.unseen

    def count_docs_per_term(batch: pa.Array) -> Columns:
        n_docs = np.bincount(
            vocabulary_bc.value.count(batch).terms, minlength=oov_id + 1
        )
        # Reuse the last slot for the total document count.
        n_docs[oov_id] = len(batch)
        return np.flatnonzero(n_docs), n_docs[n_docs > 0]

    partial_counts = map_slices(
        texts.select("text"), count_docs_per_term, "term int, n_docs bigint"
    )
    terms, totals = partial_counts.groupBy("term").sum("n_docs").toArrow().columns
    vocabulary_bc.destroy()
    n_docs = np.bincount(terms.to_numpy(), totals.to_numpy(), oov_id + 1)
    return 1 + np.log((1 + n_docs[-1]) / (1 + np.append(n_docs[:-1], 1)))


def index_examples(
    examples: DataFrame, tf_idf: TfIdfVectorizer, max_bytes: int = MAX_INDEX_BYTES
) -> tuple[Broadcast[ExampleIndex], DataFrame]:
    """Build and broadcast an index over a bounded sample of examples.

    Expects a unique ``doc_id``, ``toxic`` and ``text``. Also returns a scratch table of each
    example's ``toxic``, ``entry`` and packed ``vector``. Raises ``ValueError`` if the index exceeds
    ``max_bytes``, before any of it is collected to the driver.
    """
    sc = examples.sparkSession.sparkContext
    tf_idf_bc = sc.broadcast(tf_idf)
    packed_df = with_computed_columns(
        examples, "text", lambda t: [_pack_vectors(tf_idf_bc.value(t))], "vector binary"
    )
    # Sort vectors with the same first term and similar length together so they share block maxima.
    sort_key = F.struct(
        F.substring("vector", 1, 4), F.length("vector"), F.sha2("vector", 256)
    )
    sort_key = sort_key.cast("struct<first_term: binary, length: int, digest: string>")
    packed_df = materialize(packed_df.withColumn("key", sort_key), bulky=True)
    tf_idf_bc.destroy()

    entries = materialize(_entries(packed_df))
    indexed_df = packed_df.join(
        broadcast_if_small(entries.select("key", "entry", "shown")), "key"
    )
    indexed_df = materialize(indexed_df.drop("key"), bulky=True)
    # The terms after the stems are sorted by descending frequency.
    n_stems = len(tf_idf.vocabulary.stems)
    common = range(n_stems, n_stems + _COMMON_TERMS)
    shards = _materialize_shards(
        indexed_df.filter(F.col("doc_id") == F.col("shown")), common
    )
    (n_bytes,) = shards.agg(F.sum("n_bytes")).first()
    if (n_bytes or 0) > max_bytes:
        raise ValueError(
            f"the index has {n_bytes} bytes, over {max_bytes}; use a smaller sample"
        )

    entry_table = (
        entries.select("entry", "shown", "n_clean", "n_toxic")
        .toArrow()
        .sort_by("entry")
    )
    _, doc_ids, *counts = (column.to_numpy() for column in entry_table.columns)
    contents = [
        content for _, content in sorted(shards.drop("n_bytes").toLocalIterator())
    ]
    release(packed_df, entries, shards)
    vectors = BlockMaxIndex(contents, len(doc_ids), len(tf_idf.scales), common)
    counts = np.vstack([np.column_stack(counts), [0, 0]])
    return sc.broadcast(ExampleIndex(tf_idf, vectors, doc_ids, counts)), indexed_df


def unpack_vectors(packed: pa.Array) -> SparseVectors:
    """Deserialize a packed ``vector`` column into sparse vectors."""
    data, offsets = text_bytes(packed)
    entries = data.view(_PACKED_DTYPE).astype(_PACKED_DTYPE.newbyteorder("="))
    row_indices = lengths_to_row_indices(np.diff(offsets) // _PACKED_DTYPE.itemsize)
    return SparseVectors(len(packed), row_indices, entries["term"], entries["weight"])


def _pack_vectors(vectors: SparseVectors) -> list[bytes]:
    entries = np.empty(len(vectors.terms), _PACKED_DTYPE)
    entries["term"], entries["weight"] = vectors.terms, vectors.weights
    offsets = np.searchsorted(vectors.owners, np.arange(vectors.count + 1))
    return [entries[start:stop].tobytes() for start, stop in pairwise(offsets)]


def _entries(packed_df: DataFrame) -> DataFrame:
    """Deduplicate the vectors and assign each an entry id.

    The ranking runs in a single task, which is acceptable because the sample has few keys.
    """
    is_toxic = F.col("toxic")
    n_clean = F.count_if(~F.col("toxic"))
    n_toxic = F.count_if("toxic")
    min_clean_id, min_toxic_id = (
        F.min(F.when(label, F.col("doc_id"))) for label in (~is_toxic, is_toxic)
    )
    representative_id = (
        F.when(n_toxic > n_clean, min_toxic_id).otherwise(min_clean_id).alias("shown")
    )
    deduped_df = packed_df.groupBy("key").agg(
        n_clean.alias("n_clean"), n_toxic.alias("n_toxic"), representative_id
    )
    return deduped_df.withColumn(
        "entry", F.row_number().over(Window.orderBy("key")) - 1
    )


def _materialize_shards(entries: DataFrame, common: range) -> DataFrame:
    shard_id = F.floor(F.col("entry") / _SHARD_ENTRIES).alias("shard")
    rows = entries.select(shard_id, "entry", "vector")
    schema = "shard bigint, content binary"
    shards = map_groups(rows, ["shard"], partial(_build_shards, common), schema)
    return materialize(shards.withColumn("n_bytes", F.length("content")), bulky=True)


def _build_shards(common: range, rows: pa.RecordBatch, offsets: np.ndarray) -> Columns:
    groups = (rows[start:stop].sort_by("entry") for start, stop in pairwise(offsets))
    contents = [
        build_shard(unpack_vectors(group["vector"]), common) for group in groups
    ]
    return rows["shard"].take(offsets[:-1]), contents
