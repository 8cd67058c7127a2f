"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from the in-domain documents and a background model from the
whole corpus. Both share the same order, interpolation weights and vocabulary. Neither is pruned or
collected on a single node: the corpus is partitioned into blocks, and an exchange with bounded
fan-out sends each block the global counts of its own n-grams. One round trip builds the vocabulary
and a second builds the models. N-grams are shuffled as 64-bit hashes in packed arrays.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.llm.arrays import lengths_to_offsets, lengths_to_row_indices, splitmix64
from lendscope.llm.exchange import FAN_OUT, PACKET_SCHEMA, Exchange, read_replies
from lendscope.llm.tasks import ship_package
from lendscope.llm.texts import readable, split_words

BLOCK_BYTES = 4 * 2**20

# Per-document overhead added to the text size when sizing blocks.
_ROW_BYTES = 32

_SCORE_SCHEMA = (
    "doc_id bigint, in_target boolean, n_tokens bigint, "
    "target_loss double, background_loss double, score double"
)

# Reserved keys for the empty n-gram, the document start and end tokens, and the unknown token.
_EMPTY, _START, _END, _UNKNOWN = splitmix64(np.arange(1, 5))


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    weights: tuple[float, ...] = (0.9, 0.2),
    min_count: int = 2,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score the full ``text`` of each ``doc_id`` by target minus background cross-entropy.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, the mean loss per token in bits under each
    model, and their difference ``score``, which is lower for documents more like the target.

    Tokens are lower-cased words, runs of symbols, and one end token. The vocabulary contains the
    tokens that occur at least ``min_count`` times in the target; all others map to the unknown
    token. ``weights`` has one entry per order: the interpolation weight of that order's relative
    frequency against the lower orders. The base distribution is the corpus unigram frequency. Each
    document is scored with leave-one-out counts, so neither model benefits from having seen it.

    A null or empty text has only the end token, and a null flag is treated as false. Without target
    documents every token is unknown. Null ids are scored like any other. Rows are deduplicated on
    id, text and flag before counting and scoring. Other columns are ignored, and empty input gives
    empty output. ``block_bytes`` and ``fan_out`` control partitioning and do not affect results.
    """
    if not weights or not all(0 <= weight < 1 for weight in weights):
        raise ValueError("each order needs a weight of at least 0 and below 1")
    ship_package(docs.sparkSession)
    input_df = docs.select(
        F.col("doc_id").cast("bigint"),
        readable(),
        F.coalesce(in_target, F.lit(False)).alias("in_target"),
    )
    (total_bytes,) = input_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    # The three passes below share one plan, so Spark shuffles the texts once and reuses the output.
    blocks = (
        input_df.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks))
        .repartition("block")
        .distinct()
        .groupBy("block")
    )
    processor = _BlockProcessor(weights, min_count, Exchange(n_blocks, fan_out))

    def aggregate_counts(requests: DataFrame, holds_words: bool) -> DataFrame:
        replies = processor.exchange.replies(requests, lambda table: table[1:])
        return replies.withColumn("holds_words", F.lit(holds_words))

    word_totals = aggregate_counts(
        blocks.applyInArrow(lambda texts: processor.count_words(texts), PACKET_SCHEMA),
        True,
    )
    ngram_totals = aggregate_counts(
        _cogroup_with_replies(
            blocks, word_totals, processor.count_ngrams, PACKET_SCHEMA
        ),
        False,
    )
    return _cogroup_with_replies(
        blocks, word_totals.unionByName(ngram_totals), processor.score, _SCORE_SCHEMA
    )


def _cogroup_with_replies(
    blocks: GroupedData, replies: DataFrame, func, schema: str
) -> DataFrame:
    cogrouped = blocks.cogroup(replies.groupBy("receiver"))
    return cogrouped.applyInArrow(lambda texts, packets: func(texts, packets), schema)


class _TokenBlock:
    """The concatenated tokens of all documents in a block."""

    def __init__(self, docs: pa.Table) -> None:
        words = split_words(docs["text"].combine_chunks(), keep_symbols=True)
        self.number = docs["block"][0].as_py()
        self.lengths = words.per_text + 1
        self.offsets, self.owners = lengths_to_offsets(
            self.lengths
        ), lengths_to_row_indices(self.lengths)
        self.in_target = docs["in_target"].to_numpy()[self.owners]
        self.word_keys, key_indices = np.unique(
            np.append(words.hashes(), _END), return_inverse=True
        )
        self.words = key_indices[
            np.insert(words.codes, np.cumsum(words.per_text), len(words.distinct))
        ]

    def tokens(self, in_vocabulary: np.ndarray) -> np.ndarray:
        """Return each token's key, given a vocabulary membership mask over the distinct words."""
        return np.where(
            in_vocabulary | (self.word_keys == _END), self.word_keys, _UNKNOWN
        )[self.words]

    def ngrams(self, tokens: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted unique n-gram keys and a matrix of indices into them.

        Row ``n`` of the matrix, from 0 to ``order``, indexes the n-gram ending at each token.
        """
        hashes = [np.full(len(tokens), _EMPTY), tokens]
        for length in range(2, order + 1):
            hashes.append(
                splitmix64(
                    splitmix64(self.previous(hashes[-1], _START) + length) + tokens
                )
            )
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        keys, key_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        return keys, key_indices[encoded.indices.to_numpy()].reshape(len(hashes), -1)

    def previous(self, values: np.ndarray, fill_value: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def own_counts(self, key_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's n-gram."""
        doc_ngram_pairs = self.owners << 32 | key_indices
        _, inverse, counts = np.unique(
            doc_ngram_pairs, return_inverse=True, return_counts=True
        )
        return counts[inverse]


@dataclass(frozen=True)
class _BlockProcessor:
    """Runs the three passes over a block. Keys are sorted, so no pass depends on row order."""

    weights: tuple[float, ...]
    min_count: int
    exchange: Exchange

    def count_words(self, docs: pa.Table) -> pa.Table:
        block = _TokenBlock(docs)
        return self._requests(block, block.word_keys, block.words[None])

    def count_ngrams(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = _TokenBlock(docs)
        return self._requests(block, *self._ngrams(block, replies))

    def score(self, docs: pa.Table, replies: pa.Table) -> pa.Table:
        block = _TokenBlock(docs)
        _, key_indices = self._ngrams(block, replies)
        target_counts, background_counts = _read_totals(replies, holds_words=False)
        in_doc_counts = np.array(
            [block.lengths[block.owners], *map(block.own_counts, key_indices[1:])]
        )
        base_probs = (
            background_counts[key_indices[1]] / background_counts[key_indices[0]]
        )
        target_loss = self._losses(
            block,
            target_counts[key_indices] - in_doc_counts * block.in_target,
            base_probs,
        )
        background_loss = self._losses(
            block, background_counts[key_indices] - in_doc_counts, base_probs
        )
        losses = {
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
        mean_losses = {
            name: np.bincount(block.owners, x) / block.lengths
            for name, x in losses.items()
        }
        passthrough_columns = {name: docs[name] for name in ("doc_id", "in_target")}
        return pa.table(
            {**passthrough_columns, "n_tokens": block.lengths, **mean_losses}
        )

    def _ngrams(
        self, block: _TokenBlock, replies: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        target_counts, _ = _read_totals(replies, holds_words=True)
        return block.ngrams(
            block.tokens(target_counts >= self.min_count), len(self.weights)
        )

    def _losses(
        self, block: _TokenBlock, counts: np.ndarray, probs: np.ndarray
    ) -> np.ndarray:
        """Compute each token's loss in bits from one model's n-gram counts and base probabilities."""
        # Every document has one start and one end, so the end token count is also the start count.
        n_documents = counts[1][block.offsets[1:] - 1]
        for length, weight in enumerate(self.weights, 1):
            context_counts = (
                block.previous(counts[length - 1], n_documents)
                if length > 1
                else counts[0]
            )
            interpolated = (
                weight * counts[length] / np.maximum(context_counts, 1)
                + (1 - weight) * probs
            )
            probs = np.where(context_counts > 0, interpolated, probs)
        return -np.log2(probs)

    def _requests(
        self, block: _TokenBlock, keys: np.ndarray, key_indices: np.ndarray
    ) -> pa.Table:
        """Build request packets with each key's target count and total count within the block."""
        indices_by_model = (key_indices[:, block.in_target], key_indices)
        counts = [
            np.bincount(indices.ravel(), minlength=len(keys)).astype(np.uint64)
            for indices in indices_by_model
        ]
        return self.exchange.requests(block.number, np.array([keys, *counts]))


def _read_totals(replies: pa.Table, holds_words: bool) -> np.ndarray:
    """Return the global target and background counts for a block's sorted keys."""
    packets = replies.filter(replies["holds_words"].to_numpy() == holds_words)
    return read_replies(packets).astype(float)
