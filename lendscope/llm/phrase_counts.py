"""Exact frequent phrase counting using one FM-index per shard.

Each shard enumerates its n-grams by alternately extending intervals left and right. Most n-grams
are rare, and shuffling their text would move many times the corpus size, so counts are first
aggregated by a truncated hash. Collisions can only overestimate a count, so this prefilter has no
false negatives. Shards then decode the candidate n-grams, which are aggregated by text. Frequent
phrases occur in many shards, so they are also shuffled in packets and only expanded into rows once
pre-aggregated within a bucket (``lot``) that spans multiple shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    to_list_array,
    split_utf8,
    lengths_to_row_indices,
    pack,
    run_offsets,
    splitmix64,
    text_bytes,
    unpack,
)
from lendscope.llm.exchange import FAN_OUT, PACKET_SCHEMA, Exchange, read_frequent_keys
from lendscope.llm.fm_index import LEFT, RIGHT, BidirectionalIndex, NgramIntervals
from lendscope.llm.tasks import Columns, map_batches, rebatch, spent_shuffles_freed
from lendscope.llm.texts import readable
from lendscope.storage.workspace import materialize, release

SHARD_BYTES = 6 * 2**20

# Default language code for documents with a null language.
UNDETERMINED_LANG = "und"

# Word delimiters and segment delimiters. A phrase cannot cross a segment boundary.
_BLANKS, _STOPS = b" \t", b".,;:!?\n\v\f\r"
_BLANK, _STOP, _WORD = range(3)
_BYTE_CLASSES = np.array(
    [
        _BLANK if byte in _BLANKS else _STOP if byte in _STOPS else _WORD
        for byte in range(256)
    ],
    np.uint8,
)

# Base of the polynomial rolling hash, which allows an n-gram to be extended at either end.
_HASH_BASE = 0x9E3779B97F4A7C15

# Hash keys are sized so that the average count per key is at most this fraction of `min_count`.
_NOISE = 1 / 8

_SHARD_SCHEMA = (
    "shard bigint, n_ids bigint, transforms binary, "
    "words binary, langs array<string>, words_per_lang array<bigint>"
)
_PHRASE_PACKET_SCHEMA = "lot bigint, lang string, phrases binary, counts binary"
_COUNT_SCHEMA = "lang string, phrase string, count bigint"


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the ``count`` of each (``lang``, ``phrase``) that occurs at least ``min_count`` times.

    Each ``text`` is ASCII-lowercased in full and split into segments at punctuation and line
    breaks. A phrase is 1 to ``max_words`` consecutive words of a segment, joined by spaces.
    Overlapping occurrences are counted. The empty phrase holds each language's total word count, if
    nonzero. ``shard_bytes`` and ``fan_out`` control partitioning and do not affect the result.

    Null texts are treated as empty, null languages default to ``und``, and rows are not
    deduplicated. Other columns are ignored, and empty input gives empty output.
    """
    if min(min_count, max_words, shard_bytes) < 1:
        raise ValueError("all counts and sizes must be positive")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_index, batch in enumerate(rebatch(batches, shard_bytes)):
            shard_id = splitmix64(
                np.array([TaskContext.get().partitionId() << 32 | batch_index])
            )
            yield shard_id.view(np.int64), *(
                [field] for field in _build_shard_index(*batch.columns, max_words)
            )

    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED_LANG)
    )
    texts = docs.select(lang.alias("lang"), readable())
    shards = materialize(map_batches(texts, build_shards, _SHARD_SCHEMA), bulky=True)
    n_shards, n_ids = shards.agg(F.count("*"), F.sum("n_ids")).first()
    n_keys = max(
        int((n_ids or 0) * max_words / (min_count * _NOISE)), n_shards * fan_out
    )
    processor = _ShardProcessor(
        Exchange(n_shards, fan_out), min_count, max_words, n_keys.bit_length()
    )

    requests = map_batches(shards, processor.hashed_counts, PACKET_SCHEMA)
    threshold = F.when(F.col("phrase") == "", 1).otherwise(min_count)
    with spent_shuffles_freed(docs.sparkSession):
        replies = materialize(processor.exchange.frequent_keys(requests, min_count))
        cogrouped = shards.groupBy("shard").cogroup(replies.groupBy("receiver"))
        packets = cogrouped.applyInArrow(
            lambda shard, shard_replies: processor.spelled(shard, shard_replies),
            _PHRASE_PACKET_SCHEMA,
        )
        partial_counts = packets.groupBy("lot").applyInArrow(
            _sum_bucket_counts, _COUNT_SCHEMA
        )
        totals = partial_counts.groupBy("lang", "phrase").agg(
            F.sum("count").alias("count")
        )
        frequent_phrases = materialize(totals.filter(F.col("count") >= threshold))
    release(shards, replies)
    return frequent_phrases


def _build_shard_index(langs: pa.Array, texts: pa.Array, max_words: int) -> tuple:
    """Index a shard and return its serialized fields. Each (language, word) gets its own ID."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    byte_classes = byte_classes[boundaries[:-1]]
    doc_indices = lengths_to_row_indices(np.diff(np.searchsorted(boundaries, offsets)))
    is_word = byte_classes == _WORD
    segment_ids = (np.cumsum(byte_classes == _STOP) + doc_indices)[is_word]

    words = split_utf8(data, boundaries).filter(is_word).dictionary_encode()
    langs = langs.dictionary_encode()
    lang_codes = langs.indices.to_numpy().astype(np.int64)[doc_indices[is_word]]
    terms, ids = np.unique(
        lang_codes << 32 | words.indices.to_numpy(), return_inverse=True
    )
    ids = np.append(np.insert(ids + 1, run_offsets(segment_ids)[1:-1], 0), 0).astype(
        np.int32
    )
    vocab_text = " ".join(
        words.dictionary.take(terms & 0xFFFFFFFF).to_numpy(zero_copy_only=False)
    )
    return (
        len(ids),
        pack(BidirectionalIndex.transforms(ids, max_words)),
        zstandard.compress(vocab_text.encode()),
        langs.dictionary.to_pylist(),
        np.bincount(terms >> 32, minlength=len(langs.dictionary)),
    )


class _Shard:
    """A deserialized shard. The language code, word and hash arrays start at word ID 1."""

    def __init__(self, row: dict) -> None:
        self.index = BidirectionalIndex(unpack(row["transforms"]))
        self.words = zstandard.decompress(row["words"]).split()
        self.langs = pa.array(row["langs"])
        self.lang_codes = lengths_to_row_indices(row["words_per_lang"])
        lang_hashes = _hash_texts([lang.encode() for lang in row["langs"]])
        self.hashes = splitmix64(
            _hash_texts(self.words) ^ splitmix64(lang_hashes)[self.lang_codes]
        )

    def n_words_by_lang(self) -> np.ndarray:
        unigrams = self.index.extend(self.index.root(), LEFT)
        return np.bincount(self.lang_codes, unigrams.counts, len(self.langs)).astype(
            np.int64
        )

    def ngrams(
        self,
        max_words: int,
        key_bits: int,
        key_filter: Callable[[np.ndarray], np.ndarray | slice],
    ) -> Iterator[tuple[int, NgramIntervals, np.ndarray]]:
        """Yield (extension side, n-grams, hash keys) for each length, pruned by ``key_filter``."""
        ngrams = self.index.root()
        hashes = np.zeros(1, np.uint64)
        for length in range(max_words):
            side = RIGHT if length % 2 else LEFT
            ngrams = self.index.extend(ngrams, side)
            parent_hashes = hashes[ngrams.parents]
            word_hashes = self.hashes[ngrams.words - 1]
            if side == LEFT:
                hashes = (
                    word_hashes * np.uint64(pow(_HASH_BASE, length, 2**64))
                    + parent_hashes
                )
            else:
                hashes = parent_hashes * np.uint64(_HASH_BASE) + word_hashes
            keys = splitmix64(hashes) >> (64 - key_bits) << (64 - key_bits)
            selected = key_filter(keys)
            ngrams = ngrams.take(selected)
            hashes = hashes[selected]
            yield side, ngrams, keys[selected]


@dataclass(frozen=True)
class _ShardProcessor:
    """Runs the two passes over a shard: counting n-grams by hash, then decoding the candidates."""

    exchange: Exchange
    min_count: int
    max_words: int
    key_bits: int

    def hashed_counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for row in rows:
            levels = _Shard(row).ngrams(
                self.max_words, self.key_bits, lambda _: slice(None)
            )
            keys, counts = map(
                np.concatenate, zip(*((k, ngrams.counts) for _, ngrams, k in levels))
            )
            keys, sums = np.unique(np.repeat(keys, counts), return_counts=True)
            packets = self.exchange.requests(
                row["shard"], np.array([keys, sums.astype(np.uint64)])
            )
            yield from (packet_batch.columns for packet_batch in packets.to_batches())

    def spelled(self, shard_table: pa.Table, replies: pa.Table) -> pa.Table:
        """Return packets with a shard's candidate phrase counts and word totals per language."""
        shard = _Shard(*shard_table.to_pylist())
        frequent_keys = pa.array(read_frequent_keys(replies))
        levels = shard.ngrams(
            self.max_words,
            self.key_bits,
            lambda keys: np.flatnonzero(pc.is_in(keys, frequent_keys)),
        )
        words = pa.array(shard.words, pa.string())
        phrases = pa.array([""])
        lang_codes = np.arange(len(shard.langs))
        phrase_chunks = [pa.repeat("", len(lang_codes))]
        metadata_chunks = [
            (splitmix64(lang_codes), lang_codes, shard.n_words_by_lang())
        ]
        for side, ngrams, keys in levels:
            parts = words.take(ngrams.words - 1), phrases.take(ngrams.parents)
            joined = pc.binary_join_element_wise(
                *(parts if side == LEFT else parts[::-1]), " "
            )
            phrases = pc.ascii_trim(joined, " ")
            phrase_chunks.append(phrases)
            metadata_chunks.append(
                (keys, shard.lang_codes[ngrams.words - 1], ngrams.counts)
            )
        keys, lang_codes, counts = map(np.concatenate, zip(*metadata_chunks))

        # Each bucket covers one key range for a group of roughly `n_ranges` shards.
        n_ranges = self.exchange.radix
        shard_group = shard_table["shard"][0].as_py() % -(
            -self.exchange.n_blocks // n_ranges
        )
        bucket_ids = shard_group * n_ranges + ((keys >> 32) * n_ranges >> 32).astype(
            np.int64
        )
        return _partition_phrases(
            bucket_ids, lang_codes, shard.langs, pa.concat_arrays(phrase_chunks), counts
        )


def _partition_phrases(
    bucket_ids: np.ndarray,
    lang_codes: np.ndarray,
    lang_names: pa.Array,
    phrases: pa.Array,
    counts: np.ndarray,
) -> pa.Table:
    """Build one packet per bucket and language, with compressed, newline-delimited phrases."""
    order = np.lexsort((lang_codes, bucket_ids))
    offsets = run_offsets(bucket_ids[order], lang_codes[order])
    payloads = pc.binary_join(to_list_array(offsets, phrases.take(order)), "\n").cast(
        pa.binary()
    )
    first_indices = order[offsets[:-1]]
    return pa.table(
        {
            "lot": bucket_ids[first_indices],
            "lang": lang_names.take(lang_codes[first_indices]),
            "phrases": list(
                map(zstandard.ZstdCompressor().compress, payloads.to_pylist())
            ),
            "counts": [
                pack(counts[None, order[start:stop]])
                for start, stop in pairwise(offsets)
            ],
        }
    )


def _sum_bucket_counts(packets: pa.Table) -> pa.Table:
    payloads = map(
        zstandard.ZstdDecompressor().decompress, packets["phrases"].to_pylist()
    )
    phrases = pc.split_pattern(pa.array(list(payloads), pa.string()), "\n")
    counts = np.hstack(list(map(unpack, packets["counts"].to_pylist())))[0].astype(
        np.int64
    )
    langs = packets["lang"].take(phrases.value_parent_indices())
    rows = pa.table({"lang": langs, "phrase": phrases.flatten(), "count": counts})
    sums = rows.group_by(["lang", "phrase"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return sums.rename_columns({"count_sum": "count"})


def _hash_texts(texts: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))
