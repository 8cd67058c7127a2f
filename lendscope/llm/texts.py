"""Shared helpers for text operators: UTF-8 sanitization, document keys and word tokenization."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.arrays import split_utf8, lengths_to_row_indices, text_bytes

_SPACE, _SYMBOL, _LETTER = range(3)

_KIND_OF_BYTE = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _LETTER if byte >= 0x80 or chr(byte).isalnum() else _SYMBOL
        )
        for byte in range(256)
    ],
    np.uint8,
)

# Unicode punctuation and symbol blocks as (min prefix, max prefix, byte length), where the prefix
# is the first two UTF-8 bytes: Latin-1 punctuation, U+2000 to U+2BFF, CJK punctuation, and emoji.
_SYMBOL_BLOCKS = (
    (0xC280, 0xC2BF, 2),
    (0xE280, 0xE2AF, 3),
    (0xE380, 0xE380, 3),
    (0xF09F, 0xF09F, 4),
)


def readable(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with "" and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def document_key() -> Column:
    """Return a composite key of id and text hash, since ids may be null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def with_documents(decisions: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each decision on ``key`` to one deterministically chosen row of ``docs``, as ``doc``."""
    # A join key type mismatch, even just in nullability, would shuffle the texts a second time.
    key = key.cast(decisions.schema["key"].dataType)
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    keyed_df = docs.select(
        key.alias("key"), F.struct("*").alias("doc"), tiebreaker.alias("details")
    )
    return (
        keyed_df.groupBy("key")
        .agg(F.min_by("doc", "details").alias("doc"))
        .join(decisions, "key")
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: the distinct words, and an index into them for each token."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return lengths_to_row_indices(self.per_text)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array, keep_symbols: bool = False) -> TokenizedTexts:
    """Lowercase and tokenize texts into alphanumeric runs and, optionally, runs of symbols."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    byte_classes = _KIND_OF_BYTE[data]
    lead_idx = np.flatnonzero(data >= 0xC2)
    prefixes = data[lead_idx].astype(np.int32) << 8 | data[lead_idx + 1]
    for low, high, length in _SYMBOL_BLOCKS:
        byte_classes[
            lead_idx[(prefixes >= low) & (prefixes <= high), None] + np.arange(length)
        ] = _SYMBOL

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    is_token = byte_classes[bounds[:-1]] >= (_SYMBOL if keep_symbols else _LETTER)
    words = split_utf8(data, bounds).filter(is_token).dictionary_encode()
    token_counts = np.diff(np.searchsorted(bounds[:-1][is_token], offsets))
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), token_counts)
