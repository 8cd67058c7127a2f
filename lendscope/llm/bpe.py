"""BPE encoding and decoding of text columns, matching the output of the ``tokenizers`` library.

The library is only used to normalise and pre-tokenize the distinct chunks in a batch of texts, as
configured in the tokenizer file. ``merges`` produces the tokens and Arrow maps them back to texts.
"""

import json
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame

from lendscope.llm.arrays import (
    to_list_array,
    split_utf8,
    list_lengths,
    lengths_to_offsets,
    text_bytes,
)
from lendscope.llm.merges import MergeRules
from lendscope.llm.tasks import Columns, with_computed_columns
from lendscope.llm.texts import readable

# Limits of the per-worker LRU cache of token ids: number of chunks and bytes per chunk.
_CACHED_CHUNKS = 500_000
_CACHED_CHUNK_BYTES = 40

# Byte-level vocabularies map printable bytes to themselves and all others to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
_BYTE_OF_LETTER = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}

# The penultimate UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

# Detects tokenizers that attach trailing whitespace to words, which breaks chunked encoding.
_PROBE_TEXT = "It's 2024.\n\nTwo  spaces,\tÉté\u00a0 ?\n end \n"


class Tokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    ``reserved`` strings become special tokens, with new ids if the file lacks them. The file's
    truncation, padding and post-processing settings are ignored.
    """

    def __init__(self, path: str, reserved: Sequence[str] = ()) -> None:
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        hf_tokenizer.add_special_tokens(list(reserved))
        settings = json.loads(hf_tokenizer.to_str())
        _validate_settings(settings)

        model = settings["model"]
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        self.merges = MergeRules(model["vocab"], model["merges"])
        self._inner_symbols = _build_symbol_table(model["vocab"], "")
        self._final_symbols = _build_symbol_table(
            model["vocab"], model["end_of_word_suffix"] or ""
        )

        self.decodes_bytes = settings["decoder"] is not None
        self._pieces = _build_decoding_table(
            hf_tokenizer.get_vocab(), self.decodes_bytes
        )
        self._cached_chunks = pa.array([], pa.large_string())
        self._cached_ids = pa.array([], pa.list_(pa.int32()))
        expected = hf_tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        if self.encode(pa.array([_PROBE_TEXT])).to_pylist() != [expected]:
            raise ValueError(
                "the tokenizer must not join a word with the white space after it"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        data, offsets = text_bytes(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = split_utf8(data, boundaries).dictionary_encode()
        ids = self._recall(chunks.dictionary).take(chunks.indices)
        return to_list_array(
            lengths_to_offsets(list_lengths(ids))[np.searchsorted(boundaries, offsets)],
            ids.flatten(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._pieces.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._pieces)))
        )
        offsets = lengths_to_offsets(list_lengths(ids))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        separator = b"" if self.decodes_bytes else b" "
        joined = pc.binary_join(to_list_array(offsets, tokens.drop_null()), separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _recall(self, chunks: pa.Array) -> pa.ListArray:
        """Return the ids of distinct chunks, encoding cache misses and updating the LRU order."""
        indices = (
            pc.index_in(chunks, self._cached_chunks).fill_null(-1).to_numpy().copy()
        )
        is_miss = indices < 0
        retain_mask = (
            pc.binary_length(self._cached_chunks).to_numpy() <= _CACHED_CHUNK_BYTES
        )
        retain_mask[indices[~is_miss]] = False
        indices[is_miss] = len(self._cached_chunks) + np.arange(is_miss.sum())
        new_ids = self._encode_chunks(
            chunks.filter(is_miss).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._cached_ids, new_ids]).take(indices)

        retained = np.flatnonzero(retain_mask)[: max(0, _CACHED_CHUNKS - len(chunks))]
        self._cached_chunks = pa.concat_arrays(
            [chunks, self._cached_chunks.take(retained)]
        )
        self._cached_ids = pa.concat_arrays([ids, self._cached_ids.take(retained)])
        return ids

    def _encode_chunks(self, chunks: Sequence[str]) -> pa.ListArray:
        special_ids = list(self.special_ids.values())
        word_index: dict[str | int, int] = {
            token: index for index, token in enumerate(special_ids)
        }
        indices, chunk_offsets = [], [0]
        for chunk in chunks:
            indices += [
                word_index.setdefault(word, len(word_index))
                for word in self._split(chunk)
            ]
            chunk_offsets.append(len(indices))

        tokens, lengths = self.merges.encode(
            *self.symbols(list(word_index)[len(special_ids) :])
        )
        tokens = np.append(special_ids, tokens).astype(np.int32)
        lengths = np.append(np.ones(len(special_ids), int), lengths)
        indices = np.array(indices, int)
        ids = to_list_array(lengths_to_offsets(lengths), tokens).take(indices).flatten()
        return to_list_array(lengths_to_offsets(lengths[indices])[chunk_offsets], ids)

    def _split(self, chunk: str) -> Iterator[str | int]:
        """Pre-tokenize a chunk, yielding byte-level words and special token ids in order."""
        for part in self._special.split(chunk):
            if part in self.special_ids:
                yield self.special_ids[part]
                continue
            if self._normalizer:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._splitter.pre_tokenize_str(part):
                yield word

    def symbols(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the single-character token ids of byte-level words, and each word's length."""
        lengths = np.fromiter(map(len, words), int, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner_symbols[code_points]
        last_indices = np.cumsum(lengths) - 1
        symbols[last_indices] = self._final_symbols[code_points[last_indices]]
        return symbols, lengths


def encode_texts(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text", output_col: str = "ids"
) -> DataFrame:
    """Replace ``text_col`` with the token ids of each text, without truncation.

    Null or empty texts produce no ids. Special token strings are encoded as their special ids. Rows
    are processed independently, with no deduplication or shuffle. Other columns pass through,
    nulls included; an existing ``output_col`` is overwritten.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    df = df.withColumn(text_col, readable(text_col))
    return with_computed_columns(
        df,
        text_col,
        lambda batch: [tokenizer_bc.value.encode(batch)],
        f"{output_col} array<int>",
    )


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add a column with the decoded text of ``ids_col``, including special tokens.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD. A tokenizer without a decoder joins its tokens with spaces. Other columns pass
    through; an existing ``output_col`` is overwritten.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        ids_col,
        lambda batch: [tokenizer_bc.value.decode(batch)],
        f"{output_col} string",
        keep_source=True,
    )


def encode_and_decode(
    df: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Replace ``text_col`` with its token ``ids`` and their ``decoded`` text.

    Equivalent to ``encode_texts`` followed by ``decode_ids``, in one Python worker instead of two.
    """
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)

    def round_trip(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        return ids, tokenizer_bc.value.decode(ids)

    df = df.withColumn(text_col, readable(text_col))
    return with_computed_columns(
        df, text_col, round_trip, "ids array<int>, decoded string"
    )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or line feeds that start whitespace runs."""
    candidates = (
        np.flatnonzero(((data[2:] == 0x20) | (data[2:] == 0x0A)) & (data[1:-1] > 0x20))
        + 2
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = ~np.isin(
        data[candidates - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _build_symbol_table(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each byte-level character's code point to the id of that character plus ``suffix``."""
    table = np.zeros(ord(max(_BYTE_OF_LETTER)) + 1, np.int64)
    for char in _BYTE_OF_LETTER:
        table[ord(char)] = vocabulary[char + suffix]
    return table


def _build_decoding_table(vocabulary: dict[str, int], decodes_bytes: bool) -> pa.Array:
    table = [None] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        is_byte_level = decodes_bytes and all(char in _BYTE_OF_LETTER for char in token)
        table[token_id] = (
            bytes(map(_BYTE_OF_LETTER.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(table, pa.binary())


def _validate_settings(settings: dict) -> None:
    model = settings["model"]
    decoder = settings["decoder"] or {"type": "ByteLevel"}
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
        settings["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = [option for option in options if model[option]]
    unsupported += [
        flag for flag in flags if any(token[flag] for token in settings["added_tokens"])
    ]
    unsupported += [decoder["type"]] * (decoder["type"] != "ByteLevel")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
