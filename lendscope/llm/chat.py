"""Token-level formatting of conversations as training sequences with a loss mask.

A turn is laid out as ``<start> role \\n text <end> \\n``. Roles and texts are encoded separately
and the markers are inserted as reserved ids, so no token crosses a mask boundary.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
)
from lendscope.llm.bpe import Tokenizer
from lendscope.llm.tasks import Columns, map_batches, with_computed_columns
from lendscope.llm.texts import readable
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.scans import sum_before
from lendscope.storage.workspace import materialize

SECTION_TURNS = 4096
PIECE_BYTES = 2**20

_AUDIT_BATCH_SIZE = 10_000
_AUDIT_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, "
    "loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn markers, the roles included in the loss, and a tokenizer that defines the markers.

    Special tokens, including the markers, are escaped in a text by inserting a backslash after
    their first character: ``<|im_end|>`` becomes ``<\\|im_end|>``, which in turn becomes
    ``<\\\\|im_end|>``.
    """

    tokenizer: Tokenizer
    start: str
    end: str
    learned_roles: tuple[str, ...]

    @classmethod
    def load(
        cls,
        tokenizer_path: str,
        start: str = "<|im_start|>",
        end: str = "<|im_end|>",
        learned_roles: tuple[str, ...] = ("assistant",),
    ) -> "ChatTemplate":
        """Load a tokenizer with a byte-level decoder and reserve ids for the turn markers."""
        tokenizer = Tokenizer(tokenizer_path, reserved=(start, end))
        if not tokenizer.decodes_bytes:
            raise ValueError(
                "chats need a tokenizer that decodes to the text it encoded"
            )
        suffixes = [token[1:] for token in tokenizer.special_ids]
        first_chars = {token[0] for token in tokenizer.special_ids}
        if (
            start == end
            or not all(suffixes)
            or (first_chars | {"\\"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "a control string must open with a character that none holds inside"
            )
        return cls(tokenizer, start, end, learned_roles)

    def escape(self, text: Column) -> Column:
        """Escape all special tokens in the text."""
        return self._replace_after_opener(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return self._replace_after_opener(text, r"\\", "")

    def _replace_after_opener(
        self, text: Column, pattern: str, replacement: str
    ) -> Column:
        special_tokens = self.tokenizer.special_ids
        regex = "|".join(
            rf"(?<=\Q{token[0]}\E){pattern}(?=\\*+\Q{token[1:]}\E)"
            for token in special_tokens
        )
        # A substring check is far cheaper than the regex and rules out nearly every text.
        contains_suffix = reduce(
            or_, (text.contains(token[1:]) for token in special_tokens)
        )
        return F.when(
            contains_suffix, F.regexp_replace(text, regex, replacement)
        ).otherwise(text)

    def frame_ids(self) -> tuple[int, int, int]:
        """Return the token ids of the start marker, the end marker and a line feed."""
        (line_feed_id,) = self.tokenizer.encode(pa.array(["\n"])).flatten().to_pylist()
        special_ids = self.tokenizer.special_ids
        return special_ids[self.start], special_ids[self.end], line_feed_id


def format_chats(
    turns: DataFrame,
    template: ChatTemplate,
    section_turns: int = SECTION_TURNS,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    Returns ``conv_id``, ``section``, ``piece``, ``input_ids`` and ``loss_mask``. The mask covers
    exactly the texts of ``learned_roles``. A conversation is normally one row. Very large ones are
    split into rows ordered by section and piece, so no task has to hold one in full: a section has
    about ``section_turns`` turns and a piece about ``piece_bytes`` bytes. Turns are never split,
    and a conversation with at most ``section_turns`` turns is one section, regardless of turn
    numbering. ``whole_section`` is true only if a piece covers its entire section.

    Null texts and roles are treated as empty, and rows with a null id form one conversation. Null
    turn numbers sort first, ties are broken by role and text, and duplicate rows are kept as
    separate turns. Roles are percent-encoded. Other columns are ignored, and empty input produces
    empty output.
    """
    df = turns.select("conv_id", "turn", readable("role"), readable("text"))
    overflow_sections = _assign_overflow_sections(turns, section_turns)
    if overflow_sections.isEmpty():
        df = df.withColumn("section", F.lit(0).cast("bigint"))
    else:
        df = df.select("*", _turn_bucket(section_turns))
        df = df.join(broadcast_if_small(overflow_sections), "stretch", "left")
        df = df.fillna(0, "section").drop("stretch")
    window = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    turn_bytes = (
        F.octet_length("role")
        + F.octet_length("text")
        + len(template.start + template.end)
    )
    byte_offset = (
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    segment = F.struct(
        "place",
        F.url_encode("role").alias("role"),
        template.escape(F.col("text")).alias("text"),
        F.col("role").isin(*template.learned_roles).alias("learned"),
    )
    pieces = (
        df.withColumns(
            {
                "place": byte_offset,
                "fits": F.sum(turn_bytes).over(full_window) <= piece_bytes,
            }
        )
        .groupBy(
            "conv_id", "section", F.floor(F.col("place") / piece_bytes).alias("piece")
        )
        .agg(
            F.bool_and("fits").alias("whole_section"),
            F.sort_array(F.collect_list(segment)).alias("segments"),
        )
    )
    template_bc = turns.sparkSession.sparkContext.broadcast(template)
    return with_computed_columns(
        pieces,
        "segments",
        lambda segments: _assemble_sequences(segments, template_bc.value),
        "input_ids array<int>, loss_mask array<boolean>",
    )


def decode_chats(sequences: DataFrame, template: ChatTemplate) -> DataFrame:
    """Replace ``input_ids`` and ``loss_mask`` with their decoded contents.

    ``formatted`` is the full decoded sequence. ``turns`` lists each turn's ``role``, ``text`` and
    ``learned`` text (the part covered by the loss mask), all unescaped.
    """
    template_bc = sequences.sparkSession.sparkContext.broadcast(template)
    packed = sequences.withColumn("input_ids", F.struct("input_ids", "loss_mask")).drop(
        "loss_mask"
    )
    decoded = with_computed_columns(
        packed,
        "input_ids",
        lambda tokens: _parse_sequences(tokens, template_bc.value),
        "formatted string, turns array<struct<role: string, text: string, learned: string>>",
    )

    def unescape_turn(turn: Column) -> Column:
        return F.struct(
            F.url_decode(turn["role"]).alias("role"),
            template.unescape(turn["text"]).alias("text"),
            template.unescape(turn["learned"]).alias("learned"),
        )

    return decoded.withColumn("turns", F.transform("turns", unescape_turn))


def find_long_conversations(
    turns: DataFrame, section_turns: int = SECTION_TURNS
) -> DataFrame:
    """Return each ``conv_id`` that may span multiple sections, without reading any text."""
    turn_counts = turns.groupBy("conv_id").count()
    return materialize(
        turn_counts.filter(F.col("count") > section_turns).select("conv_id")
    )


def audit_chats(
    sequences: DataFrame,
    template: ChatTemplate,
    long_conversations: DataFrame | None = None,
) -> DataFrame:
    """Return one row per conversation with counts and digests of its decoded sequences.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the text selected by the loss mask. Compare them with
    the source to verify that formatting was lossless. Pieces are hashed incrementally and never
    collected.

    If ``long_conversations`` is given (see ``find_long_conversations``), unlisted single-piece
    conversations are hashed map-side to avoid shuffling their texts. The result is the same.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    pieces = decode_chats(sequences, template).select(
        "conv_id",
        "section",
        "piece",
        "whole_section",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("transcript"),
        F.array_join("turns.learned", "").alias("learned"),
        F.length("formatted").alias("formatted_chars"),
    )
    pieces = _digest_single_piece_chats(pieces, long_conversations)
    sorted_pieces = pieces.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    return map_batches(sorted_pieces, _digest_conversations, _AUDIT_SCHEMA)


def _turn_bucket(section_turns: int) -> Column:
    """Bucket a conversation's turn numbers by range (``stretch``). Sections hold whole buckets."""
    return F.struct(
        "conv_id", F.floor(F.col("turn") / section_turns).alias("no")
    ).alias("stretch")


def _assign_overflow_sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Map turn buckets to sections by their number of preceding turns, omitting section 0."""
    bucket_counts = turns.groupBy(_turn_bucket(section_turns)).count()
    n_preceding = sum_before(
        "count", Window.partitionBy("stretch.conv_id").orderBy("stretch.no")
    )
    sections = bucket_counts.select(
        "stretch", F.floor(n_preceding / section_turns).alias("section")
    )
    return materialize(sections.filter(F.col("section") > 0))


def _digest_single_piece_chats(
    pieces: DataFrame, long_conversations: DataFrame | None
) -> DataFrame:
    """Replace texts with their ``digests`` in pieces known to be complete conversations."""
    is_single_piece = F.lit(False)
    if long_conversations is not None:
        long_ids = long_conversations.select(
            F.col("conv_id").alias("long_id"), F.lit(True).alias("is_long")
        )
        pieces = pieces.join(
            broadcast_if_small(long_ids), F.equal_null("conv_id", "long_id"), "left"
        )
        is_single_piece = F.col("whole_section") & F.col("is_long").isNull()
    digests = F.struct(
        F.sha2("transcript", 256), F.length("learned"), F.sha2("learned", 256)
    )
    text_cols = {
        name: F.when(~is_single_piece, F.col(name))
        for name in ("transcript", "learned")
    }
    with_digests = pieces.withColumns(
        {"digests": F.when(is_single_piece, digests), **text_cols}
    )
    return with_digests.drop("whole_section", "long_id", "is_long")


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(rows, itemgetter("conv_id"))
    )
    while output_batch := list(islice(digests, _AUDIT_BATCH_SIZE)):
        yield list(zip(*output_batch))


def _digest_conversation(conv_id: int | None, pieces: Iterator[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for piece in pieces:
        if piece["digests"]:
            return (
                conv_id,
                piece["n_turns"],
                *piece["digests"].values(),
                piece["formatted_chars"],
            )
        turns_hash.update(piece["transcript"].encode())
        loss_hash.update(piece["learned"].encode())
        n_turns += piece["n_turns"]
        loss_chars += len(piece["learned"])
        formatted_chars += piece["formatted_chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _assemble_sequences(pieces: pa.ListArray, template: ChatTemplate) -> Columns:
    start_id, end_id, line_feed_id = template.frame_ids()
    _, roles, texts, in_loss = pieces.flatten().flatten()
    roles = template.tokenizer.encode(roles)
    texts = template.tokenizer.encode(texts)
    role_lengths = list_lengths(roles)
    text_lengths = list_lengths(texts)

    # Besides its role and text, a turn has two markers and two line feeds.
    turn_offsets = lengths_to_offsets(role_lengths + text_lengths + 4)
    turn_starts = turn_offsets[:-1]
    text_starts = turn_starts + role_lengths + 2
    text_ends = text_starts + text_lengths
    ids = np.full(turn_offsets[-1], line_feed_id, np.int32)
    ids[turn_starts], ids[text_ends] = start_id, end_id
    ids[concat_ranges(turn_starts + 1, role_lengths)] = roles.flatten().to_numpy()
    ids[concat_ranges(text_starts, text_lengths)] = texts.flatten().to_numpy()

    in_loss = in_loss.to_numpy(zero_copy_only=False)
    mask_deltas = np.zeros(len(ids), np.int8)
    mask_deltas[text_starts[in_loss]] += 1
    mask_deltas[text_ends[in_loss]] -= 1
    offsets = turn_offsets[lengths_to_offsets(list_lengths(pieces))]
    return to_list_array(offsets, ids), to_list_array(
        offsets, np.cumsum(mask_deltas) > 0
    )


def _parse_sequences(sequences: pa.StructArray, template: ChatTemplate) -> Columns:
    id_lists, masks = sequences.flatten()
    ids = id_lists.flatten().to_numpy()
    starts, ends, line_feeds = (
        np.flatnonzero(ids == token) for token in template.frame_ids()
    )
    role_ends = line_feeds[np.searchsorted(line_feeds, starts)]
    loss_indices = np.flatnonzero(masks.flatten().to_numpy(zero_copy_only=False))

    def slice_between(left: np.ndarray, right: np.ndarray) -> pa.ListArray:
        return to_list_array(
            lengths_to_offsets(right - left - 1),
            ids[concat_ranges(left + 1, right - left - 1)],
        )

    fields = {
        "role": slice_between(starts, role_ends),
        "text": slice_between(role_ends, ends),
        "learned": to_list_array(
            np.searchsorted(loss_indices, np.append(starts, len(ids))),
            ids[loss_indices],
        ),
    }
    decode = template.tokenizer.decode
    turns = pa.StructArray.from_arrays(list(map(decode, fields.values())), list(fields))
    turn_offsets = np.searchsorted(starts, lengths_to_offsets(list_lengths(id_lists)))
    return decode(id_lists), to_list_array(turn_offsets, turns)
