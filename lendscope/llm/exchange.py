"""Aggregate counts across all blocks of a corpus and send each block the totals for its own keys.

Keys are 64-bit hashes, shuffled in sorted, compressed packets because one row per key would be many
times more expensive. If every block wrote directly to every key owner, the number of packets would
be quadratic in the number of blocks, so they are routed through a butterfly network instead. Each
hop resolves one digit of the owner's address and sums counts by key, and replies follow the reverse
route. No node has more than ``fan_out`` links per hop, regardless of key skew.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from lendscope.llm.arrays import lengths_to_offsets, pack, run_offsets, unpack

FAN_OUT = 256

PACKET_SCHEMA = "sender bigint, receiver bigint, packet binary"

# Maps a row of keys and the rows of their totals to the response rows sent back to the blocks.
Responder = Callable[[np.ndarray], np.ndarray]

# Maps one request's keys and their response rows to the rows of the reply packet.
_ReplyEncoder = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """A butterfly network for ``n_blocks`` blocks, whose ids are consecutive or unique and random."""

    n_blocks: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def n_hops(self) -> int:
        """The number of shuffles needed to route a key to its owner."""
        return next(hops for hops in count(1) if self.fan_out**hops >= self.n_blocks)

    @property
    def radix(self) -> int:
        """The number of links per node at each hop."""
        return next(links for links in count(1) if links**self.n_hops >= self.n_blocks)

    def requests(self, sender: int, table: np.ndarray, hop: int = 0) -> pa.Table:
        """Build request packets from a block's table: a row of sorted unique keys, then count rows."""
        n_nodes = self.radix**self.n_hops
        stride = self.radix ** (self.n_hops - 1 - hop)
        owners = ((table[0] >> 32) * n_nodes >> 32).astype(np.int64)
        receivers = owners - owners % stride + sender % stride
        offsets = run_offsets(receivers)
        partitions = (table[:, start:stop] for start, stop in pairwise(offsets))
        delta_encoded = (
            np.vstack([np.diff(part[0], prepend=np.uint64(0)), part[1:]])
            for part in partitions
        )
        return _build_packet_table(
            sender, receivers[offsets[:-1]], list(map(pack, delta_encoded))
        )

    def replies(self, requests: DataFrame, answer: Responder) -> DataFrame:
        """Return reply packets for all ``requests``, with the requesting block as ``receiver``.

        The round trip is a single query plan, so Spark shuffles each hop's packets once and reuses
        the shuffle output in both directions.
        """
        return self._round_trip(requests, answer, _encode_full_rows)

    def frequent_keys(self, requests: DataFrame, min_count: int) -> DataFrame:
        """Like ``replies``, but send each block only its keys with a total of at least ``min_count``."""
        return self._round_trip(
            requests, lambda table: table[1:2] >= min_count, _delta_encode_selected_keys
        )

    def _round_trip(
        self, requests: DataFrame, answer: Responder, final_encoder: _ReplyEncoder
    ) -> DataFrame:
        hops = [(requests.groupBy("receiver"), final_encoder)]
        for hop in range(1, self.n_hops):
            forwarded_requests = _apply_per_node(
                hops[-1][0], partial(self._pass_on, hop)
            )
            hops.append((forwarded_requests.groupBy("receiver"), _encode_full_rows))
        requests_by_owner, encoder = hops.pop()
        replies = _apply_per_node(
            requests_by_owner, partial(_build_replies, answer, encoder)
        )
        for requests_by_node, encoder in reversed(hops):
            replies = _relay_replies(requests_by_node, replies, encoder)
        return replies

    def _pass_on(self, hop: int, requests: pa.Table) -> pa.Table:
        return self.requests(
            requests["receiver"][0].as_py(), _sum_requests_by_key(requests)[0], hop
        )


def read_replies(replies: pa.Table) -> np.ndarray:
    """Decode one receiver's reply packets into response rows, in key order."""
    return np.hstack(list(map(unpack, replies.sort_by("sender")["packet"].to_pylist())))


def read_frequent_keys(replies: pa.Table) -> np.ndarray:
    """Decode one receiver's ``frequent_keys`` packets into a possibly empty array of keys."""
    deltas = map(unpack, replies["packet"].to_pylist())
    return np.concatenate([np.zeros(0, np.uint64), *map(np.cumsum, deltas)])


def _apply_per_node(
    requests_by_node: GroupedData, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return requests_by_node.applyInArrow(lambda packets: func(packets), PACKET_SCHEMA)


def _sum_requests_by_key(requests: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a table of counts summed by key, and the indices of each packet's keys in it."""
    tables = list(map(unpack, requests["packet"].to_pylist()))
    for table in tables:
        np.cumsum(table[0], out=table[0])
    keys, *counts = np.hstack(tables)
    keys, key_indices = np.unique(keys, return_inverse=True)
    totals = (np.bincount(key_indices, row).astype(np.uint64) for row in counts)
    offsets = lengths_to_offsets([table.shape[1] for table in tables])
    return np.vstack([keys, *totals]), np.split(key_indices, offsets[1:-1])


def _build_replies(
    answer: Responder, wording: _ReplyEncoder, requests: pa.Table
) -> pa.Table:
    table, indices_by_packet = _sum_requests_by_key(requests)
    responses = answer(table)
    packets = [
        pack(wording(table[0, indices], responses[:, indices]))
        for indices in indices_by_packet
    ]
    return _build_packet_table(
        requests["receiver"][0].as_py(), requests["sender"].to_numpy(), packets
    )


def _relay_replies(
    requests_by_node: GroupedData, replies: DataFrame, wording: _ReplyEncoder
) -> DataFrame:
    def relay(requests: pa.Table, node_replies: pa.Table) -> pa.Table:
        return _build_replies(lambda _: read_replies(node_replies), wording, requests)

    return requests_by_node.cogroup(replies.groupBy("receiver")).applyInArrow(
        relay, PACKET_SCHEMA
    )


def _encode_full_rows(_keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return rows


def _delta_encode_selected_keys(keys: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.diff(keys[rows[0] > 0], prepend=np.uint64(0))[None]


def _build_packet_table(
    sender: int, receivers: np.ndarray, packets: list[bytes]
) -> pa.Table:
    columns = (
        np.full(len(packets), sender, np.int64),
        receivers,
        pa.array(packets, pa.binary()),
    )
    return pa.table(list(columns), ["sender", "receiver", "packet"])
