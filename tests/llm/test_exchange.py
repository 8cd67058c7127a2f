"""Test that the count exchange gives correct totals with a packet count linear in block count."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.arrays import pack, splitmix64, unpack
from lendscope.llm.exchange import Exchange, read_frequent_keys, read_replies
from lendscope.llm.tasks import ship_package


def _table(seed, n_keys=400):
    keys, counts = np.unique(
        splitmix64(np.random.default_rng(seed).zipf(1.1, n_keys)), return_counts=True
    )
    return np.array([keys, counts.astype(np.uint64)])


def _filter_by_receiver(packets, receiver):
    return packets.filter(packets["receiver"].to_numpy() == receiver)


@pytest.mark.parametrize("rows", [[[]], [[0, 0]], [[2**64 - 1, 0], [1, 2**40]]])
def test_pack_unpack_round_trip(rows):
    assert unpack(pack(np.array(rows, np.uint64))).tolist() == rows


def test_each_block_receives_global_key_counts_over_multiple_hops(spark):
    ship_package(spark)
    exchange = Exchange(20, 3)
    tables = list(map(_table, range(20)))
    totals = Counter()
    for keys, counts in tables:
        totals.update(dict(zip(keys, counts)))
    requests = pa.concat_tables(
        exchange.requests(*block) for block in enumerate(tables)
    )
    replies = exchange.replies(
        spark.createDataFrame(requests), lambda table: table[1:]
    ).toArrow()
    for block, (keys, _) in enumerate(tables):
        assert read_replies(_filter_by_receiver(replies, block)).tolist() == [
            [totals[k] for k in keys]
        ]
    frequent = exchange.frequent_keys(spark.createDataFrame(requests), 9).toArrow()
    for block, (keys, _) in enumerate(tables):
        received_keys = read_frequent_keys(_filter_by_receiver(frequent, block))
        assert sorted(received_keys) == [key for key in keys if totals[key] >= 9]
    assert exchange.n_hops == 3


@pytest.mark.parametrize("n_blocks", [100, 1000])
def test_each_hop_has_bounded_packets_per_block_and_no_receiver_skew(n_blocks):
    exchange = Exchange(n_blocks, 10)
    packets = pa.concat_tables(exchange.requests(n, _table(n)) for n in range(n_blocks))
    for hop in range(1, exchange.n_hops + 1):
        fan_in, packets = (
            Counter(packets["receiver"].to_pylist()),
            packets.combine_chunks(),
        )
        assert len(packets) <= 10 * n_blocks and max(fan_in.values()) <= 10
        if hop < exchange.n_hops:
            sent = (
                exchange._pass_on(hop, _filter_by_receiver(packets, node))
                for node in fan_in
            )
            packets = pa.concat_tables(sent)
