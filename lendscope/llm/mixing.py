"""Weighted source mixing using Sainte-Lague apportionment. All tasks run in the JVM.

Each source's documents are ordered by a seeded hash, repeated if necessary, and treated as a word
stream split into fixed-size blocks. Each block slot in the mix is a seat, allocated to the source
with the highest quotient target / (2 * seats + 1). A shard is a contiguous range of seats, so each
shard has integer quotas and every prefix of the shards is itself an exact apportionment. A seeded
permutation then selects the block for each seat.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendscope.llm.texts import document_key, with_documents
from lendscope.storage.workspace import materialize

BLOCK_WORDS = 2048
SHARD_BLOCKS = 16_384

_WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Reduce the block size for small corpora so that the average source still has this many blocks.
_MIN_BLOCKS_PER_SOURCE = 256

# Split each source's running sum into 2^12 hash ranges so that no task processes an entire source.
_RANGE_BITS = 12

# A prime larger than any block count, so modular multiplication by it permutes the block indices.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix. ``key`` combines a document's ID and text hash."""

    # One row per input row: key, source, size, source_size, target, taken.
    documents: DataFrame
    # Block count per shard and source: shard, source, quota.
    quotas: DataFrame
    # Document spans in each block: shard, source, seat, key, first_word (zero-based), n_words.
    spans: DataFrame
    block_words: int


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixPlan:
    """Plan how many words to sample from each row of ``doc_id``, ``text`` and ``source``.

    ``weights`` is a config table with a ``weight`` per ``source`` and must fit in a single task.
    The word budget, ``share`` times the total word count, is allocated by weight. Each target is
    capped at ``max_repeats`` times the source's size, and the excess is redistributed by weight.
    Each source ends up within about one block of its target, with at most one partially sampled
    document. ``block_words`` defaults to 2,048, reduced as needed to give the average source
    256 blocks.

    Null or empty texts have size 0 and are never sampled. Null is treated as a regular source.
    Sources without a positive weight are not sampled. Duplicate rows and rows with null IDs count
    as separate documents. Quotient ties are broken by source sort order. Other columns are ignored,
    empty input gives empty output, and the result is independent of row order and partitioning.
    """
    sort_key = F.xxhash64(F.lit(seed), document_key())
    doc_sizes = materialize(
        docs.select(
            document_key().alias("key"),
            F.struct("source").alias("stream"),
            _word_count(F.col("text")).alias("size"),
            sort_key.alias("order"),
            F.shiftright(sort_key, 64 - _RANGE_BITS).alias("range"),
        )
    )
    sources = materialize(
        _compute_source_targets(doc_sizes, weights, share, max_repeats)
    )
    total_target, n_sources = sources.agg(
        F.coalesce(F.sum("target"), F.lit(0)), F.count("*")
    ).first()
    if block_words is None:
        max_block_words = int(total_target / max(1, n_sources) / _MIN_BLOCKS_PER_SOURCE)
        block_words = max(1, min(BLOCK_WORDS, max_block_words))

    quotas = materialize(_allocate_shard_quotas(sources, block_words, shard_blocks))
    allocated_words = F.least(F.col("n_blocks") * block_words, "cap").alias("supplied")
    limits = quotas.groupBy("stream").agg(F.max("n_blocks").alias("n_blocks"))
    limits = sources.join(limits, "stream", "left").fillna(0, "n_blocks")
    doc_offsets = materialize(
        _assign_document_offsets(
            doc_sizes, limits.select("stream", "source_size", "target", allocated_words)
        )
    )
    spans = _split_into_blocks(doc_offsets, block_words).join(
        _select_blocks(quotas, seed), ["stream", "block"]
    )
    sampled_counts = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts, "row", "left").fillna(0, "taken")
    return MixPlan(
        documents.select(
            "key", "stream.source", "size", "source_size", "target", "taken"
        ),
        quotas.select("shard", "stream.source", "quota"),
        spans.select("shard", "stream.source", "seat", "key", "first_word", "n_words"),
        block_words,
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mixed corpus, with one full row of ``docs`` for each time it is sampled.

    Texts are never truncated. A source's partially sampled document is either included in full or
    dropped, whichever brings the source closer to its target. On a tie, it is included.
    """
    key = F.struct("key", "source")
    partial_words = F.col("taken") % F.col("size")
    sampled_docs = plan.documents.filter(F.col("taken") > 0)
    full_copies = sampled_docs.select(
        key.alias("key"), F.expr("taken DIV size").alias("copies")
    )
    shortfall = F.max("target") - F.sum(F.col("taken") - partial_words)
    should_round_up = (F.max(partial_words) > 0) & (
        2 * shortfall >= F.max_by("size", partial_words)
    )
    extra_copies = sampled_docs.groupBy("source").agg(
        F.max_by(key, partial_words).alias("key"),
        should_round_up.cast("bigint").alias("copies"),
    )
    copy_counts = full_copies.union(extra_copies.select("key", "copies")).filter(
        F.col("copies") > 0
    )
    copy_counts = copy_counts.groupBy("key").agg(F.sum("copies").alias("copies"))
    joined = with_documents(
        copy_counts, docs, F.struct(document_key().alias("key"), "source")
    )
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "doc.*"
    )


def _word_count(text: Column) -> Column:
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("bigint")


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size, cap and target word count by water-filling.

    Sources reach their caps in ascending order of cap / weight. For each source, assuming that all
    preceding sources are capped gives a candidate level in words per unit of weight. The actual
    level is the maximum of these candidates.
    """
    weight = F.greatest(F.max("weight").cast("double"), F.lit(0)).alias("weight")
    sources = (
        doc_sizes.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(F.struct("source").alias("stream")).agg(weight),
            "stream",
            "left",
        )
        .fillna(0, "weight")
        .withColumn("cap", F.col("source_size") * max_repeats)
    )
    global_window = Window.partitionBy()
    cap_window = global_window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "stream"
    )
    remaining_words = share * F.sum("source_size").over(
        global_window
    ) - _exclusive_running_sum("cap", cap_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", cap_window
    )
    level = F.when(
        F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
    ).otherwise(0)
    target = F.least("cap", F.col("weight") * F.max("level").over(global_window))
    return sources.withColumn("level", level).withColumn("target", target)


def _allocate_shard_quotas(
    sources: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Compute each source's ``quota`` per ``shard``, cumulative ``seats`` and total ``n_blocks``.

    Rounding changes a source's allocation by at most half a seat. For any total seat count, all but
    a few seats per source are therefore guaranteed, and only the remaining candidates need to be
    ranked by quotient.
    """
    # Round capped sources up to whole blocks so that their final partial block is not dropped.
    target_blocks = F.col("target") / block_words
    votes = F.when(F.col("target") == F.col("cap"), F.ceil(target_blocks)).otherwise(
        target_blocks
    )
    active_sources = sources.filter(F.col("target") > 0).select(
        "stream", votes.alias("votes")
    )
    total_votes, n_sources = active_sources.agg(
        F.coalesce(F.sum("votes"), F.lit(1)), F.count("*")
    ).first()
    n_seats = max(1, round(total_votes))
    shard_ids = F.sequence(
        F.lit(0).cast("bigint"), F.lit(math.ceil(n_seats / shard_blocks) - 1)
    )
    cumulative_seats = F.least((F.col("shard") + 1) * shard_blocks, F.lit(n_seats))

    def estimate_seats(margin: float) -> Column:
        return F.greatest(
            F.floor(F.col("votes") / total_votes * (cumulative_seats + margin) + 0.5),
            F.lit(0),
        )

    margin = n_sources / 2 + 1
    candidates = (
        active_sources.withColumn("shard", F.explode(shard_ids))
        .withColumn("certain", estimate_seats(-margin))
        .withColumn("seat", F.explode(F.sequence("certain", estimate_seats(margin))))
    )
    shard_window = Window.partitionBy("shard")
    quotient = F.col("votes") / (2 * F.col("seat") + 1)
    guaranteed_seats = F.sum(
        F.when(F.col("seat") == F.col("certain"), F.col("certain"))
    ).over(shard_window)
    is_allocated = (
        F.row_number().over(shard_window.orderBy(quotient.desc(), "stream"))
        <= cumulative_seats - guaranteed_seats
    )
    source_window = Window.partitionBy("stream")
    return (
        candidates.withColumn("won", is_allocated)
        .groupBy("shard", "stream")
        .agg((F.max("certain") + F.count_if("won")).alias("seats"))
        .withColumn(
            "quota",
            F.col("seats") - F.lag("seats", 1, 0).over(source_window.orderBy("shard")),
        )
        .withColumn("n_blocks", F.max("seats").over(source_window))
        .filter(F.col("quota") > 0)
    )


def _select_blocks(quotas: DataFrame, seed: int) -> DataFrame:
    """Map each ``seat`` to a ``block`` of its source's stream using a seeded permutation."""
    seats = F.sequence(F.col("seats") - F.col("quota"), F.col("seats") - 1)
    permuted = F.col("seat").cast("decimal(18)") * _STRIDE + F.xxhash64(
        F.lit(seed), "stream"
    )
    block = F.pmod(permuted, "n_blocks").cast("bigint")
    return (
        quotas.repartition("shard", "stream")
        .withColumn("seat", F.explode(seats))
        .select("shard", "stream", "seat", block.alias("block"))
    )


def _assign_document_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Assign each document a unique row ID and a word ``offset`` in its source's stream."""
    range_offsets = (
        doc_sizes.groupBy("stream", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn(
            "offset",
            _exclusive_running_sum(
                "words", Window.partitionBy("stream").orderBy("range")
            ),
        )
        .join(sources, "stream")
    )
    range_window = Window.partitionBy("stream", "range").orderBy("order", "key")
    return (
        doc_sizes.join(range_offsets, ["stream", "range"])
        .withColumn(
            "offset", F.col("offset") + _exclusive_running_sum("size", range_window)
        )
        .withColumn("row", F.monotonically_increasing_id())
    )


def _split_into_blocks(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split documents into spans, one for each allocated ``block`` they overlap."""
    starts = F.sequence("offset", F.col("supplied") - 1, "source_size")
    blocks = F.sequence(
        F.expr(f"start DIV {block_words}"), F.expr(f"(stop - 1) DIV {block_words}")
    )
    span_start = F.greatest("start", F.col("block") * block_words)
    span_end = F.least("stop", (F.col("block") + 1) * block_words)
    return (
        doc_offsets.filter((F.col("size") > 0) & (F.col("offset") < F.col("supplied")))
        .withColumn("start", F.explode(starts))
        .withColumn("stop", F.least(F.col("start") + F.col("size"), "supplied"))
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "first_word": span_start - F.col("start"),
                "n_words": span_end - span_start,
            }
        )
    )
