"""Collocation mining: phrases whose parts co-occur far more often than expected by chance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.phrase_counts import count_phrases

# Hash buckets per language for two-stage top-k. Only each bucket's top rows reach the final task.
_NUM_BUCKETS = 256

# Keeps the product of two counts and the scale factor of 1,000 exact.
_COUNT_DECIMAL_TYPE = "decimal(17, 0)"


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_percent: int = 100,
    **count_options: int,
) -> DataFrame:
    """Score each ``lang`` and ``phrase`` of 2 to ``max_words`` words seen at least ``min_count`` times.

    Each two-way split of a phrase has a ``first_count``, a ``rest_count`` and a ``score`` of
    ``floor(1000 * count * lang_count / (first_count * rest_count))``, where ``lang_count`` is the
    language's total word count. The lowest-scoring split is used, with ties going to the earliest.

    ``left_extensions`` and ``right_extensions`` count the candidates that add one word on that
    side. A phrase is dropped if a longer candidate accounts for at least ``absorbed_percent``
    percent of its occurrences.

    ``count_options`` are passed to ``count_phrases``, which defines words and phrases and the
    handling of nulls, long texts, duplicate rows and other columns.
    """
    counts = count_phrases(docs, min_count, max_words, **count_options)
    words = F.split("phrase", " ")
    candidates = counts.withColumn("words", words).filter(F.size("words") > 1)
    is_absorbed = (
        _to_decimal("strongest") * 100 >= _to_decimal("count") * absorbed_percent
    )
    return (
        _find_weakest_splits(candidates, counts)
        .join(_find_extensions(candidates), ["lang", "phrase"], "left")
        .filter(F.col("strongest").isNull() | ~is_absorbed)
        .drop("strongest")
        .fillna(0, ["left_extensions", "right_extensions"])
    )


def get_top_phrases_per_language(collocations: DataFrame, count: int) -> DataFrame:
    """Return each language's top phrases with their ``rank`` by score, count, then byte order."""
    order = F.desc("score"), F.desc("count"), "phrase"
    for partition_keys in (
        ["lang", F.pmod(F.xxhash64("phrase"), _NUM_BUCKETS)],
        ["lang"],
    ):
        rank = (
            F.row_number()
            .over(Window.partitionBy(*partition_keys).orderBy(*order))
            .cast("bigint")
        )
        collocations = collocations.withColumn("rank", rank).filter(
            F.col("rank") <= count
        )
    return collocations


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    def alias_counts(count_col: str, phrase_col: str) -> DataFrame:
        return counts.select(
            "lang", F.col("phrase").alias(phrase_col), F.col("count").alias(count_col)
        )

    split_pos, n_words = F.col("cut"), F.size("words")
    splits = (
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
        .withColumns(
            {
                "first": _slice_phrase(1, split_pos),
                "rest": _slice_phrase(split_pos + 1, n_words),
            }
        )
        .join(alias_counts("first_count", "first"), ["lang", "first"])
        .join(alias_counts("rest_count", "rest"), ["lang", "rest"])
        .join(alias_counts("lang_count", "all").filter(F.col("all") == ""), "lang")
    )
    numerator = _to_decimal("count") * _to_decimal("lang_count") * 1000
    score = F.call_function(
        "div", numerator, _to_decimal("first_count") * _to_decimal("rest_count")
    )
    scored_split = F.struct(
        score.alias("score"), "cut", "first_count", "rest_count", "lang_count"
    )
    weakest = splits.groupBy("lang", "phrase", "count").agg(
        F.min(scored_split).alias("weakest")
    )
    return weakest.select("lang", "phrase", "count", "weakest.*")


def _find_extensions(candidates: DataFrame) -> DataFrame:
    """Count each phrase's one-word extensions and find their highest frequency (``strongest``).

    Longer extensions cannot be more frequent, since each contains a one-word extension.
    """
    subphrases = F.posexplode(
        F.array(
            _slice_phrase(2, F.size("words")), _slice_phrase(1, F.size("words") - 1)
        )
    )
    extensions = candidates.select("lang", "count", subphrases.alias("side", "phrase"))
    return extensions.groupBy("lang", "phrase").agg(
        F.count_if(F.col("side") == 0).alias("left_extensions"),
        F.count_if(F.col("side") == 1).alias("right_extensions"),
        F.max("count").alias("strongest"),
    )


def _slice_phrase(start: Column | int, length: Column) -> Column:
    return F.array_join(F.slice("words", start, length), " ")


def _to_decimal(count: str) -> Column:
    return F.col(count).cast(_COUNT_DECIMAL_TYPE)
