"""Small test corpora and brute-force reference implementations. All text is synthetic."""

from collections import Counter
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ba de ki lo mu na po ri su te va zé".split()

# Names that the operators use for output and intermediate columns.
_CLASHING_COLUMNS = (
    "block bits chunk component_id count digest doc fingerprint group head ids input_ids key kept "
    "least mask member n_links node offset order payload piece place range rank row SCORE section "
    "shard size spans stems stream table taken target toxic vector weight"
).split()


def random_text(seed: int, n_words: int = 80) -> str:
    """Generate synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' column names, plus one with a dotted name."""
    names = [
        name for name in (*_CLASHING_COLUMNS, "odd.name") if name not in rows.columns
    ]
    return rows.withColumns(dict.fromkeys(names, F.lit("extra")))


def connected_component_ids(count: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node in ``range(count)`` with the smallest node ID in its connected component."""
    parents = list(range(count))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [int(find_root(node)) for node in range(count)]


def expected_copy_counts(plan_rows: list[Row]) -> Counter:
    """Return expected copies per ID, rounding partial documents to best fit the source's target."""
    copy_counts = Counter()
    words_by_source = Counter()
    plan_rows = [row for row in plan_rows if row.taken]
    for row in plan_rows:
        copy_counts[row.key.doc_id] += row.taken // row.size
        words_by_source[row.source] += row.taken // row.size * row.size
    for row in plan_rows:
        shortfall = row.target - words_by_source[row.source]
        copy_counts[row.key.doc_id] += row.taken % row.size > 0 and abs(
            shortfall - row.size
        ) <= abs(shortfall)
    return +copy_counts


def plan_of(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def count_text_shuffles(rows: DataFrame) -> int:
    """Count the shuffles in the physical plan that include the document text column."""

    def count_exchanges(node) -> int:
        descendant_count = sum(
            count_exchanges(node.children().apply(i))
            for i in range(node.children().size())
        )
        has_text = "text:string" in node.schema().catalogString()
        return descendant_count + (node.nodeName() == "Exchange" and has_text)

    return count_exchanges(rows._jdf.queryExecution().executedPlan().initialPlan())
