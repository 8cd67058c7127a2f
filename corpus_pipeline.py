"""Convert raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the
last return the ``documents`` schema and drop any extra columns. Empty input produces empty output.

When run as a script, it takes the data directory and a new output directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope import build_session
from lendscope.llm import bpe, mixing, queries, secret_scan, simhash, toxicity
from lendscope.llm.tables import DOCUMENTS, WORD_TOKENIZER, tokenizer_path
from lendscope.sources.tables import read_table
from lendscope.storage.workspace import materialize, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, including those scoring exactly at the threshold.

    The model is built from the labelled documents in ``sf_dir``. Null text is scored as empty and
    long text is not truncated. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(
        DOCUMENTS.conform(docs), queries.toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest ID in each near-duplicate group.

    Ties are broken deterministically and long text is not truncated. Identical rows count as
    duplicates, and all texts without words, including nulls, form one group.
    """
    return simhash.drop_near_duplicates(
        DOCUMENTS.conform(docs), shingle_words=3, max_distance=3
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, merging overlapping matches into one.

    Text is scanned in full regardless of length. All rows are kept, including duplicates, and null
    or empty text is unchanged.
    """
    docs = DOCUMENTS.conform(docs)
    redacted = secret_scan.redact_secrets(
        _with_old_length(docs), queries.secret_model(docs)
    )
    return _refresh_char_count(redacted)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows to match the target source weights.

    Ties go to the first source. Null is treated as its own source, and duplicate rows count
    separately. Texts without words are dropped; long texts are kept or dropped, never truncated.
    """
    docs = DOCUMENTS.conform(docs)
    mix_plan = mixing.plan_mix(docs, queries.rotating_weights(docs))
    return _refresh_char_count(mixing.apply_mix(_with_old_length(docs), mix_plan))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with BPE, adding the ``ids``, ``decoded`` and ``n_tokens`` columns.

    Null or empty text has no tokens, and long text is not truncated. Merges of equal rank are
    applied leftmost first. Duplicate rows are kept.
    """
    tokenizer = bpe.Tokenizer(tokenizer_path(WORD_TOKENIZER))
    encoded = bpe.encode_and_decode(DOCUMENTS.conform(docs).drop("n_chars"), tokenizer)
    return encoded.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a shared Parquet table after each."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn documents into token ids.")
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the Parquet result")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data_dir).write.parquet(args.output_dir)


def _with_old_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("old_length", F.length("text"))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows whose text length has changed."""
    is_changed = F.length("text") != F.col("old_length")
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return DOCUMENTS.conform(docs.withColumn("n_chars", n_chars))


if __name__ == "__main__":
    main()
