"""Queries that run the LLM operators on a data directory's corpus with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.llm import (
    bpe,
    chat,
    collocations,
    embedding_dedup,
    lm_scoring,
    merkle,
    mixing,
    repeats,
    secret_scan,
    simhash,
    toxicity,
    vector_search,
    warc,
)
from lendscope.llm.secret_examples import bootstrap_findings
from lendscope.llm.secret_spans import RULE_KINDS
from lendscope.llm.tables import (
    BYTE_TOKENIZER,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    PAGES,
    WORD_TOKENIZER,
    tokenizer_path,
)
from lendscope.llm.texts import readable
from lendscope.operators.joins import broadcast_if_small
from lendscope.sources.tables import read_table
from lendscope.storage.workspace import materialize, output_folder


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = output_folder(spark, output_dir)
    warc.archive_pages(read_table(spark, data_dir, PAGES), archive_dir)
    return warc.read_archive(spark, archive_dir).select(
        warc.extract_header_field("record", "WARC-Page-ID")
        .cast("bigint")
        .alias("page_id"),
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        warc.extract_header_field("record", "WARC-Type").alias("record_type"),
        warc.extract_header_field("record", "WARC-Refers-To-Page-ID")
        .cast("bigint")
        .alias("refers_to"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and text."""
    tokenizer = bpe.Tokenizer(tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    texts = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return bpe.encode_and_decode(texts, tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the corpus."""
    good_ids = read_table(spark, data_dir, LABELS).filter(F.col("quality") == 1)
    good_ids = materialize(
        good_ids.select("doc_id", F.lit(True).alias("is_good")).distinct()
    )
    docs = read_table(spark, data_dir, DOCUMENTS).join(
        broadcast_if_small(good_ids), "doc_id", "left"
    )
    return lm_scoring.cross_entropy_difference(docs, F.col("is_good"))


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format each conversation and compute audit digests from its token ids and loss mask."""
    template = chat.ChatTemplate.load(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    sequences = chat.format_chats(turns, template)
    return chat.audit_chats(sequences, template, chat.find_long_conversations(turns))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector whose id is divisible by 100."""
    vectors = vector_search.quantize_embeddings(read_table(spark, data_dir, EMBEDDINGS))
    va_file = materialize(vector_search.build_va_file(vectors))
    return vector_search.top_k(
        vectors.filter(F.col("vec_id") % 100 == 0), va_file, k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a mix as large as the corpus."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    allocations = mixing.plan_mix(docs, rotating_weights(docs)).documents
    return allocations.select(
        "key.doc_id", "size", "source_size", "target", "taken", "source"
    )


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.98."""
    return embedding_dedup.cluster_embeddings(read_table(spark, data_dir, EMBEDDINGS))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints are within a Hamming distance of 3."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, DOCUMENTS))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence, holding out 20% of the labels."""
    texts = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    return toxicity.score_toxicity(texts, toxicity_model(spark, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.array_join("stems", ",").alias("stems"),
        F.get("neighbours.doc_id", 0).alias("nearest_example"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, and count and hash its rule matches."""
    texts = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.scan_secrets(
        texts, secret_model(texts), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a digest of the rest."""
    texts = read_table(spark, data_dir, DOCUMENTS).select("doc_id", readable())
    n_bytes = F.octet_length("text").cast("bigint")
    return repeats.remove_repeats(texts).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language among those occurring at least 100 times."""
    phrases = collocations.mine_collocations(read_table(spark, data_dir, DOCUMENTS))
    count_aliases = {
        "count": "a",
        "first_count": "l",
        "rest_count": "r",
        "lang_count": "n",
    }
    top_phrases = collocations.get_top_phrases_per_language(
        phrases, 2000
    ).withColumnsRenamed(count_aliases)
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases.values(), "score"
    )


def audit_received_texts(docs: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Write the Merkle manifest and verify each document's ``received_text`` against its root."""
    metadata_cols = "doc_id", "source", "lang", "n_chars"
    leaves = {"leaf": "text", "received": "received_text"}
    digests = {
        name: merkle.leaf_digest(*metadata_cols, text_col)
        for name, text_col in leaves.items()
    }
    leaves = materialize(docs.withColumns(digests).select("source", "doc_id", *digests))
    manifest = merkle.build_manifest(
        leaves, output_folder(docs.sparkSession, output_dir)
    )
    return (
        merkle.extract_proofs(manifest, leaves.select(*digests))
        .select(
            *("doc_id", "leaf", "subroot", "root"),
            merkle.proof_digest().alias("proof_sha256"),
            merkle.compute_root_from_proof("request.received").alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, LABELS).filter(~_is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, DOCUMENTS), labels)


def secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """Fit a secret model without reviewed findings, assuming most candidates are not secrets."""
    return secret_scan.fit_secret_model(bootstrap_findings(docs), secret_share=0.2)


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign cyclic weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    source_rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    return (
        docs.select("source").distinct().withColumn("weight", (source_rank - 1) % 3 + 1)
    )


def _is_held_out() -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 5, F.lit(0))
