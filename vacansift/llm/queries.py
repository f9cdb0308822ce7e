"""Queries that run each corpus operator on all documents in a data directory, replacing long outputs with digests."""

from pyspark.sql import DataFrame, SparkSession

from vacansift.llm.decontamination import find_contamination
from vacansift.llm.language_id import fit_language_model, identify_languages
from vacansift.llm.licenses import scan_licenses
from vacansift.llm.line_dedup import drop_common_lines
from vacansift.llm.mixing import MixConfig, plan_mix
from vacansift.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from vacansift.llm.sharding import assign_shards, rendezvous_shard
from vacansift.llm.substring_dedup import remove_repeated_windows
from vacansift.llm.suffix_dedup import remove_repeated_bytes
from vacansift.llm.tables import read_benchmark, read_documents
from vacansift.operators.relational import with_columns
from vacansift.sources.scratch import materialize_as_parquet

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
SHARD_WEIGHTS = (1.0,) * 24


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A third of the documents are `held_out` from training."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    docs = with_columns(docs, held_out="crc32(string(doc_id)) % 3 <=> 1")
    return identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter("NOT held_out"))
    ).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% Jaccard threshold on word bigrams."""
    return near_duplicate_groups(
        _texts(spark, data_dir), SimilarityConfig(shingle_words=2, percent=80)
    ).drop("text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 50-byte substrings that occur in earlier documents."""
    deduplicated = remove_repeated_bytes(_texts(spark, data_dir), min_bytes=50)
    span_count_expr = "bigint(size(removed_spans)) AS n_spans"
    digest_expr = "sha2(kept_bytes, 256) AS kept_sha256"
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", span_count_expr, digest_expr
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    annotated = find_contamination(
        _texts(spark, data_dir), read_benchmark(spark, data_dir), window=10
    )
    digest_expr = "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256"
    return annotated.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        digest_expr,
        "contaminated",
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 equally weighted shards, and its shard after adding a 25th."""
    texts = with_columns(_texts(spark, data_dir), text="coalesce(text, '')")
    records = materialize_as_parquet(
        texts.selectExpr(
            "doc_id", "octet_length(text) + 8L AS size", "crc32(text) AS text_crc32"
        )
    )
    sharded = assign_shards(
        with_columns(records, law="'key'"),
        SHARD_WEIGHTS,
        content=("size", "text_crc32"),
    )
    return with_columns(
        sharded, grown_shard=rendezvous_shard("doc_id", (*SHARD_WEIGHTS, 1.0))
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after dropping lines that occur in ten or more documents."""
    deduplicated = drop_common_lines(
        _texts(spark, data_dir), min_documents=10, min_chars=1
    )
    return deduplicated.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known license texts and notices in each document, and the lines where they appear."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and placement in a mix whose source weights cycle through 5, 2 and 1."""
    return plan_mix(read_documents(spark, data_dir), MIX_CONFIG).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "draws"
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing 13-word windows that occur in earlier documents."""
    deduplicated = remove_repeated_windows(_texts(spark, data_dir), window=13)
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )
