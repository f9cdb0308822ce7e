"""Turn the raw documents in a data directory into a sharded training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. The first four
return rows of `docs` unchanged and preserve all columns, regardless of their names. Every stage accepts
an empty table, and texts are always evaluated in full, without truncation.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vacansift.llm.decontamination import drop_contaminated
from vacansift.llm.language_id import fit_language_model, filter_identified
from vacansift.llm.mixing import mix_sources
from vacansift.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from vacansift.llm.queries import MIX_CONFIG, SHARD_WEIGHTS
from vacansift.llm.sharding import assign_shards, write_shards
from vacansift.llm.support.arrays import SMALL_ARROW_BATCHES
from vacansift.llm.support.rows import AliasedFrame
from vacansift.llm.tables import read_benchmark, read_documents
from vacansift.session import build_session, configured
from vacansift.sources.scratch import materialize_as_parquet


def _limit_python_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size: Python workers are reused across stages and retain their peak batch memory."""
    for key, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, value)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled rows, then drop texts that are null, ambiguous or have no letters.

    Rows with a null `lang` are classified like any other. With fewer than two languages, no text is ambiguous.
    """
    _limit_python_batches(spark)
    return filter_identified(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate group (80% Jaccard similarity on five-word shingles).

    Null and blank texts never match other rows. Rows with a null id are deduplicated by exact text.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item, or contain a shorter item in full.

    Matching uses only the text, so duplicate rows are kept or dropped together. Null texts are kept.
    """
    _limit_python_batches(spark)
    return drop_contaminated(docs, read_benchmark(spark, sf_dir), window=10)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times to match the source weights, then shuffle the rows.

    The weights apply to word counts and cycle through 5, 2 and 1 in source order, with a null source last.
    Rows without words are never sampled, and duplicate rows are sampled separately.
    """
    aliased = AliasedFrame(docs, ["doc_id", "text", "source"])
    return aliased.restore(mix_sources(aliased.frame, MIX_CONFIG))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the `shard` (one of 24) and `slot` columns. Equal ids, including null, share a shard."""
    return assign_shards(docs, SHARD_WEIGHTS)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `PIPELINE_STAGES` to the documents, materializing each result as Parquet in the shared scratch directory.

    The stages lower the session's Arrow batch size; the original setting is restored afterwards.
    """
    docs = read_documents(spark, sf_dir)
    with configured(spark, SMALL_ARROW_BATCHES):
        for _, stage in PIPELINE_STAGES:
            docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data folder and write the shards."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    write_shards(run(spark, options.data_dir), options.output)


if __name__ == "__main__":
    main()
