"""Streams that monitor ingestion: hourly outcome counts and crawl completion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vacansift.operators.cards import validate_cards
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    latest_by_key,
    union_all,
)
from vacansift.session import configured
from vacansift.sources.scratch import temporary_table
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Table, keep_all
from vacansift.streaming.runner import StreamRun

_OUTCOMES_SCHEMA = "site_id bigint, hour_start timestamp, saved bigint, broken bigint, invalid bigint, reject_share double"
_SIGNALS_SCHEMA = "crawl_id bigint, site_id bigint, steps_taken int"

# Use few partitions: each state store partition writes files in every batch, and the hourly state is tiny.
_STATE_PARTITIONS = 4


def outcomes_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `hourly_outcomes`."""
    keys = ["site_id", "hour_start"]
    return Table(
        spark,
        path,
        _OUTCOMES_SCHEMA,
        fold=lambda df: latest_by_key(df, keys, ["commit_no"]),
    )


def hourly_outcomes(
    spark: SparkSession, run: StreamRun, *, cards: str, profiles: str, counts: str
) -> StreamingQuery:
    """Count saved, broken and invalid cards per site and UTC hour of capture.

    This measures processing volume, so redelivered cards are not deduplicated. The streaming state
    holds one row per site and hour.
    """
    validated_df = validate_cards(
        run.read(spark, cards, "raw_cards"),
        read_input(spark, profiles, "site_profiles"),
    )
    hourly_counts_df = validated_df.groupBy(
        "site_id", F.window("captured_at", "1 hour")
    ).agg(
        F.expr("count_if(stage IS NULL) AS saved"),
        F.expr("count_if(stage = 'extract') AS broken"),
        F.expr("count_if(stage = 'validate') AS invalid"),
    )
    outcomes_df = hourly_counts_df.selectExpr(
        "site_id",
        "window.start AS hour_start",
        "saved",
        "broken",
        "invalid",
        "(broken + invalid) / (saved + broken + invalid) AS reject_share",
    )
    table = outcomes_table(spark, counts)
    with configured(spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}):
        # A replayed batch must run again to rebuild the state. Its rows are totals, so the write is idempotent.
        return run.start(
            outcomes_df, lambda batch_df, _: table.append(batch_df), "update"
        )


def signals_table(spark: SparkSession, path: str) -> Table:
    """Return the output table of `completed_crawls`."""
    return Table(spark, path, _SIGNALS_SCHEMA, fold=keep_all)


def _prune_ended_crawls(events: DataFrame) -> DataFrame:
    """Reduce each ended crawl to its `ended` tombstone, which also filters out late-arriving steps."""
    ended_df = (
        events.filter("ended").selectExpr("crawl_id", "true AS _is_over").distinct()
    )
    pruned_df = lookup_join(events, ended_df, ["crawl_id"], "left").filter(
        "ended OR _is_over IS NULL"
    )
    return pruned_df.drop("_is_over", "commit_no").distinct()


def crawl_state_table(spark: SparkSession, path: str) -> Table:
    """Return the `completed_crawls` state table: run records and steps for open crawls, tombstones for ended ones."""
    return Table(
        spark,
        path,
        f"{_SIGNALS_SCHEMA}, step_no int, ended boolean",
        fold=_prune_ended_crawls,
        keys=["crawl_id"],
    )


def completed_crawls(
    spark: SparkSession,
    run: StreamRun,
    *,
    runs: str,
    cards: str,
    signals: str,
    waiting: str,
) -> StreamingQuery:
    """Emit one completion signal per finished card crawl, once all of its steps have arrived.

    A crawl's run record and steps may arrive in any order. They are buffered in the `waiting` table
    until the crawl completes or its run record shows that it never will. Each batch reads and appends
    state only for the crawls it contains.
    """
    output_table = signals_table(spark, signals)
    state_table = crawl_state_table(spark, waiting)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        with (
            temporary_table(batch_df.distinct()) as staged_df,
            temporary_table(
                _prune_ended_crawls(
                    state_table.read(before=label, among=staged_df).unionByName(
                        staged_df
                    )
                )
            ) as events_df,
        ):
            steps_df = events_df.filter("step_no IS NOT NULL").select(
                "crawl_id", "step_no"
            )
            runs_df = events_df.filter("steps_taken IS NOT NULL").drop(
                "step_no", "ended"
            )
            valid_steps_df = lookup_join(steps_df, runs_df, ["crawl_id"]).filter(
                "step_no <= steps_taken"
            )
            completed_df = (
                aggregate(valid_steps_df, runs_df.columns, steps="count(*)")
                .filter("steps = steps_taken")
                .drop("steps")
            )
            output_table.append(completed_df, label)
            ended_df = completed_df.select("crawl_id").union(
                events_df.filter("ended").select("crawl_id")
            )
            state_table.append(
                _prune_ended_crawls(
                    union_all(staged_df, with_columns(ended_df, ended="true"))
                ),
                label,
            )

    can_complete = (
        "delivery = 'cards' AND stop_reason = 'finished' AND steps_taken >= 1"
    )
    crawls_df = with_columns(
        run.read(spark, runs, "crawl_runs"), ended=f"({can_complete}) IS NOT TRUE"
    ).selectExpr(
        "crawl_id",
        "IF(ended, NULL, site_id) AS site_id",
        "IF(ended, NULL, steps_taken) AS steps_taken",
        "ended",
    )
    cards_df = run.read(spark, cards, "raw_cards").filter("step_no >= 1")
    return run.start(
        union_all(
            crawls_df, cards_df.selectExpr("crawl_id", "step_no", "false AS ended")
        ),
        write_batch,
    )
