"""Incrementally load cards into the store by landing week and record change counts for each load."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import dropwhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacansift.functions.dates import utc_day, week_start
from vacansift.operators.cards import (
    accepted_cards,
    validate_cards,
    count_outcomes,
    cache_validated_cards,
    rejected_cards,
)
from vacansift.operators.joins import split_by_key_bitmap
from vacansift.operators.merge import UPDATE_COLUMNS, to_full_updates
from vacansift.operators.relational import aggregate, with_columns, latest_by_key
from vacansift.sources.rejects import RejectsTable
from vacansift.sources.scratch import materialize_as_parquet
from vacansift.sources.store import PostingStore
from vacansift.sources.tables import read_input
from vacansift.sources.versioned import Commit

log = logging.getLogger(__name__)

_LOAD_LABEL_PREFIX = "weekly-load-"
_COUNT_EXPRS = {
    "inserted": "count_if(action = 'inserted')",
    "overwritten": "count_if(action = 'overwritten')",
    "outdated": "count_if(action = 'outdated')",
    "salaries_erased": "count_if(action = 'overwritten' AND had_salary AND salary IS NULL)",
}


def _get_week_start(load: Commit) -> date:
    return date.fromisoformat(load.notes["week_start"])


def load_ledger(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per loaded week, with the counts committed by that week's latest load."""
    notes_by_week = {
        _get_week_start(load): load.notes
        for load in PostingStore(spark, store).table.labelled(_LOAD_LABEL_PREFIX)
    }
    rows = [notes | {"week_start": week} for week, notes in notes_by_week.items()]
    schema_fields = [
        ("week_start", pa.date32()),
        *((name, pa.int64()) for name in (*_COUNT_EXPRS, "store_rows")),
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(schema_fields)))


def _find_pending_weeks(
    stats_by_week: Mapping[date, list], loads: Sequence[Commit]
) -> tuple[list[date], str | None]:
    """Return the weeks to load and the label of the first previous load whose counts they supersede.

    A week is up to date if its latest load has the same input stats and followed the loads of all earlier weeks.
    """
    latest_index_by_week = {
        _get_week_start(load): load_index for load_index, load in enumerate(loads)
    }
    last_valid_index = -1
    for from_week in sorted(stats_by_week):
        load_index = latest_index_by_week.get(from_week, -1)
        if (
            load_index <= last_valid_index
            or loads[load_index].notes["delivery"] != stats_by_week[from_week]
        ):
            break
        last_valid_index = load_index
    else:
        return [], None
    # The counts need a baseline snapshot that excludes every pending week and includes all other weeks.
    while True:
        superseded_loads = list(
            dropwhile(
                lambda load, from_week=from_week: _get_week_start(load) < from_week,
                loads,
            )
        )
        earliest_week = min(map(_get_week_start, superseded_loads), default=from_week)
        if earliest_week >= from_week:
            return sorted(week for week in stats_by_week if week >= from_week), (
                superseded_loads[0].label if superseded_loads else None
            )
        from_week = earliest_week


def _classify_upsert_actions(
    candidates_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Classify each link's weekly update as inserted, overwritten or outdated, for all weeks in one pass.

    Each window partition has one row per week, so it stays small no matter how often the link was seen.
    """
    history_df = candidates_df.unionByName(
        stored_df.select("job_link", "seq", "salary"), allowMissingColumns=True
    )
    previous_state_expr = """max(struct(seq, salary IS NOT NULL AS had_salary)) OVER (
        PARTITION BY job_link ORDER BY week_start NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    action_expr = "CASE WHEN held IS NULL THEN 'inserted' WHEN seq > held.seq THEN 'overwritten' ELSE 'outdated' END"
    return (
        with_columns(history_df, held=previous_state_expr)
        .filter("week_start IS NOT NULL")
        .selectExpr(
            *UPDATE_COLUMNS, f"{action_expr} AS action", "held.had_salary", "week_start"
        )
    )


def refresh_weekly(
    spark: SparkSession,
    *,
    cards: str,
    profiles: str,
    store: str,
    rejects: str,
    until: date | None = None,
) -> dict[str, int]:
    """Upsert the cards of every week that is not fully loaded yet, oldest first.

    Each load is committed atomically with its counts, so an interrupted job resumes from the first
    unfinished week. A week with late-arriving cards is reloaded along with all later weeks, so the
    store and ledger end up as if all cards had arrived on time. `until` excludes weeks that have
    not ended by that date. Returns the counts of saved, broken and invalid cards in the weeks
    that were loaded.
    """
    posting_store = PostingStore(spark, store)
    raw_cards_df = with_columns(
        read_input(spark, cards, "raw_cards"),
        week_start=week_start(utc_day("landed_at")),
    )
    stats_rows = aggregate(
        raw_cards_df,
        ["week_start"],
        delivery="array(count(*), max(unix_micros(landed_at)))",
    ).collect()
    stats_by_week = {
        week: stats
        for week, stats in stats_rows
        if until is None or (until - week).days >= 7
    }
    previous_loads = posting_store.table.labelled(_LOAD_LABEL_PREFIX)
    pending_weeks, superseded_label = _find_pending_weeks(stats_by_week, previous_loads)
    if not pending_weeks:
        return {}

    stored_df = posting_store.table.read(before=superseded_label)
    pending_df = raw_cards_df.filter(F.col("week_start").isin(pending_weeks)).drop(
        "step_no", "landed_at"
    )
    with cache_validated_cards(
        validate_cards(pending_df, read_input(spark, profiles, "site_profiles"))
    ) as validated_df:
        outcome_counts = count_outcomes(validated_df)
        RejectsTable(spark, rejects).add(
            rejected_cards(validated_df).drop("week_start")
        )
        updates_df = to_full_updates(
            accepted_cards(validated_df), "cards", keep=["week_start"]
        )
        candidates_df = latest_by_key(updates_df, ["job_link", "week_start"], ["seq"])
        affected_df, _ = split_by_key_bitmap(stored_df, updates_df, ["job_link"])
        actions_df = materialize_as_parquet(
            _classify_upsert_actions(candidates_df, affected_df),
            partition_by="week_start",
        )
    counts_by_week = {
        row.week_start: row
        for row in aggregate(actions_df, ["week_start"], **_COUNT_EXPRS).collect()
    }

    store_row_count = stored_df.count()
    for load_index, week in enumerate(pending_weeks, len(previous_loads)):
        notes = {
            name: counts_by_week[week][name] if week in counts_by_week else 0
            for name in _COUNT_EXPRS
        }
        store_row_count += notes["inserted"]
        notes |= {
            "week_start": week.isoformat(),
            "delivery": stats_by_week[week],
            "store_rows": store_row_count,
        }
        upserts_df = actions_df.filter(
            f"week_start = DATE '{week}' AND action != 'outdated'"
        ).selectExpr(*UPDATE_COLUMNS)
        posting_store.upsert_combined(
            upserts_df, f"{_LOAD_LABEL_PREFIX}{load_index}", notes
        )
    log.info(
        "loaded %d weeks of %s into %s: %s",
        len(pending_weeks),
        cards,
        store,
        outcome_counts,
    )
    return outcome_counts
