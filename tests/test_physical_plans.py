"""Tests for the physical plan properties that keep ingestion efficient on large inputs."""

import re

import pytest

from tests.support.tables import PROFILE, time_at, make_card, frame
from vacansift.analytics.history import field_changes, posting_versions, postings_as_of
from vacansift.analytics.market import top_employers
from vacansift.operators.cards import accepted_cards, validate_cards, validate_pages
from vacansift.operators.joins import lookup_join, repartition_if_small
from vacansift.operators.relational import latest_by_key
from vacansift.schemas import CARD_ORDER
from vacansift.session import configured
from vacansift.sources.repeats import drop_existing_keys
from vacansift.sources.store import PostingStore


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scan(spark, small_dir):
    return lambda table: spark.read.parquet(f"{small_dir}/{table}.parquet")


def get_operator_names(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def shuffled_rows(df) -> list[int]:
    """Run a query planned with AQE disabled and return the rows written by each exchange, largest first."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return sorted(
        iter_shuffle_counts(df._jdf.queryExecution().executedPlan()), reverse=True
    )


@pytest.fixture
def fixed_plans(spark):
    with configured(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


@pytest.mark.usefixtures("fixed_plans")
def test_store_read_after_small_upsert_shuffles_only_upserted_links(
    spark, plan_of, scan, tmp_path
):
    store = PostingStore(spark, str(tmp_path))
    postings = scan("stored_postings")
    store.import_documents(postings)
    initial_count = store.read().count()
    cards = [
        make_card(href=postings.filter("job_link LIKE 'https:%'").first().job_link),
        make_card(href="/new"),
    ]
    validated = validate_cards(
        frame(spark, "raw_cards", cards), frame(spark, "site_profiles", [PROFILE])
    )
    store.upsert(accepted_cards(validated), "cards")

    assert max(shuffled_rows(store.read())) == 3
    assert store.read().count() == initial_count + 1
    assert "EqualTo(source,x)" in plan_of(store.read().filter("source = 'x'"))


@pytest.mark.usefixtures("fixed_plans")
def test_drop_existing_keys_does_not_shuffle_large_table(spark):
    new_rows = drop_existing_keys(spark.range(-5, 20), spark.range(100_000), ["id"])
    assert (max(shuffled_rows(new_rows)), new_rows.count()) == (25, 5)


@pytest.mark.usefixtures("fixed_plans")
@pytest.mark.parametrize("history", [posting_versions, field_changes])
def test_history_queries_shuffle_full_input_at_most_twice(spark, history):
    constant_exprs = [
        f"'same' AS {name}"
        for name in ("job_link", "date", "business", "location", "salary")
    ]
    order_exprs = [
        "timestamp_seconds(id) AS captured_at",
        "id AS page_id",
        "0 AS card_pos",
    ]
    observations = spark.range(8000).selectExpr(
        *constant_exprs, *order_exprs, "string(id DIV 1500) AS title"
    )

    first, second, *others = shuffled_rows(history(observations))

    assert (first, second) == (8000, 8000)
    assert max(others) < 20


@pytest.mark.usefixtures("fixed_plans")
def test_text_cleaning_uses_whole_stage_codegen(plan_of, scan):
    operators = plan_of(
        accepted_cards(validate_cards(scan("raw_cards"), scan("site_profiles")))
    ).split("\n\n")
    cleaning_operators = [
        operator for operator in operators if "IsWhite_Space" in operator
    ]
    assert cleaning_operators
    assert all("[codegen id" in operator for operator in cleaning_operators)


def test_cards_are_cleaned_once_without_python_udfs_or_shuffle(plan_of, scan):
    plan = plan_of(
        accepted_cards(validate_cards(scan("raw_cards"), scan("site_profiles")))
    )

    assert not {"Exchange", "ArrowEvalPython", "BatchEvalPython", "MapInArrow"} & set(
        get_operator_names(plan)
    )
    assert plan.count("MMMM d, yyyy") == 1


def test_pages_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    plan_of, scan
):
    observations = accepted_cards(
        validate_pages(scan("result_pages"), scan("site_profiles"))
    )

    operators = get_operator_names(
        plan_of(latest_by_key(observations, ["job_link"], CARD_ORDER))
    )

    assert operators.count("MapInArrow") == operators.count("Exchange") == 1
    assert (
        operators.index("MapInArrow")
        < operators.index("SortAggregate")
        < operators.index("Exchange")
    )


def test_cleaning_preserves_predicate_pushdown_and_column_pruning(plan_of, scan):
    observations = accepted_cards(
        validate_cards(scan("raw_cards"), scan("site_profiles"))
    )

    assert "LessThan(captured_at" in plan_of(
        postings_as_of(observations, time_at(days=9))
    )
    assert not re.search(
        "ReadSchema: .*(salary|landed_at)", plan_of(observations.select("job_link"))
    )


def test_top_employers_applies_partial_window_limit_before_shuffle(plan_of, scan):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(top_employers(scan("stored_postings")))
    )


def test_only_small_inputs_are_broadcast_or_repartitioned(spark, plan_of):
    small_df = spark.range(1000)
    large_df = spark.range(10**10)

    assert "SortMergeJoin" not in get_operator_names(
        plan_of(lookup_join(large_df, small_df, ["id"]))
    )
    assert "SortMergeJoin" in get_operator_names(
        plan_of(lookup_join(large_df, large_df, ["id"]))
    )
    assert "Exchange" in get_operator_names(
        plan_of(repartition_if_small(small_df, "id"))
    )
    assert repartition_if_small(large_df, "id") is large_df
