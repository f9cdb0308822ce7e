"""Job market analytics over stored postings: pay, employers, demand and keyword search.

`documents` holds stored postings and may contain duplicate links. Only the latest document per link is used.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from vacansift.functions.dates import week_start
from vacansift.functions.places import extract_region
from vacansift.functions.salaries import parse_pay_range, extract_pay_terms
from vacansift.functions.text import collapse_whitespace, fold, is_blank, tokenize_words
from vacansift.operators.joins import lookup_join
from vacansift.operators.quantiles import exact_quantiles
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    latest_by_key,
    top_per_group,
)
from vacansift.schemas import DOCUMENT_ORDER
from vacansift.sources.scratch import materialize, materialize_as_parquet

_REGION_EXPR = extract_region(collapse_whitespace("location"))


def current_postings(documents: DataFrame, *columns: str) -> DataFrame:
    """Return `job_link`, `doc_id`, `captured_at` and the given columns from the latest document per link."""
    return latest_by_key(
        documents.selectExpr("job_link", *DOCUMENT_ORDER, *columns),
        ["job_link"],
        DOCUMENT_ORDER,
    )


def with_pay_columns(postings: DataFrame) -> DataFrame:
    """Add `low`, `high`, `period` and annualized pay `annual`, all null if `salary` cannot be parsed."""
    return with_columns(
        with_columns_no_pushdown(postings, _terms=extract_pay_terms("salary")),
        **parse_pay_range("_terms"),
    ).drop("_terms")


def pay_by_title_region(documents: DataFrame, min_priced: int = 3) -> DataFrame:
    """Compute exact annual pay quartiles for each title and region with at least `min_priced` parsed salaries."""
    postings_df = with_pay_columns(
        current_postings(documents, "title", "location", "salary")
    )
    normalized_df = with_columns_no_pushdown(
        postings_df, title=fold("title"), region=_REGION_EXPR
    ).filter("title != '' AND region IS NOT NULL")
    quartiles_df = exact_quantiles(
        normalized_df, ["title", "region"], "annual", p25=0.25, median=0.5, p75=0.75
    )
    return quartiles_df.filter(f"value_count >= {min_priced:d}").selectExpr(
        "title",
        "region",
        "row_count AS postings",
        "value_count AS priced",
        "p25",
        "median",
        "p75",
    )


def pay_outliers(
    documents: DataFrame, factor: int = 3, min_priced: int = 3
) -> DataFrame:
    """Find postings whose annual pay is more than `factor` times above or below the median for their title."""
    postings_df = with_columns_no_pushdown(
        with_pay_columns(current_postings(documents, "title", "salary")),
        title=fold("title"),
    )
    priced_df = postings_df.filter("title != '' AND annual IS NOT NULL").select(
        "job_link", "title", "salary", "annual"
    )
    priced_df = materialize(priced_df)
    medians_df = exact_quantiles(
        priced_df, ["title"], "annual", title_median=0.5
    ).filter(f"value_count >= {min_priced:d}")
    direction_expr = f"""CASE WHEN annual > title_median * {factor:d} THEN 'high'
        WHEN annual < title_median / {factor:d} THEN 'low' END"""
    with_median_df = lookup_join(
        priced_df,
        materialize_as_parquet(medians_df.select("title", "title_median")),
        ["title"],
    )
    flagged_df = with_median_df.selectExpr(
        *priced_df.columns, "title_median", f"{direction_expr} AS direction"
    )
    return flagged_df.filter("direction IS NOT NULL")


def posting_counts_rollup(documents: DataFrame) -> DataFrame:
    """Count postings, distinct employers and disclosed salaries by country, region and week, with subtotals.

    `level` is the number of grouping columns, which distinguishes a subtotal from a group with null keys.
    """
    postings_df = current_postings(
        documents, "country", "location", "date", "business", "salary"
    ).selectExpr(
        "country",
        f"{_REGION_EXPR} AS region",
        f"{week_start('date')} AS week_start",
        f"nullif({fold('business')}, '') AS employer",
        f"NOT {is_blank('salary')} AS disclosed",
    )
    query = """
        SELECT 3 - bit_count(grouping_id()) AS level, country, region, week_start, count(*) AS postings,
               count(DISTINCT employer) AS employers, count_if(disclosed) AS with_salary
        FROM {postings} GROUP BY ROLLUP (country, region, week_start)"""
    return documents.sparkSession.sql(query, postings=postings_df)


def top_employers(documents: DataFrame, per_region: int = 10) -> DataFrame:
    """Return the top employers by posting count in each region, with each employer's most frequent title."""
    postings_df = with_columns_no_pushdown(
        current_postings(documents, "title", "business", "location"),
        region=_REGION_EXPR,
        business=fold("business"),
        title=fold("title"),
    ).filter("region IS NOT NULL AND business != ''")
    title_counts_df = aggregate(
        postings_df, ["region", "business", "title"], postings="count(*)"
    )
    top_title_expr = "min_by(title, IF(title != '', struct(-postings, title), NULL))"
    employers_df = aggregate(
        title_counts_df,
        ["region", "business"],
        postings="sum(postings)",
        top_title=top_title_expr,
    )
    region_totals_df = aggregate(title_counts_df, ["region"], total="sum(postings)")
    top_employers_df = top_per_group(
        employers_df, ["region"], "postings DESC, business", per_region
    )
    return top_employers_df.join(region_totals_df, "region").selectExpr(
        "region",
        "rank",
        "business",
        "postings",
        "postings / total AS share",
        "top_title",
    )


def title_demand_trends(documents: DataFrame, min_postings: int = 10) -> DataFrame:
    """Compute each frequent title's monthly share of postings and its month-over-month growth."""
    postings_df = with_columns_no_pushdown(
        current_postings(documents, "title", "date"),
        title=fold("title"),
        month="trunc(date, 'MM')",
    )
    counts_df = aggregate(
        postings_df.filter("title != '' AND month IS NOT NULL"),
        ["title", "month"],
        postings="count(*)",
    )
    # Emit each count twice: for its own month, and as `previous` for the following month.
    stack_expr = "stack(2, month, postings, NULL, add_months(month, 1), NULL, postings) AS (month, postings, previous)"
    stacked_df = counts_df.selectExpr("title", stack_expr)
    title_months_df = aggregate(
        stacked_df,
        ["title", "month"],
        postings="sum(postings)",
        previous="sum(previous)",
    )
    month_totals_df = aggregate(
        stacked_df, ["month"], total="sum(postings)", previous_total="sum(previous)"
    )

    # The collected list stays small: one entry per calendar month, regardless of the number of postings.
    active_months = (
        month_totals_df.filter("total IS NOT NULL")
        .selectExpr("collect_list(struct(*))")
        .scalar()
    )
    frequent_titles_df = aggregate(
        counts_df, ["title"], overall="sum(postings)"
    ).filter(f"overall >= {min_postings:d}")
    grid_df = frequent_titles_df.withColumn("months", active_months).selectExpr(
        "title", "inline(months)"
    )
    shares_df = grid_df.join(title_months_df, ["title", "month"], "left").selectExpr(
        "title",
        "month",
        "coalesce(postings, 0) AS postings",
        "coalesce(postings, 0) / total AS share",
        "coalesce(previous, 0) / previous_total AS previous_share",
    )
    return with_columns(shares_df, growth="try_divide(share, previous_share)")


def search_postings(
    documents: DataFrame, searches: Sequence[str], per_search: int = 20
) -> DataFrame:
    """Return the top postings for each keyword search, scored by IDF with ties broken by newest date."""
    postings_df = materialize(current_postings(documents, "title", "date"))
    searches_df = documents.sparkSession.createDataFrame(
        pa.table({"search": pa.array(set(searches), pa.string())})
    )
    terms_df = searches_df.selectExpr(
        "search", f"explode(array_distinct({tokenize_words('search')})) AS word"
    )
    searches_by_word_df = aggregate(terms_df, ["word"], searches="collect_list(search)")

    matches_df = lookup_join(
        with_columns(
            postings_df, word=f"explode(array_distinct({tokenize_words('title')}))"
        ),
        searches_by_word_df,
        ["word"],
    )
    idf_df = materialize_as_parquet(
        aggregate(
            matches_df, ["word"], weight=f"ln(1 + {postings_df.count()} / count(*))"
        )
    )
    weighted_df = with_columns(
        lookup_join(matches_df, idf_df, ["word"]), search="explode(searches)"
    )
    scores_df = aggregate(
        weighted_df,
        ["search", "doc_id", "job_link", "title", "date"],
        score="sum(weight)",
    )
    top_results_df = top_per_group(
        scores_df,
        ["search"],
        "round(score, 9) DESC, date DESC NULLS LAST, doc_id",
        per_search,
    )
    return top_results_df.select("search", "rank", "job_link", "title", "date", "score")
