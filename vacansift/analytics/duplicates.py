"""Duplicate detection and entity resolution for vacancies and employers."""

from pyspark.sql import DataFrame

from vacansift.analytics.market import current_postings
from vacansift.functions.links import canonical_link
from vacansift.functions.places import UNSPECIFIED_LOCATION
from vacansift.functions.syntax import struct_of
from vacansift.functions.text import fold, tokenize_words
from vacansift.operators.components import connected_components, star_edges
from vacansift.operators.joins import lookup_join
from vacansift.operators.ordered import add_window_columns
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
    latest_by_key,
)
from vacansift.operators.similarity import one_edit_edges, find_similar_pairs
from vacansift.schemas import DOCUMENT_ORDER
from vacansift.sources.scratch import materialize, materialize_as_parquet

# Legal entity suffixes stripped from employer names before matching.
LEGAL_SUFFIXES = ("inc", "ltd", "ltée", "limited", "corp", "co")

_MATCH_COLUMNS = ("title", "business", "location")
_IS_COMPARABLE = f"title != '' AND business != '' AND location NOT IN ('', '{UNSPECIFIED_LOCATION.lower()}')"


def _normalize_match_columns(documents: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        documents, **{name: fold(name) for name in _MATCH_COLUMNS}
    )


def link_mapping(documents: DataFrame) -> DataFrame:
    """Map each distinct stored link to its `canonical_link`."""
    return with_columns(
        documents.select("job_link").distinct(),
        canonical_link=canonical_link("job_link"),
    )


def canonical_postings(documents: DataFrame) -> DataFrame:
    """Return the latest document per canonical link, with counts of the documents and links merged into it."""
    columns = ("doc_id", "job_link", "title", "salary")
    latest_per_link = latest_by_key(
        documents.select(*columns, "captured_at"),
        ["job_link"],
        DOCUMENT_ORDER,
        copies="count(*)",
    )
    with_canonical_link = with_columns(
        latest_per_link, canonical_link=canonical_link("job_link")
    )
    deduplicated = latest_by_key(
        with_canonical_link,
        ["canonical_link"],
        DOCUMENT_ORDER,
        documents="sum(copies)",
        links="count(*)",
    )
    return deduplicated.selectExpr("canonical_link", *columns, "documents", "links")


def volatile_link_parameters(
    documents: DataFrame, min_extra_links: int = 5
) -> DataFrame:
    """Detect, per host, URL parameters that vary for the same posting, such as session ids.

    Links are grouped by host, path and content (normalized title, employer and location). `extra_links`
    counts a parameter's distinct values beyond the first in each group, regardless of how many other
    parameters also vary. Reposts change identifying parameters too, so `extra_postings` counts the
    additional content variants that the parameter distinguishes among links with the same path and the
    same values for all more stable parameters. A parameter is `volatile`, meaning it only adds duplicates
    to the store, if `extra_links` is at least `min_extra_links` and exceeds `extra_postings`.
    """
    postings = current_postings(documents, *_MATCH_COLUMNS).selectExpr(
        "substring_index(job_link, '#', 1) AS address",
        f"{struct_of(map(fold, _MATCH_COLUMNS))} AS wording",
    )
    url_params = postings.selectExpr(
        "address",
        "wording",
        "lower(regexp_extract(address, '^[A-Za-z]+://([^/?;]*)')) AS host",
        "regexp_replace(address, '^[A-Za-z]+://[^/?;]*|;[^/?]*|(?s)[?].*', '') AS path",
        r"explode(regexp_extract_all(address, r'[?&;]([\w.-]+=[^?&;]*)')) AS setting",
    )
    url_params = materialize_as_parquet(
        with_columns(
            url_params.distinct(), parameter="substring_index(setting, '=', 1)"
        )
    )

    param_key = ["host", "parameter"]
    value_count_expr = "count(DISTINCT setting)"
    link_groups = aggregate(
        url_params,
        [*param_key, "path", "wording"],
        links="count(DISTINCT address)",
        settings=value_count_expr,
    )
    param_stats = materialize_as_parquet(
        aggregate(
            link_groups, param_key, links="sum(links)", extra_links="sum(settings - 1)"
        )
    )

    # Window partitions stay small: each holds only the parameters of one link.
    stable_hash_expr = """bit_xor(xxhash64(setting)) OVER (PARTITION BY address, wording
        ORDER BY extra_links / links, setting ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    with_stable_hash = with_columns(
        lookup_join(url_params, param_stats, param_key), steadier=stable_hash_expr
    )
    extra_postings_expr = f"least({value_count_expr}, count(DISTINCT wording)) - 1"
    group_counts = aggregate(
        with_stable_hash,
        [*param_stats.columns, "path", "steadier"],
        extra_postings=extra_postings_expr,
    )
    param_totals = aggregate(
        group_counts, param_stats.columns, extra_postings="sum(extra_postings)"
    )
    return with_columns(
        param_totals,
        volatile=f"extra_links >= {min_extra_links:d} AND extra_postings < extra_links",
    )


def exact_reposts(documents: DataFrame) -> DataFrame:
    """Find postings that repeat an earlier posting's title, employer and location under a new link."""
    postings = _normalize_match_columns(
        current_postings(documents, *_MATCH_COLUMNS, "date", "source").drop(
            "captured_at"
        )
    )
    ranked_postings = add_window_columns(
        postings.filter(f"{_IS_COMPARABLE} AND date IS NOT NULL"),
        _MATCH_COLUMNS,
        ["date", "doc_id"],
        previous={"before": "struct(job_link, date, source)"},
        first={"original_link": "job_link"},
        running={"position": "1"},
    )
    return ranked_postings.filter("position > 1").selectExpr(
        "job_link",
        "original_link",
        "before.job_link AS previous_link",
        "int(position - 1) AS repeat_no",
        "datediff(date, before.date) AS gap_days",
        "source <=> before.source AS same_source",
    )


def near_duplicate_postings(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find pairs with similar title and employer, blocked by location. Exact duplicates use their lowest `doc_id`."""
    variants = aggregate(
        _normalize_match_columns(documents).filter(_IS_COMPARABLE),
        _MATCH_COLUMNS,
        id="min(doc_id)",
    )
    texts = variants.selectExpr(
        "id", "location AS block", "concat(title, ' ', business) AS text"
    )
    return find_similar_pairs(texts, threshold).toDF(
        "left_doc_id", "right_doc_id", "similarity"
    )


def _with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", node_col)
    return with_columns(
        lookup_join(df, components, [node_col], "left"),
        component=f"coalesce(component, {node_col})",
    )


def vacancy_clusters(documents: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Cluster documents into vacancies using connected components over shared canonical links and reposts.

    Reposts are connected if their dates are at most `max_gap_days` apart. Connecting only consecutive
    dates of the same match key yields the same components as connecting all such pairs.
    """
    match_keys = materialize(
        _normalize_match_columns(documents).selectExpr(
            "doc_id",
            "source",
            "date",
            f"{canonical_link('job_link')} AS link",
            rf"IF({_IS_COMPARABLE} AND date IS NOT NULL, concat_ws('\n', title, business, location), NULL) AS wording",
        )
    )
    comparable_docs = match_keys.filter("wording IS NOT NULL")
    daily_nodes = aggregate(comparable_docs, ["wording", "date"], a="min(doc_id)")
    # Window partitions stay small: one row per date, regardless of how many documents share the match key.
    with_previous = with_columns(
        daily_nodes,
        before="lag(struct(date, a)) OVER (PARTITION BY wording ORDER BY date)",
    )
    edges = (
        with_previous.filter(f"datediff(date, before.date) <= {max_gap_days:d}")
        .selectExpr("a", "before.a AS b")
        .unionByName(star_edges(comparable_docs, ["wording", "date"], "doc_id"))
        .unionByName(star_edges(match_keys, ["link"], "doc_id"))
    )
    members = _with_component(match_keys.select("doc_id", "source"), "doc_id", edges)
    cluster_sizes = materialize_as_parquet(
        aggregate(
            members,
            ["component"],
            documents="count(*)",
            sources="count(DISTINCT source)",
        )
    )
    return lookup_join(members, cluster_sizes, ["component"]).selectExpr(
        "doc_id", "component AS vacancy_id", "documents", "sources"
    )


def normalize_employer_name(name_expr: str) -> str:
    """Build a SQL expression that lowercases an employer name and strips punctuation and a legal suffix."""
    cleaned_name = f"array_join({tokenize_words(name_expr)}, ' ')"
    return rf"regexp_replace({cleaned_name}, r' (?:{'|'.join(LEGAL_SUFFIXES)})\z', '')"


def employer_clusters(documents: DataFrame, min_typo_length: int = 8) -> DataFrame:
    """Cluster employer name variants and use the most frequent spelling as the canonical name.

    Names are connected if their normalized forms are equal, or are at least `min_typo_length` long and one edit apart.
    """
    names = aggregate(
        documents, ["business"], documents="count(*)", name_id="min(doc_id)"
    )
    names = materialize(
        with_columns_no_pushdown(
            names, stem=normalize_employer_name("business")
        ).filter("stem != ''")
    )
    fuzzy_candidates = aggregate(
        names.filter(f"length(stem) >= {min_typo_length:d}"),
        ["stem"],
        name_id="min(name_id)",
    )
    edges = star_edges(names, ["stem"], "name_id").unionByName(
        one_edit_edges(fuzzy_candidates, "name_id", "stem")
    )
    members = _with_component(names, "name_id", edges)
    employers = aggregate(
        members,
        ["component"],
        employer="min_by(business, struct(-documents, business))",
        spellings="count(*)",
    )
    resolved_names = lookup_join(
        members, materialize_as_parquet(employers), ["component"]
    )
    return resolved_names.select("business", "employer", "documents", "spellings")
