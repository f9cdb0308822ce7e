"""Cluster job title variants into families, without labels.

Each family has one title as its center, and titles are assigned to centers by trigram Jaccard similarity.
Centers are selected by farthest-first traversal: the next one is the title farthest from the existing
centers, weighted by document count. Each pass over the table scores all titles and adds multiple centers.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from vacansift.functions.text import fold, padded_trigrams
from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import (
    aggregate,
    with_columns,
    with_columns_no_pushdown,
)
from vacansift.sources.scratch import materialize
from vacansift.sources.versioned import Table

_CANDIDATES_PER_PASS = 1_000


def _assign_nearest_center(titles: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the nearest center's `rank` and Jaccard similarity (`fit`) to each of the distinct `titles`.

    A title that shares no trigram with any center is assigned to the first one.
    """
    inverted_index = with_columns(centers, grams=padded_trigrams("leader")).selectExpr(
        "rank", "array_size(grams) AS leader_grams", "explode(grams) AS gram"
    )
    title_trigrams = with_columns(titles, grams=padded_trigrams("title")).selectExpr(
        *titles.columns, "array_size(grams) AS own_grams", "explode(grams) AS gram"
    )
    similarities = aggregate(
        lookup_join(title_trigrams, inverted_index, ["gram"], "left"),
        [*titles.columns, "rank"],
        fit="coalesce(count(rank) / (max(own_grams + leader_grams) - count(rank)), 0)",
    )
    return aggregate(
        similarities,
        titles.columns,
        rank="coalesce(max_by(rank, struct(fit, -rank)), 0)",
        fit="max(fit)",
    )


def _select_next_centers(candidates: list[Row], max_centers: int) -> list[str]:
    """Select up to `max_centers` centers farthest-first, stopping once a title outside `candidates` could be next."""
    cutoff_distance = (
        candidates[-1].need if len(candidates) == _CANDIDATES_PER_PASS else 0
    )
    weighted_distances = {row.title: row.need for row in candidates}
    document_counts = {row.title: row.documents for row in candidates}
    trigrams = {row.title: set(row.grams) for row in candidates}
    selected = []
    while len(selected) < max_centers:
        center = min(
            weighted_distances, key=lambda title: (-weighted_distances[title], title)
        )
        if selected and weighted_distances[center] <= cutoff_distance:
            break
        selected.append(center)
        for title in weighted_distances:
            similarity = len(trigrams[title] & trigrams[center]) / len(
                trigrams[title] | trigrams[center]
            )
            weighted_distances[title] = min(
                weighted_distances[title], document_counts[title] * (1 - similarity)
            )
    return selected


def _select_centers(titles: DataFrame, max_centers: int) -> DataFrame:
    selected: list[str] = []
    while True:
        center_columns = {
            "rank": pa.array(range(len(selected)), pa.int32()),
            "leader": pa.array(selected, pa.string()),
        }
        centers = titles.sparkSession.createDataFrame(pa.table(center_columns))
        if len(selected) == max_centers:
            return centers
        assignments = (
            _assign_nearest_center(titles, centers)
            if selected
            else with_columns(titles, fit="0D")
        )
        weighted_distances = with_columns(
            assignments, need="documents * (1 - fit)"
        ).filter("need > 0")
        farthest_titles = weighted_distances.orderBy(F.desc("need"), "title").limit(
            _CANDIDATES_PER_PASS
        )
        candidates = with_columns(
            farthest_titles, grams=padded_trigrams("title")
        ).collect()
        if not candidates:
            return centers
        selected += _select_next_centers(candidates, max_centers - len(selected))


def distinct_titles(documents: DataFrame) -> DataFrame:
    """Count `documents` per non-empty title, after lowercasing and collapsing whitespace."""
    normalized = with_columns_no_pushdown(
        documents.select("title"), title=fold("title")
    ).filter("title != ''")
    return aggregate(normalized, ["title"], documents="count(*)")


def assign_families(titles: DataFrame, model_path: str) -> DataFrame:
    """Use the saved model to assign a `family` to each title from `distinct_titles`, including unseen titles."""
    model = Table(titles.sparkSession, model_path).read()
    return lookup_join(_assign_nearest_center(titles, model), model, ["rank"]).select(
        "title", "family", "documents"
    )


def cluster_titles(
    documents: DataFrame, model_path: str, max_families: int = 100
) -> DataFrame:
    """Cluster titles into up to `max_families` families, name each after its most frequent title, and save the model."""
    titles = materialize(distinct_titles(documents))
    centers = _select_centers(titles, max_families)
    assignments = materialize(_assign_nearest_center(titles, centers))
    family_names = aggregate(
        assignments, ["rank"], family="min_by(title, struct(-documents, title))"
    )
    model_table = Table(documents.sparkSession, model_path)
    model_table.replace(lookup_join(family_names, centers, ["rank"]))
    return lookup_join(assignments, model_table.read(), ["rank"]).select(
        "title", "family", "documents"
    )
