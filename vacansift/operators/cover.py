"""Exact greedy maximum coverage in far fewer passes than picks.

Each pass computes every set's marginal gain, and the overlaps within a shortlist of each group's top
sets. Gains never increase, so picks from the shortlist are the true greedy picks for as long
as they beat the best set outside it. Once they no longer do, the group needs another pass.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vacansift.operators.joins import lookup_join
from vacansift.operators.relational import aggregate, with_columns, top_per_group
from vacansift.sources.scratch import materialize, materialize_as_parquet

# A group's overlaps have at most 2 ** SHORTLIST_SIZE rows, regardless of its number of elements.
SHORTLIST_SIZE = 20

_PICKS_SCHEMA = (
    "group_id bigint, pick int, name string, gain bigint, unfinished boolean"
)


def _pick_from_shortlist(
    sets: pa.Table, overlaps: pa.Table, max_picks: int, shortlist_size: int
) -> pa.Table:
    """Return one group's next picks. The last is marked `unfinished` if another pass is needed.

    `sets` holds the shortlist and the best set outside it. `overlaps` counts the uncovered elements
    by `mask`, a bitmask of the ranks of the shortlisted sets that contain them.
    """
    ranked = sets.sort_by("rank").to_pylist()
    shortlist = ranked[:shortlist_size]
    excluded = ranked[shortlist_size:]
    masks = overlaps["mask"].to_numpy()
    counts = overlaps["elements"].to_numpy()
    membership = {
        candidate["name"]: (masks & (1 << candidate["rank"])) != 0
        for candidate in shortlist
    }
    selected = []
    for pick in range(ranked[0]["taken"] + 1, max_picks + 1):
        for candidate in shortlist:
            candidate["gain"] = int(counts[membership[candidate["name"]]].sum())
        best = min(
            ranked, key=lambda candidate: (-candidate["gain"], candidate["name"])
        )
        if best["gain"] == 0:
            break
        if best in excluded:
            selected[-1]["unfinished"] = True
            break
        selected.append(best | {"pick": pick, "unfinished": False})
        counts = np.where(membership[best["name"]], 0, counts)
    types = {
        "group_id": "int64",
        "pick": "int32",
        "name": "string",
        "gain": "int64",
        "unfinished": "bool",
    }
    return pa.Table.from_pylist(selected, pa.schema(types))


def _run_greedy_pass(
    uncovered: DataFrame, max_picks: int, shortlist_size: int
) -> DataFrame:
    """Return the next picks of every group. The `taken` column holds the group's number of picks so far."""
    gains = aggregate(uncovered, ["group_id", "taken", "name"], gain="count(*)")
    top_sets = materialize_as_parquet(
        top_per_group(gains, ["group_id"], "gain DESC, name", shortlist_size + 1)
    )
    ranks = top_sets.filter(f"rank <= {shortlist_size}").select(
        "group_id", "name", "rank"
    )
    shortlisted = lookup_join(uncovered, ranks, ["group_id", "name"])
    masks = aggregate(
        shortlisted, ["group_id", "element"], mask="bit_or(shiftleft(1L, rank))"
    )
    overlaps = aggregate(masks, ["group_id", "mask"], elements="count(*)")
    cogrouped = top_sets.groupBy("group_id").cogroup(overlaps.groupBy("group_id"))
    selected = cogrouped.applyInArrow(
        lambda left, right: _pick_from_shortlist(
            left, right, max_picks, shortlist_size
        ),
        _PICKS_SCHEMA,
    )
    return materialize_as_parquet(selected)


def greedy_cover(
    members: DataFrame, max_picks: int, shortlist_size: int = SHORTLIST_SIZE
) -> DataFrame:
    """For each group, pick up to `max_picks` sets, each adding the most elements not yet covered.

    `members` has distinct rows of a bigint `group_id`, a set's `name` and an `element`. Ties go to
    the lowest name. Returns `group_id`, `pick` (1-based), `name` and its positive `gain`.
    """
    uncovered = with_columns(members, taken="0")
    pass_results = []
    while True:
        selected = _run_greedy_pass(uncovered, max_picks, shortlist_size)
        pass_results.append(selected.drop("unfinished"))
        unfinished = selected.filter("unfinished").selectExpr(
            "group_id", "pick AS taken"
        )
        if unfinished.isEmpty():
            return reduce(DataFrame.unionByName, pass_results)
        uncovered = materialize(
            _without_covered(
                lookup_join(uncovered.drop("taken"), unfinished, ["group_id"]), selected
            )
        )


def _without_covered(members: DataFrame, selected: DataFrame) -> DataFrame:
    selected_members = lookup_join(
        members, selected.select("group_id", "name"), ["group_id", "name"]
    )
    covered = materialize_as_parquet(
        selected_members.selectExpr("group_id", "element", "true AS covered").distinct()
    )
    return (
        lookup_join(members, covered, ["group_id", "element"], "left")
        .filter("covered IS NULL")
        .drop("covered")
    )
