"""Select a small set of search places that covers every facility, using greedy set cover.

The result matches the sequential greedy algorithm, minus the places that later selections made
redundant. It is computed without selecting places one at a time:

- Places that share no facility, even transitively, are independent. A connected component that is
  verified to be small enough is solved in a single task.
- In larger components, joins select all places that outrank every place they overlap with. The
  facilities they cover are removed, which splits the components.
- On its own, that would only make progress at the end of a long chain of equal gains. So the same
  pass also solves as many of a component's top places as fit in one task, as long as no place
  outside that subset can affect the result.

Each step selects only places that the sequential algorithm would select, and ties are always broken
by name. Component and task sizes therefore never change the result.
"""

import heapq
from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.operators.components import connected_components, with_component
from clinicatlas.operators.joins import join_lookup
from clinicatlas.schemas import FACILITY_KEY, PLACE_KEY
from clinicatlas.sources.scratch import materialize

# Maximum number of place-facility links to solve in a single task.
MAX_CLUSTER_LINKS = 250_000

_LINK_COLUMNS = ["place_id", "place", "facility_id"]
# Number of hash buckets per component used to preselect its top places.
_NUM_PARTS = 64


def select_covering_places(
    records: DataFrame, max_cluster_links: int = MAX_CLUSTER_LINKS
) -> DataFrame:
    """Return the selected places with their total (``facilities``) and exclusive (``only_here``) coverage counts."""
    links = _build_coverage_links(records)
    plan = _drop_redundant_places(links, _greedy_set_cover(links, max_cluster_links))
    return plan.select("place.*", "facilities", "only_here")


def _build_coverage_links(records: DataFrame) -> DataFrame:
    """Build the distinct place-facility links, identifying each side by its minimum ``record_id``."""
    pairs = records.groupBy(F.struct(*PLACE_KEY).alias("place"), *FACILITY_KEY).agg(
        F.min("record_id").alias("record_id")
    )
    places = pairs.groupBy("place").agg(F.min("record_id").alias("place_id"))
    facilities = pairs.groupBy(*FACILITY_KEY).agg(
        F.min("record_id").alias("facility_id")
    )
    return materialize(
        join_lookup(
            join_lookup(pairs, facilities, FACILITY_KEY), places, ["place"]
        ).select(*_LINK_COLUMNS)
    )


def _greedy_set_cover(links: DataFrame, max_cluster_links: int) -> DataFrame:
    selections, num_passes = [], 1
    is_small = F.col("count") <= max_cluster_links
    while True:
        clustered = materialize(_with_clusters(links))
        selections.append(_solve_components(clustered.filter(is_small), whole=True))
        links = clustered.filter(~is_small).select("component", *_LINK_COLUMNS)
        if links.isEmpty():
            return reduce(DataFrame.union, selections)
        for _ in range(num_passes):
            gains = materialize(
                links.groupBy("component", "place_id", "place").agg(
                    F.count("*").alias("gain")
                )
            )
            top_links = links.join(
                _select_top_places(gains, max_cluster_links), "place_id", "left_semi"
            )
            selections.append(
                materialize(
                    _select_dominant_places(links, gains).union(
                        _solve_components(top_links, whole=False)
                    )
                )
            )
            covered = links.join(selections[-1], "place_id", "left_semi").select(
                "facility_id"
            )
            links = materialize(links.join(covered, "facility_id", "left_anti"))
            if links.count() <= max_cluster_links:
                return reduce(
                    DataFrame.union, [*selections, _solve_components(links, whole=True)]
                )
        links = links.select(*_LINK_COLUMNS)
        # Recomputing components costs several passes, so back off exponentially while large ones remain.
        num_passes *= 2


def _with_clusters(links: DataFrame) -> DataFrame:
    """Add each link's connected ``component`` and the ``count`` of links in that component."""
    first_places = links.groupBy("facility_id").agg(
        F.min("place_id").alias("first_place_id")
    )
    components = connected_components(
        join_lookup(links, first_places, ["facility_id"]).select(
            "place_id", "first_place_id"
        )
    )
    clustered = with_component(links, "place_id", components)
    return join_lookup(clustered, clustered.groupBy("component").count(), ["component"])


def _solve_components(links: DataFrame, whole: bool) -> DataFrame:
    """Run greedy set cover per ``component``, on either the ``whole`` component or only its top places.

    Gains can only decrease, so they are recomputed lazily at the top of the heap. In a partial component,
    a place that drops below the subset's lowest initial rank is deferred, since an excluded place might outrank it.
    """

    def solve_component(component: pa.Table) -> pa.Table:
        facilities_by_place = defaultdict(set)
        columns = (
            component[name].to_pylist()
            for name in (*PLACE_KEY, "place_id", "facility_id")
        )
        for *place, facility in zip(*columns):
            facilities_by_place[tuple(place)].add(facility)
        heap = sorted(
            (-len(facilities), place)
            for place, facilities in facilities_by_place.items()
        )
        covered = set()
        selected_ids = []
        cutoff = heap[-1]
        while heap:
            neg_cached_gain, place = heapq.heappop(heap)
            uncovered = facilities_by_place[place] = (
                facilities_by_place[place] - covered
            )
            if len(uncovered) == -neg_cached_gain:
                covered |= uncovered
                selected_ids.append(place[-1])
            elif uncovered and (whole or (-len(uncovered), place) < cutoff):
                heapq.heappush(heap, (-len(uncovered), place))
        return pa.table({"place_id": pa.array(selected_ids, pa.int64())})

    by_component = links.select(
        "component", "place_id", "place.*", "facility_id"
    ).groupBy("component")
    return by_component.applyInArrow(solve_component, "place_id bigint")


def _select_top_places(gains: DataFrame, max_links: int) -> DataFrame:
    """Select each component's highest-gain places, up to a total of ``max_links`` links."""

    def cumulative_links(*keys: str):
        return F.sum("gain").over(
            Window.partitionBy(*keys).orderBy(F.desc("gain"), "place")
        )

    # Also keep each bucket's first place over the limit, so lower-ranked places cannot be selected in its stead.
    bucketed = gains.withColumn("part", F.pmod(F.hash("place_id"), _NUM_PARTS))
    candidates = bucketed.withColumn(
        "links", cumulative_links("component", "part")
    ).filter(f"links - gain <= {max_links}")
    return (
        candidates.withColumn("links", cumulative_links("component"))
        .filter(f"links <= {max_links}")
        .select("place_id")
    )


def _select_dominant_places(links: DataFrame, gains: DataFrame) -> DataFrame:
    """Select places that rank first for all of their facilities; the greedy algorithm always picks these."""
    by_facility = links.join(gains.select("place_id", "gain"), "place_id").groupBy(
        "facility_id"
    )
    best_places = by_facility.agg(
        F.expr("min_by((place_id, gain), (-gain, place)) AS best")
    )
    return (
        best_places.groupBy("best")
        .count()
        .filter("count = best.gain")
        .select("best.place_id")
    )


def _drop_redundant_places(links: DataFrame, selected_places: DataFrame) -> DataFrame:
    """Drop places until each covers some facility exclusively. Every facility keeps its top-ranked place."""
    while True:
        links = materialize(links.join(selected_places, "place_id", "left_semi"))
        links_with_counts = join_lookup(
            links, links.groupBy("facility_id").count(), ["facility_id"]
        )
        totals = links_with_counts.groupBy("place_id", "place").agg(
            F.count("*").alias("facilities"), F.expr("count_if(count = 1) AS only_here")
        )
        plan = materialize(totals)
        if plan.filter("only_here = 0").isEmpty():
            return plan
        priorities = plan.selectExpr(
            "place_id", "(only_here > 0, facilities, hash(place_id), place_id) AS worth"
        )
        best_places = (
            links.join(priorities, "place_id")
            .groupBy("facility_id")
            .agg(F.max_by("place_id", "worth").alias("place_id"))
        )
        selected_places = best_places.select("place_id").distinct()
