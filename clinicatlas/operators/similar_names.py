"""An exact edit-distance similarity join for cells that contain very many names.

An edit changes at most one of a name's disjoint n-grams, so at least one of k + 1 is intact after k edits.
More precisely, for some i, n-gram i is intact with at most i edits before it and k - i after it (Li et
al., "Pass-Join", 2011). This leaves few positions to check in a name of a given length. Each name is
blocked on the n-grams that are rarest in its cell, so a common suffix does not generate candidate pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clinicatlas.operators.joins import join_lookup, repartition_by_keys, tiled_join
from clinicatlas.sources.scratch import materialize

# Two names are similar if they differ by at most one edit per this many characters of the longer name.
CHARACTERS_PER_EDIT = 5

_MAX_NGRAM_LENGTH = 3
_NGRAM_KEY = ["cell", "piece", "start"]
_NGRAMS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "width": pa.int32()}))


def edit_distance_if_similar(longer: str, shorter: str) -> Column:
    """Return the edit distance of two text columns, or null if they are dissimilar or ``shorter`` is longer."""
    max_edits = f"int(length({longer}) div {CHARACTERS_PER_EDIT})"
    distance = f"nullif(levenshtein({longer}, {shorter}, {max_edits}), -1)"
    return F.expr(
        f"if(length({longer}) - length({shorter}) BETWEEN 0 AND {max_edits}, {distance}, NULL)"
    )


def _explode_ngrams(names: DataFrame) -> DataFrame:
    width_expr = f"explode(sequence(1, least({_MAX_NGRAM_LENGTH}, length(text) - start + 1))) AS width"
    spans = names.selectExpr(
        "*", "explode(sequence(1, length(text))) AS start"
    ).selectExpr("*", width_expr)
    return spans.withColumn("piece", F.expr("substr(text, start, width)"))


def _select_rarest_ngrams(ngrams: pa.StructArray) -> list[tuple[int, int]]:
    """Return ``(start, width)`` of the k + 1 disjoint n-grams with the lowest total count, from left to right."""
    start, width, count = (column.to_numpy() for column in ngrams.flatten())
    end, name_length = start + width - 1, start.max()
    # ``min_cost[n]`` is the minimum cost of placing the n-grams so far within the first n characters.
    min_cost = np.zeros(name_length + 1)
    costs_by_step = []
    for _ in range(name_length // CHARACTERS_PER_EDIT + 1):
        costs_by_step.append(min_cost[start - 1] + count)
        min_cost = np.full(name_length + 1, np.inf)
        np.minimum.at(min_cost, end, costs_by_step[-1])
        min_cost = np.minimum.accumulate(min_cost)
    selected, max_end = [], name_length
    for costs in reversed(costs_by_step):
        best_index = np.where(end <= max_end, costs, np.inf).argmin()
        selected.append((int(start[best_index]), int(width[best_index])))
        max_end = start[best_index] - 1
    return selected[::-1]


def _build_blocking_keys(left_names: DataFrame, right_ngrams: DataFrame) -> DataFrame:
    """Expand each left name's rarest n-grams to every name length (``size``) and ``start`` a match could have."""

    @F.arrow_udf(from_arrow_type(_NGRAMS_TYPE))
    def select_ngrams(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_select_rarest_ngrams(ngrams.values) for ngrams in batch], _NGRAMS_TYPE
        )

    # An n-gram may be shifted in the other name, so count adjacent positions too.
    ngram_counts = (
        right_ngrams.withColumn(
            "start", F.expr("explode(sequence(start - 1, start + 1))")
        )
        .groupBy(*_NGRAM_KEY)
        .count()
    )
    costs = (
        join_lookup(_explode_ngrams(left_names), ngram_counts, _NGRAM_KEY)
        .fillna({"count": 0})
        .groupBy("cell", "text")
    )
    ngrams_by_name = costs.agg(
        F.sort_array(F.collect_list(F.struct("start", "width", "count"))).alias("spots")
    )
    selected_ngrams = materialize(
        ngrams_by_name.select(
            "cell",
            F.col("text").alias("host_text"),
            select_ngrams("spots").alias("chosen"),
        )
    )

    lengths_by_cell = right_ngrams.groupBy("cell").agg(
        F.collect_set("size").alias("sizes")
    )
    shifts = "sequence(greatest(-i, size - own - k + i), least(i, size - own + k - i))"
    return (
        join_lookup(selected_ngrams, lengths_by_cell, ["cell"])
        .selectExpr(
            "*",
            "length(host_text) AS own",
            "size(chosen) - 1 AS k",
            "posexplode(chosen) AS (i, spot)",
        )
        .withColumn(
            "size",
            F.expr("explode(filter(sizes, other -> own - other BETWEEN 0 AND k))"),
        )
        .withColumn("shift", F.expr(f"explode({shifts})"))
        .selectExpr(
            "*",
            "substr(host_text, spot.start, spot.width) AS piece",
            "spot.start + shift AS start",
        )
        .select(*_NGRAM_KEY, "size", "host_text")
    )


def find_candidate_name_pairs(
    left_names: DataFrame, right_names: DataFrame
) -> DataFrame:
    """Return the candidate name pairs in each ``cell``, possibly with duplicates.

    The left name (``host_text``) is longer than the right (``guest_text``), or has the same length
    and does not sort before it.
    """
    right_ngrams = _explode_ngrams(repartition_by_keys(right_names, "cell", "text"))
    right_ngrams = right_ngrams.selectExpr(
        *_NGRAM_KEY, "length(text) AS size", "text AS guest_text"
    )
    blocking_keys = materialize(
        _build_blocking_keys(
            repartition_by_keys(left_names, "cell", "text"), right_ngrams
        )
    )
    candidates = tiled_join(blocking_keys, right_ngrams, [*_NGRAM_KEY, "size"]).where(
        "size < length(host_text) OR guest_text <= host_text"
    )
    return candidates.select("cell", "host_text", "guest_text")


def find_similar_names(left_names: DataFrame, right_names: DataFrame) -> DataFrame:
    """Return similar ``host_text`` (left) and ``guest_text`` (right) pairs per cell, with their distance as ``edits``.

    Both inputs must have a ``cell`` column and a non-empty ``text`` column.
    """
    left_names, right_names = (
        materialize(names.select("cell", "text").distinct())
        for names in (left_names, right_names)
    )
    scored_pairs = find_candidate_name_pairs(left_names, right_names).withColumn(
        "edits", edit_distance_if_similar("host_text", "guest_text")
    )
    return scored_pairs.where("edits IS NOT NULL").distinct()
