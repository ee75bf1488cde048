"""Mix the sources of a corpus to target weights, by repeating or thinning out their documents. All native."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.llm.frames import ASCII_WHITESPACE, row_struct
from clinicatlas.operators.joins import BROADCAST_BYTES, join_lookup
from clinicatlas.operators.sequences import number_rows
from clinicatlas.sources.scratch import materialize

MAX_RATE = 3.0
SEEDS = range(32)
_RATE_OVERHEAD_BYTES = 64


def word_count(text: Column | str = "text") -> Column:
    """The number of words; 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(f"[^{ASCII_WHITESPACE}]+"))).cast(
        "bigint"
    )


def source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Each ``source``, null being one too, with the sum of ``size`` as ``source_size``. The default counts words."""
    size = word_count() if size is None else F.zeroifnull(size)
    return docs.groupBy("source").agg(F.sum(size).alias("source_size"))


def with_cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Hand out ``weights`` in turn as the column ``weight``, to the sources by code point and null last."""
    ordered = materialize(sources).withColumns(
        {"_all": F.lit(0), "_unnamed": F.isnull("source")}
    )
    numbered = number_rows(ordered, ["_all"], ["_unnamed", "source"], "_number")
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("_number") - 1) % len(weights)
    ]
    return numbered.withColumn("weight", weight).drop("_all", "_unnamed", "_number")


def compute_mixing_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = MAX_RATE
) -> DataFrame:
    """Add each source's ``target`` size and repetition ``rate`` to its ``source_size`` and ``weight``.

    The sources share ``budget`` times their total size by weight. A target stops at ``max_rate`` times the source's
    size, and the excess is shared among the others until none is above. A source whose weight is null or not positive
    gets nothing. Any other source of size 0 has the target 0 and the rate 1.
    """
    sources = materialize(
        sources.select(
            "source", "source_size", F.greatest("weight", F.lit(0.0)).alias("weight")
        )
    )
    weight = F.col("weight")
    limit = F.col("source_size") * float(max_rate)

    # ``level`` is the size that one unit of weight gets. It rises with each round, as more sources become full.
    level, known_full = 0.0, -1
    while True:
        full = limit <= weight * level
        now_full, rest, open_weight = sources.agg(
            F.count_if(full),
            F.sum("source_size") * float(budget)
            - F.zeroifnull(F.sum(F.when(full, limit))),
            F.sum(F.when(~full, weight)),
        ).first()
        if now_full <= known_full or not open_weight:
            break
        level, known_full = rest / open_weight, now_full

    target = F.least(limit, weight * level)
    rate = F.when(full, float(max_rate)).otherwise(F.try_divide(target, "source_size"))
    rate = F.when(weight == 0, 0.0).when(F.col("source_size") == 0, 1.0).otherwise(rate)
    return sources.withColumns({"target": target, "rate": rate})


def _draw_extra_copy(seed: Column) -> Column:
    """The Bernoulli draw of a ``doc_id`` and ``source``, whose chance is the fraction of the ``rate``."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, "doc_id", "source"), 11) / float(2**53)
    return draw < F.col("rate") % 1


def _join_rates(rows: DataFrame, rates: DataFrame, broadcast_bytes: int) -> DataFrame:
    weight = (
        rates.agg(
            F.sum(F.zeroifnull(F.octet_length("source")) + _RATE_OVERHEAD_BYTES)
        ).first()[0]
        or 0
    )
    return join_lookup(
        rows,
        F.broadcast(rates) if weight <= broadcast_bytes else rates,
        ["source"],
        "inner",
    )


def with_best_seeds(
    rates: DataFrame,
    sizes: DataFrame,
    seeds: Sequence[int] = SEEDS,
    *,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add to each source's rate the ``seed`` with which ``mix`` comes nearest to its target, the smallest on a tie.

    Under a single seed, a source with few or very uneven documents can miss its target by far. All ``seeds`` are tried
    in one pass over the ``doc_id``, ``source`` and ``size`` in ``sizes``, which divides the usual miss by about their
    number (rejective sampling; Hajek, 1964). The price is that a document holding much of its source tends to get the
    nearer whole number of copies. A null size counts as 0, and a source without documents gets a null seed.
    """
    rated = _join_rates(
        sizes.select("doc_id", "source", "size"),
        rates.select("source", "rate"),
        broadcast_bytes,
    )
    size = F.zeroifnull("size")
    wanted = F.sum(size) * (F.col("rate") % 1)
    drawn = {
        seed: F.sum(size * _draw_extra_copy(F.lit(seed)).cast("int")) for seed in seeds
    }
    misses = [
        F.struct(F.abs(extra - wanted).alias("miss"), F.lit(seed).alias("seed"))
        for seed, extra in drawn.items()
    ]
    nearest = rated.groupBy("source", "rate").agg(
        F.array_min(F.array(*misses))["seed"].alias("seed")
    )
    return materialize(
        join_lookup(rates.drop("seed"), nearest.drop("rate"), ["source"])
    )


def resample_documents(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    *,
    number: str | None = "copy",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, and once more with the probability of the fraction.

    The copies keep all columns, and are counted from 0 in the column ``number`` if one is named. The draw is a hash of
    ``seed``, ``doc_id`` and ``source``, so reruns and retried tasks agree, and so do rows that are equal in these,
    nulls included. A source's own ``seed`` in ``rates`` goes before the given one. Texts are not looked at. A source
    that ``rates`` lacks is left out. Documents are not shuffled if the rates weigh at most ``broadcast_bytes``; beyond
    that, adaptive execution splits a large source. A column named like ``number`` is replaced, and an empty input gives
    no rows.
    """
    own_seed = (
        F.coalesce("seed", F.lit(seed)) if "seed" in rates.columns else F.lit(seed)
    )
    rows = docs.select(
        "doc_id",
        "source",
        row_struct(docs.drop(number) if number else docs).alias("row"),
    )
    rated = _join_rates(
        rows, rates.select("source", "rate", own_seed.alias("seed")), broadcast_bytes
    )
    copies = F.floor("rate").cast("int") + _draw_extra_copy(F.col("seed")).cast("int")
    counted = rated.select("row", copies.alias("copies"))
    emitted = counted.filter("copies > 0").selectExpr(
        "row", "explode(sequence(0, copies - 1)) AS copy"
    )
    return (
        emitted.select("row.*", F.col("copy").alias(number))
        if number
        else emitted.select("row.*")
    )
