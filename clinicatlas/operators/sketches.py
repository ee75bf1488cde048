"""Approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.functions.geo import parse_decimal
from clinicatlas.functions.times import utc_date
from clinicatlas.schemas import FACILITY_KEY

# 2**14 HyperLogLog registers give a standard error below 1%.
_REGISTER_BITS = 14
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000


def build_daily_facility_sketches(records: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of facilities per country and day. Duplicates do not affect it."""
    facility_hash = F.xxhash64(*FACILITY_KEY, F.isnull("address"))
    return records.groupBy("country", utc_date("saved_at").alias("day")).agg(
        F.hll_sketch_agg(facility_hash, _REGISTER_BITS).alias("sketch")
    )


def estimate_facility_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct facilities per country from any number of sketches per day."""
    daily_sketches = sketches.groupBy("country", "day").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("country").orderBy("day")
    )
    return daily_sketches.select(
        "country",
        "day",
        F.hll_sketch_estimate("sketch").alias("facilities_today"),
        F.hll_sketch_estimate(cumulative_sketch).alias("facilities_so_far"),
    )


def estimate_distance_quantiles(records: DataFrame) -> DataFrame:
    """Return the count, approximate p50/p90/p99 and maximum of the parseable reported distances per state."""
    distances = records.select(
        "record_id",
        "country",
        "state",
        parse_decimal("distance", signed=False).alias("miles"),
    )
    quantiles = F.percentile_approx("miles", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        distances.filter("miles IS NOT NULL")
        .distinct()
        .groupBy("country", "state")
        .agg(
            F.count("*").alias("records"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("miles").alias("max_miles"),
        )
    )
