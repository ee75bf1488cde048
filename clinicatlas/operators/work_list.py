"""Operations on the work list, which tracks the search status of each place."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.functions.text import normalized_place_key, place_key, strip
from clinicatlas.operators.attempts import ADDED, ERROR, NOT_FOUND
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.sequences import latest_per_key, number_rows
from clinicatlas.schemas import PLACE_KEY

# Only files with this suffix are input workbooks; the rest are backups or unrelated files.
WORKBOOK_SUFFIX = "input.xlsx"
COLUMNS = ("row_id", "source_file", "country", "row_no", "city", "state", "data")


def fill_null_cells(work_list: DataFrame) -> DataFrame:
    """Replace nulls in ``city``, ``state`` and ``data`` with empty strings."""
    return work_list.fillna("", ["city", "state", "data"])


def is_in_workbook() -> Column:
    """Return whether a row comes from an input workbook."""
    return F.col("source_file").endswith(WORKBOOK_SUFFIX)


def normalized_status() -> Column:
    """Normalize a row's status for comparison: strip whitespace and replace null with an empty string."""
    return strip(F.coalesce("data", F.lit("")))


def is_pending() -> Column:
    """Return whether an input workbook row has a non-terminal status. Unknown statuses count as pending."""
    return is_in_workbook() & ~normalized_status().isin(ADDED, NOT_FOUND)


def filter_pending_rows(work_list: DataFrame) -> DataFrame:
    return fill_null_cells(work_list).filter(is_pending())


def build_queue(work_list: DataFrame) -> DataFrame:
    """Return the pending rows with a ``queue_no`` that follows the row order within each sheet."""
    return number_rows(
        filter_pending_rows(work_list),
        ["source_file", "country"],
        ["row_no", "row_id"],
        "queue_no",
    )


def apply_statuses(work_list: DataFrame, decisions: DataFrame) -> DataFrame:
    """Update each pending row with the latest status that a run decided for its place.

    All rows are retained. ``old_data`` is the previous status, and ``run_id`` is the updating run, if any.
    """
    latest_decisions = latest_per_key(
        decisions.filter("status IS NOT NULL"),
        PLACE_KEY,
        ["decided_at", "deciding_attempt_id"],
    )
    rows = join_lookup(
        fill_null_cells(work_list),
        latest_decisions.select(*PLACE_KEY, "status", "run_id"),
        PLACE_KEY,
    )
    should_update = is_pending() & F.isnotnull("status")
    return rows.withColumns(
        {
            "old_data": F.col("data"),
            "data": F.when(should_update, F.col("status")).otherwise(F.col("data")),
            "run_id": F.when(should_update, F.col("run_id")),
        }
    ).drop("status")


def progress(work_list: DataFrame) -> DataFrame:
    """Count rows by status per state, per country and overall."""
    known_statuses = {
        "added": ADDED,
        "not_found": NOT_FOUND,
        "errors": ERROR,
        "blank": "",
    }
    rows = (
        fill_null_cells(work_list)
        .filter(is_in_workbook())
        .select("country", "state", normalized_status().alias("status"))
    )
    totals = rows.rollup("country", "state").agg(
        F.expr(
            "CASE grouping_id() WHEN 0 THEN 'state' WHEN 1 THEN 'country' ELSE 'all' END AS level"
        ),
        F.count("*").alias("total"),
        *(
            F.count_if(F.col("status") == value).alias(name)
            for name, value in known_statuses.items()
        ),
        F.count_if(~F.col("status").isin(*known_statuses.values())).alias("other"),
    )
    return totals.fillna("", ["country", "state"]).selectExpr(
        "level",
        "country",
        "state",
        "total",
        *known_statuses,
        "other",
        "(added + not_found) / total AS done_share",
    )


def find_key_collisions(work_list: DataFrame) -> DataFrame:
    """Return the places that share an archive key with another place."""
    places = (
        fill_null_cells(work_list)
        .groupBy(*PLACE_KEY)
        .agg(F.count("*").alias("work_rows"))
    )
    # Within a country, a key maps to at most one place per underscore in it, so window partitions stay small.
    places_per_key = (
        F.count("*").over(Window.partitionBy("place_key")).alias("places_sharing")
    )
    keyed_places = places.withColumn("place_key", place_key())
    return keyed_places.select(
        *PLACE_KEY, "place_key", places_per_key, "work_rows"
    ).filter("places_sharing > 1")


def find_unlisted_places(work_list: DataFrame, centres: DataFrame) -> DataFrame:
    """Return the gazetteer cities whose normalized place key is not in any input workbook.

    Each city takes the id and spelling of its first postal area.
    """
    spelling = F.struct(*(strip(column).alias(column) for column in PLACE_KEY))
    cities = (
        centres.withColumn("place", normalized_place_key())
        .filter("place.state != '' AND place.city != ''")
        .groupBy("place")
        .agg(
            F.min("centre_id").alias("centre_id"),
            F.min_by(spelling, "centre_id").alias("spelling"),
            F.count("*").alias("areas"),
            F.sum("population").alias("population"),
        )
    )
    listed_places = (
        work_list.filter(is_in_workbook())
        .select(normalized_place_key().alias("place"))
        .distinct()
    )
    return cities.join(listed_places, "place", "left_anti").selectExpr(
        "centre_id", "spelling.*", "areas", "population", "'' AS data"
    )


def as_work_rows(
    places: DataFrame, source_file: str, existing: DataFrame | None = None
) -> DataFrame:
    """Convert ``places`` to pending rows of the workbook ``source_file``, numbered after the ``existing`` rows."""
    rows = fill_null_cells(
        places.select(
            *PLACE_KEY, F.lit(source_file).alias("source_file"), F.lit("").alias("data")
        )
    )
    rows = number_rows(rows, ["country"], ["state", "city"], "row_no")
    max_row_id = F.lit(0)
    if existing is not None:
        max_row_id = existing.selectExpr("coalesce(max(row_id), 0)").scalar()
        sheets = existing.filter(F.col("source_file") == source_file).groupBy("country")
        rows = join_lookup(
            rows, sheets.agg(F.max("row_no").alias("last_no")), ["country"]
        )
        rows = rows.withColumn("row_no", F.expr("row_no + coalesce(last_no, 0)"))
    return rows.withColumn(
        "row_id", max_row_id + 1 + F.monotonically_increasing_id()
    ).select(*COLUMNS)


def reset_statuses(work_list: DataFrame, rows_to_reset: DataFrame) -> DataFrame:
    """Return the work-list rows whose ``row_id`` is in ``rows_to_reset``, with their status cleared."""
    return fill_null_cells(
        work_list.join(rows_to_reset, "row_id", "left_semi")
    ).withColumn("data", F.lit(""))
