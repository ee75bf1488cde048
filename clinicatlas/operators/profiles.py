"""Reports on facility services and record completeness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from clinicatlas.functions.contacts import extract_host
from clinicatlas.functions.hours import parse_opening_hours, parse_weekday
from clinicatlas.functions.text import normalize_text, collapse_whitespace, strip
from clinicatlas.operators.facilities import deduplicate_records
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.pages import explode_with_position
from clinicatlas.schemas import FIELDS, NA_PLACEHOLDER
from clinicatlas.sources.scratch import materialize

_STATE_KEY = ["country", "state"]
_VALUE_CLASSES = ("n_null", "n_placeholder", "n_empty", "n_filled")


def profile_completeness(records: DataFrame) -> DataFrame:
    """Count null, ``N/A``, empty and populated values per state and field."""
    schema = records.schema

    def classify_value(field: str) -> Column:
        """Return the value's index in ``_VALUE_CLASSES``, so that only small integers are shuffled."""
        if isinstance(schema[field].dataType, ArrayType):
            return F.expr(
                f"CASE WHEN {field} IS NULL THEN 0 WHEN size({field}) = 0 THEN 2 ELSE 3 END"
            )
        missing_class = F.expr(
            f"CASE WHEN {field} IS NULL THEN 0 WHEN {field} = '{NA_PLACEHOLDER}' THEN 1 END"
        )
        return F.coalesce(missing_class, F.when(strip(field) == "", 2).otherwise(3))

    classified = records.select(
        "record_id", *_STATE_KEY, F.array(*map(classify_value, FIELDS)).alias("classes")
    )
    return (
        deduplicate_records(classified)
        .selectExpr(*_STATE_KEY, "posexplode(classes) AS (field_no, class)")
        .groupBy(*_STATE_KEY, "field_no")
        .agg(
            F.count("*").alias("records"),
            *(
                F.expr(f"count_if(class = {index}) AS {name}")
                for index, name in enumerate(_VALUE_CLASSES)
            ),
        )
        .withColumn("field", F.lit(list(FIELDS))[F.col("field_no")])
        .selectExpr(
            *_STATE_KEY,
            "field",
            "records",
            *_VALUE_CLASSES,
            "n_filled / records AS filled_share",
        )
    )


def hours_rows(facilities: DataFrame) -> DataFrame:
    """Explode opening hours to one row per entry and time span, as weekday and minutes after midnight."""
    entries = explode_with_position(
        facilities.select("record_id", "hospital_hours"), "hospital_hours", "pair_no"
    )
    spans = entries.select(
        "record_id",
        "pair_no",
        parse_weekday("item.label").alias("weekday"),
        F.lower(collapse_whitespace("item.value", "")).alias("hours"),
    ).select("*", F.posexplode(parse_opening_hours("hours")))
    return spans.selectExpr(
        "record_id", "pair_no", "pos + 1 AS span_no", "weekday", "col.*"
    )


def count_species(facilities: DataFrame) -> DataFrame:
    """Count the facilities that treat each species per state, with their share and the species' rank."""
    distinct_species = F.array_distinct(
        F.filter(
            F.transform("species_treated", normalize_text),
            lambda species: species != "",
        )
    )
    # Also count each facility under its first listed species; these counts sum to the state total.
    counts = (
        facilities.select(
            *_STATE_KEY, F.posexplode(distinct_species).alias("position", "species")
        )
        .groupBy(*_STATE_KEY, "species")
        .agg(
            F.count("*").alias("facilities"),
            F.expr("count_if(position = 0) AS named_first"),
        )
    )
    counts = materialize(counts)
    # Rank the few distinct counts to avoid a window over all of a state's species.
    distinct_counts = counts.groupBy(*_STATE_KEY, "facilities").agg(
        F.count("*").alias("tied"), F.sum("named_first").alias("named_first")
    )
    state_window = Window.partitionBy(*_STATE_KEY)
    ranked = distinct_counts.select(
        *_STATE_KEY,
        "facilities",
        (F.col("facilities") / F.sum("named_first").over(state_window)).alias("share"),
        (
            F.sum("tied").over(state_window.orderBy(F.desc("facilities")))
            - F.col("tied")
            + 1
        ).alias("species_rank"),
    )
    return join_lookup(counts, ranked, [*_STATE_KEY, "facilities"]).selectExpr(
        *_STATE_KEY, "species", "facilities", "share", "int(species_rank)"
    )


def build_veterinarian_roster(facilities: DataFrame) -> DataFrame:
    """List veterinarians and their facilities per state, grouping by name with title and degrees removed."""
    normalized_name = F.trim(
        collapse_whitespace(F.lower(F.substring_index("written", ",", 1)))
    )
    return (
        facilities.select(
            *_STATE_KEY, "record_id", F.explode("veterinarians").alias("written")
        )
        .groupBy(
            *_STATE_KEY, F.regexp_replace(normalized_name, r"^dr\. ", "").alias("vet")
        )
        .agg(
            F.min("written").alias("display_name"),
            F.sort_array(F.collect_set("record_id")).alias("record_ids"),
        )
        .filter("vet != ''")
        .selectExpr(
            *_STATE_KEY,
            "vet",
            "display_name",
            "bigint(size(record_ids)) AS facilities",
            "record_ids",
        )
    )


def find_facility_chains(facilities: DataFrame) -> DataFrame:
    """Find website hosts shared by multiple facilities, with facility, state and name counts and the most common name."""
    facility_hosts = facilities.select(
        extract_host("website").alias("host"), "name", *_STATE_KEY
    ).filter("host IS NOT NULL")
    group_counts = facility_hosts.groupingSets(
        [("host", "name"), ("host", *_STATE_KEY)], "host", "name", *_STATE_KEY
    ).agg(F.expr("grouping(name) = 0 AS by_name"), F.count("*").alias("members"))
    return (
        group_counts.groupBy("host")
        .agg(
            F.expr("sum(members) FILTER (WHERE by_name) AS facilities"),
            F.expr("count_if(NOT by_name) AS states"),
            F.expr("count_if(by_name) AS names"),
            F.expr("min_by(name, (-members, name)) FILTER (WHERE by_name) AS top_name"),
        )
        .filter("facilities > 1")
    )
