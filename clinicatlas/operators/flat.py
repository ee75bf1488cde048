"""Convert between nested records and the flat string rows of the per-city exports."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.functions.pairs import serialize_pairs, parse_pairs
from clinicatlas.functions.text import coalesce_na, title_case
from clinicatlas.functions.times import parse_utc, format_utc_timestamp
from clinicatlas.schemas import (
    DETAIL_FIELDS,
    FIELDS,
    LISTED_FIELDS,
    NA_PLACEHOLDER,
    PAIRS_TYPE,
    PLACE_KEY,
)

TEXT_FIELDS = ("website", "email", "mission")
LIST_FIELDS = ("veterinarians", "species_treated")
PAIR_FIELDS = ("social_media", "hospital_hours")
LIST_SEPARATOR = "; "
# Export columns in output order, mapped to their headers, such as "Social Media".
HEADERS = {name: name.replace("_", " ").title() for name in ("state", "city", *FIELDS)}

_DETAIL_FIELD_TYPES = {
    **dict.fromkeys(TEXT_FIELDS, "string"),
    **dict.fromkeys(LIST_FIELDS, "array<string>"),
    **dict.fromkeys(PAIR_FIELDS, PAIRS_TYPE),
}
# Export values for null pair fields. Fields that were parsed but are empty serialize as {}.
_UNSET_PAIRS = {"social_media": "", "hospital_hours": "{}"}
_FILE_TIMESTAMP_PATTERN = r"_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.xlsx\z"


def _with_detail_fields(records: DataFrame) -> DataFrame:
    """Add any detail columns missing from ``records`` as typed nulls."""
    missing_fields = [field for field in DETAIL_FIELDS if field not in records.columns]
    return records.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {_DETAIL_FIELD_TYPES[field]}) AS {field}"
            for field in missing_fields
        ),
    )


def standardize(records: DataFrame) -> DataFrame:
    """Fill null detail fields with defaults: ``N/A`` for strings, an empty array otherwise.

    ``defaults_filled`` counts the filled fields, and ``detail_found`` indicates whether a detail page was parsed.
    """
    filled_cols = {field: coalesce_na(field) for field in TEXT_FIELDS}
    filled_cols |= {
        field: F.coalesce(field, F.array()) for field in (*LIST_FIELDS, *PAIR_FIELDS)
    }
    null_count = F.expr(" + ".join(f"int({field} IS NULL)" for field in DETAIL_FIELDS))
    return _with_detail_fields(records).withColumns(
        {
            **filled_cols,
            "defaults_filled": null_count,
            "detail_found": F.isnotnull("website"),
        }
    )


def flatten(records: DataFrame) -> DataFrame:
    """Title-case the city and serialize the detail fields to strings, with defaults for nulls."""
    serialized_cols = {field: coalesce_na(field) for field in TEXT_FIELDS}
    serialized_cols |= {
        field: F.concat_ws(LIST_SEPARATOR, field) for field in LIST_FIELDS
    }
    serialized_cols |= {
        field: F.coalesce(serialize_pairs(field), F.lit(default))
        for field, default in _UNSET_PAIRS.items()
    }
    return _with_detail_fields(records).withColumns(
        {"city": title_case("city"), **serialized_cols}
    )


def export_name(timestamp_col: str) -> Column:
    """Build an export's name from the searched city, the state and the save timestamp."""
    return F.concat_ws("_", "city", "state", format_utc_timestamp(timestamp_col))


def deduplicate_export_rows(export_rows: DataFrame) -> DataFrame:
    return export_rows.dropDuplicates(["file_path", "row_no"])


def unflatten(export_rows: DataFrame) -> DataFrame:
    """Parse exported cells back into nested fields, converting ``N/A`` to null.

    A row is flagged as ``damaged`` if a pair field is malformed; ``raw`` then preserves its original values.
    """
    timestamp_suffix = F.regexp_substr("file_path", F.lit(_FILE_TIMESTAMP_PATTERN))
    cells = {
        field: F.nullif(field, F.lit("")) for field in (*LIST_FIELDS, *PAIR_FIELDS)
    }
    parsed_cols = {
        field: F.nullif(field, F.lit(NA_PLACEHOLDER))
        for field in (*LISTED_FIELDS, *TEXT_FIELDS)
    }
    parsed_cols |= {
        field: F.coalesce(F.split(cells[field], LIST_SEPARATOR), F.array())
        for field in LIST_FIELDS
    }
    parsed_cols |= {field: parse_pairs(field) for field in PAIR_FIELDS}
    is_malformed = " OR ".join(
        f"({field} IS NULL AND coalesce(raw.{field}, '') != '')"
        for field in PAIR_FIELDS
    )
    return (
        deduplicate_export_rows(export_rows)
        .select(
            "file_path",
            "row_no",
            parse_utc(
                F.regexp_replace(
                    timestamp_suffix, _FILE_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
                )
            ).alias("exported_at"),
            "state",
            "city",
            *(parsed_cols[field].alias(field) for field in FIELDS),
            F.struct(*FIELDS).alias("raw"),
        )
        .withColumn("damaged", F.expr(is_malformed))
        .withColumn("raw", F.expr("if(damaged, raw, NULL)"))
    )


def union_record_sources(
    listings: DataFrame, records: DataFrame, export_rows: DataFrame
) -> DataFrame:
    """Union listings, reported records and historical exports into one flat table, tagging each row's ``origin``."""
    nested_dfs = [
        listings.selectExpr(
            "'listing' AS origin",
            "page_id AS source_id",
            "pos",
            *PLACE_KEY,
            *LISTED_FIELDS,
        ),
        records.dropDuplicates(["record_id"]).selectExpr(
            "'record' AS origin", "record_id AS source_id", "pos", *PLACE_KEY, *FIELDS
        ),
    ]
    exported = deduplicate_export_rows(export_rows).selectExpr(
        "'export' AS origin", "file_path", "row_no AS pos", "state", "city", *FIELDS
    )
    combined = _union_by_name([flatten(_union_by_name(nested_dfs)), exported])
    return combined.select(
        "origin", "source_id", "file_path", "pos", *PLACE_KEY, *FIELDS
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
