"""Input table schemas and column groups shared across jobs."""

PLACE_KEY = ("country", "state", "city")
# Identifies a work unit: one collector run's searches for one place.
UNIT_KEY = ("run_id", *PLACE_KEY)
# Hospitals have no source ID, so the natural key is the exact name and address, with null-safe equality.
FACILITY_KEY = ("name", "address")

# The 14 fields of a record, in export order: seven from the results page and seven from the
# detail page, which also provides a second phone number.
LISTED_FIELDS = (
    "name",
    "address",
    "phone",
    "latitude",
    "longitude",
    "distance",
    "practice",
)
DETAIL_FIELDS = (
    "website",
    "email",
    "social_media",
    "veterinarians",
    "species_treated",
    "hospital_hours",
    "mission",
)
FIELDS = (*LISTED_FIELDS, *DETAIL_FIELDS)

# Placeholder used when extraction was attempted but found no value. Null means the value was never set.
NA_PLACEHOLDER = "N/A"

PAIRS_TYPE = "array<struct<label:string,value:string>>"

_PLACE_SCHEMA = "country string, state string, city string"

TABLE_SCHEMAS = {
    "work_list": (
        "row_id bigint, source_file string, country string, row_no int, "
        "city string, state string, data string"
    ),
    "place_centres": (
        f"centre_id bigint, {_PLACE_SCHEMA}, postal_code string, latitude double, longitude double, population int"
    ),
    "search_pages": (
        f"page_id bigint, run_id bigint, {_PLACE_SCHEMA}, kind string, after_page_id bigint, attempt int, "
        "captured_at timestamp, loaded_at timestamp, error string, html string"
    ),
    "detail_pages": (
        f"page_id bigint, search_page_id bigint, run_id bigint, {_PLACE_SCHEMA}, link_no int, "
        "hospital_name string, attempt int, captured_at timestamp, loaded_at timestamp, "
        "url string, html string"
    ),
    "search_attempts": (
        f"attempt_id bigint, run_id bigint, collector string, {_PLACE_SCHEMA}, attempt int, "
        "outcome string, list_ok boolean, attempted_at timestamp, loaded_at timestamp"
    ),
    "facility_records": (
        f"record_id bigint, run_id bigint, {_PLACE_SCHEMA}, pos int, saved_at timestamp, loaded_at timestamp, "
        + "".join(f"{field} string, " for field in LISTED_FIELDS)
        + f"website string, email string, social_media {PAIRS_TYPE}, veterinarians array<string>, "
        f"species_treated array<string>, hospital_hours {PAIRS_TYPE}, mission string"
    ),
    "log_lines": "run_id bigint, line_no int, collector string, line string",
    "export_rows": (
        "file_path string, row_no int, state string, city string, "
        + ", ".join(f"{field} string" for field in FIELDS)
    ),
    "archive_files": "file_path string, file_day date, modified_at timestamp, content string",
    "match_labels": "pair_id bigint, record_id_a bigint, record_id_b bigint, same_facility boolean",
    "revisit_pages": "page_id bigint, captured_at timestamp, loaded_at timestamp, url string, html string",
    "pages": "page_id bigint, url string, html string",
}
