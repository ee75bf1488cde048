"""Parse the directory's JSON array of locations with Spark's built-in JSON functions.

Entry fields are parsed as variants to distinguish missing keys from JSON nulls and strings from
other types. Variants do not preserve the raw text of nested values, so the rare arrays that
contain them are first normalized with Python's decoder.
"""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicatlas.functions.json_members import expect_punctuation, parse_object
from clinicatlas.functions.text import WHITE_SPACE, sql_literal
from clinicatlas.schemas import NA_PLACEHOLDER

# Maps each JSON key of an entry to its record field.
ENTRY_KEYS = {
    "name": "name",
    "address": "address",
    "phone": "phone",
    "lat": "latitude",
    "lng": "longitude",
    "distance": "distance",
    "icon": "practice",
}
# Name substring that identifies the map pin for the search location, which is not a hospital.
USER_LOCATION_NAME = "Your Location"

_ENTRY_TYPE = "struct<" + ",".join(f"{key}:variant" for key in ENTRY_KEYS) + ">"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_VALUE_KEYS = "|".join(key for key in ENTRY_KEYS if key != "name")
_NUMBER_VALUE = (
    rf'("(?:{_VALUE_KEYS})"\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
# Matches the start of a nested value, or a Unicode escape that could encode a letter in a key.
_NEEDS_NORMALIZATION = r'"\s*+:\s*+[\[{]|\\u00[67]'


def _normalize_json_array(text: str) -> str | None:
    entries = []
    try:
        token = expect_punctuation(("[",), text, 0)
        while token[1] != "]":
            members, end = parse_object(text, token.end())
            fields = {key: value for key, value, _ in members if key in ENTRY_KEYS}
            # Do not stringify a nested name: an entry with a non-string name must still fail validation.
            fields |= {
                key: json.dumps(value)
                for key, value in fields.items()
                if value[0] in "[{" and key != "name"
            }
            entries.append(
                "{"
                + ",".join(f'"{key}":{value}' for key, value in fields.items())
                + "}"
            )
            token = expect_punctuation((",", "]"), text, end)
    except (ValueError, RecursionError):
        return None
    return f"[{','.join(entries)}]" if token.end() == len(text) else None


def normalize_json_array(text: str) -> Column:
    """Unescape keys and convert nested values to JSON strings in the JSON array in column ``text``.

    Only arrays that may need it are sent to the Python UDF. The rest are returned unchanged, as is any
    input that is not a strict JSON array of objects.
    """

    @F.arrow_udf("string")
    def normalize_udf(batch: pa.Array) -> pa.Array:
        raw_arrays = batch.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                raw and _normalize_json_array(raw.decode(errors="replace"))
                for raw in raw_arrays
            ],
            pa.string(),
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters.
    return F.coalesce(
        normalize_udf.asNondeterministic()(
            F.when(F.col(text).rlike(_NEEDS_NORMALIZATION), F.col(text))
        ),
        text,
    )


def _parse_strict_array(text: Column, element_type: str) -> Column:
    """Parse ``text``, returning null unless the entire input is one strict JSON array of ``element_type``.

    ``from_json`` ignores content after the first complete value, and it skips malformed fields,
    reporting them only for a top-level object. Wrapping the input in an object that ends with a
    sentinel field detects both cases.
    """
    wrapped = F.concat(F.lit('{"arrays":['), text, F.lit('],"complete":true}'))
    schema = f"arrays array<array<{element_type}>>, complete boolean, broken string"

    def unwrap_if_valid(obj: Column) -> Column:
        return F.when(
            obj["complete"] & obj["broken"].isNull() & (F.size(obj["arrays"]) == 1),
            obj["arrays"][0],
        )

    # A single-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def parse_entries(text: str) -> Column:
    """Parse a column of ``normalize_json_array`` output; null unless it is a strict JSON array of objects and nulls."""
    # Quote numbers first to preserve their formatting; otherwise 3.20 would become 3.2.
    return _parse_strict_array(
        F.regexp_replace(text, _NUMBER_VALUE, '$1"$2"'), _ENTRY_TYPE
    )


def entry_count(text: str, entries: str) -> Column:
    """Return the array length regardless of element type, or null if the input is not a strict JSON array.

    The text is parsed again only for rows where the ``entries`` column is null.
    """
    return F.coalesce(
        F.array_size(entries), F.array_size(_parse_strict_array(F.col(text), "string"))
    )


def entries_are_valid(entries: str) -> Column:
    """Check that every entry is an object whose name, if present, is a string."""
    is_valid = "entry IS NOT NULL AND (entry.name IS NULL OR schema_of_variant(entry.name) = 'STRING')"
    return F.expr(f"nvl(forall({entries}, entry -> {is_valid}), false)")


def entries_to_records(entries: str) -> Column:
    """Convert valid entries to hospital records in order, dropping the search location pin.

    Missing keys become ``N/A``; JSON nulls stay null.
    """
    field_exprs = {
        key: f"if(entry.{key} IS NULL, '{NA_PLACEHOLDER}', string(entry.{key}))"
        for key in ENTRY_KEYS
    }
    field_exprs["name"] = f"btrim({field_exprs['name']}, {sql_literal(WHITE_SPACE)})"
    struct_fields = ", ".join(
        f"{field_exprs[key]} AS {field}" for key, field in ENTRY_KEYS.items()
    )
    records = f"transform({entries}, entry -> struct({struct_fields}))"
    return F.expr(
        f"filter({records}, record -> NOT contains(record.name, '{USER_LOCATION_NAME}'))"
    )
