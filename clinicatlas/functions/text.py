"""Text expressions that handle all Unicode whitespace; Spark's ``trim`` removes only ASCII spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicatlas.schemas import NA_PLACEHOLDER, PLACE_KEY

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str, replacement: str = " ") -> Column:
    """Replace each run of whitespace with ``replacement``."""
    return F.regexp_replace(text, r"\p{IsWhite_Space}+", replacement)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase text for comparison."""
    return F.lower(strip(text))


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and keep only letters and digits, preserving accents."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", "")


def distinct_words(text: Column | str) -> Column:
    """Tokenize text into an array of distinct lowercase words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    )


def coalesce_na(text: Column | str) -> Column:
    """Replace null with ``N/A``."""
    return F.coalesce(text, F.lit(NA_PLACEHOLDER))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if nothing matches or the group is empty."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def title_case(column: str) -> Column:
    """Uppercase the first letter in each run of letters and lowercase the rest.

    Unlike ``initcap``, which splits words only on spaces, this turns ``d'ar-by 3rd`` into ``D'Ar-By 3Rd``.
    """
    token_pattern = sql_literal(r"\p{L}+|\P{L}+")
    capitalize = "run -> upper(left(run, 1)) || lower(substr(run, 2))"
    return F.expr(
        f"array_join(transform(regexp_extract_all({column}, {token_pattern}, 0), {capitalize}), '')"
    )


def place_key() -> Column:
    """Build the archive's place key from city and state. It omits the country, so keys can collide."""
    return F.concat_ws("_", "city", "state")


def normalized_place_key() -> Column:
    """Build a composite key of trimmed, lowercase country, state and city, treating nulls as empty strings."""
    return F.struct(
        *(
            normalize_text(F.coalesce(column, F.lit(""))).alias(column)
            for column in PLACE_KEY
        )
    )
