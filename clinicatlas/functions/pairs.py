"""Convert ordered (label, value) pairs to and from the spreadsheet cell format ``{'label': 'value', ...}``.

Labels and values are quoted and escaped like Python string literals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicatlas.functions.text import sql_literal
from clinicatlas.schemas import PAIRS_TYPE

_SINGLE = sql_literal("'")
_DOUBLE = sql_literal('"')

# All other characters (control, format, separator and unassigned) are escaped.
_PRINTABLE = r"[\p{L}\p{M}\p{N}\p{P}\p{S} ]"
# Text that needs no escaping: printable ASCII without single quotes or backslashes.
_PLAIN = r"^[ -~&&[^'\\]]*+\z"

# Python's single-character escape sequences. Encoding emits a subset; decoding accepts all of them.
_ENCODE_ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}
_DECODE_ESCAPES = {
    r"\\": "\\",
    r"\'": "'",
    r"\"": '"',
    r"\a": "\a",
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
}

_HEX_ESCAPE = r"\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_OCTAL_ESCAPE = r"\\[0-7]{1,3}"
_ESCAPE = rf"{_HEX_ESCAPE}|{_OCTAL_ESCAPE}|\\[^xuU]"
# Possessive quantifiers prevent recursion in Java's regex engine, regardless of cell length.
_STRING = rf"""(?:'(?:[^'\\]++|{_ESCAPE})*+'|"(?:[^"\\]++|{_ESCAPE})*+")"""
_PAIR = rf"\s*+{_STRING}\s*+:\s*+{_STRING}\s*+"
_CELL = rf"^\{{(?:{_PAIR}(?:,{_PAIR})*+)?\}}\z"
# Fast path for the common case (single quotes only, no escapes), which parses several times faster.
_PLAIN_PAIR = r"'([^'\\]*+)': '([^'\\]*+)'"
_PLAIN_CELL = rf"^\{{{_PLAIN_PAIR}(?:, {_PLAIN_PAIR})*+\}}\z"


def deduplicate_labels(pairs: str) -> Column:
    """Deduplicate pairs by label, keeping each label's first position and last value."""
    sorted_labels = (
        f"sort_array(transform({pairs}, (pair, place) -> struct(pair.label, place)))"
    )
    first_indices = "filter(sorted, (one, at) -> at = 0 OR NOT sorted[at - 1].label <=> one.label).place"
    last_indices = "filter(sorted, (one, at) -> at = size(sorted) - 1 OR NOT sorted[at + 1].label <=> one.label).place"
    spans = f"sort_array(zip_with({first_indices}, {last_indices}, (opening, closing) -> struct(opening, closing)))"
    # A single-element array binds the sorted labels to a lambda variable, so they are sorted only once.
    deduplicated = f"transform(array({sorted_labels}), sorted -> transform({spans}, span -> {pairs}[span.closing]))[0]"
    return F.expr(
        f"if(size(array_distinct({pairs}.label)) = size({pairs}), {pairs}, {deduplicated})"
    )


def serialize_pairs(pairs: str) -> Column:
    """Serialize the ``pairs`` column to a cell, skipping pairs with a null label or value. Null input returns null."""
    # Most cells need no escaping, which a single check on their concatenated text detects.
    all_plain = (
        f"concat_ws('', {pairs}.label, {pairs}.value) RLIKE {sql_literal(_PLAIN)}"
    )
    plain = f"concat({_SINGLE}, pair.label, {_SINGLE}, ': ', {_SINGLE}, pair.value, {_SINGLE})"
    escaped = f"concat({_quote_sql('pair.label')}, ': ', {_quote_sql('pair.value')})"
    serialized = f"if({all_plain}, transform({pairs}, pair -> {plain}), transform({pairs}, pair -> {escaped}))"
    return F.expr(f"'{{' || array_join({serialized}, ', ') || '}}'")


def parse_pairs(cell: str) -> Column:
    """Parse the ``cell`` column into pairs, returning null if any part of the cell is malformed."""
    matches = f"regexp_extract_all({cell}, {sql_literal(_PAIR)}, 0)"
    fields = f"transform(regexp_extract_all(pair, {sql_literal(_STRING)}, 0), side -> {_unquote_sql('side')})"
    pairs = f"transform(transform({matches}, pair -> {fields}), sides -> struct(sides[0] AS label, sides[1] AS value))"
    labels, values = (
        f"regexp_extract_all({cell}, {sql_literal(_PLAIN_PAIR)}, {group})"
        for group in (1, 2)
    )
    return F.expr(
        f"""CASE WHEN {cell} RLIKE {sql_literal(_PLAIN_CELL)} THEN CAST(arrays_zip({labels}, {values}) AS {PAIRS_TYPE})
                 WHEN {cell} RLIKE {sql_literal(_CELL)} THEN {pairs} END"""
    )


def _replace_matches_sql(
    text: str, pattern: str, replacements: dict[str, str], fallback: str
) -> str:
    """Build SQL that tokenizes ``text`` by ``pattern`` and replaces each token, bound to ``piece`` in ``fallback``."""
    when_clauses = " ".join(
        f"WHEN {sql_literal(old)} THEN {sql_literal(new)}"
        for old, new in replacements.items()
    )
    tokens = f"regexp_extract_all({text}, {sql_literal(pattern)}, 0)"
    return f"array_join(transform({tokens}, piece -> CASE piece {when_clauses} ELSE {fallback} END), '')"


def _quote_sql(text: str) -> str:
    """Build SQL that formats ``text`` as a Python string literal."""
    quote = f"if(contains({text}, {_SINGLE}) AND NOT contains({text}, {_DOUBLE}), {_DOUBLE}, {_SINGLE})"
    fallback = rf"""CASE WHEN piece RLIKE {sql_literal(_PRINTABLE)} THEN piece
                      WHEN ascii(piece) < 256 THEN printf('\\x%02x', ascii(piece))
                      WHEN ascii(piece) < 65536 THEN printf('\\u%04x', ascii(piece))
                      ELSE printf('\\U%08x', ascii(piece)) END"""
    escaped = _replace_matches_sql(
        text, rf"(?s)[{_PRINTABLE}&&[^\\]]+|.", _ENCODE_ESCAPES, fallback
    )
    return rf"concat({quote}, replace({escaped}, {quote}, '\\' || {quote}), {quote})"


def _unquote_sql(quoted: str) -> str:
    """Build SQL that decodes a Python string literal."""
    hex_digits = f"""CASE WHEN piece RLIKE {sql_literal(_HEX_ESCAPE)} THEN substr(piece, 3)
                      WHEN piece RLIKE {sql_literal(_OCTAL_ESCAPE)} THEN conv(substr(piece, 2), 8, 16) END"""
    # Prepend a byte order mark so the decoder does not consume an actual U+FEFF character as one.
    character = f"decode(unhex('0000FEFF' || lpad({hex_digits}, 8, '0')), 'UTF-32')"
    body = f"substr({quoted}, 2, length({quoted}) - 2)"
    unescaped = _replace_matches_sql(
        body, rf"[^\\]+|{_ESCAPE}", _DECODE_ESCAPES, f"nvl({character}, piece)"
    )
    return rf"if(contains({quoted}, '\\'), {unescaped}, {body})"
