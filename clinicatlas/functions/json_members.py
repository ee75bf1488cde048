"""Split a JSON object into its members, preserving the raw text of each value.

Spark's JSON functions reformat numbers (``3.20`` becomes ``3.2``) and accept trailing content.
Neither is acceptable for archiving, so this step uses Python's strict decoder.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_MEMBERS_TYPE = pa.list_(
    pa.struct([("key", pa.string()), ("value", pa.string()), ("length", pa.int32())])
)
_PUNCTUATION = re.compile(r"[ \t\n\r]*([][{}:,]?)[ \t\n\r]*")


def _reject_token(what: str) -> None:
    raise ValueError(f"{what} is not allowed here")


def expect_punctuation(expected: tuple[str, ...], text: str, position: int) -> re.Match:
    """Match punctuation at ``position`` as group 1, skipping whitespace. Raise ``ValueError`` if not ``expected``."""
    match = _PUNCTUATION.match(text, position)
    return (
        match if match[1] in expected else _reject_token(text[position : position + 1])
    )


def parse_object(
    text: str, position: int
) -> tuple[list[tuple[str, str, int | None]], int]:
    """Parse the strict JSON object at ``position``, returning its members and the offset of the remaining text."""
    decode = json.JSONDecoder(
        parse_int=len, parse_float=len, parse_constant=_reject_token
    ).raw_decode
    members = {}
    token = expect_punctuation(("{",), text, position)
    if text.startswith("}", token.end()):
        token = expect_punctuation(("}",), text, token.end())
    while token[1] != "}":
        key, end = decode(text, token.end())
        if not isinstance(key, str):
            _reject_token("a key that is no string")
        start = expect_punctuation((":",), text, end).end()
        value, end = decode(text, start)
        key = key.encode(errors="replace").decode()
        members[key] = (
            key,
            text[start:end],
            len(value) if isinstance(value, list) else None,
        )
        token = expect_punctuation((",", "}"), text, end)
    return list(members.values()), token.end()


def _try_parse_members(text: str | None) -> list | None:
    try:
        members, end = parse_object(text or "", 0)
    except (ValueError, RecursionError):
        return None
    return members if end == len(text) else None


def parse_json_members(text: Column | str) -> Column:
    """Parse a JSON object into an array of structs with ``key``, ``value`` and, for array values, ``length``.

    Duplicate keys keep their last value. Returns null unless the entire input is one strict JSON object.
    """

    @F.arrow_udf(from_arrow_type(_MEMBERS_TYPE))
    def parse_members_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_try_parse_members(json_text) for json_text in batch.to_pylist()],
            _MEMBERS_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters.
    return parse_members_udf.asNondeterministic()(text)
