"""Substring search within an array of strings using the Aho-Corasick algorithm."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_MATCHES_TYPE = pa.list_(
    pa.struct(
        [("text", pa.string()), ("first_no", pa.int32()), ("first_text", pa.string())]
    )
)


def _first_matches(texts: list[str]) -> list[tuple[str, int, str]]:
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for text in texts:
        automaton.add_word(text, text)
    automaton.make_automaton()
    first_indices = {"": 0}
    for index, text in enumerate(texts if len(automaton) else ()):
        for _, substring in automaton.iter(text):
            first_indices.setdefault(substring, index)
    return [
        (text, first_indices[text] + 1, texts[first_indices[text]]) for text in texts
    ]


def first_containing(texts: Column | str) -> Column:
    """For each string in an array, return the first element that contains it and that element's 1-based index.

    Runtime scales with total string length and match count rather than the number of string pairs.
    """

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def first_matches_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [array and _first_matches(array) for array in batch.to_pylist()],
            _MATCHES_TYPE,
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters.
    return first_matches_udf.asNondeterministic()(texts)
