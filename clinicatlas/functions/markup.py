"""Extract values from possibly malformed HTML into a single Spark column.

Spark's XPath functions reject unclosed tags, so elements are selected in an Arrow UDF. The UDF only
extracts raw text and attributes; Spark expressions interpret them.

A selector is ``tag``, ``.class``, ``#id`` or ``[attribute]``, the last three optionally prefixed by a tag,
or a comma-separated list of these. Tag and attribute names in the page are case-insensitive.
Comments, scripts and styles are ignored, and an unclosed element ends with its parent.
All values are returned with entities decoded and whitespace trimmed.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clinicatlas.functions.page_batch import PageBatch, decode_entities
from clinicatlas.functions.text import WHITE_SPACE

_SELECTOR = re.compile(r"\s*([\w-]*)(?:\.(\S+)|#(\S+)|\[(\S+)\])?\s*")
# Limits the memory each task needs for tag positions.
_PAGES_PER_BATCH = 2500


class Extractor(NamedTuple):
    """An Arrow output type and a function that extracts one value of that type per element."""

    type: pa.DataType
    read: Callable[[PageBatch, np.ndarray], pa.Array]


def extract_html(html: Column | str, extractor: Extractor) -> Column:
    """Apply ``extractor`` to each page in a single pass. Null input returns null."""

    @F.arrow_udf(from_arrow_type(extractor.type))
    def extract_html_udf(pages: pa.Array) -> pa.Array:
        offsets = range(0, len(pages) or 1, _PAGES_PER_BATCH)
        return pa.concat_arrays(
            [
                extract_batch(pages.slice(offset, _PAGES_PER_BATCH), extractor)
                for offset in offsets
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in filters and parse pages twice.
    return extract_html_udf.asNondeterministic()(html)


def extract_batch(html: pa.Array, extractor: Extractor) -> pa.Array:
    """Apply ``extractor`` to one Arrow batch of pages; the per-batch step of ``extract_html``."""
    if html.null_count == len(html):
        return pa.nulls(len(html), extractor.type)
    pages = PageBatch(_sanitize_utf8(html.drop_null().cast(pa.string())))
    return _scatter(extractor.read(pages, pages.roots), np.asarray(html.is_valid()))


def _sanitize_utf8(html: pa.Array) -> pa.Array:
    """Substitute replacement characters for invalid UTF-8 bytes, which Spark strings may contain."""
    try:
        html.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                page.decode(errors="replace")
                for page in html.view(pa.binary()).to_pylist()
            ]
        )
    return html


def _scatter(values: pa.Array, mask: np.ndarray, default: object = None) -> pa.Array:
    """Place ``values`` at the positions where ``mask`` is true and fill the rest with ``default``."""
    lookup = pa.concat_arrays([pa.array([default], values.type), values])
    return lookup.take(np.cumsum(mask) * mask)


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten half-open ranges into their values and the index of the range each value belongs to."""
    lengths = np.maximum(stops - starts, 0)
    group_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        np.arange(len(group_ids)) + (starts + lengths - np.cumsum(lengths))[group_ids],
        group_ids,
    )


def _group_into_lists(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(np.bincount(group_ids, minlength=num_groups)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _compile_selector(selector: str) -> Callable[[PageBatch], np.ndarray]:
    """Compile a selector into a function that returns a batch's matching elements in ascending order."""
    clauses = [_SELECTOR.fullmatch(clause) for clause in selector.split(",")]
    if not all(clause and any(clause.groups()) for clause in clauses):
        raise ValueError(f"{selector!r} is no supported selector.")
    clauses = [clause.groups() for clause in clauses]

    def find_matches(pages: PageBatch) -> np.ndarray:
        is_match = np.zeros(len(pages.names), bool)
        for tag, class_name, element_id, attribute_name in clauses:
            codes = slice(None)
            if class_name:
                codes = [
                    code
                    for code, classes in pages.attribute("class").items()
                    if class_name in classes.split()
                ]
            elif element_id:
                codes = [
                    code
                    for code, value in pages.attribute("id").items()
                    if value == element_id
                ]
            elif attribute_name:
                codes = list(pages.attribute(attribute_name))
            is_match[codes] |= (
                pages.names[codes] == tag.lower() if tag else pages.names[codes] != ""
            )
        return np.flatnonzero(is_match.take(pages.codes))

    return find_matches


def _descendant_ranges(
    pages: PageBatch, elements: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each element's descendants within ``matches``."""
    return np.searchsorted(matches, elements, "right"), np.searchsorted(
        matches, pages.ends[elements]
    )


def _extract_text(pages: PageBatch, elements: np.ndarray) -> pa.Array:
    positions, group_ids = _expand_ranges(elements, pages.ends[elements])
    texts = pages.texts.take(positions)
    has_entity = pc.match_substring(texts, "&")
    decoded = pa.array(
        map(decode_entities, texts.filter(has_entity).to_pylist()), pa.string()
    )
    joined = pc.binary_join(
        _group_into_lists(
            pc.replace_with_mask(texts, has_entity, decoded), group_ids, len(elements)
        ),
        "",
    )
    return pc.utf8_trim(joined, WHITE_SPACE)


def _extract_sole_text(pages: PageBatch, elements: np.ndarray) -> pa.Array:
    """Return each element's text if it is non-empty and every descendant encloses all of it, otherwise null."""
    text_offsets = np.frombuffer(
        pages.texts.buffers()[1], np.int32, len(pages.texts) + 1
    )

    def text_length(positions: np.ndarray) -> np.ndarray:
        return text_offsets[pages.ends[positions]] - text_offsets[positions]

    inner, group_ids = _expand_ranges(elements + 1, pages.ends[elements])
    has_sole_text = text_length(elements) > 0
    has_sole_text[
        group_ids[
            ~pages.closing[inner]
            & (text_length(inner) < text_length(elements)[group_ids])
        ]
    ] = False
    return _scatter(_extract_text(pages, elements[has_sole_text]), has_sole_text)


TEXT = Extractor(pa.string(), _extract_text)
SOLE_TEXT = Extractor(pa.string(), _extract_sole_text)
EXISTS = Extractor(pa.bool_(), lambda pages, elements: pa.repeat(True, len(elements)))


def attribute(name: str) -> Extractor:
    """Extract the named attribute of an element, or null if it is missing."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        values = map(pages.attribute(name).get, pages.codes[elements].tolist())
        return pc.utf8_trim(pa.array(values, pa.string()), WHITE_SPACE)

    return Extractor(pa.string(), read)


def _select_one(
    selector: str,
    extractor: Extractor,
    default: object,
    *,
    from_end: bool = False,
    beyond: bool = False,
) -> Extractor:
    find_matches = _compile_selector(selector)

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        matches = find_matches(pages)
        starts, stops = _descendant_ranges(pages, elements, matches)
        if beyond:
            _, stops = _descendant_ranges(
                pages,
                pages.roots[np.searchsorted(pages.roots, elements, "right") - 1],
                matches,
            )
        has_match = starts < stops
        match_indices = (stops - 1 if from_end else starts)[has_match]
        return _scatter(
            extractor.read(pages, matches[match_indices]), has_match, default
        )

    return Extractor(extractor.type, read)


def first(selector: str, extractor: Extractor, default: object = None) -> Extractor:
    """Apply ``extractor`` to the first matching descendant."""
    return _select_one(selector, extractor, default)


def last(selector: str, extractor: Extractor, default: object = None) -> Extractor:
    """Apply ``extractor`` to the last matching descendant."""
    return _select_one(selector, extractor, default, from_end=True)


def select_next(
    selector: str, extractor: Extractor, default: object = None
) -> Extractor:
    """Apply ``extractor`` to the page's next match after the element's start tag, even if it is not a descendant."""
    return _select_one(selector, extractor, default, beyond=True)


def select_all(
    selector: str, extractor: Extractor, within: str | None = None
) -> Extractor:
    """Apply ``extractor`` to all matching descendants in document order.

    If ``within`` is given, include only matches inside a descendant that matches that selector.
    """
    find_matches = _compile_selector(selector)
    find_containers = within and _compile_selector(within)

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        matches = find_matches(pages)
        match_indices, group_ids = _expand_ranges(
            *_descendant_ranges(pages, elements, matches)
        )
        selected = matches[match_indices]
        if find_containers:
            containers = find_containers(pages)
            pairs = np.stack([selected, elements[group_ids]])
            depths = np.searchsorted(containers, pairs, "right") - np.searchsorted(
                np.sort(pages.ends[containers]), pairs
            )
            in_container = depths[0] > depths[1]
            selected = selected[in_container]
            group_ids = group_ids[in_container]
        return _group_into_lists(
            extractor.read(pages, selected), group_ids, len(elements)
        )

    return Extractor(pa.list_(extractor.type), read)


def struct_of(**parts: Extractor) -> Extractor:
    """Apply several extractors to the same element and return their results as a struct."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [part.read(pages, elements) for part in parts.values()], list(parts)
        )

    return Extractor(pa.struct({name: part.type for name, part in parts.items()}), read)


def struct_by_title(
    title: Extractor, **parts: tuple[Sequence[str], Extractor]
) -> Extractor:
    """Extract a struct of ``title`` and ``parts``; each part is null unless the title is in its list of titles."""

    def read(pages: PageBatch, elements: np.ndarray) -> pa.Array:
        fields = [title.read(pages, elements)]
        for titles, part in parts.values():
            title_mask = np.asarray(pc.is_in(fields[0], pa.array(titles, pa.string())))
            fields.append(_scatter(part.read(pages, elements[title_mask]), title_mask))
        return pa.StructArray.from_arrays(fields, ["title", *parts])

    return Extractor(
        pa.struct(
            {"title": title.type}
            | {name: part.type for name, (_, part) in parts.items()}
        ),
        read,
    )
