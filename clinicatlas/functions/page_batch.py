"""Columnar representation of the tags and text in an Arrow batch of HTML pages.

An element is identified by the index of its start tag in the batch, and text i follows tag i.
Tokenization and tag matching are vectorized. Python loops handle only distinct tags (once each),
comments, scripts and the tags around unclosed elements.
"""

import re
from collections import Counter
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# HTML void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_RAW_TEXT = r"(?:script|style)[\s>]"
# Fast path: a tag guaranteed to end at its first ">". All other markup is matched with _MARKUP.
_PLAIN_TAG = r"""^<(?:/|!?[a-zA-Z])[^"']*(?:=\s*(?:"[^"]*"|'[^']*')[^"']*)*>$"""
_MARKUP = re.compile(
    rb"""<(?: (script|style)[\s>] .*? (?:</\1\s*>|\Z)
            | (?P<tag> /?[a-z] [^>=]*+ (?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+ >)
            | !-- .*? (?:-->|\Z)
            | [a-z/!?] [^>]*+ >? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)|")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_SELF_CLOSED = re.compile(r"""(?:^<[^\s=]*|[\s"'])/>\Z""")

# Each page is wrapped in a synthetic root element, distinguished from the page's own tags by position.
_ROOT_TAG = "<!page>"
# Placeholder for a comment, script or style, which counts as neither an element nor text.
_PLACEHOLDER_TAG = "<!>"
_PAIRING_PASSES = 10


class PageBatch:
    """Parsed HTML pages. ``roots`` holds each page's root element and ``ends`` the tag index where each element ends."""

    def __init__(self, html: pa.StringArray):
        _, offsets, buffer = pc.binary_join_element_wise(
            _ROOT_TAG, html, _ROOT_TAG, ""
        ).buffers()
        page_offsets = np.frombuffer(offsets, np.int32, len(html) + 1)
        starts, stops, self.codes, self._distinct = _find_tags(buffer, page_offsets)
        self.texts = _slice_strings(
            buffer, stops, np.append(starts[1:], page_offsets[-1])
        )
        self.roots = np.searchsorted(starts, page_offsets[:-1])
        self._attributes = {}

        names = [(_NAME.match(tag)[1] or "").lower() for tag in self._distinct]
        is_end_tag = np.array([tag.startswith("</") for tag in self._distinct])
        self.names = np.where(is_end_tag, "", np.array(names, object))
        self.closing = is_end_tag[self.codes]
        # Encode start tags as a positive name ID and end tags as its negative; ID 1 is reserved for the roots.
        name_ids = {
            name: name_id
            for name_id, name in enumerate(set(names) - _VOID_TAGS - {""}, 2)
        }
        tag_ids = [
            0 if _is_self_closed(tag) else name_ids.get(name, 0)
            for tag, name in zip(self._distinct, names)
        ]
        signed_ids = np.where(is_end_tag, np.negative(tag_ids), tag_ids).astype(
            np.int32
        )[self.codes]
        signed_ids[self.roots], signed_ids[self.roots - 1] = 1, -1
        self.ends = _match_tags(signed_ids)

    def attribute(self, name: str) -> dict[int, str]:
        """Return the decoded attribute value of each distinct tag that has it, keyed by tag code."""
        if name not in self._attributes:
            self._attributes[name] = {
                code: decode_entities(double_quoted or single_quoted or unquoted)
                for code, tag in enumerate(self._distinct)
                if name in tag.lower()
                for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
                    tag
                )[1:]
                if key.lower() == name
            }
        return self._attributes[name]


def decode_entities(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits. Truncate to eight, still outside the Unicode range.
        return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _is_self_closed(tag: str) -> bool:
    return tag.endswith("/>") and bool(_SELF_CLOSED.search(tag))


def _slice_strings(
    buffer: pa.Buffer, starts: np.ndarray, stops: np.ndarray
) -> pa.StringArray:
    """Return the strings at the given byte ranges, which must be ascending and disjoint."""
    offsets = np.column_stack([starts, stops]).ravel().astype(np.int32)
    with_gaps = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), buffer
    )
    return pc.take(
        with_gaps, np.arange(0, len(offsets), 2, np.int32), boundscheck=False
    )


def _find_tags(
    buffer: pa.Buffer, page_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Return each tag's start offset, stop offset and dictionary code, plus the dictionary of distinct tags."""
    data = np.frombuffer(buffer, np.uint8, page_offsets[-1])
    # "<" and ">" differ by a single bit, so one comparison finds both.
    bracket_offsets = np.flatnonzero((data | 2) == ord(">"))
    is_close_bracket = data[bracket_offsets] == ord(">")
    open_indices = np.flatnonzero(~is_close_bracket)
    starts = bracket_offsets[open_indices]
    stops = (bracket_offsets + is_close_bracket)[open_indices + 1]
    encoded = _slice_strings(buffer, starts, stops).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    tag_codes = {tag: code for code, tag in enumerate(encoded.dictionary.to_pylist())}

    # So far every "<" is assumed to start a tag. Check the ambiguous candidates individually.
    is_plain_tag = pc.and_not(
        pc.match_substring_regex(encoded.dictionary, _PLAIN_TAG),
        pc.match_substring_regex(encoded.dictionary, f"(?i)^<{_RAW_TEXT}"),
    )
    ambiguous = np.flatnonzero(~np.asarray(is_plain_tag)[codes])
    page_ends = page_offsets[np.searchsorted(page_offsets, starts[ambiguous])] - len(
        _ROOT_TAG
    )
    view, last_match_end = memoryview(buffer), 0
    for index, start, page_end in zip(
        ambiguous.tolist(), starts[ambiguous].tolist(), page_ends.tolist()
    ):
        match = start >= last_match_end and _MARKUP.match(view, start, page_end)
        stops[index] = match.end() if match else start
        if match:
            last_match_end = match.end()
            codes[index] = tag_codes.setdefault(
                match[0].decode() if match["tag"] else _PLACEHOLDER_TAG, len(tag_codes)
            )
    # Drop candidates where "<" is literal text or inside a comment, script or attribute.
    is_tag = (stops > starts) & (
        starts >= np.maximum.accumulate(np.append(0, stops[:-1]))
    )
    return starts[is_tag], stops[is_tag], codes[is_tag], list(tag_codes)


def _match_tags(signed_ids: np.ndarray) -> np.ndarray:
    """Return each element's end index, given n for a start tag, -n for an end tag of that name, and 0 otherwise.

    An end tag closes the nearest open element with the same name and any elements still open inside it.
    """
    ends = np.arange(len(signed_ids))
    unpaired = np.flatnonzero(signed_ids != 0)
    signed_ids = signed_ids[unpaired]
    for _ in range(_PAIRING_PASSES):
        is_pair = (signed_ids[:-1] > 0) & (signed_ids[:-1] == -signed_ids[1:])
        pair_starts = np.flatnonzero(is_pair)
        ends[unpaired[pair_starts]] = unpaired[pair_starts + 1]
        remaining = np.flatnonzero(
            ~(np.append(is_pair, False) | np.append(False, is_pair))[: len(signed_ids)]
        )
        unpaired = unpaired[remaining]
        signed_ids = signed_ids[remaining]

    stack, open_count = [], Counter()
    for position, signed_id in zip(unpaired.tolist(), signed_ids.tolist()):
        if signed_id > 0:
            stack.append((position, signed_id))
            open_count[signed_id] += 1
        elif open_count[-signed_id]:
            closed_id = None
            while closed_id != -signed_id:
                element, closed_id = stack.pop()
                open_count[closed_id] -= 1
                ends[element] = position
    return ends
