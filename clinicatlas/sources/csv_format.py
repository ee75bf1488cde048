"""Options for CSV that other tools understand and that reads back unchanged.

Quotes are doubled, blanks and line breaks stay, a null is an empty cell and an empty text is ``""``.
"""

# A Unicode noncharacter, for the options that need a character which no text holds.
_SENTINEL_CHAR = "\ufdd0"

QUOTING = {
    "escape": '"',
    "charToEscapeQuoteEscaping": _SENTINEL_CHAR,
    "multiLine": "true",
}
WRITE_OPTIONS = {
    **QUOTING,
    "header": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Unless nulls are given a marker of their own, "" is read as null too.
READ_OPTIONS = {**WRITE_OPTIONS, "nullValue": _SENTINEL_CHAR}
