"""Text preprocessing operators for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Words are delimited by ASCII whitespace (space and the
control characters from tab to carriage return). Operators that add columns overwrite input columns with the same
names and leave all others unchanged.
"""
