"""Normalize phone numbers, email addresses and websites for matching. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicatlas.functions.text import first_match, normalize_text


def normalize_phone(phone: Column | str) -> Column:
    """Return the ten digits of a phone number, without the country code 1."""
    return first_match(F.regexp_replace(phone, "[^0-9]+", ""), r"^1?([0-9]{10})\z")


def normalize_email(email: Column | str) -> Column:
    """Lowercase an email address and remove query parameters such as ``?subject=``."""
    part_pattern = r"[^@\p{IsWhite_Space}]+"
    return first_match(
        normalize_text(F.substring_index(email, "?", 1)),
        rf"^({part_pattern}@{part_pattern})\z",
    )


def extract_host(website: Column | str) -> Column:
    """Return the lowercase host of an HTTP or HTTPS URL, without the ``www.`` prefix."""
    return first_match(normalize_text(website), r"^https?://(?:www\.)?([^/?#:]*)")
