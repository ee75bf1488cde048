"""Parse free-text opening hours into weekday numbers and minutes since midnight."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicatlas.functions.text import sql_literal

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
MINUTES_PER_DAY = 24 * 60

# Capture groups: hour, minutes and am/pm.
_TIME = "(1[0-2]|0?[1-9])(?::([0-5][0-9]))?([ap]m)"
_DASH = "[-\u2013]"
_SPAN = _TIME + _DASH + _TIME
_SPANS = rf"^{_SPAN}(?:,{_SPAN})*+\z"


def parse_weekday(label: Column | str) -> Column:
    """Map a full or three-letter day name to 1 (Monday) through 7 (Sunday), ignoring case; null if unknown."""
    map_args = ", ".join(
        f"'{day}', {number}, '{day[:3]}', {number}"
        for number, day in enumerate(WEEKDAYS, 1)
    )
    return F.try_element_at(F.expr(f"map({map_args})"), F.lower(label))


def parse_opening_hours(hours: str) -> Column:
    """Parse lowercase, whitespace-free hours into an array of (``kind``, ``opens``, ``closes``) structs.

    An interval that ends at or before its start time runs into the next day. ``closed`` and ``unparsed``
    hours produce a single element with null times.
    """

    def interval_sql(
        kind: str, opens: object = "int(NULL)", closes: object = "int(NULL)"
    ) -> str:
        return f"struct('{kind}' AS kind, {opens} AS opens, {closes} AS closes)"

    hour = f"int(regexp_extract(clock, '{_TIME}', 1)) % 12 + if(endswith(clock, 'pm'), 12, 0)"
    minutes = f"({hour}) * 60 + int('0' || regexp_extract(clock, '{_TIME}', 2))"
    bounds = f"transform(split({hours}, ','), written -> transform(split(written, '{_DASH}'), clock -> {minutes}))"
    open_interval = interval_sql(
        "open", "ends[0]", f"ends[1] + if(ends[1] > ends[0], 0, {MINUTES_PER_DAY})"
    )
    return F.expr(f"""CASE WHEN {hours} = 'closed' THEN array({interval_sql("closed")})
                 WHEN {hours} = 'open24hours' THEN array({interval_sql("open", 0, MINUTES_PER_DAY)})
                 WHEN {hours} RLIKE {sql_literal(_SPANS)} THEN transform({bounds}, ends -> {open_interval})
                 ELSE array({interval_sql("unparsed")}) END""")
