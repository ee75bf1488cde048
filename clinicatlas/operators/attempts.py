"""Resolve retries to a single result for place searches, hospital page visits and refreshes.

Only the first few attempts per key can affect the result, and they are selected before the shuffle.
A skewed key with many attempts therefore costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.operators.sequences import top_n_distinct_per_key, top_n_per_key
from clinicatlas.schemas import UNIT_KEY

# Maximum number of attempts a collector makes per operation.
MAX_ATTEMPTS = 4
# Identifies one link on a results page.
VISIT_KEY = ("search_page_id", "link_no")

ADDED = "added"
NOT_FOUND = "not found"
ERROR = "error"

_PAGE_ORDER = ("attempt", "page_id")
_ATTEMPT_ORDER = ("attempt", "attempt_id")


def get_effective_attempts(
    attempts: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_terminal: Column,
    max_tries: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Return up to ``max_tries`` distinct attempts per key, through the first terminal one, numbered by ``try_no``."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        top_n_distinct_per_key(attempts, keys, order_by, max_tries, "try_no")
        .withColumn("_stops_before", F.count_if(is_terminal).over(preceding_window))
        .filter("_stops_before = 0")
        .drop("_stops_before")
    )


def get_candidate_attempts(
    attempts: DataFrame, max_tries: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the distinct reported attempts that can determine a status, regardless of what arrives later."""
    return top_n_per_key(
        deduplicate_attempts(attempts), UNIT_KEY, _ATTEMPT_ORDER, max_tries, "try_no"
    ).drop("try_no")


def _with_attempt_count(
    results: DataFrame, attempts: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    return results.join(
        attempts.groupBy(*keys).agg(F.count("*").alias(count_column)), list(keys)
    )


def _get_last_attempt(
    effective_attempts: DataFrame,
    attempts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    last_attempts = effective_attempts.groupBy(*keys).agg(
        F.max("try_no").alias("tries_used"),
        *(F.max_by(column, "try_no").alias(column) for column in columns),
    )
    return _with_attempt_count(last_attempts, attempts, keys, "tries_seen").select(
        *keys, "tries_seen", "tries_used", *columns
    )


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate reported attempts, keeping only the columns needed to determine a status."""
    return attempts.select(
        "attempt_id", *UNIT_KEY, "attempt", "outcome", "list_ok", "attempted_at"
    ).distinct()


def pages_as_attempts(listings: DataFrame) -> DataFrame:
    """Convert search pages to the attempts that their collector would have reported."""
    return listings.selectExpr(
        "page_id AS attempt_id",
        *UNIT_KEY,
        "attempt",
        "outcome",
        "reason IS NULL AS list_ok",
        "captured_at AS attempted_at",
    )


def decide_statuses(
    attempts: DataFrame,
    max_tries: int = MAX_ATTEMPTS,
    unanswered: str | None = NOT_FOUND,
) -> DataFrame:
    """Derive one work status per run and place from deduplicated attempts.

    A readable list (``added``), an explicit no (``not found``) and an exception (``error``) are terminal.
    An unreadable list sets no status. A refused or failed search sets the status to ``unanswered``; pass
    None to leave such places pending. The last non-null status is used.
    """
    terminal_status = F.expr(f"""CASE WHEN outcome = 'yes' AND list_ok THEN '{ADDED}'
                 WHEN outcome = 'no' THEN '{NOT_FOUND}'
                 WHEN outcome = 'exception' THEN '{ERROR}' END""")
    status = F.coalesce(
        terminal_status, F.when(F.expr("NOT outcome <=> 'yes'"), F.lit(unanswered))
    )
    status_try_no = F.when(status.isNotNull(), F.col("try_no"))
    return (
        get_effective_attempts(
            attempts, UNIT_KEY, _ATTEMPT_ORDER, terminal_status.isNotNull(), max_tries
        )
        .groupBy(*UNIT_KEY)
        .agg(
            F.max_by(status, status_try_no).alias("status"),
            F.max_by("attempt_id", status_try_no).alias("deciding_attempt_id"),
            F.max_by("attempted_at", status_try_no).alias("decided_at"),
            F.max("try_no").alias("attempts_used"),
            F.bool_or(
                terminal_status.isNotNull() | (F.col("try_no") == max_tries)
            ).alias("finished"),
        )
    )


def resolve_attempts(
    attempts: DataFrame,
    max_tries: int = MAX_ATTEMPTS,
    unanswered: str | None = NOT_FOUND,
) -> DataFrame:
    """Deduplicate reported attempts, apply ``decide_statuses`` and add the ``attempts_seen`` count."""
    distinct_attempts = deduplicate_attempts(attempts)
    statuses = decide_statuses(distinct_attempts, max_tries, unanswered).drop(
        "finished"
    )
    return _with_attempt_count(statuses, distinct_attempts, UNIT_KEY, "attempts_seen")


def count_outcomes_by_window(
    attempts: DataFrame,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Count reported attempts by outcome, per country and sliding window. Also supports streaming DataFrames."""
    distinct_attempts = attempts.select(
        "attempt_id", "attempted_at", "country", "outcome"
    ).dropDuplicates(["attempt_id"])
    return (
        distinct_attempts.groupBy(
            F.window("attempted_at", window_duration, slide_duration), "country"
        )
        .agg(
            F.count("*").alias("attempts"),
            F.expr("count_if(outcome IN ('yes', 'no')) AS answered"),
            F.expr("count_if(outcome = 'unverified') AS unverified"),
        )
        .selectExpr(
            "window.start AS window_start",
            "country",
            "attempts",
            "answered",
            "unverified",
            "attempts - answered - unverified AS failed",
            "(attempts - answered) / attempts AS failure_share",
        )
    )


def get_effective_detail_attempts(
    details: DataFrame, max_tries: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return each visit's attempts through the first fully parsed page. The input may contain duplicate pages."""
    return get_effective_attempts(
        details, VISIT_KEY, _PAGE_ORDER, F.isnull("reason"), max_tries
    )


def resolve_visits(details: DataFrame, max_tries: int = MAX_ATTEMPTS) -> DataFrame:
    """Return one row per visit to a hospital link, describing its last effective attempt."""
    attempt_columns = ["page_id", "hospital_name", "reason"]
    visits = _get_last_attempt(
        get_effective_detail_attempts(details, max_tries),
        details,
        VISIT_KEY,
        attempt_columns,
    )
    return visits.selectExpr(
        *VISIT_KEY,
        "tries_seen",
        "tries_used",
        "reason IS NULL AS succeeded",
        *attempt_columns,
    )


def resolve_refreshes(refreshes: DataFrame, max_tries: int = MAX_ATTEMPTS) -> DataFrame:
    """Return one row per failed hospital page, describing the last effective attempt to restore its search."""
    keys = ["after_page_id"]
    effective_attempts = get_effective_attempts(
        refreshes, keys, _PAGE_ORDER, F.expr("result = 'refreshed!'"), max_tries
    )
    return _get_last_attempt(effective_attempts, refreshes, keys, ["page_id", "result"])
