"""Parse collector logs into events, work-list turns, frequent errors and activity sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicatlas.functions.times import MINUTE, parse_utc, time_bucket
from clinicatlas.operators.joins import join_lookup
from clinicatlas.operators.sequences import with_preceding_aggregates

# Prefix of an event's first line: timestamp, level and the separator before the message.
EVENT_START_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [A-Z]+ - "
# Prefix of the message logged when a collector starts a work-list row (a turn).
TURN_START_PATTERN = r"[0-9]+\. --> "
# Prefixes of the messages counted per turn, and of the message that confirms its export.
COUNTED_MESSAGES = {
    "searches": "Searching for: ",
    "details_ok": "Extraction status ---> True",
    "details_failed": "Extraction status ---> False",
}
SAVED_MESSAGE = "Data successfully saved"

SESSION_GAP_SECONDS = 30 * MINUTE
LINE_KEY = ["run_id", "line_no"]
SLOT_KEY = ("collector", "slot", "run_id", "chunk")

_TIMESTAMP_LENGTH = len("2026-03-02 01:09:22,907")
# Bitmasks for a 64-line chunk: the current line, and all lines up to and including it.
_LINE_BIT_SQL = "shiftleft(1L, line_no & 63)"
_PREFIX_MASK_SQL = "shiftrightunsigned(-1L, 63 - (line_no & 63))"


def _is_event_start() -> Column:
    return F.col("line").rlike(EVENT_START_PATTERN)


def _parse_event_starts(log_lines: DataFrame) -> DataFrame:
    """Parse the first line of each event into ``logged_at``, ``level`` and ``text``."""
    timestamp = parse_utc(
        F.substring_index("line", ",", 1),
        F.substring("line", _TIMESTAMP_LENGTH - 2, 3).try_cast("int"),
    )
    prefix_sql = "substring_index(line, ' - ', 2)"
    return log_lines.filter(_is_event_start()).select(
        *LINE_KEY,
        "collector",
        timestamp.alias("logged_at"),
        F.expr(f"substring_index({prefix_sql}, ' - ', -1) AS level"),
        F.expr(f"substr(line, octet_length({prefix_sql} || ' - ') + 1) AS text"),
    )


def _chunk_id() -> Column:
    return F.shiftright("line_no", 6).alias("chunk")


def _bitmap_agg(condition: Column) -> Column:
    """Aggregate a chunk into a bitmap of the lines that satisfy ``condition``."""
    return F.bit_or(F.when(condition, F.expr(_LINE_BIT_SQL)).otherwise(0))


def _last_set_line_no(bitmap: str) -> Column:
    """Return the line number of the highest set bit in a chunk's bitmap, or null if no bit is set."""
    return F.expr(
        f"if(({bitmap}) = 0, NULL, shiftleft(chunk, 6) + (length(bin({bitmap})) - 1))"
    )


def _with_head_line_no(
    lines: DataFrame, log_lines: DataFrame, is_header: Column
) -> DataFrame:
    """Add ``head_no``: the run's last line in ``log_lines`` at or before this one matching ``is_header``, or null.

    Header positions are stored as one bitmap per 64-line chunk. This reduces shuffle size, implicitly
    deduplicates lines, and means only the chunks need sorting.
    """
    chunks = log_lines.groupBy("run_id", _chunk_id()).agg(
        _bitmap_agg(is_header).alias("heads")
    )
    forward_filled = with_preceding_aggregates(
        chunks,
        ["run_id"],
        ["chunk"],
        latest={"head_before": _last_set_line_no("heads")},
    )
    head_no = F.coalesce(
        _last_set_line_no(f"heads & {_PREFIX_MASK_SQL}"), "head_before"
    )
    joined = join_lookup(
        lines.withColumn("chunk", _chunk_id()),
        forward_filled,
        ["run_id", "chunk"],
        "inner",
    )
    return joined.select(*lines.columns, "chunk", head_no.alias("head_no"))


def get_continuation_lines(log_lines: DataFrame) -> DataFrame:
    """Return distinct continuation lines with the ``head_no`` of their event, or null if they have none."""
    lines = log_lines.fillna({"line": ""})
    return _with_head_line_no(
        lines.filter(~_is_event_start()).distinct(), lines, _is_event_start()
    ).drop("chunk")


def stray_lines(continuations: DataFrame) -> DataFrame:
    """Return the lines from ``get_continuation_lines`` that precede their run's first event."""
    return continuations.filter("head_no IS NULL").drop("head_no")


def assemble_events(log_lines: DataFrame, continuations: DataFrame) -> DataFrame:
    """Return one row per event, appending its lines from ``get_continuation_lines`` to the message."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    lines_by_event = (
        continuations.filter("head_no IS NOT NULL")
        .groupBy("run_id", "head_no")
        .agg(sorted_lines.alias("rest"))
    )
    event_starts = _parse_event_starts(log_lines).dropDuplicates(LINE_KEY)
    return event_starts.join(
        lines_by_event.withColumnRenamed("head_no", "line_no"), LINE_KEY, "left"
    ).select(
        *LINE_KEY,
        "collector",
        "logged_at",
        "level",
        F.concat_ws("\n", "text", "rest").alias("message"),
        F.expr("1 + nvl(array_size(rest), 0) AS line_count"),
    )


def summarize_turns(log_lines: DataFrame) -> DataFrame:
    """Return the duration and event counts for each work-list row that a run started.

    Only the first line of each event is needed, so messages are neither joined nor shuffled.
    """
    is_turn_start = F.col("line").rlike(EVENT_START_PATTERN + TURN_START_PATTERN)
    turn_starts = _parse_event_starts(log_lines.filter(is_turn_start)).select(
        *LINE_KEY,
        "collector",
        F.regexp_extract("text", TURN_START_PATTERN + r"([^\n]*)", 1).alias(
            "place_text"
        ),
        F.col("logged_at").alias("started_at"),
    )
    text = F.col("text")
    flags = {name: text.startswith(prefix) for name, prefix in COUNTED_MESSAGES.items()}
    flags |= {
        "errors": F.col("level") == "ERROR",
        "saves": text.startswith(SAVED_MESSAGE),
    }
    flagged = (
        _parse_event_starts(log_lines)
        .withColumns(flags)
        .select(*LINE_KEY, "logged_at", *flags)
    )
    # Count lines with per-chunk bitmaps so that duplicates are counted once.
    totals = (
        _with_head_line_no(flagged, log_lines, is_turn_start)
        .groupBy("run_id", "head_no", "chunk")
        .agg(
            F.max("logged_at").alias("last_at"),
            *(_bitmap_agg(F.col(name)).alias(name) for name in flags),
        )
        .groupBy("run_id", F.col("head_no").alias("line_no"))
        .agg(
            F.max("last_at").alias("last_at"),
            *(F.sum(F.bit_count(name)).alias(name) for name in flags),
        )
    )
    duration = "unix_millis(last_at) - unix_millis(started_at) AS duration_ms"
    joined = turn_starts.dropDuplicates(LINE_KEY).join(totals, LINE_KEY)
    return joined.selectExpr(
        *turn_starts.columns,
        duration,
        *COUNTED_MESSAGES,
        "errors",
        "saves > 0 AS saved",
    )


def find_frequent_errors(log_lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the error messages, with digits masked, that account for roughly ``min_share`` or more of all errors.

    Counts come from a frequent-items sketch whose size is independent of message cardinality. Its error
    is below a tenth of ``min_share``, so a threshold of three quarters of ``min_share`` includes every
    message that reaches ``min_share`` and excludes those below half of it.
    """
    errors = _parse_event_starts(
        log_lines.filter(F.col("line").contains(" - ERROR - "))
    ).filter("level = 'ERROR'")
    patterns = errors.select(
        *LINE_KEY, F.regexp_replace("text", "[0-9]+", "#").alias("pattern")
    ).distinct()
    top_k = int(2 / min_share)
    max_items_tracked = int(100 / min_share)
    return (
        patterns.selectExpr(
            f"approx_top_k(pattern, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total",
        )
        .selectExpr("inline(top) AS (pattern, occurrences)", "total")
        .filter(f"occurrences >= {0.75 * min_share} * total")
        .drop("total")
    )


def aggregate_activity_slots(
    log_lines: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate timestamped lines by collector, time slot of ``gap_seconds``, run and chunk. Supports streaming.

    Lines are counted with per-chunk bitmaps, so a stream needs no per-line state to deduplicate them.
    """
    slot = time_bucket("logged_at", gap_seconds).alias("slot")
    return (
        _parse_event_starts(log_lines)
        .groupBy("collector", slot, "run_id", _chunk_id())
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            F.bit_count(_bitmap_agg(F.lit(True))).alias("lines"),
            F.bit_count(_bitmap_agg(F.col("level") == "ERROR")).alias("errors"),
        )
        .filter("first_at IS NOT NULL")
    )


def sessionize(slots: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge ``aggregate_activity_slots`` output into sessions, split when a collector is idle beyond ``gap_seconds``.

    A gap that long cannot occur within a slot, so the window processes only one row per time slot,
    regardless of how many lines and runs a collector has.
    """
    collector_window = Window.partitionBy("collector").orderBy("slot")
    idle_ms = F.unix_millis("first_at") - F.unix_millis(
        F.lag("last_at").over(collector_window)
    )
    slot_sessions = (
        slots.groupBy("collector", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("after_gap", idle_ms > 1000 * gap_seconds)
        .select(
            "collector",
            "slot",
            F.count_if("after_gap").over(collector_window).alias("session_no"),
        )
    )
    return (
        join_lookup(slots, slot_sessions, ["collector", "slot"], "inner")
        .groupBy("collector", "session_no")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("session_end"),
            F.sum("lines").alias("lines"),
            F.sum("errors").alias("errors"),
            F.count_distinct("run_id").alias("runs"),
        )
        .drop("session_no")
    )
