"""Collector sessions, partitioned by day so that a batch reads only the partitions around its changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicatlas.functions.times import time_bucket, utc_date
from clinicatlas.operators import logs
from clinicatlas.operators.joins import join_lookup
from clinicatlas.sources.scratch import cached, materialize
from clinicatlas.sources.stored import DailyTable

_SLOT_KEY = ["collector", "slot"]
_SESSION_KEY = ["collector", "session_start"]


def _day_of_slot() -> Column:
    return utc_date(F.timestamp_seconds(F.col("slot") * logs.SESSION_GAP_SECONDS))


def _days(slots: DataFrame) -> list:
    return slots.agg(F.collect_set(_day_of_slot())).first()[0]


def _explode_slots(sessions: DataFrame) -> DataFrame:
    slot_bounds = (
        time_bucket(column, logs.SESSION_GAP_SECONDS)
        for column in ("session_start", "session_end")
    )
    return sessions.withColumn("slot", F.explode(F.sequence(*slot_bounds)))


def _sessionize_by_day(slots: DataFrame) -> DataFrame:
    days = F.sequence(utc_date("session_start"), utc_date("session_end"))
    return logs.sessionize(slots).withColumn("day", F.explode(days))


class SessionStore:
    """Manages the ``slots`` and ``sessions`` tables. A session is stored in every daily partition it overlaps."""

    def __init__(self, spark: SparkSession, path: str, slot_schema: StructType):
        self._slots = DailyTable(
            spark,
            f"{path}/slots",
            schema=StructType(list(slot_schema)).add("day", "date"),
        )
        self._sessions = DailyTable(
            spark,
            f"{path}/sessions",
            schema=_sessionize_by_day(self._slots.read([])).schema,
        )

    def read(self) -> DataFrame:
        return (
            self._sessions.read()
            .filter(F.col("day") == utc_date("session_start"))
            .drop("day")
        )

    def update(self, changed_slots: DataFrame) -> None:
        """Upsert slot totals from ``aggregate_activity_slots`` and rebuild the affected sessions. Idempotent."""
        with cached(changed_slots.withColumn("day", _day_of_slot())) as changed_slots:
            existing_slots = self._slots.read(
                _days(changed_slots) if self._slots.exists() else []
            )
            self._slots.write(
                changed_slots.unionByName(
                    join_lookup(
                        existing_slots, changed_slots, logs.SLOT_KEY, "left_anti"
                    )
                )
            )
            if self._sessions.exists():
                self._rebuild_around(
                    materialize(changed_slots.select(*_SLOT_KEY).distinct())
                )
            else:
                self._sessions.write(_sessionize_by_day(self._slots.read()))

    def _rebuild_around(self, changed_slots: DataFrame) -> None:
        """Rebuild the sessions overlapping a changed or adjacent slot; a new log line cannot affect any others."""
        nearby_slots = changed_slots.withColumn(
            "slot", F.expr("explode(sequence(slot - 1, slot + 1))")
        )
        session_slots = _explode_slots(
            self._sessions.read(_days(nearby_slots))
            .select(*_SESSION_KEY, "session_end")
            .distinct()
        )
        stale_sessions = materialize(
            join_lookup(session_slots, nearby_slots, _SLOT_KEY, "left_semi")
            .drop("slot")
            .distinct()
        )
        affected_slots = (
            _explode_slots(stale_sessions).select(*_SLOT_KEY).union(changed_slots)
        )
        days = _days(affected_slots)
        rebuilt_sessions = _sessionize_by_day(
            join_lookup(self._slots.read(days), affected_slots, _SLOT_KEY, "left_semi")
        )
        self._sessions.write(
            rebuilt_sessions.unionByName(
                join_lookup(
                    self._sessions.read(days), stale_sessions, _SESSION_KEY, "left_anti"
                )
            )
        )
