"""Run streaming queries over the available files and write their micro-batches exactly once."""

from collections.abc import Callable, Sequence
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicatlas.operators.joins import KeySet
from clinicatlas.sources import files
from clinicatlas.sources.scratch import cached
from clinicatlas.sources.stored import KeyedTable, VersionedTable

# Number of table versions reserved for each batch, one per write attempt.
_MAX_BATCH_ATTEMPTS = 1000


def process_available_batches(
    rows: DataFrame,
    job_dir: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Resume from the checkpoint in ``job_dir``, call ``handler`` on each available micro-batch, then stop.

    Spark replays the uncommitted batch after a failure, so ``handler`` must be idempotent.
    """
    (
        rows.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def upsert_stream(
    agg_df: DataFrame, job_dir: str, table_name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into ``table_name`` and return that table."""
    table = KeyedTable(
        agg_df.sparkSession, f"{job_dir}/{table_name}", keys, schema=agg_df.schema
    )
    process_available_batches(
        agg_df, job_dir, lambda batch_df, _: table.upsert(batch_df), mode="update"
    )
    return table.read()


class BatchLog(VersionedTable):
    """An append-only table that stores each micro-batch of a single stream exactly once.

    Version numbers encode the batch ID, so replayed batches can be detected.
    """

    def append(self, rows: DataFrame, batch_id: int) -> int:
        """Write the batch unless an earlier attempt committed it, and return its version."""
        first_version = batch_id * _MAX_BATCH_ATTEMPTS + 1
        latest_version = self.next_version() - 1
        if latest_version >= first_version + _MAX_BATCH_ATTEMPTS:
            raise ValueError(
                f"{self.path} holds later batches than {batch_id}; the stream has lost its checkpoint."
            )
        if latest_version >= first_version and self.is_complete(latest_version):
            # Spark commits a batch's state only when its rows are consumed.
            rows.write.format("noop").mode("append").save()
            return latest_version
        return self.write(rows, max(first_version, latest_version + 1))


class KeyHistory:
    """Per-key row history for a stream, stored so that a batch's cost scales with the keys it affects.

    Each batch writes the rows retained by ``prune``, for its own keys only. The state store tracks the
    timestamps of the batches that affected each key. A batch therefore reads only the versions in which
    its keys were last written, regardless of how long the stream has run. Those versions may also contain
    older rows for other keys in the batch, so ``prune`` must deduplicate.
    """

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        keys: Sequence[str],
        prune: Callable[[DataFrame], DataFrame],
    ):
        self._rows = rows
        self._keys = list(keys)
        self._prune = prune
        self._table = VersionedTable(
            rows.sparkSession, path, schema=rows.schema, sort_by=keys
        )

    def nothing(self) -> DataFrame:
        return self._table.read_versions([])

    def stream(self, affected_keys: DataFrame) -> DataFrame:
        """Build the input stream for ``update``. ``affected_keys`` is any stream containing the key of every row."""
        batch_time = F.unix_millis(F.current_timestamp()).alias("_now")
        key_state = (
            affected_keys.select(*self._keys, batch_time)
            .groupBy(*self._keys)
            .agg(F.collect_set("_now").alias("_times"))
        )
        return self._rows.unionByName(
            key_state.select("*", batch_time), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame) -> DataFrame:
        """Store a batch and return the pruned history of the keys it affects. Idempotent."""
        with cached(batch_df):
            key_state = batch_df.filter("_times IS NOT NULL").withColumn(
                "_before", F.expr("array_remove(_times, _now)")
            )
            batch_time, previous_times = key_state.agg(
                F.max("_now"), F.collect_set(F.array_max("_before"))
            ).first()
            if batch_time is None:
                return self.nothing()
            rows = batch_df.filter("_times IS NULL").select(*self._rows.columns)
            if self._clock_went_back(batch_time):
                previous_times = (
                    key_state.selectExpr("explode(_before) AS time")
                    .agg(F.collect_set("time"))
                    .first()[0]
                )
            if previous_times:
                versions = [
                    max(filter(self._table.is_complete, self._tries(time)))
                    for time in previous_times
                ]
                existing_keys = KeySet(
                    key_state.filter("size(_before) > 0").select(*self._keys)
                )
                rows = rows.unionByName(
                    existing_keys.pick(self._table.read_versions(versions))
                )
            version = self._table.write(
                self._prune(rows),
                batch_time * _MAX_BATCH_ATTEMPTS + len(self._tries(batch_time)),
            )
        return self._table.read_versions([version])

    def _tries(self, batch_time: int) -> list[int]:
        table = self._table
        return list(
            takewhile(
                lambda version: files.exists(table.spark, table.folder(version)),
                count(batch_time * _MAX_BATCH_ATTEMPTS),
            )
        )

    def _clock_went_back(self, batch_time: int) -> bool:
        """Return whether the clock has ever moved backwards, writing a marker file when this is detected.

        If it has, the highest timestamp may not identify the last batch, so all batches for a key must be read.
        """
        marker_path = f"{self._table.path}/_CLOCK_WENT_BACK"
        if self._table.next_version() > (batch_time + 1) * _MAX_BATCH_ATTEMPTS:
            files.touch(self._table.spark, marker_path)
        return files.exists(self._table.spark, marker_path)
