"""DataFrame helpers shared by the corpus operators. All use native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicatlas.operators.sequences import top_n_per_key
from clinicatlas.sources.scratch import materialize

ASCII_WHITESPACE = r"\x20\x09-\x0D"

_BULK_SETTINGS = {
    # Text lengths vary by orders of magnitude, so limit Arrow batches by bytes rather than row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    # Upstream shuffle files are never read again once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage_bulk(df: DataFrame) -> DataFrame:
    """Run ``materialize`` on a text-heavy step, with temporary settings that limit executor memory and disk usage."""
    conf = df.sparkSession.conf
    original_settings = {name: conf.get(name) for name in _BULK_SETTINGS}
    try:
        for name, value in _BULK_SETTINGS.items():
            conf.set(name, value)
        return materialize(df)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def _quoted_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def row_struct(df: DataFrame, *exclude: str) -> Column:
    """Pack the columns into a struct to avoid name collisions with temporary columns."""
    return F.struct(
        *(_quoted_column(name) for name in df.columns if name.lower() not in exclude)
    )


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded hash of all columns, explicitly encoding maps, variants and nulls, which Spark does not hash."""
    values = []
    for name, dtype in df.dtypes:
        is_nested = "<" in dtype or dtype == "variant"
        values += [
            F.isnull(_quoted_column(name)),
            (
                F.to_json(F.array(_quoted_column(name)))
                if is_nested
                else _quoted_column(name)
            ),
        ]
    return F.xxhash64(F.lit(seed), *values)


def document_key() -> Column:
    """Build a composite key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``document_key`` in the single-column ``keys``. Texts are shuffled only once."""
    keyed = docs.select(
        document_key().alias("key"),
        row_hash(docs).alias("tie"),
        row_struct(docs).alias("row"),
    )
    deduplicated = top_n_per_key(keyed, ["key"], ["tie"], 1, "number")
    return deduplicated.join(keys.toDF("key"), "key", "left_semi").select("row.*")
