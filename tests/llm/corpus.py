"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicatlas import llm
from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "draw",
    "bytes",
    "size",
    "count",
    "digest",
    "rate",
    "copies",
    "bucket",
    "block",
    "a.b `c`",
]


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", "a"),
    (4, "one", "en", None),
    (5, "ONE ", "en", "b"),
    (6, "the same six words stand here", "en", "b"),
    (6, "the same six words stand here", "en", "b"),
    (7, "the  same six\r\nwords stand here", None, "b"),
    (8, "an id with two texts", "en", "é"),
    (8, "and this is the other one", "en", "é"),
    (None, "a text without any id", "en", "a"),
    (None, "one", "en", "a"),
    (9, "12345 !?", "en", "Z"),
    (10, " ".join(generate_words(30_000, 0)), "en", "Z"),
    (11, "naïve 日本語 \N{GRINNING FACE} non\N{NO-BREAK SPACE}breaking \0", "en", "Z"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
        | {"tie": F.create_map(F.lit("k"), F.lit(1))}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS)
    )


def create_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None) for doc_id, text in enumerate(texts)],
    )


def run_duckdb_query(name: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(
            (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text()
        ).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
