"""Test helpers for building small input tables and comparing results."""

import math
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinicatlas import plans, streaming
from clinicatlas.__main__ import JOBS
from clinicatlas.schemas import TABLE_SCHEMAS

SQL_STATEMENT_PATHS = {
    path.stem: path
    for package in (plans, streaming)
    for path in sorted(Path(package.__file__).parent.rglob("*.sql"))
}

NOON = datetime(2026, 3, 10, 12, tzinfo=UTC)

_DEFAULTS = {
    "run_id": 1,
    "country": "Land",
    "state": "ST",
    "city": "town",
    "source_file": "input.xlsx",
    "row_no": 1,
    "kind": "search",
    "attempt": 1,
    "link_no": 1,
    "search_page_id": 1,
    "hospital_name": "Oak",
    "collector": "node",
    "pos": 1,
    "name": "Oak",
    "file_day": NOON.date(),
    **dict.fromkeys(
        ["captured_at", "loaded_at", "attempted_at", "saved_at", "modified_at"], NOON
    ),
}


def noon_plus(**offset) -> datetime:
    return NOON + timedelta(**offset)


def make_arrow_table(ddl: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(ddl)))


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(ddl).names
    return spark.createDataFrame(
        make_arrow_table(ddl, (dict(zip(columns, row)) for row in rows))
    )


def _make_input_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table with defaults for required columns and sequential IDs starting at 1."""
    id_column, id_type = TABLE_SCHEMAS[name].split(",")[0].split()
    id_fields = (
        {id_column: row_id if id_type == "bigint" else str(row_id)}
        for row_id in range(1, 10**9)
    )
    return make_arrow_table(
        TABLE_SCHEMAS[name],
        ({**id_field, **_DEFAULTS, **row} for row, id_field in zip(rows, id_fields)),
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_make_input_table(name, rows))


def append_input_files(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _make_input_table(name, rows),
            data_dir / f"{name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def make_results_page(locations_js: str) -> str:
    return (
        '<div class="hospital-locator">You are here<div id="hospitalLocatorResultsList"></div></div>'
        f"<script>var locations = {locations_js};</script>"
    )


def write_files(root: Path, contents: dict[str, str]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(content, encoding="utf-8", newline="")
    return str(root)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to UTC and lists to tuples."""
    return sorted(
        (
            _normalize_value(row)
            for row in collect_dicts(df.select(*columns or df.columns))
        ),
        key=_sort_key,
    )


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run a job's reference SQL query in an in-process DuckDB database."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(
            SQL_STATEMENT_PATHS[name].read_text(encoding="utf-8")
        ).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that the rows match in any order, comparing columns by position and floats within a tolerance."""

    def split_floats(rows: Iterable) -> list[tuple[tuple, tuple]]:
        pairs = []
        for row in map(_normalize_value, rows):
            floats = tuple(value for value in row if isinstance(value, float))
            pairs.append(
                (
                    tuple(0.0 if isinstance(value, float) else value for value in row),
                    floats,
                )
            )
        return sorted(pairs, key=_sort_key)

    actual, expected = split_floats(actual), split_floats(expected)
    actual_counts = Counter(exact for exact, _ in actual)
    expected_counts = Counter(exact for exact, _ in expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:2]}; {len(missing)} missing, such as {missing[:2]}"
    for (exact, actual_floats), (_, expected_floats) in zip(actual, expected):
        assert all(
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        ), exact


def assert_matches_reference_sql(
    spark: SparkSession, name: str, data_dir: str, **options
) -> DataFrame:
    result = JOBS[name](spark, data_dir, **options)
    expected = run_reference_sql(name, data_dir)
    assert result.columns == expected.column_names
    assert_same_rows(collect_dicts(result), expected.to_pylist())
    return result


def get_file_mtimes(root: Path) -> dict[str, int]:
    """Map each file under ``root`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


@contextmanager
def override_spark_conf(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_checks_in_parallel(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` concurrently on the ``name`` parameter of each selected test that uses this fixture.

    On small tables, a job's runtime is dominated by query planning, which is single-threaded.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


_failure_points: list[tuple[str, str]] = []


def with_failure_injection(write: Callable) -> Callable:
    """Wrap a table's ``write`` method so that ``fail_before_write`` can inject failures."""

    def wrapper(self, *args):
        if any(
            self.path.startswith(prefix) and self.path.endswith(f"/{name}")
            for name, prefix in list(_failure_points)
        ):
            raise OSError("stopped for the test")
        return write(self, *args)

    return wrapper


@contextmanager
def fail_before_write(name: str, below: Path | str = "") -> Iterator[None]:
    """Inject a failure just before the table ``name`` is written, and assert that the enclosed job raises it."""
    _failure_points.append((name, str(below)))
    try:
        with pytest.raises(Exception, match="stopped for the test"):
            yield
    finally:
        _failure_points.remove((name, str(below)))
