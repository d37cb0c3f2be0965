"""Helpers shared by the tests, mostly for comparing DataFrames with expected rows."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_DUCKDB_TYPES = {"integer": "int", "varchar": "string"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        parquet_path = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(parquet_path)).create_view(table_path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [str(dtype).lower() for dtype in expected.types]
    assert actual.dtypes == [
        (name, _DUCKDB_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(actual, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


@contextmanager
def spark_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def write_lines(path: Path, *lines: str) -> str:
    """Write lines to a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    failing_condition = F.hash(*df.columns) == F.hash(*df.columns, F.lit(1))
    return df.filter(F.assert_true(failing_condition, "made-up failure").isNull())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for _, size in df.select(F.spark_partition_id()).groupBy(1).count().collect()
    ]
    return max(sizes) / sum(sizes)


def pairwise_auc(scores: Iterable[tuple[float, int]]) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    counts: dict[float, list[int]] = {}
    for score, label in scores:
        counts.setdefault(score, [0, 0])[label] += 1
    concordant_pairs = negatives_below = total_positives = 0
    for _, (negatives, positives) in sorted(counts.items()):
        concordant_pairs += positives * (negatives_below + negatives / 2)
        negatives_below += negatives
        total_positives += positives
    return concordant_pairs / (total_positives * negatives_below)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, (tuple, list)):
        return 3, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9e}"))
    return (0,) if value is None else (1, value)


def _values_match(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return False
