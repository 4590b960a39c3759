"""Relational tables read in parallel over JDBC, split by ranges of an integer key.

The split is a list of WHERE predicates, one per Spark partition. The first
range also takes rows whose key is NULL and the last is open-ended, so every
row is read exactly once whatever the key bounds or partition count; the bounds
only decide how evenly the rows spread. Column names and types are those the
driver reports for the table. Credentials and the table name are parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(key: str, low: int | None, high: int | None, partitions: int) -> list[str]:
    """WHERE clauses that split ``key`` into ``partitions`` ranges covering every row once."""
    if low is None or high is None or partitions <= 1 or high <= low:
        return ["1 = 1"]
    span = high - low + 1
    parts = min(partitions, span)
    stride = -(-span // parts)
    bounds = [low + i * stride for i in range(1, parts)]
    q = f'"{key}"' if not key.isidentifier() else key
    preds = [f"{q} < {bounds[0]} OR {q} IS NULL"]
    preds += [f"{q} >= {a} AND {q} < {b}" for a, b in zip(bounds, bounds[1:])]
    preds.append(f"{q} >= {bounds[-1]}")
    return preds


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict) -> tuple:
    """Smallest and largest key of the table, read with one small query."""
    row = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}", **properties)
        .load()
        .first()
    )
    return row[0], row[1]


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "id",
    partitions: int = 8,
    properties: dict | None = None,
    bounds: tuple | None = None,
) -> DataFrame:
    """Read a whole table in ``partitions`` parallel key ranges (``properties`` carry user, password, driver)."""
    props = dict(properties or {})
    low, high = bounds if bounds is not None else key_bounds(spark, url, table, key, props)
    predicates = key_range_predicates(key, low, high, partitions)
    return spark.read.jdbc(url, table, predicates=predicates, properties=props)
