"""Compare DataFrames with each other and with plain SQL, whatever the order of their rows."""

import math
from collections import defaultdict
from pathlib import Path

import duckdb

from candlewick.plain_sql import plain_sql

SQL_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def database(data_dir):
    """An in-process DuckDB with a view of each table of an export."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def sql_frame(data_dir, name):
    """The result of one plain SQL statement as a pandas frame."""
    return database(data_dir).sql(plain_sql(name)).df()


def change_matrix(data_dir):
    """Coins by the last 31 dates: the clipped daily changes, 0 where unknown."""
    quotes = sql_frame(data_dir, "recent_quotes")
    changes = quotes.pivot(
        index="coin_id", columns="snapshot_date", values="price_change_pct_24h"
    )
    return changes.fillna(0).clip(-50, 50)


def _by_exact_values(rows):
    """The rows grouped by everything but their doubles, which cannot serve as keys."""
    groups = defaultdict(list)
    for row in rows if isinstance(rows, list) else rows.collect():
        groups[
            repr([... if isinstance(value, float) else value for value in row])
        ].append(row)
    return groups


def _alike(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(actual, expected):
    """Both hold the same rows equally often. Either may be a DataFrame or a list of tuples."""
    unmatched = _by_exact_values(expected)
    for exact, rows in _by_exact_values(actual).items():
        for row in rows:
            candidates = unmatched[exact]
            match = next(
                (other for other in candidates if all(map(_alike, row, other))), None
            )
            assert (
                match is not None
            ), f"unexpected row {row}; similar ones: {candidates[:3]}"
            candidates.remove(match)
    missing = [row for rows in unmatched.values() for row in rows]
    assert not missing, f"{len(missing)} rows are missing, such as {missing[:3]}"


def assert_matches_sql(rows, data_dir, statement):
    """`rows` has the columns, types and rows of the statement's result."""
    expected = database(data_dir).sql(statement)
    types = [SQL_TYPES.get(str(kind), str(kind)) for kind in expected.types]
    assert rows.dtypes == list(zip(expected.columns, types))
    assert_rows(rows, expected.fetchall())
