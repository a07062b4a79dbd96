"""Partition a SQLite table into ranges of its clustering key, one range per task."""

import heapq
import sqlite3

from promptframe.sources.catalog import quote
from promptframe.sources.sqlite_filters import Condition

# Lower bound on a row's size on disk, used to cap the number of ranges based on the file size.
MIN_ROW_BYTES = 8


def compute_key_ranges(
    connection: sqlite3.Connection, table: str, columns: list[str], rows_per_range: int
) -> list[Condition]:
    """Return a condition for each range of the table's clustering key (rowid or primary key)."""
    primary_key = connection.execute(
        "SELECT name FROM pragma_index_info(?)", [table]
    ).fetchall()
    if primary_key:
        return _split_primary_key_ranges(
            connection, table, [name for (name,) in primary_key], rows_per_range
        )
    column_names = {column.lower() for column in columns}
    rowid = next(
        alias for alias in ("rowid", "_rowid_", "oid") if alias not in column_names
    )
    ranges = _split_rowid_ranges(connection, table, rowid, rows_per_range)
    return [Condition(f"{rowid} BETWEEN ? AND ?", bounds) for bounds in ranges]


def _split_rowid_ranges(
    connection: sqlite3.Connection, table: str, rowid: str, rows_per_range: int
) -> list[tuple[int, int]]:
    """Repeatedly bisect the widest range, trimming each half to its min and max rowid in two seeks."""

    def trim_range(low: int, high: int) -> tuple[int, int, int]:
        query_suffix = f"({rowid}) FROM {quote(table)} WHERE {rowid} BETWEEN ? AND ?"
        first, last = (
            connection.execute(
                f"SELECT {agg_func}{query_suffix}", (low, high)
            ).fetchone()[0]
            or 0
            for agg_func in ("min", "max")
        )
        return first - last, first, last

    size_query = (
        "SELECT page_count * page_size FROM pragma_page_count, pragma_page_size"
    )
    max_rows = connection.execute(size_query).fetchone()[0] // MIN_ROW_BYTES
    range_heap = [trim_range(-(2**63), 2**63 - 1)]
    while (
        -range_heap[0][0] >= rows_per_range
        and len(range_heap) * rows_per_range < max_rows
    ):
        _, first, last = heapq.heappop(range_heap)
        midpoint = (first + last) // 2
        heapq.heappush(range_heap, trim_range(first, midpoint))
        heapq.heappush(range_heap, trim_range(midpoint + 1, last))
    return sorted((first, last) for _, first, last in range_heap)


def _split_primary_key_ranges(
    connection: sqlite3.Connection,
    table: str,
    key_columns: list[str],
    rows_per_range: int,
) -> list[Condition]:
    """Split a WITHOUT ROWID table using keyset pagination, since its keys cannot be bisected."""
    key = ", ".join(map(quote, key_columns))
    placeholders = ", ".join("?" * len(key_columns))
    ranges, start, lower_bound_sql = [], (), "TRUE"
    while True:
        query = (
            f"SELECT {key} FROM {quote(table)} WHERE {lower_bound_sql} ORDER BY {key}"
        )
        end = connection.execute(
            f"{query} LIMIT 1 OFFSET ?", (*start, rows_per_range)
        ).fetchone()
        if end is None:
            return [*ranges, Condition(lower_bound_sql, start)]
        ranges.append(
            Condition(
                f"{lower_bound_sql} AND ({key}) < ({placeholders})", (*start, *end)
            )
        )
        start = end
        lower_bound_sql = f"({key}) >= ({placeholders})"
