"""Test helpers for comparing results and recording model calls."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.models.base import ModelRequest
from promptframe.models.lexical import WordCountEmbedder
from promptframe.models.offline import digest_client

# Make Spark choose the same query plans for a few thousand rows as it would for billions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset, with floats rounded and NaNs treated as equal."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with a view over each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return duckdb.from_arrow(connection.sql(sql).to_arrow_table())


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_duckdb(data_dir, sql)
    assert actual_df.columns == expected.columns
    assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan. Collect ``rows`` first to get the final adaptive plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffled_bytes(rows: DataFrame) -> int:
    """Return the total shuffle bytes written. ``rows`` must already have run with AQE disabled."""

    def sum_shuffle_bytes(node) -> int:
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value() if is_shuffle else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_bytes(rows._jdf.queryExecution().executedPlan())


def with_injected_failure(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that raises an error when evaluated."""
    return rows.repartition(2).where(
        F.assert_true(F.spark_partition_id() < 0, "stop").isNull()
    )


@contextmanager
def stopped_at(owner: object, step: str, call: int = 1) -> Iterator[None]:
    """Patch ``step`` on ``owner`` to raise on its nth call, and assert that the block fails there."""
    original, calls = getattr(owner, step), []

    def fail_on_nth_call(*args, **kwargs):
        calls.append(step)
        if len(calls) == call:
            raise ConnectionAbortedError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionAbortedError):
        patch.setattr(owner, step, fail_on_nth_call)
        yield


def read_valid_vectors(
    data_dir: str, dataset: str, column: str
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return a dataset's rows with valid vectors, sorted by key, and the matrix of those vectors."""
    pdf = pd.read_parquet(f"{data_dir}/{dataset}.parquet")
    is_valid = pdf[column].map(
        lambda v: v is not None and len(v) == 768 and np.isfinite(v).all()
    )
    pdf = pdf[is_valid].sort_values(pdf.columns[0]).reset_index(drop=True)
    return pdf, np.stack(pdf[column]).astype(float)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(1)[:, None] + (right**2).sum(1) - 2 * left @ right.T
    )
    return np.sqrt(squared_distances.clip(0))


def assert_proportional_sample(sample: list, population: list) -> None:
    """Assert that each value's sample frequency roughly matches its population frequency."""
    sample_counts = Counter(sample)
    weights = Counter(population)
    assert sample_counts.keys() <= weights.keys()
    for value, weight in weights.items():
        expected = len(sample) * weight / len(population)
        assert abs(sample_counts[value] - expected) <= 6 * math.sqrt(expected) + 6


@dataclass(frozen=True)
class CallLog:
    """Append-only JSON Lines log of the model calls made by Spark tasks."""

    path: Path

    def add(self, entry: object) -> None:
        with self.path.open("a") as file:
            file.write(json.dumps(entry) + "\n")

    def entries(self) -> list:
        lines = self.path.read_text().splitlines() if self.path.exists() else []
        return [json.loads(line) for line in lines]

    async def client(self, request: ModelRequest) -> str:
        self.add(request._asdict())
        return await digest_client(request)


@dataclass(frozen=True, kw_only=True)
class RecordingEmbedder(WordCountEmbedder):
    log: CallLog

    async def embed(self, texts: list[str]) -> list:
        for text in texts:
            self.log.add(text)
        return await super().embed(texts)


class FailingEmbedder(WordCountEmbedder):
    async def embed(self, texts: list[str]) -> list:
        raise OSError("outage")


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, list | tuple):
        return tuple(map(_to_hashable, value))
    return value
