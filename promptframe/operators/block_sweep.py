"""Block nested-loop join that scores queries against many candidate blocks without a shuffle to each.

Both sides are materialized once, with each block serialized into a single row. A task holds one
query block, streams a strip (a coalesced partition) of candidate blocks, and emits only the top
``k`` hits per query. Shuffle and write volume therefore scale with the size of the two tables
rather than with the number of block pairs.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from promptframe.operators.block_search import (
    TASKS_PER_CORE,
    Vectors,
    build_hit_schema,
    merge_hits,
)
from promptframe.operators.cell_bounds import CellScorer
from promptframe.session import limit_arrow_batch_size
from promptframe.workspace import materialize

# Each strip shuffles a query's top hits once, so the strip count must not grow with the candidates.
NUM_STRIPS = 8


@dataclass(frozen=True)
class BlockSweep:
    """Searches candidates with ``_block`` IDs in ``[0, blocks)``, serializing them on first use."""

    candidates: Vectors
    blocks: int
    block_rows: int

    def run(
        self,
        queries: Vectors,
        scorer: CellScorer,
        order: Column,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the key, ``passthrough_cols`` and ``hits`` for each query with at least one hit.

        Queries are range-partitioned into blocks by ``order``. Each block is scored only against
        the candidate blocks that at least one of its queries needs to search.
        """
        spark = queries.rows.sparkSession
        schema = self._schema(queries, passthrough_cols)
        num_query_blocks = math.ceil(queries.rows.count() / self.block_rows)
        arrow_schema = to_arrow_schema(schema)
        if num_query_blocks == 0:
            return spark.createDataFrame(arrow_schema.empty_table(), schema)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(*batch.columns):
                    yield from scorer.score(
                        *map(_deserialize_rows, pair), arrow_schema
                    ).to_batches()

        num_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        join_condition = F.array_contains("_blocks", F.col("_block"))
        with limit_arrow_batch_size(spark):
            partitioned_df = queries.rows.repartitionByRange(
                num_query_blocks, order, queries.key
            )
            query_blocks_df = _serialize_partitions(partitioned_df, scorer.blocks_due)
            strips_df = self._stored.coalesce(
                max(NUM_STRIPS, math.ceil(num_tasks / num_query_blocks))
            )
            # This join needs no shuffle: each task buffers a right partition and streams a left one.
            pairs_df = strips_df.join(
                query_blocks_df.hint("shuffle_replicate_nl"), join_condition
            )
            hits_df = pairs_df.select("_rows", "_candidates").mapInArrow(
                score_batches, schema
            )
            return materialize(
                merge_hits(hits_df.where("size(hits) > 0"), [queries.key], scorer.k)
            )

    @cached_property
    def _stored(self) -> DataFrame:
        partitioned_df = self.candidates.rows.repartitionById(
            self.blocks, F.col("_block").cast("int")
        )
        serialized_df = _serialize_partitions(
            partitioned_df, lambda rows: np.unique(rows["_block"].to_numpy())
        )
        return serialized_df.selectExpr("_blocks[0] AS _block", "_rows AS _candidates")

    def _schema(self, queries: Vectors, passthrough_cols: Sequence[str]) -> StructType:
        df = self.candidates.rows
        key = self.candidates.key
        hit_schema = build_hit_schema(
            df.select(key, *df.drop(key, self.candidates.vector, "_block").columns)
        )
        query_schema = queries.rows.select(queries.key, *passthrough_cols).schema
        return StructType(
            [*query_schema, StructField("hits", ArrayType(hit_schema))]
        ).toNullable()


def _serialize_partitions(
    rows: DataFrame, get_block_ids: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Materialize each partition as one row of block IDs (``_blocks``) and IPC bytes (``_rows``)."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered := list(batches)):
            return
        table = pa.Table.from_batches(buffered).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table)
        block_ids = pa.array([get_block_ids(table)], pa.list_(pa.int64()))
        yield pa.record_batch(
            [block_ids, [sink.getvalue().to_pybytes()]], ["_blocks", "_rows"]
        )

    return materialize(
        rows.mapInArrow(serialize, "_blocks array<bigint>, _rows binary")
    )


def _deserialize_rows(rows: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()
