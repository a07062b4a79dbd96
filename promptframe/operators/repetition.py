"""Run model inference in multiple passes: iteratively until each row is done, or batch by batch."""

import itertools
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promptframe.operators.inference import RecordedModel
from promptframe.operators.relational import add_row_numbers, get_page_number, union_all
from promptframe.workspace import materialize, new_work_dir

logger = logging.getLogger(__name__)

RoundFunction = Callable[[DataFrame], DataFrame]


def instalments(rows: DataFrame, key: str, count: int) -> Iterator[DataFrame]:
    """Yield ``count`` batches, hash-partitioned on disk by ``key`` so each scans only its files."""
    if count < 2:
        yield from [rows] * count
        return
    spark = rows.sparkSession
    path = new_work_dir(rows.sparkSession, "instalments")
    batched_df = rows.withColumn("_instalment", F.pmod(F.xxhash64(key), F.lit(count)))
    batched_df.hint("rebalance", "_instalment").write.partitionBy(
        "_instalment"
    ).parquet(path)
    stored_df = spark.read.schema(batched_df.schema).parquet(path)
    for batch_id in range(count):
        logger.info("Instalment %d of %d", batch_id + 1, count)
        yield stored_df.filter(F.col("_instalment") == batch_id).drop("_instalment")


def iterate_until_done(
    rows: DataFrame, run_round: RoundFunction, max_rounds: int | None
) -> DataFrame:
    """Apply ``run_round`` to the pending rows until none remain, and return all rows.

    ``run_round`` receives the pending rows with 1-based ``step`` and ``round_no`` columns, and
    returns them updated, with a boolean ``done``. Each step processes a row once and is
    materialized before the next, so finished rows are never resubmitted. In the result,
    ``round_no`` is each row's last round.

    Args:
        max_rounds: Maximum number of steps before giving up on the remaining rows. If None,
            ``run_round`` must eventually mark every row as done, as it does when a
            :class:`ReplayedRounds` log is exhausted.
    """
    columns = [*rows.columns, "round_no"]
    pending_df = rows.withColumn("round_no", F.lit(0))
    finished_dfs = []
    for step in itertools.islice(itertools.count(1), max_rounds):
        logger.info("Asking about the pending rows, step %d", step)
        updated_df = run_round(
            pending_df.withColumns(
                {"step": F.lit(step), "round_no": F.col("round_no") + 1}
            )
        )
        stored_df = materialize(updated_df.select(*columns, "done"))
        finished_dfs.append(stored_df.filter("done").drop("done"))
        pending_df = stored_df.filter("NOT done").drop("done")
        if pending_df.isEmpty():
            break
    return union_all([*finished_dfs, pending_df])


@dataclass(frozen=True)
class ReplayedRounds(RecordedModel):
    """Replays logged replies for :func:`iterate_until_done`, skipping rounds with no new values.

    ``round_no`` advances past the skipped rounds, so the result matches a full replay, while a
    row with a large share of the log still takes few steps.
    """

    @classmethod
    def of(cls, log: DataFrame, keys: Sequence[str], news: Column) -> "ReplayedRounds":
        """Build a replay from each key's last round and the rounds where a value first appears.

        ``log`` must contain ``keys``, ``round_no`` and ``reply``. ``news`` is an array column of
        the values to track in each reply.
        """
        log = materialize(log.select(*keys, "round_no", "reply"))
        occurrences = log.select(*keys, "round_no", F.explode(news).alias("news"))
        first_seen = occurrences.groupBy(*keys, "news").agg(
            F.min("round_no").alias("round_no")
        )
        last_rounds = log.groupBy(*keys).agg(F.max("round_no"))
        replay_df = log.join(
            first_seen.drop("news").union(last_rounds), [*keys, "round_no"], "left_semi"
        )
        steps_df = add_row_numbers(
            replay_df, keys, ["round_no"], get_page_number("round_no"), "step"
        )
        return cls(materialize(steps_df), on=[*keys, "step"], overrides=["round_no"])
