"""Execute a DataFrame of untrusted SQL statements and persist their results."""

import itertools
import logging
import threading
import uuid
from collections import OrderedDict
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.operators.relational import join_lookup
from promptframe.session import cancel_after, create_arrow_dataframe
from promptframe.sources.query_guard import QueryGuard, summary

logger = logging.getLogger(__name__)

STATEMENTS_IN_FLIGHT = 8
STATEMENTS_PER_CHUNK = 1000
# Capacity of the driver's plan cache. An evicted plan is simply executed again.
REMEMBERED_PLANS = 5000
# Spark stores a row in a single JVM array, and sorting adds BYTES_PER_LINE of overhead per line.
MAX_CELL_BYTES = 2**31 - 2**20
BYTES_PER_LINE = 48

NO_STATEMENT = "There is no statement"

_OUTCOMES_SCHEMA = "_text_id string, statement_id string, failure string"
_ANSWERS_SCHEMA = "cells array<string>, statement_id string"


class PlanCache:
    """LRU cache that maps each query plan to the outcome of the first statement with that plan."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self._lock = threading.Lock()
        self._by_hash: OrderedDict[int, list[tuple[JavaObject, Future]]] = OrderedDict()

    def claim(self, rows: DataFrame, outcome: Future) -> Future:
        """Return the cached outcome of an equivalent plan, or cache and return ``outcome``.

        Applies ``semanticHash`` and ``sameSemantics`` to the optimised plan. The DataFrame methods
        use the analysed plan, in which two WITH clauses never compare equal.
        """
        plan = rows._jdf.queryExecution().optimizedPlan()
        plan_hash = plan.semanticHash()
        with self._lock:
            bucket = self._by_hash.setdefault(plan_hash, [])
            self._by_hash.move_to_end(plan_hash)
            for cached_plan, cached_outcome in bucket:
                if plan.sameResult(cached_plan):
                    return cached_outcome
            bucket.append((plan, outcome))
            if len(self._by_hash) > self.capacity:
                self._by_hash.popitem(last=False)
            return outcome


class StatementRunner:
    """Executes each distinct statement once through a query guard, isolating any failures.

    Statements are deduplicated by query plan, so those that differ only in case, whitespace,
    comments or aliases run once. The guard still validates each SQL text individually.

    Only the driver can submit a query, so the SQL texts are streamed through it in bounded chunks.
    Results never reach the driver: executors write each one to its own directory under ``folder``,
    with the ``cells`` of every row cast to strings.

    Args:
        in_flight: Maximum number of statements that run concurrently.
        time_limit: Timeout in seconds, after which a statement is cancelled and marked as failed.
    """

    def __init__(
        self,
        guard: QueryGuard,
        folder: str,
        in_flight: int = STATEMENTS_IN_FLIGHT,
        time_limit: float | None = None,
    ):
        self.guard, self.spark = guard, guard.spark
        self.in_flight = in_flight
        self.time_limit = time_limit
        self.folder = f"{folder}/{uuid.uuid4().hex}"
        self._plans = PlanCache(REMEMBERED_PLANS)
        self._outcome_folders: list[str] = []
        self._any_answer = False

    def run(self, rows: DataFrame) -> DataFrame:
        """Execute each new ``sql_text``, and add ``statement_id`` and a nullable ``failure``.

        Equivalent statements share the same id.
        """
        keyed_df = rows.withColumn("_text_id", F.sha2(F.trim("sql_text"), 256))
        pending_df = (
            keyed_df.select("_text_id", F.trim("sql_text").alias("statement"))
            .filter(F.isnotnull("statement"))
            .distinct()
            .join(self._outcomes(), "_text_id", "left_anti")
        )
        outcomes = self._run_all(pending_df.toLocalIterator())
        for chunk in itertools.batched(outcomes, STATEMENTS_PER_CHUNK):
            records = [(text_id, *outcome.result()) for text_id, outcome in chunk]
            outcomes_df = create_arrow_dataframe(
                self.spark, records, _OUTCOMES_SCHEMA
            ).coalesce(1)
            # Use a new directory: Spark treats two scans of a path as equal even if files were added.
            folder = f"{self.folder}/outcomes/{uuid.uuid4().hex}"
            outcomes_df.write.parquet(folder)
            self._outcome_folders.append(folder)
        failure = F.when(F.isnull("sql_text"), NO_STATEMENT).otherwise(F.col("failure"))
        executed_df = join_lookup(keyed_df, self._outcomes(), "_text_id")
        return executed_df.withColumn("failure", failure).drop("_text_id")

    def with_answers(self, executed_df: DataFrame) -> DataFrame:
        """Add ``answered``, ``result_rows``, ``result`` and ``result_path`` to executed rows.

        ``result`` holds the full query result as sorted lines, with each row's cells joined by '|'.
        A result that exceeds Spark's cell size limit is reported in ``failure``; its rows can still
        be read from ``result_path``.
        """
        lines = self._answers().groupBy(
            "statement_id", F.array_join("cells", "|", "NULL").alias("line")
        )
        lines = lines.agg(F.count("*").alias("times"))
        size_bytes = F.sum(
            (F.octet_length("line") + 1) * F.col("times") + BYTES_PER_LINE
        )
        sizes = lines.groupBy("statement_id").agg(
            F.sum("times").alias("result_rows"),
            (size_bytes <= MAX_CELL_BYTES).alias("fits"),
        )
        duplicate_lines = F.repeat(F.concat(F.lit("\n"), "line"), F.col("times") - 1)
        sorted_lines = F.sort_array(F.collect_list(F.array("line", duplicate_lines)))
        text = F.array_join(
            F.transform(sorted_lines, lambda parts: F.array_join(parts, "")), "\n"
        )
        lines_within_limit = join_lookup(
            lines, sizes.filter("fits"), "statement_id", "left_semi"
        )
        texts = lines_within_limit.groupBy("statement_id").agg(text.alias("result"))
        size_error = F.when(~F.col("fits"), "The answer is too large for one cell")
        succeeded = F.isnull(F.coalesce("failure", size_error))
        is_empty = F.isnull("result_rows")
        path = F.concat(F.lit(self._answer_folder("")), "statement_id")
        result_columns = {
            "failure": F.coalesce("failure", size_error),
            "answered": succeeded,
            "result_rows": F.when(succeeded, F.coalesce("result_rows", F.lit(0))),
            "result": F.when(
                succeeded, F.when(is_empty, "").otherwise(F.col("result"))
            ),
            "result_path": F.when(F.isnull("failure"), path),
        }
        results = sizes.join(texts, "statement_id", "left")
        return (
            join_lookup(executed_df, results, "statement_id")
            .withColumns(result_columns)
            .drop("statement_id", "fits")
        )

    def answer_digests(self) -> DataFrame:
        """Return a row-order-independent ``digest`` per ``statement_id`` with a non-empty result."""
        hashed_df = self._answers().withColumn("hash", F.sha2(F.to_json("cells"), 256))
        parts = (F.conv(F.substring("hash", start, 15), 16, 10) for start in (1, 16))
        sums = (F.sum(part.cast("decimal(28, 0)")) for part in parts)
        return hashed_df.groupBy("statement_id").agg(F.array(*sums).alias("digest"))

    def _run_all(
        self, statements: Iterable[Sequence[str]]
    ) -> Iterator[tuple[str, Future]]:
        """Submit the next statement as soon as one finishes, so a slow one never blocks the rest."""
        running = set()
        with ThreadPoolExecutor(self.in_flight) as pool:
            for statement in statements:
                if len(running) >= self.in_flight:
                    done, running = wait(running, return_when=FIRST_COMPLETED)
                    yield from (future.result() for future in done)
                running.add(pool.submit(self._run_one, statement))
            yield from (future.result() for future in running)

    def _run_one(self, statement: Sequence[str]) -> tuple[str, Future]:
        """Execute a statement and return its text id and a future of ``(statement_id, failure)``.

        If an equivalent statement is already running, its future is returned without blocking.
        """
        (text_id, sql_text), outcome = statement, Future()
        try:
            df = self.guard.query(sql_text)
            df = df.toDF(*(f"cell_{i}" for i in range(len(df.columns))))
            cells = F.array(
                *(F.col(column).cast("string") for column in df.columns)
            ).alias("cells")
            result_df = df.select(cells)
            if (cached_outcome := self._plans.claim(result_df, outcome)) is not outcome:
                return text_id, cached_outcome
            with cancel_after(self.spark, self.time_limit):
                result_df.write.parquet(self._answer_folder(text_id))
        except Exception as error:
            logger.info("Statement %s failed", text_id, exc_info=True)
            outcome.set_result((text_id, summary(error)))
        else:
            self._any_answer = True
            outcome.set_result((text_id, None))
        return text_id, outcome

    def _answer_folder(self, statement_id: str) -> str:
        return f"{self.folder}/answers/statement_id={statement_id}"

    def _answers(self) -> DataFrame:
        return self._read(
            [f"{self.folder}/answers"] if self._any_answer else [], _ANSWERS_SCHEMA
        )

    def _outcomes(self) -> DataFrame:
        return self._read(self._outcome_folders, _OUTCOMES_SCHEMA)

    def _read(self, paths: Sequence[str], schema: str) -> DataFrame:
        if not paths:
            return create_arrow_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)
