"""The version history of a keyed table, stored as a change data feed.

The first version records every row as an insert. Each later version is diffed against the stored
row digests of the previous one, so the cost scales with the table size, not the history length.
A log never mixes embedders or schemas: changing either one restarts it.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promptframe.operators.changes import apply_changes, diff_versions
from promptframe.operators.relational import filter_by_keys
from promptframe.sources.batch_tables import BatchTable
from promptframe.sources.row_digests import StoredDigests
from promptframe.workspace import create_marker_file, materialize

FEED_COLUMNS = ("change_type", "commit_version", "commit_timestamp")
# Table properties that identify the vector space. Vectors are only comparable within one space.
VECTOR_SPACE_KEYS = ("embedder", "dimension")
# Suffix of a sibling directory with one empty marker file per committed batch, to notify streams.
COMMITS_SUFFIX = "_commits"
END_MARKER = "ended"


@dataclass(frozen=True)
class StagedVersion:
    """Changes that have been computed and materialized, but not yet committed to the log."""

    changes: DataFrame
    digests: StoredDigests


class ChangeLog:
    """A :class:`BatchTable` with one batch per version. Concurrent writers are unsupported."""

    def __init__(self, spark: SparkSession, name: str):
        """Open an existing log."""
        self.spark = spark
        self.table = BatchTable(spark, name)
        self.key = self.table.properties["key"]
        self.first_version = int(self.table.properties.get("first_version", 0))
        self.space = get_vector_space(self.table.properties)

    @classmethod
    def start(
        cls,
        df: DataFrame,
        name: str,
        key: str,
        vector_space: Mapping[str, str],
        fingerprint: str | None,
        version: int = 0,
    ) -> Self:
        """Create or replace log ``name`` with ``df`` as its first version. Keys must be unique."""
        inserts_df = _add_commit_metadata(
            df.withColumn("change_type", F.lit("insert")), version
        )
        properties = {"key": key, "first_version": str(version), **vector_space}
        table = BatchTable.replace(inserts_df, name, **properties)
        log = cls(df.sparkSession, table.name)
        log._note(log._digest(log.first_rows()), version, fingerprint)
        return log

    @property
    def version(self) -> int:
        """The latest version number."""
        return self.first_version + self.table.batches()[-1].number - 1

    def holds(self, fingerprint: str | None) -> bool:
        """Return whether the latest version was captured from the write with this fingerprint."""
        return bool(fingerprint) and self._noted("stamp") == fingerprint

    def first_rows(self) -> DataFrame:
        """Return a snapshot of the table as of the log's first version."""
        return self.table.read_range(1, 1).drop(*FEED_COLUMNS)

    def since(self, version: int) -> DataFrame:
        """Return the changes after ``version``, without scanning earlier batches."""
        return self.table.read_range(version - self.first_version + 2)

    def continues_with(self, df: DataFrame, vector_space: Mapping[str, str]) -> bool:
        """Return whether the log is active and matches the schema and any given vector space keys."""
        if END_MARKER in self.table.properties:
            return False
        log_dtypes = [
            (field.name, field.dataType.simpleString()) for field in self.table.schema
        ]
        return (
            df.dtypes == log_dtypes[: -len(FEED_COLUMNS)]
            and vector_space.items() <= self.space.items()
        )

    def restart(
        self, df: DataFrame, vector_space: Mapping[str, str], fingerprint: str | None
    ) -> Self:
        """End this log and return a new one that starts with ``df`` as the next version."""
        self.table.annotate(**{END_MARKER: "true"})
        self._mark(END_MARKER)
        vector_space = {**self.space, **vector_space}
        return self.start(
            df, self.table.name, self.key, vector_space, fingerprint, self.version + 1
        )

    def compare(
        self,
        df: DataFrame,
        previous_df: DataFrame | None = None,
        preimages: bool = True,
    ) -> StagedVersion:
        """Compute the changes from the latest version to ``df`` without modifying the log.

        Args:
            previous_df: The latest version's rows, if still available. Otherwise the old
                values of the changed keys are looked up by scanning the whole log.
            preimages: If False, old values are omitted and a delete contains only its key.

        Raises:
            ValueError: If a key is null or duplicated.
        """
        digests = self._digest(df)
        changed_df = materialize(self._newest_digests().changed_keys(digests))
        if invalid_row := changed_df.filter("key IS NULL OR after > 1").first():
            reason = f"{invalid_row.after} rows have {invalid_row.key}"
            raise ValueError(f"{self.key} must be unique and not null, but {reason}")
        keys_df = changed_df.select(F.col("key").alias(self.key))
        new_df = filter_by_keys(df, keys_df)
        if not preimages:
            return StagedVersion(
                materialize(_without_preimages(changed_df, new_df, self.key)), digests
            )
        if previous_df is None:
            old_df = apply_changes(
                new_df.limit(0), filter_by_keys(self.table.read(), keys_df), self.key
            )
        else:
            old_df = filter_by_keys(previous_df, keys_df)
        return StagedVersion(
            materialize(diff_versions(old_df, new_df, self.key)), digests
        )

    def commit(self, staged: StagedVersion, fingerprint: str | None) -> None:
        """Append the result of :meth:`compare` as the next version, even if it is empty."""
        version = self.version + 1
        self.table.append(_add_commit_metadata(staged.changes, version))
        self._note(staged.digests, version, fingerprint)

    def _digest(self, df: DataFrame) -> StoredDigests:
        digests_dir = (
            f"{self.table.properties['batch_folder']}_digests/{uuid.uuid4().hex}"
        )
        return StoredDigests.write(df, self.key, digests_dir)

    def _newest_digests(self) -> StoredDigests:
        if digests_dir := self._noted("digests"):
            return StoredDigests(self.spark, digests_dir, self.table.schema[self.key])
        # A job stopped after committing a version but before recording its digests, so rebuild them.
        return self._digest(
            apply_changes(self.first_rows().limit(0), self.table.read(), self.key)
        )

    def _note(
        self, digests: StoredDigests, version: int, fingerprint: str | None
    ) -> None:
        last_recorded_version = int(
            self.table.properties.get("noted_version", self.first_version - 1)
        )
        for batch in self.table.batches()[
            last_recorded_version + 1 - self.first_version :
        ]:
            self._mark(str(batch))
        self.table.annotate(
            noted_version=str(version), digests=digests.folder, stamp=fingerprint or ""
        )

    def _mark(self, name: str) -> None:
        create_marker_file(
            self.spark,
            f"{self.table.properties['batch_folder']}{COMMITS_SUFFIX}/{name}",
        )

    def _noted(self, name: str) -> str | None:
        properties = self.table.properties
        return (
            properties.get(name)
            if properties.get("noted_version") == str(self.version)
            else None
        )


def get_vector_space(properties: Mapping[str, str]) -> dict[str, str]:
    """Extract the embedder and dimension from table properties, where present."""
    return {name: properties[name] for name in VECTOR_SPACE_KEYS if name in properties}


def _without_preimages(changed_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    change_type = (
        F.when(F.col("after") == 0, "delete")
        .when(F.col("before") == 0, "insert")
        .otherwise("update_postimage")
    )
    change_types_df = changed_df.select(
        F.col("key").alias(key), change_type.alias("change_type")
    )
    return change_types_df.join(new_df, key, "left")


def _add_commit_metadata(changes_df: DataFrame, version: int) -> DataFrame:
    return changes_df.withColumns(
        {
            "commit_version": F.lit(version).cast("long"),
            "commit_timestamp": F.current_timestamp(),
        }
    )
