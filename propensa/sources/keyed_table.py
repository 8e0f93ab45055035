"""A plain Parquet table with atomic, crash-safe merges by key."""

import json
from bisect import bisect
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from propensa.runtime import collect_distinct_values, create_local_df, materialize
from propensa.sources.files import HadoopFileSystem, escape_glob
from propensa.sources.sinks import partition_overwrite_writer

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Partition value used for unpartitioned tables.
_SINGLE_PARTITION = "all"


def row_block() -> Column:
    """Return a partition column for tables keyed by ``row_id``; rows loaded together share one of 256 blocks."""
    return expr("int(pmod(shiftright(row_id, 24), 256)) AS row_block")


class _Commit(NamedTuple):
    """A table snapshot: the active side of each partition and the ID of the last applied change."""

    number: int
    sides: dict[str, int]
    change_id: int


@dataclass(frozen=True)
class KeyedTable:
    """A table under ``path`` with one row per ``key``; a merge writes only the affected partitions, once each.

    Partitions are double-buffered: each has two folders (*sides*), and the latest entry in the commit log
    records which is active. A merge reads the active sides, overwrites the inactive ones and then commits,
    so an interrupted merge is applied either fully or not at all. Concurrent writers are not supported.
    A DataFrame returned by ``read`` remains valid through one subsequent merge.

    The ``partition_by`` column must contain non-null integers or dates.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    partition_by: str | None = None

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all or the given partitions; empty before the first merge. Raises if committed data is missing."""
        sides = self._last_commit().sides
        return self._rows(sides, sides if partitions is None else map(str, partitions))

    def upsert(self, df: DataFrame, change_id: int | None = None) -> None:
        """Insert the rows, replacing existing rows with the same key."""

        def replace_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return existing_df.join(
                incoming_df, list(self.key), "left_anti"
            ).unionByName(incoming_df)

        self.merge(df, replace_by_key, change_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        change_id: int | None = None,
    ) -> None:
        """Commit ``merge_fn(existing_df, changes_df)``, skipping any ``change_id`` at or below the last one applied."""
        last_commit = self._last_commit()
        if change_id is not None and change_id <= last_commit.change_id:
            # A stream commits its state only when the micro-batch is evaluated, so evaluate replayed batches too.
            changes_df.write.mode("overwrite").format("noop").save()
            return
        partition_col, affected_partitions = lit(_SINGLE_PARTITION), [_SINGLE_PARTITION]
        if self.partition_by:
            changes_df = materialize(changes_df)
            partition_col = col(self.partition_by).cast("string")
            affected_partitions = [
                *map(str, collect_distinct_values(changes_df, self.partition_by))
            ]

        inactive_sides = {
            name: 1 - last_commit.sides.get(name, 1) for name in affected_partitions
        }
        stale_files = {
            name: self._files(name, side) for name, side in inactive_sides.items()
        }
        side_col = partition_col.isin(
            [name for name in inactive_sides if inactive_sides[name]]
        ).cast("int")
        merged_df = merge_fn(
            self._rows(last_commit.sides, affected_partitions), changes_df
        )
        partition_overwrite_writer(
            merged_df.withColumns({"_part": partition_col, "_side": side_col}),
            "_part",
            "_side",
        ).parquet(self.path)

        # Dynamic overwrite skips a side with no output rows, so unchanged files mean the partition is now empty.
        written_sides = {
            name: side
            for name, side in inactive_sides.items()
            if self._files(name, side) != stale_files[name]
        }
        sides = {
            name: side
            for name, side in last_commit.sides.items()
            if name not in inactive_sides
        } | written_sides
        commit = _Commit(
            last_commit.number + 1,
            sides,
            last_commit.change_id if change_id is None else change_id,
        )
        HadoopFileSystem(self.spark).create_text(
            self._commit_file(commit.number), json.dumps(commit._asdict())
        )

    def _rows(self, sides: Mapping[str, int], partitions: Iterable[str]) -> DataFrame:
        locations = [(name, sides[name]) for name in partitions if name in sides]
        if missing_paths := [
            self._folder(*location)
            for location in locations
            if not self._files(*location)
        ]:
            raise FileNotFoundError(f"The table has lost its data in {missing_paths}")
        if not locations:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(escape_glob(self._folder(*location)) for location in locations)
        )

    def _last_commit(self) -> _Commit:
        """Find the latest commit by exponential search; commits are consecutive from 1, so no listing is needed."""
        fs, upper_bound = HadoopFileSystem(self.spark), 1
        while fs.exists(self._commit_file(upper_bound)):
            upper_bound *= 2
        number = bisect(
            range(1, upper_bound),
            False,
            key=lambda number: not fs.exists(self._commit_file(number)),
        )
        return (
            _Commit(**json.loads(fs.read_text(self._commit_file(number))))
            if number
            else _Commit(0, {}, -1)
        )

    def _files(self, partition: str, side: int) -> set[str]:
        return {
            entry.name
            for entry in HadoopFileSystem(self.spark).entries(
                self._folder(partition, side), "*.parquet"
            )
        }

    def _folder(self, partition: str, side: int) -> str:
        return f"{self.path}/_part={partition}/_side={side}"

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/_commits/{number}.json"
