"""Upserts and deletes on plain Parquet folders."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stepfree import storage

# Bucket count for tables keyed by page. It is part of the storage layout once a table is written.
PAGE_BUCKETS = 32


@dataclass(frozen=True)
class KeyedTable:
    """A versioned, single-writer table with one row per key.

    Each 'LAST-FIRST' folder holds the rows changed in that version range, hashed into ``buckets``
    and sorted by the first key column. A folder is visible only once it has a _SUCCESS marker, so
    an interrupted write leaves the table unchanged. Once there are ``max_folders`` live folders, a
    write also compacts the newest ones, stopping at a folder larger than all newer ones combined.
    Most of the data is therefore rewritten only when it doubles in size.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: tuple[str, ...]
    buckets: int = 1
    max_folders: int = 8
    _written: set[str] = field(default_factory=set, init=False)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching`` on the first key column.

        With ``matching``, the scan is pruned to those keys' buckets and to row groups in their range.
        """
        log_df = self._log(self._live())
        join_key = self.keys[0]
        if matching is not None:
            buckets, min_key, max_key = matching.agg(
                F.collect_set(self._bucket()), F.min(join_key), F.max(join_key)
            ).first()
            log_df = log_df.filter(
                F.col("bucket").isin(buckets)
                & F.col(join_key).between(min_key, max_key)
            )
            log_df = log_df.join(matching, join_key, "left_semi")
        return self._newest(log_df).filter(~F.col("deleted")).select(self._columns())

    def next_version(self) -> int:
        live_folders = self._live()
        return _parse_version_range(live_folders[0])[0] + 1 if live_folders else 0

    def apply(self, changes: DataFrame) -> None:
        """Upsert one row per key, or delete it where the ``deleted`` column is true."""
        live_folders, num_to_compact = self._live(), 0
        if len(live_folders) >= self.max_folders:
            sizes = [
                storage.size(self.spark, f"{self.folder}/{name}")
                for name in live_folders
            ]
            num_to_compact = 2
            while num_to_compact < len(live_folders) and sizes[num_to_compact] <= sum(
                sizes[:num_to_compact]
            ):
                num_to_compact += 1
        self._write(changes, taken_in=live_folders[:num_to_compact])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, is_whole=True)

    def replaced_folders(self) -> list[str]:
        """List the folders that are no longer read. Those from earlier runs need manual cleanup."""
        return sorted(
            set(storage.list_child_names(self.spark, self.folder)) - set(self._live())
        )

    def _write(
        self, df: DataFrame, taken_in: Sequence[str] = (), is_whole: bool = False
    ) -> None:
        # Superseded folders are deleted one write later, so in-flight readers have time to finish.
        for name in self._written.intersection(self.replaced_folders()):
            storage.remove(self.spark, f"{self.folder}/{name}")
            self._written.remove(name)
        version = self.next_version()
        first_version = (
            0
            if is_whole
            else min(
                (_parse_version_range(name)[1] for name in taken_in), default=version
            )
        )
        is_deleted = F.col("deleted") if "deleted" in df.columns else F.lit(False)
        metadata_columns = {
            "deleted": is_deleted,
            "version": F.lit(version).cast("bigint"),
            "bucket": self._bucket(),
        }
        entries = df.withColumns(metadata_columns).select(
            *self._columns(), *metadata_columns
        )
        if taken_in:
            entries = self._newest(self._log(taken_in).unionByName(entries))
        if first_version == 0:
            entries = entries.filter(~F.col("deleted"))
        name = f"{version:010d}-{first_version:010d}"
        sorted_df = entries.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        sorted_df.write.partitionBy("bucket").parquet(
            f"{self.folder}/{name}", mode="overwrite"
        )
        self._written.add(name)

    def _live(self) -> list[str]:
        """List the committed folders that have not been superseded, newest first."""
        live_folders = []
        for name in sorted(
            storage.list_child_names(self.spark, self.folder), reverse=True
        ):
            is_needed = (
                not live_folders
                or _parse_version_range(name)[0]
                < _parse_version_range(live_folders[-1])[1]
            )
            if is_needed and storage.exists(
                self.spark, f"{self.folder}/{name}/_SUCCESS"
            ):
                live_folders.append(name)
        return live_folders

    def _log(self, folder_names: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, deleted boolean, version bigint, bucket int"
        )
        dfs = [reader.parquet(f"{self.folder}/{name}") for name in folder_names]
        return reduce(DataFrame.union, dfs) if dfs else reader.parquet()

    def _newest(self, log_df: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("version"))
        )
        return log_df.withColumn("age", version_rank).filter("age = 1").drop("age")

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col(self.keys[0]).cast("string")), self.buckets
        ).cast("int")

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


def _parse_version_range(folder_name: str) -> list[int]:
    """Parse a folder name into its last and first version."""
    return [int(version) for version in folder_name.split("-")]
