"""Incremental Parquet tables written in numbered steps with exactly-once semantics.

Each step is written to its own partition folder and is committed only when the write completes. Rewriting a
committed step is a no-op and rewriting an incomplete one overwrites it, which gives a ``foreachBatch``
sink the idempotency it needs to recover from a restart. Committed steps are immutable.

Batch IDs are only meaningful within one checkpoint. A table is therefore owned by the first stream that
uses it, and a stream with a different checkpoint fails instead of having its batches silently skipped.
"""

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from itertools import batched, count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.functions.sql import literal_list
from earlywarn.operators.recency import RecencyWindow, get_latest_rows
from earlywarn.operators.reshape import create_local_table
from earlywarn.sources.schemas import to_ddl
from earlywarn.sources.storage import (
    claim_folder,
    list_complete_tables,
    is_write_complete,
    resolve_hadoop_path,
    write_table,
)

STEP = "step"
KEY_HASH = "key_hash"
SNAPSHOT_INTERVAL = 16

# Parquet skips pages whose min/max range contains no requested hash, so a lookup reads this many rows per key.
PAGE_ROWS = 64

# Maximum number of IN lists that a lookup pushes down to the scan. Spark pushes down the individual values of a
# list only if its length is within the threshold setting below.
MAX_KEY_LISTS = 200
IN_FILTER_THRESHOLD_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


class AppendTable:
    """An append-only table. If ``schema`` is omitted, it is inferred from the first appended DataFrame."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.layout = schema
        self._stream: str | None = None
        self._written: set[int] = set()

    def append(self, rows: DataFrame, step: int, **options: str) -> None:
        self.layout = self.layout or dict(rows.dtypes)
        if not self.has(step):
            write_table(rows.selectExpr(*self.layout), self._path(step), **options)
            self._written.add(step)

    def has(self, step: int) -> bool:
        query_id = self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        if query_id and query_id != self._stream:
            claim_folder(
                self.spark, self.folder, f"the checkpoint of stream {query_id}"
            )
            self._stream = query_id
        return is_write_complete(self.spark, self._path(step))

    def steps(self) -> list[int]:
        folders = list_complete_tables(self.spark, f"{self.folder}/{STEP}=*")
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def count_steps(self) -> int:
        """Count steps by exponential search, avoiding a directory listing. Steps must be contiguous from 0."""
        upper_bound = next(
            bound
            for bound in (1 << power for power in count())
            if not self.has(bound - 1)
        )
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda step: not self.has(step),
        )

    def read(self, steps: Iterable[int] | None = None) -> DataFrame:
        """Read the given steps, or all committed steps by default."""
        return self.read_numbered(self.steps() if steps is None else steps).drop(STEP)

    def read_numbered(self, steps: Iterable[int]) -> DataFrame:
        """Read the given steps, including the ``step`` column. A range starting at 0 uses partition pruning."""
        ddl = self.layout and to_ddl({**self.layout, STEP: "bigint"})
        if ddl and isinstance(steps, range) and steps.start == 0 < steps.stop:
            return self.spark.read.load(self.folder, "parquet", ddl).filter(
                f"{STEP} < {steps.stop}"
            )
        if paths := [self._path(step) for step in steps]:
            return self.spark.read.load(paths, "parquet", ddl, basePath=self.folder)
        if ddl:
            return create_local_table(self.spark, [], ddl)
        raise ValueError(f"nothing has been written to {self.folder} yet")

    def retire(self, before: int) -> None:
        """Delete the steps below ``before`` that this instance wrote. Steps from earlier runs are kept."""
        for step in [step for step in self._written if step < before]:
            filesystem, path = resolve_hadoop_path(self.spark, self._path(step))
            filesystem.delete(path, True)
            self._written.remove(step)

    def _path(self, step: int) -> str:
        return f"{self.folder}/{STEP}={step}"


class KeyedTable:
    """A versioned merge-on-read table with one current row per key.

    Versions are contiguous from 1; version 0 may hold seed rows. Each version stores only its changed
    rows, except that every ``snapshot_every``-th version is a full snapshot, which bounds the number of
    deltas a reader has to merge. Snapshots are sorted by key hash, so a lookup with pushed-down keys reads
    only the matching pages. Writing a snapshot retires the versions older than the previous snapshot.

    A global sort computes the snapshot twice, because Spark first samples it for range partitioning. If
    ``snapshot_files`` is set, each file covers an equal hash range instead and the snapshot is computed once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: Mapping[str, str],
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
        snapshot_files: int | None = None,
        page_rows: int = PAGE_ROWS,
    ):
        self.log = AppendTable(spark, folder, {**schema, KEY_HASH: "bigint"})
        self.columns = list(schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.snapshot_files = snapshot_files
        self.page_rows = page_rows
        self._hash = F.xxhash64(*(F.col(key).cast(schema[key]) for key in keys))
        self._last_written: int | None = None

    @classmethod
    def existing(cls, spark: SparkSession, folder: str, keys: Sequence[str]) -> Self:
        """Open an existing table, inferring its schema from the files."""
        log = AppendTable(spark, folder)
        return cls(
            spark, folder, dict(log.read(log.steps()[-1:]).drop(KEY_HASH).dtypes), keys
        )

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Insert or replace the rows in ``changes_df``, which must have one row per key."""
        if self.has(version):
            return
        if version > 1 and not self.log.has(version - 1):
            raise ValueError(
                f"version {version} of {self.log.folder} must follow {version - 1}"
            )
        if version % self.snapshot_every:
            self.log.append(changes_df.withColumn(KEY_HASH, self._hash), version)
        else:
            self._snapshot(changes_df, version)
        self._last_written = version

    def has(self, version: int) -> bool:
        """Return whether ``version`` has been applied, even if it has since been retired."""
        return self.log.has(version) or version < (
            self._last_written or self.latest_version()
        )

    def is_new(self) -> bool:
        return not self.log.steps()

    def latest_version(self) -> int:
        return max(self.log.steps(), default=0)

    def read(
        self,
        version: int | None = None,
        among: DataFrame | None = None,
        few: bool = False,
    ) -> DataFrame:
        """Read the table at ``version`` (the latest by default), optionally filtered to the keys in ``among``.

        Set ``few`` if the key set is small, to broadcast it and drop non-matching rows without a shuffle.
        """
        version = self.latest_version() if version is None else version
        snapshot_version = version - version % self.snapshot_every
        has_snapshot = snapshot_version > 0 or self.log.has(0)
        df = self.log.read_numbered(range(snapshot_version + 1, version + 1))
        if has_snapshot:
            snapshot_df = self.log.read_numbered([snapshot_version])
            df = df.unionByName(
                snapshot_df
                if among is None
                else snapshot_df.filter(self._key_filter(among))
            )
        if among is not None:
            keys_df = among.select(self.keys).distinct()
            df = df.join(
                F.broadcast(keys_df) if few else keys_df, self.keys, "left_semi"
            )
        if version - snapshot_version + has_snapshot > 1:
            df = get_latest_rows(df, self.keys, RecencyWindow(rows=1, time=STEP))
        return df.selectExpr(*self.columns)

    def _snapshot(self, df: DataFrame, version: int) -> None:
        if version > 0:
            unchanged_df = self.read(version - 1).join(df, self.keys, "left_anti")
            df = unchanged_df.unionByName(df.select(unchanged_df.columns))
        parquet_options = {
            "parquet.page.row.count.limit": str(self.page_rows),
            f"parquet.enable.dictionary#{KEY_HASH}": "false",
        }
        self.log.append(
            self._ordered(df.withColumn(KEY_HASH, self._hash)),
            version,
            **parquet_options,
        )
        self.log.retire(before=version - self.snapshot_every)

    def _ordered(self, hashed_df: DataFrame) -> DataFrame:
        if self.snapshot_files is None:
            return hashed_df.orderBy(KEY_HASH)
        partition_id = F.expr(
            f"int(shiftright((shiftright({KEY_HASH}, 32) + {2**31}) * {self.snapshot_files}, 32))"
        )
        return hashed_df.repartitionById(
            self.snapshot_files, partition_id
        ).sortWithinPartitions(KEY_HASH)

    def _key_filter(self, among: DataFrame) -> str:
        """Build a pushdown predicate on the key hashes of ``among``, or ``true`` if there are too many keys."""
        in_filter_threshold = max(
            int(self.log.spark.conf.get(IN_FILTER_THRESHOLD_SETTING)), 1
        )
        max_keys = MAX_KEY_LISTS * in_filter_threshold
        hashes = sorted(
            value for (value,) in among.select(self._hash).distinct().take(max_keys + 1)
        )
        if len(hashes) > max_keys:
            return "true"
        predicates = [
            f"{KEY_HASH} IN ({literal_list(values)})"
            for values in batched(hashes, in_filter_threshold)
        ] or ["false"]
        # Combine pairwise into a balanced tree; a linear OR chain would nest too deeply for the planner.
        while len(predicates) > 1:
            predicates = [f"({' OR '.join(pair)})" for pair in batched(predicates, 2)]
        return predicates[0]
