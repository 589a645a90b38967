"""An incremental index of line document frequencies, stored as LSM-style sorted runs.

Each batch is written as a level-0 run. Every ``fan_out`` runs at one level are compacted into a single run at
the next, so the run count grows logarithmically. Runs are bucketed and sorted by line hash, so a batch can be
sort-merge joined to them without shuffling stored entries, which are only rewritten during compaction.

Runs are immutable and become visible once fully written, so an interrupted job is safe to retry. A run whose
batch range is contained in another run's is superseded, and the index owner may delete it.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlywarn.functions.sql import literal
from earlywarn.operators.reshape import create_local_table
from earlywarn.sources.storage import claim_folder, list_complete_tables

COMPACTION_FAN_OUT = 4

_ENTRY_SCHEMA = "line_hash string, documents bigint"
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)$")


class Run(NamedTuple):
    level: int
    first_batch: int
    last_batch: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first_batch}-{self.last_batch}"


class LineIndex:
    """Tracks lines that appear in at least ``min_documents`` documents.

    ``min_documents`` and ``buckets`` are fixed when the index folder is first used. If ``buckets`` equals the
    session's shuffle partition count, adding a batch shuffles only that batch's counts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        buckets: int,
        fan_out: int = COMPACTION_FAN_OUT,
    ):
        if min(min_documents, buckets) < 1 or fan_out < 2:
            raise ValueError(
                "min_documents and buckets must be at least 1, and fan_out at least 2"
            )
        claim_folder(
            spark,
            folder,
            f"an index of lines of {min_documents} documents in {buckets} buckets",
        )
        self.spark, self.folder = spark, folder
        self.min_documents = min_documents
        self.buckets = buckets
        self.fan_out = fan_out

    def runs(self) -> list[Run]:
        """Return the active (not superseded) runs, oldest first."""
        matches = map(
            _RUN_NAME_PATTERN.search,
            list_complete_tables(self.spark, f"{self.folder}/level-*"),
        )
        stored_runs = [Run(*map(int, match.groups())) for match in matches]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first_batch, -run.level)):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, fingerprints: DataFrame, batch_id: int) -> None:
        """Index a batch's ``line_hashes``. The batch is skipped unless its ID exceeds the last one indexed."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last_batch:
            self._write(self.new_entries(fingerprints), Run(0, batch_id, batch_id))
        self._compact()

    def new_entries(self, fingerprints: DataFrame) -> DataFrame:
        """Count a batch's ``documents`` per ``line_hash``, excluding lines that already meet the threshold in a run."""
        lines = fingerprints.select(
            F.explode(F.array_distinct("line_hashes")).alias("line_hash")
        ).dropna()
        entries = (
            lines.groupBy("line_hash")
            .agg(F.count("*").alias("documents"))
            .repartition(self.buckets, "line_hash")
        )
        for run in self.runs():
            common = self._read(run).filter(F.col("documents") >= self.min_documents)
            # Reference the count, or Spark pushes the join below the aggregation and shuffles every line occurrence.
            join_condition = (entries["line_hash"] == common["line_hash"]) & (
                entries["documents"] > 0
            )
            entries = entries.join(common.hint("merge"), join_condition, "left_anti")
        return entries

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of each line found in at least ``min_documents`` documents across all batches."""
        runs = self.runs()
        totals = (
            self._merged(runs)
            if runs
            else create_local_table(self.spark, [], _ENTRY_SCHEMA)
        )
        return totals.filter(F.col("documents") >= self.min_documents).select(
            "line_hash"
        )

    def _compact(self) -> None:
        level = 0
        while level <= (runs := self.runs())[0].level:
            level_runs = [run for run in runs if run.level == level]
            level += 1
            if len(level_runs) >= self.fan_out:
                self._write(
                    self._merged(level_runs),
                    Run(level, level_runs[0].first_batch, level_runs[-1].last_batch),
                )

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        # Read as plain Parquet: under a union, Spark 4.1 plans for a table's bucketing but then scans without it.
        entries = self.spark.read.schema(_ENTRY_SCHEMA).parquet(
            *(f"{self.folder}/{run.name}" for run in runs)
        )
        by_line = entries.repartition(self.buckets, "line_hash").groupBy("line_hash")
        return by_line.agg(F.sum("documents").alias("documents"))

    def _write(self, entries: DataFrame, run: Run) -> None:
        writer = entries.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as name:
            writer.saveAsTable(
                name, "parquet", "overwrite", path=f"{self.folder}/{run.name}"
            )

    def _read(self, run: Run) -> DataFrame:
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_ENTRY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS "
                f"LOCATION {literal(f'{self.folder}/{run.name}')}"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the files.
        """
        name = f"earlywarn_lines_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
