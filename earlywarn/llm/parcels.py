"""Shuffle numeric values as packed arrays, with one row per batch and destination bucket.

With millions of buckets, a batch has about one value per bucket and packing no longer helps. The shuffle then runs in
two stages: values for a range of adjacent buckets are sent as one row to a relay, which merges the rows from many map
tasks and splits them by bucket. The fan-out of each stage is only the square root of the number of buckets.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.workers import (
    from_list_array,
    coalesce_batches,
    map_batches,
    lengths_to_offsets,
    to_list_array,
)

VALUES_PER_SHUFFLE_BATCH = 1_000_000
MAX_DIRECT_BUCKETS = 16_384

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BucketShuffler:
    """Shuffles values into ``buckets`` buckets, adding a relay stage if there are more than ``direct_buckets``."""

    buckets: int
    direct_buckets: int = MAX_DIRECT_BUCKETS

    @property
    def span(self) -> int:
        """Number of buckets per relay, or 1 if there is no relay stage."""
        return 1 if self.buckets <= self.direct_buckets else isqrt(self.buckets)

    def deal(
        self, keys: np.ndarray, columns: Mapping[str, np.ndarray]
    ) -> dict[str, pa.ListArray]:
        """Hash-partition each column by ``keys`` into one list of values per bucket."""
        return self._lists(
            (keys.view(np.uint64) * HASH_MULTIPLIER >> 32) % self.buckets, columns
        )

    def send(self, partitioned: Mapping[str, pa.ListArray]) -> pa.RecordBatch:
        """Pack one batch into shuffle rows. With relays, each value carries its bucket's index within the span."""
        if self.span == 1:
            return _build_non_empty_rows(partitioned)
        bounds = np.append(np.arange(0, self.buckets, self.span), self.buckets)
        local_indices = np.arange(self.buckets, dtype=np.int32) % self.span
        relay_columns = {}
        for name, lists in partitioned.items():
            values, offsets = from_list_array(lists)
            relay_columns[name] = to_list_array(values, offsets[bounds])
            relay_columns[f"{name}_places"] = to_list_array(
                np.repeat(local_indices, np.diff(offsets)), offsets[bounds]
            )
        return _build_non_empty_rows(relay_columns)

    def sent_schema(self, column_types: Mapping[str, str]) -> str:
        """Return the output schema of ``send``, given the SQL element type of each column."""
        return _build_schema(column_types, with_places=self.span > 1)

    def deliver(
        self, packed_df: DataFrame, column_types: Mapping[str, str]
    ) -> DataFrame:
        """Return packed rows ready to be grouped by ``bucket``. Columns partitioned together stay aligned."""
        if self.span == 1:
            return packed_df
        relay_df = packed_df.repartition(
            "bucket", F.spark_partition_id() % self.span
        ).sortWithinPartitions("bucket")
        return map_batches(
            relay_df,
            partial(self.relay, list(column_types)),
            _build_schema(column_types, with_places=False),
        )

    def relay(
        self, column_names: Sequence[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split relay rows, which arrive sorted by relay, into per-bucket rows."""
        for coalesced in coalesce_batches(
            batches,
            VALUES_PER_SHUFFLE_BATCH,
            lambda batch: sum(len(batch[n].flatten()) for n in column_names),
        ):
            first_buckets = coalesced["bucket"].to_numpy() * self.span
            partitioned = {}
            for name in column_names:
                (values, offsets), (local_indices, _) = from_list_array(
                    coalesced[name]
                ), from_list_array(coalesced[f"{name}_places"])
                partitioned |= self._lists(
                    np.repeat(first_buckets, np.diff(offsets)) + local_indices,
                    {name: values},
                )
            yield _build_non_empty_rows(partitioned)

    def _lists(
        self, bucket_ids: np.ndarray, columns: Mapping[str, np.ndarray]
    ) -> dict[str, pa.ListArray]:
        bucket_ids = bucket_ids.astype(np.min_scalar_type(self.buckets))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = lengths_to_offsets(np.bincount(bucket_ids, minlength=self.buckets))
        return {
            name: to_list_array(values[order], offsets)
            for name, values in columns.items()
        }


def _build_non_empty_rows(partitioned: Mapping[str, pa.ListArray]) -> pa.RecordBatch:
    """Build one row per list index, stored as ``bucket``, dropping rows in which every column is empty."""
    has_values = (
        sum(lists.value_lengths().to_numpy() for lists in partitioned.values()) > 0
    )
    return pa.record_batch(
        {"bucket": np.arange(len(has_values)), **partitioned}
    ).filter(has_values)


def _build_schema(column_types: Mapping[str, str], with_places: bool) -> str:
    column_template = (
        "{0} array<{1}>, {0}_places array<int>" if with_places else "{0} array<{1}>"
    )
    return ", ".join(
        [
            "bucket bigint",
            *(
                column_template.format(name, sql_type)
                for name, sql_type in column_types.items()
            ),
        ]
    )
