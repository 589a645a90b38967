"""Readers for the lender's input tables, each stored as ``<folder>/<name>.parquet``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earlywarn.functions.sql import derive_columns, literal
from earlywarn.operators.cleaning import nullify_non_finite
from earlywarn.operators.reshape import align_columns, union_all
from earlywarn.sources.schemas import (
    APPLICATION_TABLES,
    DATASET,
    DATASETS,
    LABEL,
    OPTIONAL_COLUMNS,
    TRAIN,
    resolve_schema,
)


@dataclass(frozen=True)
class Tables:
    """Lazy access to the input tables. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Read a table's declared columns without cleaning. Fails if a required column is missing."""
        df = self.spark.read.parquet(self.path(name))
        schema = resolve_schema(name, df.columns, OPTIONAL_COLUMNS)
        return df if df.dtypes == list(schema.items()) else align_columns(df, schema)

    def clean(self, name: str) -> DataFrame:
        """Read a table with NaN and infinite values replaced by null, as the feature code expects."""
        return nullify_non_finite(self.raw(name))

    def applicants(self, datasets: Sequence[str] = DATASETS) -> DataFrame:
        """Return the cleaned applications with a ``dataset`` column; ``target`` is null for test rows."""
        return union_all(
            derive_columns(
                self.clean(APPLICATION_TABLES[dataset]),
                {
                    DATASET: literal(dataset),
                    LABEL: LABEL if dataset == TRAIN else "int(NULL)",
                },
            )
            for dataset in datasets
        )


class EmptyTables(Tables):
    """Zero-row versions of the input tables, for resolving an output schema without processing data."""

    def raw(self, name: str) -> DataFrame:
        return super().raw(name).limit(0)


def filter_dataset(applicants: DataFrame, dataset: str) -> DataFrame:
    """Return the rows that belong to ``dataset``."""
    return applicants.filter(f"{DATASET} = {literal(dataset)}")
