"""Helpers for resolving output locations and writing job results."""

from pyspark.sql import DataFrame, SparkSession

from earlywarn.sources.storage import create_scratch_folder, write_table


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return ``output_folder`` if provided, otherwise a new scratch folder."""
    return output_folder or create_scratch_folder(spark, "output")


def resolve_stream_folders(
    spark: SparkSession, output_folder: str | None, checkpoint_folder: str | None
) -> tuple[str, str]:
    """Return a stream's output and checkpoint folders. The checkpoint defaults to a subfolder of the output."""
    if checkpoint_folder and not output_folder:
        raise ValueError("a lasting checkpoint needs a lasting output folder")
    output_path = resolve_output_folder(spark, output_folder)
    return output_path, checkpoint_folder or f"{output_path}/checkpoint"


def publish(
    df: DataFrame,
    output_folder: str | None,
    table_name: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Write ``df`` as ``table_name``, overwriting any existing table, and return the written table."""
    return write_table(
        df,
        f"{resolve_output_folder(df.sparkSession, output_folder)}/{table_name}",
        partition_by,
    )
