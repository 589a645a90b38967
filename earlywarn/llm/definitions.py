"""Reference DuckDB queries that define the expected output of the corpus jobs. They are not designed to scale."""

from pathlib import Path


def definition(job_name: str) -> str:
    return Path(__file__).with_name(f"{job_name}.sql").read_text()
