"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame

from earlywarn.llm.definitions import definition
from earlywarn.operators.reshape import create_local_table

# Column names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "text_hash key size rows copies copy kept digest node record lines dropped places batch score n_tokens "
    "n_lines source_key weight toxic token_ids"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "a",
    " leading and trailing ",
    "two  spaces,   three;\ttab\r\nand" + " " * 40 + "many",
    "It's <|endoftext|> we'll  <|startoftext|>. <s> </s> <unk> <0x41> isn't",
    "İstanbul İ. ΟΔΟΣ. Straße é. é. ́x a  b　 c  d\x1f e\x85 f",
    "漢字 かな 🙂 \x00 � ▁ a▁ b ▁▁c 12345 3.14, wait... what?!",
    "x" * 3_000,
]

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*"ab Zé\n\t.,!'s1İ́  ▁漢🙂", "  ", " the", "<|endoftext|>", "<s>"]
    ),
    max_size=30,
).map("".join)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo"], k=3))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Odd texts, a very long one, a repeated row, an id with two texts, and rows without an id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=9_000),
        (9_100, generate_text(-1, 30_000)),
    ]
    duplicate_id_rows = [(9_101, generate_text(-2, 30))] * 2 + [
        (9_102, generate_text(-3, 30)),
        (9_102, generate_text(-4, 30)),
    ]
    return [
        *rows,
        *duplicate_id_rows,
        (None, generate_text(-5, 30)),
        (None, generate_text(-2, 30)),
        (-7, "a"),
    ]


def documents(spark, rows, schema: str = "doc_id bigint, text string") -> DataFrame:
    colliding_columns = [f"'{name}' AS {name}" for name in COLLIDING_COLUMN_NAMES]
    return (
        create_local_table(spark, rows, schema)
        .selectExpr("*", *colliding_columns, "map(1, 2) AS `odd.name`")
        .repartition(3)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def stored(data_folder: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_job_reference_sql(data_folder: str, job_name: str) -> list[dict]:
    """Run a job's reference SQL definition in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM read_parquet('{data_folder}/documents.parquet')"
        )
        return connection.sql(definition(job_name)).to_arrow_table().to_pylist()
