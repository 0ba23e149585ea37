"""Edge-case texts and helpers for the corpus tests. All texts here are synthetic."""

import hashlib
import random
import zlib

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import SAMPLE_DIR, make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "x",
    "12345 !!!",
    "It's what they'll've said: ''s 'tis  \n two  spaces ",
    "ΟΔΟΣ İstanbul Straße é  　\x1c\x85\x00 漢字 😀😀",
    "a<|endoftext|><|endoftext|> b <|ENDOFTEXT|> <|startoftext|>'s",
    "a" * 3001,
    "word " * 4000,
    "line\n" * 500,
]

# Column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = """row row_key name found spans span size core component cluster key place ids word
    label score fingerprint gram draw excerpt training total count set star tile chunk""".split()

_FRAGMENTS = [
    *"aab  \n'st1é!-=İΣ漢😀\t",
    "re",
    "ll",
    "22",
    "é",
    " ",
    "the",
    "<|endoftext|>",
]


def documents(
    spark: SparkSession, texts: list[str | None], doc_ids: list | None = None
) -> DataFrame:
    """Build a documents DataFrame with extra ``CLASHING_NAMES`` columns. IDs default to 0..n-1."""
    df = make_df(
        spark, "doc_id long, text string", zip(doc_ids or range(len(texts)), texts)
    )
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("other")))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect the values of a column, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()


def generate_random_texts(count: int, max_fragments: int) -> list[str]:
    """Generate random strings from fragments that tokenizers tend to handle differently."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(_FRAGMENTS, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def read_sample_rows(table_name: str, input_dir: str = SAMPLE_DIR) -> list[dict]:
    """Read the rows of a sample table, ordered by ``doc_id``."""
    return (
        pq.read_table(f"{input_dir}/{table_name}.parquet").sort_by("doc_id").to_pylist()
    )


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
