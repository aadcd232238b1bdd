"""Helpers for building small synthetic test corpora."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block copies count digest features findings first found hash hits key label lot node path "
    "rank row scan score seed size ticket toxic values words"
).split()

SYLLABLES = {
    "aa": "ka ki ku ma mi na no ra ta to".split(),
    "bb": "sch ber gen ung ein lich ver keit zu ät".split(),
    "cc": "eau oux ré que lle ent oi ch è an".split(),
}


def generate_text(seed: object, n_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed}{language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_unique_words(prefix: str, n_words: int) -> list[str]:
    """Return distinct words, prefixed so they do not collide with other test data."""
    return [f"{prefix}x{i}" for i in range(n_words)]


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, mixed whitespace, Unicode, long texts and words, and duplicate IDs."""
    duplicate_text = generate_text("repeated", 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "12 345 ... !!!"),
        (9005, "Ünï code 文字 🙂 NUL\x00inside  Tabs\tand\nlines"),
        (9006, generate_text("long", 70_000)),
        (9007, "z" * 200_000),
        (9008, "ka " * 5000),
        (9009, duplicate_text),
        (9009, duplicate_text),
        (9009, generate_text("same id", 30)),
        (9010, ""),
        (None, generate_text("no id", 25)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), generate_text("least id", 20)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ID, text and ``extra_schema``, plus columns to catch name collisions."""
    docs = create_df(
        spark,
        rows,
        f"doc_id long, text string{', ' * bool(extra_schema)}{extra_schema}",
    )
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds
