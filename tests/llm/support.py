"""Helpers for building small corpora."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"
PYTHON_NODES = re.compile("Python|Pandas|Arrow")

# Temporary column names used internally by the operators, plus one name that needs quoting.
CLASHING_NAMES = (
    "id key Key_ text_key hash position slice node label size link slot bucket attached attached_ "
    "cut pass tokens length copy piece shard host votes spans replaced digest payload part a.b"
).split()


def documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return make_df(
        spark, [(*row, row[1] and len(row[1]) or 0) for row in padded], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df):
    """Add extra columns to check that operators handle column name collisions."""
    extra_columns = [
        F.lit("extra").alias(name) for name in CLASHING_NAMES if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def generate_words(count, seed):
    """Generate random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return [f"w{rng.getrandbits(40):x}" for _ in range(count)]


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of tuples."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table_name}.parquet")
    return list(zip(*[arrow_table[column].to_pylist() for column in columns]))
