"""Builders for small test corpora. All text is synthetic."""

import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epimart.runtime import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words",
    "it's they'LL  we've\n\n\n 12,345.6 'd ''s",
    "ÄÖÜ İı ß \N{KELVIN SIGN} 日本語のテキスト 🙂🙂 e\N{COMBINING ACUTE ACCENT}",
    "a\xa0 b \n　 c\x85 d\x1c e\x00f",
    "<|endoftext|> trailing   ",
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with the rows spread across several partitions."""
    return create_local_df(spark, rows, StructType.fromDDL(schema)).repartition(3)


def random_words(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def random_text(
    seed: int, n_words: int = 60, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(seed, n_words, alphabet))


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
