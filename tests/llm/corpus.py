"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = """row doc key part place tie number shift size count node label hash score verdict
    secrets shard slot host path rule suffix lane lanes term position whole markers""".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ra té vo qua di"
) -> str:
    """Generate a deterministic text of synthetic words."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blank and very long texts, duplicates and non-ASCII casing."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, generate_text(9004, 60_000)),
        (9005, generate_text(9005, 80)),
        (9005, generate_text(9005, 80)),
        (None, generate_text(9006, 80)),
        (9007, "ÄRGER İst K ſ\u00a0ΟΔΟΣ 😀 日本語\x1fend"),
        (-9008, "x" * 5000),
        (None, None),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ids and texts, with extra columns to expose column name collisions."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(3)
    return with_clashing_columns(docs)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_NAMES``."""
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("mine")))


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row over the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
