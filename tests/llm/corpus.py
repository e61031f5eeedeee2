"""Helpers for building small synthetic corpora."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string"


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words. Texts with different seeds have almost no overlap."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def replace_words(text: str, positions) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def tokenize_words(text: str | None) -> list[str]:
    """Tokenize text the same way as license scanning, decontamination and deduplication."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


# Null and duplicate IDs, duplicate rows, and texts that are null, empty, without words, non-ASCII or very long.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b"),
    (903, "?!... ***"),
    (None, "a text without an id"),
    (None, None),
    (904, "the same row twice"),
    (904, "the same row twice"),
    (904, "the same id with another text"),
    (905, "École İstanbul STRASSE ß 漢字 🙂 x \x00 é y"),
    (906, random_text(906, 60_000)),
    (907, "z" * 20_000),
]


def make_df(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def same_rows(actual, expected) -> bool:
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
