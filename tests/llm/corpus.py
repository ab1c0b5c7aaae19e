"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row size digest label score count document words line hits batch rank draw".split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    word_ids = (f"{rng.randrange(vocabulary):04d}" for _ in range(num_words))
    return " ".join(
        word_id.translate(str.maketrans("0123456789", "aeioudlmnt"))
        for word_id in word_ids
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "a", None),
    (2, "", None, None, 0),
    (3, " \n\t\r\x0b\x0c ", "en", "a", 7),
    (4, "one", "en", "", 3),
    (5, generate_text(5, 60), "en", "b", 1),
    (5, generate_text(5, 60), "en", "b", 1),
    (6, generate_text(6, 60), "de", "b", 1),
    (6, generate_text(7, 60), "de", None, 1),
    (None, generate_text(8, 60), None, "b", None),
    (None, None, None, None, None),
    (
        -9,
        "Ünï\u00a0çödé 😀 中文 \x00 İstanbul ΣΑΣ " + generate_text(9, 30),
        "fr",
        "é",
        5,
    ),
    (2**62, generate_text(10, 70_000), "en", "a", 9),
    (11, "x" * 300_000, "en", "a", 9),
]


def documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "site"
) -> DataFrame:
    """Create a DataFrame of documents from the texts, with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMA, rows)


def make_edge_case_documents(
    spark: SparkSession, rows: Sequence[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Create documents with nulls, empty and huge texts, and duplicate rows and IDs.

    Extra columns are added whose names conflict with the operators' internal columns.
    """
    return make_df(spark, SCHEMA, rows).selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in a null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
