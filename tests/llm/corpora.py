"""Small test corpora. All words, toxic terms and benchmark items are synthetic."""

import random
import re
import string
import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.runtime import create_literal_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"]
TOXIC_WORDS = ("zorvex", "zorvexed", "zorvexing", "quubix")

# Names the operators use for output and temporary columns, plus names that need escaping.
CONFLICTING_COLUMN_NAMES = (
    "_result0",
    "_leaks0",
    "_match0",
    "record",
    "key",
    "tie",
    "size",
    "copy",
    "copies",
    "draw",
    "id",
    "position",
    "task",
    "document",
    "text_hash",
    "a.b",
    "back`tick",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def prose(rng: random.Random, n_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
        )
        + "."
    )


def insert_toxic_words(rng: random.Random, text: str, n: int = 3) -> str:
    words = text.split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=n):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def make_labelled_documents(
    rng: random.Random, n: int
) -> tuple[list[tuple], list[tuple]]:
    """Return ``n`` documents and their labels. Every fifth document contains toxic words."""
    texts = [prose(rng, rng.randint(10, 80)) for _ in range(n)]
    documents = [
        (doc_id, text if doc_id % 5 else insert_toxic_words(rng, text))
        for doc_id, text in enumerate(texts)
    ]
    return documents, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(n)]


LONG_TEXT = prose(random.Random(0), 60_000)

EDGE_CASE_DOCUMENTS = [
    (-(2**63), "Lowest id."),
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (
        -2,
        "İstanbul ẞ ÉÉ\u00a0non-breaking \u2003 wide\x85 \x00 日本語のテキスト。 🎬🎬  twice\n\n\nend ",
    ),
    (-1, LONG_TEXT),
    (-6, "x" * 3_000),
    (None, "No id at all."),
    (None, None),
    (-7, "The same row twice."),
    (-7, "The same row twice."),
    (-7, "The same id with another text."),
    (2**63 - 1, "the SAME row twice."),
]


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    return create_literal_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def assert_columns_preserved(result_df: DataFrame) -> list:
    """Assert that column names are unique and the conflicting columns are unchanged, then return the rows."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    rows = result_df.collect()
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}
    return rows


def measure_peak_memory(func: Callable[[], object]) -> tuple[object, int]:
    """Call ``func`` and return its result and the peak bytes allocated by Python and NumPy."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
