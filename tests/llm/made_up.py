"""Test documents. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridform.sources.literals import create_literal_df

SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc score rate key row file digest label version size block _metadata a.b".split()
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def prose(seed: int, num_words: int, alphabet: str = "etaoinshrd") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, ties, and duplicate rows and ids."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\x0b\x0c ", "en", ""),
        (4, "One two", "en", "a"),
        (5, "ONE TWO", None, "b"),
        (6, "one two É é \U0001f600 \x00 it's <|endoftext|>", "fr", "B"),
        (7, prose(7, 40), "en", "b"),
        (7, prose(7, 40), "en", "b"),
        (8, prose(8, 30), "en", None),
        (8, prose(9, 30), "en", None),
        (None, prose(10, 30), "en", "a"),
        (None, prose(7, 40), "en", "a"),
        (-(2**63), "1234 !!", "de", "a"),
        (2**63 - 1, "x" * 50_000, "de", "a"),
        (9, (prose(11, 2_000) + "\n") * 170, "en", "c"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame. Rows may omit ``lang`` and ``source``."""
    df = create_literal_df(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)
    return (
        df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
        if clashing
        else df
    )
