"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

Row = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "content",
        "digest",
        "node",
        "group",
        "label",
        "owner",
        "size",
        "count",
    ),
    *("start", "result", "score", "kept", "shard", "spans", "features", "_salt", "a.b"),
)

_SYLLABLES = "ka lo mi nu re sa ti vo wen der ist ül ña é".split()
_FUNCTION_WORDS = "the of and to in is a that for".split()


def words(rng: random.Random, count: int) -> list[str]:
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )
        for _ in range(count)
    ]


def generate_prose(seed: int, word_count: int) -> str:
    rng = random.Random(seed)
    tokens = words(rng, word_count)
    sentences = [tokens[start : start + 11] for start in range(0, word_count, 11)]
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_rows() -> list[Row]:
    """Return rows with nulls, blanks, unusual characters, very long text, and duplicate rows and IDs."""
    duplicate_text = generate_prose(1, 60)
    return [
        *[
            (1, None),
            (2, ""),
            (3, " \t\n"),
            (4, "one"),
            (None, None),
            (None, generate_prose(2, 50)),
        ],
        *[
            (5, duplicate_text),
            (5, duplicate_text),
            (None, duplicate_text),
            (6, generate_prose(3, 70)),
            (6, generate_prose(4, 70)),
        ],
        (-7, "\x00 naïve 中文 😀    ▁ <s> <|endoftext|> it's\r\n"),
        (2**62, generate_prose(5, 40_000)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id BIGINT, text STRING").repartition(partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns, which cannot be hashed or compared, named after the operators' internal columns."""
    map_col = create_map(lit("k"), lit(1))
    return df.select("*", *[map_col.alias(name) for name in CONFLICTING_COLUMN_NAMES])
