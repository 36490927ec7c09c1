"""Small synthetic test corpora, including deliberately malformed texts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.builders import create_df
from tidebook.llm.tokenizer import resolve_vocabulary_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "block content copies draw group key keep label metadata node place row row_hash size times".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Äpfel ÄPFEL äpfel İ ß ΑΣ",
    "no break   wide　 space  here\x85 and\x1c there",
    "nul\x00 nul 😀😀 é ́x",
    "it's<|endoftext|> a <|endoftext|>  test., we'll see ...\n\n  12,345.6 ",
    "x" * 300,
    "x" * 299 + "y",
]


def generate_text(rng: Random, num_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rng = Random(7)
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 30_000)], first_id))
    duplicate_text = generate_text(rng, 60)
    other_text = generate_text(rng, 60)
    return [
        *rows,
        (-1, duplicate_text),
        (-1, duplicate_text),
        (-1, other_text),
        (None, other_text),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned documents DataFrame with extra columns that have conflicting or dotted names."""
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS} | {
        "odd.name": create_map(lit(1), lit(2))
    }
    return (
        create_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(partitions)
        .withColumns(extra_columns)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def encode_with_reference_tokenizer(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
