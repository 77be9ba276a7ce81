"""Small test corpora. All texts are synthetic, including the deliberately low-quality and edge-case ones."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from martwright.sources.tables import literal_table

WHITESPACE_DELIMITED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "Word",
    "123 456 !!!",
    "no break  em line \x1c\x85 \x00nul\x00 in\x00side",
    "ÉCOLE école İstanbul STRASSE straße",
    "\U0001f600\U0001f600 日本語のテキスト é",
    "it's  we'll \n\n they'VE 'd   <|endoftext|> 3.14\t\tx ",
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "x" * 70_000,
    "la " * 300,
]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def prose(seed: int | str, n_words: int, letters: str = "aeioubdfgklmnprst") -> str:
    """Generate sentences by sampling words with Zipf-like frequencies from a vocabulary built from `letters`."""
    vocab_rng = random.Random(letters)
    text_rng = random.Random(seed)
    vocabulary = [
        "".join(vocab_rng.choices(letters, k=2 + rank % 7)) for rank in range(600)
    ]
    words = text_rng.choices(
        vocabulary, [1 / (rank + 8) for rank in range(600)], k=n_words
    )
    return "".join(
        word + text_rng.choice([*" " * 12, ", ", ". ", ".\n"]) for word in words
    ).rstrip()


def junk(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    variants = (
        [f"{word}$$$" for word in words],
        [f"{word.upper()}!!" for word in words],
        words[:1] * n_words,
    )
    return " ".join(variants[seed % len(variants)])


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return literal_table(spark, rows, "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list[Row]:
    return df.orderBy("doc_id").select(*columns or ["*"]).collect()


def write_corpus(
    output_dir: Path,
    texts: Sequence[str | None],
    labels: Sequence[int | None] = (),
    benchmark: Sequence[str] = (),
) -> str:
    """Write the `documents`, `labels` and `benchmark` tables and return their directory.

    Quality labels are assigned to the first `len(labels)` documents.
    """

    def write_table(name: str, id_col: str, **columns: pa.Array) -> None:
        ids = pa.array(range(len(next(iter(columns.values())))), pa.int64())
        pq.write_table(
            pa.table({id_col: ids, **columns}), output_dir / f"{name}.parquet"
        )

    n_chars = pa.array([text and len(text) or 0 for text in texts], pa.int64())
    lang = pa.array(["en"] * len(texts), pa.string())
    write_table(
        "documents",
        "doc_id",
        text=pa.array(texts, pa.string()),
        lang=lang,
        n_chars=n_chars,
    )
    write_table("labels", "doc_id", quality=pa.array(labels, pa.int32()))
    write_table("benchmark", "item_id", text=pa.array(benchmark, pa.string()))
    return str(output_dir)
