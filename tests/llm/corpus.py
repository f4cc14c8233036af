"""Synthetic documents and plain Python reference implementations for the operator tests."""

import re
from importlib import resources
from random import Random

import duckdb
import pyarrow as pa

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row size digest file place first copies weight score blob word stays text_hash".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random pseudo-words, with a few sentences per line."""
    rng = Random(seed)
    syllables = "ta re on is lu ké mo an st ür".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty and huge texts, and duplicate ids and rows."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n", "web"),
        (4, "Two words", "books"),
        (5, "two  WORDS\n", "books"),
        (6, "naïve 😀 日本語。 a b <|endoftext|> \0", "Äther"),
        (7, generate_text(7, 30_000), "books"),
        (8, "x" * 5_000, None),
        *[(9, generate_text(9, 40), "web")] * 3,
        (10, generate_text(10, 40), "web"),
        (10, generate_text(11, 40), "web"),
        (None, generate_text(12, 40), "web"),
        (None, generate_text(10, 40), None),
        (-(2**63), generate_text(13, 40), "web"),
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def run_reference_sql(name: str, documents: pa.Table) -> pa.Table:
    """Run one of the package's SQL files against ``documents`` in DuckDB."""
    with duckdb.connect() as conn:
        conn.register("documents", documents)
        query = (resources.files("rxfield.llm") / "sql" / f"{name}.sql").read_text()
        return conn.sql(query).to_arrow_table()
