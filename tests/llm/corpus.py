"""Small test corpora and helpers. All texts, names and numbers are synthetic."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from random import Random
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SCHEMA = "doc_id bigint, text string, source string"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "text_hash",
        "size",
        "count",
        "host",
        "kept",
        "shard",
        "spans",
        "score",
    ),
    *(
        "fingerprint",
        "start",
        "words",
        "value",
        "label",
        "tie",
        "_salt",
        "_range",
        "with.dot",
    ),
)
_SYLLABLES = "ka lo mi ne su ta ré ño zu bi Do Fa gü he ji pa".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "plain"


def generate_text(seed: Any, n_words: int) -> str:
    rng = Random(str(seed))
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    ).strip()


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls in each column, empty and huge texts, and duplicate rows and ids."""
    return [
        Doc(-1, None),
        Doc(-2, ""),
        Doc(-3, " \t\r\n\v\f"),
        Doc(-4, "One"),
        Doc(-5, "two  Words\n", None),
        Doc(-6, "É\u00a0é İ \u2003 😀😀 \x00 a\x1fb\u0085c K\u212a"),
        Doc(-7, generate_text("long", 20_000)),
        Doc(-8, "x" * 100_000),
        Doc(-9, "again " * 5_000),
        *[Doc(-10, generate_text("repeated", 70))] * 3,
        Doc(-11, generate_text("first of an id", 60)),
        Doc(-11, generate_text("second of an id", 60), None),
        Doc(None, generate_text("no id", 80)),
        Doc(None, None, None),
        Doc(2**63 - 1, generate_text("greatest id", 55), ""),
        Doc(-(2**63), generate_text("least id", 55), "Ünï"),
    ]


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns that operators must not read or modify."""
    return create_df(spark, SCHEMA, docs).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Select the given SQL expressions and count each distinct row, ignoring row order."""
    return Counter(map(tuple, df.selectExpr(*columns).collect()))


def collect_doc_counts(df: DataFrame) -> Counter:
    """Count each distinct document, asserting that the extra columns are unchanged."""
    collected_rows = df.collect()
    assert df.columns == [*Doc._fields, *CONFLICTING_COLUMNS]
    assert all(row[len(Doc._fields) :] == CONFLICTING_COLUMNS for row in collected_rows)
    return Counter(Doc(*row[: len(Doc._fields)]) for row in collected_rows)
