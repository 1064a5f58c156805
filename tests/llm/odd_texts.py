"""Synthetic test documents, including edge cases that every operator must handle."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block",
    "key",
    "row",
    "node",
    "rank",
    "words",
    "lines",
    "spans",
    "start",
    "length",
    "count",
    "kept",
    "carried",
    "template",
    "part",
    "update",
    "_salt",
    "with.dot",
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
_SYLLABLES = "ba ke li mo nu ra se ti vo zu än ço".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(("x", "y", f"edit{seed}"))
    return " ".join(words)


EDGE_CASE_DOCS: list[Doc] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "one"),
    (9006, "Ünï\u00a0cödé 😀 İ a\x00b\u2003c\x1fd"),
    (9007, generate_text(9007, 30_000)),
    (9008, generate_text(9008, 70)),
    (9008, generate_text(9008, 70)),
    (9009, generate_text(9009, 60)),
    (9009, generate_text(9010, 60)),
    (None, generate_text(9009, 60)),
    (None, None),
    (-(2**63), "la " * 400),
]


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **dtypes: pa.DataType
) -> DataFrame:
    """Create a DataFrame with the given columns plus all of ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist(
        [dict(zip(dtypes, row)) for row in rows], pa.schema(dtypes)
    )
    return spark.createDataFrame(table).select(
        "*", *(lit("x").alias(n) for n in CONFLICTING_COLUMNS)
    )


def create_documents_df(spark: SparkSession, rows: Iterable[Doc]) -> DataFrame:
    return create_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def frozen(value):
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def assert_rows(actual: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(frozen(actual.collect()))
    expected_counts = Counter(frozen(list(expected)))
    unexpected, missing = (
        str(list(rows))[:600]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert unexpected == missing == "[]"


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow", plan)
