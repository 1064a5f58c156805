import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from lapsewatch.llm.corpus import SCHEMAS
from lapsewatch.llm.queries import TOKENIZER
from lapsewatch.llm.tokens import resolve_tokenizer_path
from tests.helpers import records
from tests.llm.odd_texts import (
    EDGE_CASE_DOCS,
    assert_rows,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


def write_corpus(folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    clean = {i: generate_text(i, 120) for i in range(20)}
    low_quality = {i: generate_text(i, 120).replace(" ", "%% ") for i in range(20, 35)}
    duplicates = {40: clean[1], 41: apply_random_edits(clean[2], 0, 1)}
    contaminated = {50: f"{generate_text(50, 80)} {generate_text(99, 12)}"}
    # This is a fake password used only for testing.
    with_secret = {60: f"{generate_text(60, 80)} password=not-a-real-one"}
    docs = [
        *(clean | low_quality | duplicates | contaminated | with_secret).items(),
        (3, clean[3]),
        (70, None),
        (71, ""),
    ]
    labels = [(i, int(i in clean), 0) for i in range(30)]
    write_corpus(
        folder, documents=docs, labels=labels, benchmark=[(1, generate_text(99, 20))]
    )

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    expected = [
        (doc_id, np.array([*tokenizer.encode(text).ids, 1], "<u4").tobytes())
        for doc_id, text in (
            clean | {60: f"{generate_text(60, 80)} password=[REDACTED]"}
        ).items()
    ]
    assert_rows(corpus_pipeline.run(spark, folder).select("doc_id", "ids"), expected)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases(spark, folder, name):
    write_corpus(folder)
    docs = create_documents_df(spark, EDGE_CASE_DOCS).selectExpr(
        "*", "CAST(NULL AS BIGINT) AS n_chars"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    rows = [row for row in records(result) if name != "packing" or row["start"] == 0]
    assert name == "packing" or result.columns == docs.columns
    assert len(rows) == {"quality_rules": 6, "jaccard_join": 11}.get(
        name, len(EDGE_CASE_DOCS)
    )


def test_empty_corpus_returns_no_rows(spark, folder):
    write_corpus(folder)
    assert corpus_pipeline.run(spark, folder).isEmpty()
