"""All credentials in this file are synthetic test data."""

import hashlib
import random
import re
from string import ascii_letters, digits

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exists

from lapsewatch.llm import queries
from lapsewatch.llm.secret_scan import (
    MIN_LOG_RATIO,
    RandomnessModel,
    find_secrets,
    pattern_labelled_samples,
    redact_secrets,
)
from tests.helpers import index_by_key, read_rows
from tests.llm.odd_texts import (
    EDGE_CASE_DOCS,
    assert_no_python_udfs,
    assert_rows,
    create_documents_df,
    create_df,
)

HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP" * 3
GENERIC_SECRET = "q7Zx2LmV9pKw4RtY8sJn"
IDENTIFIER_PARTS = "get set user name value index parse buffer stream handler config default request".split()
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def generate_samples(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        yield "".join(
            rng.choices(rng.choice((ascii_letters + digits, HEX)), k=24)
        ), True
        parts = rng.choices(IDENTIFIER_PARTS, k=4)
        yield rng.choice(("_".join(parts), "".join(map(str.title, parts)))), False


def create_labelled_df(spark, rows):
    return create_df(spark, rows, sample=pa.string(), is_secret=pa.bool_())


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("", False), ("ü!", True), ("unlabelled", None)]
    return RandomnessModel.fit(
        create_labelled_df(spark, [*generate_samples(0, 2000), *edge_cases])
    )


def find_pattern_spans(text, whole_matches=False):
    pattern_specs = [
        ("assign", ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in [
            *pattern_specs,
            ("hex", "[0-9a-f]+", 0, 24),
        ]
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_brute_force(spark, model):
    texts = [
        f"😀 é API_KEY\" : '{HEX}' then {ACCESS_KEY} and apikey={ACCESS_KEY}",
        f"token=short token=token = swallowed {ACCESS_KEY[:19]} {HEX[:23]} {HEX[:24]}",
        "ſecret=notascii password\n=newline passwd=abcdef",
        " ü ".join([HEX] * 700),
    ]
    docs = [*enumerate(texts), *EDGE_CASE_DOCS]
    findings_df = find_secrets(create_documents_df(spark, docs), model)
    assert_no_python_udfs(findings_df)
    pattern_findings_df = findings_df.withColumn(
        "spans", F.filter("spans", lambda s: s["kind"] != "random")
    )
    assert_rows(
        pattern_findings_df,
        [(doc_id, find_pattern_spans(text)) for doc_id, text in docs],
    )


def test_model_distinguishes_held_out_secrets_from_identifiers(spark, model):
    docs = [(int(is_secret), sample) for sample, is_secret in generate_samples(1, 200)]
    flagged = exists("spans", lambda span: span["kind"] == "random").cast("int")
    findings_df = find_secrets(create_documents_df(spark, docs), model)
    detection_rates = dict(findings_df.groupBy("doc_id").agg(avg(flagged)).collect())
    assert detection_rates[0] == 0 and detection_rates[1] > 0.97


def test_detects_short_keys_but_not_short_identifiers(spark, model):
    short_samples = [
        (text[:size], is_key)
        for size in range(10, 16)
        for text, is_key in generate_samples(1, 200)
    ]
    docs_df = create_documents_df(spark, enumerate(text for text, _ in short_samples))
    log_ratios = dict(docs_df.select("doc_id", model.log_ratio(col("text"))).collect())
    flagged_ids = {
        doc_id for doc_id, ratio in log_ratios.items() if ratio > MIN_LOG_RATIO
    }
    secret_ids = {doc_id for doc_id, (_, is_key) in enumerate(short_samples) if is_key}
    assert flagged_ids <= secret_ids and len(flagged_ids) > 0.9 * len(secret_ids)

    predictions = [
        (doc_id, text, doc_id in flagged_ids)
        for doc_id, (text, _) in enumerate(short_samples)
    ]
    expected_spans = [
        (doc_id, [("random", 0, len(text))] if flagged else [])
        for doc_id, text, flagged in predictions
    ]
    assert_rows(find_secrets(docs_df, model), expected_spans)
    redacted_df = redact_secrets(docs_df, model, placeholder="#").select(
        "doc_id", "text"
    )
    assert_rows(
        redacted_df,
        [(doc_id, "#" if flagged else text) for doc_id, text, flagged in predictions],
    )


def test_redaction_replaces_each_secret_once_and_preserves_other_text(spark, model):
    clean_docs = [doc for doc in EDGE_CASE_DOCS if len(doc[1] or "") < 100] + [
        (3, "getUserNameFromBuffer")
    ]
    texts = [f'😀 token = "{HEX}", use {GENERIC_SECRET}.', " ü ".join([HEX] * 700)]
    docs_df = create_documents_df(spark, [*enumerate(texts), *clean_docs])
    redacted_df = redact_secrets(docs_df, model, placeholder="#")
    assert redacted_df.columns == docs_df.columns
    expected = [(0, '😀 token = "#", use #.'), (1, " ü ".join("#" * 700)), *clean_docs]
    assert_rows(redacted_df.select("doc_id", "text"), expected)


def test_untrained_model_yields_only_pattern_matches(spark):
    untrained_model = RandomnessModel.fit(
        pattern_labelled_samples(create_documents_df(spark, []))
    )
    assert find_secrets(create_documents_df(spark, []), untrained_model).isEmpty()
    findings_df = find_secrets(
        create_documents_df(spark, [(1, f"{HEX} {GENERIC_SECRET}")]), untrained_model
    )
    assert_rows(findings_df, [(1, [("hex", 0, 32)])])


def test_report_assignment_span_starts_at_variable_name(spark, folder):
    texts = [f'😀 Token = "{HEX}"', "password=short passwd:abcdef", None]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{folder}/documents.parquet"
    )
    report = index_by_key(queries.secret_findings(spark, folder), "doc_id")
    for doc_id, serialized_spans in enumerate(
        ["assign:2:43,hex:11:43", "assign:15:28", ""]
    ):
        assert (
            report[doc_id]["base_sha256"]
            == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )


def test_report_adds_no_spans_to_clean_documents(spark, sample_dir):
    report = index_by_key(queries.secret_findings(spark, sample_dir), "doc_id")
    assert any(row["n_random"] for row in report.values())
    for doc in read_rows(sample_dir, "documents"):
        row, spans = report[doc["doc_id"]], find_pattern_spans(
            doc["text"], whole_matches=True
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)
        assert set(serialized_spans) <= set(row["spans"].split(",")) and bool(
            spans
        ) == bool(row["spans"])
