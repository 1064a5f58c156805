"""All request bodies in these tests are synthetic, and many are intentionally malformed."""

import json
import math
import re
from numbers import Real
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import array, col, lit

from lapsewatch.functions.strict_json import (
    LENIENT_NUMBER,
    LENIENT_INTEGER,
    TEXT,
    parse_json_record,
)
from lapsewatch.models.releases import released_bundle
from lapsewatch.operators.requests import (
    decode_sparse,
    encode_typed,
    sparse_model_inputs,
)
from lapsewatch.operators.scoring import score_sparse, score_typed
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from lapsewatch.plans import scoring
from lapsewatch.sources.sinks import read_prediction_log
from tests.awkward import EDGE_CASE_BODIES
from tests.helpers import (
    index_by_key,
    records,
    run_reference_query,
    read_rows,
    table,
    utc,
)

JSON_NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")
RECORD = dict(
    zip(
        DEFAULT_VOCABULARY.names,
        [5, 120_000, 24_000, 0.2, 15, 240, 15_000, 0.05, 0.25, 0.20, 0.50],
    )
)


@pytest.fixture(scope="module")
def bundle(small):
    return released_bundle(small.releases)


def _requests(spark, bodies):
    rows = [
        {
            "request_id": request_id,
            "received_at": utc(2025, 1, 1),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for request_id, body in enumerate(bodies)
    ]
    return table(spark, "sparse_requests", rows)


def _reference_parse_object(body: str | None) -> dict | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _reference_parse_number(value) -> float | None:
    is_numeric = (
        JSON_NUMBER.fullmatch(value)
        if isinstance(value, str)
        else isinstance(value, Real)
    )
    return float(value) if is_numeric and math.isfinite(float(value)) else None


def _reference_parse_map(body: str | None) -> dict | None:
    features = (_reference_parse_object(body) or {}).get("features")
    if not isinstance(features, dict):
        return None
    parsed = {name: _reference_parse_number(value) for name, value in features.items()}
    return None if None in parsed.values() else parsed


def _reference_parse_record(body: str | None) -> tuple | None:
    if (payload := _reference_parse_object(body)) is None:
        return None
    count = _reference_parse_number(payload.get("n"))
    text = payload.get("t")
    is_int64 = count is not None and count.is_integer() and abs(count) < 2**63
    return (
        int(count) if is_int64 else None,
        _reference_parse_number(payload.get("x")),
        text if isinstance(text, str) else None,
    )


def _generate_corrupted_bodies(valid_body: str) -> list[str]:
    rng, bodies = Random(0), []
    tokens = [
        *"{}[]\":,\\' \n\f-+.e019",
        "",
        "true",
        "null",
        '""',
        '"features"',
        "\\u0041",
        "é",
    ]
    for _ in range(20_000):
        body = valid_body
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset] + rng.choice(tokens) + body[offset + rng.randrange(2) :]
            )
        bodies.append(body)
    return [*EDGE_CASE_BODIES, *bodies]


@pytest.mark.parametrize(
    "intact",
    [
        r'{"a":["x", ":"], "features": {"k\"": "1.5", "b":true, "c":-2e3, "b":0}, "z":"\\"}',
        '{"features": {"k": 1.5, "b":7e99, "c":-2, "b":0}}',
    ],
    ids=["mixed", "plain"],
)
def test_feature_map_parsing_matches_python_on_fuzzed_bodies(spark, intact):
    large_body = json.dumps({"features": {f"sku_{n}": str(n) for n in range(20_000)}})
    requests_df = _requests(spark, [large_body, *_generate_corrupted_bodies(intact)])
    decoded = decode_sparse(requests_df).select("body", "sent").collect()
    assert [
        body for body, parsed in decoded if parsed != _reference_parse_map(body)
    ] == []
    assert 1_000 < sum(parsed is not None for _, parsed in decoded) < 19_000


@pytest.mark.parametrize(
    "intact",
    [
        r'{"n": "5.0", "x": true, "t": "a", "\u0074": 7, "o": {"t": "\""}}',
        '{"t": "", "n": 1, "x": 7e99, "o": [1, "p"], "q": "r", "t": " a:", "n": 5}',
        '{"t": "a", "n": 5, "x": 2, "t": 7}',
    ],
    ids=["mixed", "plain", "number-for-text"],
)
def test_record_parsing_matches_python_on_fuzzed_bodies(spark, intact):
    record_col = parse_json_record(
        col("body"), {"n": LENIENT_INTEGER, "x": LENIENT_NUMBER, "t": TEXT}
    )
    decoded = (
        _requests(spark, _generate_corrupted_bodies(intact))
        .select("body", record_col)
        .collect()
    )
    assert [
        body for body, parsed in decoded if parsed != _reference_parse_record(body)
    ] == []
    assert 1_000 < sum(parsed is not None for _, parsed in decoded) < 19_000


def test_integers_are_parsed_without_precision_loss(spark):
    cases = {
        "-9223372036854775808.0": -(2**63),
        "9223372036854775808.0": None,
        "9007199254740992.5": None,
        "9007199254740993.0": 2**53 + 1,
        '"9.007199254740993e15"': 2**53 + 1,
        "5.000000000000000000001": None,
        "1200e-2": 12,
        "0.05E+2": 5,
        "-0.0e-7": 0,
        "1e-999": None,
        "1e99999999999": None,
    }
    requests_df = _requests(
        spark, [f'{{"t": "a: 1.5", "n": {number}}}' for number in cases]
    )
    record_col = parse_json_record(col("body"), {"n": LENIENT_INTEGER, "t": TEXT})
    decoded = [
        tuple(parsed)
        for (parsed,) in requests_df.orderBy("request_id").select(record_col).collect()
    ]
    assert decoded == [(number, "a: 1.5") for number in cases.values()]


def test_sparse_model_inputs_match_scorer_for_feature_subset(spark, small):
    subset_bundle = released_bundle(small.releases, version=1)
    unused_col = min(set(DEFAULT_VOCABULARY.names) - set(subset_bundle.feature_cols))
    requests_df = _requests(
        spark, [{"features": {unused_col: 1}}, {"features": RECORD | {unused_col: 1}}]
    )
    inputs = index_by_key(
        sparse_model_inputs(requests_df, subset_bundle.feature_cols), "request_id"
    )
    responses = index_by_key(score_sparse(requests_df, subset_bundle), "request_id")
    assert inputs[0]["reject_reason"] == responses[0]["reject_reason"] == "zero_sum"
    assert responses[1]["accepted"] and (
        inputs[1]["freq_180"],
        inputs[1][unused_col],
    ) == (5, None)


def test_sparse_requests_are_rejected_with_first_matching_reason(spark, bundle):
    features = {"freq_180": 5, "spend_total": 10_000, "recency_days": 20}
    cases = [
        ({"features": features}, None),
        ({"features": features | {"region_Centro": 1}}, None),
        ({"features": {name: str(value) for name, value in features.items()}}, None),
        ({"features": {}}, "empty"),
        ({"features": {"unknown": 3}}, "zero_sum"),
        ({"features": {"freq_180": 5, "recency_days": -5}}, "zero_sum"),
        ({"features": features | {"unknown": None}}, "invalid"),
        (features, "invalid"),
    ]
    bodies, expected_reasons = zip(*cases)
    responses = (
        score_sparse(_requests(spark, bodies), bundle).orderBy("request_id").collect()
    )
    assert tuple(response.reject_reason for response in responses) == expected_reasons
    (score,) = {response.proba_churn for response in responses[:3]}
    assert 0 <= score <= 1


def test_typed_and_sparse_scores_match_for_same_features(spark, bundle):
    zero_record = dict.fromkeys(RECORD, 0) | {"region": "", "canal": ""}
    typed_df = _requests(
        spark, [RECORD | {"region": "Centro", "canal": " WEB"}, zero_record]
    )
    sparse_df = _requests(spark, [{"features": RECORD | {"canal_Web": 1}}])
    response, zero_response = (
        score_typed(typed_df, bundle).orderBy("request_id").collect()
    )
    assert response.proba_churn == score_sparse(sparse_df, bundle).first().proba_churn
    assert response.riesgo in ("ALTO", "BAJO")
    assert zero_response.proba_churn == bundle.smoke_test(spark)


@pytest.mark.parametrize(
    ("region", "canal", "flags"),
    [
        ("Norte", "Web", {"region_Norte", "canal_Web"}),
        ("Sur", "WhatsApp", {"region_Sur", "canal_WhatsApp"}),
        ("  sur  ", "whatsapp", {"region_Sur", "canal_WhatsApp"}),
        ("CENTRO", "App", {"region_Centro", "canal_App"}),
        ("Sur Este", "Tienda", set()),
    ],
)
def test_one_hot_encoding_sets_at_most_one_flag_per_category(
    spark, region, canal, flags
):
    vocabulary = Vocabulary(
        (), ("Centro", "Norte", "Sur", "sur"), ("App", "Web", "WhatsApp")
    )
    feature_exprs = encode_typed(vocabulary)
    input_df = spark.range(1).withColumns({"region": lit(region), "canal": lit(canal)})
    flag_cols = vocabulary.names[7:]
    values = input_df.select(
        array(*(feature_exprs[name] for name in flag_cols))
    ).first()[0]
    assert {name for name, value in zip(flag_cols, values) if value} == flags


def test_category_spelling_variants_set_canonical_flag(spark):
    vocabulary = Vocabulary(canals=(" App ", "App", "app"), usual_flags=("canal_App",))
    flags_col = array(
        *(encode_typed(vocabulary)[name] for name in vocabulary.names[7:])
    )
    input_df = spark.tvf.explode(lit([*vocabulary.canals, "APP"])).toDF("canal")
    assert [row[0] for row in input_df.select(flags_col).collect()] == [[0, 1, 0]] * 4


def test_sparse_job_writes_nested_responses_and_quarantines_rejects_once(
    spark, awkward, folder
):
    bundle = released_bundle(awkward.releases)
    for _ in range(2):
        scoring.run_sparse_scoring(awkward.read("sparse_requests"), bundle, folder)
    expected = index_by_key(
        run_reference_query(awkward.folder, "score_sparse_requests"), "request_id"
    )
    files = Path(folder, "responses").glob("*.json")
    responses = [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]
    rejected = records(scoring.get_quarantine_table(spark, folder).read())

    assert index_by_key(responses + rejected, "request_id").keys() == expected.keys()
    for response in responses:
        expected_score = expected[response["request_id"]]["proba_churn"]
        assert response["proba_churn"] == pytest.approx(expected_score)
        assert response["model_info"] == {
            "type": "CalibratedModel",
            "best_model_name": "LogReg",
        }
        assert response["input_used_features"] == bundle.feature_cols
    bodies_by_id = {
        r["request_id"]: r["body"] for r in read_rows(awkward.folder, "sparse_requests")
    }
    for request in rejected:
        assert (
            request["reject_reason"] == expected[request["request_id"]]["reject_reason"]
        )
        assert request["body"] == bodies_by_id[request["request_id"]]


def test_typed_job_logs_each_prediction_exactly_once(spark, bundle, folder):
    record = RECORD | {"region": " sur, zona ", "canal": ""}
    scoring.run_typed_scoring(_requests(spark, [record, {"arpu": 1}]), bundle, folder)
    next_batch_df = _requests(spark, [record]).withColumn(
        "request_id", col("request_id") + 2
    )
    for _ in range(2):
        scoring.run_typed_scoring(next_batch_df, bundle, folder)

    log_df = read_prediction_log(spark, f"{folder}/prediction_log").orderBy(
        "request_id"
    )
    log_rows = log_df.select("request_id", "region", "canal").collect()
    assert log_rows == [(0, " sur, zona ", ""), (2, " sur, zona ", "")]
    header = "timestamp,proba_churn,riesgo,freq_180,spend_total,recency_days,tenure_days,region,canal"
    files = list(Path(folder).glob("prediction_log/*/*.csv"))
    assert files and all(path.read_text().startswith(header) for path in files)
    (rejected,) = scoring.get_quarantine_table(spark, folder).read().collect()
    assert (rejected.body, rejected.reject_reason) == ('{"arpu": 1}', "bad_fields")
    assert "arpu" not in rejected.bad_fields and rejected.bad_fields.count(",") == 11


@pytest.mark.parametrize(
    ("job", "reason"),
    [
        (scoring.run_sparse_parsing, "invalid"),
        (scoring.run_typed_validation, "malformed"),
    ],
)
def test_validation_jobs_quarantine_malformed_bodies(spark, folder, job, reason):
    valid_body = RECORD | {"region": "Sur", "canal": "Web", "features": {}}
    job(_requests(spark, [valid_body, "{'a': 1}"]), folder)
    (rejected,) = scoring.get_quarantine_table(spark, folder).read().collect()
    assert (rejected.request_id, rejected.body, rejected.reject_reason) == (
        1,
        "{'a': 1}",
        reason,
    )


@pytest.mark.parametrize("score", [score_sparse, score_typed])
def test_adversarial_bodies_do_not_crash_scorer(spark, bundle, score):
    extreme_features = dict.fromkeys(RECORD, 1.7e308) | {
        "freq_180": 1,
        "recency_days": 1,
        "tenure_days": 1,
    }
    bodies = [
        extreme_features | {"region": "", "canal": "", "features": extreme_features},
        '{"features": ' + "[" * 200_000,
        '{"features": ' + '{"a":' * 5_000 + "1" + "}" * 5_001,
        '{"features": {"arpu": ' + "9" * 100_000 + "}}",
        '{"features": {"' + "\\" * 400_001,
        '"a":' * 200_000,
        '{"features": {' + ",".join(['"x": 1'] * 100_000) + "}}",
        '{"features": {"\\ud800": 1, "\\ud801": 2}}',
    ]
    overflow_row, *other_rows = (
        score(_requests(spark, bodies), bundle).orderBy("request_id").collect()
    )
    assert 0 <= overflow_row.proba_churn <= 1
    assert [row.accepted for row in other_rows] == [False] * 7
