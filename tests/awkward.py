"""Generators for small input tables with realistic data quality problems.

All data is synthetic, and many CSV lines and JSON bodies are deliberately malformed. Keys are
skewed (a third of the rows share one customer or replica), and dates cluster at boundary values.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from lapsewatch.operators.requests import TYPED_FIELDS
from lapsewatch.operators.vocabulary import DEFAULT_VOCABULARY
from tests.helpers import utc, write_table

HOT_USER_ID = 1
NUM_USERS = 150

REGIONS = ["Norte", "Centro", "Sur"] * 5 + [
    None,
    "",
    " ",
    "sur",
    "  Sur ",
    "Región X.1",
    "unknown",
]
CHANNELS = ["Tienda", "Web", "WhatsApp"] * 5 + [
    None,
    "",
    "WEB",
    "Web ",
    "App",
    'Tel, "ventas"',
    "🛒",
]
CATEGORIES = list(DEFAULT_VOCABULARY.categories) * 5 + [
    None,
    "",
    "vino",
    "Vino ",
    "Cóctel 0.0",
    "a`b",
]
EDGE_DAYS = [
    date.fromisoformat(day)
    for day in (
        "2023-12-31 2024-02-01 2024-03-02 2024-03-03 2024-06-04 2024-06-05 2024-11-30 2024-12-01 "
        "2024-12-02 2024-12-31 2025-01-01 2025-05-31 2025-06-01 2025-06-30 2025-07-01 2025-08-15"
    ).split()
]

EDGE_CASE_JSON_VALUES = r"""
    true false null 0 -0 -0.0 5.0 5.5 1e2 1E+2 1e-400 1e400 1e18 1e19 "5" "5.0" "-2.5e1" "5"
    9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809
    "9223372036854775807" "true" "" "+5" "05" ".5" "5." "5d" "0x10" "1_0" "5\n" "NaN" "Infinity"
    "1e400" "cinco" "'5" ":" "\":\"" "\\" "{}" [1] [] {} {"a":1,"a":"x"} NaN Infinity 05 +5 'x' [1,]
""".split()
EDGE_CASE_BODIES = [
    None,
    "",
    "  ",
    "null",
    "5",
    '"{}"',
    "{}",
    "[]",
    "a=1&b=2",
    '{"features": {}}',
    '{"features": null}',
    '{"features": [1]}',
    '{"features": "{\\"arpu\\": 1}"}',
    '{"Features": {"arpu": 1}}',
    '{"features": [], "features": {"arpu": 2}}',
    '{"features": {"arpu": 2}, "features": 3}',
    '{"features": {"arpu": "x", "arpu": 4}}',
    '{"features": {"arpu": 4, "arpu": "x"}}',
    '{"features": {"arpu": 0, "freq_180": false}}',
    '{"features": {"freq_180": 5, "recency_days": -5}}',
    '{"features": {"region_Centro": 1, "": 2, "a:": 3, "Arpu": 4, "arpu ": 5, "ñ.\\"`": 6}}',
    '{"feature\\u0073": {"\\u0061rpu": 7}, "note": {"k": [1, "]"], "k": "}"}}',
    '{"features": {"canal_WhatsApp": 1}}',
]
EDGE_CASE_CSV_FIELDS = [
    *"""-7 007 +7 7.0 1e3 9223372036854775807 9223372036854775808 2024-02-29 2025-02-29 2025-7-1
    01/07/2025 0000-01-01 2025-07-01T00:00 12.345 .5 5. -0.5 12345678901234567 2 ñ \\ #x""".split(),
    *[
        "",
        '""',
        '""""',
        '"a,b"',
        '"a ""b"""',
        '"a""',
        'a"b',
        '"a"b',
        ' "a"',
        " 1",
        "1 ",
        '"\\"',
    ],
]


def _maybe_null(random: Random, value, null_rate: float = 0.06):
    return None if random.random() < null_rate else value


def _random_user_id(random: Random) -> int | None:
    return (
        HOT_USER_ID
        if random.random() < 1 / 3
        else _maybe_null(random, random.randint(-3, NUM_USERS + 10))
    )


def _random_date(random: Random) -> date:
    if random.random() < 0.25:
        return random.choice(EDGE_DAYS)
    return date(2024, 1, 1) + timedelta(random.randrange(547))


def _random_timestamp(random: Random, day: date) -> datetime:
    seconds = random.choice(
        [0, 86_399, 3_600, random.randrange(86_400), random.randrange(86_400)]
    )
    return utc(day.year, day.month, day.day) + timedelta(seconds=seconds)


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + random.sample(rows, len(rows) // 15) + [rows[0]] * 20
    return random.sample(all_rows, len(all_rows))


def _generate_users(random: Random) -> list[dict]:
    return [
        {
            "user_id": user_id,
            "signup_date": _maybe_null(
                random, _random_date(random) - timedelta(random.choice([0, 200]))
            ),
            "region": random.choice(REGIONS),
            "canal": random.choice(CHANNELS),
        }
        for user_id in [*range(-1, NUM_USERS), 10**12]
    ]


def _generate_orders(random: Random) -> list[dict]:
    rows = []
    for _ in range(1_400):
        day = _random_date(random)
        cents = random.choice(
            [0, 1_000, -1_000, 999_999_999, *random.sample(range(9_000), 12)]
        )
        rows.append(
            {
                "user_id": _random_user_id(random),
                "order_id": _maybe_null(
                    random, random.choice("oOñ") + str(random.randrange(700))
                ),
                "order_date": _maybe_null(random, day),
                "amount": _maybe_null(random, Decimal(cents) / 100),
                "category": random.choice(
                    CATEGORIES + ["Espumante"] * (day.year == 2025)
                ),
                "coupon_flag": _maybe_null(random, random.randrange(2)),
                "loaded_at": _random_timestamp(
                    random, day + timedelta(random.choice([0, 0, 1, 45, 300]))
                ),
            }
        )
    base_order = {"order_date": date(2024, 12, 1), "loaded_at": utc(2025, 1, 1)}
    rows.append({"user_id": 900, **base_order})
    rows.append(
        {"user_id": 901, "amount": Decimal(5), "category": "Vino", **base_order}
    )
    rows.append(
        {"user_id": 901, "amount": Decimal(-5), "category": "Cerveza", **base_order}
    )
    return _with_duplicates(random, rows)


def _csv_lines(random: Random, header: str, make_fields) -> list[dict]:
    rows = []
    for file_index, exported_at in enumerate(
        [utc(2025, 7, 15), utc(2025, 7, 8), utc(2025, 7, 15)]
    ):
        lines = [header, None, "", "   "]
        for _ in range(200):
            fields = [
                f'"{field}"' if random.random() < 0.1 else field
                for field in make_fields()
            ]
            if random.random() < 0.5:
                fields[random.randrange(len(fields))] = random.choice(
                    EDGE_CASE_CSV_FIELDS
                )
            variant = random.choice(
                [fields] * 12 + [fields[:-1], [*fields, ""], [";".join(fields)]]
            )
            lines.append(",".join(variant))
        rows += [
            {
                "line_id": 1_000 * file_index + line_no,
                "file_name": f"extract-{file_index}.csv",
                "exported_at": exported_at,
                "line_no": line_no,
                "raw_line": line,
            }
            for line_no, line in enumerate(lines, 1)
        ]
    return rows


def _generate_user_lines(random: Random) -> list[dict]:
    def make_fields() -> list[str]:
        categoricals = [
            random.choice(["Norte", "Sur", " sur", ""]),
            random.choice(["Web", "App"]),
        ]
        return [
            str(_random_user_id(random) or ""),
            str(_random_date(random)),
            *categoricals,
        ]

    return _csv_lines(random, "user_id,signup_date,region,canal", make_fields)


def _generate_order_lines(random: Random) -> list[dict]:
    def make_fields() -> list[str]:
        key_fields = [
            str(_random_user_id(random) or ""),
            f"o{random.choice([5, random.randrange(600, 800)])}",
        ]
        sale_fields = [
            str(random.randrange(9_000) / 100),
            random.choice(["Vino", "Espumante", ""]),
        ]
        return [
            *key_fields,
            str(_random_date(random)),
            *sale_fields,
            random.choice("01"),
        ]

    return _csv_lines(
        random, "user_id,order_id,order_date,amount,category,coupon_flag", make_fields
    )


def _format_json_object(random: Random, fields: dict) -> str:
    pairs = [
        (name, json.dumps(value, ensure_ascii=False)) for name, value in fields.items()
    ]
    for _ in range(random.choice([0, 0, 1, 1, 2])):
        i = random.randrange(len(pairs))
        mutated = (pairs[i][0], random.choice(EDGE_CASE_JSON_VALUES))
        pairs[i : i + 1] = random.choice(
            [[mutated], [mutated], [mutated, pairs[i]], [("other", mutated[1])]]
        )
    random.shuffle(pairs)
    colon, comma = random.choice([(":", ","), (": ", ", "), (" :\n", "\t,\r\n")])
    return "{" + comma.join(f'"{name}"{colon}{value}' for name, value in pairs) + "}"


def _maybe_corrupt(random: Random, body: str) -> str:
    templates = ["[{}]", "{} x", "{}]", "{},{{}}", "{0}{0}", "{}}}", "/**/{}"]
    templates += [" \n{}\t", "\ufeff{}"]
    corrupted = [
        random.choice(templates).format(body),
        body[: random.randrange(len(body))],
        body.replace('"', "'"),
        body[:-1] + ",}",
    ]
    return random.choice([body] * 20 + corrupted + corrupted[:1])


def _random_feature_values(random: Random, names) -> dict:
    int_features = ("freq_180", "recency_days", "tenure_days")
    return {
        n: random.randrange(6) if n in int_features else random.randrange(300) / 100
        for n in names
    }


def _requests(random: Random, make_body) -> list[dict]:
    bodies = [
        _maybe_corrupt(random, make_body()) for _ in range(700)
    ] + EDGE_CASE_BODIES
    rows = [
        {
            "request_id": i,
            "received_at": _random_timestamp(random, _random_date(random))
            + timedelta(seconds=i % 2 * 0.75),
            "user_id": _random_user_id(random),
            "body": body,
        }
        for i, body in enumerate(bodies)
    ]
    return _with_duplicates(random, rows)


def _generate_sparse_requests(random: Random) -> list[dict]:
    def make_body() -> str:
        names = random.sample(
            [*DEFAULT_VOCABULARY.names, "share_Espumante", "sku"], random.randint(1, 8)
        )
        return f'{{"features": {_format_json_object(random, _random_feature_values(random, names))}}}'

    return _requests(random, make_body)


def _generate_typed_requests(random: Random) -> list[dict]:
    def make_body() -> str:
        categoricals = {
            "region": random.choice([*REGIONS, "a\nb"]),
            "canal": random.choice(CHANNELS),
        }
        return _format_json_object(
            random, _random_feature_values(random, TYPED_FIELDS) | categoricals
        )

    return _requests(random, make_body)


def _generate_releases(random: Random) -> list[dict]:
    def make_fold(num_features: int, num_knots: int) -> dict:
        return {
            "intercept": random.uniform(-1, 1),
            "scales": [random.choice([1, 2.5, 300]) for _ in range(num_features)],
            "weights": [random.uniform(-1, 1) for _ in range(num_features)],
            "knots_x": sorted(random.uniform(-4, 4) for _ in range(num_knots)),
            "knots_y": sorted(random.randrange(11) / 10 for _ in range(num_knots)),
        }

    releases = [
        (2, utc(2024, 3, 2), DEFAULT_VOCABULARY.names[:-1], (1, 2, 3)),
        (
            9,
            utc(2025, 1, 3, 1),
            (*reversed(DEFAULT_VOCABULARY.names), "share_Espumante", "a.b"),
            (8, 9, 33),
        ),
        (3, utc(2024, 12, 1), DEFAULT_VOCABULARY.names[:4], (4,)),
        (5, utc(2024, 12, 1), DEFAULT_VOCABULARY.names, (7, 16, 17)),
        (4, utc(2025, 1, 9), DEFAULT_VOCABULARY.names, (5, 6)),
    ]
    return [
        {
            "model_version": version,
            "best_model_name": "LogReg",
            "trained_on": deployed_at.date() - timedelta(10),
            "deployed_at": deployed_at,
            "feature_cols": list(feature_cols),
            "threshold_top10": 0.5 + version / 97,
            "baseline_pr_auc": 0.5,
            "baseline_recall": 0.2,
            "folds": [
                make_fold(len(feature_cols), num_knots) for num_knots in knot_counts
            ],
        }
        for version, deployed_at, feature_cols, knot_counts in releases
    ]


def _generate_holdout_scores(random: Random) -> list[dict]:
    """Generate runs with uniform, tied and near-tied scores, a single class, or a single row."""
    runs = [
        (401, random.random, None),
        (121, lambda: random.randrange(11) / 10, None),
        (200, lambda: 0.5 + random.random() * 1e-9, None),
        (11, random.random, 1),
        (12, random.random, 0),
        (30, lambda: 0.3, None),
        (1, random.random, 1),
    ]
    rows = []
    for run_id, (num_users, sample_score, label) in enumerate(runs):
        for candidate in ("GBM", "Árbol", "RandomForest", "Bayes", "LogReg"):
            for user_id in range(num_users):
                score = sample_score()
                rows.append(
                    {
                        "run_id": run_id,
                        "candidate": candidate,
                        "user_id": user_id,
                        "raw_score": 8 * score - 4,
                        "proba_churn": score,
                        "y_true": (
                            int(random.random() < score) if label is None else label
                        ),
                    }
                )
    return rows


def _generate_predictions(random: Random) -> list[dict]:
    edge_case_spends = [math.nan, math.inf, -math.inf, 0.0, 10.0, 10.004, 1e7]
    rows = [
        {
            "prediction_id": i * 7 % 901,
            "logged_at": _random_timestamp(random, _random_date(random)),
            "proba_churn": random.choice(
                [0.0, 1.0, 0.5, random.random(), random.random()]
            ),
            "riesgo": random.choice(["ALTO", "ALTO", "BAJO", "BAJO", "alto"]),
            "freq_180": _maybe_null(random, random.randrange(8)),
            "spend_total": _maybe_null(
                random,
                random.choice([*edge_case_spends, random.randrange(9_000) / 100]),
            ),
            "recency_days": _maybe_null(random, random.randrange(150)),
            "tenure_days": _maybe_null(random, random.randrange(3), null_rate=0.97),
            "region": random.choice([*REGIONS, "Oeste"]),
            "canal": random.choice(CHANNELS),
            "user_id": _random_user_id(random),
            "model_version": random.choice([2, 2, 5, 5, 5, 9] * 8 + [3, 77]),
        }
        for i in range(900)
    ]
    return _with_duplicates(random, rows)


def _random_service_date(random: Random) -> date:
    return date(2025, 1, random.choice([1, 2, 3, 3, 3, 7, 9]))


def _random_replica(random: Random) -> str:
    return random.choice(
        ["a"] * 9 + ["A"] * 6 + ["b"] * 6 + ["", f"rare-{random.randrange(20)}"]
    )


def _generate_service_log(random: Random) -> list[dict]:
    edge_case_latencies = [None, math.nan, math.inf, -1.0, 0.0, 300.0, 300.0]
    rows = [
        {
            "log_id": i,
            "ts": _random_timestamp(random, _random_service_date(random))
            + timedelta(seconds=i % 2 * 0.999),
            "replica": _random_replica(random),
            "endpoint": random.choice(
                ["/predict"] * 9 + ["/health", "/Predict", "unknown", None]
            ),
            "status": random.choice(
                [200] * 9 + [None, 399, 400, 404, 422, 499, 500, 599, 600]
            ),
            "latency_ms": random.choice(
                edge_case_latencies + [random.randrange(3_200) / 10] * 30
            ),
        }
        for i in range(900)
    ]
    rows.append({"log_id": -1, "ts": utc(2025, 3, 1), "replica": "a"})
    return _with_duplicates(random, rows)


def _generate_probes(random: Random) -> list[dict]:
    def make_body() -> str | None:
        threshold = 0.5 + random.choice([4, 5, 9]) / 97
        response = {
            "status": random.choice(["ok"] * 12 + ["OK", "degraded"]),
            "n_features_expected": random.choice([15, 15.0, 17, 17, "15"]),
            "threshold_top10": threshold + random.choice([0, 1e-10, 1e-8]),
        }
        return _maybe_null(
            random, _maybe_corrupt(random, _format_json_object(random, response))
        )

    return [
        {
            "probe_id": i * 7 % 601,
            "ts": (
                _random_timestamp(random, _random_service_date(random))
                if i
                else utc(2024, 2, 27, 12)
            ),
            "replica": _random_replica(random),
            "http_status": random.choice([200] * 12 + [503, None]),
            "body": make_body(),
        }
        for i in range(600)
    ]


def write_edge_case_tables(folder: Path, seed: int = 0) -> None:
    generators = {
        "shop_users": _generate_users,
        "shop_orders": _generate_orders,
        "user_csv_lines": _generate_user_lines,
        "order_csv_lines": _generate_order_lines,
        "sparse_requests": _generate_sparse_requests,
        "typed_requests": _generate_typed_requests,
        "model_bundles": _generate_releases,
        "holdout_scores": _generate_holdout_scores,
        "prediction_log": _generate_predictions,
        "service_log": _generate_service_log,
        "health_probes": _generate_probes,
    }
    for name, generate_rows in generators.items():
        write_table(folder, name, generate_rows(Random(f"{name}-{seed}")))
