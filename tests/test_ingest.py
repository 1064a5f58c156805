"""Tests for CSV ingestion. Input lines are synthetic, and many are intentionally malformed."""

import os
from datetime import date
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lapsewatch.plans.ingest import ingest, refresh_orders, refresh_users
from lapsewatch.sources.extracts import (
    ORDERS_FORMAT,
    USERS_FORMAT,
    parse_lines,
    read_extract,
    read_lines,
)
from lapsewatch.sources.store import AppendTable, KeyedTable
from tests.helpers import (
    assert_same_rows,
    configured,
    records,
    run_reference_query,
    stopped_at_commit,
    read_rows,
    table,
)


def _filter_by_file(lines_df, file_number: int):
    return lines_df.filter(col("file_name") == f"extract-{file_number}.csv")


def test_special_characters_round_trip_through_csv_fields(spark):
    texts = [
        "".join(chars)
        for n in range(1, 5)
        for chars in product('a", \\\t\r#\0', repeat=n)
    ]
    cases = [(text, '"' + text.replace('"', '""') + '"') for text in texts]
    cases += [(text, text) for text in texts if not {'"', ","} & set(text)]
    rows = [
        {"line_id": line_id, "line_no": 2, "raw_line": f"1,,{field},{field}"}
        for line_id, (_, field) in enumerate(cases)
    ]
    parsed = parse_lines(table(spark, "user_csv_lines", rows), USERS_FORMAT).collect()
    assert [
        r.raw_line for r in parsed if not r.region == r.canal == cases[r.line_id][0]
    ] == []


def test_read_lines_from_directory_matches_source_table(spark, awkward, folder):
    lines = read_rows(awkward.folder, "order_csv_lines")
    for line in lines:
        path = Path(folder, line["file_name"])
        with path.open("a", encoding="utf-8", newline="") as file:
            file.write((line["raw_line"] or "") + "\r\n")
        os.utime(path, (line["exported_at"].timestamp(),) * 2)

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual_df = read_lines(spark, folder)
        expected_df = awkward.read("order_csv_lines").fillna("")
        assert_same_rows(actual_df.drop("line_id"), expected_df.drop("line_id"))
        assert actual_df.select("line_id").distinct().count() == len(lines)
    assert_same_rows(
        read_lines(spark, f"{folder}/extract-1.csv"), _filter_by_file(actual_df, 1)
    )


def test_files_are_keyed_by_path_and_redelivery_appends_only_changed_lines(
    spark, folder
):
    def write_users_csv(week_dir: str, *user_ids: int) -> None:
        path = Path(folder, "in box", week_dir, "users.csv")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            "\n".join(
                [
                    ",".join(USERS_FORMAT.names),
                    *(f"{user_id},,," for user_id in user_ids),
                ]
            )
        )
        os.utime(path, (max(user_ids),) * 2)

    def ingest_and_get_user_ids() -> list:
        stored_df = ingest(
            read_lines(spark, f"{folder}/in box"), USERS_FORMAT, f"{folder}/out"
        )
        return sorted(row.user_id for row in stored_df.collect())

    write_users_csv("week=1", 1, 2)
    write_users_csv("week 2+", 3)
    file_names = (
        read_lines(spark, f"{folder}/in box").select("file_name").distinct().collect()
    )
    assert sorted(file_names) == [("week 2+/users.csv",), ("week=1/users.csv",)]
    assert ingest_and_get_user_ids() == [1, 2, 3]
    write_users_csv("week=1", 1, 4)
    assert ingest_and_get_user_ids() == [1, 2, 3, 4]


def test_read_extract_parses_valid_files_and_fails_on_malformed_records(spark, folder):
    path = Path(folder, "users.csv")
    path.write_text(
        'user_id,signup_date,region,canal\n7,2024-02-29,"Sur, ""rural""",\n'
    )
    (user,) = read_extract(spark, folder, USERS_FORMAT).collect()
    assert user == (7, date(2024, 2, 29), 'Sur, "rural"', None)
    path.write_text("user_id,signup_date,region,canal\nU-7,2024-02-29,Sur,Web\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_extract(spark, folder, USERS_FORMAT).collect()


def test_ingest_is_idempotent_across_reruns_and_interruptions(spark, awkward, folder):
    lines_df = awkward.read("order_csv_lines")
    ingest(_filter_by_file(lines_df, 0), ORDERS_FORMAT, folder)
    with stopped_at_commit("quarantine"):
        ingest(lines_df, ORDERS_FORMAT, folder)
    expected = run_reference_query(awkward.folder, "ingest_orders_csv")
    for _ in range(2):
        assert_same_rows(ingest(lines_df, ORDERS_FORMAT, folder), expected)

    quarantine_df = AppendTable(spark, f"{folder}/quarantine").read()
    matched_df = quarantine_df.join(lines_df, ["file_name", "line_no", "line_id"])
    assert matched_df.count() == sum(
        row["reject_reason"] is not None for row in expected
    )


@pytest.mark.parametrize("files", [(0, 1, 2), (2, 0, 2, 1)])
def test_orders_upsert_is_idempotent_and_independent_of_file_order(
    spark, awkward, folder, files
):
    lines_df = awkward.read("order_csv_lines")
    for file_number in files:
        merged_df = refresh_orders(
            awkward.orders, _filter_by_file(lines_df, file_number), folder
        )
    assert_same_rows(
        merged_df, run_reference_query(awkward.folder, "refresh_orders_upsert")
    )
    rejected = [
        r
        for r in run_reference_query(awkward.folder, "ingest_orders_csv")
        if r["reject_reason"]
    ]
    assert AppendTable(spark, f"{folder}/quarantine").read().count() == len(rejected)


def test_interrupted_upsert_leaves_previous_table_version_readable(
    spark, awkward, folder
):
    lines_df = awkward.read("user_csv_lines")
    previous_rows = records(
        refresh_users(awkward.users, _filter_by_file(lines_df, 2), folder)
    )
    with stopped_at_commit("/table/"):
        refresh_users(awkward.users, lines_df, folder)
    stored_df = KeyedTable(spark, f"{folder}/table", ["user_id"]).read()
    assert_same_rows(stored_df.select(USERS_FORMAT.names), previous_rows)

    expected = run_reference_query(awkward.folder, "refresh_users_upsert")
    merged_df = refresh_users(awkward.users, lines_df, folder)
    assert_same_rows(
        merged_df,
        [{name: row[name] for name in USERS_FORMAT.names} for row in expected],
    )
