from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from lapsewatch.sources.files import RecordStore, Journal
from lapsewatch.sources.ledger import PeriodRanges
from lapsewatch.sources.store import AppendTable, KeyedTable
from lapsewatch.sources.workspace import (
    CHECKPOINT_DIR_CONF,
    new_run_path,
    shared_folder,
)
from tests.helpers import stopped_at_commit


def _create_key_value_df(spark, *rows):
    return spark.createDataFrame(rows, "key INT, value STRING")


def test_journal_records_are_visible_to_all_readers(spark, folder):
    writer = Journal(spark, folder)
    reader = Journal(spark, folder)
    assert reader.last() is None
    for number in range(20):
        writer.append({"number": number, "text": "ñ"})
        assert Journal(spark, folder).length() == number + 1
    assert reader.records() == [{"number": number, "text": "ñ"} for number in range(20)]


def test_record_cannot_be_overwritten(spark, folder):
    store = RecordStore(spark, folder)
    store.create("a.json", {"first": True})
    with pytest.raises(FileExistsError):
        store.create("a.json", {"first": False})
    assert store.read("a.json") == {"first": True}


@pytest.mark.parametrize("max_upserts", [1, 2, 32])
def test_upsert_replaces_all_rows_for_matching_keys_only(spark, folder, max_upserts):
    table = KeyedTable(spark, folder, ["key"], max_upserts)
    table.start_from(
        _create_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"))
    )
    initial_df = table.read()
    table.upsert(_create_key_value_df(spark, (1, "e"), (3, "f")), progress=7)
    table.upsert(_create_key_value_df(spark, (3, "g")), progress=8)
    table.upsert(_create_key_value_df(spark), progress=9)
    assert sorted(row.value for row in table.read().collect()) == list("ccdeg")
    assert sorted(row.value for row in initial_df.collect()) == list("abccd")
    assert table.progress() == 9
    assert bool(table.unused_folders()) == (max_upserts < 4)


@pytest.mark.parametrize("hot_key", ["-1", "NULL"])
def test_hot_key_does_not_skew_read_partitions(spark, folder, as_if_large, hot_key):
    key_expr = f"int(if(id % 2 = 0, {hot_key}, id)) AS key"
    table = KeyedTable(spark, folder, ["key"])
    table.start_from(spark.range(8_000).selectExpr(key_expr, "'old' AS value"))
    table.upsert(_create_key_value_df(spark, (1, "new")))
    partition_sizes = [
        size for _, size in table.read().groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_000
    table.upsert(_create_key_value_df(spark, (-1, "new")))
    assert table.read().count() == (4_001 if hot_key == "-1" else 8_001)


def test_upsert_rewrites_only_files_with_matching_keys(spark, folder):
    table = KeyedTable(spark, folder, ["key"], max_upserts=1)
    table.start_from(
        spark.range(40, numPartitions=4).selectExpr("int(id) key", "'old' value")
    )
    initial_files = set(table.read().inputFiles())
    table.upsert(_create_key_value_df(spark, (3, "new"), (99, "new")))
    assert len(initial_files & set(table.read().inputFiles())) == 3
    expected = dict.fromkeys(range(40), "old") | {3: "new", 99: "new"}
    assert sorted(table.read().collect()) == sorted(expected.items())


def test_write_conflict_fails_stale_writer_without_data_loss(spark, folder):
    table = KeyedTable(spark, folder, ["key"])
    table.replace(_create_key_value_df(spark, (1, "a")))
    stale_writer = KeyedTable(spark, folder, ["key"]).pinned()
    table.upsert(_create_key_value_df(spark, (2, "b")))
    with pytest.raises(FileExistsError):
        stale_writer.upsert(_create_key_value_df(spark, (3, "c")))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_sparse_periods_merge_into_bounded_number_of_ranges():
    assert PeriodRanges.covering([]).spans == ()
    assert PeriodRanges.covering([9, 1, 2, 3, 7]).spans == ((1, 3), (7, 7), (9, 9))
    periods = [number**2 for number in range(100)]
    spans = PeriodRanges.covering(periods).spans
    assert len(spans) == 16 and all(
        any(start <= n <= end for start, end in spans) for n in periods
    )


def test_uncommitted_append_is_not_visible_to_readers(spark, folder):
    table = AppendTable(spark, folder)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(_create_key_value_df(spark, (1, "a")))
    with stopped_at_commit(folder):
        table.append(_create_key_value_df(spark, (2, "b")))
    table.append(_create_key_value_df(spark, (3, "c")))
    assert sorted(table.read().collect()) == [(1, "a"), (3, "c")]
    assert table.read(1).collect() == [(3, "c")]
    assert table.read(2).isEmpty()
    assert len(table.unused_folders()) == 1


def test_compaction_preserves_load_boundaries(spark, folder):
    table = AppendTable(spark, folder, fan_in=2)
    for load_id in range(5):
        table.append(spark.range(load_id, load_id + 1, numPartitions=1))
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4]
    assert sorted(row.id for row in table.read(1, 3).collect()) == [1, 2]


def test_run_paths_are_unique_and_under_configured_checkpoint_dir(spark):
    assert new_run_path(spark, "job").startswith(
        spark.conf.get(CHECKPOINT_DIR_CONF) + "/job-"
    )
    assert new_run_path(spark, "job") != new_run_path(spark, "job")


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
