"""Test the table store, scratch storage, and text file import and export."""

import itertools
import threading
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error

from servicebay import Store
from servicebay.parallel import run_in_parallel
from servicebay.session import settings
from servicebay.sources.schema import CUSTOMERS, NOTIFICATIONS
from servicebay.sources.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_and_clean_up,
    scratch_path,
    scratch_scope,
    shared_folder,
)
from servicebay.sources.store import (
    COMPACTION_FOLDER_THRESHOLD,
    Append,
    Replace,
    Upsert,
)
from servicebay.sources.text_files import FILE_FORMATS, export_table, import_table
from tests.support import assert_same_rows, to_multiset


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(Replace("one", spark.range(2)))
    failing_df = spark.range(1).select(
        raise_error("lost executor").cast("int").alias("id")
    )
    with pytest.raises(Exception, match="lost executor"):
        store.commit(Append("one", spark.range(5)), Replace("other", failing_df))
    reopened_store = Store(spark, tmp_path)
    assert reopened_store.names() == ["one"] and reopened_store.read("one").count() == 2


def test_reads_have_snapshot_isolation(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(Replace("numbers", spark.range(3)))
    snapshot_df = store.read("numbers")
    store.commit(Replace("numbers", snapshot_df.where("id > 0")))
    store.commit(drop=["numbers", "never made"])
    assert snapshot_df.count() == 3 and "numbers" not in store


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.commit(Replace("numbers", spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(Replace("numbers", spark.range(2)))
    assert Store(spark, tmp_path).read("numbers").count() == 1


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(Replace("numbers", spark.range(1)))
    with pytest.raises(ValueError, match="numbers holds"):
        store.commit(Append("numbers", spark.range(1).toDF("other")))


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    store, expected = Store(spark, tmp_path), {}
    for batch_id in range(COMPACTION_FOLDER_THRESHOLD + 4):
        keys = range(batch_id % 5, batch_id % 5 + 3)
        updates_df = spark.range(keys.start, keys.stop, numPartitions=1).withColumn(
            "turn", lit(batch_id)
        )
        store.commit(Upsert("latest", updates_df, ["id"]))
        expected |= dict.fromkeys(keys, batch_id)
    assert len(store.paths("latest")) == 4
    assert_same_rows(store.read("latest"), expected.items())


def test_compaction_preserves_rows_and_commit_stamp(spark, tmp_path):
    store = Store(spark, tmp_path)
    for batch_id in range(3):
        store.commit(Append("numbers", spark.range(2)), stamp=f"batch {batch_id}")
    store.compact("numbers")
    assert len(store.read("numbers").inputFiles()) == 1 and store.is_stamped(
        "numbers", "batch 2"
    )
    assert to_multiset(store.read("numbers")) == {(0,): 3, (1,): 3}


@pytest.mark.parametrize("write", [Append, Upsert])
def test_small_writes_are_compacted_without_rewriting_large_base(
    spark, tmp_path, write
):
    store = Store(spark, tmp_path)
    store.commit(Replace("numbers", spark.range(100_000), ["id"]))
    (base_path,) = store.paths("numbers")
    for row_id in range(-3 * COMPACTION_FOLDER_THRESHOLD, 0):
        store.commit(
            write("numbers", spark.range(row_id, row_id + 1, numPartitions=1), ["id"])
        )
        assert (
            store.paths("numbers")[0] == base_path
            and len(store.paths("numbers")) <= COMPACTION_FOLDER_THRESHOLD
        )
    assert_same_rows(
        store.read("numbers"), spark.range(-3 * COMPACTION_FOLDER_THRESHOLD, 100_000)
    )


def test_compaction_preserves_partitioning(spark, tmp_path):
    store = Store(spark, tmp_path)
    df = spark.range(6).withColumn("month", col("id") % 3)
    store.commit(Replace("bills", df, partition_by=["month"]), Append("bills", df))
    store.compact("bills")
    (folder,) = store.paths("bills")
    assert len(list(Path(folder).glob("month=*"))) == 3
    assert_same_rows(store.read("bills"), df.union(df))


def test_rolling_checkpoint_keeps_only_latest_result_on_disk(spark):
    with scratch_scope(spark):
        checkpoint, df = RollingCheckpoint(spark), spark.range(1)
        for _ in range(3):
            df = checkpoint.advance(lambda: materialize(df).union(df))
        success_markers = list(
            Path(urlparse(scratch_path(spark)).path).parent.rglob("_SUCCESS")
        )
        assert df.count() == 8 and len(success_markers) == 1


def test_shuffle_cleanup_stays_enabled_until_last_concurrent_job_finishes(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_started, second_started, first_finished = (
        threading.Event() for _ in range(3)
    )

    def build_config_df(started: threading.Event, wait_for: threading.Event):
        started.set()
        wait_for.wait(60)
        return spark.range(1).select(lit(spark.conf.get(config_key)).alias("setting"))

    def run_first_job():
        materialize_and_clean_up(
            spark, lambda: build_config_df(first_started, second_started)
        )
        first_finished.set()

    def run_second_job():
        first_started.wait(60)
        return (
            materialize_and_clean_up(
                spark, lambda: build_config_df(second_started, first_finished)
            )
            .first()
            .setting
        )

    assert run_in_parallel(
        spark, lambda job: job(), [run_first_job, run_second_job]
    ) == [None, "true"]
    assert spark.conf.get(config_key) == "false"


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        df = materialize(spark.range(10))
    assert df.count() == 10 and all(str(tmp_path) in path for path in df.inputFiles())


def test_scratch_scope_deletes_only_its_own_intermediate_results(spark):
    def is_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    before_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        assert is_on_disk(scoped_df)
    after_df = materialize(spark.range(1))
    assert [is_on_disk(df) for df in (before_df, scoped_df, after_df)] == [
        True,
        False,
        True,
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_export_import_round_trip_preserves_edge_case_text(
    spark, tmp_path, file_format
):
    # Synthetic edge cases for quoting, escaping, encoding and null handling.
    fragments = [
        "",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\t",
        "\0",
        "#",
        "null",
        "N",
        "é😀",
        "\ufeff",
    ]
    texts = [
        None,
        "long " * 50_000,
        *map("".join, itertools.product(fragments, repeat=3)),
    ]
    days = itertools.cycle(
        [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    )
    rows = [(text, day, text, text) for text, day in zip(texts, days)]
    folder = str(tmp_path / "files")
    export_table(spark.createDataFrame(rows, NOTIFICATIONS.schema), folder, file_format)
    parsed_df, corrupt_df = import_table(spark, folder, file_format, NOTIFICATIONS)
    assert_same_rows(parsed_df, rows)
    assert corrupt_df.isEmpty()


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_passwords_are_not_exported(spark, tmp_path, file_format):
    # The password is synthetic test data.
    customers_df = spark.createDataFrame(
        [{"id": "1001", "password": "made-up-secret"}], CUSTOMERS.schema
    )
    export_table(customers_df, str(tmp_path / "files"), file_format)
    assert not any(
        "secret" in file.read_text() for file in tmp_path.glob("files/part-*")
    )


@pytest.mark.parametrize(
    ("file_format", "lines"),
    [
        (
            "csv",
            [
                "starting_date,id",
                "2018-03-04,N0001",
                "soon,N0002",
                "2018-03-04,N0003,surplus",
            ],
        ),
        (
            "json",
            [
                '{"id": "N0001", "starting_date": "2018-03-04"}',
                '{"starting_date": "x"}',
                "{",
            ],
        ),
    ],
)
def test_import_returns_corrupt_records_separately(spark, tmp_path, file_format, lines):
    # The last two lines of each file are intentionally malformed.
    (tmp_path / "notices").write_text("\n".join(lines) + "\n")
    parsed_df, corrupt_df = import_table(
        spark, str(tmp_path), file_format, NOTIFICATIONS
    )
    assert_same_rows(parsed_df, [("N0001", date(2018, 3, 4), None, None)])
    assert {text for (text,) in to_multiset(corrupt_df)} == set(lines[-2:])
