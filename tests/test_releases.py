from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.sources import rewrites
from stallbook.sources.files import url_to_path
from stallbook.sources.releases import ConcurrentRunError, Store, publish_table
from stallbook.sources.scratch import get_scratch_root, stash
from stallbook.sources.tables import BIGINT, DATE, LOAD_LOG, Table
from tests.support import collect_sorted

NUMBERS, OTHERS = (Table(name, {"n": BIGINT}) for name in ("numbers", "others"))
MONTHLY_TABLE = Table("diary", {"day": DATE}, monthly_by="day")
TABLE_WITH_ID = Table("things", {"id": BIGINT, "n": BIGINT}, id="id")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "with space"))


@pytest.fixture
def numbers(spark):
    return lambda *bounds: spark.range(*bounds, numPartitions=2).toDF("n")


def test_publish_is_atomic_and_old_releases_stay_readable(spark, store, numbers):
    publish_table(spark, store.location, NUMBERS, numbers(1))
    draft = store.draft()
    draft.replace(NUMBERS, numbers(5, 7))
    draft.replace(OTHERS, draft.read(NUMBERS))
    assert collect_sorted(store.current().read(NUMBERS)) == [(0,)]
    assert not store.current().has(OTHERS)
    draft.publish()
    assert (
        collect_sorted(store.current().read(NUMBERS))
        == collect_sorted(store.current().read(OTHERS))
        == [(5,), (6,)]
    )
    assert collect_sorted(store.release(1).read(NUMBERS)) == [(0,)]


def test_second_publish_from_same_base_release_is_rejected(store, numbers):
    first, second = store.draft(), store.draft()
    first.replace(NUMBERS, numbers(1))
    second.replace(NUMBERS, numbers(2))
    first.publish()
    with pytest.raises(ConcurrentRunError):
        second.publish()
    assert collect_sorted(store.current().read(NUMBERS)) == [(0,)]


def test_failed_write_publishes_nothing(spark, store, numbers):
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        publish_table(
            spark, store.location, NUMBERS, numbers(4).selectExpr("6 div (3 - n) AS n")
        )
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.current().read(NUMBERS)


def test_overwriting_month_partition_preserves_other_partitions(spark, store):
    days_df = spark.sql(
        "VALUES DATE '2024-01-05', DATE '2024-02-05', DATE '2024-03-05', NULL AS diary(day)"
    )
    base_release = publish_table(spark, store.location, MONTHLY_TABLE, days_df)
    draft = store.draft()
    detached_df = draft.take(
        MONTHLY_TABLE, draft.folders(MONTHLY_TABLE, ["2024-02", "2024-03"])
    )
    draft.add(
        MONTHLY_TABLE, detached_df.where("month(day) = 2").selectExpr("day + 4 AS day")
    )
    assert collect_sorted(draft.read(MONTHLY_TABLE)) == [
        (None,),
        (date(2024, 1, 5),),
        (date(2024, 2, 9),),
    ]
    assert draft.folders(MONTHLY_TABLE, ["2024-01", "undated"]) == base_release.folders(
        MONTHLY_TABLE, ["2024-01", "undated"]
    )


def test_small_change_detaches_only_affected_files_and_small_files(
    spark, store, numbers, file_by_file, monkeypatch
):
    publish_table(spark, store.location, NUMBERS, numbers(200))
    draft = store.draft()
    assert collect_sorted(
        rewrites.detach_affected_rows(draft, NUMBERS, numbers(45, 47), ["n"])
    ) == collect_sorted(numbers(40, 60))
    assert rewrites.detach_affected_rows(
        draft, NUMBERS, numbers(900, 901), ["n"]
    ).isEmpty()
    assert collect_sorted(draft.read(NUMBERS)) == collect_sorted(
        numbers(40).union(numbers(60, 200))
    )
    monkeypatch.setattr(rewrites, "SMALL_FILE_BYTES", 1 << 20)
    assert (
        rewrites.detach_affected_rows(draft, NUMBERS, numbers(900, 901), ["n"]).count()
        == 180
    )
    assert not draft.folders(NUMBERS)


def test_single_files_can_be_detached_from_seeded_partitioned_table(
    store, numbers, tmp_path, file_by_file
):
    numbers(40).withColumn("half", F.col("n") < 20).write.partitionBy("half").parquet(
        f"{tmp_path}/numbers.parquet"
    )
    store.seed(str(tmp_path), [NUMBERS])
    draft = store.draft()
    assert collect_sorted(
        rewrites.detach_affected_rows(draft, NUMBERS, numbers(1), ["n"])
    ) == collect_sorted(numbers(20))
    assert collect_sorted(draft.read(NUMBERS)) == collect_sorted(numbers(20, 40))


def test_single_file_rewrite_preserves_partition_column(
    store, numbers, tmp_path, file_by_file
):
    table = Table("halves", {"half": BIGINT, "n": BIGINT})
    df = numbers(80).selectExpr("n div 40 AS half", "n")
    df.write.partitionBy("half").parquet(f"{tmp_path}/halves.parquet")
    store.seed(str(tmp_path), [table])
    draft = store.draft()
    for n in (1, 79, 1):
        assert draft.add(
            table, rewrites.detach_affected_rows(draft, table, numbers(n, n + 1), ["n"])
        ) == {"rows": 20}
        assert collect_sorted(draft.read(table)) == collect_sorted(df)


def test_manifest_lists_only_rewritten_files_up_to_limit(
    spark, store, numbers, file_by_file, monkeypatch
):
    monkeypatch.setattr(rewrites, "MOST_RETIRED_FILES", 2)
    publish_table(spark, store.location, NUMBERS, numbers(400))
    rewrite_stats = []
    for n in (0, 100, 200):
        draft = store.draft()
        counts = draft.add(
            NUMBERS,
            rewrites.detach_affected_rows(draft, NUMBERS, numbers(n, n + 1), ["n"]),
        )
        manifest = store.files.read_text(store.manifest(draft.publish().number))
        rewrite_stats.append((counts["rows"], manifest.count("/part-")))
    assert rewrite_stats == [(20, 1), (20, 2), (360, 0)]
    assert all(
        collect_sorted(store.release(number).read(NUMBERS))
        == collect_sorted(numbers(400))
        for number in (1, 2, 3, 4)
    )


def test_change_exceeding_file_limit_detaches_whole_folders(
    spark, store, numbers, file_by_file, monkeypatch
):
    monkeypatch.setattr(rewrites, "MOST_TOUCHED_FILES", 1)
    publish_table(spark, store.location, NUMBERS, numbers(200))
    draft = store.draft()
    assert collect_sorted(
        rewrites.detach_affected_rows(draft, NUMBERS, numbers(19, 21), ["n"])
    ) == collect_sorted(numbers(200))
    assert draft.tables[NUMBERS.name] == {}


def test_views_and_seeded_copies_skip_rewritten_file(
    spark, numbers, tmp_path, file_by_file
):
    store = Store(spark, f"{tmp_path}/it's 100% é+")
    log_df = numbers(100).selectExpr("n AS id", "NULL AS load_dttm")
    publish_table(spark, store.location, LOAD_LOG, log_df)
    draft = store.draft()
    draft.notes["views"] = {LOAD_LOG.name: "retiring"}
    draft.add(
        LOAD_LOG,
        rewrites.detach_affected_rows(
            draft, LOAD_LOG, log_df.where("id = 77"), ["id"]
        ).where("id != 77"),
    )
    (url,) = draft.publish().retired(draft.folders(LOAD_LOG))
    # Corrupt the file so that any scan of it fails. A view's schema is inferred from the first file only.
    Path(url_to_path(url).removeprefix("file:")).write_bytes(b"not Parquet")

    seeded = Store(spark, f"{tmp_path}/copy").seed(store.location, [LOAD_LOG])
    for df in (
        store.current().read(LOAD_LOG),
        seeded.read(LOAD_LOG),
        spark.table("retiring.load_dates"),
    ):
        assert collect_sorted(df, "id") == [(n,) for n in range(100) if n != 77]


def test_many_appends_are_compacted(store, numbers, monkeypatch):
    monkeypatch.setattr(rewrites, "FOLDERS_PER_COMPACTION", 3)
    draft = store.draft()
    for n in range(7):
        assert collect_sorted(rewrites.append(draft, NUMBERS, numbers(n, n + 1))) == [
            (n,)
        ]
    assert collect_sorted(draft.read(NUMBERS)) == [(n,) for n in range(7)]
    assert len(draft.folders(NUMBERS)) <= 3


@pytest.mark.parametrize("limit", [0, 2, 5])
def test_divide_routes_rows_to_main_and_side_tables(store, numbers, limit):
    draft = store.draft()
    metrics = draft.divide(
        NUMBERS, OTHERS, numbers(5), F.col("n") >= limit, largest=F.max("n")
    )
    assert metrics == {"rows": limit, "aside": 5 - limit, "largest": 4}
    assert collect_sorted(draft.read(NUMBERS)) == collect_sorted(numbers(limit))
    assert collect_sorted(draft.read(OTHERS)) == collect_sorted(numbers(limit, 5))


def test_ids_of_deleted_rows_are_not_reused(spark, store, numbers):
    df = numbers(5).withColumn("id", F.lit(None))
    first_ids, second_ids = (
        collect_sorted(
            publish_table(spark, store.location, TABLE_WITH_ID, df).read(TABLE_WITH_ID),
            "id",
        )
        for _ in range(2)
    )
    assert len({*first_ids, *second_ids}) == 10
    assert max(first_ids) < min(second_ids)


def test_task_retry_does_not_duplicate_rows_ids_or_counts(store, numbers):
    def fail_first_attempt(batches):
        attempt = TaskContext.get().attemptNumber()
        for batch in batches:
            yield batch.sort_by([("n", "descending" if attempt else "ascending")])
        if attempt == 0 and TaskContext.get().partitionId() == 1:
            raise OSError("executor lost")

    draft = store.draft()
    counts = draft.replace(
        TABLE_WITH_ID,
        numbers(50_000)
        .mapInArrow(fail_first_attempt, "n long")
        .withColumn("id", F.lit(None)),
    )
    stored_counts = (
        draft.read(TABLE_WITH_ID)
        .agg(F.count("*"), F.count_distinct("id"), F.count_distinct("n"))
        .first()
    )
    assert (counts["rows"], *stored_counts) == (50_000,) * 4


def test_completed_step_is_reused_only_for_same_run_id_and_base_release(
    spark, store, numbers
):
    interrupted = store.draft("monday")
    interrupted.step("write", lambda: interrupted.replace(NUMBERS, numbers(3)))
    assert store.draft("tuesday").step("write", lambda: {"again": True}) == {
        "again": True
    }
    resumed = store.draft("monday")
    assert resumed.step("write", lambda: {"again": True}) == {"rows": 3}
    assert resumed.publish().read(NUMBERS).count() == 3
    assert store.draft("monday").step("write", lambda: {"again": True}) == {
        "again": True
    }


def test_run_id_with_path_traversal_is_rejected(store):
    with pytest.raises(ValueError, match="run id"):
        store.draft("x/../../y")


def test_obsolete_folders_are_listed_but_not_removed(spark, store, numbers):
    replaced = publish_table(spark, store.location, NUMBERS, numbers(1))
    publish_table(spark, store.location, OTHERS, numbers(1))
    abandoned = store.draft()
    abandoned.replace(NUMBERS, numbers(2))
    publish_table(spark, store.location, NUMBERS, numbers(3))
    store.draft().replace(NUMBERS, numbers(4))
    assert store.obsolete_folders(keep=2) == [abandoned.folder]
    assert store.obsolete_folders(keep=1) == [replaced.folder, abandoned.folder]
    assert replaced.read(NUMBERS).count() == 1


def test_stash_writes_to_configured_checkpoint_dir(spark, numbers):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri) for file in stash(numbers(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
