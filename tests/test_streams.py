"""Streaming results must match a batch run over all rows, even with out-of-order input and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from stallbook import trials
from stallbook.crosscheck import get_sql
from stallbook.sources.releases import DraftRelease
from stallbook.sources.tables import (
    CUSTOMERS,
    FACTS,
    SOURCE_ORDERS,
    STAGED_CUSTOMERS,
    STAGED_FACTS,
    STAGED_ORDERS,
    WAREHOUSE_TABLES,
    Table,
)
from stallbook.streaming.figures import LIVE_METRICS, start_live_figures
from stallbook.streaming.loads import (
    STREAMED_ORDERS,
    start_order_staging,
    start_warehouse_load,
)
from stallbook.streaming.merges import (
    start_customer_merge,
    start_fact_merge,
    start_queues,
)
from stallbook.streaming.monitors import (
    DAILY_COUNTS,
    STALLED_ORDERS,
    start_stalled_orders,
    start_status_counts,
)
from stallbook.streaming.report import LIVE_REPORT
from stallbook.streaming.runner import Pace, await_streams
from stallbook.trials.sandbox import Sandbox
from stallbook.trials.streams import streamed_facts
from tests.market import dirty_market, progress, write_rows
from tests.support import assert_matches_sql, collect_sorted

ROWS = dirty_market().rows

pytestmark = pytest.mark.usefixtures("file_by_file")


@dataclass
class InputDirectory:
    """A streaming source directory that tests write input files to."""

    folder: Path

    def __str__(self) -> str:
        return str(self.folder)

    def drop(self, table: Table, rows: list[dict]) -> None:
        """Write a Parquet file with an mtime about a year before the previous file's, to simulate late arrival."""
        file_index = len(list(self.folder.glob("*")))
        write_rows(table, rows, self.folder / f"{file_index}.parquet")
        os.utime(self.folder / f"{file_index}.parquet", (1e9 - file_index * 3e7,) * 2)

    def feed_with_crashes(
        self, table: Table, start_query: Callable, repeats: int = 0
    ) -> float:
        """Stream a table in two shuffled batches, injecting a failure into each.

        The first run fails just after publishing, the second fails before publishing, and the third completes.

        Returns the number of times the final run read its micro-batch.
        """
        rng = Random(3)
        original_publish = DraftRelease.publish
        rows = ROWS[table] + rng.sample(ROWS[table], repeats)
        rng.shuffle(rows)

        def fail(draft: DraftRelease) -> None:
            raise OSError("power cut")

        for batch, stub in (
            (rows[::2], lambda draft: fail(original_publish(draft))),
            (rows[1::2], fail),
        ):
            self.drop(table, batch)
            with patch.object(DraftRelease, "publish", stub), pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                start_query().awaitTermination()
        query = start_query()
        query.awaitTermination()
        return query.recentProgress[0].numInputRows / len(rows[1::2])


@pytest.fixture
def inbox(tmp_path) -> InputDirectory:
    return InputDirectory(tmp_path)


def test_order_staging(spark, odd_dir, inbox):
    sandbox = Sandbox(spark)
    start_query = partial(
        start_order_staging, spark, str(inbox), odd_dir, sandbox.location
    )
    inbox.feed_with_crashes(SOURCE_ORDERS, start_query, repeats=60)
    assert_matches_sql(
        sandbox.read(STREAMED_ORDERS), odd_dir, get_sql(trials.stream_source_staging)
    )


def test_warehouse_load(spark, odd_dir, inbox):
    sandbox = Sandbox(spark, odd_dir, *WAREHOUSE_TABLES)
    start_query = partial(
        start_warehouse_load, spark, str(inbox), odd_dir, sandbox.location
    )
    assert inbox.feed_with_crashes(SOURCE_ORDERS, start_query, repeats=60) == 1
    assert_matches_sql(
        streamed_facts(sandbox), odd_dir, get_sql(trials.stream_warehouse_load)
    )
    assert set(collect_sorted(sandbox.read(STAGED_ORDERS.set_aside), "reason")) == {
        ("no_customer",),
        ("null_key",),
    }


@pytest.mark.parametrize(
    ("queue", "table", "start", "trial"),
    [
        (STAGED_FACTS, FACTS, start_fact_merge, trials.stream_fact_merge),
        (
            STAGED_CUSTOMERS,
            CUSTOMERS,
            start_customer_merge,
            trials.stream_customer_merge,
        ),
    ],
    ids=["facts", "customers"],
)
def test_merges(spark, odd_dir, inbox, queue, table, start, trial):
    sandbox = Sandbox(spark, odd_dir, table)
    inbox.feed_with_crashes(queue, lambda: start(spark, str(inbox), sandbox.location))
    assert_matches_sql(
        sandbox.read(table).select(sandbox.previous_id(table), "*"),
        odd_dir,
        get_sql(trial),
    )
    assert sandbox.read(queue.set_aside).count() == sum(
        None in map(row.get, table.key) for row in ROWS[queue]
    )
    interim, final = (
        collect_sorted(sandbox.release(number).read(table), table.id, *table.key)
        for number in (2, 3)
    )
    assert set(interim) < set(final), "ids never change"
    assert len({row[0] for row in final}) == len(final)


def test_fact_and_customer_streams_update_live_report(spark, odd_dir, tmp_path):
    sandbox = Sandbox(spark, odd_dir, *WAREHOUSE_TABLES)
    input_dirs = {
        queue: InputDirectory(tmp_path / queue.name)
        for queue in (STAGED_FACTS, STAGED_CUSTOMERS)
    }
    for offset in (1, 0):
        for queue, input_dir in input_dirs.items():
            input_dir.drop(queue, ROWS[queue][offset::2] + ROWS[queue][:20])
        await_streams(
            start_queues(spark, *map(str, input_dirs.values()), sandbox.location)
        )
    assert_matches_sql(
        sandbox.read(LIVE_REPORT), odd_dir, get_sql(trials.stream_queues_to_report)
    )


def test_batch_is_retried_after_publish_conflict(spark, odd_dir, inbox):
    sandbox = Sandbox(spark, odd_dir, CUSTOMERS)
    original_publish = DraftRelease.publish

    def publish_with_conflict(draft: DraftRelease):
        if draft.number == 2:
            original_publish(sandbox.draft())
        return original_publish(draft)

    inbox.drop(STAGED_CUSTOMERS, ROWS[STAGED_CUSTOMERS])
    with patch.object(DraftRelease, "publish", publish_with_conflict):
        start_customer_merge(spark, str(inbox), sandbox.location).awaitTermination()
    assert sandbox.current().number == 3
    merged_df = sandbox.read(CUSTOMERS).select(sandbox.previous_id(CUSTOMERS), "*")
    assert_matches_sql(merged_df, odd_dir, get_sql(trials.stream_customer_merge))


def test_live_metrics(spark, odd_dir, inbox):
    sandbox = Sandbox(spark)
    inbox.feed_with_crashes(
        FACTS, lambda: start_live_figures(spark, str(inbox), odd_dir, sandbox.location)
    )
    assert_matches_sql(
        sandbox.read(LIVE_METRICS), odd_dir, get_sql(trials.stream_mart_refresh)
    )


def test_status_counts(spark, odd_dir, inbox):
    sandbox = Sandbox(spark)
    inbox.feed_with_crashes(
        STAGED_FACTS,
        lambda: start_status_counts(spark, str(inbox), odd_dir, sandbox.location),
        60,
    )
    assert_matches_sql(
        sandbox.read(DAILY_COUNTS), odd_dir, get_sql(trials.stream_daily_status_counts)
    )


def test_stalled_orders(spark, odd_dir, inbox):
    sandbox = Sandbox(spark)
    inbox.feed_with_crashes(
        STAGED_FACTS,
        lambda: start_stalled_orders(spark, str(inbox), sandbox.location),
        60,
    )
    assert_matches_sql(
        sandbox.read(STALLED_ORDERS), odd_dir, get_sql(trials.stream_stalled_orders)
    )


def test_running_stream_reports_stalled_order_until_status_advances(spark, inbox):
    sandbox = Sandbox(spark)
    query = start_stalled_orders(
        spark, str(inbox), sandbox.location, Pace("100 milliseconds")
    )

    def count_stalled_after_update(load_dttm: str, **overrides) -> int:
        foreign_keys = dict.fromkeys(FACTS.foreign_ids, 1)
        inbox.drop(
            STAGED_FACTS,
            [{**foreign_keys, **progress(**overrides), "load_dttm": load_dttm}],
        )
        query.processAllAvailable()
        return sandbox.read(STALLED_ORDERS).count()

    try:
        assert count_stalled_after_update("2025-01-01") == 0
        assert count_stalled_after_update("2025-01-15", created=None) == 0
        assert (
            count_stalled_after_update("2025-01-15 00:00:00.000001", created=None) == 1
        )
        assert count_stalled_after_update("2025-01-01", status="done") == 0
        assert count_stalled_after_update("2024-12-01") == 0
    finally:
        query.stop()


def test_lost_checkpoint_raises_instead_of_double_counting(spark, odd_dir, inbox):
    sandbox = Sandbox(spark)
    draft = sandbox.draft()
    draft.notes["streams"] = {"live_figures": {"checkpoint": "another", "batch": 0}}
    draft.publish()
    inbox.drop(FACTS, ROWS[FACTS])
    with pytest.raises(StreamingQueryException, match="CheckpointMismatchError"):
        start_live_figures(
            spark, str(inbox), odd_dir, sandbox.location
        ).awaitTermination()
