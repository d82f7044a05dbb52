"""Full and incremental refresh of the customer report mart.

The mart, its rejected rows and the load log share one location and are published atomically.
The watermark therefore never advances without the corresponding rows, and a refresh that
fails partway is safe to retry.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import from_micros, utc_midnight
from stallbook.operators.execution import run_concurrently
from stallbook.operators.sizing import try_broadcast
from stallbook.plans.changes import (
    ALL_TIMESTAMP_COLUMNS,
    DIMENSION_TIMESTAMP_COLUMNS,
    INITIAL_WATERMARK,
    is_after_watermark,
    orders_changed_since,
    changes_by_customer,
    get_watermark,
    with_log_entry,
)
from stallbook.plans.report import (
    ReportShape,
    build_customer_report,
    cast_to_mart_types,
    with_existing_ids,
)
from stallbook.plans.star import Warehouse
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.releases import DraftRelease, Release, Store, open_tables
from stallbook.sources.rewrites import delete_by_keys
from stallbook.sources.tables import (
    ACTION,
    AFFECTED_CUSTOMERS,
    INSERTED,
    LOAD_LOG,
    MART,
    MART_AMOUNTS,
    MART_NULLABLE,
    MART_REJECTS,
    UPDATED,
)

_REJECTED = "rejected"


class MartConstraintError(ValueError):
    """Raised when a mart constraint is violated. Nothing is published."""


@dataclass(frozen=True)
class RefreshRules:
    """Configuration for a mart refresh.

    on_violation: whether a report row with a missing or overflowing value is written to the rejects
        table ("reject") or fails the refresh ("fail").
    mark_from: which timestamps of the changed orders determine the next watermark. With "dimensions",
        facts newer than all their dimension rows are reprocessed by the next refresh; "all" also
        includes the fact timestamps.
    exact_mark: the log stores only dates, so a refresh reprocesses the watermark's entire day. If True,
        resume from the exact timestamp where the last refresh ended, which is stored with the release.
    idle_date: the date to log if no order has changed. Late-arriving rows with an earlier timestamp
        are never picked up, so by default the watermark does not advance.
    """

    on_violation: Literal["reject", "fail"] = "reject"
    mark_from: Literal["dimensions", "all"] = "dimensions"
    exact_mark: bool = False
    idle_date: date | None = None

    def __post_init__(self):
        if self.on_violation not in ("reject", "fail") or self.mark_from not in (
            "dimensions",
            "all",
        ):
            raise ValueError(f"Unknown rule in {self}.")

    @property
    def stamps(self) -> tuple[str, ...]:
        """The timestamp columns that determine the next watermark."""
        return (
            ALL_TIMESTAMP_COLUMNS
            if self.mark_from == "all"
            else DIMENSION_TIMESTAMP_COLUMNS
        )

    def loaded_at(self) -> Column:
        """Return an aggregate expression for the latest timestamp across the watermark columns."""
        return F.max(F.greatest(*self.stamps)).alias("loaded_at")

    def mark_of(self, release: Release) -> datetime:
        """Return the release's watermark. Rows with a later timestamp count as changed."""
        if self.exact_mark and "mark" in release.notes:
            return datetime.fromisoformat(release.notes["mark"])
        return utc_midnight(get_watermark(release.read(LOAD_LOG)))

    def next_mark(self, watermark: datetime, latest_micros: int | None) -> datetime:
        """Return the next watermark, given the changed orders' `loaded_at` in microseconds."""
        if latest_micros is not None:
            return from_micros(latest_micros)
        return utc_midnight(self.idle_date) if self.idle_date else watermark


@dataclass(frozen=True)
class RefreshStatus:
    """The result of a refresh. Each computed report row counts as inserted, updated or rejected.

    A full refresh skips change detection, so its `changed_orders` and `affected_customers` are None.
    """

    mode: str
    release: int
    inserted: int
    updated: int
    rejected: int
    previous_mark: date
    logged_date: date
    changed_orders: int | None = None
    affected_customers: int | None = None

    @classmethod
    def of(cls, release: Release) -> RefreshStatus:
        """Return the status of the refresh that published `release`."""
        status = dict(release.notes["status"])
        previous, logged = (
            datetime.fromisoformat(watermark).date()
            for watermark in status.pop("marks")
        )
        return cls(
            release=release.number, previous_mark=previous, logged_date=logged, **status
        )

    def __str__(self) -> str:
        return ", ".join(
            f"{name}: {value}"
            for name, value in asdict(self).items()
            if value is not None
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the status as a single-row DataFrame."""
        types = {"mode": "string", "previous_mark": "date", "logged_date": "date"}
        schema = ", ".join(f"{name} {types.get(name, 'long')}" for name in asdict(self))
        return create_small_dataframe(spark, [asdict(self)], schema)


class MartRefresh:
    """A two-step refresh: write the full or incremental report, then call `log_and_publish`.

    A retry with the same `run_id` skips a report that has already been written.
    """

    def __init__(
        self,
        store: Store,
        warehouse: Warehouse,
        rules: RefreshRules = RefreshRules(),
        run_id: str | None = None,
    ):
        self.warehouse, self.rules = warehouse, rules
        self.draft = store.draft(run_id, "refresh")
        self.draft.create_missing(LOAD_LOG)
        self._status: dict = {}

    def write_all(self, shape: ReportShape) -> None:
        """Rebuild the report from all orders, discarding the existing mart and its load log."""
        self._status = self.draft.step("full_report", partial(self._write_all, shape))

    def write_changes(self) -> None:
        """Recompute the full report history of customers with an order changed since the watermark.

        Replacing all of their rows handles new customers, new months and restated months, and gives
        the same result as a full refresh. Other customers' rows are not rewritten.
        """
        self._status = self.draft.step("changed_report", self._write_changes)

    def log_and_publish(self) -> RefreshStatus:
        """Append an entry to the load log and publish the new mart."""
        previous, logged = map(datetime.fromisoformat, self._status["marks"])
        return RefreshStatus.of(
            _log_and_publish(self.draft, previous, logged, self._status)
        )

    def _write_all(self, shape: ReportShape) -> dict:
        self.draft.clear(LOAD_LOG, AFFECTED_CUSTOMERS)
        self.draft.notes.pop("mark", None)
        metrics = _write_full_report(self.draft, self.warehouse, shape, self.rules)
        return self._describe(
            "full", metrics, utc_midnight(INITIAL_WATERMARK), metrics["newest"]
        )

    def _write_changes(self) -> dict:
        draft = self.draft
        shape = ReportShape(**self.draft.notes.get("shape", {}))
        watermark = (
            self.rules.mark_of(draft)
            if draft.has(MART)
            else utc_midnight(INITIAL_WATERMARK)
        )
        draft.replace(
            AFFECTED_CUSTOMERS,
            changes_by_customer(self.warehouse, watermark, self.rules.stamps),
        )
        affected = draft.read(AFFECTED_CUSTOMERS)

        customers = affected.select("customer_id")
        report = build_customer_report(
            self.warehouse.joined(customers, "customer_id", "left_semi"),
            shape,
            stamps=(),
        )
        counts, (customer_count, order_count, latest_micros) = run_concurrently(
            draft.spark,
            partial(
                _write_report,
                draft,
                _restate_customer_rows(
                    draft, customers, cast_to_mart_types(report), shape
                ),
                self.rules,
            ),
            affected.agg(
                F.count("*"), F.sum("changed_orders"), _max_loaded_at_micros()
            ).first,
        )
        status = self._describe("incremental", counts, watermark, latest_micros)
        return {
            **status,
            "changed_orders": order_count or 0,
            "affected_customers": customer_count,
        }

    def _describe(
        self, mode: str, counts: dict, watermark: datetime, latest_micros: int | None
    ) -> dict:
        return {
            "mode": mode,
            **{action: counts[action] for action in (INSERTED, UPDATED, _REJECTED)},
            "marks": [
                watermark.isoformat(),
                self.rules.next_mark(watermark, latest_micros).isoformat(),
            ],
        }


def _max_loaded_at_micros() -> Column:
    return F.unix_micros(F.max("loaded_at"))


def _log_and_publish(
    draft: DraftRelease,
    previous: datetime,
    watermark: datetime,
    status: dict | None = None,
) -> Release:
    """Log and publish. A fact-only change may log an earlier date, but the exact watermark never decreases."""
    draft.replace(LOAD_LOG, with_log_entry(draft.read(LOAD_LOG), watermark.date()))
    stored_watermark = datetime.fromisoformat(
        draft.notes.get("mark", previous.isoformat())
    )
    draft.notes["mark"] = max(stored_watermark, previous, watermark).isoformat()
    return draft.publish(status)


def _with_action(report: DataFrame, action: Column) -> DataFrame:
    return report.withColumn(
        ACTION, F.when(F.isnull("violations"), action).otherwise(_REJECTED)
    )


def _restate_customer_rows(
    draft: DraftRelease, customers: DataFrame, report: DataFrame, shape: ReportShape
) -> DataFrame:
    """Delete the existing rows of the affected `customers` and carry their ids over to the new `report`."""
    draft.create_missing(MART)
    existing_ids = draft.read(MART).select(*shape.row_key, MART.id)
    if (broadcast_customers := try_broadcast(customers)) is not None:
        existing_ids = existing_ids.join(
            broadcast_customers, "customer_id", "left_semi"
        )
    for table in (MART, MART_REJECTS):
        delete_by_keys(draft, table, AFFECTED_CUSTOMERS)
    restated = with_existing_ids(report, existing_ids, shape)
    return _with_action(
        restated, F.when(F.isnull(MART.id), INSERTED).otherwise(UPDATED)
    )


def _write_full_report(
    draft: DraftRelease, warehouse: Warehouse, shape: ReportShape, rules: RefreshRules
) -> dict:
    draft.clear(MART, MART_REJECTS)
    draft.notes["shape"] = asdict(shape)
    report = cast_to_mart_types(
        build_customer_report(warehouse, shape, rules.stamps)
    ).withColumn(MART.id, F.lit(None))
    return _write_report(
        draft,
        _with_action(report, F.lit(INSERTED)),
        rules,
        newest=_max_loaded_at_micros(),
    )


def _write_report(
    draft: DraftRelease, report: DataFrame, rules: RefreshRules, **metrics: Column
) -> dict:
    """Write the mart and its rejects, then validate the new files, since Parquet enforces neither keys nor NOT NULL."""
    existing_folders = set(draft.folders(MART))
    has_violations = F.isnotnull("violations")
    rejected_count = F.count_if(F.col(ACTION) == _REJECTED)
    counts = draft.divide(
        MART, MART_REJECTS, report, has_violations, rejected=rejected_count, **metrics
    )
    if rules.on_violation == "fail" and counts["rejected"]:
        newly_rejected = draft.read_written(MART_REJECTS).where(
            F.col(ACTION) == _REJECTED
        )
        example = (
            newly_rejected.select(*MART.key, "violations")
            .first()
            .asDict(recursive=True)
        )
        raise MartConstraintError(
            f"The mart cannot take {counts['rejected']} rows of the report, such as {example}."
        )
    validate_mart(
        draft.scan(
            [path for path in draft.folders(MART) if path not in existing_folders],
            MART.schema,
        )
    )
    return counts


def validate_mart(mart: DataFrame) -> None:
    """Raise MartConstraintError if a required column is null or an id is duplicated.

    The null check relies on Parquet file statistics. The uniqueness check builds one bitmap per
    bucket of 64 consecutive ids and compares its bit count with the bucket's row count.
    """
    rows_with_nulls = mart.where(
        " OR ".join(
            f"{name} IS NULL" for name in MART.columns if name not in MART_NULLABLE
        )
    )
    duplicates_by_bucket = mart.groupBy(F.shiftright(MART.id, 6)).agg(
        F.expr(
            f"count(*) - bit_count(bit_or(shiftleft(1L, int({MART.id} & 63)))) AS surplus"
        )
    )
    example, (duplicate_count,) = run_concurrently(
        mart.sparkSession,
        rows_with_nulls.first,
        duplicates_by_bucket.agg(F.sum("surplus")).first,
    )
    if example:
        raise MartConstraintError(
            f"The mart lacks a required value in {example.asDict()}."
        )
    if duplicate_count:
        raise MartConstraintError(
            f"The mart has {duplicate_count} rows that repeat an id."
        )


def rebuild_mart(
    spark: SparkSession,
    warehouse_dir: str,
    mart_dir: str,
    shape: ReportShape = ReportShape(),
    rules: RefreshRules = RefreshRules(),
    run_id: str | None = None,
) -> RefreshStatus:
    """Rebuild the mart from the entire warehouse and start a new load log.

    Subsequent refreshes reuse the report options given in `shape`.
    """
    store = Store(spark, mart_dir)
    if existing_release := store.published(run_id, "refresh"):
        return RefreshStatus.of(existing_release)
    refresh = MartRefresh(store, Warehouse.at(spark, warehouse_dir), rules, run_id)
    refresh.write_all(shape)
    return refresh.log_and_publish()


def refresh_mart(
    spark: SparkSession,
    warehouse_dir: str,
    mart_dir: str,
    rules: RefreshRules = RefreshRules(),
    run_id: str | None = None,
) -> RefreshStatus:
    """Incrementally refresh the mart from its watermark. A missing mart starts from the initial watermark."""
    store = Store(spark, mart_dir)
    if existing_release := store.published(run_id, "refresh"):
        return RefreshStatus.of(existing_release)
    refresh = MartRefresh(store, Warehouse.at(spark, warehouse_dir), rules, run_id)
    refresh.write_changes()
    return refresh.log_and_publish()


def take_over_log(
    spark: SparkSession,
    warehouse_dir: str,
    log_dir: str,
    mart_dir: str,
    shape: ReportShape = ReportShape(),
    all_facts: bool = False,
) -> Release:
    """Bootstrap a mart from an existing load log, using the facts up to its watermark (or all, if `all_facts`).

    The log is preserved, so the first `refresh_mart` resumes from its watermark.
    """
    draft = Store(spark, mart_dir).draft()
    draft.adopt(open_tables(spark, log_dir), LOAD_LOG)
    draft.notes.pop("mark", None)
    warehouse = Warehouse.at(spark, warehouse_dir)
    report_source = (
        warehouse
        if all_facts
        else warehouse.where(~is_after_watermark(get_watermark(draft.read(LOAD_LOG))))
    )
    _write_full_report(draft, report_source, shape, RefreshRules())
    return draft.publish()


def advance_watermark(
    spark: SparkSession,
    warehouse_dir: str,
    log_dir: str,
    rules: RefreshRules = RefreshRules(),
) -> Release:
    """Append the next watermark to the load log of a report that is refreshed externally."""
    draft = Store(spark, log_dir).draft()
    draft.create_missing(LOAD_LOG)
    watermark = rules.mark_of(draft)
    changes = orders_changed_since(Warehouse.at(spark, warehouse_dir), watermark)
    latest_micros = changes.agg(F.unix_micros(rules.loaded_at())).first()[0]
    return _log_and_publish(draft, watermark, rules.next_mark(watermark, latest_micros))


def read_report_with_rejects(release: Release) -> DataFrame:
    """Union the mart and its rejected rows, with widened types and the `action` column. Rejected rows have no id."""
    mart, rejects = map(release.read_with_actions, (MART, MART_REJECTS))
    rejects = rejects.withColumns(
        {name: F.col(f"amounts.{name}") for name in MART_AMOUNTS}
    )
    return rejects.drop("amounts").unionByName(mart, allowMissingColumns=True)
