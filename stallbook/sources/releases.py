"""Publish multiple Parquet tables atomically.

A job writes its tables to a new, unpublished folder, then commits them by creating
a small manifest that records the paths of each table:

    <location>/_releases/00000007.json
    <location>/data/00000007-<run>/<table>-<write>/[month=2024-10/]part-*.parquet

Readers use the latest release. Unchanged data is referenced in place rather than
copied. Files are never overwritten or deleted, so a failed job's output is invisible
to readers and earlier releases remain readable.

Tables restated by key also track the keys invalidated in their earlier folders (merge-on-read).
Merge targets track retired files, which have since been rewritten (copy-on-write).

A plain folder of `<table>.parquet` files or folders is treated as release 0.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterable
from copy import deepcopy
from functools import cached_property, reduce
from itertools import pairwise
from threading import Lock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stallbook.functions.ids import last_id_in_cycle, generate_surrogate_id
from stallbook.operators.sizing import try_broadcast
from stallbook.sources.files import FileSystemClient, is_under_paths
from stallbook.sources.frames import create_small_dataframe
from stallbook.sources.layout import (
    rebalance_by_month,
    month_partition,
    exclude_files_predicate,
    write_files,
)
from stallbook.sources.tables import (
    ACTION,
    FACTS,
    FACTS_BY_ORDER,
    KEPT,
    TABLES_WITH_IDS,
    TEXT,
    Table,
)
from stallbook.sources.views import refresh_views

# Manifest label for folders that are not partitioned by month and may contain any month.
ALL_MONTHS = "*"

# The label `outdates:<n>` lists folders of keys to exclude from the table's first n folders.
_INVALIDATES_PREFIX = "outdates:"

# Manifest label for the URLs of logically deleted files.
_RETIRED_LABEL = "retired"

_ID_NAMESPACES = {
    table.name: namespace for namespace, table in enumerate(TABLES_WITH_IDS, 1)
}

Months = Collection[str] | None

_log = logging.getLogger(__name__)


class ConcurrentRunError(RuntimeError):
    """Raised when another run published first. This run's writes are not visible, so it is safe to retry."""


def _label_matches_months(label: str, months: Months) -> bool:
    return not label.startswith((_INVALIDATES_PREFIX, _RETIRED_LABEL)) and (
        months is None or label == ALL_MONTHS or label in months
    )


def _max_id_in_row(table: Table) -> Column:
    return F.greatest(F.lit(0), *table.id_columns)


class Release:
    """A consistent snapshot of the tables at a location."""

    def __init__(
        self,
        spark: SparkSession,
        number: int,
        tables: dict,
        notes: dict,
        folder: str | None = None,
    ):
        self.spark = spark
        self.number = number
        self.tables: dict[str, dict[str, list[str]]] = tables
        self.notes = notes
        self.folder = folder

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    @property
    def facts(self) -> Table:
        """The fact table definition with the natural key used by this release."""
        return FACTS_BY_ORDER if self.notes.get("facts_by_order") else FACTS

    def folders(self, table: Table, months: Months = None) -> list[str]:
        """Return the folders that may contain rows for `months`, or all folders if `months` is None."""
        return [
            path
            for label, paths in self._listing(table).items()
            if _label_matches_months(label, months)
            for path in paths
        ]

    def all_folders(self) -> list[str]:
        entries = (
            entry for listing in self.tables.values() for entry in listing.items()
        )
        return [
            path
            for label, paths in entries
            if label != _RETIRED_LABEL
            for path in paths
        ]

    def retired(self, folders: Collection[str]) -> list[str]:
        """Return the URLs of the retired files in `folders`, which readers must skip."""
        return [
            url
            for listing in self.tables.values()
            for url in listing.get(_RETIRED_LABEL, ())
            if is_under_paths(url, folders)
        ]

    def own_folders(self, table: Table) -> list[str]:
        """Return the table's folders written by this release's run."""
        return [
            path for path in self.folders(table) if path.startswith(f"{self.folder}/")
        ]

    def layers(self, table: Table) -> list[tuple[list[str], list[str]]]:
        """Return the table's layers, oldest first, as (data folders, folders of deleted keys) pairs."""
        listing = self._listing(table)
        folders = self.folders(table)
        boundaries = sorted(
            int(label.removeprefix(_INVALIDATES_PREFIX))
            for label in listing
            if label.startswith(_INVALIDATES_PREFIX)
        )
        return [
            (
                folders[start:end],
                [
                    path
                    for boundary in boundaries[index:]
                    for path in listing[f"{_INVALIDATES_PREFIX}{boundary}"]
                ],
            )
            for index, (start, end) in enumerate(
                pairwise([0, *boundaries, len(folders)])
            )
            if start < end
        ]

    def scan(
        self, folders: list[str], schema: StructType, *metadata_cols: str
    ) -> DataFrame:
        """Read `folders`, skipping retired files and including any requested file metadata columns."""
        # External tables may have partition subfolders, which Spark can only discover in a separate read.
        external_paths = [
            path
            for path in folders
            if path.endswith(tuple(f"/{name}.parquet" for name in self.tables))
        ]
        dfs = []
        for paths in filter(
            None,
            (external_paths, [path for path in folders if path not in external_paths]),
        ):
            df = self.spark.read.schema(schema).parquet(*paths)
            retired_urls = self.retired(paths)
            dfs.append(
                (
                    df.where(exclude_files_predicate(retired_urls))
                    if retired_urls
                    else df
                ).selectExpr(*schema.names, *metadata_cols)
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_small_dataframe(self.spark, [], schema)
        )

    def read(self, table: Table, months: Months = None) -> DataFrame:
        """Read a table with its declared schema, pruning partitions to `months` if given."""
        return self._valid_rows(table, self.folders(table, months))

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def read_written(self, table: Table) -> DataFrame:
        """Read the rows written by this release's run, including their `action` column."""
        return self.scan(
            self.own_folders(table), table.schema.add(ACTION, TEXT)
        ).fillna(KEPT, ACTION)

    def read_with_actions(self, table: Table) -> DataFrame:
        """Read a merged table with the `action` that this release's run applied to each row."""
        df = self.read_written(table)
        if inherited_folders := sorted(
            set(self.folders(table)).difference(self.own_folders(table))
        ):
            df = df.union(
                self._valid_rows(table, inherited_folders).withColumn(
                    ACTION, F.lit(KEPT)
                )
            )
        return df

    def months_touched(self, table: Table, rows: DataFrame) -> Months:
        """Return the month partitions that `rows` fall in, or None if `table` has no partitions to prune."""
        if set(self._listing(table)) <= {ALL_MONTHS, _RETIRED_LABEL}:
            return None
        return {
            row[0] for row in rows.select(month_partition(table)).distinct().collect()
        }

    @cached_property
    def highest_id(self) -> int:
        """The maximum surrogate id used by any table in this release.

        Includes foreign keys with no matching dimension row, so a new dimension row cannot match
        orphaned orders. Tables are scanned once; later releases store the value in their notes.
        """
        if "highest_id" in self.notes:
            return self.notes["highest_id"]
        id_dfs = [
            self.read(table).select(_max_id_in_row(table))
            for table in TABLES_WITH_IDS
            if self.has(table)
        ]
        return (
            (reduce(DataFrame.union, id_dfs).groupBy().max().first()[0] or 0)
            if id_dfs
            else 0
        )

    def _valid_rows(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given folders of a table, excluding rows deleted by key."""
        if not table.restated_by or not folders:
            return self.scan(folders, table.schema)
        key_cols, dfs = list(table.restated_by), []
        for data_folders, deleted_key_folders in self.layers(table):
            df = self.scan(
                [path for path in data_folders if path in folders], table.schema
            )
            if deleted_key_folders:
                keys_df = self.scan(
                    deleted_key_folders,
                    StructType([table.schema[name] for name in key_cols]),
                )
                broadcast_df = try_broadcast(keys_df)
                df = df.join(
                    keys_df if broadcast_df is None else broadcast_df,
                    key_cols,
                    "left_anti",
                ).select(*table.columns)
            dfs.append(df)
        return reduce(DataFrame.union, dfs)

    def _listing(self, table: Table) -> dict[str, list[str]]:
        if not self.has(table):
            raise FileNotFoundError(
                f"No table {table.name} here; found: {sorted(self.tables) or 'nothing'}."
            )
        return self.tables[table.name]


class DraftRelease(Release):
    """An uncommitted release. Its writes are visible only to itself until it is published.

    Different tables may be written from different threads. Rows with a null id are assigned a
    surrogate id on write.
    """

    def __init__(
        self, store: Store, base: Release, run_id: str | None = None, job: str = "run"
    ):
        if run_id is not None and not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(f"A run id names a folder, so it cannot be {run_id!r}.")
        number = base.number + 1
        folder = f"{store.location}/data/{number:08d}-{run_id or uuid4().hex[:12]}"
        super().__init__(
            store.spark, number, deepcopy(base.tables), deepcopy(base.notes), folder
        )
        self._store = store
        self._base = base
        self._resumable = run_id is not None
        self._lock = Lock()
        if run_id:
            self.notes.setdefault("runs", {})[f"{job}/{run_id}"] = number

    def create_missing(self, *tables: Table) -> None:
        """Register any tables that do not exist yet as empty."""
        for table in tables:
            self.tables.setdefault(table.name, {})

    def clear(self, *tables: Table) -> None:
        """Truncate tables in the manifest. Their files are retained for readers of earlier releases."""
        for table in tables:
            self.tables[table.name] = {}

    def adopt(self, source: Release, *tables: Table) -> None:
        """Shallow-clone tables from another release, referencing their files without copying data."""
        for table in tables:
            self.tables[table.name] = deepcopy(source._listing(table))

    def take(
        self, table: Table, folders: Iterable[str], urls: Collection[str] = ()
    ) -> DataFrame:
        """Detach `folders` from a table, retire the files at `urls` in its other folders, and return their rows."""
        detached_folders = set(folders)
        if unknown_folders := detached_folders.difference(self.folders(table)):
            raise ValueError(f"{min(unknown_folders)} is not listed for {table.name}.")
        df = self.scan(sorted(detached_folders), table.schema)
        if parent_folders := [
            folder
            for folder in self.folders(table)
            if any(is_under_paths(url, [folder]) for url in urls)
        ]:
            retired_df = self.scan(parent_folders, table.schema, "_metadata").where(
                f"NOT ({exclude_files_predicate(urls)})"
            )
            df = df.union(retired_df.select(*table.columns))
        listing = {
            label: [path for path in paths if path not in detached_folders]
            for label, paths in self._listing(table).items()
        }
        listing[_RETIRED_LABEL] = [
            url
            for url in listing.get(_RETIRED_LABEL, ())
            if not is_under_paths(url, detached_folders)
        ] + list(urls)
        self.tables[table.name] = {
            label: paths for label, paths in listing.items() if paths
        }
        return df

    def outdate(self, table: Table, keys_table: Table) -> None:
        """Logically delete existing rows whose `restated_by` key is in `keys_table`. No data is written."""
        if folder_count := len(self.folders(table)):
            for folder in self.folders(keys_table):
                self._point_to(table, folder, f"{_INVALIDATES_PREFIX}{folder_count}")

    def add(self, table: Table, rows: DataFrame) -> dict:
        """Append `rows` to a table and return the counts from `write_files`."""
        path, counts = self._write(
            table,
            table.types,
            rows,
            {"month": month_partition(table)} if table.monthly_by else {},
            {},
        )
        self.create_missing(table)
        if table.monthly_by:
            for name in self._store.files.names(path, "month=*"):
                self._point_to(table, f"{path}/{name}", name.removeprefix("month="))
        elif counts["rows"]:
            self._point_to(table, path)
        return counts

    def replace(self, table: Table, rows: DataFrame) -> dict:
        """Replace the entire contents of a table with `rows`."""
        self.clear(table)
        return self.add(table, rows)

    def divide(
        self,
        table: Table,
        side_table: Table,
        rows: DataFrame,
        aside: Column,
        **metrics: Column,
    ) -> dict:
        """Append to both tables in one pass. Rows matching `aside` go to `side_table` and are counted as `aside`."""
        metrics = {**metrics, "rows": F.count_if(~aside), "aside": F.count_if(aside)}
        path, counts = self._write(
            table, table.types | side_table.types, rows, {"aside": aside}, metrics
        )
        self.create_missing(table, side_table)
        if counts["rows"]:
            self._point_to(table, f"{path}/aside=false")
        if counts["aside"]:
            self._point_to(side_table, f"{path}/aside=true")
        return counts

    def step(self, name: str, func: Callable[[], dict]) -> dict:
        """Run `func` and return its result, unless an earlier attempt with this run id completed the step.

        In that case, restore the checkpointed draft state and result. The result must be JSON-serializable.
        """
        if not self._resumable:
            return func()
        fs = self._store.files
        checkpoint_path = f"{self.folder}/_{name}.json"
        if not fs.exists(checkpoint_path):
            result = func()
            fs.create_text(
                checkpoint_path, json.dumps([self.tables, self.notes, result])
            )
        self.tables, self.notes, result = json.loads(fs.read_text(checkpoint_path))
        return result

    def publish(self, status: dict | None = None) -> Release:
        """Commit all writes atomically, recording the run's `status` in the notes."""
        self.notes["status"] = status or {}
        manifest = {"tables": self.tables, "notes": self.notes, "folder": self.folder}
        try:
            self._store.files.create_text(
                self._store.manifest(self.number), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentRunError(
                f"Release {self.number} was published by another run."
            ) from error
        _log.info(
            "Published release %s of %s: %s",
            self.number,
            self._store.location,
            self.notes["status"],
        )
        release = Release(self.spark, self.number, **manifest)
        refresh_views(release)
        return release

    def _point_to(self, table: Table, folder: str, label: str = ALL_MONTHS) -> None:
        self._listing(table).setdefault(label, []).append(folder)

    def _write(
        self,
        table: Table,
        types: dict,
        rows: DataFrame,
        partition_cols: dict,
        metrics: dict,
    ) -> tuple[str, dict]:
        if table is FACTS and self.facts is not FACTS:
            raise ValueError(
                "The facts here are keyed by their source order id, which this job would lose."
            )
        path = f"{self.folder}/{table.name}-{uuid4().hex[:8]}"
        if table.id:
            with self._lock:
                id_offset = last_id_in_cycle(
                    self.notes.setdefault("highest_id", self._base.highest_id)
                )
            rows = rows.withColumn(
                table.id,
                F.coalesce(
                    table.id,
                    generate_surrogate_id(id_offset, _ID_NAMESPACES.get(table.name, 0)),
                ),
            )
            metrics = {**metrics, "highest_id": F.max(_max_id_in_row(table))}
        counts = write_files(rows, types, path, partition_cols, metrics)
        if max_id := counts.pop("highest_id", None):
            with self._lock:
                self.notes["highest_id"] = max(self.notes["highest_id"], max_id)
        _log.info("Wrote %s rows of %s to %s", counts["rows"], table.name, path)
        return path, counts


class Store:
    """Manages the releases at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystemClient(spark, location)
        self.location = self.files.location

    def manifest(self, number: int) -> str:
        return f"{self.location}/_releases/{number:08d}.json"

    def release(self, number: int) -> Release:
        """Load a release by number."""
        if number:
            return Release(
                self.spark,
                number,
                **json.loads(self.files.read_text(self.manifest(number))),
            )
        names = self.files.names(self.location, "*.parquet")
        tables = {
            name.removesuffix(".parquet"): {ALL_MONTHS: [f"{self.location}/{name}"]}
            for name in names
        }
        return Release(self.spark, 0, tables, {})

    def current(self) -> Release:
        """Return the latest published release, or release 0 if there is none."""
        latest_manifest = self.files.last_name(f"{self.location}/_releases", "*.json")
        return self.release(
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )

    def draft(self, run_id: str | None = None, job: str = "run") -> DraftRelease:
        """Start a draft of the next release. Retries with the same `run_id` reuse completed steps."""
        return DraftRelease(self, self.current(), run_id, job)

    def published(self, run_id: str | None, job: str) -> Release | None:
        """Return the release that `job` already published under `run_id`, if any."""
        number = run_id and self.current().notes.get("runs", {}).get(f"{job}/{run_id}")
        return self.release(number) if number else None

    def seed(self, location: str, tables: Iterable[Table]) -> Release:
        """Initialize the store with shallow clones of the tables at `location`, leaving the source unchanged.

        This is a no-op if the store already has tables, so it is safe to call on every job start.
        """
        current = self.current()
        if current.tables:
            return current
        source = open_tables(self.spark, location)
        draft = DraftRelease(self, current)
        draft.adopt(source, *tables)
        draft.notes["highest_id"] = Release(
            self.spark, 0, draft.tables, source.notes
        ).highest_id
        return draft.publish()

    def obsolete_folders(self, keep: int) -> list[str]:
        """Return the run folders not referenced by the last `keep` releases, for a retention job to delete.

        Excludes runs that may still publish. References from locations seeded from this one are not tracked.
        """
        if keep < 1:
            raise ValueError("At least the current release must be kept.")
        latest = self.current().number
        data_root = f"{self.location}/data"
        retained = [
            self.release(number)
            for number in range(max(latest - keep, 0) + 1, latest + 1)
        ]
        referenced = {
            path.removeprefix(f"{data_root}/").partition("/")[0]
            for release in retained
            for path in release.all_folders()
        }
        return [
            f"{data_root}/{run}"
            for run in self.files.names(data_root)
            if run not in referenced and run < f"{latest + 1:08d}"
        ]


def open_tables(spark: SparkSession, location: str) -> Release:
    """Open the current tables at `location`, whether published by a job or stored as plain Parquet."""
    return Store(spark, location).current()


def publish_table(
    spark: SparkSession, location: str, table: Table, rows: DataFrame
) -> Release:
    """Publish a new release at `location` that replaces one table."""
    draft = Store(spark, location).draft()
    draft.replace(table, rebalance_by_month(rows, table))
    return draft.publish()
