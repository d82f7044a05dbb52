"""Incremental updates and compaction for large tables, avoiding full rewrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.sizing import estimated_bytes, try_broadcast
from stallbook.sources.files import FileSystemClient, is_under_paths
from stallbook.sources.layout import rebalance_by_month
from stallbook.sources.releases import DraftRelease
from stallbook.sources.tables import Table

# Affected partitions up to this total size are rewritten without file-level pruning.
REWRITE_BYTES = 1 << 30

# Files below this size are compacted whenever their partition changes, so they do not accumulate.
SMALL_FILE_BYTES = 4 << 20

# Above this many affected files, rewrite whole partitions to avoid collecting all paths to the driver.
MOST_TOUCHED_FILES = 20_000

# Rewrite a whole folder once its retired files would exceed this count or half of its files.
MOST_RETIRED_FILES = 2_000

# Compact a partition's small folders whenever appends bring its folder count to a multiple of this.
FOLDERS_PER_COMPACTION = 32

# Compact a restated table once it has this many layers, or the later layers together exceed the first in size.
MOST_LAYERS = 8


def detach_affected_rows(
    draft: DraftRelease, table: Table, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Detach and return a subset of the table with every row matching the materialized `changes_df` on `key`.

    The caller must write the updated subset back. It consists of the affected month partitions or,
    if those are large and the changes are few, only their small files and files with matching keys.
    """
    draft.create_missing(table)
    months = draft.months_touched(table, changes_df)
    existing_df = draft.read(table, months)
    folders = draft.folders(table, months)
    keys_df = (
        try_broadcast(changes_df.select(*key))
        if folders and estimated_bytes(existing_df) > REWRITE_BYTES
        else None
    )
    if keys_df is None:
        return draft.take(table, folders)

    file_keys_df = draft.scan(
        folders, table.schema, "_metadata.file_path", "_metadata.file_size"
    )
    file_keys_df = file_keys_df.select(*key, "file_path", "file_size")
    affected_df = file_keys_df.join(keys_df, list(key), "left_semi").union(
        file_keys_df.where(F.col("file_size") < SMALL_FILE_BYTES)
    )
    urls = sorted(
        url
        for (url,) in affected_df.select("file_path")
        .distinct()
        .take(MOST_TOUCHED_FILES + 1)
    )
    if len(urls) > MOST_TOUCHED_FILES or not all(
        is_under_paths(url, folders) for url in urls
    ):
        return draft.take(table, folders)
    folders_to_compact = [
        folder for folder in folders if _needs_compaction(draft, folder, urls)
    ]
    return draft.take(
        table,
        folders_to_compact,
        [url for url in urls if not is_under_paths(url, folders_to_compact)],
    )


def _needs_compaction(
    draft: DraftRelease, folder: str, affected_urls: list[str]
) -> bool:
    if not (
        affected_count := sum(is_under_paths(url, [folder]) for url in affected_urls)
    ):
        return False
    return affected_count + len(draft.retired([folder])) > min(
        MOST_RETIRED_FILES, FileSystemClient(draft.spark, folder).count(folder) / 2
    )


def delete_by_keys(draft: DraftRelease, table: Table, keys_table: Table) -> None:
    """Delete a restated table's rows whose key is in the draft's `keys_table`. Call before adding replacements.

    Deletes are merge-on-read, so usually no data is written. Read cost grows with each layer, so
    the remaining rows are periodically compacted.
    """
    draft.create_missing(table)
    draft.outdate(table, keys_table)
    layer_sizes = [
        estimated_bytes(draft.scan(folders, table.schema))
        for folders, _ in draft.layers(table)
    ]
    if len(layer_sizes) >= MOST_LAYERS or sum(layer_sizes[1:]) > sum(layer_sizes[:1]):
        draft.replace(table, draft.read(table))


def append(draft: DraftRelease, table: Table, rows: DataFrame) -> DataFrame:
    """Add rows to an append-only table and read them back, periodically compacting small folders."""
    draft.create_missing(table)
    partitions_to_compact = (
        paths
        for paths in draft.tables[table.name].values()
        if len(paths) % FOLDERS_PER_COMPACTION == 0
    )
    if small_folders := [
        path
        for paths in partitions_to_compact
        for path in paths
        if FileSystemClient(draft.spark, path).size(path) <= REWRITE_BYTES
    ]:
        draft.add(table, rebalance_by_month(draft.take(table, small_folders), table))
    return append_and_read_back(draft, table, rebalance_by_month(rows, table))


def append_and_read_back(
    draft: DraftRelease, table: Table, rows: DataFrame
) -> DataFrame:
    """Append rows to a table and read them back from storage, which is cheaper than recomputing them."""
    draft.create_missing(table)
    existing_folders = set(draft.folders(table))
    draft.add(table, rows)
    return draft.scan(
        [path for path in draft.folders(table) if path not in existing_folders],
        table.schema,
    )
