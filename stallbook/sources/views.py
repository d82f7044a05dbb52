"""Catalog views over the current release, so SQL users can query published tables by name."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from typing import TYPE_CHECKING

from stallbook.sources.layout import exclude_files_predicate
from stallbook.sources.tables import DIMENSIONS, LOAD_LOG, MART, Table

if TYPE_CHECKING:
    from stallbook.sources.releases import Release


def quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def refresh_views(release: Release) -> None:
    """Point the views configured in `release.notes` at the release's files. Each is replaced in a single statement."""
    view_databases = release.notes.get("views", {})
    for table in (*DIMENSIONS, release.facts, MART, LOAD_LOG):
        if database := view_databases.get(table.name):
            release.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
            )
            release.spark.sql(
                f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{table.name} AS {_build_view_sql(release, table)}"
            )


def _build_view_sql(release: Release, table: Table) -> str:
    queries, key_cols = [], table.restated_by
    for data_folders, deleted_key_folders in (
        release.layers(table) if release.has(table) else ()
    ):
        scan_sql = _build_scan_sql(release, data_folders, table, table.columns)
        anti_join = (
            f" ANTI JOIN ({_build_scan_sql(release, deleted_key_folders, table, key_cols)}) USING ({', '.join(key_cols)})"
            if deleted_key_folders
            else ""
        )
        queries.append(
            f"SELECT {', '.join(table.columns)} FROM ({scan_sql}){anti_join}"
        )
    null_projection = ", ".join(
        f"CAST(NULL AS {dtype.simpleString()}) AS {name}"
        for name, dtype in table.types.items()
    )
    return " UNION ALL ".join(queries) or f"SELECT {null_projection} WHERE false"


def _build_scan_sql(
    release: Release, paths: Iterable[str], table: Table, columns: Iterable[str]
) -> str:
    """Build SQL that scans `paths`. Sibling paths, such as the month partitions of one write, share a glob pattern."""
    paths_by_parent = defaultdict(list)
    for path in paths:
        paths_by_parent[path.rpartition("/")[0]].append(path)
    projection = ", ".join(
        f"CAST({name} AS {table.types[name].simpleString()}) AS {name}"
        for name in columns
    )

    def build_select(sibling_paths: list[str]) -> str:
        where_clause = (
            f" WHERE {exclude_files_predicate(retired_urls)}"
            if (retired_urls := release.retired(sibling_paths))
            else ""
        )
        return f"SELECT {projection} FROM parquet.{quote_identifier(_build_glob_pattern(sibling_paths))}{where_clause}"

    return " UNION ALL ".join(map(build_select, paths_by_parent.values()))


def _build_glob_pattern(sibling_paths: list[str]) -> str:
    parents, _, names = zip(
        *(
            re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path).rpartition("/")
            for path in sibling_paths
        )
    )
    return (
        f"{parents[0]}/{names[0]}"
        if len(names) == 1
        else f"{parents[0]}/{{{','.join(names)}}}"
    )
