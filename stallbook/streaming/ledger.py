"""Deduplicate rows across micro-batches with no time limit.

A watermark would expire old rows, and `dropDuplicates` would shuffle all copies of a row to one task.
Instead, the target table serves as the deduplication state: it stores a hash of each row, and a
micro-batch reads only that column from the monthly partitions it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from stallbook.functions.keys import digest
from stallbook.operators.joins import find_unmatched_rows
from stallbook.sources.releases import DraftRelease
from stallbook.sources.rewrites import append
from stallbook.sources.scratch import stash
from stallbook.sources.tables import Table

DIGEST = "row_digest"


def define_ledger_table(table: Table, name: str, monthly_by: str) -> Table:
    """Define a table that stores the distinct rows of `table` with a row hash column."""
    return Table(name, {**table.types, DIGEST: BinaryType()}, monthly_by=monthly_by)


def append_new(draft: DraftRelease, ledger: Table, df: DataFrame) -> DataFrame:
    """Append the distinct rows not already in the ledger and return the written rows."""
    draft.create_missing(ledger)
    new_rows = df.distinct().withColumn(DIGEST, digest(df.columns))
    if draft.folders(ledger):
        incoming_rows = stash(new_rows)
        new_rows = find_unmatched_rows(
            incoming_rows,
            draft.read(ledger, draft.months_touched(ledger, incoming_rows)),
            DIGEST,
        )
    return append(draft, ledger, new_rows)
