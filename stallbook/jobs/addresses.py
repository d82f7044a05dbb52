"""Customer address history (SCD Type 2), preserving the addresses that the dimension overwrites."""

from __future__ import annotations

from pyspark.sql import SparkSession

from stallbook.functions.keys import is_complete_key
from stallbook.operators.ordered import collapse_runs
from stallbook.sources.releases import Release, open_tables, publish_table
from stallbook.sources.tables import (
    CUSTOMERS,
    INT,
    STAGED_CUSTOMERS,
    LOAD_TIMESTAMP,
    TEXT,
    TIMESTAMP,
    Table,
)

ADDRESS_HISTORY = Table(
    "customer_address_history",
    {
        "customer_name": TEXT,
        "customer_email": TEXT,
        "version_no": INT,
        "customer_address": TEXT,
        "valid_from": TIMESTAMP,
        "valid_to": TIMESTAMP,
    },
)


def rebuild_address_history(
    spark: SparkSession, queue_dir: str, history_dir: str
) -> Release:
    """Rebuild the address history from all queued customer batches.

    Each customer's validity intervals have no gaps or overlaps, and the last is open-ended. Returning
    to a previous address starts a new version.
    """
    queued_df = (
        open_tables(spark, queue_dir)
        .read(STAGED_CUSTOMERS)
        .where(is_complete_key(CUSTOMERS.key))
    )
    versions_df = collapse_runs(
        queued_df, CUSTOMERS.key, LOAD_TIMESTAMP, "customer_address"
    ).withColumnsRenamed(
        {"run_no": "version_no", "since": "valid_from", "until": "valid_to"}
    )
    return publish_table(spark, history_dir, ADDRESS_HISTORY, versions_df)
