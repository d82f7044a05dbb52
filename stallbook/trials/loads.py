"""Trial runs of the end-to-end warehouse load, its staging steps and the repair job."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.dates import timestamp_literal
from stallbook.jobs.load import WarehouseLoad, load_warehouse
from stallbook.jobs.repair import ID_MAPS, repair_warehouse
from stallbook.jobs.replay import DIMENSION, replay_quarantine
from stallbook.jobs.staging import stage_export, stage_facts, stage_lost_orders
from stallbook.operators.joins import lookup_join
from stallbook.plans.differences import count_table_changes
from stallbook.plans.export import SourceExport
from stallbook.plans.load import LoadRules
from stallbook.plans.star import Warehouse
from stallbook.sources.releases import Release
from stallbook.sources.scratch import stash
from stallbook.sources.tables import (
    ACTION,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    FACTS_BY_ORDER,
    INSERTED,
    LOST_ORDERS,
    RESOLVED_ORDERS,
    STAGED_ORDERS,
    LOAD_TIMESTAMP,
    UNLOADED_ORDERS,
    UPDATED,
    WAREHOUSE_TABLES,
)
from stallbook.trials.sandbox import TRIAL_TIME, Sandbox

# Human-readable columns that describe a loaded fact.
_DENORMALIZED_FACT_COLUMNS = (
    *(
        f"{role}_{field}"
        for role in ("customer", "craftsman")
        for field in ("name", "email", "address")
    ),
    "product_name",
    "product_type",
    "product_price",
    "order_created_date",
    *FACTS.attributes,
    LOAD_TIMESTAMP,
)


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table: each source order joined to every matching customer row, without cleaning."""
    return stage_export(spark, data_dir, Sandbox(spark).location).read(STAGED_ORDERS)


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders that match existing dimension rows, as facts with surrogate keys."""
    return stage_facts(spark, data_dir, data_dir, Sandbox(spark).location).read(
        RESOLVED_ORDERS
    )


def check_lost_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source rows a load would drop for a missing customer or incomplete key, with the reason."""
    dropped_orders = stage_lost_orders(spark, data_dir, Sandbox(spark).location).read(
        LOST_ORDERS
    )
    return dropped_orders.select(
        "order_id", "customer_id", "order_created_date", "product_price", "reason"
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and return every fact with its dimension attributes and merge action."""
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    release = load_warehouse(spark, data_dir, sandbox.location, TRIAL_TIME).release
    warehouse = Warehouse(
        release.read_with_actions(FACTS), release.read_all(DIMENSIONS)
    )
    facts = warehouse.all_facts(FACTS.id, ACTION, *_DENORMALIZED_FACT_COLUMNS)
    return facts.select(sandbox.previous_id(FACTS), ACTION, *_DENORMALIZED_FACT_COLUMNS)


def warehouse_load_by_order_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact after a load that adds the source order ID to the fact key to keep similar orders distinct."""
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    release = load_warehouse(
        spark, data_dir, sandbox.location, TRIAL_TIME, LoadRules(by_order_id=True)
    ).release
    warehouse = Warehouse(
        release.read_with_actions(FACTS_BY_ORDER), release.read_all(DIMENSIONS)
    )
    output_columns = [
        "source_order_id",
        ACTION,
        *(
            name
            for name in _DENORMALIZED_FACT_COLUMNS
            if not name.endswith(("_address", "_type"))
        ),
    ]
    return warehouse.all_facts(FACTS.id, *output_columns).select(
        sandbox.previous_id(FACTS), *output_columns
    )


def warehouse_load_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same export on two nights and return change counts per table. Each run is also retried, which is a no-op.

    The second night only updates load timestamps and reinserts rows with a null key column.
    """
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    counts = []
    for night, batch_time in enumerate((TRIAL_TIME, TRIAL_TIME + timedelta(days=1)), 1):
        previous_release = sandbox.current()
        for _ in range(2):
            load_warehouse(
                spark, data_dir, sandbox.location, batch_time, run_id=f"night-{night}"
            )
        changes = (
            count_table_changes(
                previous_release.read(table), sandbox.read(table), table
            )
            for table in WAREHOUSE_TABLES
        )
        counts += [df.select(F.lit(night).alias("night"), "*") for df in changes]
    return reduce(DataFrame.union, counts)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a load's quarantined rows and return the written facts with their conflict cause (`fact` or `dimension`)."""
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    load_warehouse(spark, data_dir, sandbox.location, TRIAL_TIME)
    replayed_at = TRIAL_TIME + timedelta(hours=1)
    release = replay_quarantine(spark, sandbox.location, replayed_at)

    written_facts = release.read_written(FACTS).where(
        F.col(ACTION).isin(INSERTED, UPDATED)
    )
    written_facts = written_facts.where(
        F.col(LOAD_TIMESTAMP) == timestamp_literal(replayed_at)
    )
    causes = sandbox.read(FACTS.settled).select(*FACTS.key, "cause")
    # An undated fact cannot conflict with another fact, so the cause must be a dimension conflict.
    facts = lookup_join(written_facts, causes, FACTS.key, "left").fillna(
        DIMENSION, "cause"
    )
    output_columns = [*DIMENSION_KEYS, "order_created_date", *FACTS.attributes]
    denormalized_facts = Warehouse(
        stash(facts), release.read_all(DIMENSIONS)
    ).all_facts("cause", FACTS.id, *output_columns)
    return denormalized_facts.select(
        "cause", sandbox.previous_id(FACTS), *output_columns
    )


def warehouse_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load summary: counts of accepted versions, quarantined versions and written rows per table."""
    return load_warehouse(
        spark,
        data_dir,
        Sandbox(spark, data_dir, *WAREHOUSE_TABLES).location,
        TRIAL_TIME,
    ).summary()


def warehouse_unloaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source order rows that produce no fact, including conflicting rows, with the reason."""
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    return load_warehouse(spark, data_dir, sandbox.location, TRIAL_TIME).release.read(
        UNLOADED_ORDERS
    )


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export into an empty warehouse and return every fact with its dimension attributes."""
    release = load_warehouse(
        spark, data_dir, Sandbox(spark).location, TRIAL_TIME
    ).release
    return Warehouse.of(release).orders(FACTS.id, *_DENORMALIZED_FACT_COLUMNS)


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load and return the row counts visible to readers before and after the restart.

    The first run stops after writing the three dimensions. The second shares only its run ID and
    recovers the completed step from storage.
    """
    sandbox = Sandbox(spark, data_dir, *WAREHOUSE_TABLES)
    WarehouseLoad(
        sandbox, SourceExport.at(spark, data_dir), TRIAL_TIME, run_id="drill"
    ).merge_dimensions()
    counts_before_restart = _count_table_rows("stopped", sandbox.current())
    load_warehouse(spark, data_dir, sandbox.location, TRIAL_TIME, run_id="drill")
    return counts_before_restart.union(
        _count_table_rows("restarted", sandbox.current())
    )


def repair_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by natural key and return each surviving fact with the number of original rows it represents."""
    release = repair_warehouse(
        spark, Sandbox(spark, data_dir, *WAREHOUSE_TABLES).location
    )
    duplicate_counts = (
        release.read(ID_MAPS[FACTS])
        .groupBy(F.col("surviving_id").alias(FACTS.id))
        .count()
    )
    return (
        release.read(FACTS)
        .join(duplicate_counts, FACTS.id, "left")
        .selectExpr(
            FACTS.id, *FACTS.version_columns, "1 + coalesce(count, 0) AS folded_rows"
        )
    )


def _count_table_rows(phase: str, release: Release) -> DataFrame:
    counts = [
        df.agg(
            F.lit(phase).alias("phase"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(table.id).alias("distinct_ids"),
            F.count_if(F.col(LOAD_TIMESTAMP) == timestamp_literal(TRIAL_TIME)).alias(
                "stamped_rows"
            ),
        )
        for table, df in release.read_all(WAREHOUSE_TABLES).items()
    ]
    return reduce(DataFrame.union, counts)
