"""Import and export tables using external systems: any Spark file format, or a JDBC database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.sources.releases import Release, open_tables, publish_table
from stallbook.sources.tables import LOAD_LOG, Table

# Preserve microsecond precision, which text formats truncate by default.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Match database CSV dumps: a header row, doubled quotes, an empty field for null and "" for an empty string.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark needs a distinct nullValue to tell "" from null; NUL is safe because it never occurs in the data.
# Values may contain newlines, so CSV files are not splittable. Deliver large tables as multiple files.
_READ_DEFAULTS = {
    "csv": {
        **_CSV_OPTIONS,
        "mode": "FAILFAST",
        "enforceSchema": False,
        "nullValue": "\0",
        "multiLine": True,
    },
    "json": {"mode": "FAILFAST"},
    "jdbc": {"fetchsize": 10_000},
}
_WRITE_DEFAULTS = {
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": _TIMESTAMP_OPTIONS,
}


@dataclass(frozen=True)
class External:
    """An external table, defined by a Spark `format`, a `path` (the table name for JDBC) and format `options`."""

    format: str
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the data with the schema of `table`. Invalid values raise an error instead of becoming null."""
        reader = spark.read.format(self.format).options(
            **self._settings(_READ_DEFAULTS)
        )
        if (
            self.format == "jdbc"
            and table is not LOAD_LOG
            and "partitioncolumn" not in map(str.lower, self.options)
        ):
            raise ValueError(
                f"One connection would carry all of {table.name}. "
                "Set partitionColumn, lowerBound, upperBound and numPartitions."
            )
        if self.format in ("csv", "json"):
            return reader.schema(table.schema).load()
        return reader.load().select(
            *(F.col(name).cast(dtype) for name, dtype in table.types.items())
        )

    def write(self, df: DataFrame) -> None:
        """Create the table from `df`. If it already exists, Spark raises an error and leaves it unchanged."""
        df.write.format(self.format).options(**self._settings(_WRITE_DEFAULTS)).save()

    def _settings(self, defaults: Mapping[str, dict]) -> dict:
        path_option = "dbtable" if self.format == "jdbc" else "path"
        return {**defaults.get(self.format, {}), path_option: self.path, **self.options}


def import_table(
    spark: SparkSession, source: External, table: Table, location: str
) -> Release:
    """Replace a table at `location` with external data, such as an export or an existing warehouse table."""
    return publish_table(spark, location, table, source.read(spark, table))


def dump_table(
    spark: SparkSession, location: str, table: Table, target: External
) -> None:
    """Export the current snapshot of a table for consumers that do not read releases."""
    target.write(open_tables(spark, location).read(table))
