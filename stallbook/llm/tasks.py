"""Helpers for running NumPy and Arrow code on record batch slices inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallbook.sources.files import FileSystemClient
from stallbook.sources.scratch import new_scratch_path

# Bytes of text a task processes at a time. Intermediate arrays use about twenty times as much memory.
SLICE_BYTES = 2 << 20

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package_to_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext, so it need not be installed on them."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, module in _iter_modules(files("stallbook"), "stallbook"):
                archive.writestr(name, module.read_bytes())
        path = f"{new_scratch_path(spark, 'library')}.zip"
        fs = FileSystemClient(spark, path)
        fs.create(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.location)
        _shipped_contexts.add(spark.sparkContext)


def _iter_modules(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return row slices of about `slice_bytes` each. Texts are never split, so a long one can exceed the target."""
    lengths = pc.binary_length(texts).to_numpy()
    byte_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
    slice_starts = np.unique(byte_offsets // slice_bytes, return_index=True)[1].tolist()
    return map(slice, slice_starts, [*slice_starts[1:], len(texts)])


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batch slices sized by the non-null `text` column. It must return the columns of `schema`."""
    ship_package_to_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], slice_bytes):
                yield pa.record_batch(
                    list(func(batch[row_slice])), schema=output_schema
                )
                # Workers are reused, and would otherwise keep their peak memory through all later stages.
                pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)
