"""Utilities for running numpy kernels over Arrow batches of text with bounded memory."""

from __future__ import annotations

import ctypes
import io
import platform
import zipfile
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import orderlens
from orderlens.sources.folders import TemporaryFolder
from orderlens.sources.scratch import get_shared_folder

SLICE_BYTES = 1 << 20

# Batches default to 64 MiB, and both the JVM and Python allocate buffers of that size per task.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2000k"
# glibc mallopt parameters controlling when to release free memory and when to allocate with mmap.
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library source to executors once per context, so they don't need it installed.

    Also sets an Arrow batch size suited to long texts, unless the session already configures one.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(orderlens.__file__).parent
    archive = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source_path in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(source_path.relative_to(package_dir.parent)),
                    source_path.read_bytes(),
                )
        folder = TemporaryFolder(
            spark, f"{get_shared_folder(spark)}/orderlens", "library"
        )
        folder.write_bytes("orderlens-source.zip", archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.full_path()}/orderlens-source.zip")
    _prepared_contexts.add(spark.sparkContext)


def make_batched_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``kernel`` to slices of a string or binary column.

    Nulls are replaced with empty values before the kernel is called.
    """
    prepare_workers(spark)

    def apply_kernel(values: pa.Array) -> pa.Array:
        values = values.fill_null("")
        return pa.concat_arrays(
            [
                kernel(values[row_slice])
                for row_slice in iter_slices(values, slice_bytes)
            ]
        )

    return F.arrow_udf(apply_kernel, return_type)


def map_column_batches(
    df: DataFrame,
    column: str,
    kernel: Callable[[pa.Array], Mapping[str, pa.Array | np.ndarray]],
    fields_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a string or binary column with the fields that ``kernel`` computes from its slices.

    ``fields_ddl`` is the schema of the new fields. Unlike :func:`make_batched_udf`, this avoids
    buffering a copy of every input row in the JVM while Python runs.
    """
    prepare_workers(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, slice_bytes):
            values = batch[column].fill_null("")
            passthrough = batch.drop_columns(column)
            for row_slice in iter_slices(values, slice_bytes):
                passthrough_cols = dict(
                    zip(passthrough.column_names, passthrough[row_slice].columns)
                )
                yield pa.record_batch({**passthrough_cols, **kernel(values[row_slice])})

    schema = StructType([*df.drop(column).schema, *StructType.fromDDL(fields_ddl)])
    return df.mapInArrow(map_partition, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], least_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that all but the last hold at least ``least_bytes``."""
    for first_batch in batches:
        pending = [first_batch]
        pending_bytes = first_batch.nbytes
        while (
            pending_bytes < least_bytes and (batch := next(batches, None)) is not None
        ):
            pending.append(batch)
            pending_bytes += batch.nbytes
        yield pa.concat_batches(pending) if len(pending) > 1 else first_batch


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each, unless a single value is larger."""
    _configure_memory_retention()
    _, offsets = get_bytes_and_offsets(values)
    target_bytes = offsets[-1] // max(round(offsets[-1] / slice_bytes), 1) + 1
    split_points = np.flatnonzero(np.diff(offsets[1:] // target_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the offsets that delimit them."""
    _, offsets, data = (binary_values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_values) + 1, binary_values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one element holding the bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. The vocabulary may contain an unused empty string."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = offsets - empty_indices.searchsorted(offsets)
        return cls(encoded.dictionary, np.delete(codes, empty_indices), offsets)


def release_freed_memory() -> None:
    """Release freed heap memory to the OS after one-off work such as loading a tokenizer."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


@cache
def _configure_memory_retention() -> None:
    """Let the worker retain some freed memory, since every slice allocates the same scratch arrays.

    Releasing them to the OS and page-faulting them back in can cost as much as the computation.
    """
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).mallopt(_M_TRIM_THRESHOLD, 48 << 20)
        ctypes.CDLL(None).mallopt(_M_MMAP_THRESHOLD, 16 << 20)
        pa.default_memory_pool().release_unused()
        pa.set_memory_pool(pa.system_memory_pool())
