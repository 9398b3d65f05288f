"""Small helpers for operators whose inner loop runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.session import fresh_dir, shared_dir

SLICE_BYTES = 8 << 20
#: Shuffled records that are sorted and compared at a time.
REDUCED_BYTES = 8 << 20


def shuffle_width(spark: SparkSession) -> int:
    """How many partitions the session gives a shuffle; sized for the input by whoever runs the job."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps never recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a Parquet table in a new folder of the shared folder, and read back."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batch: pa.RecordBatch, text: int = 1, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose text column holds about ``limit`` bytes (one row at least)."""
    if batch.num_rows == 0:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, len(sizes)], strict=True):
        yield batch.slice(a, b - a)


def raw_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column (null: empty) as one array, and the offsets of its rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def exchange(df: DataFrame, pack: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
             reduce: Callable[[np.ndarray], Iterator[pa.RecordBatch]], schema: T.StructType,
             record: np.dtype) -> DataFrame:
    """Shuffle fixed-width records by key and reduce each share with NumPy.

    ``pack`` turns a batch into arrays of type ``record``, whose field ``key`` is an
    evenly spread unsigned 64-bit number.  The records of a batch travel as one binary row per share,
    so Spark moves a few large rows instead of one row per record.  Shares are as large as
    each other and go to a partition each.  ``reduce`` gets a share's records in runs of about
    ``REDUCED_BYTES``; equal keys are always together.
    """
    width = shuffle_width(df.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for records in pack(batch):
                if not len(records):
                    continue
                records = records[np.argsort(records["key"])]
                share = ((records["key"] >> np.uint64(32)) * np.uint64(width) >> np.uint64(32)).astype(np.int32)
                edges = np.flatnonzero(np.diff(share)) + 1
                starts = np.concatenate([[0], edges])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(share[starts]),
                     pa.array([planes(x) for x in np.split(records, edges)], pa.binary())],
                    names=["share", "records"])

    def receive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [unplanes(blob, record) for batch in batches for blob in batch.column(1).to_pylist()]
        if not held:
            return
        low, high = min(int(x["key"][0]) for x in held), max(int(x["key"][-1]) for x in held)
        runs = sum(x.nbytes for x in held) // REDUCED_BYTES + 1
        bounds = np.array([low + (high - low) * i // runs for i in range(1, runs)], np.uint64)
        cuts = [[0, *np.searchsorted(x["key"], bounds).tolist(), len(x)] for x in held]
        for i in range(runs):
            some = np.concatenate([x[cut[i]: cut[i + 1]] for x, cut in zip(held, cuts, strict=True)])
            if len(some):
                yield from reduce(some)
        del held, some
        pa.default_memory_pool().release_unused()  # the worker process lives on

    return (
        df.mapInArrow(send, "share int, records binary")
        .repartitionById(width, F.col("share"))
        .mapInArrow(receive, schema)
    )


def planes(records: np.ndarray) -> bytes:
    """The records with all first bytes together, then all second ones, and so on: this compresses far better."""
    return records.view(np.uint8).reshape(len(records), -1).T.tobytes()


def unplanes(blob: bytes, record: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(blob, np.uint8).reshape(record.itemsize, -1).T).view(record).ravel()
