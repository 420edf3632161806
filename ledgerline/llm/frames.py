"""Running vectorised Python over DataFrame columns, and saving intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.session import checkpoint_dir, warehouse_dir

#: Bytes of text that one call of a vectorised function gets, unless one text is longer.
SLICE_BYTES = 1 << 20
#: Rows that one call gets if no text decides.
SLICE_ROWS = 2048


def slices(batch: pa.RecordBatch, column: int | None, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``size`` bytes of ``column`` each."""
    if not batch.num_rows:
        return
    if column is None:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts; a null text counts as empty."""
    return [x or "" for x in column.to_pylist()]


def with_columns(
    df: DataFrame,
    inputs: list[str],
    outputs: str,
    compute: Callable[..., list[pa.Array]],
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes of the ``inputs``, a slice at a time.

    ``outputs`` is the DDL schema of the new columns.  They replace columns of the same
    name (in any case); columns named in ``drop`` are left out.  The first of ``inputs``
    decides the slices if it holds text.
    """
    new = StructType.fromDDL(outputs)
    gone = {f.name.lower() for f in new} | {c.lower() for c in drop}
    names = [c.lower() for c in df.columns]
    keep = [i for i, c in enumerate(names) if c not in gone]
    use = [names.index(c.lower()) for c in inputs]
    by = use[0] if df.schema[use[0]].dataType.typeName() in ("string", "binary") else None
    schema = StructType([df.schema[i] for i in keep] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, by):
                made = compute(*(part.column(i) for i in use))
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in keep), *made], names=schema.names)

    return map_batches(df, run, schema)


def unused(df: DataFrame, *names: str) -> list[str]:
    """The ``names``, each with underscores in front until ``df`` has no such column."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def shuffled_anew(sums: DataFrame, key: str) -> DataFrame:
    """``sums``, one row per ``key``, for a join with the many rows that they come from.

    After an aggregation the sums lie where the join needs them, and Spark joins each
    partition in one task.  Between two shuffles it splits the partitions of hot keys.  So the
    key is computed anew, which makes Spark shuffle the sums once more.
    """
    return sums.withColumn(key, F.element_at(F.array(key), 1))


def map_batches(df: DataFrame, run: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with workers that find this package."""
    reach_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def reach_package(spark: SparkSession) -> None:
    """Let the session's Python workers find this package where the driver does.

    Workers of a local session start without the driver's import path.  On a cluster the
    package is installed or shipped, and the extra entry finds nothing.
    """
    found = spark.sparkContext.environment
    home = str(Path(__file__).parents[2])
    if home not in found.get("PYTHONPATH", "").split(os.pathsep):
        found["PYTHONPATH"] = os.pathsep.join(filter(None, [found.get("PYTHONPATH"), home]))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Cuts the lineage and survives lost executors.  Without a checkpoint folder the table
    goes under the warehouse, which executors share as well.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shared_folder(spark: SparkSession) -> str:
    """Folder for intermediate tables that the driver and all executors reach."""
    return (checkpoint_dir(spark) or f"{warehouse_dir(spark)}/intermediate").rstrip("/")


def partitions_of(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
