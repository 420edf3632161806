"""Keyed upsert (merge) of a change set into a Parquet table.

Semantics, key compared with ``=``:

- a target row whose key matches a change takes every column of the change,
  NULLs included (columns are chosen by a match marker, never by ``coalesce``);
- unmatched target rows stay; unmatched changes are inserted; nothing is deleted;
- NULL keys never match, so NULL-key changes are inserted on every run;
- duplicate target keys are all updated and duplicate new keys all inserted;
- two changes matching one target row is an error, raised before anything is
  written, so the target keeps its contents.

A merge rewrites only the files that hold a matching key; new rows go to files of their
own.  Finding those files reads the key column alone, and only row groups within the range
of the changed keys.  So keep tables sorted by key, or by something that grows with it,
and small changes stay small.  A table partitioned by a column that never changes for a key
can be merged partition by partition instead (:func:`upsert_partitioned`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.conform import align
from ledgerline.sinks.files import exchange_files, take_back_unfinished
from ledgerline.sinks.tables import remove_own_folder, table_schema


class MergeConflictError(ValueError):
    """Several change rows match one target row."""


def conflicting_changes(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Target keys matched by two or more change rows: (key, change_rows).

    Changes are counted per key first (partial aggregation), then semi-joined to
    the target's keys, so a hot key costs one row per map task.
    """
    counts = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("change_rows"))
        .where(F.col("change_rows") > 1)
    )
    return counts.join(target.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def merge_frames(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The target after merging ``changes`` (already in the target's schema).

    Rows with a NULL key match nothing, so they bypass the join, where they would all
    meet in one task.
    """
    cols, keyed = target.columns, F.col(f"`{key}`").isNotNull()
    loose = target.where(~keyed).unionByName(changes.where(~keyed))
    t = target.where(keyed).select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    c = changes.where(keyed).select(*[F.col(x).alias(f"c__{x}") for x in cols], F.lit(True).alias("c__present"))
    joined = t.join(c, F.col(f"t__{key}") == F.col(f"c__{key}"), "full_outer")
    matched = F.col("c__present").isNotNull()
    out = [F.when(matched, F.col(f"c__{x}")).otherwise(F.col(f"t__{x}")).alias(x) for x in cols]
    return joined.select(*out).unionByName(loose)


def merge_by_file(
    spark: SparkSession, path: str, changes: DataFrame, key: str, deleted: DataFrame | None = None
) -> list[str]:
    """Merge ``changes`` into the table at ``path`` and return the names of the files it replaced.

    Rows whose key is in the ``key`` column of ``deleted`` are removed.  A target row that
    two changes match, a deletion being one as well, is an error before anything is written.
    The driver gets the names of the touched files, as it does for every scan.
    """
    take_back_unfinished(spark, path)
    schema = table_schema(spark, path)
    if key not in schema.names:
        raise ValueError(f"key {key!r} is not a column of {path}")
    rows = F.struct(*[F.col(f"`{c}`") for c in schema.names])
    given = align(changes, schema).select(F.col(f"`{key}`").alias("__key"), rows.alias("__new"), F.lit(False).alias("__gone"))
    if deleted is not None:
        keys = deleted.select(F.col(f"`{key}`").cast(schema[key].dataType).alias("__key")).where("__key IS NOT NULL").distinct()
        given = given.unionByName(keys.select("__key", F.lit(None).cast(given.schema["__new"].dataType).alias("__new"), F.lit(True).alias("__gone")))
    given = given.persist()
    try:
        low, high, count = given.agg(F.min("__key"), F.max("__key"), F.count(F.lit(1))).first()
        if not count:
            return []
        keyed = given.where("__key IS NOT NULL")
        per_key = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("changes"))
        target = spark.read.schema(schema).parquet(path)
        near = F.col(f"`{key}`").between(F.lit(low), F.lit(high))
        places = target.where(near).select(F.col(f"`{key}`").alias("__key"), F.col("_metadata.file_name").alias("file"))
        found = places.join(per_key, "__key").groupBy("file").agg(F.max(F.struct("changes", "__key")).alias("most")).collect()
        for row in found:
            if row.most["changes"] > 1:
                raise MergeConflictError(f"{row.most['changes']} changes match target key {row.most['__key']!r} of {path}")
        touched = sorted(row.file for row in found)
        fresh = given.where("NOT __gone")
        parts = []
        if touched:
            old = spark.read.schema(schema).parquet(*[f"{path.rstrip('/')}/{name}" for name in touched])
            old = old.select(F.col(f"`{key}`").alias("__key"), rows.alias("__old"), F.col("_metadata.file_name").alias("__file"))
            # NULL keys match nothing; in the join they would all meet in one task.
            loose = old.where("__key IS NULL").select("__key", "__old", "__file")
            joined = old.where("__key IS NOT NULL").join(keyed, "__key", "left").where("__gone IS NULL OR NOT __gone")
            merged = joined.select("__key", F.when(F.col("__gone").isNull(), F.col("__old")).otherwise(F.col("__new")).alias("__old"), "__file")
            # Rows stay with those they stood with, in the order of the key.
            merged = merged.unionByName(loose).repartition("__file").sortWithinPartitions("__file", "__key")
            parts.append(merged.select("__old.*"))
            known = old.where("__key IS NOT NULL").select("__key")
            fresh = fresh.where("__key IS NOT NULL").join(known, "__key", "left_anti").unionByName(fresh.where("__key IS NULL"))
        if not fresh.isEmpty():
            parts.append(fresh.select("__new.*"))
        if parts:
            exchange_files(path, touched, parts)
        return touched
    finally:
        given.unpersist()


def upsert(spark: SparkSession, path: str, changes: DataFrame, key: str) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` by ``key`` and return the new table.

    Raises :class:`MergeConflictError` (before writing) when two changes match one
    target row.
    """
    merge_by_file(spark, path, changes, key)
    return spark.read.parquet(path)


def partitioned_schema(spark: SparkSession, path: str, like: T.StructType, partition_col: str) -> T.StructType:
    """Schema of a partitioned table, its partition column typed as in ``like``.

    Folder names hold partition values as text, from which Spark would guess a type: the
    text ``007`` would come back as the number 7.
    """
    schema = table_schema(spark, path)
    if partition_col not in schema.names:
        raise ValueError(f"{path} has no partition column {partition_col!r}")
    return T.StructType([like[f.name] if f.name == partition_col else f for f in schema.fields])


def upsert_partitioned(spark: SparkSession, path: str, changes: DataFrame, key: str, partition_col: str) -> int:
    """Merge ``changes`` into a table partitioned by ``partition_col``, rewriting only touched partitions.

    ``partition_col`` must never change for a key (a creation day, say), so a
    change can only match target rows in its own partition.  Only the partitions
    the changes fall in are read (partition pruning), merged and written back;
    the rest of the table is not touched.  The merged partitions are staged first
    and then swapped in by dynamic partition overwrite, so a failed merge leaves
    every partition as it was.  Returns the number of partitions rewritten.
    """
    schema = partitioned_schema(spark, path, changes.schema, partition_col)
    changes = align(changes, schema).cache()
    try:
        touched = [r[0] for r in changes.select(partition_col).distinct().collect()]
        if not touched:
            return 0
        part = F.col(partition_col)
        in_touched = part.isin([v for v in touched if v is not None])
        if None in touched:
            in_touched = in_touched | part.isNull()
        target = spark.read.schema(schema).parquet(path).where(in_touched)
        clash = conflicting_changes(target, changes, key).limit(1).collect()
        if clash:
            raise MergeConflictError(
                f"{clash[0]['change_rows']} changes match target key {clash[0][key]!r} of {path}"
            )
        merged = merge_frames(target.select(*schema.names), changes, key)
        staged = f"{path.rstrip('/')}.merge-staging-{uuid.uuid4().hex}"
        try:
            merged.write.mode("errorifexists").partitionBy(partition_col).parquet(staged)
            (
                spark.read.schema(schema).parquet(staged).select(*schema.names)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(partition_col)
                .parquet(path)
            )
        finally:
            remove_own_folder(spark, staged)
        return len(touched)
    finally:
        changes.unpersist()
