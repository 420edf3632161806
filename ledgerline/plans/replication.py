"""Config-driven table replication: full or incremental, overwrite or upsert.

Each table spec names a source, its own target and one of four modes.  The mode
names are configuration values kept as the existing configurations spell them:

=====================  =============================  ===================
mode                   read                           write
=====================  =============================  ===================
``truncar``            the whole source table          overwrite
``truncar_query``      the result of a source query    overwrite
``actualizar``         the incremental change set      upsert by key
``actualizar_query``   the result of a source query    upsert by key
=====================  =============================  ===================

Every run goes source -> dated JSON extract -> load with the target's schema ->
overwrite or merge.  The extract pins one consistent copy of a live source and is
replaced when the same date runs again, so a rerun after a stop gives the same
target.  Executors read source partitions and write extract chunks in parallel;
nothing passes through the driver but row counts.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
import zlib
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sinks.tables import ensure_table, overwrite_table, remove_own_folder, table_exists, write_replacing
from ledgerline.sinks.upsert import partitioned_schema, upsert, upsert_partitioned
from ledgerline.sources.change_sets import scan_incremental, scan_query
from ledgerline.sources.extracts import export_ndjson_counted, extract_path, read_fitting, read_ndjson

# Replication modes as configurations name them.
FULL = "truncar"
QUERY_FULL = "truncar_query"
INCREMENTAL = "actualizar"
QUERY_UPSERT = "actualizar_query"
MODES = (FULL, QUERY_FULL, INCREMENTAL, QUERY_UPSERT)
UPSERT_MODES = (INCREMENTAL, QUERY_UPSERT)
QUERY_MODES = (QUERY_FULL, QUERY_UPSERT)

Source = DataFrame | Callable[[], DataFrame]


class ReplicationError(RuntimeError):
    """One or more table specs failed; ``results`` holds what the others did.

    ``report`` has one entry per spec, in their order: ``source``, ``mode``, ``failed_stage``
    ('extract', 'load', 'merge' or None), ``extracted_rows`` and ``target_rows`` after the run.
    """

    def __init__(self, message: str, results: list[dict], failures: dict[str, BaseException], report: list[dict]):
        super().__init__(message)
        self.results = results
        self.failures = failures
        self.report = report


@dataclass(frozen=True)
class TableSpec:
    """One table to replicate.

    ``table`` is the source table (a DataFrame or a function returning one) for the
    table modes; ``query`` is the source query's result for the query modes.
    ``connection``, ``source`` (its schema) and ``name`` (the source table) identify
    what is read.  Extracts and progress marks are kept apart by all three and by the
    target, so specs never read each other's data.
    With ``partition_by`` (a column that never changes for a key, such as a
    creation day) the target is partitioned by it and a merge rewrites only the
    partitions its changes fall in.
    With ``rejects`` (a table folder of its own) records whose values don't fit the target go
    there with their reasons.  Without it one such record fails the load.
    """

    name: str
    target: str
    mode: str = FULL
    table: Source | None = None
    query: Source | None = None
    key: str | None = None
    created: str = "created_at"
    modified: str = "modified_at"
    days: int = 1
    enabled: bool = True
    source: str = "warehouse"
    partition_by: str | None = None
    connection: str = ""
    rejects: str | None = None

    def extract_place(self) -> tuple[str, str]:
        """The two folders, below the extract root, that hold this spec's dated extracts."""
        target = self.target.rstrip("/")
        own = f"{target.rsplit('/', 1)[-1]}-{zlib.crc32(target.encode()):08x}"
        return os.path.join(self.connection, self.source), os.path.join(self.name, own)

    def validate(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"{self.name}: unknown replication mode {self.mode!r}")
        if self.mode in QUERY_MODES and self.query is None:
            raise ValueError(f"{self.name}: mode {self.mode!r} needs a query")
        if self.mode not in QUERY_MODES and self.table is None:
            raise ValueError(f"{self.name}: mode {self.mode!r} needs a source table")
        if self.mode in UPSERT_MODES and not self.key:
            raise ValueError(f"{self.name}: mode {self.mode!r} needs a key")


def _frame(src: Source) -> DataFrame:
    return src() if callable(src) else src


def source_frame(spec: TableSpec, as_of: dt.date) -> DataFrame:
    """What a spec reads for one run date."""
    spec.validate()
    if spec.mode in QUERY_MODES:
        return _frame(spec.query)
    df = _frame(spec.table)
    if spec.mode == INCREMENTAL:
        return scan_incremental(df, as_of, spec.days, spec.created, spec.modified)
    return df


def load_extract(spark: SparkSession, spec: TableSpec, path: str, schema: T.StructType) -> DataFrame:
    """A spec's extract read with its target's schema."""
    return read_fitting(spark, path, schema, spec.rejects) if spec.rejects else read_ndjson(spark, path, schema)


def _replicate_partitioned(spark: SparkSession, spec: TableSpec, df: DataFrame, as_of: dt.date,
                           extract_root: str, progress: dict) -> dict:
    """Replication into a target partitioned by ``spec.partition_by``.

    Full modes replace every partition through a staged swap, with the schema of the
    target if it has one; an empty source empties it.  Merge modes rewrite only touched
    partitions.  An empty table is one empty file without partitions, which the next
    load with rows replaces.
    """
    col = spec.partition_by
    if col not in df.columns:
        raise ValueError(f"{spec.name}: partition column {col!r} is not in the source")
    ensure_table(spark, spec.target, df.schema)
    schema = partitioned_schema(spark, spec.target, df.schema, col)
    path, extracted = export_ndjson_counted(df, extract_root, *spec.extract_place(), as_of)
    progress.update(stage="load", extracted_rows=extracted)
    loaded = load_extract(spark, spec, path, schema)
    if spec.mode not in UPSERT_MODES or spark.read.schema(schema).parquet(spec.target).isEmpty():
        if extracted:
            write_replacing(loaded, spec.target, partition_by=col)
        elif spec.mode not in UPSERT_MODES:
            write_replacing(loaded, spec.target)
    elif extracted:
        progress["stage"] = "merge"
        upsert_partitioned(spark, spec.target, loaded, spec.key, col)
    target_rows = spark.read.parquet(spec.target).count()
    return {"target": spec.name, "mode": spec.mode, "extracted_rows": extracted, "target_rows": target_rows}


def replicate_table(
    spark: SparkSession, spec: TableSpec, as_of: dt.date, extract_root: str, progress: dict | None = None
) -> dict:
    """Ensure, extract, load and overwrite or merge one table; returns row counts.

    ``progress`` is told the ``stage`` begun last and the ``extracted_rows``, so that a caller
    knows how far a failed table came.
    """
    progress = {} if progress is None else progress
    progress.update(stage="extract", extracted_rows=None)
    df = source_frame(spec, as_of)
    if spec.partition_by:
        return _replicate_partitioned(spark, spec, df, as_of, extract_root, progress)
    ensure_table(spark, spec.target, df.schema)
    path, extracted = export_ndjson_counted(df, extract_root, *spec.extract_place(), as_of)
    progress.update(stage="load", extracted_rows=extracted)
    target_schema = spark.read.parquet(spec.target).schema
    loaded = load_extract(spark, spec, path, target_schema)
    if spec.mode in UPSERT_MODES:
        staged = f"{spec.target.rstrip('/')}.merge-staging-{uuid.uuid4().hex}"
        try:
            write_replacing(loaded, staged)
            progress["stage"] = "merge"
            upsert(spark, spec.target, spark.read.parquet(staged), spec.key)
        finally:
            remove_own_folder(spark, staged)
    else:
        overwrite_table(loaded, spec.target, skip_if_empty=False)
    target_rows = spark.read.parquet(spec.target).count()
    return {"target": spec.name, "mode": spec.mode, "extracted_rows": extracted, "target_rows": target_rows}


#: Keys of a table entry in a replication configuration, as configurations spell them:
#: enabled flag, mode, source query and its parameters, merge key, creation column,
#: modification column, look-back days, and an explicit target.
CONFIG_KEYS = ("subir", "modo", "query", "parametros", "pk", "columna_creacion", "columna_modificacion", "dias_delta", "destino")

_FALSE_TEXTS = ("false", "0", "no", "n", "off", "")


def _flag(value) -> bool:
    """A configuration flag; text such as 'false' or '0' reads as False."""
    if isinstance(value, str):
        return value.strip().lower() not in _FALSE_TEXTS
    return bool(value)


def specs_from_config(
    spark: SparkSession,
    config: dict,
    target_root: str,
    read_table: Callable[[str, str], DataFrame] | Mapping[str, Callable[[str, str], DataFrame]],
) -> list[TableSpec]:
    """Table specs from a configuration nested as connection -> 'esquemas' -> schema -> table.

    ``read_table(schema, table)`` opens a source table; give a mapping with one such
    function for each connection if there are several.  A query mode runs its ``query``
    text with ``spark.sql`` (register the source tables as views first); the values of
    ``parametros`` are bound to its ``:name`` marks and never become query text.
    Each table replicates to ``destino`` when given, else ``<target_root>/<schema>/<table>``.
    Missing keys take their defaults: enabled, mode 'truncar', columns
    'fecha_creacion' and 'fecha_modificacion', one day of look-back.
    """
    specs: list[TableSpec] = []
    for connection, body in config.items():
        opener = read_table[connection] if isinstance(read_table, Mapping) else read_table
        for schema, tables in (body or {}).get("esquemas", {}).items():
            for table, entry in (tables or {}).items():
                entry = entry or {}
                unknown = set(entry) - set(CONFIG_KEYS)
                if unknown:
                    raise ValueError(f"{connection}.{schema}.{table}: unknown keys {sorted(unknown)}")
                mode = entry.get("modo", FULL)
                query_text = entry.get("query")
                specs.append(TableSpec(
                    name=table,
                    target=entry.get("destino") or f"{target_root.rstrip('/')}/{schema}/{table}",
                    mode=mode,
                    table=(lambda o=opener, s=schema, t=table: o(s, t)) if mode not in QUERY_MODES else None,
                    query=(lambda q=query_text, a=entry.get("parametros"): scan_query(spark, q, a)) if (mode in QUERY_MODES and query_text) else None,
                    key=entry.get("pk"),
                    created=entry.get("columna_creacion", "fecha_creacion"),
                    modified=entry.get("columna_modificacion", "fecha_modificacion"),
                    days=int(entry.get("dias_delta", 1)),
                    enabled=_flag(entry.get("subir", True)),
                    source=schema,
                    connection=connection,
                ))
    return specs


def check_specs(specs: Sequence[TableSpec]) -> None:
    """Reject unknown modes and two specs writing one target, before anything runs."""
    seen: dict[str, str] = {}
    for spec in specs:
        if spec.mode not in MODES:
            raise ValueError(f"{spec.name}: unknown replication mode {spec.mode!r}")
        if not spec.enabled:
            continue
        target = clean_path(spec.target)
        if target in seen:
            raise ValueError(f"{spec.name} and {seen[target]} share target {target}")
        seen[target] = spec.name


def clean_path(path: str) -> str:
    """One spelling for each folder: no doubled or trailing slashes, no '.' steps, no 'file:' before local ones."""
    scheme, found, rest = path.partition("://")
    if not found:
        scheme, rest = "", path.removeprefix("file:")
    elif scheme == "file":
        scheme = ""
    return (f"{scheme}://" if scheme else "") + os.path.normpath(rest)


def spec_labels(specs: Sequence[TableSpec]) -> list[str]:
    """What to call each spec: its name, or where it leads from and to if others share the name."""
    names = [spec.name for spec in specs]
    return [
        spec.name if names.count(spec.name) == 1
        else f"{'.'.join(filter(None, (spec.connection, spec.source, spec.name)))} to {spec.target}"
        for spec in specs
    ]


def replicate_tables(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    as_of: dt.date,
    extract_root: str,
    parallel: int = 4,
) -> DataFrame:
    """Run every enabled spec; a failing spec does not stop the others.

    Specs write distinct targets, so up to ``parallel`` of them are submitted at
    once from driver threads and the cluster runs their jobs side by side.
    Returns one row per enabled spec (target, mode, extracted_rows, target_rows),
    in spec order.  If any spec failed, raises :class:`ReplicationError` after
    all specs ran.
    """
    check_specs(specs)
    enabled = [spec for spec in specs if spec.enabled]

    progress: list[dict] = [{} for _ in enabled]

    def attempt(spec: TableSpec, told: dict):
        try:
            return replicate_table(spark, spec, as_of, extract_root, told), None
        except Exception as exc:
            return None, exc

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        outcomes = list(pool.map(attempt, enabled, progress))
    results: list[dict] = []
    failures: dict[str, BaseException] = {}
    for label, (result, exc) in zip(spec_labels(enabled), outcomes):
        if exc is not None:
            failures[label] = exc
        else:
            results.append(result | {"target": label})
    if failures:
        names = ", ".join(sorted(failures))
        report = [
            {
                "source": label,
                "mode": spec.mode,
                "failed_stage": told["stage"] if exc else None,
                "extracted_rows": told["extracted_rows"],
                "target_rows": spark.read.parquet(spec.target).count() if table_exists(spark, spec.target) else None,
            }
            for label, spec, told, (_, exc) in zip(spec_labels(enabled), enabled, progress, outcomes)
        ]
        raise ReplicationError(f"replication failed for: {names}", results, failures, report)
    return spark.createDataFrame(
        [(r["target"], r["mode"], r["extracted_rows"], r["target_rows"]) for r in results],
        "target string, mode string, extracted_rows bigint, target_rows bigint",
    )


def _progress_path(extract_root: str, spec: TableSpec, day: dt.date) -> str:
    return f"{extract_path(extract_root, *spec.extract_place(), day)}.done"


def catch_up(
    spark: SparkSession, spec: TableSpec, dates: Sequence[dt.date], extract_root: str
) -> DataFrame:
    """Run the daily replication of one spec for every date, in order.

    A finished day leaves a marker beside its extract with the rows that the target then
    had, so a rerun after a stop resumes at the first unfinished day.  If the target is
    gone, or has other rows than the last marker says because it was reset, every day
    runs again.  Each day's merge is repeatable, so a day interrupted after its merge but
    before its marker is simply redone.
    """
    days, done = sorted(dates), 0
    while done < len(days) and table_exists(spark, _progress_path(extract_root, spec, days[done])):
        done += 1
    if done:
        last = spark.read.schema("day date, target_rows bigint").json(_progress_path(extract_root, spec, days[done - 1]))
        if not table_exists(spark, spec.target) or spark.read.parquet(spec.target).count() != last.first().target_rows:
            done = 0
    for day in days[done:]:
        rows = replicate_table(spark, spec, day, extract_root)["target_rows"]
        marker = spark.createDataFrame([(day, rows)], "day date, target_rows bigint")
        marker.write.mode("overwrite").json(_progress_path(extract_root, spec, day))
    return spark.read.parquet(spec.target)
