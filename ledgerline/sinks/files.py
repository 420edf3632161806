"""Exchanging single files of a Parquet table.

Files of a table never change; a merge writes new ones and takes out those that they
replace.  New files first wait in the table's folder under names that readers skip.  Then
come only renames:

    <file>                          becomes  _replaced-<id>-<file>
    _merged-<id>-<new file>         becomes  merged-<id>-<new file>

An error takes the renames back.  If the process dies between them, the next exchange or
:func:`take_back_unfinished` does.  One writer per table is assumed, and readers should not
start during the renames.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sinks.tables import _fs, _rename, folder_names

WAITING = re.compile(r"_merged-([0-9a-f]{32})-")


def rename_all(spark: SparkSession, folder: str, names: list[tuple[str, str]]) -> None:
    """Rename files within a folder: all or, after an error, none."""
    done = []
    try:
        for old, new in names:
            _rename(spark, f"{folder}/{old}", f"{folder}/{new}")
            done.append((new, old))
    except Exception:
        for new, old in reversed(done):
            _rename(spark, f"{folder}/{new}", f"{folder}/{old}")
        raise


def take_back_unfinished(spark: SparkSession, table: str) -> int:
    """Undo exchanges that ended halfway because their process died; returns how many.

    Files of the table become visible again and the new ones invisible.  Nothing is deleted.
    """
    folder, names = table.rstrip("/"), folder_names(spark, table)
    tags = {found[1] for name in names if (found := WAITING.match(name))}
    for tag in tags:
        out, back = f"merged-{tag}-", f"_replaced-{tag}-"
        rename_all(spark, folder, [(n, f"_undone-{n}") for n in names if n.startswith(out)])
        rename_all(spark, folder, [(n, n.removeprefix(back)) for n in names if n.startswith(back)])
        rename_all(spark, folder, [(n, f"_undone-{n[1:]}") for n in names if n.startswith(f"_{out}")])
    return len(tags)


def exchange_files(table: str, replaced: list[str], parts: list[DataFrame]) -> None:
    """Put the rows of ``parts`` in the place of the table's files named in ``replaced``.

    All new files are complete before the first old one goes.
    """
    spark, folder, tag = parts[0].sparkSession, table.rstrip("/"), uuid.uuid4().hex
    fs, _, jvm = _fs(spark, folder)

    def delete(path: str) -> None:
        fs.delete(jvm.org.apache.hadoop.fs.Path(path), True)

    waiting: list[str] = []
    staged = f"{folder}.merge-{tag}"
    try:
        for i, part in enumerate(parts):
            part.write.parquet(f"{staged}/{i}")
            for name in folder_names(spark, f"{staged}/{i}"):
                if not name.startswith(("_", ".")):
                    waiting.append(f"_merged-{tag}-{i}-{name}")
                    _rename(spark, f"{staged}/{i}/{name}", f"{folder}/{waiting[-1]}")
        old = [(name, f"_replaced-{tag}-{name}") for name in replaced]
        rename_all(spark, folder, old + [(name, name[1:]) for name in waiting])
    except Exception:
        for name in waiting:
            delete(f"{folder}/{name}")
        raise
    finally:
        delete(staged)
    for _, name in old:
        delete(f"{folder}/{name}")
