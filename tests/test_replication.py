"""Replicas stay apart from each other, whatever they share."""

import datetime as dt

import pytest

from ledgerline.plans.replication import FULL, INCREMENTAL, QUERY_FULL, TableSpec, catch_up, replicate_table, replicate_tables, specs_from_config
from ledgerline.sinks.tables import reset_table

AS_OF = dt.date(2026, 6, 15)
SCHEMA = "id long, code string, created_at timestamp, modified_at timestamp"


def table(spark, ids, day=15):
    at = dt.datetime(2026, 6, day, 12)
    return spark.createDataFrame([(i, f"{i:03d}", at if i % 4 == 0 else dt.datetime(2026, 1, 1), None) for i in ids], SCHEMA)


def ids(spark, path):
    return sorted(r.id for r in spark.read.parquet(path).collect())


def test_two_targets_of_one_source_do_not_mix(spark, tmp_dir):
    source = table(spark, range(200))
    for turn in range(4):
        specs = [
            TableSpec("items", f"{tmp_dir}/{turn}/all", FULL, table=source),
            TableSpec("items", f"{tmp_dir}/{turn}/recent", INCREMENTAL, table=source, key="id"),
        ]
        found = {r.extracted_rows for r in replicate_tables(spark, specs, AS_OF, f"{tmp_dir}/extracts").collect()}
        assert found == {200, 50}
        assert ids(spark, specs[0].target) == list(range(200))
        assert ids(spark, specs[1].target) == list(range(0, 200, 4))


def test_connections_with_equal_table_names_and_bound_parameters(spark, tmp_dir):
    table(spark, range(10)).createOrReplaceTempView("items_view")
    entry = {"modo": "truncar_query", "query": "SELECT * FROM items_view WHERE array_contains(:codes, code)"}
    config = {
        "north": {"esquemas": {"shop": {"items": {"destino": f"{tmp_dir}/north"},
                                        "chosen": entry | {"parametros": {"codes": ["003", "' OR 1 = 1 --"]}}}}},
        "south": {"esquemas": {"shop": {"items": {"destino": f"{tmp_dir}/south"}}}},
    }
    readers = {"north": lambda s, t: table(spark, range(5)), "south": lambda s, t: table(spark, range(5, 9))}
    replicate_tables(spark, specs_from_config(spark, config, tmp_dir, readers), AS_OF, f"{tmp_dir}/extracts")
    assert ids(spark, f"{tmp_dir}/north") == [0, 1, 2, 3, 4]
    assert ids(spark, f"{tmp_dir}/south") == [5, 6, 7, 8]
    assert ids(spark, f"{tmp_dir}/shop/chosen") == [3]


def test_catch_up_starts_over_for_a_new_or_reset_target(spark, tmp_dir):
    source, days = table(spark, range(20)), [dt.date(2026, 6, 14), AS_OF]
    for name in ("one", "two"):
        spec = TableSpec("items", f"{tmp_dir}/{name}", INCREMENTAL, table=source, key="id")
        assert catch_up(spark, spec, days, f"{tmp_dir}/extracts").count() == 5
    reset_table(spark, spec.target)
    assert catch_up(spark, spec, days, f"{tmp_dir}/extracts").count() == 5


def test_partitioned_replica_keeps_text_and_can_be_emptied(spark, tmp_dir):
    def run(df, mode):
        spec = TableSpec("items", f"{tmp_dir}/parts", mode, table=df, query=df, key="id", partition_by="code")
        return replicate_table(spark, spec, AS_OF, f"{tmp_dir}/extracts")["target_rows"]

    def codes():
        return sorted(r.code for r in spark.read.schema(SCHEMA).parquet(f"{tmp_dir}/parts").collect())

    assert run(table(spark, [4, 7, 8]), FULL) == 3
    assert run(table(spark, [4, 12]), INCREMENTAL) == 4
    assert codes() == ["004", "007", "008", "012"]
    assert run(table(spark, []), QUERY_FULL) == 0
    assert run(table(spark, [16]), INCREMENTAL) == 1
    assert codes() == ["016"]


def test_specs_that_share_a_target_are_rejected(spark, tmp_dir):
    specs = [TableSpec(n, f"{tmp_dir}/t", FULL, table=table(spark, [1])) for n in ("a", "b")]
    with pytest.raises(ValueError, match="share target"):
        replicate_tables(spark, specs, AS_OF, tmp_dir)
