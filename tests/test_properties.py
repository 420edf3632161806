"""Properties checked on generated rows: upsert against a plain model, conform idempotence."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from ledgerline.operators.conform import conform
from ledgerline.sinks.tables import write_replacing
from ledgerline.sinks.upsert import MergeConflictError, conflicting_changes, upsert

SCHEMA = "k bigint, a int, b string"

keys = st.one_of(st.none(), st.integers(min_value=0, max_value=6))
row = st.tuples(keys, st.one_of(st.none(), st.integers(-3, 3)), st.one_of(st.none(), st.sampled_from(["x", "y", ""])))
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def model_merge(target, changes):
    """The merge rules written out row by row."""
    by_key = {}
    for c in changes:
        if c[0] is not None:
            by_key.setdefault(c[0], []).append(c)
    target_keys = {t[0] for t in target if t[0] is not None}
    if any(len(v) > 1 for k, v in by_key.items() if k in target_keys):
        return None
    out = [by_key[t[0]][0] if t[0] in by_key else t for t in target]
    out += [c for c in changes if c[0] is None or c[0] not in target_keys]
    return Counter(out)


@FAST
@given(target=st.lists(row, max_size=6), changes=st.lists(row, max_size=6))
def test_upsert_matches_the_row_model(spark, tmp_path_factory, target, changes):
    path = str(tmp_path_factory.mktemp("upsert") / "t")
    write_replacing(spark.createDataFrame(target, SCHEMA), path)
    change_df = spark.createDataFrame(changes, SCHEMA)
    expected = model_merge(target, changes)
    if expected is None:
        assert conflicting_changes(spark.read.parquet(path), change_df, "k").count() > 0
        try:
            upsert(spark, path, change_df, "k")
            raise AssertionError("merge with conflicting changes did not fail")
        except MergeConflictError:
            pass
        assert Counter(tuple(r) for r in spark.read.parquet(path).collect()) == Counter(target)
        return
    got = Counter(tuple(r) for r in upsert(spark, path, change_df, "k").collect())
    assert got == expected


@FAST
@given(values=st.lists(st.tuples(
    st.sampled_from(["1", "2.0", "x", "None", "nan", "<NA>", "", "-7"]),
    st.sampled_from(["1.5", "NaN", "bad", "None", "3"]),
    st.sampled_from(["2026-06-15", "2026-02-30", "None", "", "15/06/2026"]),
    st.sampled_from(["a", "None", "NaN", "", " b "]),
), max_size=8))
def test_conform_twice_equals_once(spark, values):
    target = T.StructType.fromDDL("n bigint, r double, d date, s string")
    df = spark.createDataFrame(values, "n string, r string, d string, s string")
    once = conform(df, target)
    twice = conform(once, target)
    assert Counter(tuple(r) for r in once.collect()) == Counter(tuple(r) for r in twice.collect())
