"""Time joins and running sums against plain loops, with one key that holds most rows."""

import datetime as dt
import random

import pytest

from ledgerline.operators.intervals import join_periods, with_running_sum

START = dt.datetime(2020, 1, 1)


def moment(draw, days=2500):
    return START + dt.timedelta(seconds=draw.randrange(days * 86400))


@pytest.mark.parametrize("seed", [1, 2])
def test_periods_of_all_lengths_equal_a_full_comparison(spark, seed):
    draw = random.Random(seed)
    keys = [1] * 8 + [2, 3]
    periods = []
    for i in range(400):
        start = draw.choice([None, moment(draw)]) if i % 20 == 0 else moment(draw)
        length = dt.timedelta(seconds=draw.choice([0, 1, 3600, 86400, 10 * 86400, 700 * 86400, 30000 * 86400]))
        end = None if i % 17 == 0 or start is None else start + length
        periods.append((draw.choice(keys), start, end, i))
    points = [(draw.choice([*keys, 4]), moment(draw), i) for i in range(500)]
    points += [(k, s, 1000 + i) for k, s, _, i in periods if s] + [(k, e, 2000 + i) for k, _, e, i in periods if e and e.year < 2100]
    points += [(1, None, 5000), (None, START, 5001)]
    found = join_periods(
        spark.createDataFrame(points, "k int, t timestamp, p int"),
        spark.createDataFrame(periods, "k int, a timestamp, b timestamp, i int"), "k", "t", "a", "b",
    )
    assert sorted(found.columns) == sorted(["k", "t", "p", "a", "b", "i"])
    expected = sorted((p, i) for k, t, p in points for key, a, b, i in periods
                      if k == key and t and (a is None or a <= t) and (b is None or t < b))
    assert sorted((r.p, r.i) for r in found.collect()) == expected


def test_running_sums_equal_a_loop(spark):
    draw = random.Random(3)
    rows = [(draw.choice([1, 1, 1, 2]), moment(draw, 200), draw.randint(-9, 9), i) for i in range(600)]
    found = with_running_sum(spark.createDataFrame(rows, "k int, t timestamp, v bigint, n int"), "k", "t", "v", "total", then="n")
    sums, expected = {}, {}
    for k, _, v, n in sorted(rows, key=lambda r: (r[1], r[3])):
        sums[k] = expected[n] = sums.get(k, 0) + v
    assert {r.n: r.total for r in found.collect()} == expected
