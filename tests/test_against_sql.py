"""Every job with a SQL statement returns what DuckDB computes from the same tables."""

import duckdb
import pytest

from helpers import duck, duck_rows, rows
from ledgerline.jobs import JOBS
from ledgerline.oracles import oracle_queries

SQL = oracle_queries()
NAMES = sorted(n for n in SQL if n in JOBS)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, dataset, name):
    tables = f"{data_root}/{dataset}"
    con = duck(tables)
    try:
        names, expected = duck_rows(con, SQL[name])
    except (duckdb.ConversionException, duckdb.InvalidInputException):
        # These tables hold a conflict or an unreadable note, which the job must refuse too.
        with pytest.raises(Exception, match="conflicting|unparseable|more than one|USER_RAISED"):
            JOBS[name](spark, tables).collect()
        return
    df = JOBS[name](spark, tables)
    assert [c.lower() for c in df.columns] == names
    got = rows(df)
    assert got == expected, (sum(got.values()), sum(expected.values()), list((got - expected).items())[:3],
                             list((expected - got).items())[:3])


def test_every_sql_statement_has_a_job():
    assert set(SQL) <= set(JOBS)
