"""Row normalisation and DuckDB access shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "loans applications positions drawdowns installments installment_lines audit_log loan_attrs "
    "catalog_codes employees factor_history allowance staff_buckets"
).split()

#: Schemas of the tables, for tests that make up their own rows.
LOANS = ("loan_id bigint, account string, application_id bigint, amount decimal(18,2), contract_date date, "
         "scheme_id int, validated int, reviewed int, created_at timestamp, modified_at timestamp")
APPS = "application_id bigint, branch_id int, person_id bigint, product_id bigint, created_at timestamp, modified_at timestamp"
POS = ("account string, drawdown_no int, days_overdue bigint, rating string, client_type_id bigint, "
       "collector_id bigint, advisor_id bigint, balance decimal(18,2), run_date date, process_date date")
DD = "loan_id bigint, drawdown_no int, status_id bigint, created_at timestamp"
INST = "installment_id bigint, loan_id bigint, drawdown_no int, due_date date, status string, paid_date date"
LINES = "installment_id bigint, concept_id int, amount decimal(18,2), paid decimal(18,2)"
LOG = "log_id bigint, log_type_id int, account string, note string, created_at timestamp"
ATTRS = "loan_id bigint, drawdown_no int, concept_id bigint, value string"
CAT = "catalog string, id bigint, code string, description string, range_start double, range_end double"
ALLOWANCE = ("id bigint, employee_id bigint, employee_name string, allowance bigint, created_by bigint, "
             "created_at timestamp, modified_by bigint, modified_at timestamp")
STAFF = "employee_id bigint, given_name string, first_surname string, second_surname string, role_id bigint, left_on date"


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0].lower() for d in cur.description]
    return names, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())
