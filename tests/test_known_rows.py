"""Summaries, data checks and the report over a small portfolio, with rows worked out by hand.

Loans 1 and 2 reach the report.  Loan 3 has an unknown product, 4 no application, 5 an
unknown scheme and 6 no summary position; 7 isn't approved.  All rows are made up.
"""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from helpers import ALLOWANCE, APPS, ATTRS, CAT, DD, INST, LINES, LOANS, LOG, POS, STAFF, norm, rows
from ledgerline.jobs import JOBS
from ledgerline.plans.portfolio import portfolio_balance_report_job
from ledgerline.plans.quality import reconcile
from ledgerline.plans.summaries import product_summary
from ledgerline.sources.parquet import Tables


def day(month: int, number: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, number, hour, minute, tzinfo=dt.timezone.utc)


def date(month: int, number: int) -> dt.date:
    return dt.date(2026, month, number)


def money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def position(account, drawdown, days, rating, collector, balance, client=1):
    return account, drawdown, days, rating, client, collector, 50, money(balance), date(6, 15), date(6, 15)


def loan(number, account, application, amount, scheme=1, validated=3):
    return number, account, application, money(amount), dt.date(2020, 1, 1), scheme, validated, 3, day(1, 1), None


PORTFOLIO = {
    "loans": (LOANS, [
        loan(1, "K1", 10, "1000"), loan(2, "C2", 11, "500", scheme=3), loan(3, "E3", 12, None), loan(4, "D4", 99, "50"),
        loan(5, "F5", 10, "70", scheme=9), loan(6, "G6", 10, "70"), loan(7, "H7", 10, "9999", validated=2),
    ]),
    "applications": (APPS, [(10, 1, 100, 1, day(1, 1), None), (11, 1, 101, 2, day(1, 1), None), (12, None, 102, 99, day(1, 1), None)]),
    "positions": (POS, [
        position("K1", -1, 5, "A", 7, "100"), position("K1", -1, 5, "A", 7, "100"), position("C2", -1, 95, "B", 7, "200", client=8),
        position("E3", -1, None, "A", None, None), position("D4", -1, -2, None, 8, "10"), position("F5", -1, 31, "B", 8, "5"),
        position("H7", -1, 400, "B", 7, "1"), position("G6", 1, 10, "A", 7, "3"),
        position("K1 ", 1, 0, "A", 7, "3"), position("Z9", 1, 0, "A", 7, "3"), position("Z9", 2, 0, "A", 7, "3"),
    ]),
    "drawdowns": (DD, [(1, 1, 1, day(1, 1)), (1, 2, 0, day(1, 2)), (2, 1, 1, day(1, 1, 23, 59)), (3, 1, None, None)]),
    "installments": (INST, [
        (100, 1, 1, date(5, 1), "PEND", None),
        (101, 1, 1, date(7, 1), "PAG", date(6, 1)),
        (102, 1, 2, date(5, 1), "PEND", None),  # of the cancelled drawdown
        (103, 1, 1, date(3, 1), "PAG", date(3, 11)),
        (104, 2, 1, None, "PEND", None),
        (105, 2, 1, date(6, 1), "PAG", date(6, 2)),
        (106, 2, 1, date(4, 1), "PAG", date(4, 4)),
        (107, 2, 1, date(4, 1), "pag", date(4, 30)),
    ]),
    "installment_lines": (LINES, [
        (i, concept, money(amount), money(paid))
        for i, concept, amount, paid in [
            (100, 47, "100", "40"), (100, 48, "10", "0"), (101, 47, "50", "60"), (102, 47, "999", "0"), (104, 47, "30", "0"),
            (104, 49, "5", "0"), (105, 47, "20", "0"), (106, 47, "8", "8"), (106, 206, "3", "1"), (107, 999, "1", "0"),
        ]
    ]),
    "audit_log": (LOG, [
        (1, 3, "K1", "x", day(6, 1, 0, 30)), (2, 3, "K1", "y", day(6, 1, 23, 59)), (3, 3, "C2", None, day(6, 1)), (4, 3, None, "z", day(6, 2)),
        (5, 16, "K1", "7", day(6, 2)), (6, 16, "K1", " 2.5 ", day(6, 30)), (7, 16, "C2", None, day(7, 1)),
        (8, 1, "K1", "moved", day(5, 1)), (9, 1, "K1", "None", day(5, 1)), (10, 2, "K1", "1/2/2021", day(5, 1)),
    ]),
    "loan_attrs": (ATTRS, [
        (1, None, 11, "S"), (1, None, 12, "FUND"), (1, 1, 31, "GOLD"), (1, 1, 31, "BLUE"), (1, 2, 31, "ZINC"),
        (3, None, 11, "S"), (3, None, 11, "M"), (6, None, 12, None), (6, None, 12, "FUND"), (7, None, 11, "S"), (7, None, 11, "S"),
    ]),
    "catalog_codes": (CAT, [
        ("scheme", 1, "DOM", "", None, None), ("scheme", 3, "PROV", "", None, None),
        ("product", 1, "P1", "basic", None, None), ("product", 2, "P2", "plus", None, None),
        ("concept", 11, "CRE_CLV_FRE_PAG", "", None, None), ("concept", 12, "CRE_FTE_FDO", "", None, None),
        ("concept", 31, "ETIQ_CRED", "", None, None), ("log_type", 1, "CRE_FECHA_NUEVA", "", None, None),
        ("log_type", 2, "CRE_FECHA_ANTERIOR", "", None, None), ("drawdown_status", 1, "ACT", "", None, None),
        ("frequency", 1, "S", "weekly", None, None), ("client_type", 1, "T1", "new", None, None),
        ("allowance_band", 21, "low", "", 0.0, 50.0), ("allowance_band", 21, "mid", "", 50.0, 80.0),
        ("allowance_band", 21, "top", "", 80.5, 100.0), ("allowance_band", 22, "all", "", 0.0, 100.0),
    ]),
    "allowance": (ALLOWANCE, [
        (None, 1, "x", 1500, 9, day(6, 1, 5), None, None), (None, 1, "x", 1250, 9, day(6, 7, 23), None, None),
        (None, 2, "y", 1250, 9, day(6, 8), None, None), (None, 2, "y", 1250, 9, None, None, None), (None, 3, "z", 1500, 9, day(6, 8), None, None),
    ]),
    "employees": (STAFF, [(1, "X", "X", None, 21, None), (2, "Y", "Y", None, None, None)]),
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("portfolio"))
    for name, (schema, made) in PORTFOLIO.items():
        spark.createDataFrame(made, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    "branch_portfolio_summary": [(1, 4, "100", "80", 2), (None, 1, "0", "0", 0)],
    "collector_portfolio_summary": [(7, 2, "80", 95), (8, 2, "0", 31), (None, 1, "0", None)],
    "product_portfolio_summary": [("basic", 3, "1140", "50"), ("plus", 1, "500", "50"), (None, 1, None, "0")],
    "portfolio_overdue_buckets": [
        (1, "current", 1, "0", "0"), (2, "1-30", 1, "50", "60"), (3, "31-60", 1, "0", "0"), (5, "91+", 1, "50", "20"), (6, "unknown", 1, "0", "0"),
    ],
    "portfolio_month_end_indicators": [
        ("2026-01-31", 2, 0, "100", "0", 0.0), ("2026-02-28", 2, 0, "100", "0", 0.0), ("2026-03-31", 2, 0, "100", "0", 0.0),
        ("2026-04-30", 2, 0, "100", "0", 0.0), ("2026-05-31", 2, 1, "100", "60", 0.6), ("2026-06-30", 2, 2, "100", "80", 0.8),
    ],
    "rating_overdue_profile": [("A", 3, 2, "200"), ("B", 3, 3, "206"), (None, 1, 0, "10")],
    "allowance_cost_by_role": [("2026-06-01", 21, 1, 2750), ("2026-06-08", None, 1, 1250)],
    "audit_log_daily_type_counts": [
        ("2026-05-01", 1, 2, 1), ("2026-05-01", 2, 1, 1), ("2026-06-01", 3, 3, 2), ("2026-06-02", 3, 1, 0),
        ("2026-06-02", 16, 1, 1), ("2026-06-30", 16, 1, 1), ("2026-07-01", 16, 1, 1),
    ],
    "drawdown_status_summary": [
        (0, None, 1, 1, "2026-01-02", "2026-01-02"), (1, "ACT", 2, 2, "2026-01-01", "2026-01-01"), (None, None, 1, 1, None, None),
    ],
    "late_paid_installments": [(1, 1, 10), (2, 2, 3)],
    "limit_increase_monthly": [("2026-06-01", 2, 1, 9.5), ("2026-07-01", 1, 1, 0.0)],
    "approx_accounts_by_log_type": [(1, 1, 2), (2, 1, 1), (3, 2, 4), (16, 2, 3)],
    "approx_amount_quantiles_by_product": [("basic", 3, "70", "1000", "1000"), ("plus", 1, "500", "500", "500")],
    "loan_attribute_conflicts": [(3, 11, 2, 2, True), (6, 12, 2, 1, True), (7, 11, 2, 1, False)],
    "unparseable_log_notes": [],
    "duplicate_summary_positions": [("K1", 2, 1)],
    "orphan_positions": [("K1 ", 1, True), ("Z9", 2, False)],
    "allowance_band_overlaps": [(21, "low", "mid", 50.0, 50.0)],
    "loans_dropped_from_report": [(3, "no_product"), (4, "no_application"), (5, "no_scheme"), (6, "no_summary_position")],
    "installments_without_lines": [(103, 1, "PAG", "2026-03-01")],
    "allowance_repeat_rows": [
        (1, 2, "2026-06-01T05:00:00", "2026-06-07T23:00:00"), (2, 2, "2026-06-08T00:00:00", "2026-06-08T00:00:00"),
    ],
    "aging_reconciliation": [(2, "30", "5")],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_the_known_rows(spark, root, name):
    assert rows(JOBS[name](spark, root)) == Counter(EXPECTED[name])


def test_repeated_catalogue_rows_count_no_loan_twice(spark, root):
    t = Tables(spark, root)
    aging = spark.createDataFrame([(1, money("50"))], "loan_id bigint, principal_balance decimal(38,2)")
    found = product_summary(t.loans, t.applications, t.catalog_codes.union(t.catalog_codes), aging)
    assert rows(found) == Counter([("basic", 3, "1140", "50"), ("plus", 1, "500", "0"), (None, 1, None, "0")])


def test_reconciliation_names_what_differs(spark):
    schema = "id bigint, a string, b int"
    source = spark.createDataFrame([(1, "x", None), (2, "x", 1), (3, None, 1), (None, "x", 1)], schema)
    replica = spark.createDataFrame([(1, "x", None), (3, "", 1), (4, "x", 1), (None, "y", 1)], schema)
    assert rows(reconcile(source, replica, "id")) == Counter([(2, "missing"), (3, "changed"), (4, "extra")])


#: The report's columns that are equal in all rows of an account.
REPORT = {
    "C2": dict(
        branch_id=1, payment_period=None, next_due_date=None, contract_date="2020-01-01", amount="500", principal_balance="50",
        interest_balance="5", principal_current="0", interest_current="0", principal_overdue="20", interest_overdue="0",
        informative_arrears="0", overdue_installments=0, days_overdue=95, rating="B", payments=2, last_payment="2026-06-02",
        funding_source=None, client_type_id=8, client_type=None, account="C2", drawdowns=1, person_id=101, collector_id=7,
        advisor_id=50, product="plus", default_interest="0", missed_payment_fees="2", late_payment_fees="0", loan_label=None,
        supplier_flag="PROV", last_increase="2026-07-01", largest_increase=0.0, increases=1, idle_days=165, scheme_label="PROV",
    ),
    "K1": dict(
        branch_id=1, payment_period="weekly", next_due_date="2026-07-01", contract_date="2021-02-01", amount="1000",
        principal_balance="50", interest_balance="10", principal_current="-10", interest_current="0", principal_overdue="60",
        interest_overdue="10", informative_arrears="0", overdue_installments=1, days_overdue=5, rating="A", payments=2,
        last_payment="2026-06-01", funding_source="FUND", client_type_id=1, client_type="new", account="K1", drawdowns=1,
        person_id=100, collector_id=7, advisor_id=50, product="basic", default_interest="0", missed_payment_fees="0",
        late_payment_fees="0", loan_label="GOLD", supplier_flag="", last_increase="2026-06-30", largest_increase=7.0,
        increases=2, idle_days=164, scheme_label="DOM",
    ),
}


def test_report_returns_the_known_rows_by_account(spark, root, tmp_dir):
    for _ in range(2):  # the first run creates the report table, the second replaces it
        found = [{k: norm(v) for k, v in r.asDict().items()} for r in portfolio_balance_report_job(spark, root, target=f"{tmp_dir}/report").collect()]
        notes = [(r["account"], r.pop("revolving_note")) for r in found]
        # Two equal positions and two notes of account K1 make four rows; the note "None" reads as missing.
        assert [account for account, _ in notes] == ["C2", *["K1"] * 4]
        assert Counter(notes) == {("C2", ""): 1, ("K1", "moved"): 2, ("K1", None): 2}
        assert found == [REPORT["C2"], *[REPORT["K1"]] * 4]
