"""Approximate summaries stay within their stated error of the exact figures."""

from pyspark.sql import functions as F

from ledgerline.jobs import JOBS
from ledgerline.plans.portfolio import eligible_loans
from ledgerline.sources.parquet import Tables


def test_distinct_accounts_within_five_percent(spark, data_root):
    for dataset in ("sf0.01", "odd"):
        tables = f"{data_root}/{dataset}"
        approx = {r.log_type_id: (r.accounts, r.entries) for r in JOBS["approx_accounts_by_log_type"](spark, tables).collect()}
        exact = (
            Tables(spark, tables).audit_log.groupBy("log_type_id")
            .agg(F.count_distinct("account").alias("a"), F.count(F.lit(1)).alias("n")).collect()
        )
        assert len(approx) == len(exact)
        for r in exact:
            got, entries = approx[r.log_type_id]
            assert entries == r.n
            assert abs(got - r.a) <= 0.05 * r.a


def test_amount_quantiles_within_one_percent_of_rank(spark, data_root):
    tables = f"{data_root}/sf0.01"
    t = Tables(spark, tables)
    products = t.catalog_codes.where("catalog = 'product'").select(
        F.col("id").alias("product_id"), F.col("description").alias("product"))
    base = (eligible_loans(t.loans).where("amount IS NOT NULL")
            .join(t.applications.select("application_id", "product_id"), "application_id")
            .join(products, "product_id", "left"))
    groups = {}
    for r in base.select("product", "amount").collect():
        groups.setdefault(r.product, []).append(r.amount)
    out = JOBS["approx_amount_quantiles_by_product"](spark, tables).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[r["product"]])
        n = len(values)
        assert r.loans == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r["product"], q, got)
            assert min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1
