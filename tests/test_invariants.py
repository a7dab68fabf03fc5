"""Laws between queries, independence from partitioning, approximate bounds and plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwise.operators import analytics as a
from cartwise.plans import jobs


def test_running_total_ends_at_dated_revenue(spark, sf001):
    m = jobs._model(spark, sf001)
    last = a.cumulative_revenue(m).orderBy(F.col("date").desc()).first()["chiffre_affaires_cumule"]
    dated = m.cart.filter(F.col("cart_id").isNotNull() & F.col("date").isNotNull())
    total = dated.agg(F.round(F.sum(F.col("cart_price").cast("decimal(38,10)")), 2)).first()[0]
    assert last == float(total)


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    def run():
        return [sorted(map(tuple, getattr(jobs, n)(spark, sf0001).collect()), key=repr)
                for n in ("build_cart", "cart_reconciliation", "top_clients", "quality_gate")]
    before = run()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before[:3] == after[:3]
    assert before[3][0][:2] == after[3][0][:2]


def test_approximate_quantiles_within_rank_error(spark, sf001):
    m = jobs._model(spark, sf001)
    values = sorted(r[0] for r in m.cart.filter(F.col("cart_id").isNotNull() & F.col("cart_price").isNotNull())
                    .select("cart_price").collect())
    n = len(values)
    got = a.cart_value_quantiles_approx(m).first()
    assert got["carts"] == n
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90"), (0.99, "q99")):
        ranks = [i + 1 for i, v in enumerate(values) if v == got[name]]
        assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), name


def test_approximate_buyers_within_five_percent(spark, sf001):
    m = jobs._model(spark, sf001)
    got = {r["mois"]: (r["buyers"], r["carts"]) for r in a.distinct_buyers_by_month_approx(m).collect()}
    exact = (m.cart.filter(F.col("cart_id").isNotNull() & F.col("date").isNotNull()
                           & F.col("client_id").isNotNull())
             .groupBy(F.date_format("date", "yyyy-MM").alias("mois"))
             .agg(F.count_distinct("client_id").alias("b"), F.count("*").alias("c")).collect())
    for r in exact:
        buyers, carts = got[r["mois"]]
        assert carts == r["c"] and abs(buyers - r["b"]) <= 0.05 * r["b"]


def test_plans_run_no_python_per_row(spark, sf001):
    for name in ("quality_report", "top_products_quantity", "cart_conflict_rows", "column_profile"):
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = jobs.invalid_quantity(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<amount:string>" in plan


def test_daily_sales_hashes_its_carts(spark, sf001):
    plan = jobs.daily_sales(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "client_id" not in plan.split("ReadSchema:")[1].split(">")[0]
