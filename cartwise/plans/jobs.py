"""Query entry points: each takes a Spark session and the folder holding the feed
tables, and returns the query's DataFrame (lazily, except where a job must act,
such as writing or refusing bad input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.operators import analytics as a
from cartwise.operators import baskets, prices, trends
from cartwise.operators import build as b
from cartwise.operators import profile as p
from cartwise.operators import quality as q
from cartwise.plans import report as r
from cartwise.plans import backfill, run
from cartwise.sources import export, publish
from cartwise.sources.feeds import load_feed, load_feeds, source_row_counts
from cartwise.sources.history import append_report, read_history
from cartwise.sources.location import new_run_id, output_root


def _model(spark: SparkSession, feeds_dir: str) -> b.FeedModel:
    return b.FeedModel(lambda name: load_feed(spark, feeds_dir, name))


# ---------------------------------------------------------------- load and build

def load_sources(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return source_row_counts(load_feeds(spark, feeds_dir))


def build_client(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _model(spark, feeds_dir).client


def build_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _model(spark, feeds_dir).product


def build_cart_line(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _model(spark, feeds_dir).cart_line


def build_cart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _model(spark, feeds_dir).cart


# ---------------------------------------------------------------- quality rules

def missing_cells(spark, feeds_dir):
    return q.missing_cells(_model(spark, feeds_dir))


def missing_by_column(spark, feeds_dir):
    return q.missing_by_column(_model(spark, feeds_dir))


def duplicate_count(spark, feeds_dir):
    return q.duplicate_count(_model(spark, feeds_dir))


def duplicate_rows(spark, feeds_dir):
    return q.duplicate_rows(_model(spark, feeds_dir).cart_line)


def primary_key_violations(spark, feeds_dir):
    return q.primary_key_violations(_model(spark, feeds_dir))


def key_diagnostics(spark, feeds_dir):
    return q.key_diagnostics(_model(spark, feeds_dir))


def foreign_key_orphans(spark, feeds_dir):
    return q.foreign_key_orphans(_model(spark, feeds_dir))


def orphan_values(spark, feeds_dir):
    return q.orphan_values(_model(spark, feeds_dir))


def cart_single_client(spark, feeds_dir):
    return q.cart_single_client(_model(spark, feeds_dir).cart_line)


def cart_single_date(spark, feeds_dir):
    return q.cart_single_date(_model(spark, feeds_dir).cart_line)


def cart_single_total(spark, feeds_dir):
    return q.cart_single_total(_model(spark, feeds_dir).cart_line)


def cart_conflict_rows(spark, feeds_dir):
    return q.cart_conflict_rows(_model(spark, feeds_dir).cart_line)


def invalid_quantity(spark, feeds_dir):
    return q.invalid_quantity(_model(spark, feeds_dir).cart_line)


def invalid_unit_price(spark, feeds_dir):
    return q.invalid_unit_price(_model(spark, feeds_dir).cart_line)


def line_total_mismatch(spark, feeds_dir):
    return q.line_total_mismatch(_model(spark, feeds_dir).cart_line)


def cart_total_mismatch(spark, feeds_dir):
    m = _model(spark, feeds_dir)
    return q.cart_total_mismatch(m.cart, m.cart_line)


def cart_reconciliation(spark, feeds_dir):
    return q.cart_reconciliation(_model(spark, feeds_dir).cart_line)


def catalogue_price_gap(spark, feeds_dir):
    m = _model(spark, feeds_dir)
    return q.catalogue_price_gap(m.cart_line, m.product)


def catalogue_price_delta(spark, feeds_dir):
    m = _model(spark, feeds_dir)
    return q.catalogue_price_delta(m.cart_line, m.product)


def sale_before_price_date(spark, feeds_dir):
    m = _model(spark, feeds_dir)
    return q.sale_before_price_date(m.cart_line, m.product)


def repeated_pairs(spark, feeds_dir):
    return q.repeated_pairs(_model(spark, feeds_dir).cart_line)


def repeated_pair_rows(spark, feeds_dir):
    return q.repeated_pair_rows(_model(spark, feeds_dir).cart_line)


def invalid_currency(spark, feeds_dir):
    return q.invalid_currency(_model(spark, feeds_dir).product)


def invalid_source(spark, feeds_dir):
    return q.invalid_source(_model(spark, feeds_dir).product)


def source_currency_mismatch(spark, feeds_dir):
    return q.source_currency_mismatch(_model(spark, feeds_dir).product)


def invalid_catalogue_price(spark, feeds_dir):
    return q.invalid_catalogue_price(_model(spark, feeds_dir).product)


def age_range(spark, feeds_dir):
    return q.age_range(_model(spark, feeds_dir).client)


def client_domains(spark, feeds_dir):
    return q.client_domains(_model(spark, feeds_dir).client)


def sign_checks(spark, feeds_dir):
    m = _model(spark, feeds_dir)
    return q.sign_checks(m.cart_line, m.product)


def id_formats(spark, feeds_dir):
    return q.id_formats(load_feeds(spark, feeds_dir))


def invalid_dates(spark, feeds_dir):
    return q.invalid_dates(load_feeds(spark, feeds_dir))


def raw_data_audit(spark, feeds_dir):
    feeds = load_feeds(spark, feeds_dir)
    return r.raw_data_audit(feeds, b.build_model(feeds))


def table_constraints(spark, feeds_dir):
    return r.table_constraints(_model(spark, feeds_dir))


# ---------------------------------------------------------------- report

def quality_report(spark, feeds_dir):
    return r.quality_report(spark, _model(spark, feeds_dir))


def quality_backfill(spark, feeds_dir):
    model = _model(spark, feeds_dir)
    lines = b.build_cart_line(load_feed(spark, feeds_dir, "cart_line_feed"), ("src_file",))
    return backfill.report_by_delivery(model.client, model.product, lines)


def quality_gate(spark, feeds_dir):
    return r.quality_gate(quality_report(spark, feeds_dir))


def status_summary(spark, feeds_dir):
    return r.status_summary(quality_report(spark, feeds_dir))


def diagnostic_summary(spark, feeds_dir):
    return r.diagnostic_summary(_model(spark, feeds_dir))


# ---------------------------------------------------------------- profiling

def column_profile(spark, feeds_dir):
    return p.column_profile(spark, load_feeds(spark, feeds_dir))


def table_dimensions(spark, feeds_dir):
    return p.table_dimensions(_model(spark, feeds_dir))


def value_counts(spark, feeds_dir):
    return p.value_counts(_model(spark, feeds_dir))


def cart_size_stats(spark, feeds_dir):
    return p.cart_size_stats(_model(spark, feeds_dir).cart_line)


def largest_carts(spark, feeds_dir):
    return p.largest_carts(_model(spark, feeds_dir).cart_line)


def price_history_profile(spark, feeds_dir):
    return p.price_history_profile(_model(spark, feeds_dir).product)


def table_preview(spark, feeds_dir):
    return p.table_preview(_model(spark, feeds_dir))


# ---------------------------------------------------------------- analytics

def top_products_quantity(spark, feeds_dir):
    return a.top_products_quantity(_model(spark, feeds_dir))


def top_products_with_source(spark, feeds_dir):
    return a.top_products_with_source(_model(spark, feeds_dir))


def top_products_revenue(spark, feeds_dir):
    return a.top_products_revenue(_model(spark, feeds_dir))


def top_clients(spark, feeds_dir):
    return a.top_clients(_model(spark, feeds_dir))


def sales_by_status(spark, feeds_dir):
    return a.sales_by_status(_model(spark, feeds_dir))


def buyers_by_status(spark, feeds_dir):
    return a.buyers_by_status(_model(spark, feeds_dir))


def status_shares(spark, feeds_dir):
    return a.status_shares(_model(spark, feeds_dir))


def sales_by_client_attribute(spark, feeds_dir):
    return a.sales_by_client_attribute(_model(spark, feeds_dir))


def products_by_source(spark, feeds_dir):
    return a.products_by_source(_model(spark, feeds_dir))


def products_by_currency(spark, feeds_dir):
    return a.products_by_currency(_model(spark, feeds_dir))


def catalogue_summary(spark, feeds_dir):
    return a.catalogue_summary(_model(spark, feeds_dir))


def sales_period(spark, feeds_dir):
    return a.sales_period(_model(spark, feeds_dir))


def revenue_summary(spark, feeds_dir):
    return a.revenue_summary(_model(spark, feeds_dir))


def daily_sales(spark, feeds_dir):
    return a.daily_sales(_model(spark, feeds_dir))


def cumulative_revenue(spark, feeds_dir):
    return a.cumulative_revenue(_model(spark, feeds_dir))


def monthly_sales(spark, feeds_dir):
    return a.monthly_sales(_model(spark, feeds_dir))


def dashboard_kpis(spark, feeds_dir):
    return a.dashboard_kpis(_model(spark, feeds_dir))


def cart_value_quantiles_approx(spark, feeds_dir):
    return a.cart_value_quantiles_approx(_model(spark, feeds_dir))


def distinct_buyers_by_month_approx(spark, feeds_dir):
    return a.distinct_buyers_by_month_approx(_model(spark, feeds_dir))


# ---------------------------------------------------------------- prices, baskets and trends

def _lines_with(spark, feeds_dir, *landing):
    return b.build_cart_line(load_feed(spark, feeds_dir, "cart_line_feed"), landing)


def price_history(spark, feeds_dir):
    return prices.price_history(_model(spark, feeds_dir).product)


def sale_price_at_date(spark, feeds_dir):
    m = _model(spark, feeds_dir)
    return prices.sale_price_at_date(m.cart_line, m.product)


def line_rule_rows(spark, feeds_dir):
    return prices.line_rule_rows(_lines_with(spark, feeds_dir, "src_file"), _model(spark, feeds_dir).product)


def shared_key_rows(spark, feeds_dir):
    return q.all_shared_key_rows(_model(spark, feeds_dir))


def bought_together(spark, feeds_dir):
    return baskets.bought_together(_model(spark, feeds_dir).cart_line)


def late_arrival_profile(spark, feeds_dir):
    return trends.late_arrivals(_lines_with(spark, feeds_dir, "received_at"))


def cart_value_bands(spark, feeds_dir):
    return trends.cart_value_bands(_model(spark, feeds_dir))


def client_activity(spark, feeds_dir):
    return trends.client_activity(_model(spark, feeds_dir))


def client_cohorts(spark, feeds_dir):
    return trends.client_cohorts(_model(spark, feeds_dir))


def revenue_by_currency(spark, feeds_dir):
    return trends.revenue_by_currency(_model(spark, feeds_dir))


# ---------------------------------------------------------------- sinks and the daily batch

def export_tables(spark, feeds_dir):
    """Export the model tables as CSV under the session's output folder and check the read-back."""
    return export.export_tables(spark, run.staged_model(_model(spark, feeds_dir)), output_root(spark), new_run_id())


def report_history(spark, feeds_dir):
    """Append this run's quality report to the history; return this run's history rows."""
    root, run_id = output_root(spark), new_run_id()
    append_report(spark, quality_report(spark, feeds_dir), root, run_id)
    return read_history(spark, root).filter(F.col("run_id") == run_id).select(
        "run_id", F.col("check_no").cast("int"), "date_execution", "nombre_anomalies", "statut",
        "criticite")


def publish_tables(spark, feeds_dir):
    """Publish the model as a new committed version after its constraints hold."""
    return publish.publish_tables(spark, _model(spark, feeds_dir), r.table_constraints, output_root(spark), new_run_id())


def quality_run(spark, feeds_dir):
    """The daily batch; returns the run's report rows."""
    return run.quality_run(spark, feeds_dir, output_root(spark))


def clean_publish(spark, feeds_dir):
    """Publish the valid part of the feeds; returns the source rows left out, with reasons."""
    return run.clean_publish(spark, _model(spark, feeds_dir), output_root(spark))


def dashboard_refresh(spark, feeds_dir):
    """Replace the dashboard's table by the current figures; returns its rows."""
    root, version = output_root(spark), new_run_id()
    tables = publish.stage_tables(spark, {"dashboard": trends.dashboard_figures(_model(spark, feeds_dir))}, root, version, "sales")
    publish.commit_version(spark, root, version, tables, "sales")
    return tables["dashboard"]
