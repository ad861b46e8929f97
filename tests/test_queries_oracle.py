"""Every query with reference SQL matches it on the sf0.01 and odd tables."""

import os

import pytest

from immostat.queries import cleaning, ingest, sales, statistics, stored
from tests.oracle import compare

CASES = {
    "postal_stats": (statistics.postal_stats, statistics.POSTAL_STATS_SQL),
    "exact_median": (statistics.exact_median, statistics.EXACT_MEDIAN_SQL),
    "district_mean": (statistics.district_mean, statistics.DISTRICT_MEAN_SQL),
    "district_extremes": (statistics.district_extremes, statistics.DISTRICT_EXTREMES_SQL),
    "market_stats": (statistics.market_stats, statistics.MARKET_STATS_SQL),
    "trend_extremes": (stored.trend_extremes, stored.TREND_EXTREMES_SQL),
    "trend_mean": (stored.trend_mean, stored.TREND_MEAN_SQL),
    "filter_counts": (cleaning.filter_counts, cleaning.FILTER_COUNTS_SQL),
    "sort_postal_stats": (statistics.sort_postal_stats, statistics.SORT_POSTAL_STATS_SQL),
    "rank_by_median": (stored.rank_by_median, stored.RANK_BY_MEDIAN_SQL),
    "clean_sales": (cleaning.clean_sales, cleaning.CLEAN_SALES_SQL),
    "filter_departments": (cleaning.filter_departments, cleaning.FILTER_DEPARTMENTS_SQL),
    "filter_property_type": (cleaning.filter_property_type, cleaning.FILTER_PROPERTY_TYPE_SQL),
    "filter_sale_kind": (cleaning.filter_sale_kind, cleaning.FILTER_SALE_KIND_SQL),
    "filter_area": (cleaning.filter_area, cleaning.FILTER_AREA_SQL),
    "filter_price": (cleaning.filter_price, cleaning.FILTER_PRICE_SQL),
    "filter_postal": (cleaning.filter_postal, cleaning.FILTER_POSTAL_SQL),
    "unit_price": (cleaning.unit_price, cleaning.UNIT_PRICE_SQL),
    "stamp_period": (cleaning.stamp_period, cleaning.STAMP_PERIOD_SQL),
    "filter_period": (stored.filter_period, stored.FILTER_PERIOD_SQL),
    "price_statistics_postal": (statistics.price_statistics_postal, statistics.PRICE_STATISTICS_POSTAL_SQL),
    "price_statistics_market": (statistics.price_statistics_market, statistics.PRICE_STATISTICS_MARKET_SQL),
    "ranking_report": (stored.ranking_report, stored.RANKING_REPORT_SQL),
    "parse_decimal_comma": (cleaning.parse_decimal_comma_texts, cleaning.PARSE_DECIMAL_COMMA_SQL),
    "extract_postal": (cleaning.extract_postal_codes, cleaning.EXTRACT_POSTAL_SQL),
    "district_from_postal": (cleaning.district_from_postal_codes, cleaning.DISTRICT_FROM_POSTAL_SQL),
    "year_from_title": (ingest.year_from_titles, ingest.YEAR_FROM_TITLE_SQL),
    "round_measure": (cleaning.round_measures, cleaning.ROUND_MEASURE_SQL),
    "percent_change": (stored.percent_change, stored.PERCENT_CHANGE_SQL),
    "previous_period": (stored.previous_period, stored.PREVIOUS_PERIOD_SQL),
    "cast_with_default": (statistics.cast_with_default, statistics.CAST_WITH_DEFAULT_SQL),
    "stamp_audit_time": (statistics.stamp_audit_time, statistics.STAMP_AUDIT_TIME_SQL),
    "ranking_lines": (stored.ranking_lines, stored.RANKING_LINES_SQL),
    "catalog_scan": (ingest.catalog_scan, ingest.CATALOG_SCAN_SQL),
    "catalog_pick": (ingest.catalog_pick, ingest.CATALOG_PICK_SQL),
    "scan_curated": (stored.scan_curated, stored.SCAN_CURATED_SQL),
    "partition_coverage": (ingest.partition_coverage, ingest.PARTITION_COVERAGE_SQL),
    "reset_trend": (stored.reset_trend, stored.RESET_TREND_SQL),
    "publish_postal_stats": (stored.publish_postal_stats, stored.PUBLISH_POSTAL_STATS_SQL),
    "publish_market_stats": (stored.publish_market_stats, stored.PUBLISH_MARKET_STATS_SQL),
    "trend_analysis": (stored.trend_analysis, stored.TREND_ANALYSIS_SQL),
    "trend_backfill": (stored.trend_backfill, stored.TREND_BACKFILL_SQL),
    "conform_curated": (statistics.conform_curated, statistics.CONFORM_CURATED_SQL),
    "write_count": (statistics.write_count, statistics.WRITE_COUNT_SQL),
    "curated_count": (stored.curated_count, stored.CURATED_COUNT_SQL),
    "latest_market_stats": (stored.latest_market_stats, stored.LATEST_MARKET_STATS_SQL),
    "month_over_month": (stored.month_over_month, stored.MONTH_OVER_MONTH_SQL),
    "sort_trend": (stored.sort_trend, stored.SORT_TREND_SQL),
    "trend_lines": (stored.trend_lines, stored.TREND_LINES_SQL),
    "trend_summary": (stored.trend_summary, stored.TREND_SUMMARY_SQL),
    "trend_history": (stored.trend_history, stored.TREND_HISTORY_SQL),
    "cleaning_rejects": (cleaning.cleaning_rejects, cleaning.CLEANING_REJECTS_SQL),
    "cleaning_reason_counts": (cleaning.cleaning_reason_counts, cleaning.CLEANING_REASON_COUNTS_SQL),
    "postal_stats_by_sale_month": (statistics.postal_stats_by_sale_month, statistics.POSTAL_STATS_BY_SALE_MONTH_SQL),
    "district_price_statistics": (statistics.district_price_statistics, statistics.DISTRICT_PRICE_STATISTICS_SQL),
    "district_stats_by_sale_month": (statistics.district_stats_by_sale_month, statistics.DISTRICT_STATS_BY_SALE_MONTH_SQL),
    "unusual_sales": (sales.unusual_sales, sales.UNUSUAL_SALES_SQL),
    "resale_changes": (sales.resale_changes, sales.RESALE_CHANGES_SQL),
    "national_price_statistics": (sales.national_price_statistics, sales.NATIONAL_PRICE_STATISTICS_SQL),
    "district_rank_history": (stored.district_rank_history, stored.DISTRICT_RANK_HISTORY_SQL),
    "market_stats_by_sale_month": (statistics.market_stats_by_sale_month, statistics.MARKET_STATS_BY_SALE_MONTH_SQL),
}


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    return [os.path.join(base, "sf0.01"), os.path.join(base, "odd")]


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, folder):
    if not os.path.exists(os.path.join(folder, "mutations.parquet")):
        pytest.skip("tables not present")
    query, sql = CASES[name]
    compare(spark, folder, query, sql)
