"""Each job against its reference SQL (DuckDB) over the landed tables.

Runs on the smallest scale and on the folder of odd rows (nulls, repeated
rows and repeated keys).
"""

import os

import pytest

from conftest import data_root
from epiforge.plans import (
    analytics,
    analytics_sql,
    corrections,
    corrections_sql,
    dimensions,
    dimensions_sql,
    feeds,
    feeds_sql,
    monitoring,
    monitoring_sql,
    outlook,
    outlook_sql,
    warehouse,
    warehouse_sql,
)
from oracle import assert_same_rows

CASES = {
    "build_disease": (dimensions.build_disease_job, dimensions_sql.BUILD_DISEASE_SQL),
    "build_climat_type": (dimensions.build_climat_type_job, dimensions_sql.BUILD_CLIMAT_TYPE_SQL),
    "build_region": (dimensions.build_region_job, dimensions_sql.BUILD_REGION_SQL),
    "build_gdp": (dimensions.build_gdp_job, dimensions_sql.BUILD_GDP_SQL),
    "build_country": (dimensions.build_country_job, dimensions_sql.BUILD_COUNTRY_SQL),
    "build_country_climat_type": (dimensions.build_country_climat_type_job, dimensions_sql.BUILD_COUNTRY_CLIMAT_TYPE_SQL),
    "region_key_mismatches": (dimensions.region_key_mismatches_job, dimensions_sql.REGION_KEY_MISMATCHES_SQL),
    "unmatched_dimension_keys": (dimensions.unmatched_dimension_keys_job, dimensions_sql.UNMATCHED_DIMENSION_KEYS_SQL),
    "clean_covid": (feeds.clean_covid, feeds_sql.CLEAN_COVID_SQL),
    "clean_h1n1": (feeds.clean_h1n1, feeds_sql.CLEAN_H1N1_SQL),
    "clean_sars": (feeds.clean_sars, feeds_sql.CLEAN_SARS_SQL),
    "clean_mpox": (feeds.clean_mpox, feeds_sql.CLEAN_MPOX_SQL),
    "clean_covid_summary": (feeds.clean_covid_summary, feeds_sql.CLEAN_COVID_SUMMARY_SQL),
    "resolve_place_names": (monitoring.resolve_place_names, feeds_sql.RESOLVE_PLACE_NAMES_SQL),
    "load_statements": (warehouse.load_statements, warehouse_sql.LOAD_STATEMENTS_SQL),
    "daily_new_cases": (analytics.daily_new_cases, analytics_sql.DAILY_NEW_CASES_SQL),
    "rolling_7day_new_cases": (analytics.rolling_7day_new_cases, analytics_sql.ROLLING_7DAY_NEW_CASES_SQL),
    "latest_totals_by_country": (analytics.latest_totals_by_country, analytics_sql.LATEST_TOTALS_BY_COUNTRY_SQL),
    "weekly_totals_by_continent": (analytics.weekly_totals_by_continent, analytics_sql.WEEKLY_TOTALS_BY_CONTINENT_SQL),
    "top_countries_by_day": (analytics.top_countries_by_day, analytics_sql.TOP_COUNTRIES_BY_DAY_SQL),
    "reporting_gaps": (analytics.reporting_gaps, analytics_sql.REPORTING_GAPS_SQL),
    "outbreak_totals_over_time": (analytics.outbreak_totals_over_time, analytics_sql.OUTBREAK_TOTALS_OVER_TIME_SQL),
    "testing_by_country": (analytics.testing_by_country, analytics_sql.TESTING_BY_COUNTRY_SQL),
    "trace_facts_to_sources": (warehouse.trace_facts_to_sources, warehouse_sql.TRACE_FACTS_TO_SOURCES_SQL),
    "insert_ignore_continents": (dimensions.insert_ignore_continents, dimensions_sql.INSERT_IGNORE_CONTINENTS_SQL),
    "totals_by_region_and_day": (analytics.totals_by_region_and_day, analytics_sql.TOTALS_BY_REGION_AND_DAY_SQL),
    "totals_by_climate_type": (analytics.totals_by_climate_type, analytics_sql.TOTALS_BY_CLIMATE_TYPE_SQL),
    "case_fatality_by_country": (analytics.case_fatality_by_country, analytics_sql.CASE_FATALITY_BY_COUNTRY_SQL),
    "cases_per_million": (analytics.cases_per_million, analytics_sql.CASES_PER_MILLION_SQL),
    "peak_day_by_country": (analytics.peak_day_by_country, analytics_sql.PEAK_DAY_BY_COUNTRY_SQL),
    "cumulative_decrease_report": (analytics.cumulative_decrease_report, analytics_sql.CUMULATIVE_DECREASE_REPORT_SQL),
    "list_countries": (dimensions.list_countries_job, dimensions_sql.LIST_COUNTRIES_SQL),
    "landed_member_inventory": (monitoring.landed_member_inventory, monitoring_sql.LANDED_MEMBER_INVENTORY_SQL),
    "load_dimensions": (warehouse.load_dimensions, warehouse_sql.LOAD_DIMENSIONS_SQL),
    "refresh_warehouse": (warehouse.refresh_warehouse, warehouse_sql.REFRESH_WAREHOUSE_SQL),
    "truncate_cascade": (warehouse.truncate_cascade, warehouse_sql.TRUNCATE_CASCADE_REGION_SQL),
    "preview_statements": (warehouse.preview_statements, warehouse_sql.PREVIEW_STATEMENTS_SQL),
    "unresolved_places": (monitoring.unresolved_places, monitoring_sql.UNRESOLVED_PLACES_SQL),
    "feed_rejects_report": (monitoring.feed_rejects_report, monitoring_sql.FEED_REJECTS_REPORT_SQL),
    "repair_country_totals": (corrections.repair_country_totals, corrections_sql.REPAIR_COUNTRY_TOTALS_SQL),
    "nearby_case_load": (outlook.nearby_case_load, outlook_sql.NEARBY_CASE_LOAD_SQL),
    "forecast_accuracy": (outlook.forecast_accuracy, outlook_sql.FORECAST_ACCURACY_SQL),
    "duplicate_feed_rows": (monitoring.duplicate_feed_rows, monitoring_sql.DUPLICATE_FEED_ROWS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)
