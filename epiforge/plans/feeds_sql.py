"""Reference SQL (DuckDB) for the feed jobs, over the landed input tables."""

from epiforge.plans.sql_fragments import DIMENSION_CTES, clean_feed_sql, count, iso_date, resolve_cte

CLEAN_COVID_SQL = clean_feed_sql("covid")
CLEAN_H1N1_SQL = clean_feed_sql("h1n1")
CLEAN_SARS_SQL = clean_feed_sql("sars")
CLEAN_MPOX_SQL = clean_feed_sql("monkeypox")

# All raw place texts of the five feeds.
ALL_PLACES_SQL = """SELECT country_region AS place FROM covid_daily
UNION ALL SELECT country FROM h1n1_reports
UNION ALL SELECT country FROM sars_reports
UNION ALL SELECT location FROM mpox_reports
UNION ALL SELECT country FROM covid_summary"""

RESOLVE_PLACE_NAMES_SQL = f"""WITH {DIMENSION_CTES},
{resolve_cte(ALL_PLACES_SQL)}
SELECT place, iso_code FROM codes"""

AS_OF = "DATE '2024-01-01'"

CLEAN_COVID_SUMMARY_SQL = f"""SELECT country, {AS_OF} AS _date,
  {count('total_confirmed')} AS confirmed, {count('total_deaths')} AS deaths,
  {count('total_recovered')} AS recovered, {count('active_cases')} AS active,
  {count('total_tests')} AS total_tests, CAST(1 AS INTEGER) AS id_disease
FROM covid_summary"""


def _legacy(table, place, measures, disease_id):
    cols = []
    for m in ("confirmed", "deaths", "recovered", "active", "total_tests"):
        src = dict(measures).get(m)
        cols.append(f"{count(src)} AS {m}" if src else f"CAST(NULL AS BIGINT) AS {m}")
    date = f"coalesce({iso_date('date')}, {AS_OF})"
    return (f"SELECT {place} AS country, {date} AS _date, {', '.join(cols)}, "
            f"CAST({disease_id} AS INTEGER) AS id_disease FROM {table}")


HARMONIZE_FEEDS_SQL = "\nUNION ALL\n".join(
    [
        CLEAN_COVID_SUMMARY_SQL,
        _legacy("h1n1_reports", "country", [("confirmed", "cumulative_cases"), ("deaths", "cumulative_deaths")], 2),
        _legacy("sars_reports", "country",
                [("confirmed", "cumulative_cases"), ("deaths", "deaths"), ("recovered", "recovered")], 3),
        _legacy("mpox_reports", "location", [("confirmed", "total_cases"), ("deaths", "total_deaths")], 4),
    ]
)
