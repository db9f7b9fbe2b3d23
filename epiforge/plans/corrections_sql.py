"""Reference SQL (DuckDB) for the repaired totals, over the landed input tables."""

from epiforge.plans.feeds_sql import CLEAN_COVID_SQL
from epiforge.plans.sql_fragments import DIMENSION_CTES, count, iso_date, norm, resolve_cte

REPAIR_COUNTRY_TOTALS_SQL = f"""WITH {DIMENSION_CTES},
{resolve_cte('SELECT country_region AS place FROM covid_daily')},
totals AS ({CLEAN_COVID_SQL}),
rows AS (
  SELECT i.id_country, coalesce({norm('province_state')}, '') AS province, {iso_date('date')} AS _date, {count('confirmed')} AS confirmed, {count('deaths')} AS deaths
  FROM (SELECT DISTINCT * FROM covid_daily WHERE ends_with(source_file, '.csv')) r
  JOIN codes c ON c.place = r.country_region JOIN country_ids i ON i.iso_code = c.iso_code
),
reports AS (SELECT id_country, province, _date, sum(confirmed) AS confirmed, sum(deaths) AS deaths FROM rows WHERE _date IS NOT NULL GROUP BY ALL),
latest AS (
  SELECT t._date, t.id_country, r.province, arg_max(r.confirmed, r._date) AS confirmed, arg_max(r.deaths, r._date) AS deaths,
         max(r._date) FILTER (r.confirmed IS NOT NULL) AS reported
  FROM totals t JOIN reports r ON r.id_country = t.id_country AND r._date <= t._date GROUP BY ALL
)
SELECT t._date, t.id_country, t.confirmed, t.deaths, CAST(sum(l.confirmed) AS DECIMAL(30,0)) AS repaired_confirmed,
       CAST(sum(l.deaths) AS DECIMAL(30,0)) AS repaired_deaths, count(*) FILTER (l.reported < t._date) AS carried
FROM totals t JOIN latest l ON l._date = t._date AND l.id_country = t.id_country
GROUP BY t._date, t.id_country, t.confirmed, t.deaths"""
