"""Reference SQL (DuckDB) for the feed-hygiene jobs, over the landed input tables."""

from epiforge.plans.feeds_sql import RESOLVE_PLACE_NAMES_SQL
from epiforge.plans.sql_fragments import DIMENSION_CTES, FEEDS, count, iso_date, resolve_cte

RESOLVE_PLACES_SQL = RESOLVE_PLACE_NAMES_SQL


def _feed_union(select_for) -> str:
    return "\nUNION ALL\n".join(select_for(feed) for feed in FEEDS)


def _unresolved(feed: str) -> str:
    table, place, _, member = FEEDS[feed]
    return f"""SELECT '{feed}' AS feed, r.place, c.iso_code, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT {place} AS place FROM {table} WHERE {member}) r
LEFT JOIN codes c ON c.place IS NOT DISTINCT FROM r.place
WHERE c.iso_code IS NULL OR c.iso_code NOT IN (SELECT iso_code FROM country)
GROUP BY r.place, c.iso_code"""


UNRESOLVED_PLACES_SQL = f"""WITH {DIMENSION_CTES},
{resolve_cte("SELECT country_region AS place FROM covid_daily UNION ALL SELECT country FROM h1n1_reports "
             "UNION ALL SELECT country FROM sars_reports UNION ALL SELECT location FROM mpox_reports")}
SELECT * FROM (
{_feed_union(_unresolved)}
) u"""


def _rejects(feed: str) -> str:
    table, place, measures, member = FEEDS[feed]
    measures_ok = " AND ".join(f"{count(src)} IS NOT NULL" for _, src in measures)
    return f"""SELECT '{feed}' AS feed, reason, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT CASE WHEN NOT ({member}) THEN 'excluded_member'
              WHEN {iso_date('r.date')} IS NULL THEN 'bad_date'
              WHEN c.iso_code IS NULL THEN 'unresolved_place'
              WHEN i.id_country IS NULL THEN 'unknown_country'
              WHEN NOT ({measures_ok}) THEN 'missing_measure' END AS reason
  FROM {table} r
  LEFT JOIN codes c ON c.place = r.{place}
  LEFT JOIN country_ids i ON i.iso_code = c.iso_code
) t WHERE reason IS NOT NULL GROUP BY reason"""


FEED_REJECTS_REPORT_SQL = f"""WITH {DIMENSION_CTES},
{resolve_cte("SELECT country_region AS place FROM covid_daily UNION ALL SELECT country FROM h1n1_reports "
             "UNION ALL SELECT country FROM sars_reports UNION ALL SELECT location FROM mpox_reports")}
{_feed_union(_rejects)}"""


DUPLICATE_FEED_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS feed, CAST(count(*) AS BIGINT) AS groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows
FROM (SELECT COLUMNS(*), count(*) AS n FROM {t} GROUP BY ALL HAVING count(*) > 1) d"""
    for t in ("covid_daily", "h1n1_reports", "sars_reports", "mpox_reports", "covid_summary")
)

LANDED_MEMBER_INVENTORY_SQL = """SELECT 'covid' AS feed, source_file, CAST(count(*) AS BIGINT) AS rows,
       ends_with(source_file, '.csv') AS included
FROM covid_daily GROUP BY source_file
UNION ALL
SELECT 'covid_summary', source_file, CAST(count(*) AS BIGINT), ends_with(source_file, '.csv')
FROM covid_summary GROUP BY source_file"""

STREAM_REQUEST_RATES_SQL = """SELECT CAST(date_trunc('hour', requested_at) AS TIMESTAMP) AS hour, method,
       regexp_extract(path, '^/(?:api|swagger)/([^/?]*)', 1) AS resource, CAST(count(*) AS BIGINT) AS requests
FROM api_requests GROUP BY ALL"""
