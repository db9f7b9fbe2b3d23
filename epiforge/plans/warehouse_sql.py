"""Reference SQL (DuckDB) for the warehouse jobs, over the landed input tables."""

from epiforge.plans.sql_fragments import FEEDS, STATEMENT_CTES, count, iso_date

LOAD_STATEMENTS_SQL = f"WITH {STATEMENT_CTES} SELECT * FROM statement"

PREVIEW_STATEMENTS_SQL = f"WITH {STATEMENT_CTES} SELECT * FROM statement ORDER BY id_statement LIMIT 50"

REFRESH_WAREHOUSE_SQL = f"""WITH {STATEMENT_CTES}
SELECT 'disease' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM disease
UNION ALL SELECT 'climat_type', count(*) FROM climat_type
UNION ALL SELECT 'continent', count(*) FROM continent
UNION ALL SELECT 'region', count(*) FROM region
UNION ALL SELECT 'country', count(*) FROM country
UNION ALL SELECT 'country_climat_type', count(*) FROM bridge
UNION ALL SELECT 'statement', count(*) FROM statement"""

LOAD_DIMENSIONS_SQL = f"""WITH {STATEMENT_CTES}
SELECT 'climat_type' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM climat_type
UNION ALL SELECT 'continent', count(*) FROM continent
UNION ALL SELECT 'region', count(*) FROM region
UNION ALL SELECT 'country', count(*) FROM country
UNION ALL SELECT 'country_climat_type', count(*) FROM bridge"""

# Emptying region empties region, country, the bridge and the facts.
TRUNCATE_CASCADE_REGION_SQL = f"""WITH {STATEMENT_CTES}
SELECT 'disease' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM disease
UNION ALL SELECT 'climat_type', count(*) FROM climat_type
UNION ALL SELECT 'continent', count(*) FROM continent
UNION ALL SELECT 'region', 0
UNION ALL SELECT 'country', 0
UNION ALL SELECT 'country_climat_type', 0
UNION ALL SELECT 'statement', 0"""

# A correct build violates nothing: the check returns no rows.
CHECK_WAREHOUSE_CONSTRAINTS_SQL = """SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS rule,
       CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS row_key
WHERE FALSE"""


def _supporting_rows(feed: str) -> str:
    table, place, measures, member = FEEDS[feed]
    source = "source_file" if feed == "covid" else f"'{table}'"
    present = " AND ".join(f"{count(column)} IS NOT NULL" for _, column in measures)
    values = ", ".join(f"{count(dict(measures)[m])} AS {m}" for m in ("confirmed", "deaths"))
    return f"""SELECT '{feed}' AS feed, {source} AS source, {iso_date('date')} AS _date, {place} AS place, {values}
FROM {table} WHERE {member} AND {iso_date('date')} IS NOT NULL AND {present}"""


TRACE_FACTS_TO_SOURCES_SQL = f"""WITH {STATEMENT_CTES},
supporting AS ({' UNION ALL '.join(map(_supporting_rows, FEEDS))})
SELECT s.id_statement, r.source, count(*) AS raw_rows, count(DISTINCT r.place) AS spellings,
       CAST(sum(r.confirmed) AS DECIMAL(30,0)) AS confirmed, CAST(sum(r.deaths) AS DECIMAL(30,0)) AS deaths
FROM supporting r JOIN codes c ON c.place = r.place JOIN country_ids i ON i.iso_code = c.iso_code
JOIN statement s ON s._date = r._date AND s.id_country = i.id_country AND s.id_disease = (SELECT min(id_disease) FROM disease WHERE name = r.feed)
GROUP BY s.id_statement, r.source"""
