"""Schemas of the landed inputs and of the warehouse tables.

Reading inputs with an explicit schema skips footer inference on the driver
and pins every feed cell to text, to be cast by the feed parsers.
"""

from __future__ import annotations

# Landed input tables (one Parquet file each).
INPUT_SCHEMAS = {
    "covid_daily": (
        "province_state string, country_region string, latitude string, longitude string, "
        "date string, confirmed string, deaths string, recovered string, active string, "
        "health_region string, source_file string"
    ),
    "h1n1_reports": "country string, cumulative_cases string, cumulative_deaths string, date string, link string",
    "sars_reports": "date string, country string, cumulative_cases string, deaths string, recovered string",
    "mpox_reports": (
        "location string, date string, iso_code string, total_cases string, total_deaths string, "
        "new_cases string, new_deaths string"
    ),
    "covid_summary": (
        "country string, total_confirmed string, total_deaths string, total_recovered string, "
        "active_cases string, total_tests string, population string, source_file string"
    ),
    "country_payload": (
        "pos int, name struct<common: string, official: string>, cca3 string, population bigint, "
        "continents array<string>, latlng array<double>"
    ),
    "gdp_payload": "pos int, country string, gdp_nominal double",
    "country_attributes": "name string, region string, code_region string, climat array<string>",
    "climate_types": "pos int, name string, description string",
    "disease_catalog": "name string, id int, is_pandemic boolean",
    "name_aliases": "pattern string, is_regex boolean, iso_code string, priority int",
    "api_requests": "seq bigint, requested_at timestamp_ntz, method string, path string, body string",
}

# Warehouse tables.
WAREHOUSE_SCHEMAS = {
    "region": "id_region int, name string",
    "continent": "id_continent int, name string",
    "climat_type": "id_climat_type int, name string, description string",
    "country": (
        "id_country int, name string, iso_code string, population bigint, pib decimal(18,2), "
        "latitude double, longitude double, id_continent int, id_region int"
    ),
    "country_climat_type": "id_climat_type int, id_country int",
    "disease": "id_disease int, name string, is_pandemic boolean",
    "statement": (
        "id_statement bigint, _date date, confirmed decimal(20,0), deaths decimal(20,0), "
        "recovered decimal(20,0), active decimal(20,0), total_tests decimal(20,0), "
        "id_disease int, id_country int"
    ),
}
