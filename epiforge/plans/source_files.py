"""A warehouse refresh that starts from the source files as they land.

Outbreak feeds land as ZIP archives of CSV members, reference data as JSON documents, all named after the table they
fill: ``covid_daily.zip``, ``disease_catalog.json`` and so on.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiforge.plans.api_log import changed_tables
from epiforge.plans.context import SEED_TABLES, Inputs
from epiforge.plans.dimensions import ATTRIBUTE_DOC_SCHEMA, CLIMATE_DOC_SCHEMA, COUNTRY_DOC_SCHEMA, DISEASE_DOC_SCHEMA, GDP_DOC_SCHEMA
from epiforge.plans.feeds import COVID, clean_feed
from epiforge.plans.warehouse import refresh_warehouse_into
from epiforge.schemas import INPUT_SCHEMAS
from epiforge.session import materialize
from epiforge.sources.files import find_damaged_rows, read_feed_files, read_json_array, read_keyed_json
from epiforge.sources.store import TableStore

KEYED_DOCUMENTS = {"disease_catalog": DISEASE_DOC_SCHEMA, "country_attributes": ATTRIBUTE_DOC_SCHEMA}
ARRAY_DOCUMENTS = {"climate_types": CLIMATE_DOC_SCHEMA, "country_payload": COUNTRY_DOC_SCHEMA, "gdp_payload": GDP_DOC_SCHEMA}


class SourceFiles(Inputs):
    """The inputs of a refresh, read from the files of one folder; only the place aliases are a table."""

    def __init__(self, spark: SparkSession, folder: str, aliases: DataFrame):
        super().__init__(spark, folder)
        self._tables["name_aliases"] = aliases

    def _read(self, name: str) -> DataFrame:
        path = f"{self.data_dir.rstrip('/')}/{name}"
        if name in KEYED_DOCUMENTS:
            return materialize(read_keyed_json(self.spark, f"{path}.json", KEYED_DOCUMENTS[name]))  # parsed once
        if name in ARRAY_DOCUMENTS:
            return materialize(read_json_array(self.spark, f"{path}.json", ARRAY_DOCUMENTS[name]))
        columns = [column.split()[0] for column in INPUT_SCHEMAS[name].split(", ")]
        return read_feed_files(self.spark, f"{path}.zip", [column for column in columns if column != "source_file"])

    @cached_property
    def bounds(self) -> dict[str, int]:
        return {name: self.table(name).count() for name in SEED_TABLES}


def load_damaged_files(spark: SparkSession, folder: str, inputs: Inputs) -> DataFrame:
    """Load the daily COVID-19 feed from the CSV files in ``folder``, damaged rows apart; returns these with file and line.

    A row with more or fewer cells than its file's header goes to the ``quarantine`` table; all others are rolled up
    into the ``covid`` table, whatever stands beside them. ``inputs`` holds the place aliases and reference tables.
    """
    columns = [column.split()[0] for column in INPUT_SCHEMAS["covid_daily"].split(", ")]
    inputs._tables["covid_daily"] = read_feed_files(spark, folder, [column for column in columns if column != "source_file"], skip_damaged=True)
    store = changed_tables(spark, "load_damaged_files")
    store.write("covid", clean_feed(inputs, COVID))
    return store.replace("quarantine", find_damaged_rows(spark, folder))


def refresh_from_files(spark: SparkSession, folder: str, aliases: DataFrame) -> DataFrame:
    """Rebuild all seven warehouse tables from the source files in ``folder``; returns the new fact table.

    A feed whose archive is missing or damaged is reported in the load status, and the others are loaded.
    """
    return refresh_warehouse_into(SourceFiles(spark, folder, aliases), TableStore(spark))["statement"]
