"""Per-run view of a data folder: lazily read inputs, seed bounds, built dimensions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from epiforge.session import materialize
from epiforge.sources.files import count_rows, read_input

# Seed inputs of fixed size; their row counts bound every dimension built from them.
SEED_TABLES = (
    "country_payload",
    "gdp_payload",
    "country_attributes",
    "climate_types",
    "disease_catalog",
    "name_aliases",
)


class Inputs:
    """The landed tables of one folder, read lazily, with dimension tables built once.

    ``bounds`` counts the seed tables in a single job; those counts are the
    proven size bounds behind every broadcast of a dimension and every
    single-task numbering of one.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """A landed table (the lazy DataFrame is created once per name)."""
        if name not in self._tables:
            self._tables[name] = self._read(name)
        return self._tables[name]

    def _read(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def bounds(self) -> dict[str, int]:
        return count_rows(self.spark, self.data_dir, SEED_TABLES)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        """Dimension tables; the ones with deep lineage are checkpointed once.

        They are seed-sized, so the checkpoint is a few kilobytes, and every
        later plan reads a small scan instead of re-deriving (and
        re-optimising) the whole dimension build.
        """
        from epiforge.plans.dimensions import build_dimensions

        built = build_dimensions(self)
        for name in ("country",):
            built[name] = materialize(built[name].coalesce(1))
        return built
