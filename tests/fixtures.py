"""Small made-up warehouse inputs, written as Parquet tables into a folder.

Place names, codes and numbers are invented for the tests.
"""

from __future__ import annotations

from epiforge.schemas import INPUT_SCHEMAS

PAYLOAD = [
    (0, ("Aland", None), "ALD", 1000, ["Europe", "Asia"], [10.0, 20.0]),
    (1, ("Bora-Nui", None), "BNU", 500, ["Oceania"], [-5.0, 150.0]),
    (2, ("Cay and Dune", None), "CDU", 200, ["Africa"], [3.0, 4.0]),
    (3, ("Equatoria", None), "EQT", 300, ["Africa"], [0.0, 25.0]),
    (4, ("Farland", None), "FRL", 400, ["Asia"], [7.0, 8.0]),
    (5, ("Halfpoint", None), "HLF", 100, ["Asia"], [7.0]),
    (6, ("Isle", None), "ISE", 100, ["Atlantis"], [1.0, 2.0]),
    (7, ("Nowhere", None), "NWH", 100, None, [1.0, 2.0]),
]
GDP = [
    (0, "ALD", 1.0), (1, "ALD", 2.5), (2, "ALD", None), (3, "BNU", 0.25), (4, "CDU", 1.0),
    (5, "EQT", 1.0), (6, "HLF", 1.0), (7, "ISE", 1.0), (8, "NWH", 1.0),
]
ATTRIBUTES = [
    ("Aland", "West Zone", "W", ["Oceanic", "lunar"]),
    ("Bora-Nui", "East Zone", "E", ["tropical", "monsoon"]),
    ("Cay and Dune", "West Zone", "W", ["arid"]),
    ("Equatoria", "East Zone", "E", ["equatorial"]),
    ("Farland", "East Zone", "E", ["arid"]),
    ("Halfpoint", "East Zone", "E", ["arid"]),
    ("Isle", "West Zone", "W", ["polar"]),
    ("Nowhere", "West Zone", "W", ["polar"]),
]
CLIMATES = [
    (0, "arid", "dry"), (1, "continental", None), (2, "mediterranean", None), (3, "tropical", None),
    (4, "equatorial", None), (5, "oceanic", None), (6, "polar", None), (7, "subtropical", None), (8, "monsoon", None),
]
DISEASES = [("covid", 1, True), ("h1n1", 2, True), ("sars", 3, False), ("monkeypox", 4, False)]
ALIASES = [
    ("aland", False, "ALD", 10), ("republic of aland", False, "ALD", 20),
    ("bora-nui", False, "BNU", 10), ("farland", False, "FRL", 10),
    ("^bora[- ]nui isl(and)?s?$", True, "BNU", 30),
]
# The dirty COVID-19 feed of the golden case (cells are text, as landed).
COVID = [
    ("first province", "Aland", "2020-01-22", "10", "1", "2", "7"),
    ("other case", "ALAND", "2020-01-22", "5", "0", "1", "4"),
    ("alias and fraction", "Republic of Aland", "2020-01-22", "2.9", "0", "0", "2"),
    ("null measure", "Aland", "2020-01-22", "100", "1", None, "99"),
    ("next day", "Aland", "2020-01-23", "20", "2", "4", "14"),
    ("duplicate", "Bora-Nui", "2020-01-22", "3", "0", "0", "3"),
    ("duplicate", "Bora-Nui", "2020-01-22", "3", "0", "0", "3"),
    ("junk measure", "Bora-Nui", "2020-01-23", "abc", "0", "0", "0"),
    ("bad date", "Bora-Nui", "2020-13-01", "1", "0", "0", "1"),
    ("not in dimension", "Farland", "2020-01-22", "8", "0", "0", "8"),
    ("not a country", "World", "2020-01-22", "999", "9", "9", "981"),
    ("no name", "", "2020-01-22", "1", "0", "0", "1"),
]


def write_inputs(spark, folder: str, **changed: list) -> str:
    """Write every fixture table, or the rows given for it, as ``<folder>/<name>.parquet``; returns ``folder``."""
    covid_rows = [
        (note, place, None, None, date, c, d, r, a, None, "covid-feed/daily.csv")
        for note, place, date, c, d, r, a in COVID
    ]
    tables = {
        "country_payload": PAYLOAD,
        "gdp_payload": GDP,
        "country_attributes": ATTRIBUTES,
        "climate_types": CLIMATES,
        "disease_catalog": DISEASES,
        "name_aliases": ALIASES,
        "covid_daily": covid_rows,
        "h1n1_reports": [(place, c, d, date, None) for _, place, date, c, d, _, _ in COVID],
        "sars_reports": [(date, place, c, d, r) for _, place, date, c, d, r, _ in COVID],
        "mpox_reports": [(place, date, None, c, d, None, None) for _, place, date, c, d, _, _ in COVID],
        "covid_summary": [("Aland", "5", "1", "2", "2", None, "1000", "summary/w1.csv")],
        "api_requests": [],
    }
    for name, rows in (tables | changed).items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
