"""Readers and the versioned table store, as exact round trips."""

import json
import os
import tempfile
import zipfile

from epiforge.plans.dimensions import ATTRIBUTE_DOC_SCHEMA, COUNTRY_DOC_SCHEMA
from epiforge.sources import TableStore, read_feed_files, read_json_array, read_keyed_json


def test_feed_files_are_read_by_their_own_headers(spark, tmp_path):
    # Made-up files, archive members and places for the test.
    with zipfile.ZipFile(tmp_path / "feed one.zip", "w") as archive:
        archive.writestr("a/daily.csv", 'Date,Country/Region,Confirmed\n2020-01-22,"Aland\nNorth",10\n2020-01-23,Aland,\n')
        archive.writestr("a/other.csv", "Country/Region,Date,Confirmed\nBora,2020-01-22,3\n")
        archive.writestr("a/backup.CSV", "Date,Country/Region,Confirmed\n2020-01-22,Skip,1\n")
        archive.writestr("a/empty.csv", "")
    (tmp_path / "plain.csv").write_text("Confirmed,Country/Region\n1.5,Cay\n")
    (tmp_path / "turned.csv").write_text("Country/Region,Confirmed\nDune,7\n")
    rows = read_feed_files(spark, str(tmp_path), ["Date", "Country/Region", "Confirmed"])
    assert sorted(map(tuple, rows.collect()), key=str) == [
        ("a/daily.csv", "2020-01-22", "Aland\nNorth", "10"), ("a/daily.csv", "2020-01-23", "Aland", None), ("a/other.csv", "2020-01-22", "Bora", "3"),
        ("plain.csv", None, "Cay", "1.5"), ("turned.csv", None, "Dune", "7"),
    ]


def test_wide_files_keep_all_columns(spark, tmp_path):
    names = [f"c{i}" for i in range(100)]
    (tmp_path / "wide.csv").write_text(",".join(names) + "\n" + ",".join(map(str, range(100))) + "\n")
    assert read_feed_files(spark, str(tmp_path), names).first()[1:] == tuple(map(str, range(100)))


def test_keyed_and_array_json_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="epiforge-json-")
    doc = {"Aland": {"region": "West Zone", "code_region": "W", "climat": ["Oceanic"]},
           "Bora.Nui": {"region": "East Zone", "code_region": "E", "climat": []}}
    with open(os.path.join(folder, "attrs.json"), "w") as fh:
        json.dump(doc, fh, indent=2)
    keyed = read_keyed_json(spark, os.path.join(folder, "attrs.json"), ATTRIBUTE_DOC_SCHEMA)
    assert sorted((r["name"], r["region"], tuple(r["climat"])) for r in keyed.collect()) == [
        ("Aland", "West Zone", ("Oceanic",)), ("Bora.Nui", "East Zone", ())]
    arr = [{"name": {"common": "Aland"}, "cca3": "ALD", "population": 5, "continents": ["Europe"], "latlng": [1.0, 2.0]},
           {"name": {"common": "Bora"}, "cca3": "BNU", "population": 7, "continents": None, "latlng": [3.0]}]
    with open(os.path.join(folder, "countries.json"), "w") as fh:
        json.dump(arr, fh)
    rows = read_json_array(spark, os.path.join(folder, "countries.json"), COUNTRY_DOC_SCHEMA).orderBy("pos").collect()
    assert [(r["pos"], r["cca3"], r["name"]["common"]) for r in rows] == [(0, "ALD", "Aland"), (1, "BNU", "Bora")]


def test_table_store_keeps_versions(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="epiforge-store-"))
    store.write("t", spark.createDataFrame([(1,)], "x int"))
    store.write("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert len(store.versions("t")) == 2
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
