"""A warehouse refreshed from ZIP archives and JSON documents equals one loaded from tables."""

from __future__ import annotations

import csv
import io
import json
import zipfile
from random import Random

import pytest
from fixtures import ATTRIBUTES, CLIMATES, COVID, DISEASES, GDP, PAYLOAD, write_inputs

from epiforge.plans import warehouse
from epiforge.plans.source_files import refresh_from_files
from epiforge.sources import TableStore
from epiforge.sources import files as files_module
from epiforge.sources.files import arrow_uri, find_damaged_rows, read_feed_files, read_input, write_csv_archive

FEEDS = ("covid_daily", "h1n1_reports", "sars_reports", "mpox_reports")


def test_archives_round_trip(spark, tmp_path):
    # Cells made up to need quoting.
    rows = [("b/x.csv", 'say "hi", all', "two\nlines"), ("a.csv", "é漢", None), ("b/x.csv", "", "1"), ("c.CSV", "other suffix", "2"), ("a b%.csv", ",", "3")]
    frame = spark.createDataFrame(rows, "member string, first string, second string").repartition(3)
    path = f"file:{tmp_path}/new folder/all.zip"
    write_csv_archive(frame, path, "member")
    found = read_feed_files(spark, path, ["second", "first", "absent"]).collect()
    assert sorted((r.source_file, r.first or "", r.second or "") for r in found) == sorted((m, a, b or "") for m, a, b in rows if m != "c.CSV")
    assert all(row.absent is None for row in found)


def test_damaged_rows_are_set_apart_with_their_lines(spark, tmp_path):
    # Lines made up for the test.
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "one.csv").write_text('a,b,c\n1,"two\nlines, quoted",3\nshort,row\n\n4,5,6\n7,8,9,"more, ""text"""\n,,\n', encoding="utf-8")
    (tmp_path / "two.csv").write_bytes("\ufeffb,a\r\nx,y\r\nlone\r\n".encode())
    (tmp_path / "three.CSV").write_text("a,b\n1\n")
    (tmp_path / "empty.csv").write_text("")
    bad = find_damaged_rows(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, bad)) == [("sub/one.csv", 4, ["short", "row"]), ("sub/one.csv", 7, ["7", "8", "9", 'more, "text"']), ("two.csv", 3, ["lone"])]
    good = read_feed_files(spark, str(tmp_path), ["a", "b"], skip_damaged=True).collect()
    assert sorted(map(str, map(tuple, good))) == sorted(map(str, [("sub/one.csv", "1", "two\nlines, quoted"), ("sub/one.csv", "4", "5"), ("sub/one.csv", None, None), ("two.csv", "y", "x")]))


@pytest.mark.parametrize("size", [17, 40, 64])
def test_large_files_are_read_in_stretches_of_whole_rows(spark, tmp_path, monkeypatch, size):
    # Lines made up for the test: quoted breaks and quotes, three kinds of line ends, damaged rows.
    random = Random(3)
    cells = ["1", "", "é", '"a\nb"', '"say ""hi"", all"', '"\r\n"', '""', '"x,y"']
    text = "\ufeffa,b\n" + "".join(",".join(random.choice(cells) for _ in range(random.choice([1, 2, 2, 2, 3]))) + random.choice(["\n", "\r\n"]) for _ in range(120))
    (tmp_path / "regular.csv").write_bytes(text.encode())
    (tmp_path / "stray.csv").write_bytes(b'a,b\n5" pipe,1\n' * 9 + b'6" pipe\n')  # quotes inside plain cells
    read = lambda: [sorted(map(str, frame.collect())) for frame in (find_damaged_rows(spark, str(tmp_path)), read_feed_files(spark, str(tmp_path), ["b", "a"], skip_damaged=True))]
    whole = read()
    monkeypatch.setattr(files_module, "PART_BYTES", size)
    assert files_module._csv_parts(spark, str(tmp_path), ".csv").where("source_file = 'regular.csv'").count() > 5
    assert read() == whole and len(whole[0]) > 20


def test_object_store_addresses():
    assert arrow_uri("s3a://bucket/a b.zip") == "s3://bucket/a%20b.zip" and arrow_uri("file:/a") == "file:///a"


def _write_documents(folder):
    name = lambda fields: {"common": fields[0], "official": fields[1]}
    documents = {
        "disease_catalog": {n: {"id": i, "is_pandemic": p} for n, i, p in DISEASES},
        "country_attributes": {n: {"region": r, "code_region": c, "climat": k} for n, r, c, k in ATTRIBUTES},
        "climate_types": [{"name": n, "description": d} for _, n, d in CLIMATES],
        "gdp_payload": [{"country": c, "gdp_nominal": g} for _, c, g in GDP],
        "country_payload": [dict(zip(("name", "cca3", "population", "continents", "latlng"), (name(n), *rest))) for _, n, *rest in PAYLOAD],
    }
    for document, content in documents.items():
        (folder / f"{document}.json").write_text(json.dumps(content, ensure_ascii=False, indent=1), encoding="utf-8")


def test_a_refresh_from_files_equals_the_load_of_tables(spark, tmp_path):
    tables, files = write_inputs(spark, str(tmp_path / "tables")), tmp_path / "files"
    files.mkdir()
    _write_documents(files)
    for feed in FEEDS:
        rows = read_input(spark, tables, feed)
        if feed == "covid_daily":
            rows.toPandas().drop(columns="source_file").to_csv(files / "all.csv", index=False)
            with zipfile.ZipFile(files / "covid_daily.zip", "w") as archive:  # two members with other orders of columns, and one to skip
                lines = (files / "all.csv").read_text().splitlines()
                turned = rows.toPandas().drop(columns="source_file").iloc[6:, ::-1]
                archive.writestr("covid/first.csv", "\n".join(lines[:7]))
                archive.writestr("covid/second.csv", turned.to_csv(index=False))
                archive.writestr("covid/third.CSV", "\n".join(lines))
        else:
            write_csv_archive(rows.selectExpr("*", "'reports.csv' AS member"), f"{files}/{feed}.zip", "member")
    assert len(COVID) > 6
    expected = warehouse.load_statements(spark, tables).collect()
    aliases = read_input(spark, tables, "name_aliases")
    assert sorted(refresh_from_files(spark, str(files), aliases).collect()) == sorted(expected) != []
    store = TableStore(spark)
    assert all(not store.read(table).isEmpty() for table in warehouse.WAREHOUSE_TABLES)

    (files / "sars_reports.zip").write_bytes(b"not an archive")
    others = refresh_from_files(spark, str(files), aliases)
    assert others.count() == len([row for row in expected if row.id_disease != 3])
    assert {row.feed: row.status for row in store.read("load_status").collect()} == {"covid": "loaded", "h1n1": "loaded", "sars": "failed", "monkeypox": "loaded"}


@pytest.mark.parametrize("plain_files", [True, False])
def test_large_members_are_written_and_read_by_several_tasks(spark, tmp_path, monkeypatch, plain_files):
    # Cells made up for the test: quotes, line breaks and letters of several bytes.
    random = Random(5)
    cells = ["1", "", "é漢", "a\nb", 'say "hi", all', "\r\n", "x,y"]
    rows = [(random.choice(["a.csv", "b/é.csv"]), str(i), random.choice(cells)) for i in range(3000)]
    monkeypatch.setattr(files_module, "PART_BYTES", 2000)
    if not plain_files:
        monkeypatch.setattr(files_module.fs, "LocalFileSystem", type(None))  # as in a store whose files have one writer
    frame = spark.createDataFrame(rows, "member string, first string, second string").repartition(16)
    write_csv_archive(frame, f"{tmp_path}/all.zip", "member")
    assert [file.name for file in tmp_path.iterdir()] == ["all.zip"]
    parts = files_module._csv_parts(spark, f"{tmp_path}/all.zip", ".csv")
    assert parts.count() > 10 and parts.select("member").distinct().count() == 2
    found = read_feed_files(spark, f"{tmp_path}/all.zip", ["second", "first"]).collect()
    assert sorted((r.source_file, r.first, r.second or "") for r in found) == sorted(rows)
    assert find_damaged_rows(spark, f"{tmp_path}/all.zip").isEmpty()
    with zipfile.ZipFile(tmp_path / "all.zip") as archive:  # a plain reader finds the same, with the right checksums
        assert archive.testzip() is None
        plain = [(name, *row) for name in archive.namelist() for row in list(csv.reader(io.TextIOWrapper(archive.open(name), "utf-8", newline="")))[1:]]
    assert sorted(plain) == sorted(rows)
