"""File readers: landed Parquet inputs, CSV feeds, zipped CSV archives, JSON documents."""

from __future__ import annotations

import csv as text_csv
import io
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiforge.sources.archives import Piece, find_stretches, frame_members, pack, read_stretch

PART_BYTES = 1 << 25  # of a CSV file or archive member that one task reads
WHOLE = (None, None, None, None)
PART_SCHEMA = "path string, member string, source_file string, start long, stop long, before long, header long"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed input table (``<data_dir>/<name>.parquet``).

    Known tables are read with their declared schema (no footer inference).
    """
    from epiforge.schemas import INPUT_SCHEMAS

    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def arrow_uri(path: str) -> str:
    """A path as Spark writes it, such as ``file:/a b`` or ``s3a://bucket/key``, as the address that Arrow expects."""
    return quote(re.sub("^s3[an]://", "s3://", re.sub("^file:/+", "file:///", path)), safe=":/@")


def _open(path: str):
    """A file of any store that Arrow knows, opened inside a task."""
    store, place = fs.FileSystem.from_uri(arrow_uri(path))
    return store.open_input_file(place)


def _name_below(root: str | list[str], path: str) -> str:
    """A file's path below the folder that was read, or its plain name."""
    place, top = (re.sub("^[a-z0-9]+:/*", "/", text) for text in (path, root if isinstance(root, str) else "-"))
    below = place.removeprefix(f"{top.rstrip('/')}/")
    return below if below != place else place.rsplit("/", 1)[-1]


def _line_ends(data: np.ndarray, after: int) -> np.ndarray:
    """Positions at which lines end, by ``\\n``, ``\\r\\n`` or ``\\r``; ``after`` is the byte that follows ``data``."""
    return np.flatnonzero((data == 10) | ((data == 13) & (np.append(data[1:], after) != 10)))


def _find_breaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: where the first row ends in each stretch of a file, both if the stretch begins outside a quoted cell and if inside.

    ``odd`` tells whether the number of quotes is odd, ``plain`` whether every quote opens, closes or doubles, as the choice has it.
    """
    side = pa.struct([("plain", pa.bool_()), ("stop", pa.int64()), ("lines", pa.int64())])
    schema = pa.schema([("path", pa.string()), *((name, pa.int64()) for name in ("start", "odd", "lines")), ("outside", side), ("inside", side)])
    for batch in batches:
        for place, start, stop in zip(*(column.to_pylist() for column in batch.columns)):
            with _open(place) as file:
                file.seek(max(0, start - 1))
                data = np.frombuffer(file.read(stop - max(0, start - 1) + 1), np.uint8)
            before, data = (data[0], data[1:]) if start else (10, data)
            data, after = (data[:-1], data[-1]) if len(data) > stop - start else (data, 10)
            quotes, ends = np.flatnonzero(data == 34), _line_ends(data, after)
            beside = np.concatenate([[before], data, [after]])
            border = np.isin(beside, list(b',\n\r"'))
            if not start and data[:3].tobytes() == b"\xef\xbb\xbf":
                border[3] = True
            held = np.searchsorted(quotes, ends) % 2
            found = []
            for inside in (0, 1):
                opening, closing = quotes[inside::2], quotes[1 - inside::2]
                rows = np.flatnonzero(held == inside)
                found.append({"plain": bool(border[opening].all() and border[closing + 2].all()), "stop": start + int(ends[rows[0]]) + 1 if len(rows) else None,
                              "lines": int(rows[0]) + 1 if len(rows) else None})
            row = {"path": place, "start": start, "odd": len(quotes) % 2, "lines": len(ends), "outside": found[0], "inside": found[1]}
            yield pa.RecordBatch.from_pylist([row], schema)


def _split_files(spark: SparkSession, files: list[tuple[str, int]]) -> dict[str, list[tuple[int, int, int, int]]]:
    """Stretches of whole rows for each large CSV file: ``start, stop``, the lines before it and the header's length.

    A file whose quotes also stand inside plain cells is left out, because only a reader that starts at its top can tell its rows apart.
    """
    ranges = [(path, start, min(size, start + PART_BYTES)) for path, size in files for start in range(0, size, PART_BYTES)]
    if not ranges:
        return {}
    side = "struct<plain: boolean, stop: long, lines: long>"
    spread = spark.createDataFrame(ranges, "path string, start long, stop long").coalesce(1).repartition(len(ranges))
    breaks: dict[str, list] = {path: [] for path, _ in files}
    for row in spread.mapInArrow(_find_breaks, f"path string, start long, odd long, lines long, outside {side}, inside {side}").collect():  # positions only
        breaks[row.path].append(row)
    parts = {}
    for path, size in files:
        inside, lines, cuts, plain = 0, 0, [], True
        for row in sorted(breaks[path], key=lambda row: row.start):
            found = row.inside if inside else row.outside
            plain = plain and found.plain
            if found.stop is not None:
                cuts.append((found.stop, lines + found.lines))
            inside, lines = inside ^ row.odd, lines + row.lines
        if plain and cuts and cuts[0][0] <= PART_BYTES:
            starts = [(0, 0), *(cut for cut in cuts[1:] if cut[0] < size)]
            parts[path] = [(start, stop, before, cuts[0][0]) for (start, before), (stop, _) in zip(starts, [*starts[1:], (size, 0)])]
    return parts


def _csv_parts(spark: SparkSession, path: str | list[str], suffix: str) -> DataFrame:
    """Every CSV file and archive member, each for a task of its own; large ones are split into stretches of whole rows where possible.

    Gives ``path, member, source_file`` and for a stretch ``start, stop``, the lines ``before`` it and the length of the file's ``header``.
    """
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, length in zip(*(column.to_pylist() for column in batch.columns)):
                if not place.endswith(".zip"):
                    found = [(place, None, _name_below(path, place), *WHOLE, length)]
                else:
                    with _open(place) as file, zipfile.ZipFile(file) as archive:
                        read = [info for info in archive.infolist() if info.file_size and info.filename.endswith(suffix)]
                    found = [(place, info.filename, info.filename, *part, length) for info in read for part in [stretch[:4] for stretch in find_stretches(info)] or [WHOLE]]
                kinds = [pa.string()] * 3 + [pa.int64()] * 5
                yield pa.record_batch([pa.array([row[i] for row in found], kind) for i, kind in enumerate(kinds)],
                                      ["path", "member", "source_file", "start", "stop", "before", "header", "length"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0").select("path", "length")
    wanted = files.where(F.col("path").endswith(suffix) | F.col("path").endswith(".zip"))
    found = wanted.mapInArrow(members, f"{PART_SCHEMA}, length long").collect()  # names and positions only
    split = _split_files(spark, [(row.path, row.length) for row in found if row.member is None and row.length > PART_BYTES])
    parts = [part for row in found for part in ([(*row[:3], *stretch) for stretch in split[row.path]] if row.member is None and row.path in split else [row[:7]])]
    return spark.createDataFrame(parts, PART_SCHEMA).coalesce(1).repartition(max(1, len(parts)))


def _open_part(opened: ExitStack, path: str, member: str | None, start: int | None, stop: int | None, header: int | None):
    """A file, an archive member or a stretch of either below its header."""
    stream = opened.enter_context(_open(path))
    if member:
        archive = opened.enter_context(zipfile.ZipFile(stream))
        return opened.enter_context(archive.open(member)) if start is None else io.BytesIO(read_stretch(stream, archive.getinfo(member), start))
    if start is None:
        return stream
    top = stream.read(header) if start else b""
    stream.seek(start)
    return io.BytesIO(top + stream.read(stop - start))


def read_feed_files(spark: SparkSession, path: str | list[str], columns: Sequence[str], suffix: str = ".csv", skip_damaged: bool = False) -> DataFrame:
    """Rows of CSV files and of the CSV members of ZIP archives: ``source_file`` and ``columns``, every cell as text.

    Each file is parsed by its own header, so files may order their columns differently. A column that a file lacks is
    NULL, as are empty cells; quoted cells may hold line breaks. A row with more or fewer cells than its header is an error, or with
    ``skip_damaged`` is left to :func:`find_damaged_rows`. Files and members whose names end in ``suffix`` are read (``.CSV`` is another suffix). Large files are
    read by several tasks, and so are large members that :func:`write_csv_archive` wrote. Any other member can only be read from its top, by one task, as a stream
    that doesn't have to fit in memory. Empty files give no rows.
    """
    schema = ", ".join(f"`{name}` string" for name in ("source_file", *columns))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = {
            "read_options": csv.ReadOptions(block_size=1 << 24),
            "parse_options": csv.ParseOptions(newlines_in_values=True, invalid_row_handler=(lambda row: "skip") if skip_damaged else None),
            "convert_options": csv.ConvertOptions(column_types=dict.fromkeys(columns, pa.string()), include_columns=list(columns),
                                                  include_missing_columns=True, strings_can_be_null=True, null_values=[""]),
        }
        for batch in batches:
            for place, member, source, start, stop, _, header in zip(*(column.to_pylist() for column in batch.columns)):
                with ExitStack() as opened:
                    for part in csv.open_csv(_open_part(opened, place, member, start, stop, header), **options):
                        yield pa.record_batch([pa.array([source] * len(part), pa.string()), *part.columns], ["source_file", *columns])

    return _csv_parts(spark, path, suffix).mapInArrow(rows, schema)


def find_damaged_rows(spark: SparkSession, path: str | list[str], suffix: str = ".csv") -> DataFrame:
    """Rows with more or fewer cells than their file's header: ``source_file, line, cells``, for the files that :func:`read_feed_files` reads.

    ``line`` is the one on which the row starts, the header's being 1; line breaks inside quoted cells count.
    """
    def damaged(source: str, rows: list[tuple[int, list[str]]]) -> pa.RecordBatch:
        lines, cells = zip(*rows)
        return pa.record_batch([pa.array([source] * len(rows)), pa.array(lines, pa.int64()), pa.array(cells, pa.list_(pa.string()))], ["source_file", "line", "cells"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_csv.field_size_limit(sys.maxsize)
        for batch in batches:
            for place, member, source, start, stop, before, header in zip(*(column.to_pylist() for column in batch.columns)):
                with ExitStack() as opened:
                    reader = text_csv.reader(io.TextIOWrapper(_open_part(opened, place, member, start, stop, header), encoding="utf-8-sig", newline=""))
                    width = len(next(reader, []))
                    above = before - reader.line_num if start else 0  # lines of the file that this stretch lacks
                    line, bad = reader.line_num + 1, []
                    for cells in reader:
                        if cells and len(cells) != width:
                            bad.append((line + above, cells))
                            if len(bad) == 1000:
                                yield damaged(source, bad)
                                bad = []
                        line = reader.line_num + 1
                    if bad:
                        yield damaged(source, bad)

    return _csv_parts(spark, path, suffix).mapInArrow(rows, "source_file string, line long, cells array<string>")


def write_csv_archive(rows: DataFrame, path: str, member_col: str) -> None:
    """Write ``rows`` as one ZIP archive, with a CSV file for each value of ``member_col`` that holds the other columns.

    Tasks compress their rows apart, into files beside the archive; once all sizes are known, tasks copy these to their places in it and the files
    are removed. Only stores of plain files let several tasks write one file; elsewhere one task copies the compressed
    pieces in a row. NULL becomes an empty cell. A missing value of ``member_col`` is an error.
    """
    spark, columns = rows.sparkSession, [name for name in rows.columns if name != member_col]
    store, place = fs.FileSystem.from_uri(arrow_uri(path))
    store.create_dir(place.rsplit("/", 1)[0])
    shared = isinstance(store, fs.LocalFileSystem)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(arrow_uri(path))
        part, file, start = f"{place}.{uuid.uuid4().hex}", None, 0
        with ExitStack() as opened:
            for batch in batches:
                file = file or opened.enter_context(store.open_output_stream(part))
                names, pieces = batch.column(0), []
                for name in names.unique().to_pylist():
                    text = io.BytesIO()
                    csv.write_csv(batch.filter(pc.equal(names, name)).select(columns), text, csv.WriteOptions(include_header=False))
                    text = text.getvalue()
                    packed = pack(text)
                    file.write(packed)
                    pieces.append({"member": name} | Piece(part, start, len(packed), len(text), len(_line_ends(np.frombuffer(text, np.uint8), 10)), zlib.crc32(text))._asdict())
                    start += len(packed)
                yield pa.RecordBatch.from_pylist(pieces)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = fs.FileSystem.from_uri(arrow_uri(path))
        with open(place, "r+b") if shared else store.open_output_stream(place) as archive:
            for batch in batches:
                for part, start, length, at in zip(*(column.to_pylist() for column in batch.columns)):
                    with store.open_input_file(part) as file:
                        file.seek(start)
                        if shared:
                            archive.seek(at)
                        archive.write(file.read(length))
                yield batch.select(["at"])

    name = F.coalesce(member_col, F.raise_error(F.lit(f"no archive member named in {member_col}")))
    found = rows.select(name.alias("_member"), *columns).mapInArrow(compress, "member string, part string, start long, length long, size long, lines long, checksum long").collect()  # sizes only
    members: dict[str, list[Piece]] = {}
    for member, *piece in sorted(found):
        members.setdefault(member, []).append(Piece(*piece))
    top = io.BytesIO()
    csv.write_csv(pa.schema([(column, pa.string()) for column in columns]).empty_table(), top)
    frame, copies = frame_members(members, top.getvalue(), PART_BYTES)

    rest, start = f"{place}.{uuid.uuid4().hex}", 0
    with store.open_output_stream(rest) as file:
        for at, data in frame:
            file.write(data)
            copies.append((rest, start, len(data), at))
            start += len(data)
    if shared:
        store.open_output_stream(place).close()
    pieces = spark.createDataFrame(copies, "part string, start long, length long, at long").coalesce(1)
    spread = pieces.repartition(sum(length for _, _, length, _ in copies) // PART_BYTES + 1) if shared else pieces.sortWithinPartitions("at")
    spread.mapInArrow(copy, "at long").write.format("noop").mode("overwrite").save()
    for part in {part for part, *_ in copies}:
        store.delete_file(part)


def read_keyed_json(spark: SparkSession, path, value_schema: T.StructType, key_name: str = "name") -> DataFrame:
    """A ``{key: record}`` document as one row per key (keys are data).

    Read whole (one document per task), parsed with an explicit schema;
    a document that does not parse raises instead of loading nothing.
    """
    doc = spark.read.text(path, wholetext=True)
    parsed = F.from_json("value", T.MapType(T.StringType(), value_schema))
    checked = F.when(parsed.isNull(), F.raise_error(F.lit("malformed keyed JSON document"))).otherwise(parsed)
    exploded = doc.select(F.explode(checked).alias(key_name, "_v"))
    return exploded.select(key_name, *[F.col("_v")[f.name].alias(f.name) for f in value_schema.fields])


def read_json_array(spark: SparkSession, path, element_schema: T.StructType) -> DataFrame:
    """A JSON array document as ordered rows with ``pos`` (0-based array position)."""
    doc = spark.read.text(path, wholetext=True)
    parsed = F.from_json("value", T.ArrayType(element_schema))
    checked = F.when(parsed.isNull(), F.raise_error(F.lit("malformed JSON array document"))).otherwise(parsed)
    exploded = doc.select(F.posexplode(checked).alias("pos", "_v"))
    return exploded.select(
        F.col("pos").cast("int").alias("pos"),
        *[F.col("_v")[f.name].alias(f.name) for f in element_schema.fields],
    )


def inline_table(spark: SparkSession, rows: Sequence[tuple], schema) -> DataFrame:
    """A relation from literal rows (seed lists such as the continents)."""
    return spark.createDataFrame(list(rows), schema)


def files_state(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """A short text that changes whenever a file of the named tables is added, removed or rewritten.

    Only the files' paths, sizes and times of change are looked at, not what they hold.
    """
    paths = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    number, marks = files.agg(F.count(F.lit(1)), F.sum(F.abs(mark))).first()
    return f"{number}-{marks}"


def count_rows(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, int]:
    """Row counts of several landed tables in one job (Parquet footers only)."""
    parts = [read_input(spark, data_dir, n).select(F.lit(n).alias("t")) for n in names]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = {r["t"]: r["n"] for r in union.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {n: int(counts.get(n, 0)) for n in names}
