"""ZIP archives whose large members several tasks can write and read.

A member is one compressed stream, but the stream may consist of pieces that are compressed apart. Such a member carries a list of places at
which a reader may start, in an extra field that other programs ignore. Without that list a member can only be read from its top.
"""

from __future__ import annotations

import struct
import tempfile
import time
import zipfile
import zlib
from typing import BinaryIO, NamedTuple

FIELD = 0x4645  # id of the extra field
ENTRY = struct.Struct("<QQL")
MOST_STRETCHES = 2000  # an extra field holds 64 KB
END = b"\x03\x00"  # an empty last block ends a compressed stream


class Piece(NamedTuple):
    """Whole CSV rows compressed apart: where they lie, and the size, lines and checksum of their text."""

    part: str
    start: int
    length: int
    size: int
    lines: int
    checksum: int


class Stretch(NamedTuple):
    """Rows of a member that one task reads: positions in its compressed stream, lines before, length of the compressed header, checksum."""

    start: int
    stop: int
    before: int
    header: int
    checksum: int


def pack(text: bytes) -> bytes:
    """``text`` compressed so that more may follow in the same stream."""
    packer = zlib.compressobj(wbits=-15)
    return packer.compress(text) + packer.flush(zlib.Z_FULL_FLUSH)


def _times(first: int, second: int) -> int:
    """Product of two polynomials modulo that of CRC-32, the highest bit being the constant term."""
    product = 0
    while first:
        if first & 0x80000000:
            product ^= second
        first = first << 1 & 0xFFFFFFFF
        second = second >> 1 ^ (0xEDB88320 if second & 1 else 0)
    return product


def join_checksums(first: int, second: int, length: int) -> int:
    """CRC-32 of two texts in a row, from those of both and the length of the second."""
    shift, power = 0x80000000, 0x00800000
    while length:
        if length & 1:
            shift = _times(shift, power)
        power, length = _times(power, power), length >> 1
    return _times(shift, first) ^ second


def frame_members(members: dict[str, list[Piece]], top: bytes, stretch_size: int) -> tuple[list[tuple[int, bytes]], list[tuple[str, int, int, int]]]:
    """The layout of an archive whose members start with the CSV header ``top``.

    Gives everything but the pieces as ``position, bytes``, and for every piece ``part, start, length`` and its position.
    """
    frame, copies, at = [], [], 0
    with tempfile.TemporaryFile() as file:  # sparse: only headers and the directory are written
        with zipfile.ZipFile(file, "w") as archive:
            for name, pieces in members.items():
                info = zipfile.ZipInfo(name, time.localtime()[:6])
                info.compress_type, info.external_attr, info.header_offset = zipfile.ZIP_DEFLATED, 0o600 << 16, at
                header = pack(top)
                size = max(stretch_size, sum(piece.size for piece in pieces) // (MOST_STRETCHES - 1) + 1)
                place, lines, stretches, filled = len(header), top.count(b"\n"), [], size
                info.CRC, info.file_size = zlib.crc32(top), len(top)
                for piece in pieces:
                    if filled >= size:
                        stretches.append([place, lines, 0])
                        filled = 0
                    stretches[-1][2] = join_checksums(stretches[-1][2], piece.checksum, piece.size)
                    info.CRC = join_checksums(info.CRC, piece.checksum, piece.size)
                    info.file_size, filled = info.file_size + piece.size, filled + piece.size
                    place, lines = place + piece.length, lines + piece.lines
                info.compress_size = place + len(END)
                if len(stretches) > 1:
                    info.extra = struct.pack("<HH", FIELD, len(stretches) * ENTRY.size) + b"".join(ENTRY.pack(*stretch) for stretch in stretches)
                head = info.FileHeader(zip64=True) + header
                frame.append((at, head))
                at += len(head)
                for piece in pieces:
                    copies.append((piece.part, piece.start, piece.length, at))
                    at += piece.length
                frame.append((at, END))
                at += len(END)
                archive.filelist.append(info)
            archive.start_dir = at
        file.seek(at)
        frame.append((at, file.read()))
    return frame, copies


def find_stretches(info: zipfile.ZipInfo) -> list[Stretch]:
    """Where tasks may start to read a member; empty if only at its top."""
    extra = info.extra
    while len(extra) >= 4:
        field, length = struct.unpack_from("<HH", extra)
        if field == FIELD:
            found = list(ENTRY.iter_unpack(extra[4:4 + length]))
            stops = [start for start, *_ in found[1:]] + [info.compress_size]
            return [Stretch(start, stop, before, found[0][0], checksum) for (start, before, checksum), stop in zip(found, stops)]
        extra = extra[4 + length:]
    return []


def read_stretch(file: BinaryIO, info: zipfile.ZipInfo, start: int) -> bytes:
    """The CSV header of a member and the rows of the stretch that begins at ``start``."""
    (wanted,) = (stretch for stretch in find_stretches(info) if stretch.start == start)
    file.seek(info.header_offset + 26)
    top = info.header_offset + 30 + sum(struct.unpack("<HH", file.read(4)))

    def unpack(begin: int, end: int) -> bytes:
        file.seek(top + begin)
        return zlib.decompressobj(wbits=-15).decompress(file.read(end - begin))

    rows = unpack(wanted.start, wanted.stop)
    if zlib.crc32(rows) != wanted.checksum:
        raise zipfile.BadZipFile(f"Bad CRC-32 for file {info.filename!r}")
    return unpack(0, wanted.header) + rows
