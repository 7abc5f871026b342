"""Locate ZIP members through the central directory, using only range reads.

Record layouts follow PKWARE's APPNOTE, sections 4.3 and 4.5.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from pyarrow import NativeFile

STORED, DEFLATED = 0, 8

_CHUNK_BYTES = 1 << 20
_MAX_COMMENT_BYTES = 0xFFFF
# This sentinel means that the actual size or offset is in the ZIP64 extra field.
_IN_ZIP64, _ZIP64_FIELD = 0xFFFFFFFF, 1
_ENCRYPTED_FLAG, _UTF8_FLAG = 1, 1 << 11


class DamagedPackage(ValueError):
    """Raised when a package is inconsistent with its own directory, index or headers."""


class _Layout(NamedTuple):
    name: str
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, start: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, start) or len(data) < start + self.size:
            raise DamagedPackage(f"a ZIP {self.name} is missing")
        return struct.unpack_from(self.fields, data, start)

    def read(self, file: NativeFile, start: int) -> tuple[int, ...]:
        return self.parse(read_range(file, start, self.size))


# Disk number, entry count, central directory size and offset, comment length.
_END = _Layout("end record", b"PK\x05\x06", "<4xH4xHIIH")
# Offset of the ZIP64 end record.
_LOCATOR64 = _Layout("64-bit locator", b"PK\x06\x07", "<8xQ4x")
# Disk number, entry count, central directory size and offset.
_END64 = _Layout("64-bit end record", b"PK\x06\x06", "<16xI12xQQQ")
# Flags, method, CRC, compressed and uncompressed sizes, name/extra/comment lengths, header offset.
_ENTRY = _Layout("directory entry", b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
# File name length and extra field length.
_HEADER = _Layout("local header", b"PK\x03\x04", "<26xHH")


class Member(NamedTuple):
    """A file in a ZIP archive, with its compression ``method`` and the byte range of its data."""

    name: str
    method: int
    start: int
    length: int
    crc: int


def iter_members(file: NativeFile) -> Iterator[Member]:
    """Yield all members in central directory order, without reading their data."""
    n_entries, size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(n_entries):
        entry = _ENTRY.parse(directory, pos)
        (
            flags,
            method,
            crc,
            compressed_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = entry
        name_pos = pos + _ENTRY.size
        extra_pos = name_pos + name_len
        pos = extra_pos + extra_len + comment_len
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise DamagedPackage(f"{name} is encrypted")
        extra = directory[extra_pos : extra_pos + extra_len]
        _, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        start = header_offset + _HEADER.size + sum(_HEADER.read(file, header_offset))
        yield Member(name, method, start, compressed_size, crc)


def read_member(file: NativeFile, member: Member) -> Iterator[bytes]:
    """Yield a member's uncompressed data in bounded chunks, then verify its CRC."""
    if member.method not in (STORED, DEFLATED):
        raise DamagedPackage(
            f"{member.name} is packed by the unsupported method {member.method}"
        )
    end = member.start + member.length
    starts = range(member.start, end, _CHUNK_BYTES)
    chunks = (
        read_range(file, start, min(_CHUNK_BYTES, end - start)) for start in starts
    )
    crc = 0
    for chunk in (
        inflate(chunks, -zlib.MAX_WBITS) if member.method == DEFLATED else chunks
    ):
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise DamagedPackage(f"{member.name} fails its checksum")


def inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = zlib.decompressobj(window_bits)
    for pending in chunks:
        while pending:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(pending, _CHUNK_BYTES)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    yield decompressor.flush()


def read_range(file: NativeFile, start: int, length: int) -> bytes:
    """Read exactly ``length`` bytes at offset ``start``."""
    if start < 0 or start + length > file.size():
        raise DamagedPackage(f"{length} bytes at {start} lie outside the file")
    return file.read_at(length, start)


def _locate_central_directory(file: NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    tail_start = max(0, file.size() - _LOCATOR64.size - _END.size - _MAX_COMMENT_BYTES)
    tail = read_range(file, tail_start, file.size() - tail_start)
    # The signature can also appear in a comment. The real record's comment ends exactly at EOF.
    pos = max(0, len(tail) - _END.size + len(_END.signature))
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        disk, *directory, comment_len = _END.parse(tail, pos)
        if pos + _END.size + comment_len == len(tail):
            break
    else:
        raise DamagedPackage("there is no ZIP end record, so the file may be cut short")
    locator_pos = pos - _LOCATOR64.size
    if locator_pos >= 0 and tail.startswith(_LOCATOR64.signature, locator_pos):
        disk, *directory = _END64.read(file, *_LOCATOR64.parse(tail, locator_pos))
    if disk:
        raise DamagedPackage("the file is one volume of several")
    return tuple(directory)


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Resolve ZIP64 sentinels in an entry's uncompressed size, compressed size and offset."""
    pos, n_zip64 = 0, values.count(_IN_ZIP64)
    while n_zip64 and pos + 4 <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(struct.unpack_from(f"<{n_zip64}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _IN_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return values
