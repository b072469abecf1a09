"""Locate ZIP members by reading only the end of the file, following PKWARE's APPNOTE spec."""

import struct
import zlib
from typing import NamedTuple

import pyarrow as pa


class _RecordLayout(NamedTuple):
    """The signature of a ZIP record type and the ``struct`` format of the fields to read."""

    mark: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.mark) + struct.calcsize(self.fields)

    def is_at(self, data: bytes, pos: int) -> bool:
        return 0 <= pos <= len(data) - self.size and data.startswith(self.mark, pos)

    def unpack(self, data: bytes, pos: int = 0) -> tuple:
        if not self.is_at(data, pos):
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, pos + len(self.mark))


LOCAL_FILE_HEADER = _RecordLayout(b"PK\x03\x04", "<22xHH")
CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<4xHH4xIIIHHH8xI")
ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<36xQQ")
ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<4xQ4x")
EOCD = _RecordLayout(b"PK\x05\x06", "<8xIIH")
EXTRA_FIELD_HEADER = _RecordLayout(b"", "<HH")

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
ZIP64_EXTRA_ID = 0x1
# Placeholder in a 32-bit field whose actual value is in the ZIP64 extra field.
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF


class Member(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc: int
    size: int
    stored_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members of an archive. Fails if the archive is corrupt or encrypted."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    members = []
    pos = 0
    while pos < size:
        fields = CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        (
            flags,
            method,
            crc,
            stored_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        name_end = pos + CENTRAL_DIRECTORY_HEADER.size + name_size
        encoding = "utf-8" if flags & UTF8_FLAG else "cp437"
        name = directory[pos + CENTRAL_DIRECTORY_HEADER.size : name_end].decode(
            encoding
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        extra = directory[name_end : name_end + extra_size]
        members.append(
            Member(
                name,
                method,
                crc,
                *_apply_zip64_extra([file_size, stored_size, header_offset], extra),
            )
        )
        pos = name_end + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset. Its local header may be longer than its directory entry."""
    header = read_range(file, member.header_offset, LOCAL_FILE_HEADER.size)
    return (
        member.header_offset
        + LOCAL_FILE_HEADER.size
        + sum(LOCAL_FILE_HEADER.unpack(header))
    )


def read_member(file: pa.NativeFile, member: Member) -> bytes:
    """Read a small member, such as an index, into memory and verify its checksum."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    content = read_range(file, data_offset(file, member), member.stored_size)
    if member.method == DEFLATED:
        content = zlib.decompress(content, -zlib.MAX_WBITS)
    if zlib.crc32(content) != member.crc:
        raise ValueError(f"{member.name} fails its checksum")
    return content


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly ``size`` bytes starting at ``offset``."""
    if offset + size > file.size():
        raise ValueError("the archive is cut short")
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset, using the ZIP64 EOCD record if present."""
    tail_size = min(
        file.size(), ZIP64_EOCD_LOCATOR.size + EOCD.size + MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = tail_size
    # The signature can also appear in the archive comment. The real record's comment ends at EOF.
    while (pos := tail.rfind(EOCD.mark, 0, pos)) >= 0:
        if (
            EOCD.is_at(tail, pos)
            and pos + EOCD.size + EOCD.unpack(tail, pos)[-1] == tail_size
        ):
            break
    else:
        raise ValueError("not a ZIP file")
    if not ZIP64_EOCD_LOCATOR.is_at(tail, pos - ZIP64_EOCD_LOCATOR.size):
        return EOCD.unpack(tail, pos)[:2]
    (offset,) = ZIP64_EOCD_LOCATOR.unpack(tail, pos - ZIP64_EOCD_LOCATOR.size)
    return ZIP64_EOCD.unpack(read_range(file, offset, ZIP64_EOCD.size))


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace any overflowed size, stored size or offset with its ZIP64 extra field value."""
    pos = 0
    num_overflowed = values.count(ZIP64_SENTINEL)
    while num_overflowed and EXTRA_FIELD_HEADER.is_at(extra, pos):
        header_id, size = EXTRA_FIELD_HEADER.unpack(extra, pos)
        if header_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(
                    f"<{num_overflowed}Q", extra, pos + EXTRA_FIELD_HEADER.size
                )
            )
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        pos += EXTRA_FIELD_HEADER.size + size
    return values
