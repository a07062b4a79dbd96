"""Locate the members of a ZIP or ZIP64 file using range reads, without extracting them.

Record layouts follow the ZIP file format specification (APPNOTE.TXT, section 4.3).
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
ZIP64_EXTRA_FIELD_ID = 0x0001
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_LENGTH = 0xFFFF


class RecordLayout(NamedTuple):
    """A ZIP record's signature and the ``struct`` format of the fixed-size fields used here."""

    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError("The ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset)

    def read(self, file: pa.NativeFile, offset: int) -> tuple:
        return self.parse(file.read_at(self.size, offset))


END_OF_CENTRAL_DIR = RecordLayout(b"PK\x05\x06", "<12xIIH")
ZIP64_LOCATOR = RecordLayout(b"PK\x06\x07", "<8xQ4x")
ZIP64_END = RecordLayout(b"PK\x06\x06", "<40xQQ")
CENTRAL_HEADER = RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
LOCAL_HEADER = RecordLayout(b"PK\x03\x04", "<26xHH")


class ZipMember(NamedTuple):
    """A member's name, compression ``method`` and byte range within the archive."""

    name: str
    method: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members in the central directory, rejecting corrupt or encrypted archives."""
    directory = file.read_at(*_read_directory_range(file))
    offset = 0
    while offset < len(directory):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            CENTRAL_HEADER.parse(directory, offset)
        )
        name_start = offset + CENTRAL_HEADER.size
        name_end = name_start + lengths[0]
        offset = name_start + sum(lengths)
        name = directory[name_start:name_end].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437"
        )
        if flags & ENCRYPTED_FLAG:
            raise ValueError(f"The ZIP member {name} is encrypted")
        extra = directory[name_end : name_end + lengths[1]]
        _, compressed_size, header_offset = _apply_zip64_extra(
            extra, uncompressed_size, compressed_size, header_offset
        )
        # The local header's extra field may differ in length from the central directory's.
        data_offset = (
            header_offset
            + LOCAL_HEADER.size
            + sum(LOCAL_HEADER.read(file, header_offset))
        )
        yield ZipMember(name, method, data_offset, compressed_size)


def _read_directory_range(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        file.size(), ZIP64_LOCATOR.size + END_OF_CENTRAL_DIR.size + MAX_COMMENT_LENGTH
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail) - END_OF_CENTRAL_DIR.size + 1
    # The signature can also appear in the archive comment. Only the real record ends at EOF.
    while (
        pos > 0
        and (
            pos := tail.rfind(
                END_OF_CENTRAL_DIR.signature,
                0,
                pos + len(END_OF_CENTRAL_DIR.signature) - 1,
            )
        )
        >= 0
    ):
        size, offset, comment_length = END_OF_CENTRAL_DIR.parse(tail, pos)
        if pos + END_OF_CENTRAL_DIR.size + comment_length == len(tail):
            locator_pos = pos - ZIP64_LOCATOR.size
            if locator_pos >= 0 and tail.startswith(
                ZIP64_LOCATOR.signature, locator_pos
            ):
                return ZIP64_END.read(file, *ZIP64_LOCATOR.parse(tail, locator_pos))
            return size, offset
    raise ValueError("The file has no ZIP directory")


def _apply_zip64_extra(extra: bytes, *values: int) -> list[int]:
    """Replace values that overflow 32 bits with their 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == ZIP64_EXTRA_FIELD_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return list(values)
