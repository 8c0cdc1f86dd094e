"""Parse and serialize individual WARC (ISO 28500) records, either uncompressed or as one gzip member each."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

VERSION = "WARC/1.1"
LINE_END = "\r\n"

# Candidates with a longer header are not treated as records.
MAX_HEADER_BYTES = 1 << 24

_BLANK_LINE = 2 * LINE_END.encode()
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_MAGIC_BYTES = 10
_FIELD = re.compile(r"^([^\s:]+):(.*(?:\n[ \t].*)*)", re.MULTILINE)
_GZIP_FORMAT = 31
_FIRST_READ, _LARGEST_READ = 2 << 10, 64 << 10


class WarcRecord(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, the content block, and the next record's offset."""

    fields: dict[str, str]
    block: bytes
    successor: int


class Split:
    """A byte range of an archive, buffered in memory. Records that extend past it are read from the file."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.start = start
        self.stop = stop
        self.length = file.size()
        self._file = file
        self._zipped = bool(
            _GZIP_MAGIC.match(file.read_at(min(_MAGIC_BYTES, self.length), 0))
        )
        self._held = file.read_at(min(stop + _MAGIC_BYTES, self.length) - start, start)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield each offset in the split where a complete record appears to start, with its successor's offset."""
        for match in (_GZIP_MAGIC if self._zipped else _PLAIN_MAGIC).finditer(
            self._held
        ):
            offset = self.start + match.start()
            if offset < self.stop and (record := self.record(offset, with_block=False)):
                yield offset, record.successor

    def record(self, offset: int, with_block: bool = True) -> WarcRecord | None:
        """Parse the record at ``offset``, or return ``None`` if no valid record starts there."""
        return (self._zipped_record if self._zipped else self._plain_record)(
            offset, with_block
        )

    def _plain_record(self, offset: int, with_block: bool) -> WarcRecord | None:
        read_size = _FIRST_READ
        while (
            _BLANK_LINE not in (buffer := self._read(offset, read_size))
            and len(buffer) == read_size < MAX_HEADER_BYTES
        ):
            read_size *= 2
        if not (header := _parse_header(buffer)):
            return None
        fields, block_start, block_stop = header
        if self._read(offset + block_stop, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        block = (
            self._read(offset + block_start, block_stop - block_start)
            if with_block
            else b""
        )
        return WarcRecord(fields, block, offset + block_stop + len(_BLANK_LINE))

    def _zipped_record(self, offset: int, with_block: bool) -> WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        read_size = _FIRST_READ
        while not decompressor.eof:
            if not (compressed := self._read(offset, read_size)):
                return None
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if with_block or len(content) < MAX_HEADER_BYTES:
                content += decompressed
            offset = offset + len(compressed)
            read_size = min(4 * read_size, _LARGEST_READ)
        next_offset = offset - len(decompressor.unused_data)
        if not with_block:
            return (
                WarcRecord({}, b"", next_offset)
                if _PLAIN_MAGIC.match(content)
                else None
            )
        if not (header := _parse_header(content)):
            return None
        fields, block_start, block_stop = header
        return (
            WarcRecord(fields, bytes(content[block_start:block_stop]), next_offset)
            if content[block_stop:] == _BLANK_LINE
            else None
        )

    def _read(self, offset: int, size: int) -> bytes:
        if offset + size <= self.start + len(self._held):
            return self._held[offset - self.start : offset - self.start + size]
        return (
            self._file.read_at(min(size, self.length - offset), offset)
            if offset < self.length
            else b""
        )


def serialise_record(header: bytes, block: bytes, gzip_level: int | None) -> bytes:
    """Serialize a header and content block, compressed as one gzip member unless ``gzip_level`` is ``None``."""
    record = b"".join((header, _BLANK_LINE, block, _BLANK_LINE))
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def extract_payload(record: WarcRecord) -> bytes:
    """Return the raw message body of an HTTP record, or the entire content block of any other record."""
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return record.block.partition(_BLANK_LINE)[2] if is_http else record.block


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int] | None:
    """Parse the leading header into its fields and the block's start and stop offsets; return ``None`` if invalid."""
    if not _PLAIN_MAGIC.match(data) or (header_end := data.find(_BLANK_LINE)) < 0:
        return None
    raw_fields = _FIELD.findall(data[:header_end].decode(errors="replace"))
    fields = {name.lower(): " ".join(value.split()) for name, value in raw_fields}
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := fields.get("content-length", "")
    ):
        return None
    block_start = header_end + len(_BLANK_LINE)
    return fields, block_start, block_start + int(content_length)
