"""Locate the members of a ZIP or ZIP64 file from its central directory, using only range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and the struct layout of the fields this module reads."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if (
            not data.startswith(self.signature, offset)
            or len(data) < offset + self.size
        ):
            raise ValueError(f"the ZIP record {self.signature!r} is damaged")
        return struct.unpack_from(self.layout, data, offset)


_EOCD = _RecordFormat(b"PK\x05\x06", "<10x H I I H")
_ZIP64_EOCD_LOCATOR = _RecordFormat(b"PK\x06\x07", "<8x Q 4x")
_ZIP64_EOCD = _RecordFormat(b"PK\x06\x06", "<32x Q Q Q")
_DIRECTORY_ENTRY = _RecordFormat(b"PK\x01\x02", "<8x H H 8x I I H H H 8x I")
_LOCAL_HEADER = _RecordFormat(b"PK\x03\x04", "<26x H H")
_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 18


class ZipMember(NamedTuple):
    """A central directory entry. ``length`` is the member's compressed size."""

    name: str
    method: int
    length: int
    header_offset: int

    def data_offset(self, file: pa.NativeFile) -> int:
        """Return the data's offset. The local header must be read, as its length varies."""
        header = file.read_at(_LOCAL_HEADER.size, self.header_offset)
        return self.header_offset + len(header) + sum(_LOCAL_HEADER.parse(header))

    def stream(self, file: pa.NativeFile) -> Iterator[bytes]:
        """Stream the member's decompressed content in chunks."""
        if self.method not in (STORED, DEFLATED):
            raise ValueError(
                f"{self.name} uses the unsupported compression method {self.method}"
            )
        start = self.data_offset(file)
        chunks = (
            file.read_at(min(_READ_BYTES, self.length - offset), start + offset)
            for offset in range(0, self.length, _READ_BYTES)
        )
        return inflate(chunks, -zlib.MAX_WBITS) if self.method == DEFLATED else chunks


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield a file's members. Raises ValueError if it is truncated, encrypted or not a ZIP file."""
    count, length, offset = _locate_directory(file)
    directory, pos = file.read_at(length, offset), 0
    for _ in range(count):
        flags, method, compressed_size, size, *lengths, header_pos = (
            _DIRECTORY_ENTRY.parse(directory, pos)
        )
        if flags & _ENCRYPTED:
            raise ValueError("the ZIP file is encrypted")
        name_pos = pos + _DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[extra_pos : extra_pos + lengths[1]]
        yield ZipMember(
            name,
            method,
            *_apply_zip64_extra([size, compressed_size, header_pos], extra)[1:],
        )


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if decompressor and not decompressor.eof:
        raise ValueError("a compressed stream is cut short")


def _locate_directory(file: pa.NativeFile) -> Sequence[int]:
    """Return the central directory's entry count, length and offset."""
    locator_size = _ZIP64_EOCD_LOCATOR.size
    eocd_size = _EOCD.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = len(tail) - eocd_size + len(_EOCD.signature)
    # The signature may also appear inside a comment. The real record's comment ends at EOF.
    while (pos := tail.rfind(_EOCD.signature, 0, max(pos, 0))) >= 0:
        *directory_info, comment_length = _EOCD.parse(tail, pos)
        if pos + eocd_size + comment_length != len(tail):
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_EOCD_LOCATOR.signature, pos - locator_size
        ):
            (offset,) = _ZIP64_EOCD_LOCATOR.parse(tail, pos - locator_size)
            return _ZIP64_EOCD.parse(file.read_at(_ZIP64_EOCD.size, offset))
        return directory_info
    raise ValueError("no ZIP directory was found")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    n_overflowed = values.count(_SEE_ZIP64)
    while n_overflowed:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values
