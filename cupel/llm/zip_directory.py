"""Locate the members of a ZIP or ZIP64 file using a few range reads."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa


class _RecordLayout(NamedTuple):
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
            raise ValueError("the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset)


# ZIP record signatures and struct formats. Unused fields are skipped.
_END_OF_DIRECTORY = _RecordLayout(b"PK\x05\x06", "<12xIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END_OF_DIRECTORY = _RecordLayout(b"PK\x06\x06", "<40xQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

STORED, DEFLATED = 0, 8
_ENCRYPTED, _UTF8_NAME = 0x1, 0x800
_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_READ_CHUNK_BYTES = 1 << 20


class Member(NamedTuple):
    """A ZIP member whose data occupies ``size`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    size: int


def read_directory(file: pa.NativeFile) -> list[Member]:
    """Return the members in the central directory. Raises ``ValueError`` if the file is corrupt."""
    size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    members = []
    position = 0
    while position < size:
        entry = _DIRECTORY_ENTRY.parse(directory, position)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = entry
        if flags & _ENCRYPTED:
            raise ValueError("encrypted members cannot be read")
        name_offset = position + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_size
        position = extra_offset + extra_size + comment_size
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        extra = directory[extra_offset : extra_offset + extra_size]
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset), extra
        )

        # The local header has its own name and extra field, whose lengths may differ.
        lengths = _LOCAL_HEADER.parse(file.read_at(_LOCAL_HEADER.size, header_offset))
        members.append(
            Member(
                name,
                method,
                header_offset + _LOCAL_HEADER.size + sum(lengths),
                compressed_size,
            )
        )
    return members


def read_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may itself be gzipped."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} uses the unknown compression method {member.method}"
        )
    end = member.offset + member.size
    chunks = (
        file.read_at(min(_READ_CHUNK_BYTES, end - start), start)
        for start in range(member.offset, end, _READ_CHUNK_BYTES)
    )
    if member.method == DEFLATED:
        chunks = _decompress(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress(chunks, 16 + zlib.MAX_WBITS)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    if partial_line:
        yield partial_line


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_size = min(
        file.size(), _ZIP64_LOCATOR.size + _END_OF_DIRECTORY.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment. The real record's comment ends at EOF.
    position = max(
        0, len(tail) - _END_OF_DIRECTORY.size + len(_END_OF_DIRECTORY.signature)
    )
    while (position := tail.rfind(_END_OF_DIRECTORY.signature, 0, position)) >= 0:
        size, offset, comment_size = _END_OF_DIRECTORY.parse(tail, position)
        if position + _END_OF_DIRECTORY.size + comment_size != len(tail):
            continue
        locator_offset = position - _ZIP64_LOCATOR.size
        if locator_offset >= 0 and tail.startswith(
            _ZIP64_LOCATOR.signature, locator_offset
        ):
            (zip64_end_offset,) = _ZIP64_LOCATOR.parse(tail, locator_offset)
            return _ZIP64_END_OF_DIRECTORY.parse(
                file.read_at(_ZIP64_END_OF_DIRECTORY.size, zip64_end_offset)
            )
        return size, offset
    raise ValueError("no ZIP directory was found; the file may be cut off")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with their values from the ZIP64 extra field."""
    zip64_values = []
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_FIELD and 4 + size <= len(extra):
            zip64_values = list(struct.unpack_from(f"<{size // 8}Q", extra, 4))
        extra = extra[4 + size :]
    if values.count(_IN_ZIP64_FIELD) > len(zip64_values):
        raise ValueError("a ZIP64 field is missing")
    return [
        zip64_values.pop(0) if value == _IN_ZIP64_FIELD else value for value in values
    ]


def _decompress(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error as error:
                raise ValueError(f"a member cannot be decompressed: {error}") from error
            yield decompressed
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("a compressed member is cut off")
