"""Read and write multi-member gzip files, with random access to each member by offset and length."""

import gzip
import uuid
import zlib
from collections.abc import Iterator
from contextlib import AbstractContextManager
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

# Higher levels reduce the size by 10% at three times the CPU cost.
_COMPRESSION_LEVEL = 2
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 14


class MemberLocation(NamedTuple):
    """The file and byte range of a gzip member."""

    file: str
    offset: int
    length: int


class MemberWriter(AbstractContextManager):
    """Appends gzip members to new files in a folder, rolling over at about `file_bytes`.

    File names are unique, so a retried or speculative task can't overwrite the output of the committed attempt.
    """

    def __init__(self, folder_uri: str, suffix: str, file_bytes: int):
        self._folder_uri = folder_uri
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._stream: pa.NativeFile | None = None
        self._uri, self._written = "", 0

    def append(self, content: bytes) -> MemberLocation:
        """Compress and write one member, and return its location."""
        if self._stream is None or self._written >= self._file_bytes:
            self._start_file()
        length = self._stream.write(gzip.compress(content, _COMPRESSION_LEVEL, mtime=0))
        self._written += length
        return MemberLocation(self._uri, self._written - length, length)

    def _start_file(self) -> None:
        self.__exit__()
        self._uri, self._written = (
            f"{self._folder_uri}/{uuid.uuid4().hex}{self._suffix}",
            0,
        )
        fs, path = _resolve_filesystem(self._uri)
        fs.create_dir(path.rpartition("/")[0])
        self._stream = fs.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        )

    def __exit__(self, *error: object) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberReader(AbstractContextManager):
    """Reads gzip members by byte range, keeping the most recently used file open."""

    def __init__(self) -> None:
        self._file: pa.NativeFile | None = None
        self._uri = ""

    def read(self, location: MemberLocation) -> bytes:
        """Read and decompress one member. The gzip checksum is verified, so a corrupt member raises an error."""
        if location.file != self._uri:
            self.__exit__()
            fs, path = _resolve_filesystem(location.file)
            self._file, self._uri = fs.open_input_file(path), location.file
        return gzip.decompress(self._file.read_at(location.length, location.offset))

    def __exit__(self, *error: object) -> None:
        if self._file is not None:
            self._file.close()


def iter_members(uri: str, head_bytes: int) -> Iterator[tuple[MemberLocation, bytes]]:
    """Yield each member's location and first `head_bytes` of content. Raise EOFError if the last one is truncated."""
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None, buffer_size=1 << 20) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(_CHUNK_BYTES):
            decompressor, head, length = zlib.decompressobj(_GZIP_WBITS), b"", 0
            while not decompressor.eof:
                if not (chunk := pending or stream.read(_CHUNK_BYTES)):
                    raise EOFError(f"{uri} ends within the member at {offset}")
                head += decompressor.decompress(chunk)[: head_bytes - len(head)]
                pending = decompressor.unused_data
                length += len(chunk) - len(pending)
            yield MemberLocation(uri, offset, length), head
            offset += length


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)
