"""Parallel reader for large WARC archives that validates the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore
only lists the candidate records in its byte range, along with the next offset implied by each one's length.
The real records are those reachable from offset 0. They are found by pointer jumping: first within each range,
until every candidate points outside it, then across ranges using joins, in a number of iterations logarithmic
in the number of ranges per file. Only offsets are shuffled; payloads are read by the tasks that need them.

Archives may be uncompressed or use one gzip member per record. Tasks open them through ``pyarrow.fs``.
"""

import math
import re
import zlib
from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildledger.llm.tasks import BATCH_BYTES, flat_map_batches
from wildledger.session import materialise

RANGE_BYTES = 8 * 2**20
MAX_HEADER_BYTES = 2**20

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:(?:[!-9;-~]++:|[ \t])[^\r\n]*+\r\n)++)\r\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_DECOMPRESS_CHUNK_BYTES = 2**12

_RECORD_SCHEMA = "file string, offset long, headers map<string, string>, http_headers string, payload binary"


class CorruptArchiveError(ValueError):
    """Raised when the record chain points to an incomplete or malformed record."""


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob pattern), returning one row per record.

    Each row has the record's ``file``, ``offset``, ``headers`` (keyed by lower-case name) and ``payload``. If the
    block is an HTTP message, it is split into ``http_headers`` and the payload; otherwise ``http_headers`` is null.

    Records are read in full regardless of size, and empty files yield no rows. If a record is truncated,
    malformed or has more than ``MAX_HEADER_BYTES`` of headers, the job fails with ``CorruptArchiveError``.
    If ``strict`` is false, the rest of that file is skipped instead.
    """
    listing = spark.read.format("binaryFile").load(path)
    files = materialise(
        listing.selectExpr("_metadata.file_path AS file", "length").filter("length > 0")
    )
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    n_ranges, max_chain_length = (
        files.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).fillna(1).first()
    )

    def list_candidates(batch):
        for file, start in zip(*batch.to_pydict().values()):
            with closing(_ArchiveRangeReader(file, start, range_bytes)) as reader:
                offsets, next_offsets = np.fromiter(
                    reader.candidates(), np.dtype((np.int64, 2))
                ).T
            yield [
                [file] * len(offsets),
                offsets,
                _find_exit_offsets(offsets, next_offsets),
            ]

    def read_records(batch):
        for file, entry_offset in zip(*batch.to_pydict().values()):
            with closing(
                _ArchiveRangeReader(
                    file, entry_offset, range_bytes - entry_offset % range_bytes
                )
            ) as reader:
                yield from _batch_records(
                    (file, *record) for record in reader.records(strict)
                )

    starts = files.selectExpr(
        "file", f"explode(sequence(0, length - 1, {range_bytes})) AS start"
    )
    exits = flat_map_batches(
        starts.repartition(n_ranges),
        list_candidates,
        "file string, offset long, exit long",
    )
    reachable = _find_range_entry_points(materialise(exits), max_chain_length)
    range_crossings = reachable.filter(
        f"exit DIV {range_bytes} > offset DIV {range_bytes}"
    ).select("file", "exit")
    entry_points = files.selectExpr("file", "0L AS entry").union(range_crossings)
    return flat_map_batches(
        entry_points.repartition(n_ranges), read_records, _RECORD_SCHEMA
    )


def _find_exit_offsets(offsets: np.ndarray, next_offsets: np.ndarray) -> np.ndarray:
    """Return, for each candidate in a range, the first offset in its chain that is not a candidate in that range."""
    next_indices = np.minimum(np.searchsorted(offsets, next_offsets), len(offsets) - 1)
    jump = np.where(
        offsets[next_indices] == next_offsets, next_indices, np.arange(len(offsets))
    )
    while (jump != jump[jump]).any():
        jump = jump[jump]
    return next_offsets[jump]


def _find_range_entry_points(exits: DataFrame, max_chain_length: int) -> DataFrame:
    """Find the candidates where the chain from offset 0 enters a range. Each iteration doubles the jump distance."""
    targets = exits.selectExpr("file", "explode(array(0L, exit)) AS offset").distinct()
    links = exits.join(targets, ["file", "offset"]).selectExpr(
        "*", "exit AS jump", "offset = 0 AS reached"
    )
    for _ in range(math.ceil(math.log2(max_chain_length))):
        next_jumps = links.selectExpr("file", "offset AS jump", "jump AS next_jump")
        reached_targets = links.filter("reached").selectExpr(
            "file", "jump AS offset", "true AS landed"
        )
        links = links.join(next_jumps, ["file", "jump"], "left").join(
            reached_targets, ["file", "offset"], "left"
        )
        # Give each terminated chain a unique negative sentinel to avoid skew on the join key.
        jump = "coalesce(next_jump, -1 - offset) AS jump"
        reached = "reached OR landed IS NOT NULL AS reached"
        links = materialise(links.selectExpr("file", "offset", "exit", jump, reached))
    return links.filter("reached")


class _Frame(NamedTuple):
    fields: bytes
    block_start: int
    block_end: int


def _parse_frame(data: bytes, start: int = 0) -> _Frame | None:
    """Parse the header at ``start`` into its fields and declared block offsets, or return None if it is invalid."""
    header = _HEADER.match(data, start, start + MAX_HEADER_BYTES)
    length = header and _CONTENT_LENGTH.search(header[1])
    return (
        _Frame(bytes(header[1]), header.end(), header.end() + int(length[1]))
        if length
        else None
    )


class _ArchiveRangeReader:
    """Buffers one byte range of a file in memory, falling back to file reads for records that extend past it."""

    def __init__(self, uri: str, start: int, size: int):
        filesystem, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._uri = uri
        self._start = start
        self._size = size
        self._file = filesystem.open_input_file(path)
        self._file_size = self._file.size()
        self._held = self._file.read_at(
            min(size + MAX_HEADER_BYTES, self._file_size - start), start
        )
        self._compressed = self._read(0, len(_GZIP_MAGIC)) == _GZIP_MAGIC

    def close(self) -> None:
        self._file.close()

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and next offset of each candidate in the range that parses as a complete record."""
        magic = _GZIP_MAGIC if self._compressed else _MAGIC
        for match in re.compile(re.escape(magic)).finditer(
            self._held, 0, self._size + len(magic) - 1
        ):
            if record := self._record_at(self._start + match.start(), with_block=False):
                yield self._start + match.start(), record[0]

    def records(self, strict: bool) -> Iterator[tuple]:
        """Yield each record's offset, headers, HTTP headers and payload, reading sequentially from the range start."""
        offset = self._start
        while offset < min(self._start + self._size, self._file_size):
            if not (record := self._record_at(offset, with_block=True)):
                if strict:
                    raise CorruptArchiveError(
                        f"{self._uri} has no whole record at offset {offset}"
                    )
                return
            next_offset, fields, block = record
            headers = _parse_fields(fields)
            if headers.get("content-type", "").startswith("application/http"):
                http_headers, _, payload = block.partition(_BLANK_LINE)
                yield offset, headers, http_headers.decode("latin-1"), payload
            else:
                yield offset, headers, None, block
            offset = next_offset

    def _record_at(
        self, offset: int, with_block: bool
    ) -> tuple[int, bytes, bytes] | None:
        """Return the next offset, header fields and block of the record at ``offset``, or None if it is invalid."""
        if self._compressed:
            return self._member_at(offset)
        frame = _parse_frame(self._held, offset - self._start)
        if (
            not frame
            or self._read(self._start + frame.block_end, len(_BLANK_LINE))
            != _BLANK_LINE
        ):
            return None
        block = self._read(
            self._start + frame.block_start,
            (frame.block_end - frame.block_start) * with_block,
        )
        return self._start + frame.block_end + len(_BLANK_LINE), frame.fields, block

    def _member_at(self, offset: int) -> tuple[int, bytes, bytes] | None:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        data = bytearray()
        frame = None
        while not decompressor.eof:
            chunk = self._read(offset, _DECOMPRESS_CHUNK_BYTES)
            if not chunk or len(data) > (
                frame.block_end + len(_BLANK_LINE) if frame else MAX_HEADER_BYTES
            ):
                return None
            try:
                data += decompressor.decompress(chunk)
            except zlib.error:
                return None
            offset = offset + len(chunk)
            frame = frame or _parse_frame(bytes(data))
        if not frame or data[frame.block_end :] != _BLANK_LINE:
            return None
        return (
            offset - len(decompressor.unused_data),
            frame.fields,
            bytes(data[frame.block_start : frame.block_end]),
        )

    def _read(self, offset: int, size: int) -> bytes:
        if self._start <= offset and offset + size <= self._start + len(self._held):
            return self._held[offset - self._start : offset - self._start + size]
        return (
            self._file.read_at(min(size, self._file_size - offset), offset)
            if offset < self._file_size
            else b""
        )


def _parse_fields(fields: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lower-case name, unfolding continuation lines and joining repeated headers."""
    headers = {}
    for line in re.sub(r"\r\n[ \t]+", " ", fields.decode(errors="replace")).split(
        "\r\n"
    )[:-1]:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _batch_records(records: Iterator[tuple]) -> Iterator[list[list]]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record[-1]) + 1024
        if n_bytes > BATCH_BYTES:
            yield list(map(list, zip(*batch)))
            batch, n_bytes = [], 0
    if batch:
        yield list(map(list, zip(*batch)))
