"""Split large multiline CSV files so that they can be read in parallel.

Spark reads such a file in one task, since a line may start a record or continue a quoted value.
Here, tasks scan each segment from both parser states, and the driver chains their small results.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from quayside.session import (
    get_bytes_per_task,
    create_local_dataframe,
    repartition_requests,
)
from quayside.sources.landing import COMPRESSION_SUFFIXES, look_up_objects
from quayside.sources.scans import FileSplit
from quayside.storage import TaskFolder

_MAX_SEGMENT_BYTES = 32 * 2**20
# If no line separator is set, the reader uses the first it finds. It must occur within these bytes.
_FILE_HEAD_BYTES = 2**16

# With any of these options, a split might parse differently than it would within the whole file.
_UNSPLITTABLE_OPTIONS = {
    "chartoescapequoteescaping",
    "comment",
    "enforceschema",
    "inputbuffersize",
    "modifiedafter",
    "modifiedbefore",
    "pathglobfilter",
}

# Parser state at the end of a segment. It is unknown after a malformed quote or line separator.
_BETWEEN_RECORDS, _IN_QUOTES, _UNKNOWN = range(3)
_SEGMENT_SCHEMA = (
    "s3_key string, s3_size bigint, start bigint, line_end string, "
    "cuts array<bigint>, endings array<bigint>"
)


@dataclass(frozen=True)
class _CsvDialect:
    """The CSV reader options that determine record boundaries."""

    separator: bytes
    quote: bytes
    escape: bytes
    line_end: bytes
    skips_indents: bool
    has_header: bool

    @classmethod
    def of(cls, options: Mapping[str, str]) -> _CsvDialect | None:
        """Build a dialect, or return None if Spark splits the files or they are unsplittable."""
        normalized = {name.lower(): str(value) for name, value in options.items()}

        def is_enabled(name: str) -> bool:
            return normalized.get(name, "").lower() == "true"

        separator = normalized.get("sep", normalized.get("delimiter", ",")).replace(
            r"\t", "\t"
        )
        special_chars = [
            separator,
            normalized.get("quote", '"'),
            normalized.get("escape", "\\"),
        ]
        encoding = normalized.get(
            "encoding", normalized.get("charset", "utf-8")
        ).lower()
        line_end = normalized.get("linesep", "")
        is_splittable = (
            is_enabled("multiline")
            and normalized.keys().isdisjoint(_UNSPLITTABLE_OPTIONS)
            and all(len(char) == 1 and "\0" < char <= "~" for char in special_chars)
            and encoding in ("utf-8", "us-ascii", "iso-8859-1")
            and line_end in ("", "\n", "\r\n")
        )
        flags = is_enabled("ignoreleadingwhitespace"), is_enabled("header")
        return (
            cls(*map(str.encode, [*special_chars, line_end]), *flags)
            if is_splittable
            else None
        )

    def follow(self, lines: bytes, state: int) -> tuple[int, int]:
        """Scan complete lines from ``state`` and return (first record offset or -1, end state)."""
        separator, quote, escape = map(
            re.escape, (self.separator, self.quote, self.escape)
        )
        escape_sequence = quote * 2 if escape == quote else escape + b"(?s:.)"
        quoted_content = b"(?:[^%b%b]++|%b)*+" % (quote, escape, escape_sequence)
        quoted_tail = rb"%b%b(?=%b|\r?\n|\Z)" % (quoted_content, quote, separator)
        # A quote opens a quoted value only at the start of a field. Elsewhere it is a literal.
        quoted_field = rb"(?<![^%b\n])%b%b" % (separator, quote, quoted_tail)
        whitespace = rb"\0- " if self.skips_indents else rb"\n"
        literal_quote = b"(?<=[^%b%b])%b" % (separator, whitespace, quote)
        is_crlf = self.line_end == b"\r\n"
        record_end = rb"(?<=\r)\n" if is_crlf else rb"\n"
        unquoted_text = (
            rb"[^%b\n]++|%b" % (quote, record_end) if is_crlf else b"[^%b]++" % quote
        )

        def find_match_end(pattern: bytes, start: int) -> int:
            match = re.compile(pattern).match(lines, start)
            return match.end() if match else -1

        offset = boundary = 0
        if state == _IN_QUOTES:
            if (offset := find_match_end(quoted_tail, 0)) < 0:
                return -1, (
                    _IN_QUOTES
                    if find_match_end(quoted_content, 0) == len(lines)
                    else _UNKNOWN
                )
            boundary = find_match_end(
                rb"(?:[^%b\n]++|%b|%b)*+%b"
                % (quote, quoted_field, literal_quote, record_end),
                offset,
            )
        offset = find_match_end(
            b"(?:%b|%b|%b)*+" % (unquoted_text, quoted_field, literal_quote), offset
        )
        if offset == len(lines):
            return boundary, _BETWEEN_RECORDS
        unclosed_field = rb"(?<![^%b\n])%b%b" % (separator, quote, quoted_content)
        return boundary, (
            _IN_QUOTES
            if find_match_end(unclosed_field, offset) == len(lines)
            else _UNKNOWN
        )


def plan_csv_splits(
    spark: SparkSession, root: str, keys: Iterable[str], options: Mapping[str, str]
) -> list[FileSplit]:
    """Return record-aligned splits covering the files that are too large for one task.

    Reading the splits with the same ``options`` yields the same records. Compressed files are not
    split, and splitting stops at the first segment with malformed quoting or a CRLF missing its CR.
    """
    if not (dialect := _CsvDialect.of(options)):
        return []
    max_bytes = get_bytes_per_task(spark)
    segment_length = min(max_bytes, _MAX_SEGMENT_BYTES)
    uncompressed_keys = (
        [key] for key in keys if not key.endswith(COMPRESSION_SUFFIXES)
    )
    files = look_up_objects(
        create_local_dataframe(spark, uncompressed_keys, "s3_key string"), root
    )
    segment_starts = [
        (file.s3_key, file.s3_size, start)
        for file in files.where(F.col("s3_size") > max_bytes)
        .drop("s3_modified")
        .collect()
        for start in range(0, file.s3_size, segment_length)
    ]
    if not segment_starts:
        return []
    requests = repartition_requests(
        create_local_dataframe(
            spark, segment_starts, "s3_key string, s3_size long, start long"
        )
    )
    scan_partition = partial(
        _scan_segments, TaskFolder.at(spark, root), dialect, segment_length
    )
    segments = sorted(requests.mapInArrow(scan_partition, _SEGMENT_SCHEMA).collect())
    by_file = groupby(segments, attrgetter("s3_key"))
    return [
        split
        for _, file_segments in by_file
        for split in _segments_to_splits(list(file_segments), dialect)
    ]


def _read_lines_in_range(
    reader: io.BufferedReader, start: int, end: int
) -> tuple[int, bytes]:
    """Read complete lines that start in ``[start, end)`` and return (first line offset, lines)."""
    reader.seek(max(start - 1, 0))
    if start:
        start += len(reader.readline(end - start + 1)) - 1
    lines = reader.read(end - start)
    return start, (
        lines if not lines or lines.endswith(b"\n") else lines + reader.readline()
    )


def _scan_segments(
    root: TaskFolder,
    dialect: _CsvDialect,
    length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each segment's first record offset and end state for both possible start states."""
    file_system, base_path = root.open()
    for segment in (row for batch in batches for row in batch.to_pylist()):
        with io.BufferedReader(
            file_system.open_input_file(base_path + segment["s3_key"])
        ) as reader:
            detected_line_end = re.search(
                rb"\r\n?|\n|\Z", reader.read(_FILE_HEAD_BYTES)
            )[0]
            line_end, start, lines = (
                dialect.line_end or detected_line_end,
                segment["start"],
                b"",
            )
            if line_end.endswith(b"\n"):
                start, lines = _read_lines_in_range(reader, start, start + length)
        if not start:
            lines = lines.removeprefix("\ufeff".encode())
        file_dialect = replace(dialect, line_end=line_end)
        results = [
            file_dialect.follow(lines, state)
            for state in (_BETWEEN_RECORDS, _IN_QUOTES)
        ]
        segment["line_end"] = line_end.decode()
        segment["cuts"] = [
            start + boundary if 0 <= boundary < len(lines) else -1
            for boundary, _ in results
        ]
        segment["endings"] = [end_state for _, end_state in results]
        yield pa.RecordBatch.from_pylist([segment])


def _segments_to_splits(segments: list[Row], dialect: _CsvDialect) -> list[FileSplit]:
    """Convert a file's ordered segments to splits, or to an empty list if it is unsplittable."""
    file = segments[0]
    boundaries = []
    state = _BETWEEN_RECORDS
    for segment in segments:
        if segment.cuts[state] > 0:
            boundaries.append(segment.cuts[state])
        if (state := segment.endings[state]) == _UNKNOWN:
            break
    # The reader skips this prefix as a header or blank line and detects the line separator from it.
    prefix = ("header" if dialect.has_header else "") + file.line_end
    byte_ranges = pairwise([0, *boundaries, file.s3_size]) if boundaries else []
    return [
        FileSplit(file.s3_key, start, end, prefix if start else "")
        for start, end in byte_ranges
    ]
