"""The ``warc`` data source, which reads and writes ``.warc`` and ``.warc.gz`` files.

A scan packs whole files into partitions. Pushed-down predicates are evaluated on each record's headers
first, so the payloads of filtered-out records are skipped without decoding. The exception is gzip files
written without member sizes, where a payload must be decompressed to find its end.

Read options: ``payloads`` (default true; false skips all blocks) and ``partition_bytes``.
Write options: ``compression`` (per-record ``gzip``, or ``none``) and ``file_bytes``.
Accepts any path supported by ``pyarrow.fs``, such as ``file:``, ``hdfs:``, ``s3:`` and ``gs:``.
"""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import from_arrow_schema

from propensa.llm.warc.records import (
    Record,
    compress_record,
    encode_record,
    read_compressed_records,
    read_records,
)
from propensa.runtime import pin_partitioning

# Headers exposed as top-level columns, which support predicate pushdown.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}

# ``headers`` holds all headers keyed by lowercase name; ``http_head`` includes the trailing blank line.
SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64() if name == "content_length" else pa.string())
            for name in HEADER_COLUMNS
        ),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("file", pa.string()),
        ("offset", pa.int64()),
    ]
)

PARTITION_BYTES = 16 << 20
FILE_BYTES = 128 << 20

_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10
_GZIP_LEVEL = 3

# Conventional suffix for in-progress archives. Files keep it until the job commits, so scans ignore them.
_IN_PROGRESS_SUFFIX = ".open"

_FILTER_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session and enable predicate pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, where: str | Column = "true", **options
) -> DataFrame:
    """Read the records matching ``where`` as ``SCHEMA`` rows, from one archive or recursively from a directory.

    A directory without archives returns no rows. A corrupt archive fails the job with an error naming the file.

    Prefer this to ``spark.read.format("warc")``: Spark 4.1 reuses the predicates last pushed down to a
    Python source for all later scans of the same DataFrame. This function pushes them down exactly once.
    """
    register(spark)
    return pin_partitioning(
        spark.read.format("warc").options(**options).load(path).where(where)
    )


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Write rows with ``SCHEMA`` columns to a directory that contains no archives yet.

    ``record_type``, ``record_id`` and ``date`` are required. Other columns may be missing or null.
    """
    register(records.sparkSession)
    if _Location(path).exists() and _Location(path).archives():
        raise FileExistsError(f"{path} already holds archives")
    records.write.format("warc").options(**options).mode("append").save(path)


class WarcSource(api.DataSource):
    """Spark data source implementation for ``format("warc")``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self):
        return from_arrow_schema(SCHEMA)

    def reader(self, schema) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append to the folder or choose another"
            )
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Plans and reads the input partitions of a scan."""

    def __init__(self, options: Mapping[str, str]):
        self._location = _Location(options["path"])
        self._with_blocks = options.get("payloads", "true").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        """Push down predicates on header columns and return the rest for Spark to evaluate."""
        self._filters = [
            predicate for predicate in filters if _is_header_predicate(predicate)
        ]
        return [
            predicate for predicate in filters if not _is_header_predicate(predicate)
        ]

    def partitions(self) -> list[api.InputPartition]:
        """Pack whole files into partitions with a target size of ``partition_bytes``."""
        file_groups: list[list[str]] = [[]]
        group_bytes = 0
        for file in self._location.archives():
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        """Stream matching records from a partition's files in batches of a few megabytes."""
        rows, batch_bytes = [], 0
        for path in partition.value:
            for record in self._records(path):
                rows.append(_record_to_row(record, path))
                batch_bytes += _HEADER_BYTES + len(record.block or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    def _records(self, path: str) -> Iterator[Record]:
        with closing(self._location.system.open_input_file(path)) as file:
            read = read_compressed_records if path.endswith(".gz") else read_records
            try:
                yield from read(
                    io.BufferedReader(file, 1 << 16), self._is_wanted, self._with_blocks
                )
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise ValueError(f"Cannot read the archive {path}: {error}") from error

    def _is_wanted(self, headers: dict[str, str]) -> bool:
        return all(
            _evaluate_predicate(predicate, headers) for predicate in self._filters
        )


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes files under temporary names and renames those of successful task attempts on commit."""

    def __init__(self, options: Mapping[str, str]):
        compression = options.get("compression", "gzip").lower()
        if compression not in ("gzip", "none"):
            raise ValueError(
                f"The compression must be gzip or none; got {compression!r}"
            )
        self._location = _Location(options["path"])
        self._compress = compression == "gzip"
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        """Write one partition, rolling over to a new file whenever the current one reaches ``file_bytes``."""
        filesystem = self._location.system
        output_dir = self._location.path
        stem = f"{output_dir}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        records = (
            self._encoded(row) for batch in iterator for row in _iter_batch_rows(batch)
        )
        paths = []
        filesystem.create_dir(output_dir)
        for first_record in records:
            paths.append(
                f"{stem}-{len(paths):04d}.warc{'.gz' if self._compress else ''}"
            )
            with filesystem.open_output_stream(
                paths[-1] + _IN_PROGRESS_SUFFIX, compression=None, buffer_size=1 << 20
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(paths)

    def commit(self, messages: Sequence[_WarcCommitMessage]) -> None:
        self._location.system.create_dir(self._location.path)
        for message in messages:
            for path in message.paths:
                self._location.system.move(path + _IN_PROGRESS_SUFFIX, path)

    def _encoded(self, row: dict) -> bytes:
        if not all(row.get(column) for column in ("record_type", "record_id", "date")):
            raise ValueError("Every record needs a record_type, a record_id and a date")
        column_headers = {
            header: row.get(column) for column, header in HEADER_COLUMNS.items()
        }
        reserved_names = {header.lower() for header in column_headers}
        extra_headers = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        headers = {
            name: value
            for name, value in (column_headers | extra_headers).items()
            if value is not None
        }
        record = encode_record(
            headers, (row.get("http_head") or b"") + (row.get("payload") or b"")
        )
        return compress_record(record, _GZIP_LEVEL) if self._compress else record


class _Location:
    """A path and its filesystem. Also accepts Hadoop's ``s3a:`` and ``s3n:`` schemes."""

    def __init__(self, path: str):
        stripped_path = re.sub(r"^file:/+", "/", path)
        uri = (
            re.sub(r"^s3[an]:", "s3:", stripped_path)
            if "://" in stripped_path
            else os.path.abspath(stripped_path)
        )
        self.system, self.path = fs.FileSystem.from_uri(uri)

    def exists(self) -> bool:
        return self.system.get_file_info(self.path).type != fs.FileType.NotFound

    def archives(self) -> list[fs.FileInfo]:
        """List the file at this path or, for a directory, all archives under it, sorted by path."""
        if (path_info := self.system.get_file_info(self.path)).is_file:
            return [path_info]
        entries = self.system.get_file_info(fs.FileSelector(self.path, recursive=True))
        archives = (
            file
            for file in entries
            if file.is_file and file.path.endswith((".warc", ".warc.gz"))
        )
        return sorted(archives, key=lambda file: file.path)


def _is_header_predicate(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_predicate(predicate.child)
    is_supported = type(predicate) in (api.IsNull, api.IsNotNull, *_FILTER_OPERATORS)
    return (
        is_supported
        and len(predicate.attribute) == 1
        and predicate.attribute[0] in HEADER_COLUMNS
    )


def _evaluate_predicate(predicate: api.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a predicate with SQL three-valued logic: a comparison with a missing header returns None."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _header_value(predicate.attribute[0], headers)
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _header_value(column: str, headers: dict[str, str]) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


def _record_to_row(record: Record, path: str) -> dict:
    http_head, payload = record.http_head_and_payload()
    row = {column: _header_value(column, record.headers) for column in HEADER_COLUMNS}
    row.update(
        headers=record.headers,
        http_head=http_head,
        payload=payload,
        file=path,
        offset=record.offset,
    )
    return row


def _iter_batch_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()
