"""Read web archives (WARC 1.0 and 1.1) into DataFrames."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcart.functions import ColumnOrName, evaluate_once
from starcart.llm.tasks import SLICE_SIZE, prepare_workers

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})[ \t]*\r?$", re.I | re.M
)
_RAW_SCHEMA = pa.schema(
    [("file", pa.string()), ("record", pa.binary()), ("error", pa.string())]
)
_GZIP_MAGIC = b"\x1f\x8b"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file, record, error`` rows, one per raw record.

    Each file is read by one task and decompressed a record at a time. Spark cannot read files over
    2 GB. For a corrupt file, the records read so far are kept, followed by a row with ``error``.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _split_warc_files, "file string, record binary, error string"
    )


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse each binary ``record`` using column expressions, which are pruned when unused.

    From the WARC header: ``record_id, warc_type, target_uri, captured_at, profile,
    payload_digest``, and ``truncated`` if the record is flagged or shorter than declared. From an
    HTTP response in the block: ``http_status``, ``http_headers`` (``name, value`` in order) and
    the undecoded ``payload``. Any other block is returned as the payload. Missing or malformed
    values are null, and no rows are dropped.
    """
    record = F.col("record")
    header = F.col("head")
    block = F.col("block")
    with_header = _project_parse_step(raw_df, [record], head=_header_block(record))
    fields = _unfold_headers(F.make_valid_utf8(header.cast("string")))
    with_fields = _project_parse_step(
        with_header, [_message_body(record, header).alias("rest")], fields=fields
    )
    content_length = F.col("declared")
    with_length = _project_parse_step(
        with_fields,
        ["rest", "fields"],
        warc_type=F.lower(_header_field("WARC-Type")),
        declared=_header_field("Content-Length").try_cast("int"),
    )
    blocks = with_length.withColumn(
        "block", F.substring("rest", F.lit(1), content_length)
    ).drop("rest")
    is_http = F.substring(block, 1, 5) == F.lit(b"HTTP/")
    messages = _project_parse_step(
        blocks, blocks.columns, head=F.when(is_http, _header_block(block))
    )
    http_header = F.decode(header, "ISO-8859-1")
    is_incomplete = F.coalesce(F.length(block) < content_length, F.lit(True))
    return messages.select(
        _header_field("WARC-Record-ID").alias("record_id"),
        "warc_type",
        F.btrim(_header_field("WARC-Target-URI"), F.lit("<>")).alias("target_uri"),
        _header_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
        F.btrim(_header_field("WARC-Profile"), F.lit("<>")).alias("profile"),
        _header_field("WARC-Payload-Digest").alias("payload_digest"),
        (_header_field("WARC-Truncated").isNotNull() | is_incomplete).alias(
            "truncated"
        ),
        F.regexp_extract(http_header, r"^\S+ +(\d{3})\b", 1)
        .try_cast("int")
        .alias("http_status"),
        _parse_headers(_unfold_headers(http_header)).alias("http_headers"),
        F.coalesce(_message_body(block, header), block).alias("payload"),
    )


def _project_parse_step(
    df: DataFrame, keep_cols: Sequence[ColumnOrName], **new_cols: Column
) -> DataFrame:
    """Select ``keep_cols`` plus ``new_cols``, evaluated once for downstream filters and columns."""
    values = F.struct(*(value.alias(name) for name, value in new_cols.items()))
    return df.select(*keep_cols, evaluate_once(values))


def _header_block(message: Column) -> Column:
    """Return the header bytes, up to the line feed that precedes the first empty line."""
    before_crlf = F.substring_index(message.cast("string"), "\n\r\n", 1)
    return F.substring_index(F.concat(before_crlf, F.lit("\n\n")), "\n\n", 1).cast(
        "binary"
    )


def _message_body(message: Column, header: Column) -> Column:
    """Return the bytes after the empty line that terminates ``header``."""
    empty_line_pos = F.length(header) + 2
    has_carriage_return = F.substring(message, empty_line_pos, F.lit(1)) == F.lit(b"\r")
    return F.substr(message, empty_line_pos + 1 + has_carriage_return.cast("int"))


def _unfold_headers(header: Column) -> Column:
    return F.regexp_replace(F.replace(header, F.lit("\r")), r"\n[ \t]+", " ")


def _trim_whitespace(value: Column) -> Column:
    return F.btrim(value, F.lit(" \t"))


def _header_field(name: str) -> Column:
    values = F.regexp_extract_all("fields", F.lit(rf"(?id)\n{name}:(.*)"))
    return _trim_whitespace(F.get(values, 0))


def _parse_headers(header: Column) -> Column:
    def parse_header_line(line: Column) -> Column:
        value = F.substr(line, F.instr(line, ":") + 1)
        name = F.substring_index(line, ":", 1)
        return F.struct(
            _trim_whitespace(name).alias("name"), _trim_whitespace(value).alias("value")
        )

    return F.transform(
        F.regexp_extract_all(header, F.lit(r"(?d)\n([^\n:]+:.*)")), parse_header_line
    )


def _split_warc_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            try:
                for record in _iter_records(_open_stream(content.as_buffer())):
                    rows.append({"file": path, "record": record})
                    buffered_bytes += len(record)
                    if buffered_bytes >= SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(rows, _RAW_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                rows.append({"file": path, "error": str(error)})
            yield pa.RecordBatch.from_pylist(rows, _RAW_SCHEMA)


def _open_stream(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(pa.BufferReader(content))
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek().startswith(_GZIP_MAGIC)
        else stream
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    while line := stream.readline(SLICE_SIZE):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not start with a WARC version")
        header_lines = [line]
        while header_lines[-1].rstrip(b"\r\n"):
            header_lines.append(stream.readline(SLICE_SIZE))
        header = b"".join(header_lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise EOFError("the file ends inside a record")
        yield header + block
