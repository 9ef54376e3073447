"""Write web pages to WARC archives with payload deduplication, and read the archives back.

Tasks stream files through Arrow file systems, so the directory can be on a shared disk, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbtide.llm.runtime import CHUNK_BYTES, configure_session, store
from ebbtide.llm.warc_format import (
    CorruptArchiveError,
    decode_record,
    compute_digest,
    encode_record,
    iter_gzip_members,
    parse_digest,
)
from ebbtide.operators.frames import union_by_name
from ebbtide.operators.skew import skew_aware_join
from ebbtide.sources.folders import locate

WARC_SUFFIX = ".warc.gz"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
RECORD_SCHEMA = """
    file string, offset long, length long, headers map<string, string>, payload binary, payload_digest string,
    damage string
"""


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    compression_level: int = 4,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to a new directory, and return each file's `path`.

    Among pages with identical payloads of at least `min_revisit_bytes`, the largest id is written as a response
    and the rest as revisits of it. Null ids sort lowest, and rows that tie for the largest id are all responses.
    HTML is never truncated, and null HTML is stored as an empty payload; a null id or URL is omitted from the
    header. Other columns are ignored, and empty input produces an empty directory.

    Tasks write to uniquely named hidden files. Only files from task attempts that Spark accepted are then
    committed by renaming, so failed or retried tasks never produce duplicate records.

    Raises:
        FileExistsError: The output directory already exists.
    """
    file_system, fs_path = locate(configure_session(pages.sparkSession), output_dir)
    if file_system.exists(fs_path):
        raise FileExistsError(f"{output_dir} exists already")
    file_system.mkdirs(fs_path)
    output_dir = file_system.makeQualified(fs_path).toString()
    warc_date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(page, warc_date, compression_level)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_member in members:
            file_name = _write_temp_file(
                chain([first_member], members), output_dir, file_bytes
            )
            yield pa.record_batch({"name": [file_name]})

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "path": [
                        _commit_file(output_dir, file_name)
                        for file_name in batch["name"].to_pylist()
                    ]
                }
            )

    staged_files = store(
        _mark_revisits(pages, min_revisit_bytes).mapInArrow(write_files, "name string")
    )
    return store(staged_files.mapInArrow(commit_files, "path string"))


def read_warc(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Read the `.warc.gz` files at `path` into one row per record. Each file is read sequentially by a single task.

    Each row has the `file`, the `offset` and `length` of the gzip member, `headers` keyed by lowercase name, the
    `payload` and the hex `payload_digest`. If `strict`, a record with invalid framing or a bad digest fails the job.
    Otherwise it produces a row with the error in `damage`; a corrupt gzip member also stops reading of that file.
    """
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["path"].to_pylist()):
            for row in _read_file(file, max_record_bytes):
                if strict and "damage" in row:
                    raise CorruptArchiveError(
                        f"{file} at byte {row['offset']}: {row['damage']}"
                    )
                rows.append(row)
                buffered_bytes += 1024 + len(row.get("payload", b""))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = configure_session(spark).read.load(
        path, "binaryFile", pathGlobFilter=f"*{WARC_SUFFIX}", recursiveFileLookup=True
    )
    return files.select("path").mapInArrow(read_files, schema)


def index_pages(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit in the `records` from `read_warc`, excluding payloads.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`, `file` and `offset`.
    A revisit gets its size and `refers_to` (a page id) from its response; both are null if the response is missing.
    """
    headers = F.col("headers")
    index = store(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            headers["warc-type"].alias("record_type"),
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
            headers["warc-target-uri"].alias("url"),
            "file",
            "offset",
        )
    )
    responses = index.where("record_type = 'response'")
    originals = responses.groupBy("response_id").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    revisits = skew_aware_join(
        index.where("record_type = 'revisit'").drop("payload_bytes"),
        originals,
        ["response_id"],
    )
    return union_by_name([responses, revisits]).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "file",
        "offset",
    )


def _mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's `page_id`, `url` and `payload`, plus the id of the `original` page for revisits.

    Duplicates are matched by digest. The join key for full pages includes the id, so frequent payloads cause no skew.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    candidates = store(
        hashed_pages.where(F.length("payload") >= min_bytes)
        .select("page_id", "content")
        .distinct()
    )
    matched_candidates = skew_aware_join(
        candidates,
        candidates.groupBy("content").agg(F.max("page_id").alias("original")),
        ["content"],
        "inner",
    )
    revisits = matched_candidates.where(~F.col("page_id").eqNullSafe(F.col("original")))
    join_key = F.struct("page_id", "content").alias("page")
    marked_pages = hashed_pages.select("*", join_key).join(
        store(revisits.select(join_key, "original")), "page", "left"
    )
    return marked_pages.select("page_id", "url", "payload", "original")


def _encode_page_record(page: dict, warc_date: str, compression_level: int) -> bytes:
    digest = compute_digest(page["payload"])
    is_revisit = page["original"] is not None

    def make_record_id(page_id: int | None) -> str:
        return (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date}/{page_id}/{digest}').urn}>"
        )

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"] and quote(page["url"], safe=punctuation),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers,
        HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
        compression_level,
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow file system and path."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_temp_file(members: Iterable[bytes], output_dir: str, file_bytes: int) -> str:
    """Write `members` to a new hidden file until it reaches `file_bytes`, and return the name to commit it under."""
    file_name = f"part-{uuid.uuid4().hex}{WARC_SUFFIX}"
    file_system, fs_path = _resolve_filesystem(output_dir)
    with file_system.open_output_stream(
        f"{fs_path}/.{file_name}", compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        for member in members:
            file.write(member)
            if file.tell() >= file_bytes:
                break
    return file_name


def _commit_file(output_dir: str, file_name: str) -> str:
    file_system, fs_path = _resolve_filesystem(output_dir)
    if file_system.get_file_info(f"{fs_path}/{file_name}").type == FileType.NotFound:
        file_system.move(f"{fs_path}/.{file_name}", f"{fs_path}/{file_name}")
    return f"{output_dir}/{file_name}"


def _read_file(path: str, max_record_bytes: int) -> Iterator[dict]:
    file_system, fs_path = _resolve_filesystem(path)
    offset = 0
    with file_system.open_input_stream(fs_path, compression=None) as stream:
        try:
            for length, member in iter_gzip_members(stream, max_record_bytes):
                yield {
                    "file": path,
                    "offset": offset,
                    "length": length,
                    **_parse_member(member),
                }
                offset += length
        except CorruptArchiveError as error:
            yield {"file": path, "offset": offset, "damage": str(error)}


def _parse_member(member: bytes) -> dict:
    try:
        headers, payload = decode_record(member)
        digest = headers.get("warc-payload-digest")
        return {
            "headers": headers,
            "payload": payload,
            "payload_digest": digest and parse_digest(digest)[1].hex(),
        }
    except CorruptArchiveError as error:
        return {"damage": str(error)}
