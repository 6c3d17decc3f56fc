"""A content-addressed web archive that stores each payload once, keyed by SHA-256, separately from the record headers.

A records DataFrame has two binary columns. ``headers`` holds the raw bytes before the payload: the WARC header and,
for an HTTP message, the HTTP header. ``payload`` holds the rest of the block. Records are built from pages or read
from WARC files, written to a :class:`WarcArchive`, and reconstructed by joining on the digest.
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.llm.batches import CHUNK_BYTES, encode_utf8
from dealcast.llm.tables import deduplicate_by_key
from dealcast.operators.joins import lookup_join
from dealcast.sources.scratch import materialize, working_tables
from dealcast.sources.versions import VersionedFolder

# Constants defined by the WARC 1.1 specification.
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

# The RFC 4648 Base32 alphabet and the corresponding radix-32 digits.
_BASE32 = "abcdefghijklmnopqrstuvwxyz234567"
_RADIX_32 = "0123456789abcdefghijklmnopqrstuv"
_HEADERS_SCHEMA = "headers binary, digest string, borrows boolean, sha1 string"


def extract_header_field(name: str, headers: Column | str = "headers") -> Column:
    """Return the value of a WARC header field, or null if it is missing."""
    warc_header = F.substring_index(
        F.coalesce(headers).cast("string"), BLANK_LINE.decode(), 1
    )
    return F.nullif(
        F.regexp_extract(
            warc_header, rf"\r\n(?i:{re.escape(name)}):[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def extract_page_id(record_id: Column) -> Column:
    """Parse the ``page_id`` from a record id generated by :func:`build_warc_records`. Other ids yield null."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _build_record_id(id_column: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(id_column).cast("string"), F.lit(">"))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``page_id`` and ``refers_to`` for pages that duplicate an earlier payload. Only digests are shuffled."""
    with working_tables(pages.sparkSession) as store:
        large_pages = pages.filter(F.length("payload") >= min_bytes)
        digests = store(
            large_pages.select(
                "page_id", F.unhex(F.sha2("payload", 256)).alias("digest")
            )
        )
        originals = digests.groupBy("digest").agg(
            F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
        )
        duplicates = lookup_join(
            digests,
            originals.filter(F.col("copies") > 1),
            "digest",
            "inner",
            frequency="copies",
        )
        return materialize(
            duplicates.filter(F.col("page_id") != F.col("refers_to")).select(
                "page_id", "refers_to"
            )
        )


def build_warc_records(
    pages: DataFrame, fetched_at: datetime = UNKNOWN_DATE, min_revisit_bytes: int = 100
) -> DataFrame:
    """Build one WARC record per page in ``pages`` (``page_id, url, html``), with the UTF-8 html as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` gets a response
    record and the rest get revisit records; smaller payloads always get a response. Null html is treated as empty, a
    null url omits the target URI, and line breaks in urls are percent-encoded. Rows with a null ``page_id`` are
    dropped, and duplicate ids keep the maximum html value. Other columns are ignored; empty input yields no records.
    """
    pages = deduplicate_by_key(
        pages.select("page_id", "url", encode_utf8("html").alias("payload")),
        "page_id",
        "payload",
    )
    joined = pages.join(_find_revisits(pages, min_revisit_bytes), "page_id", "left")
    is_revisit = F.col("refers_to").isNotNull()
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.length("payload"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page_id"),
        "WARC-Date": F.lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.replace(
            F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.sha2("payload", 256)),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": _build_record_id("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return joined.select(
        F.concat(_build_header("WARC/1.1", warc_fields), http_header).alias("headers"),
        body.alias("payload"),
    )


def _with_declared_digests(records: DataFrame) -> DataFrame:
    """Parse the declared payload digest into hex ``sha256`` and ``sha1`` columns. SHA-1 is usually Base32-encoded."""

    def extract_digest(pattern: str) -> Column:
        return F.nullif(F.regexp_extract("declared", pattern, 1), F.lit(""))

    digits = F.translate(extract_digest("^sha-?1:([a-z2-7]{32})$"), _BASE32, _RADIX_32)
    hex_chunks = [
        F.lpad(F.conv(digits.substr(start, 8), 32, 16), 10, "0")
        for start in range(1, 33, 8)
    ]
    sha1 = F.coalesce(
        extract_digest("^sha-?1:([0-9a-f]{40})$"), F.lower(F.concat(*hex_chunks))
    )
    with_declared = records.withColumn(
        "declared", F.lower(F.trim(extract_header_field("WARC-Payload-Digest")))
    )
    return with_declared.withColumns(
        {"sha256": extract_digest("^sha-?256:([0-9a-f]{64})$"), "sha1": sha1}
    )


class WarcArchive:
    """Two Parquet tables committed together: ``headers`` (one row per record) and ``payloads`` (one per digest)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)

    def write(self, records: DataFrame) -> None:
        """Overwrite the archive with ``records``. Fails if a payload does not match its declared hex SHA-256 digest.

        An empty revisit record is keyed by its declared digest so that its payload can be resolved on read. That digest
        may be a SHA-1, which most crawlers use. Null headers and payloads are treated as empty, duplicate records are
        retained, and other columns are ignored.
        """
        records = records.select(
            *(
                F.coalesce(name, F.lit(b"")).alias(name)
                for name in ("headers", "payload")
            )
        )
        is_revisit = extract_header_field("WARC-Type").eqNullSafe("revisit")
        is_reference = (
            (F.length("payload") == 0)
            & F.coalesce("sha256", "sha1").isNotNull()
            & is_revisit
        )
        actual_digest = F.sha2("payload", 256)
        mismatch_error = F.raise_error(
            F.concat(F.lit("a record's payload does not have its digest "), "sha256")
        )
        digest = (
            F.when(is_reference, F.col("sha256"))
            .when(actual_digest != F.col("sha256"), mismatch_error)
            .otherwise(actual_digest)
        )
        sha1 = F.when(is_reference, F.col("sha1")).when(
            F.isnotnull("sha1"), F.sha1("payload")
        )
        lookup_columns = [
            digest.alias("digest"),
            is_reference.alias("borrows"),
            sha1.alias("sha1"),
        ]
        headers = _with_declared_digests(records).select("headers", *lookup_columns)
        # Deduplicate on the payload bytes as well as the digest, so a hash collision cannot merge different payloads.
        payloads = records.select(actual_digest.alias("digest"), "payload").distinct()

        def write_tables(path: str) -> None:
            with working_tables(self.spark):
                headers.write.parquet(f"{path}/headers", compression="zstd")
                payloads.write.parquet(f"{path}/payloads", compression="zstd")

        self.folder.publish(write_tables)

    def payloads(self) -> DataFrame:
        """Read the payloads table (``digest, payload``)."""
        return self.spark.read.parquet(f"{self.folder.location()}/payloads")

    def read(self) -> DataFrame:
        """Read the records as written, plus ``content`` (the full payload, even for revisits) and its ``digest``.

        Every payload is verified against its digest; a corrupt or missing one fails the job. ``content`` is null if a
        revisit refers to a payload that was never archived, or to a SHA-1 shared by different payloads.
        """
        joined = lookup_join(self._headers(), self.payloads(), "digest")
        is_valid = F.coalesce(F.sha2("payload", 256) == F.col("digest"), "borrows")
        integrity_error = F.raise_error(
            F.concat(F.lit("the archive has no intact payload for "), "digest")
        )
        verified = joined.withColumn(
            "content", F.when(is_valid, F.col("payload")).otherwise(integrity_error)
        )
        payload = F.when(F.col("borrows"), F.lit(b"")).otherwise(F.col("content"))
        return verified.select("headers", payload.alias("payload"), "content", "digest")

    def _headers(self) -> DataFrame:
        """Read the headers table, resolving SHA-1 references in revisits to the matching payload's ``digest``."""
        headers = self.spark.read.schema(_HEADERS_SCHEMA).parquet(
            f"{self.folder.location()}/headers"
        )
        unique_digest = F.when(
            F.min("digest") == F.max("digest"), F.min("digest")
        ).alias("resolved")
        sha1_lookup = (
            headers.filter(F.isnotnull("sha1") & ~F.col("borrows"))
            .groupBy("sha1")
            .agg(unique_digest)
        )
        return lookup_join(headers, sha1_lookup, "sha1").withColumn(
            "digest", F.coalesce("digest", "resolved")
        )


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000, compress: bool = True
) -> None:
    """Write standard WARC files to the new directory ``path``, using Spark's part-file naming."""
    serialized = records.select(
        F.concat("headers", F.coalesce("payload", F.lit(b""))).cast("string")
    )
    writer = serialized.write.option("maxRecordsPerFile", records_per_file)
    writer.text(
        path, compression="gzip" if compress else "none", lineSep=BLANK_LINE.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. Tasks load one file at a time; a truncated file fails the job."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_warc_batches, "headers binary, payload binary")


def _parse_warc_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"], strict=True
        ):
            for headers, payload in _parse_warc_file(path, content.as_py()):
                records.append({"headers": headers, "payload": payload})
                buffered_bytes += len(headers) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _parse_warc_file(path: str, content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream = (
        gzip.GzipFile(fileobj=io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?im)^content-length:\s*(\d+)", header)
        if not (header.startswith(b"WARC/") and length_match):
            raise ValueError(f"{path}: not a WARC record: {header[:60]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"{path}: a record is truncated")
        payload_offset = 0
        if re.search(rb"(?im)^content-type:\s*application/http", header):
            payload_offset = (
                block.index(BLANK_LINE) + len(BLANK_LINE)
                if BLANK_LINE in block
                else len(block)
            )
        yield header + block[:payload_offset], block[payload_offset:]
