import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealcast.llm import jobs, jobs_sql, warc
from dealcast.sources.scratch import create_small_table
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.llm.sql import query_sorted_rows

# Synthetic test data, including the URLs and payloads that imitate WARC headers.
PAGES = [
    (7, "http://a.example/1", "é" * 50),
    (3, "http://a.example/2", "é" * 50),
    (4, None, "x" * 99),
    (5, "http://a.example/\r\nWARC-Type: revisit", "x" * 99),
    (6, "", None),
    (-8, "http://a.example/é", ""),
    (9, "http://a.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"),
    (10, "http://a.example/long", generate_text(0, 200_000)),
    *(
        (page_id, "http://hot.example/", generate_text(1, 50))
        for page_id in range(100, 400)
    ),
]


def pages(spark, rows):
    return with_clashing_columns(
        create_small_table(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )


def sorted_records(records):
    return sorted(records.select("headers", "payload").collect())


@pytest.mark.parametrize("rows", [PAGES, []], ids=["odd", "empty"])
def test_job_matches_reference_sql(spark, as_if_large, tmp_path, rows):
    pq.write_table(pages(spark, rows).toArrow(), tmp_path / "pages.parquet")
    expected = query_sorted_rows(jobs_sql.ARCHIVED_PAGES, str(tmp_path), "pages")
    assert sorted(jobs.archived_pages(spark, str(tmp_path)).collect()) == expected


def test_archive_deduplicates_payloads_and_round_trips_records(spark, tmp_path):
    records = warc.build_warc_records(
        pages(spark, [*PAGES, PAGES[0], (None, "http://a.example/", "no id")])
    )
    archive = warc.WarcArchive(spark, str(tmp_path))
    archive.write(records)
    assert sorted_records(archive.read()) == sorted_records(records)
    assert records.count() == len(PAGES)
    payloads = {(page[2] or "").encode() for page in PAGES}
    assert sorted(archive.payloads().collect()) == sorted(
        (hashlib.sha256(data).hexdigest(), data) for data in payloads
    )


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_through_files(spark, tmp_path, compress):
    records = warc.build_warc_records(pages(spark, PAGES))
    warc.write_warc_files(
        records, str(tmp_path / "files"), records_per_file=50, compress=compress
    )
    assert sorted_records(
        warc.read_warc_files(spark, str(tmp_path / "files"))
    ) == sorted_records(records)


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Odd: \xff\r\ncontent-length: 256\r\n\r\n"
    record += bytes(range(256)) + warc.BLANK_LINE
    (tmp_path / "in.warc.gz").write_bytes(gzip.compress(record) * 2)
    archive = warc.WarcArchive(spark, str(tmp_path / "archive"))
    archive.write(warc.read_warc_files(spark, str(tmp_path / "in.warc.gz")))
    warc.write_warc_files(archive.read(), str(tmp_path / "out"), compress=False)
    assert (
        b"".join(part.read_bytes() for part in (tmp_path / "out").glob("part-*"))
        == record * 2
    )
    assert archive.payloads().count() == 1

    (tmp_path / "cut.warc").write_bytes(record[:-30])
    with pytest.raises(Exception, match="truncated"):
        warc.read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_revisit_records_resolve_payloads_by_computed_sha1(
    spark, as_if_large, tmp_path
):
    def build_headers(record_type, payload, encode=base64.b32encode):
        digest = encode(hashlib.sha1(payload).digest())
        return b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Payload-Digest: sha1:%s\r\n\r\n" % (
            record_type,
            digest,
        )

    payloads = [b"page %d" % i for i in range(40)]
    expected = [
        (build_headers(b"response", payload), payload, payload) for payload in payloads
    ]
    expected += [
        (build_headers(b"revisit", payload), b"", payload) for payload in payloads * 2
    ]
    expected += [
        (build_headers(b"revisit", payloads[0], base64.b16encode), b"", payloads[0])
    ]
    # Synthetic response whose declared digest does not match its payload.
    expected += [
        (build_headers(b"response", b"lost"), b"forged", b"forged"),
        (build_headers(b"revisit", b"lost"), b"", None),
    ]
    records = create_small_table(
        spark,
        [*(row[:2] for row in expected), (None, None)],
        "headers binary, payload binary",
    )
    archive = warc.WarcArchive(spark, str(tmp_path))
    archive.write(with_clashing_columns(records))
    assert sorted(archive.read().drop("digest").collect()) == sorted(
        [*expected, (b"", b"", b"")]
    )


def test_digests_are_verified_on_write_and_read(spark, tmp_path, monkeypatch):
    records = warc.build_warc_records(pages(spark, PAGES[:1]))
    archive = warc.WarcArchive(spark, str(tmp_path))
    with pytest.raises(Exception, match="does not have its digest"):
        archive.write(records.withColumn("payload", F.lit(b"changed")))
    assert not archive.folder.exists()

    archive.write(records)
    corrupted_df = spark.createDataFrame(
        pa.table(
            {"digest": [archive.payloads().first().digest], "payload": [b"changed"]}
        )
    )
    monkeypatch.setattr(archive, "payloads", lambda: corrupted_df)
    with pytest.raises(Exception, match="no intact payload"):
        archive.read().collect()
