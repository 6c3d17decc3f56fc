import csv
import gzip
import itertools
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from dealcast import cli
from dealcast.plans import ingest
from dealcast.plans.csv_import import import_files
from dealcast.sources.csv_files import read_csv, write_csv
from dealcast.sources.csv_records import parse_records
from dealcast.sources.tables import Tables
from dealcast.sources.workspace import Workspace
from tests import market
from tests.compare import assert_rows

# Synthetic test data: every string of length 1-3 built from "a" and CSV special characters.
EDGE_CASE_STRINGS = [
    "".join(chars)
    for length in (1, 2, 3)
    for chars in itertools.product('a",\\\n\r\t #', repeat=length)
]


@pytest.mark.parametrize("sep", [",", "\t"])
def test_special_characters_round_trip_in_any_position(spark, tmp_path, sep):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_STRINGS)]
    df = spark.createDataFrame(rows, "first string, id int, last string").repartition(3)
    write_csv(df, f"{tmp_path}/out", sep)
    assert_rows(read_csv(spark, f"{tmp_path}/out", df.schema, sep=sep), rows)
    assert_rows(
        read_csv(spark, f"{tmp_path}/out", df.schema, sep=sep, columns=["id"]),
        df.select("id"),
    )


def test_output_is_readable_by_stdlib_csv(spark, tmp_path):
    write_csv(
        spark.createDataFrame(
            list(enumerate(EDGE_CASE_STRINGS)), "id int, text string"
        ).coalesce(1),
        f"{tmp_path}/out",
    )
    with next(tmp_path.glob("out/*.csv")).open(newline="") as file:
        assert [row["text"] for row in csv.DictReader(file)] == EDGE_CASE_STRINGS


def test_read_fails_on_header_schema_mismatch(spark, tmp_path):
    (tmp_path / "a.csv").write_text("b,a\n1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_quoted_fields_parse_to_original_text(spark):
    records_df = spark.createDataFrame(
        [
            (text, '"{}",7'.format(text.replace('"', '""')))
            for text in EDGE_CASE_STRINGS
        ],
        "text string, line string",
    )
    parsed_df = parse_records(
        records_df, "line", StructType.fromDDL("field string, n int")
    )
    assert_rows(
        parsed_df.select("text", "field", "n", "problem"),
        [(text, text, 7, None) for text in EDGE_CASE_STRINGS],
    )


def test_parse_records_reports_rejection_reasons(spark):
    # Intentionally malformed test data.
    expected_reasons = {
        "": "empty",
        "field,n": "header",
        'a"b,1': "bad quoting",
        "a": "wrong number of fields",
        "a,x": "bad n",
        "NA,": None,
    }
    records_df = spark.createDataFrame(
        [(line,) for line in expected_reasons], "line string"
    )
    assert (
        dict(
            parse_records(records_df, "line", StructType.fromDDL("field string, n int"))
            .select("line", "problem")
            .collect()
        )
        == expected_reasons
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [(ingest.ingest_listing_csv, "ads"), (ingest.ingest_period_csv, "periods")],
)
def test_every_record_is_loaded_or_quarantined_exactly_once(spark, tmp_path, job, feed):
    records = market.generate_messy_tables()["csv_records"]
    output_dir = str(tmp_path / "out")
    for batch in (records[::2], records, records):
        job(
            spark,
            market.write_tables(tmp_path / "in", {"csv_records": batch}),
            output_dir,
        )
    loaded_df, rejected_df = (
        Workspace(spark, output_dir).table(f"{name}_{feed}").read()
        for name in ("ingested", "quarantined")
    )
    expected = [(record["record_no"],) for record in records if record["feed"] == feed]
    assert_rows(
        loaded_df.select("record_no").union(rejected_df.select("record_no")), expected
    )
    assert rejected_df.count() == rejected_df.dropna().count() > 0


def test_named_table_is_reloaded_only_when_input_changes(spark, tmp_path):
    ads = market.generate_messy_tables()["ads_train"]
    output_dir = str(tmp_path / "out")
    query = "SELECT count(*) FROM labelled_ads"
    for n_rows, version in ((10, 1), (20, 2)):
        data_dir = market.write_tables(tmp_path / "in", {"ads_train": ads[:n_rows]})
        for _ in range(2):
            assert (
                ingest.load_and_query_listings(
                    spark, data_dir, output_dir, query=query
                ).first()[0]
                == n_rows
            )
        assert (
            Workspace(spark, output_dir).table("labelled_ads").latest().version
            == version
        )


def test_import_maps_columns_by_header_and_numbers_rows_in_order(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/1.csv").write_bytes(
        b'note,activation_date,item_id,title\r\nx,2017-03-01,007,"two\nlines"\r\n'
    )
    (tmp_path / "csv/2.csv").write_bytes(
        b"note,activation_date,item_id,title\r\ny,,b,a longer file\r\nz,,a,with two ads\r\n"
    )
    cli.main(
        [
            "import-csv",
            "ads_test_active",
            str(tmp_path / "csv"),
            "--data",
            str(tmp_path),
        ]
    )
    ads_df = (
        Tables(spark, str(tmp_path))
        .read("ads_test_active")
        .select("line_no", "item_id", "activation_date", "title", "price")
    )
    expected = [
        (0, "007", date(2017, 3, 1), "two\nlines"),
        (1, "b", None, "a longer file"),
        (2, "a", None, "with two ads"),
    ]
    assert_rows(ads_df, [(*row, None) for row in expected])


def test_line_separator_is_detected_from_header(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_STRINGS)]
    with (tmp_path / "a.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\r\n").writerows(
            [("first", "id", "last"), *rows]
        )
    assert_rows(
        read_csv(spark, str(tmp_path), "first string, id int, last string"), rows
    )
    assert_rows(read_csv(spark, str(tmp_path)), rows)


def test_import_is_idempotent_and_quarantines_invalid_records(spark, tmp_path):
    (input_dir := tmp_path / "csv in").mkdir()
    workspace = Workspace(spark, str(tmp_path / "out"))
    schema = StructType.fromDDL("id string, price double, note string")
    # Intentionally malformed test data.
    (input_dir / "a.csv").write_bytes(
        b'\xef\xbb\xbfid,price\r\n007,NA\r\nb,1.5E3\r\nc,?\r\n"NA",1\r\nd\r\ne,1,2\r\n'
    )
    import_files(workspace, "ads", str(input_dir), schema, ["id"])
    (input_dir / "b.csv.gz").write_bytes(gzip.compress(b"note,price\nx,1\n"))
    with pytest.raises(
        ValueError, match=r"b.csv.gz lacks the required columns \['id'\]"
    ):
        import_files(workspace, "ads", str(input_dir), schema, ["id"])

    (input_dir / "b.csv.gz").write_bytes(
        gzip.compress(b'note,other,id\n" two\r\nlines",x,f\n')
    )
    for _ in range(2):
        loaded_df, rejected_df = import_files(
            workspace, "ads", str(input_dir), schema, ["id"]
        )
    assert_rows(
        loaded_df,
        [("007", None, None), ("b", 1500.0, None), ("f", None, " two\r\nlines")],
    )
    expected = [
        ("c", "malformed"),
        (None, "incomplete"),
        ("d", "malformed"),
        ("e", "malformed"),
    ]
    assert_rows(rejected_df.select("id", "status"), expected)
    assert rejected_df.filter("id = 'c'").first().fields == ["c", "?"]
