"""Tests for the output files of the delivery and assessment jobs.

All deliveries, including the malformed ones, are synthetic test data.
"""

import pytest

from tests.compare import csv_rows, collect_tuples
from tests.rows import as_text, day, line, option, write_source
from tillhouse.assessment import dates, keys, prices, profile
from tillhouse.deliveries.intake import take_in_extracts, take_in_files
from tillhouse.deliveries.inventory import source_file_inventory
from tillhouse.deliveries.load_files import load_file_preparation
from tillhouse.deliveries.reading import csv_extract_read
from tillhouse.deliveries.table_load import source_table_load
from tillhouse.sources.schemas import ORDER_ITEM_OPTIONS, ORDER_ITEMS, SOURCE_TABLES

RECORDS = {
    "order_items": as_text(line("007")),
    "order_item_options": as_text(option("007")),
    "date_dim": as_text(day()),
}

HEADER = "ITEM_NAME,Is_Loyalty,CREATION_TIME_UTC,Note"
FILES = {
    "good": f'{HEADER}\n" Café, ""to go""", true ,2024-01-01T00:30:00.9999+01:00,rush',
    "bad-flag": f"{HEADER}\nTea,TRUE,2024-01-01T00:00:00\nTea,1,2024-01-01T00:00:00",
    "bad-time": f"{HEADER}\nTea,TRUE,yesterday",
    "blank": "\n",
    "open-quote": f'{HEADER}\n"Tea',
    "twice": "note,NOTE",
    "overlong": "note\na,b",
}


@pytest.fixture
def delivery(tmp_path):
    files = [
        {"file_name": name, "source_table": "order_items", "content": content}
        for name, content in FILES.items()
    ]
    return write_source(tmp_path / "source", extract_files=files)


@pytest.fixture
def csv_dir(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    for table, row in RECORDS.items():
        record = ",".join(value or "" for value in row.values())
        (folder / f"{table}.csv").write_text(f"{','.join(row).upper()}\n{record}\n")
    return str(folder)


def test_extract_ingestion_preserves_all_values(spark, csv_dir, tmp_path):
    output_dir = str(tmp_path / "taken")
    assert {
        row.row_count for row in take_in_extracts(spark, csv_dir, output_dir).collect()
    } == {1}
    extracts = {f"extract_{table}": [row] for table, row in RECORDS.items()}
    expected_df = profile.table_fingerprint(
        spark, write_source(tmp_path / "expected", **extracts)
    )
    assert collect_tuples(
        profile.table_fingerprint(spark, output_dir)
    ) == collect_tuples(expected_df)


def test_file_ingestion_records_source_table_and_expected_row_count(
    spark, csv_dir, tmp_path
):
    manifest = tmp_path / "manifest.csv"
    output_dir = str(tmp_path / "taken")
    manifest.write_text(
        "file_name,expected_rows\norder_items.csv,1\ndate_dim.csv,365\nlost.csv,9"
    )
    take_in_files(spark, csv_dir, output_dir, str(manifest))
    assert sorted(collect_tuples(load_file_preparation(spark, output_dir))) == [
        ("date_dim.csv", "date_dim", "WRONG_ROW_COUNT", 0),
        ("lost.csv", "unknown", "UNREADABLE", 0),
        ("order_item_options.csv", "order_item_options", "READY", 1),
        ("order_items.csv", "order_items", "READY", 1),
    ]


def test_unreadable_files_are_reported_with_a_reason(spark, delivery, tmp_path):
    assert csv_extract_read(spark, delivery, str(tmp_path)).count() == 4
    assert {
        row["file_name"]: row["reason"]
        for row in csv_rows(tmp_path / "unreadable_files")
    } == {
        "blank": "NO_HEADER",
        "open-quote": "BROKEN_QUOTING",
        "twice": "COLUMN_NAMED_TWICE",
        "overlong": "TOO_MANY_FIELDS",
    }


def test_only_fully_valid_files_are_copied_and_rejections_are_reported(
    spark, delivery, tmp_path
):
    load_file_preparation(spark, delivery, str(tmp_path))
    (bundle,) = (tmp_path / "order_items").glob("bundle=*")
    (record,) = csv_rows(bundle)
    assert list(record) == [*ORDER_ITEMS, "note"]
    assert record["item_name"] == ' Café, "to go"'
    assert (record["is_loyalty"], record["creation_time_utc"]) == (
        "1",
        "2023-12-31 23:30:00.999",
    )
    assert (record["note"], record["user_id"]) == ("rush", "")

    rejects = {row["file_name"]: row for row in csv_rows(tmp_path / "refused_files")}
    assert rejects.keys() == FILES.keys() - {"good"}
    assert (rejects["bad-flag"]["column_name"], rejects["bad-flag"]["value"]) == (
        "is_loyalty",
        "1",
    )
    assert rejects["bad-time"]["value"] == "yesterday"


def make_delivered_file(name, table, *records):
    lines = [
        ",".join(records[0]),
        *(",".join(value or "" for value in r.values()) for r in records),
    ]
    return {"file_name": name, "source_table": table, "content": "\n".join(lines)}


def test_load_files_have_column_headers_and_bundle_multiple_deliveries(spark, tmp_path):
    option_files = [
        make_delivered_file(str(n), "order_item_options", as_text(option(str(n))))
        for n in range(80)
    ]
    other_files = [
        make_delivered_file("regions", "regions", {"ID": "007", "Name": " North"}),
        make_delivered_file("notes", "notes", {"Text": '""'}, {"Text": "#1"}),
    ]
    source_dir = write_source(
        tmp_path / "source", extract_files=option_files + other_files
    )
    prepared = load_file_preparation(spark, source_dir, str(tmp_path)).collect()
    assert sum(row.rows_written for row in prepared) == 83
    assert sorted(
        map(csv_rows, (tmp_path / "other_tables").glob("bundle=*")), key=len
    ) == [
        [{"id": "007", "name": " North"}],
        [{"text": ""}, {"text": "#1"}],
    ]
    table_dir = tmp_path / "order_item_options"
    assert len(list(table_dir.rglob("*.csv"))) <= spark.sparkContext.defaultParallelism
    for entry in csv_rows(tmp_path / "manifest"):
        if entry["source_table"] == "order_item_options":
            record = csv_rows(table_dir / f"bundle={entry['bundle']}")[
                int(entry["lines_before"])
            ]
            assert record == as_text(option(entry["file_name"]))
            assert list(record) == list(ORDER_ITEM_OPTIONS)


def test_table_load_accounts_for_every_record_and_overwrites_previous_load(
    spark, tmp_path
):
    cases = [{}, {"currency": None}, {"item_quantity": "two"}, {"currency": "🙂🙂"}]
    date_rows = [
        as_text(day(), week="256"),
        as_text(day(), year=" 1999 "),
        as_text(day()),
    ]
    files = [
        make_delivered_file(
            "lines",
            "order_items",
            *(as_text(line(" a "), **overrides) for overrides in cases),
        ),
        make_delivered_file("b", "date_dim", as_text(day())),
        make_delivered_file("B", "date_dim", *date_rows),
    ]
    source_dir = write_source(tmp_path / "source", extract_files=files)
    output_dir = tmp_path / "loaded"
    source_table_load(spark, source_dir, str(output_dir))
    assert sorted(
        collect_tuples(source_table_load(spark, source_dir, str(output_dir)))
    ) == [
        ("date_dim", "DOES_NOT_FIT", 1, None),
        ("date_dim", "DUPLICATE_KEY", 2, None),
        ("date_dim", "LOADED", 1, None),
        ("order_items", "BAD_NUMBER", 1, None),
        ("order_items", "DOES_NOT_FIT", 1, None),
        ("order_items", "LOADED", 1, 10),
        ("order_items", "MISSING_VALUE", 1, None),
    ]
    expected = {"order_items": [line(" a ")], "date_dim": [day(year=1999)]}
    for table, columns in SOURCE_TABLES.items():
        loaded_df = spark.read.parquet(str(output_dir / f"{table}.parquet"))
        assert loaded_df.dtypes == list(columns.items())
        assert [row.asDict() for row in loaded_df.collect()] == expected.get(table, [])
    rejects = csv_rows(output_dir / "refused_records" / "date_dim")
    assert sorted(row["file_name"] + row["record_no"] for row in rejects) == [
        "B1",
        "B3",
        "b1",
    ]


@pytest.mark.parametrize(
    "job",
    [
        source_file_inventory,
        profile.source_column_profile,
        keys.source_key_checks,
        keys.source_relationship_checks,
        keys.source_exception_summary,
        dates.source_date_ranges,
        dates.source_date_coverage,
        prices.price_quantity_comparison,
        prices.revenue_logic_summary,
    ],
    ids=lambda job: job.__name__,
)
def test_assessment_is_saved_as_csv_with_header(spark, awkward_dir, tmp_path, job):
    result_df = job(spark, awkward_dir, str(tmp_path))
    (report_dir,) = tmp_path.iterdir()
    saved_rows = csv_rows(report_dir)
    assert (list(saved_rows[0]), len(saved_rows)) == (
        result_df.columns,
        result_df.count(),
    )
