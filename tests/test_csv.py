"""Tests for CSV reading and ingestion. All malformed records here are synthetic."""

import pytest
from sendback.plans.ingestion.csv_exports import ingest_csv_folder
from sendback.plans.lines import read_raw_combined
from sendback.sources.schemas import KNOWN_LINES_SCHEMA
from sendback.sources.tables import read_csv, read_table, write_csv
from sendback.sources.versions import get_current_version_path
from tests.comparing import assert_same_rows
from tests.made_up import VALID_CSV_LINE

HEADER = ",".join(KNOWN_LINES_SCHEMA.names)


def make_csv_line(**overrides):
    return ",".join(
        (
            dict(zip(KNOWN_LINES_SCHEMA.names, VALID_CSV_LINE.split(","))) | overrides
        ).values()
    )


def test_ingestion_loads_valid_records_and_quarantines_malformed_ones(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "lines")
    exports_dir.mkdir()
    malformed = make_csv_line(order_date="soon")
    unlabelled = VALID_CSV_LINE.rpartition(",")[0]
    (exports_dir / "known_1.csv").write_text(
        "\r\n".join([HEADER, VALID_CSV_LINE, "", malformed])
    )
    (exports_dir / "unknown_1.csv").write_text(
        f"{HEADER}\n{unlabelled}\n{unlabelled}\n"
    )
    for _ in range(2):
        ingest_csv_folder(spark, str(exports_dir), output_dir)
    version_path = get_current_version_path(spark, output_dir)
    lines_df = read_raw_combined(spark, version_path).select(
        "known", "order_item_id", "returned"
    )
    assert_same_rows(lines_df.collect(), [(1, 7, 1), (0, 7, None), (0, 7, None)])
    quarantine_df = spark.read.parquet(f"{version_path}/quarantine.parquet")
    assert quarantine_df.collect() == [("known_1.csv", malformed, "bad_value")]


def test_csv_round_trips_regardless_of_column_order(spark, awkward, tmp_path):
    lines_df = read_table(spark, awkward, "known_lines").replace("", None)
    path = str(tmp_path / "lines.csv")
    write_csv(
        lines_df.selectExpr("'unused' AS remark", *reversed(lines_df.columns)), path
    )
    assert_same_rows(
        read_csv(spark, path, KNOWN_LINES_SCHEMA).collect(), lines_df.collect()
    )


def test_read_csv_rejects_missing_columns(spark, tmp_path):
    (tmp_path / "lines.csv").write_text(HEADER.replace("item_size", "size"))
    with pytest.raises(ValueError, match="item_size"):
        read_csv(spark, str(tmp_path / "lines.csv"), KNOWN_LINES_SCHEMA)


def test_read_csv_parses_nan_as_null_and_fails_on_malformed_records(spark, tmp_path):
    (tmp_path / "nan.csv").write_text(f"{HEADER}\n{make_csv_line(item_price='NaN')}\n")
    (tmp_path / "bad.csv").write_text(f"{HEADER}\n{make_csv_line(user_id='x')}\n")
    assert (
        read_csv(spark, str(tmp_path / "nan.csv"), KNOWN_LINES_SCHEMA)
        .first()
        .item_price
        is None
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), KNOWN_LINES_SCHEMA).collect()
