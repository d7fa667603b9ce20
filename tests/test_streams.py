"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

import csv
import random
import time
from datetime import timedelta

import pytest

from sendback import Inputs
from sendback.catalogue import STREAMS
from tests import made_up
from tests.comparing import assert_matches_definition

INPUT_TABLE_BY_STREAM = {
    "stream_ingest_csv": "export_lines",
    "stream_upsert_lines": "line_updates",
    "stream_daily_series": "line_updates",
    "stream_information_value": "known_lines",
    "stream_basket_flags": "unknown_lines",
    "stream_rolling_prices": "unknown_lines",
}


def split_into_three_files(output_dir, table_name):
    rows = made_up.make_edge_case_tables()[table_name]
    random.Random(1).shuffle(rows)
    for file_index in range(3):
        made_up.write_rows(
            output_dir / f"{file_index}.parquet", table_name, rows[file_index::3]
        )
    return str(output_dir)


@pytest.mark.parametrize("name", ["stream_information_value", "stream_upsert_lines"])
def test_stream_ingests_csv_files_added_between_runs(spark, tmp_path, name):
    table_name = INPUT_TABLE_BY_STREAM[name]
    input_dir = tmp_path / "inbox.csv"
    # CSV cannot distinguish an empty string from null.
    rows = [
        row
        for row in made_up.make_edge_case_tables()[table_name]
        if "" not in row.values()
    ]
    header = ["return" if column == "returned" else column for column in rows[0]]
    source = Inputs(**{table_name: str(input_dir)})
    output_dir = str(tmp_path / "store")
    input_dir.mkdir()
    assert STREAMS[name](spark, source, output_dir).collect() == []
    for file_index in range(2):
        with open(
            input_dir / f"{file_index}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            csv.writer(file).writerows(
                [header, *(row.values() for row in rows[file_index::2])]
            )
        result_df = STREAMS[name](spark, source, output_dir)
    assert_matches_definition(
        result_df, made_up.write_tables(tmp_path, **{table_name: rows}), name
    )


def test_late_arriving_date_shifts_window_frames_of_other_items(
    spark_at_scale, tmp_path
):
    lines = made_up.make_edge_case_tables()["unknown_lines"]
    late_line = made_up.make_line(
        9_000, order_date=made_up.START_DATE + timedelta(50), item_id=9_000
    )
    source = Inputs(unknown_lines=str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "store")
    for batch_name, rows in {"first": lines, "late": [late_line]}.items():
        made_up.write_rows(
            tmp_path / "inbox" / f"{batch_name}.parquet", "unknown_lines", rows
        )
        result_df = STREAMS["stream_rolling_prices"](spark_at_scale, source, output_dir)
    full_data_dir = made_up.write_tables(
        tmp_path / "whole", unknown_lines=[*lines, late_line]
    )
    assert_matches_definition(result_df, full_data_dir, "stream_rolling_prices")
