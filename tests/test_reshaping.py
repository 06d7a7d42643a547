"""Tests for row selection and key ranges, plus round-trip checks for reshaping queries."""

import json

import pytest

from jsoncells.operators import keys, rows, versions
from jsoncells.queries import recovery, tables
from jsoncells.sources.datasets import read_table
from jsoncells.sources.tables import CELL_SCHEMA
from tests.support import brute_force as bf
from tests.support import plain_json as pj
from tests.support.data import result, write_dataset


def test_json_lines_export_round_trips_cells(spark, data):
    lines = result(tables.export_json_lines, spark, data)
    expected = bf.get_data_rows(data.flat_cells)
    assert len(lines) == len(expected)
    for row_key, n_fields, line in lines:
        assert pj.parse_record(line) == expected[bytes.fromhex(row_key)]
        assert len(pj.parse_record(line).members) == n_fields and line.splitlines() == [
            line
        ]


def test_pivot_round_trips_cells(spark, data):
    wide_df = tables.pivot_cells_wide(spark, data.folder)
    qualifiers = [field.metadata["qualifier"] for field in wide_df.schema[1:-1]]
    assert len({name.lower() for name in wide_df.columns}) == len(wide_df.columns)
    expected = bf.get_data_rows(data.flat_cells)
    for row_key, *values, rare_fields in wide_df.collect():
        cells = [
            cell for cell in zip(qualifiers, values) if cell[1] is not None
        ] + pj.parse_record(rare_fields).members
        assert sorted(cells) == sorted(expected.pop(bytes.fromhex(row_key)).items())
    assert not expected


def test_pivot_creates_columns_only_for_common_fields(spark, sample):
    writes_df = versions.filter_by_family(
        read_table(spark, sample.folder, "flat_cells"), "data"
    )
    wide_df = rows.pivot_wide(writes_df, min_share=0.8)
    assert set(wide_df.columns) == {
        "row_key",
        "author",
        "id",
        "link",
        "posted",
        "title",
        "rare_fields",
    }


def test_pivot_creates_columns_for_all_fields_still_common_after_deletes(spark):
    writes = [
        (bytes([row]), "data", f"f{field}", "v", 1)
        for row in range(10)
        for field in range(71)
    ]
    writes += [(bytes([row]), "data", "f70", None, 2) for row in range(6)]
    wide_df = rows.pivot_wide(spark.createDataFrame(writes, CELL_SCHEMA), min_share=0.5)
    assert set(wide_df.columns) == {
        "row_key",
        *(f"f{field}" for field in range(70)),
        "rare_fields",
    }


def test_repair_recovers_fields_from_corrupted_records(spark, tmp_path):
    record = {"id": 7, "author": "ann", "tags": ["a", "b,]"], "title": "two words"}
    text = json.dumps(record)
    corrupted = [
        text + " ok",
        text + text,
        text[:-1] + ",}",
        text.replace("7", "007"),
        text.replace('"', "'"),
        text[:-1],
    ]
    ignored = [text, "", "<html>", f"[{text}]"]
    data = write_dataset(
        tmp_path,
        json_cells=[(pj.md5(t), "data", "json", t, 1) for t in corrupted + ignored],
    )
    recovered = result(recovery.repair_malformed_records, spark, data)
    cells = bf.group_by_key(
        (cell.row_key, (cell.qualifier, cell.value)) for cell in recovered
    )
    assert {key: dict(row) for key, row in cells.items()} == {
        pj.md5(t).hex(): pj.flatten(text) for t in corrupted
    }


def test_repair_recovers_most_malformed_objects_and_ignores_other_records(spark, data):
    malformed = {
        key.hex()
        for key, t in bf.get_record_texts(data).items()
        if pj.parse_error(t) == "malformed" and "{" in t
    }
    recovered = {
        cell.row_key for cell in result(recovery.repair_malformed_records, spark, data)
    }
    assert recovered <= malformed and len(recovered) >= 0.75 * len(malformed)


@pytest.mark.parametrize(
    "conditions, keeps",
    [
        ([], lambda row: True),
        ([rows.LacksCell("data", "link")], lambda row: "link" not in row),
        (
            [rows.LacksCell("data", "shared", "true")],
            lambda row: row.get("shared") != "true",
        ),
        ([rows.HasCell("data", "note", "")], lambda row: row.get("note") == ""),
    ],
)
def test_select_rows_filters_by_cell_conditions(spark, odd, conditions, keeps):
    selected_df = rows.select_rows(
        read_table(spark, odd.folder, "flat_cells"), conditions
    )
    fields = bf.get_data_rows(odd.flat_cells)
    expected = [
        write
        for write in bf.get_latest_writes(odd.flat_cells).values()
        if keeps(fields.get(write.row_key, {}))
    ]
    assert sorted(selected_df.collect()) == sorted(expected)


LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.mark.parametrize(
    "interval, expected",
    [
        (
            (0, 100, 9),
            {
                -1: None,
                0: (0, 0, 10),
                9: (0, 0, 10),
                10: (1, 10, 20),
                100: (9, 90, 100),
                101: None,
            },
        ),
        (
            (0, 10, 2),
            {
                2: (0, 0, 3),
                3: (1, 3, 6),
                9: (2, 6, 10),
                10: (2, 6, 10),
                None: None,
                LOWEST: None,
            },
        ),
        (
            (-10, 10, 1),
            {-10: (0, -10, 0), -1: (0, -10, 0), 0: (1, 0, 10), HIGHEST: None},
        ),
        (
            (LOWEST, HIGHEST, 1),
            {LOWEST: (0, LOWEST, -1), -2: (0, LOWEST, -1), HIGHEST: (1, -1, HIGHEST)},
        ),
    ],
)
def test_assigns_key_ranges(spark, interval, expected):
    ranges_df = keys.assign_key_ranges(
        spark.createDataFrame(zip(expected), "k bigint"), "k", *interval
    )
    assert {k: tuple(key_range) for k, *key_range in ranges_df.collect()} == {
        k: v or (None,) * 3 for k, v in expected.items()
    }


@pytest.mark.parametrize("interval", [(0, 100, 0), (5, 5, 1), (0, 9, 9), (10, 0, 1)])
def test_rejects_invalid_key_ranges(spark, interval):
    with pytest.raises(ValueError):
        keys.assign_key_ranges(spark.range(1), "id", *interval)
