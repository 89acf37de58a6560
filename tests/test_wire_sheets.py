import glob

import pytest

from depotline.plans import wire

from .conftest import data_dir


def printed(spark, path):
    """The rows of a sheet's files in the order in which they are printed, without the columns' names."""
    files = sorted(glob.glob(f"{path.removeprefix('file:')}/part-*.csv"))
    return [tuple(row) for file in files for row in spark.read.option("header", True).option("multiLine", True).csv(file).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001"])
def test_sheet_files_hold_each_layout_side_by_side(spark, folder):
    sheets = {row["sheet"]: row for row in wire.wire_label_sheets(spark, data_dir(folder), per_sheet=30).collect()}
    cells = wire.wire_position_layout(spark, data_dir(folder)).collect()
    found, rows = set(), 0
    numbers = {(row["creator_rank"] - 1) // 30 + 1 for row in cells}
    for number in numbers:
        sheet = printed(spark, f"{sheets['wire_positions']['path']}/sheet={number}")
        rows += len(sheet)
        assert [int(row[0]) for row in sheet] == list(range(1, len(sheet) + 1))
        for row_no, *values in sheet:
            for place, pair in enumerate(zip(values[::2], values[1::2], strict=True), 1):
                if pair != (None, None):
                    found.add(((number - 1) * 30 + place, int(row_no), *pair))
    blank = lambda value: value or None
    expected = {(r["creator_rank"], r["row_no"], blank(r["left"]), blank(r["right"])) for r in cells}
    assert found == {cell for cell in expected if cell[2:] != (None, None)} and rows == sheets["wire_positions"]["rows"]

    labels = printed(spark, sheets["wire_labels"]["path"])
    assert [int(row[0]) for row in labels] == list(range(1, len(labels) + 1))
    assert labels[0][1:] == tuple(spec for spec in wire.SLEEVE_SPECS for _ in range(2))
    values = sum(value is not None for row in labels for value in row[1:])
    layout = wire.wire_label_layout(spark, data_dir(folder)).collect()
    assert values == sum(bool(row["value"]) for row in layout)


def test_no_positions_make_an_empty_sheet(spark):
    cells = spark.createDataFrame([], "creator_rank long, row_no long, left string, right string")
    assert wire.position_sheet(cells).collect() == []
