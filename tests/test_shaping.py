"""Small cases of the shaping operators: splits, tags, trends, attainment, trees, layouts."""

from datetime import date, datetime

from pyspark.sql import functions as F

from depotline.functions.text import is_blank, split_levels
from depotline.functions.time import epoch_millis
from depotline.operators.summaries import count_cards, period_change, tag_counts
from depotline.plans.defects import cause_tree, rate_teams
from depotline.plans.proposals import department_rollup, scorecard
from depotline.plans.wire import label_layout, position_layout


def test_split_levels(spark):
    df = spark.createDataFrame([("a.b_c",), ("a_b_c",), ("a.b.c",), ("a",), (None,), ("",)], "cause string")
    l1, l2 = split_levels("cause")
    got = [tuple(r) for r in df.select(l1, l2).collect()]
    assert got == [("a", "b_c"), ("a", "b"), ("a", "b"), ("a", ""), (None, None), ("", "")]


def test_blank_includes_ideographic_space(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("　",), (" x ",)], "v string")
    assert [r[0] for r in df.select(is_blank("v")).collect()] == [True, True, True, True, False]


def test_tag_counts(spark):
    # Invented hazard lists with stray commas and spaces.
    df = spark.createDataFrame([(",fire, height,",), ("fire,fire",), ("",), (None,), ("　gas　",)], "h string")
    assert {tuple(r) for r in tag_counts(df, "h").collect()} == {("fire", 3), ("height", 1), ("gas", 1)}


def test_period_change_labels(spark):
    pairs = [(10, 15), (10, 30), (30, 10), (0, 5), (5, 0), (0, 0)]
    rows = []
    for i, (prev, cur) in enumerate(pairs):
        rows += [(str(i), date(2024, 1, 1), prev), (str(i), date(2024, 2, 1), cur)]
    df = spark.createDataFrame(rows, "series string, period date, n long")
    got = {r.series: (r.label, r.trend, r.pct_change) for r in period_change(df, date(2024, 2, 1), date(2024, 1, 1)).collect()}
    assert [got[str(i)][0] for i in range(6)] == ["+0%", "+2%", "-2%", "+∞%", "-∞%", "+0%"]
    assert got["0"][2] == 50.0 and got["3"][2] is None and got["2"][1] is False


def test_attainment_rollup_and_scorecard(spark):
    teams = spark.createDataFrame(
        [("D", "t1", 4, 2, 2, 50.0), ("D", "t2", 2, 3, -1, 150.0), ("D", "t3", 0, 0, 0, 100.0)],
        "department string, team string, target long, done long, gap long, rate double",
    )
    r = department_rollup(teams).first()
    assert (r.target, r.done, r.gap) == (6, 5, 1) and abs(r.rate - 83.3333333) < 1e-6
    card = scorecard(teams).first()
    assert [s.team for s in card.sub] == ["t1", "t2", "t3"]


def test_cause_tree_keeps_children_of_valued_nodes(spark):
    # Causes "a.b" twice and "a.b_c" once: node a/b has value 2 and a child c with value 1.
    tickets = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("a", "b_c"), ("", "x"), (None, None)], "cause_l1 string, cause_l2 string"
    ).select(F.struct("cause_l1", "cause_l2").alias("t"))
    got = {tuple(r.path): (r.depth, r.name, r.value) for r in cause_tree(tickets).collect()}
    assert got == {("a",): (1, "a", None), ("a", "b"): (2, "b", 2), ("a", "b", "c"): (3, "c", 1)}


def test_team_rates_pass_flag(spark):
    rows = [
        ("t1", "on_time"), ("t1", "late"), ("t2", "on_time"), ("t2", "late"), ("t3", "pending"),
    ]
    stages = spark.createDataFrame(
        [(1, "response", datetime(2024, 12, 2, 9), team, status) for team, status in rows],
        "idx int, stage string, start_at timestamp_ntz, team string, status string",
    )
    got = {r.team: r for r in rate_teams(stages, datetime(2024, 12, 20, 12)).collect()}
    assert (got["t1"].ontime, got["t1"].total) == (1, 2) and (got["t3"].ontime, got["t3"].total) == (0, 0)
    assert got["t1"].trend is True and got["t1"].overall_rate == 0.5


def test_count_cards_keep_zeros(spark):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    got = [tuple(r) for r in count_cards(df, [(1, "a", F.col("v") == "a"), (2, "none", F.col("v") == "z")]).collect()]
    assert got == [(1, "a", 1), (2, "none", 0)]


def test_label_layout(spark):
    labels = spark.createDataFrame(
        [
            ("6.4 red", "P", "Ann", "u1", "l1", 1),
            ("6.4 red", "Q", "Bo", "u2", "l2", 2),
            ("6.4 red", "P", "Ann", "u3", "l3", 3),
            ("6.4 red", None, "Cy", "u4", None, 4),
            ("7.7 blue", "P", "Ann", "u5", "l5", 5),
        ],
        "spec string, project string, creator string, upper string, lower string, seq long",
    )
    cells = label_layout(labels).collect()
    col = lambda spec, side: [r.value for r in sorted(cells, key=lambda r: r.row_no) if r.spec == spec and r.col == side]
    assert col("6.4 red", "upper") == ["6.4 red", "P", "u1", "u3", "Q", "u2", None, "u4"]
    assert col("6.4 red", "lower") == ["6.4 red", "Ann", "l1", "l3", "Bo", "l2", "Cy", None]
    assert col("25.4 red", "upper") == ["25.4 red"]
    assert not any(r.spec == "7.7 blue" for r in cells)


def test_position_layout(spark):
    positions = spark.createDataFrame(
        [("Bo", "P2", "X2", 2), ("Ann", "P1", "X1", 1), ("Ann", "P3", None, 3), (None, "P4", "X4", 4)],
        "creator string, position string, connector string, seq long",
    )
    got = sorted(tuple(r) for r in position_layout(positions).collect())
    assert got == [
        (1, 1, "Ann", ""), (1, 2, "P1", "X1"), (1, 3, "P3", None),
        (2, 1, "Bo", ""), (2, 2, "P2", "X2"),
        (3, 1, None, ""), (3, 2, "P4", "X4"),
    ]


def test_epoch_millis_floors(spark):
    df = spark.createDataFrame([(datetime(1970, 1, 1, 0, 0, 0, 1999),), (datetime(1969, 12, 31, 23, 59, 59, 999500),)], "t timestamp_ntz")
    assert [r[0] for r in df.select(epoch_millis(F.col("t"))).collect()] == [1, -1]
