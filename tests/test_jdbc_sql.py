"""Statement building for remote tables (no database is started in tests)."""

from depotline.sources.jdbc import RENAME_SQL, key_predicates, sql_literal


def test_literals_are_escaped():
    assert sql_literal("O'Brien") == "'O''Brien'"
    assert sql_literal(None) == "NULL"
    assert sql_literal(12) == "12"


def test_key_predicates_are_chunked():
    preds = key_predicates("id", list(range(2500)), chunk=1000)
    assert len(preds) == 3
    assert preds[0].startswith("id IN (0, 1, ") and preds[2].endswith("2499)")
    assert sum(p.count(",") + 1 for p in preds) == 2500


def test_rename_dialects():
    assert RENAME_SQL["derby"].format(old="a", new="b") == "RENAME TABLE a TO b"
