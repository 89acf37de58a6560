"""Periodic runs against a brute-force search, on words made up for the tests."""

import re
from random import Random

from depotline.llm.periodic_runs import collapse_periodic_runs


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period) and end > start:
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up_text(draw):
    out = []
    while draw.random() < 0.8:
        letters = draw.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
        block = draw.choices(letters, k=draw.randint(1, 9)) * draw.randint(1, 12) + draw.choices(letters, k=draw.randint(0, 90))
        out += (block * 6)[: draw.randint(1, 5 * len(block))]
    return draw.choice([" ", "  ", "\n"]).join(out)


def test_runs_and_texts_match_brute_force(spark):
    draw = Random(7)
    texts = [None, "", " \n\t", "one", "go " * 24, "go " * 23, "é ü 　 " * 9] + [made_up_text(draw) for _ in range(120)]
    rows = [(k // 2, text, "x") for k, text in enumerate(texts)]  # keys repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((row["doc_id"], [tuple(run) for run in row["runs"]], row["text"]) for row in collapse_periodic_runs(docs).collect())
    expected, n_runs = [], 0
    for key, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_of(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        expected.append((key, runs, " ".join(word for k, word in enumerate(words) if k not in gone)))
        n_runs += len(runs)
    assert got == sorted(expected) and n_runs > 50


def test_no_rows_and_no_keys(spark):
    docs = spark.createDataFrame([(None, "a b " * 20)], "doc_id long, text string")
    assert [tuple(row) for row in collapse_periodic_runs(docs).collect()] == [(None, [(0, 40, 2)], "a b")]
    assert collapse_periodic_runs(docs.where("false")).collect() == []
