"""Spelling variants against a search of all pairs, on words made up for the tests."""

import re
from collections import Counter
from random import Random

from depotline.llm import spelling_variants


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling_variants, "HELD", 60)  # so that cells are dealt to several tasks
    draw = Random(11)
    words = {"".join(draw.choices("abéÀ", k=draw.randint(5, 8))) for _ in range(300)} | {"x" * 3000, "x" * 3001, "y" + "x" * 2999}
    texts = [None, "", "123 -", "Ünder" + "Ā" + "lined"]
    for word in sorted(words):
        texts += [f"{word.upper() if word.isascii() else word}, 1{word}"] * draw.choice([1, 3, 3, 20, 200, 1500])
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    lower = lambda word: re.sub("[A-Z]", lambda m: m[0].lower(), word)
    n = Counter(lower(word) for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in n.items() if len(word) >= 6 and count >= 5}
    beside = {word: sorted((other for other in n if near(word, other)), key=lambda other: (-n[other], other)) for word in n}
    form = {word: some[0] if some and n[some[0]] >= 5 * n[word] else None for word, some in beside.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(word, form[word], root(word), n[word], len(beside[word]), n.get(form[word])) for word in n}
    got = [tuple(row) for row in spelling_variants.group_variants(docs).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(f and form[f] for f in form.values())


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("few",)], "text string")
    assert spelling_variants.group_variants(docs).collect() == []
