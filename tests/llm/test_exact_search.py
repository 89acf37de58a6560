"""The exact search against plain sorting, on vectors made up for the tests."""

from random import Random

from depotline.llm.exact_search import MOST, highest_products


def test_highest_products_match_sorting(spark):
    draw = Random(5)
    vectors = [(k, [float(draw.randint(-9, 9)) for _ in range(6)]) for k in range(400)]
    vectors += [(k, vectors[7][1]) for k in range(400, 700)]  # a third are the same, so that scores tie
    odd = [(None, [1.0] * 6), (901, None), (902, [1.0, None]), (903, [float("nan")] * 6), (904, [float("inf")]), (905, []), (906, [50.0])]
    df = spark.createDataFrame(vectors + odd, "id long, vector array<double>")
    got = sorted(tuple(row) for row in highest_products(df, df.where("id % 50 = 0"), 12).collect())
    taking_part, expected = vectors + odd[-2:], []
    for query, vector in taking_part:
        if query % 50 == 0:
            scores = sorted((-int(sum(a * b for a, b in zip(vector, other))), key) for key, other in taking_part if key != query)
            expected += [(query, rank + 1, key, -score) for rank, (score, key) in enumerate(scores[:12])]
    assert got == sorted(expected)


def test_few_vectors_and_large_numbers(spark):
    rows = [(1, [2.0**60, 1.0]), (2, [2.0**60, 0.0]), (3, [-(2.0**60)]), (4, [0.0, 5.0]), (5, [2.0**20, 2.0**40 + 1])]
    df = spark.createDataFrame(rows, "id long, vector array<double>")
    got = [tuple(row) for row in highest_products(df, df.where("id IN (1, 4)")).orderBy("query_id", "rank").collect()]
    assert got == [
        (1, 1, 2, MOST), (1, 2, 5, MOST), (1, 3, 4, 5), (1, 4, 3, -MOST),
        (4, 1, 5, 5 * 2**40 + 5), (4, 2, 1, 5), (4, 3, 2, 0), (4, 4, 3, 0),
    ]
    assert highest_products(df.where("false"), df).collect() == []
    assert highest_products(df, df.where("false")).collect() == []
