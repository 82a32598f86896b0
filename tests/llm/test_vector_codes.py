"""Vector codes against a plain search of all codebook entries, on small vectors made up for these tests."""

import hashlib
import math

import numpy as np
import pytest

from crease.llm import vector_codes

ROWS = "id long, vector array<double>, coded int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by trying every entry, with whole Python numbers."""
    size = len(vectors[0]) // parts
    rows = [[[math.floor(4096 * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for v in vectors]
    books = [[row[p] for row in rows[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for row in rows:
                groups.setdefault(nearest(row[p], book)[1], []).append(row[p])
            books[p] = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else entry for k, entry in enumerate(book)]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in rows]
    return books, [([k for _, k in of], sum(d for d, _ in of)) for of in found]


@pytest.mark.parametrize("n, entries", [(300, 16), (300, 100), (5, 16), (1, 1)])
def test_codes_equal_a_plain_search(spark, n, entries):
    rng = np.random.default_rng(n + entries)
    vectors = np.round(rng.normal(0, 0.01, (n, 12)), 3).tolist()  # few values, so distances tie
    vectors[n // 2] = vectors[0]
    odd = [(n, None, 0, ""), (n + 1, [None] + [0.0] * 11, 0, ""), (n + 2, [math.nan] * 12, 0, ""), (n + 3, [-math.inf] * 12, 0, "")]
    df = spark.createDataFrame([(k, v, 0, "") for k, v in enumerate(vectors)] + odd, ROWS).repartition(5)
    books = vector_codes.fit_codebooks(df, "id", "vector", parts=4, entries=entries, rounds=3)
    expected, codes = plain_codes(vectors, 4, entries, 3)
    assert books.tolist() == expected
    coded = vector_codes.encode(df, "vector", books, "found")
    assert {r["id"]: (r["found"]["code"], r["found"]["error"]) for r in coded.collect()} == dict(enumerate(codes))
    again = vector_codes.decode(coded.select("id", "found.code"), "code", books, "near").first()
    assert again["near"] == pytest.approx([x / 4096 for p, k in enumerate(again["code"]) for x in expected[p][k]])


def test_columns_and_sizes_that_do_not_fit(spark):
    df = spark.createDataFrame([(1, [0.0] * 8, 1, ""), (2, [0.0] * 7, 1, "")], ROWS)
    books = vector_codes.fit_codebooks(df.filter("id = 1"), "id", "vector")
    with pytest.raises(ValueError, match="coded"):
        vector_codes.encode(df, "vector", books)
    with pytest.raises(ValueError, match="multiple of 8"):
        vector_codes.fit_codebooks(df, "id", "vector")
    assert vector_codes.encode(df.limit(0), "vector", books, "found").count() == 0


def test_whole_table(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.1, (40, 16)).astype(np.float32).tolist()
    rows = [(k, v, None if k % 3 == 0 else k % 3) for k, v in enumerate(vectors)] + [(99, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    books, codes = plain_codes(vectors, 8, 16, 6)
    labels = {k % 3: sum(e for j, (_, e) in enumerate(codes) if j % 3 == k % 3) for k in range(3)}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    expected = [(k, bytes(code).hex(), error, labels[k % 3], digest) for k, (code, error) in enumerate(codes)]
    assert sorted(map(tuple, vector_codes.vector_codes(spark, str(tmp_path)).collect())) == expected


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0
