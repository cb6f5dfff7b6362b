"""Vector codes against plain measuring of all distances."""

from __future__ import annotations

import numpy as np

from curbside.llm import vector_codes as vc

SCHEMA = "label int, embedding array<float>, vec_id long, code int, error string, `group` int"


def plain_codes(rows: np.ndarray, parts: int, entries: int, rounds: int):
    width = rows.shape[1] // parts
    codes, books, errors = [], [], 0
    for p in range(parts):
        points = rows[:, p * width : (p + 1) * width]
        book = points[:entries].copy()
        for turn in range(rounds + 1):
            away = ((points[:, None, :] - book[None]) ** 2).sum(axis=2)
            code = away.argmin(axis=1)
            if turn < rounds:
                for e in set(code.tolist()):
                    chosen = points[code == e]
                    book[e] = chosen.sum(axis=0) // len(chosen)
        codes.append(code)
        books.append(book)
        errors = errors + away.min(axis=1)
    return np.stack(codes, axis=1), np.stack(books), errors


def vectors(n: int, size: int = 16) -> np.ndarray:
    rows = np.random.default_rng(3).normal(size=(n, size)).astype(np.float32)
    rows[5] = rows[3]
    rows[20:30] = rows[20]
    return rows


def test_nearest_entries_are_those_of_a_full_scan():
    draw = np.random.default_rng(5)
    for entries in (1, 2, 16, 64):
        book = draw.integers(-6, 7, (entries, 3))
        points = draw.integers(-9, 10, (500, 3))
        away = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        nearest, least = vc.NearestEntry(book).find(points)
        assert (nearest == away.argmin(axis=1)).all() and (least == away.min(axis=1)).all()


def test_codes_equal_a_plain_fit(spark):
    rows = vectors(300)
    table = [(i % 3 or None, v.tolist(), i, 1, "x", 2) for i, v in enumerate(rows)]
    odd = [(1, None, 900, 1, "x", 2), (1, [1.0, None] * 8, 901, 1, "x", 2), (1, [float("nan")] * 16, 902, 1, "x", 2),
           (1, [float("inf")] * 16, 903, 1, "x", 2)]
    data = vc.scaled_vectors(spark.createDataFrame(table + odd, SCHEMA).repartition(5))
    books = vc.fit_codebooks(data)
    codes, entries, errors = plain_codes(np.floor(rows.astype(np.float64) * 4096).astype(np.int64), 8, 16, 6)
    assert (books.entries == entries).all()
    got = {r.vec_id: r for r in vc.coded_vectors(data, books).collect()}
    assert sorted(got) == list(range(300))
    for i in got:
        assert got[i].code == "".join(f"{c:02x}" for c in codes[i]) and got[i].error == errors[i]
    near = books.decode(codes) - np.floor(rows.astype(np.float64) * 4096)
    assert ((near**2).sum(axis=1) == errors).all()


def test_few_short_and_huge_vectors(spark):
    table = [(1, [1.0, 2.0], 1), (1, [3e38] * 9, 2), (None, [], 3), (1, [1.0, 2.0], 1)]
    data = vc.scaled_vectors(spark.createDataFrame(table, "label int, embedding array<float>, vec_id long"))
    books = vc.fit_codebooks(data)
    assert books.entries.shape == (8, 4, 2)
    assert vc.coded_vectors(data, books).agg({"error": "sum"}).first()[0] == 0


def test_no_usable_vector_gives_no_rows(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "label int, embedding array<float>, vec_id long").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert vc.vector_codes(spark, str(tmp_path)).count() == 0
