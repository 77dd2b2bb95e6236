"""Vector codes against plain integer arithmetic on small rows made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from vesta.llm import queries
from vesta.llm.vector_codes import encode_vectors, fit_codebooks, nearest, walsh_hadamard

SCHEMA = "vec_id long, embedding array<double>, label int, code string, error double"


def plain_codes(rows, parts, entries, rounds):
    """Code and error of each row, and the codebooks, with Python integers."""
    kept = {i: [math.floor(256 * x) if abs(x) < 1e300 else 256 * int(x) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {i: [min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))
                    for part, book in zip(v, books)] for i, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p, book in enumerate(books):
            for k in range(len(book)):
                own = [cut[i][p] for i in cut if found[i][p][1] == k]
                if own:
                    book[k] = [sum(x) // len(own) for x in zip(*own)]
    return {i: ([k for _, k in f], sum(d for d, _ in f)) for i, f in assign().items()}, books


@pytest.mark.parametrize("width", [8, 20, 12])
def test_codes_equal_plain_arithmetic(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.choice([rng.uniform(-1, 1), 0.25, -0.5]) for _ in range(width)], i % 3 or None)
            for i in range(5, 160)]
    rows += [(1, rows[3][1], 1), (2, rows[3][1], None), (900, None, 1), (901, [None] * width, 1),
             (902, [float("nan")] + [0.0] * (width - 1), 2), (903, [float("inf")] * width, 2)]
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(5)
    books = fit_codebooks(df, parts=4, entries=10)
    want, entries = plain_codes(rows, 4, 10, 2)
    assert books.entries.tolist() == entries
    assert {r.vec_id: (r.code, r.error) for r in encode_vectors(df, books).collect()} == want


def test_huge_components_stay_exact(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) * 10.0 ** rng.choice([0, 3, 38, 306]) for _ in range(8)], 1) for i in range(40)]
    df = spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).repartition(3)
    books = fit_codebooks(df, parts=4, entries=6)
    want, entries = plain_codes(rows, 4, 6, 2)
    assert books.entries.tolist() == entries
    got = {r.vec_id: (r.code, r.error) for r in encode_vectors(df, books).collect()}
    assert got == {i: (code, min(error, 2**63 - 1)) for i, (code, error) in want.items()}


def test_transform_is_ordered_and_keeps_distances():
    rows = walsh_hadamard(np.eye(8, dtype=np.int64)).T
    assert [np.count_nonzero(np.diff(r)) for r in rows] == list(range(8))
    index, error = nearest(np.array([[3, 4], [0, 0], [1, 0]]), np.array([[1, 1], [-1, -1], [1, 1], [3, 3]]))
    assert index.tolist() == [3, 0, 0] and error.tolist() == [1, 2, 1]


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert encode_vectors(none, fit_codebooks(none)).count() == 0
    few = spark.createDataFrame([(None, [1.0], None, "x", 0.5), (7, [0.5, 0.5, 0.5], 1, "x", 0.5), (7, [0.5], 1, "x", 0.5),
                                 (8, [], 2, "x", 0.5)], SCHEMA)
    books = fit_codebooks(few, parts=2)
    assert books.entries.shape == (2, 3, 2)
    assert encode_vectors(few, books).count() == 4


def test_query_reports_digests(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(32)], i % 4 or None) for i in range(90)]
    spark.createDataFrame([(*r, "x", 0.5) for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, entries = plain_codes(rows, 16, 64, 2)
    numbers = ",".join(str(x) for book in entries for entry in book for x in entry)
    label = {i: s for i, _, s in rows}
    got = queries.vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        code, error = want[r.vec_id]
        assert r.code == "".join(f"{k:02x}" for k in code) and r.error == error
        assert r.label_error == sum(e for i, (_, e) in want.items() if label[i] == label[r.vec_id])
        assert r.codebooks_sha256 == hashlib.sha256(numbers.encode()).hexdigest()
