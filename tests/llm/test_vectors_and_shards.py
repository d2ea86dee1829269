"""Vector codes, whitening and shards against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from kauri.llm import compression, eigen, sharding, whitening

VECTORS = "vec_id long, embedding array<float>, label int, code string, vector string, error int"


@pytest.fixture(scope="module")
def some_vectors(spark):
    """300 vectors of 8 numbers with copies, ties, repeated ids, unusable rows and clashing columns."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(rng.standard_normal(8))], i % 3 or None) for i in range(250)]
    rows += [(i, rows[i % 7][1], 1) for i in range(250, 296)] + [(3, rows[9][1], 2), (3, rows[9][1], 2), (None, [0.0] * 8, 0), (400, [1e30, *[0.5] * 7], 0)]
    bad = [(500, None, 1), (501, [float("nan")] * 8, 1), (502, [None] * 8, 1), (503, [float("-inf")] * 8, 1), (504, [1.0] * 6, 1), (505, [], 1)]
    return spark.createDataFrame([(*row, "x", "y", 1) for row in rows + bad], VECTORS)


def whole(df, scale: int, limit: int = 1 << 24) -> list[tuple]:
    good = [r for r in df.collect() if r.embedding and len(r.embedding) == 8 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return [(r.vec_id, r.label, np.clip(np.floor(np.array(r.embedding) * scale), -limit, limit).astype(np.int64)) for r in good]


def test_codes_equal_plain_search(some_vectors):
    parts, entries = 4, 10
    rows = sorted(whole(some_vectors, 256), key=lambda r: (r[0] is None, r[0] or 0, r[2].tolist()))
    points = np.array([r[2] for r in rows]).reshape(-1, parts, 2)
    books = points[:entries].transpose(1, 0, 2).copy()

    def search():
        distance = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2).sum(axis=1)

    for _ in range(2):
        code, _ = search()
        for part in range(parts):
            for entry in range(entries):
                if (mine := points[code[:, part] == entry, part]).size:
                    books[part, entry] = mine.sum(axis=0) // len(mine)
    code, error = search()
    coded, got = compression.compress_vectors(some_vectors, parts, entries)
    assert (got.entries == books).all()
    want = sorted((str(r[0]), str(r[1]), bytes(c.astype(np.uint8)), int(e)) for r, c, e in zip(rows, code, error))
    assert sorted((str(r.vec_id), str(r.label), bytes(r.code), r.error) for r in coded.collect()) == want
    by_label: dict[str, int] = {}
    for _, label, _, e in want:
        by_label[label] = by_label.get(label, 0) + e
    summed = compression.with_label_error(coded).collect()
    assert len(summed) == len(want) and all(r.label_error == by_label[str(r.label)] for r in summed)
    assert got.decode(bytes(code[0].astype(np.uint8))).tolist() == (np.concatenate([books[p, code[0, p]] for p in range(parts)]) / 256).tolist()


def test_balls_spare_distances_but_no_ties():
    rng = np.random.default_rng(0)
    for spread in (2, 30, 1000):
        points, book = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (20, 3))
        distance = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        for held in (np.zeros(500, np.int64), rng.integers(0, 20, 500), distance.argmin(axis=1)):
            entry, squared = compression.nearest_entries(points, held, book)
            assert (entry == distance.argmin(axis=1)).all() and (squared == distance.min(axis=1)).all()


def test_empty_tables_and_odd_sizes(spark, some_vectors):
    empty = some_vectors.limit(0)
    coded, books = compression.compress_vectors(empty)
    assert books is None and compression.with_label_error(coded).count() == 0
    assert whitening.whiten(empty).count() == 0
    assert whitening.whiten(some_vectors.filter("vec_id = 3").limit(0)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(same).count() == 0
    with pytest.raises(ValueError):
        compression.compress_vectors(some_vectors, parts=3)


@pytest.mark.parametrize("kind", ["random", "equal values", "diagonal", "low rank", "one", "two", "zero"])
def test_leading_components_equal_the_library(kind):
    rng = np.random.default_rng(7)
    q, _ = np.linalg.qr(rng.standard_normal((40, 40)))
    matrix = {
        "random": np.cov(rng.standard_normal((40, 100))),
        "equal values": q @ np.diag([5.0] * 4 + [3.0, 3.0 - 1e-9] + [1.0] * 34) @ q.T,
        "diagonal": np.diag(np.arange(40.0) // 2),
        "low rank": q[:, :3] @ np.diag([1e6, 2.0, 1.0]) @ q[:, :3].T,
        "one": np.array([[4.0]]),
        "two": np.array([[2.0, 1.0], [1.0, 2.0]]),
        "zero": np.zeros((5, 5)),
    }[kind]
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigen.leading_components(matrix, 16)
    top = np.abs(matrix).max() or 1.0
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=0, atol=1e-12 * top)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * top


def test_whitening_equals_the_plain_version(some_vectors):
    some_vectors = some_vectors.filter("vec_id is null or vec_id <> 400")  # its huge number would leave no other component
    rows = [(i, x // 1 + 1_000_000) for i, _, x in whole(some_vectors, 64)]
    distinct = np.array(sorted({tuple(x.tolist()) for _, x in rows}))
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov((distinct - 1_000_000).T, bias=True))
    want = {}
    for i, x in rows:
        want[i, tuple(x.tolist())] = np.abs((x - sums / n) @ vectors[:, ::-1] / np.sqrt(values[::-1])), int(sum(int(y) ** 2 for y in n * x - sums))
    by_deviation = {(i, deviation): whitened for (i, _), (whitened, deviation) in want.items()}
    got = whitening.whiten(some_vectors, 5).collect()
    assert len(got) == 5 * len(rows)
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert abs(abs(r.whitened) - by_deviation[r.vec_id, r.deviation][r.component - 1]) < 1e-7
        assert abs(r.explained - values[::-1][r.component - 1] / values.sum()) < 1e-9


def test_a_deviation_too_large_for_a_long_is_null(some_vectors):
    got = {r.vec_id: r for r in whitening.whiten(some_vectors.filter("vec_id is not null"), 1).collect()}
    n = got[1].n
    assert (got[400].deviation is None) == (n**2 * (1 << 48) > 2**63) and got[1].deviation is not None


def test_shards(spark, odd_docs, no_docs):
    got = sharding.place_documents(odd_docs, (1.0,) * 3).collect()
    texts = {(r.doc_id, len((r.text or "").encode()) + 8, zlib.crc32((r.text or "").encode())) for r in odd_docs.collect()}
    assert len(got) == odd_docs.count() and {(r.doc_id, r.size, r.text_crc32) for r in got} == texts
    assert sharding.place_documents(no_docs).count() == 0
    many = spark.range(40_000).selectExpr("id as doc_id", "string(id) as text")
    weights = (1.0, 2.0, 0.0, 1.0)
    rows = sharding.place_documents(many, weights).collect()
    sizes = [sum(r.shard == s for r in rows) for s in range(4)]
    assert sizes[2] == 0 and all(abs(size - 10_000 * w) < 500 for size, w in zip(sizes, weights))
    for shard, size in enumerate(sizes):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(size))
    moved = [r for r in rows if r.grown_shard != r.shard]
    assert {r.grown_shard for r in moved} == {4} and abs(len(moved) - 8_000) < 500
    grown = {r.doc_id: r.shard for r in sharding.place_documents(many, (*weights, 1.0)).collect()}
    assert all(grown[r.doc_id] == r.grown_shard for r in rows)


def test_slots_run_on_over_stretches(spark, monkeypatch):
    monkeypatch.setattr(sharding, "STRETCH", 50)
    rows = sharding.place_documents(spark.range(2000).selectExpr("id % 1500 as doc_id", "string(id) as text"), (1.0, 1.0)).collect()
    for shard in (0, 1):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_written_shards_hold_every_row(odd_docs, tmp_path, spark):
    sharding.write_shards(odd_docs, str(tmp_path / "shards"), weights=(1.0, 1.0))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == odd_docs.count() and set(back.columns) == {*odd_docs.columns, "shard"}
    with pytest.raises(ValueError):
        sharding.write_shards(back, str(tmp_path / "again"))
