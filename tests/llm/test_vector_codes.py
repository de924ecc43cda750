"""Vector codes against a plain search over all entries in every round."""

import hashlib

import numpy as np
import pytest

from tavola.llm.vector_codes import vector_codes, vector_codes_job

SCHEMA = "vec_id long, label int, embedding array<float>, codes string, vector string"


def by_full_search(rows, n_parts, n_entries, n_rounds, scale):
    """The same codebooks with Python integers, comparing every part with every entry."""
    kept = [(i, [int(np.floor(np.float64(x) * scale)) for x in v]) for i, v in rows
            if v and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[0])
    size = len(kept[0][1]) // n_parts
    parts = [[v[p * size:(p + 1) * size] for p in range(n_parts)] for _, v in kept]
    books = [[cut[p] for cut in parts[:n_entries]] for p in range(n_parts)]

    def nearest(part, book):
        found = [sum((a - b) ** 2 for a, b in zip(part, entry)) for entry in book]
        return min(found), found.index(min(found))

    for _ in range(n_rounds):
        for p, book in enumerate(books):
            groups = {}
            for cut in parts:
                groups.setdefault(nearest(cut[p], book)[1], []).append(cut[p])
            books[p] = [[sum(column) // len(groups[e]) for column in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(book)]
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    found = [(i, [nearest(cut[p], books[p]) for p in range(n_parts)]) for (i, _), cut in zip(kept, parts)]
    return ([(i, bytes(e for _, e in pairs), sum(d for d, _ in pairs)) for i, pairs in found],
            hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("seed, levels", [(1, 1000), (2, 3)])
def test_codes_equal_those_of_a_full_search(spark, seed, levels):
    """With three levels only, many entries are equally near."""
    rng = np.random.default_rng(seed)
    rows = [(i, (rng.integers(-levels, levels, 6) / 7).astype(np.float32).tolist()) for i in range(150)]
    rows += rows[:5] + [(200, None), (201, [1.0, None] * 3), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [])]
    frame = spark.createDataFrame([(i, i % 3, v, "c", "v") for i, v in rows], SCHEMA).repartition(4)
    coded, books = vector_codes(frame, n_parts=3, n_entries=5, n_rounds=6, scale=64)
    found = sorted((row.vec_id, bytes(row.codes), row.error) for row in coded.collect())
    expected, digest = by_full_search(rows, 3, 5, 6, 64)
    assert found == sorted(expected) and books.digest() == digest


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(None, None, [1.0, 2.0], "c", "v"), (7, 1, [3.0, 4.0], "c", "v")], SCHEMA)
    coded, books = vector_codes(frame, n_parts=2)
    assert sorted((row.vec_id or 0, bytes(row.codes), row.error) for row in coded.collect()) == [
        (0, b"\1\1", 0), (7, b"\0\0", 0)]
    assert books.entries.shape == (2, 2, 1)
    assert vector_codes(frame.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="equal parts"):
        vector_codes(frame, n_parts=3)


def test_errors_are_summed_over_equal_labels(spark, tmp_path):
    rows = [(i, None if i % 4 == 0 else i % 2, [float(i * i % 37), i / 3], "c", "v") for i in range(60)]
    rows = [(i, label, v * 4, c, w) for i, label, v, c, w in rows]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vector_codes_job(spark, str(tmp_path)).collect()
    assert len(found) == 60
    for row in found:
        same = {r[0] for r in rows if r[1] == rows[row.vec_id][1]}
        assert row.label_error == sum(other.error for other in found if other.vec_id in same)
