import numpy as np
import pytest

from lineledger.llm.vector_codes import coded, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double"


def brute_force(vectors, parts, entries, rounds):
    """Plain k-means in whole numbers for each part; ``vectors`` in order of their ids."""
    points = np.array(vectors).reshape(len(vectors), parts, -1)
    book = points[:entries].transpose(1, 0, 2).copy()

    def squares():
        return ((points[:, :, None] - book[None]) ** 2).sum(-1)

    for _ in range(rounds):
        near = squares().argmin(-1)
        for part in range(parts):
            for entry in range(book.shape[1]):
                own = points[near[:, part] == entry, part]
                if len(own):
                    book[part, entry] = own.sum(0) // len(own)
    return book, squares().argmin(-1), squares().min(-1).sum(-1)


@pytest.mark.parametrize("kind", ["spread", "clustered", "few", "ties"])
def test_codes_equal_plain_k_means(spark, kind):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(7 if kind == "few" else 900, 16))
    if kind == "clustered":
        vectors = rng.normal(size=(20, 16))[rng.integers(20, size=900)] + vectors / 50
    if kind == "ties":
        vectors = rng.integers(-1, 2, size=(900, 16)) / 64
    rows = [(i, v.tolist(), i % 3 if i % 4 else None, "own", 0.5) for i, v in enumerate(vectors.astype(np.float32).astype(float))]
    unfit = [(-1, None, 1, "", 0.0), (-2, [None] * 16, 1, "", 0.0), (-3, [float("nan")] * 16, 1, "", 0.0), (-4, [float("inf")] * 16, 1, "", 0.0)]
    found = coded(whole_vectors(spark.createDataFrame(rows + unfit, SCHEMA).repartition(3), 4096), 8, 16, 6)
    book, codes, errors = brute_force([np.floor(np.array(r[1]) * 4096).astype(int) for r in rows], 8, 16, 6)
    assert np.array_equal(found.entries, book)
    got = {r.vec_id: (bytes(r.code), r.error, r.label) for r in found.codes.collect()}
    assert got == {r[0]: (bytes(c.tolist()), e, r[2]) for r, c, e in zip(rows, codes, errors)}


def test_repeated_rows_count_and_an_empty_table_gives_none(spark):
    twice = spark.createDataFrame([(1, [0.5] * 8, 1, "", 0.0)] * 2 + [(2, [0.25] * 8, None, "", 0.0)], SCHEMA)
    assert sorted(r.vec_id for r in coded(whole_vectors(twice, 4096)).codes.collect()) == [1, 1, 2]
    assert coded(whole_vectors(spark.createDataFrame([], SCHEMA), 4096)).codes.collect() == []
