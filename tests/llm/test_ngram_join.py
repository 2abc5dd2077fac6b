"""Groups of similar texts against a comparison of all pairs."""

import os
import random
from fractions import Fraction

import numpy as np
import pytest

import corpus_pipeline
from lineledger.llm import ngram_join

SCHEMA = "doc_id long, text string, component_id string"


def brute_force(rows, width, similarity):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = []
    for _, text, _ in rows:
        words = (text or "").translate(lower).encode().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and Fraction(len(a & b), len(a | b)) >= similarity:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    least = {}
    for i, (doc_id, _, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(least.get(root(i), doc_id), doc_id)
    return sorted(((d, len(s), least.get(root(i)) if s else d) for i, ((d, _, _), s) in enumerate(zip(rows, sets))), key=str)


def edited(words, changes, draw):
    """Made-up near copies: some words replaced, dropped or doubled."""
    out = list(words)
    for _ in range(changes):
        at = draw.randrange(len(out))
        out[at : at + 1] = draw.choice([["x%d" % draw.randrange(9)], [], [out[at], out[at]]])
    return " ".join(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_all_pairs(spark, seed):
    draw = random.Random(seed)
    rows, n = [], 0
    for length in (6, 9, 40, 66, 150):
        base = ["w%d" % draw.randrange(500) for _ in range(length)]
        for _ in range(60):
            rows.append((n, edited(base, draw.randrange(1 + length // 12), draw), "clash"))
            n += 7
    rows += [(None, rows[5][1], None), (None, "only here", None), rows[9], (3, None, None), (4, "", None), (5, " \n\t", None), (6, "One", None), (8, "oNE", None)]
    draw.shuffle(rows)
    found = ngram_join.similar_groups(spark.createDataFrame(rows, SCHEMA), 4, Fraction(85, 100))
    got = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str)
    assert got == brute_force(rows, 4, Fraction(85, 100))


def test_split_groups_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", 10)
    draw = random.Random(3)
    base = ["w%d" % i for i in range(80)]
    rows = [(i, edited(base, draw.randrange(9), draw), None) for i in range(120)]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, SCHEMA), 5, Fraction(4, 5))
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == brute_force(rows, 5, Fraction(4, 5))


def test_pairs_compared_in_parts_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "LEAST_PAIRS", 10)
    at_once, compare = [], ngram_join._compared
    monkeypatch.setattr(ngram_join, "_compared", lambda pairs, *rest: at_once.append(pairs.count()) or compare(pairs, *rest))
    draw = random.Random(4)
    rows = []
    for _ in range(12):
        base = ["w%d" % draw.randrange(500) for _ in range(60)]
        rows += [(len(rows) + i, edited(base, draw.randrange(7), draw), None) for i in range(12)]
    found = ngram_join.similar_groups(spark.createDataFrame(rows, SCHEMA), 5, Fraction(4, 5))
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()), key=str) == brute_force(rows, 5, Fraction(4, 5))
    assert sum(n > 0 for n in at_once) > 3


def test_one_text_of_each_group_is_kept_with_one_shuffle_of_texts(spark, monkeypatch):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "x"), (3, "g h i j k l", "x"),
            (None, "only here and nowhere else", "x"), (None, "g h i j k l", "x"), (4, None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    groups = spark.createDataFrame([(1, 1), (1, 1), (2, 1), (3, 3), (None, None), (None, 3), (4, 4)], "doc_id long, component_id long")
    monkeypatch.setattr(ngram_join, "similar_groups", lambda *_: groups)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[i] for i in (0, 3, 4, 5, 6)}, key=str)
        plan = kept._jdf.queryExecution().executedPlan().toString().splitlines()
        assert not [line for line in plan if "Exchange hashpartitioning" in line and "text" in line]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_empty_table(spark):
    assert ngram_join.similar_groups(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("limit", [100_000, 100])
def test_members_alike_but_far_from_the_pivot_send_on_few_pairs(spark, monkeypatch, limit):
    """800 members share a passage with the pivot and a long rest with each other."""
    monkeypatch.setattr(ngram_join, "GROUP_ROWS", limit)
    n, common = 800, list(range(200))
    rows = [(i, -1, 400, 401, False, [*common[:120], 1_000 + i]) for i in range(n)]
    compared = spark.createDataFrame(rows, "x long, y long, size int, apart int, linked boolean, difference array<long>")
    none = spark.createDataFrame([], "node long, component long")
    found = ngram_join._apart(compared, none, Fraction(4, 5), True)
    assert n - 1 <= found.count() < n * (1 if limit > n else 9)
    together = spark.createDataFrame([(i, 0) for i in range(n)], "node long, component long")
    assert ngram_join._apart(compared, together, Fraction(4, 5), False).count() == 0


def test_short_differences_settle_links_on_the_spot(spark):
    # Sizes of 100: members differ in 2 x 10 elements from each other, or in 2 x 15, which is too much for 80%.
    rows = [(i, -1, 100, 20, False, [*range(10), *range(100 * i + 100, 100 * i + 110)]) for i in range(300)]
    rows += [(i, -1, 100, 30, False, list(range(100 * i + 100, 100 * i + 130))) for i in range(300, 310)]
    compared = spark.createDataFrame(rows, "x long, y long, size int, apart int, linked boolean, difference array<long>")
    none = spark.createDataFrame([], "node long, component long")
    for opening in (True, False):
        found = ngram_join._apart(compared, none, Fraction(4, 5), opening).collect()
        assert len(found) == 299 and all(r.certain and r.y < 300 for r in found)


def test_a_groups_links_are_found_in_one_task_and_span_it(spark):
    """Made-up sets: two kinds of near copies that share half of their shingles, and sets at all distances from them."""
    draw = np.random.default_rng(5)
    kinds = [np.arange(100), np.arange(50, 150)]
    sets = []
    for i in range(300):
        base = kinds[i % 2]
        changes = draw.integers(0, 9 if i % 10 else 30)
        sets.append(set(draw.permutation(base)[changes:].tolist()) | set(draw.integers(1_000, 9_000, changes).tolist()))
    packed = [(i, ngram_join._packed(np.sort(np.array(list(s), np.uint64) << np.uint64(24)))) for i, s in enumerate(sets)]
    classes = spark.createDataFrame(packed, "set_id long, shingles binary")
    links = [tuple(r) for r in ngram_join._compared(classes.selectExpr("set_id as x", "7L as y"), classes, Fraction(4, 5)).collect()]
    similar = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets) if i != j and 5 * len(a & b) >= 4 * len(a | b)}
    assert set(links) <= similar
    components = [ngram_join.Unions(np.arange(300)) for _ in range(2)]
    assert all(components[0].join(x, y) for x, y in links)
    for x, y in similar:
        components[1].join(x, y)
    parts = [{frozenset(np.flatnonzero(c.all() == root).tolist()) for root in set(c.all().tolist())} for c in components]
    assert parts[0] == parts[1] and 2 < len(parts[0]) < 100


def test_only_what_the_groups_need_stays_on_disk(spark, work_dir):
    text = " ".join("w%d" % i for i in range(60))
    docs = spark.createDataFrame([(i, f"{text} {i}", None) for i in range(9)], SCHEMA)
    before = set(os.listdir(f"{work_dir}/llm")) if os.path.exists(f"{work_dir}/llm") else set()
    groups = ngram_join.similar_groups(docs)
    left = {name.rsplit("-", 1)[0] for name in set(os.listdir(f"{work_dir}/llm")) - before}
    assert left == {"profiles", "edges"} and {r.component_id for r in groups.collect()} == {0}
