"""Every corpus operator on small texts made up for the tests, odd rows included."""

import random

import numpy as np
import pytest

import corpus_pipeline
from lineledger.llm import decontamination, language, line_quality, packing, passages, quality_rules, sharding, url_filter

DRAW = random.Random(4)
WORDS = ["".join(DRAW.choice("aeioulmnrst") for _ in range(DRAW.randrange(2, 9))) for _ in range(400)]
ODD = [(None, "a null id"), (900, None), (901, ""), (902, " \n "), (903, "Zürich…"), (903, "Zürich…")]
DOCS = "doc_id long, text string"


def prose(n, words=WORDS):
    return " ".join(DRAW.choice(words) for _ in range(n))


def test_quality_rules_learn_what_is_bad(spark):
    good = [(i, prose(60)) for i in range(120)]
    bad = [(i, " ".join(w + "***" for w in prose(60).split())) for i in range(200, 260)]
    docs = spark.createDataFrame([(*row, 1) for row in good + bad + ODD], f"{DOCS}, n_words int")
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:80]] + [(i, 0) for i, _ in bad[:40]] + [(7, None), (None, 0)], "doc_id long, quality int")
    kept = quality_rules.passing(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in good}
    assert quality_rules.judge(docs, labels).count() == docs.count()


def test_line_field_scores_held_out_texts(spark):
    good = [(i, "\n".join(prose(12) + "." for _ in range(5))) for i in range(120)]
    bad = [(i, "\n".join(prose(6).upper() + "!! | $$" for _ in range(5))) for i in range(200, 320)]
    docs = spark.createDataFrame(good + bad + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good[:80] + bad[:80]], "doc_id long, quality int")
    from pyspark.sql import functions as F

    scores = {r.doc_id: r.score for r in line_quality.scored(docs, line_quality.fit(docs, labels, F.lit(True))).collect()}
    assert min(scores[i] for i, _ in good[80:]) > 0.7 > max(scores[i] for i, _ in bad[80:])
    assert scores[900] == scores[901] == 0


def test_marginals_equal_all_labellings():
    features, bounds = np.random.default_rng(1).normal(size=(4, 2)), np.array([0, 4])
    field = line_quality.LineField(np.array([0.7, -1.1]), 0.9)
    own, weight, good = features @ field.weights, 0.0, np.zeros(4)
    for code in range(16):
        label = np.array([code >> i & 1 for i in range(4)])
        w = np.exp(own @ label + field.stay * (label[1:] == label[:-1]).sum())
        weight, good = weight + w, good + w * label
    assert field.marginals(features, bounds)[0] == pytest.approx(good / weight)


def test_languages_of_held_out_texts(spark):
    from pyspark.sql import functions as F

    other = ["".join(DRAW.choice("bcdfghkpvwxyü") for _ in range(5)) for _ in range(300)]
    rows = [(i, prose(30, other if i % 2 else WORDS), "xx" if i % 2 else "yy") for i in range(200)] + [(*r, None) for r in ODD] + [(904, "12 34 !", "xx")]
    docs = spark.createDataFrame(rows, f"{DOCS}, lang string")
    found = {r.doc_id: r for r in language.identified(docs, language.fit(docs, F.col("doc_id") < 120)).collect()}
    assert np.mean([found[i].lang_pred == ("xx" if i % 2 else "yy") for i in range(120, 200)]) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902, 904)] == ["und"] * 4


def test_benchmark_items_are_found(spark):
    items = [(1, prose(30)), (2, prose(3)), (3, None), (4, ""), (5, prose(25))]
    near = items[4][1].split()
    near[0] = "changed"
    docs = [(1, f"{prose(40)} {items[0][1].upper()} {prose(9)}"), (2, f"{prose(5)} {items[1][1]}"), (3, prose(80)), (None, " ".join(near)), *ODD]
    found = decontamination.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.item_id, r.first_word) for r in found), key=str) == [(1, 1, 40), (2, 2, 5), (None, 5, 0)]


def test_repeated_passages_are_found_and_cut(spark):
    shared = prose(80)
    near = shared.split()
    near[40] = "changed"
    beat = " ".join(["tick tack"] * 60)
    docs = [(1, f"{prose(70)} {shared}"), (2, f"Own words. {' '.join(near)}\nand an end"), (3, prose(90)), (4, shared), (5, f"{prose(9)} {beat}"), (6, f"{prose(20)} {beat}"), *ODD]
    docs = spark.createDataFrame(docs, DOCS)
    found = passages.repeated_passages(docs)
    assert {r.doc_id for r in found.collect()} == {2, 4, 6}
    left = {r.doc_id: r.text for r in passages.without_passages(docs, found).collect()}
    assert left[2] == "Own words. and an end" and 4 not in left and len(left[6].split()) < 25 and 901 in left


def test_passage_whose_pieces_earlier_documents_hold_one_by_one(spark):
    shared = prose(76).split()
    rows = [(i, f"{prose(30)} {' '.join(shared[i * 12 : i * 12 + 40])} {prose(30)}") for i in range(4)]
    rows += [(i, f"{prose(40)} {' '.join(shared)} {prose(40)}") for i in (10, 11)]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).where("doc_id = 11 and source_id = 10").collect()
    assert [(r.first_word, r.n_words, r.source_word) for r in found] == [(40, 76, 40)]


def test_passages_with_changed_words_are_found(spark):
    rows, n = [], 40
    for k, share in enumerate((0.05, 0.1, 0.15, 0.2)):
        for i in range(n):
            shared = prose(80).split()
            changed = list(shared)
            for at in DRAW.sample(range(1, 79), int(80 * share)):
                changed[at] = f"other{at}"
            rows += [(1000 * k + i, f"{prose(40)} {' '.join(shared)} {prose(40)}"), (1000 * k + 500 + i, f"{prose(70)} {' '.join(changed)} {prose(30)}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, DOCS)).where("doc_id = source_id + 500").select("doc_id").distinct().collect()
    recall = [sum(r.doc_id // 1000 == k for r in found) / n for k in range(4)]
    assert min(recall[:3]) >= 0.95 and recall[3] >= 0.8, recall


def test_short_lines_of_several_documents_are_no_passage(spark):
    lines = [prose(35) for _ in range(4)]
    rows = [(i, f"{prose(30)} {line} {prose(30)}") for i, line in enumerate(lines)] + [(10, " ".join(lines))]
    assert passages.repeated_passages(spark.createDataFrame(rows, DOCS)).count() == 0


def test_shards_are_even_and_hold_every_row(spark):
    rows = sharding.shuffled_shards(spark.createDataFrame([(i % 50, None) for i in range(1003)], "doc_id long, extra string").repartition(7), 8).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert all(x == list(range(len(x))) for x in sizes) and {len(x) for x in sizes} == {125, 126}
    matrix = sharding.communication_matrix([10**10, 5, 10**9], [11 * 10**9 // 2, 11 * 10**9 // 2 + 5], 1)
    assert matrix.sum(axis=1).tolist() == [10**10, 5, 10**9] and matrix.sum() == 11 * 10**9 + 5


def test_boundaries_waste_least(spark):
    from itertools import combinations

    counts = {n: DRAW.randrange(1, 9) for n in DRAW.sample(range(1, 60), 9)}
    cost = lambda ends: sum(c * (min(e for e in ends if e >= n) - n) for n, c in counts.items())
    best = min(cost((*some, max(counts))) for some in combinations(sorted(counts)[:-1], 2))
    assert cost(packing.best_boundaries(counts, 3)) == best
    docs = spark.createDataFrame([(i, prose(1 + i * 7)) for i in range(40)] + ODD, DOCS)
    rows = packing.packed(docs, context=100, batch_tokens=400, buckets=4).collect()
    assert sum(r.n_tokens for r in rows) == sum(1 + i * 7 for i in range(40)) + 3 + 2
    assert len({(r.padded_tokens, r.batch, r.place) for r in rows if r.batch is not None}) == sum(r.batch is not None for r in rows)


def test_aliases_share_a_block_unless_allowed(spark):
    rows = [(1, "http://a.org/x", '<link rel="canonical" href="http://b.com/bad/1">'), (2, "https://B.com/bad/1?utm_source=q#t", None), (3, "http://c.org/ok/1", '<meta http-equiv="refresh" content="0;url=http://b.com/bad/2">'),
            (4, "http://d.org/", '<link href="//b.com/bad/2" rel=canonical>'), (5, None, None), (6, "no address", "")]
    rules = [url_filter.UrlRule("block", "b.com/bad/"), url_filter.UrlRule("allow", "org/ok/")]
    found = url_filter.judged(spark.createDataFrame(rows, "page_id long, url string, html string"), rules)
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "allow"}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], f"{DOCS}, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    assert quality_rules.judge(docs, labels).count() == 0
    assert passages.repeated_passages(docs).count() == decontamination.contaminated(docs, items).count() == 0
    assert packing.packed(docs).count() == sharding.shuffled_shards(docs, 4).count() == 0
    assert len(corpus_pipeline.STAGES) == 5
