"""Benchmark items in texts, against a comparison with every window (all texts made up for the tests)."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lineledger.llm import decontamination as D

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string"


def bag(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_changed_items_are_found_as_by_comparing_all_windows(spark):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, draw.choices(words, k=draw.randrange(15, 60))) for i in range(60)]
    docs = []
    for copy in range(5):
        for i, item in items:
            changed = list(item)
            for _ in range(copy % 3):
                changed[draw.choice([0, 1, len(item) - 1, draw.randrange(len(item))])] = "changed"
            docs.append((i * 10 + copy, draw.choices(words, k=draw.randrange(40)) + changed + draw.choices(words, k=20)))
    expected = set()
    bags = [(item_id, len(item), bag(item)) for item_id, item in items]
    for doc_id, text in docs:
        whole = bag(text)
        for item_id, length, own in bags:
            if whole.keys() & own.keys() and any(similarity(bag(text[at:at + length]), own) >= 0.8 for at in range(len(text))):
                expected.add((doc_id, item_id))
    found = {(r.doc_id, r.item_id) for r in D.contaminated(
        spark.createDataFrame([(i, " ".join(t)) for i, t in docs], DOCS), spark.createDataFrame([(i, " ".join(t)) for i, t in items], ITEMS)).collect()}
    assert len(expected) > 150 and found <= expected
    assert len(found) >= 0.97 * len(expected)


def test_fingerprints_within_the_radius_share_a_listed_block(spark):
    draw = random.Random(5)
    rows = []
    for _ in range(300):
        one = draw.getrandbits(64)
        other = one
        for bit in draw.sample(range(64), draw.randrange(16)):
            other ^= 1 << bit
        rows.append(tuple(x - (1 << 64) if x >> 63 else x for x in (one, other)))
    pairs = spark.createDataFrame(rows, "a long, b long")
    assert pairs.where(F.arrays_overlap(D.blocks(F.col("a")), D.neighbour_blocks(F.col("b"), 15))).count() == 300


def test_repeated_shingles_weigh_as_often_as_they_occur(spark):
    rows = spark.createDataFrame([([1, 1, 2], [1, 2, 2]), ([1, 2, 3], [3, 2, 4])], "a array<long>, b array<long>")
    assert [r[0] for r in rows.select(D.weighted_similarity(F.col("a"), F.col("b"))).collect()] == [0.5, 0.5]


def test_short_items_can_be_left_out(spark):
    docs = spark.createDataFrame([(1, "he said yes"), (2, "yes the five words of this item are here")], DOCS)
    items = spark.createDataFrame([(1, "Yes"), (2, "five words of this item")], ITEMS)
    found = lambda least: sorted((r.doc_id, r.item_id) for r in D.contaminated(docs, items, least_words=least).collect())
    assert found(1) == [(1, 1), (2, 1), (2, 2)]
    assert found(5) == [(2, 2)]
