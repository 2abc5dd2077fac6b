"""What operators leave in the work folder."""

import os

from lineledger.llm import passages, tables
from lineledger.llm.graph import connected_components


def left_by(work_dir, run):
    """The tables that are still there after ``run``, and its rows."""
    folder = f"{work_dir}/llm"
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    result = run()
    names = sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before)
    return names, result.collect()


def test_seeds_and_chains_go_once_passages_are_found(spark, work_dir):
    shared = " ".join("w%d" % i for i in range(80))
    docs = spark.createDataFrame([(1, f"one {shared}"), (2, f"two {shared} more")], "doc_id long, text string")
    names, rows = left_by(work_dir, lambda: passages.repeated_passages(docs))
    assert names == ["parts"] and [(r.doc_id, r.source_id, r.n_words) for r in rows] == [(2, 1, 80)]


def test_only_the_last_edges_of_connected_components_stay(spark, work_dir):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    names, rows = left_by(work_dir, lambda: connected_components(edges, "a", "b"))
    assert names == ["edges"] and {(r.node, r.component) for r in rows} == {(i, 0) for i in range(21)}


def test_texts_are_searched_for_seeds_once_and_shuffled_once_a_step(spark, monkeypatch):
    plans, write = {}, tables._written
    monkeypatch.setattr(tables, "_written", lambda df, name: plans.update({name: df._jdf.queryExecution().optimizedPlan().toString()}) or write(df, name))
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b d")], "doc_id long, text string")
    assert passages.repeated_passages(docs).count() == 0
    assert plans["seeds"].count("MapInArrow") == 1
    assert plans["parts"].count("Join") == plans["source-words"].count("Join") == 1
