"""Ranked search against scoring every document, on texts that the tests make up."""

import collections
import math
import random
import re

import pytest

from engagelake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def ranked(documents, items, results):
    """Rows of the result, by scoring each document for each item."""
    counted = [(i, collections.Counter(terms(text))) for i, text in documents if terms(text)]
    n, length = len(counted), sum(sum(own.values()) for _, own in counted)
    holding = collections.Counter(term for _, own in counted for term in own)
    rows = []
    for item, text in items:
        scored = []
        for i, own in counted:
            norm = 50 + 50 * sum(own.values()) * n // length
            scored.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                                * (1_000_000_000 * own[term] // (1000 * own[term] + 20 * norm)) for term in set(terms(text)) if own[term]), i))
        best = sorted((score, i) for score, i in scored if score)[:results]
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(4000)] + ["été", "Été", "ÉTÉ", "naïve", "a_b", "C3PO", "x\x85y", "東京"]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.choice([1, 3, 20, 80, 400]))) for _ in range(700)]
    texts += [None, "", " \n", "...", *texts[:40], *["w1 w2 w3"] * 70, "w5 " * 5000]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def items(documents):
    return [(k, documents[9 * k][1]) for k in range(30)] + [(90, None), (91, ""), (92, "nowhere"), (93, "w1"), (94, "W2 w2 w3"), (95, "C3po, 東京")]


@pytest.mark.parametrize("postings,first", [(search.BLOCK_POSTINGS, search.FIRST_BLOCKS), (300, 2)])
def test_results_match_scoring_everything(spark, documents, items, monkeypatch, postings, first):
    monkeypatch.setattr(search, "BLOCK_POSTINGS", postings)
    monkeypatch.setattr(search, "FIRST_BLOCKS", first)
    table = spark.createDataFrame([(i, text, 1) for i, text in documents], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    found = search.search(table, asked, 10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(documents, items, 10)


def test_several_passes_give_the_same(spark, documents, items, monkeypatch):
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 13)
    table = spark.createDataFrame(documents, "doc_id long, text string")
    found = search.search(table, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == ranked(documents, items, 50)


def test_a_search_stops_early_and_still_finds_the_best():
    import numpy as np

    draw = np.random.default_rng(5)
    owner = np.repeat(np.arange(5000), 2)
    term = np.tile([0, 1], 5000)
    impact = (1e6 / draw.permutation(np.arange(1, 10001))).astype(np.int64)
    lists = search.ImpactLists(owner, term, impact, 5000, 2)
    whole = np.bincount(owner, impact).astype(np.int64)
    scores = lists.scores(np.array([0, 1]), 10, 0)
    assert np.count_nonzero(scores) < 500
    assert sorted(scores)[-10:] == sorted(whole)[-10:]


def test_missing_ids_and_empty_tables(spark):
    asked = spark.createDataFrame([(1, "one")], "item_id long, text string")
    table = spark.createDataFrame([(None, "one two"), (2, "one two"), (2, "one two")], "doc_id long, text string")
    assert [(row.rank, row.doc_id) for row in search.search(table, asked).sort("rank").collect()] == [(1, 2), (2, 2), (3, None)]
    assert search.search(table.limit(0), asked).collect() == []
    assert search.search(table, asked.limit(0)).collect() == []
