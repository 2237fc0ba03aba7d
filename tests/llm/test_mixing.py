"""Mixing by weights against plain arithmetic, on texts that the tests make up."""

import collections
import random

import pytest

from engagelake.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string"


def filled(sizes, weights, budget, most_times):
    """Targets by weight, resharing what is over the limit until nothing is."""
    targets, open_ = {}, set(sizes)
    while open_:
        level = (budget - sum(targets.values())) / sum(weights[source] for source in open_)
        over = {source for source in open_ if level * weights[source] >= most_times * sizes[source]}
        targets |= {source: most_times * sizes[source] for source in over} if over else {source: level * weights[source] for source in open_}
        open_ = open_ - over if over else set()
    return targets


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(11)
    rows = [(i, draw.choice(["web", "web", "web", "books", "Ärzte", "code", "a", None]), "word " * int(draw.paretovariate(0.8))) for i in range(900)]
    return rows + [(1000, "silent", None), (1001, "silent", ""), (1002, "huge", "w w\tw\n" * 9000), (1003, "tiny", "one"), *rows[:5]]


@pytest.fixture(scope="module")
def table(spark, documents):
    return spark.createDataFrame([(*row, "clash") for row in documents], SCHEMA).repartition(6)


@pytest.mark.parametrize("share,most_times", [(1.5, 2), (0.3, 1), (2.0, 2), (2.9, 3)])
def test_sources_reach_their_targets(documents, table, share, most_times):
    sizes = collections.Counter()
    for _, source, text in documents:
        sizes[source] += len((text or "").encode().split())
    names = sorted(sizes, key=lambda source: (source is None, source))
    expected = filled(sizes, {source: (3, 1, 2)[k % 3] for k, source in enumerate(names)}, share * sum(sizes.values()), most_times)
    of, taken = {i: source for i, source, _ in documents}, collections.Counter()
    rows = mixing.document_shares(table, share, most_times).collect()
    for row in rows:
        assert 0 <= row.taken <= most_times * row["size"] and row.source_size == sizes[of[row.doc_id]]
        assert row.target == pytest.approx(expected[of[row.doc_id]], rel=1e-9, abs=1e-6)
        taken[of[row.doc_id]] += row.taken
    assert collections.Counter(row.doc_id for row in rows) == collections.Counter(i for i, *_ in documents)
    assert all(abs(taken[source] - target) <= len(sizes) for source, target in expected.items())


def test_reruns_agree_however_the_rows_lie(table):
    shares = [sorted(map(tuple, mixing.document_shares(table.repartition(n)).collect())) for n in (1, 7)]
    assert shares[0] == shares[1]


def test_sources_advance_in_step(spark, documents, table):
    weights = spark.createDataFrame([("web", 3.0), ("books", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mixed_documents(table, weights, share=0.2).collect()
    assert mixed == sorted(mixed, key=lambda row: row.mix_position) and {row["size"] for row in mixed} == {"clash"}
    assert [row.mix_position for row in mixed][1:] == [row.mix_position + row.mix_words for row in mixed][:-1]
    assert all(len(row.text.split()) == row.mix_words for row in mixed)
    half = [row for row in mixed if row.mix_position < mixed[-1].mix_position / 2]
    longest = max(row.mix_words for row in mixed)
    for rows in (half, mixed):
        sent = collections.Counter()
        for row in rows:
            sent[row.source] += row.mix_words
        assert abs(sent["web"] - 3 * sent["books"]) <= 4 * longest and abs(sent[None] - sent["books"]) <= 2 * longest


def test_a_cut_text_ends_with_its_last_word():
    assert list(mixing.first_words([(" été\n b  c ", 2), ("a b ", 2), ("a", 1), ("a b", 1)])) == [" été\n b", "a b ", "a", "a"]


def test_an_empty_table_gives_no_rows(spark):
    assert mixing.document_shares(spark.createDataFrame([], SCHEMA)).collect() == []
    silent = spark.createDataFrame([(1, "a", None, ""), (None, None, " ", "")], SCHEMA)
    assert sorted((row.target, row.taken) for row in mixing.document_shares(silent).collect()) == [(0.0, 0), (0.0, 0)]
