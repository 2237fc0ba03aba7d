"""Each text operator against a plain Python version, on small rows that the tests build.

All texts are made up for the tests, odd ones included.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from engagelake.llm import (byte_bpe, fingerprints, language_id, language_model, licenses, near_duplicates, packing,
                            quality_rules, token_counts, web_archive, word_bpe)

DOCUMENTS = "doc_id long, text string, lang string, measured string"
WORDS = "the of and la le der die ent ion ung heit tion er es en ou ai eux".split()


def sentence(seed, length):
    return " ".join(random.Random(seed).choices(WORDS, k=length))


@pytest.fixture(scope="module")
def texts():
    base = sentence(1, 300)
    long = " ".join(sentence(k, 500) for k in range(60))
    return {1: base, 2: base, 3: base.replace(" ", "  ", 1) + " end", 4: None, 5: "", 6: " \n\t ", 7: "one", 8: long,
            9: "a \n \n b  c ", 10: "<|endoftext|> Héß! it's 12 ½", 11: "été " * 40, 12: sentence(5, 300), 13: base.upper()}


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, text, "en", "clash") for i, text in texts.items()], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENTS)


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def ids_of(packed):
    return np.frombuffer(packed, dtype="<u4").tolist()


@pytest.mark.parametrize("module", [word_bpe, byte_bpe])
def test_encoders_match_the_tokenizers_library(module):
    path = os.path.join(os.environ["TOKENIZER_DIR"], module.TOKENIZER_FILE)
    expected = tokenizers.Tokenizer.from_file(path)
    with open(path, "rb") as file:
        encoder = module.encoder(file.read())
    letters = "aabcdeeiinorst  THE'sdll<>|/w.\n\t\x1c\x85\xa0éÉßİΣσς漢字٣½²🙂#$!!0123"
    source = random.Random(1)
    cases = ["".join(source.choices(letters, k=source.randrange(60))) for _ in range(3000)]
    cases += ["a" * 300, "na" * 500, "x<|endoftext|>y", ""]
    encoded = encoder.encode(cases) if module is word_bpe else map(encoder.encode, cases)
    for text, packed in zip(cases, encoded, strict=True):
        assert ids_of(packed) == expected.encode(text, add_special_tokens=False).ids, text


def test_encoded_texts_decode_as_the_library_does(documents, texts, nothing):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_bpe.TOKENIZER_FILE))
    rows = by_id(word_bpe.encode_texts(documents))
    for i, text in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids_of(rows[i].ids) == ids and rows[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert word_bpe.encode_texts(nothing).count() == 0


def test_packed_pieces_hold_every_token_once(documents, texts, nothing):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER_FILE))
    pieces = collections.defaultdict(list)
    rows = packing.pack_documents(documents).collect()
    for row in sorted(rows, key=lambda r: r.start):
        assert row.start == len(pieces[row.doc_id]) and row.length in [1 << k for k in range(12)] and row.offset == 0
        pieces[row.doc_id] += ids_of(row.ids)
    assert len({row.sequence_id for row in rows}) == len(rows)
    for i, text in texts.items():
        assert pieces[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    assert packing.pack_documents(nothing).count() == 0


def test_batches_hold_sequences_of_one_length(spark, documents, scratch):
    packed = packing.pack_documents(documents, batch_tokens=4096)
    packing.write_buckets(packed, f"{scratch}/buckets")
    rows = spark.read.parquet(f"{scratch}/buckets").collect()
    batches = collections.defaultdict(list)
    for row in rows:
        batches[row.batch_id].append(row.length)
    assert len(rows) == packed.count() and all(len(set(lengths)) == 1 and sum(lengths) <= 4096 for lengths in batches.values())
    # Only the last batch of a length in one of the three tasks may have room left.
    open_batches = collections.Counter(lengths[0] for lengths in batches.values() if sum(lengths) < 4096)
    assert max(open_batches.values()) <= 3


def test_token_files_give_document_lengths(spark, documents, texts, scratch, monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK_TOKENS", 7)
    token_counts.write_token_files(documents, f"{scratch}/tokens")
    found = token_counts.count_document_tokens(spark, f"{scratch}/tokens").collect()
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER_FILE))
    lengths = [sum(token != token_counts.END_OF_DOCUMENT for token in tokenizer.encode(text or "").ids)
               for text in texts.values()]
    assert sorted(row.n_tokens for row in found) == sorted(lengths)


def test_quality_measurements_and_stage(documents, texts, nothing):
    rows = by_id(quality_rules.ledger(documents))
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = {k for k, window in enumerate(windows) if windows.count(window) > 1} if len(words) < 2000 else None
        assert rows[i].n_words == len(words) and rows[i].word_chars == sum(map(len, words))
        if often is not None:
            assert rows[i].n_repeat_words == len({k + d for k in often for d in range(3)})
    kept = quality_rules.keep_good_texts(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {i for i, row in rows.items() if row.failed == 0}
    assert quality_rules.ledger(nothing).count() == 0
    few = {row.rule: row.n_failed for row in quality_rules.ablation(quality_rules.ledger(documents)).collect()}
    assert few["few_words"] == sum(row.n_words < 50 for row in rows.values())


def test_licence_phrases_and_expressions():
    found = dict(zip(licenses.FIELDS, licenses.scan(
        "See the MIT License, the Apache-License!\nSPDX-License-Identifier: (MIT OR GPL-3.0-only) AND Apache-2.0 */"), strict=True))
    assert (found["n_base"], found["first_word"], found["last_word"]) == (2, 2, 5)
    assert found["base_labels"] == ["apache", "mit"] and found["accepted"] and found["score"] == 1
    assert licenses.expression_parts(b"mit or gpl-2.0 with classpath and isc")[0] == "mit gpl-2.0 classpath with isc and or".split()
    assert licenses.expression_parts(b"mit and") == ([], []) and licenses.expression_parts(b"(mit") == ([], [])
    assert not licenses.is_accepted("mit gpl-3.0 and".split())
    assert licenses.scan(None)[:5] == (0, 0, None, None, [])


@pytest.mark.parametrize(("tag", "names", "accepted"), [
    ("MIT and see the file", ["mit"], True), ("MIT", ["mit"], True), ("MIT, see LICENSE.", ["mit"], True),
    ("see the file", [], None), ("Apache-2.0 WITH LLVM-exception OR GPL-2.0+", ["apache-2.0", "gpl-2.0+", "llvm-exception"], True),
    ("GPL-3.0-only or something else", ["gpl-3.0-only"], False), ("(MIT OR see below", [], None), ("LicenseRef-Own-1 */", ["licenseref-own-1"], False),
    ("mit and isc or what", ["isc", "mit"], True), ("mit)", ["mit"], True), ("with mit", [], None)])
def test_prose_after_a_tag_is_no_licence(tag, names, accepted):
    found = dict(zip(licenses.FIELDS, licenses.scan(f"x\n# SPDX-License-Identifier: {tag}\nmit and more"), strict=True))
    assert found["labels"] == [f"spdx-{name}" for name in names] and found["accepted"] is accepted


def test_phrases_are_found_as_by_trying_every_place():
    phrases = {tuple(phrase.split()): label for phrase, label in (licenses.BASE_PHRASES | licenses.NOTICE_PHRASES).items()}
    words = sorted({word for phrase in phrases for word in phrase}) + ["é", "x1"]
    source = random.Random(9)
    for _ in range(300):
        parts = [" ".join(source.choice([*phrases, (source.choice(words),)])) for _ in range(source.randrange(12))]
        text = "".join(part.upper() + source.choice([" ", "-", "\n", ", ", ""]) for part in parts)
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("É", "é").lower())
        at = [(k, phrase) for k in range(len(own)) for phrase in phrases if tuple(own[k:k + len(phrase)]) == phrase]
        base = [(k, phrases[phrase]) for k, phrase in at if " ".join(phrase) in licenses.BASE_PHRASES]
        found = dict(zip(licenses.FIELDS, licenses.scan(text.replace("É", "é")), strict=True))
        assert (found["n_words"], found["n_base"]) == (len(own), len(base))
        assert (found["first_word"], found["last_word"]) == (min(base, default=(None,))[0], max(base, default=(None,))[0])
        assert found["base_labels"] == sorted({label for _, label in base})
        assert found["labels"] == sorted({phrases[phrase] for _, phrase in at})


def test_languages_are_told_apart(spark, nothing):
    own = {"aa": "the and of tion ing er".split(), "bb": "der die und ung heit en".split()}
    rows = [(k, " ".join(random.Random(k).choices(own[lang], k=40)), lang, "x") for k in range(60) for lang in [("aa", "bb")[k % 2]]]
    labelled = spark.createDataFrame(rows, DOCUMENTS)
    model = language_id.fit(labelled.filter("doc_id < 40"))
    found = by_id(language_id.identify(labelled, model))
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang, _ in rows if i >= 40)
    assert model.predict([None, "", "12 !?"]) == [("und", 0.0)] * 3
    assert language_id.fit(nothing).predict(["text"]) == [("und", 0.0)]


def test_texts_in_no_known_language_are_dropped(spark):
    """The texts are made up for the test: random letters of three scripts stand for languages that no label teaches."""
    source = random.Random(4)
    rows = [(k, sentence(k, 80), "aa" if k < 80 else None, "x") for k in range(100)]
    for k, letters in enumerate(["abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω"]):
        rows += [(1000 * (k + 1) + i, " ".join("".join(source.choices(letters, k=6)) for _ in range(60)), None, "x") for i in range(5)]
    mixed = spark.createDataFrame(rows, DOCUMENTS)
    assert set(by_id(language_id.keep_known_languages(mixed, language_id.fit(mixed)))) == set(range(100))
    unlabelled = mixed.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.keep_known_languages(unlabelled, language_id.fit(unlabelled)).count() == len(rows)


def test_code_lengths_are_probabilities_where_all_is_seen():
    counts = np.ones(language_id.SYMBOLS ** 4)
    bits = language_id.code_lengths(counts).reshape(-1, language_id.SYMBOLS)
    assert np.exp2(-bits).sum(axis=1) == pytest.approx(0.5)  # the other half is left for escapes


def test_scores_follow_token_counts_and_are_normalised(spark, documents, texts):
    learned = {i: text for i, text in texts.items() if i != 12}
    rows = by_id(language_model.score_texts(documents, documents.filter("doc_id != 12")))
    tokens = {i: [*(text or "").lower().split(), None] for i, text in texts.items() if i != 10}
    counts = collections.Counter(token for i in learned if i in tokens for token in tokens[i])
    counts.update([*"<|endoftext|> hÉß! it's 12 ½".replace("É", "é").split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        expected = sum(np.log10((counts[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in own)
        assert rows[i].base_score == pytest.approx(expected) and rows[i].n_known == sum(counts[token] > 0 for token in own)


def test_scores_without_documents_or_without_anything_to_learn(documents, nothing):
    assert language_model.score_texts(nothing, documents).count() == 0
    rows = by_id(language_model.score_texts(documents, nothing))
    assert len(rows) == 13 and {(row.n_known, row.train_tokens) for row in rows.values()} == {(0, 0)}
    assert rows[4].score == rows[5].score == pytest.approx(np.log10(1 / language_model.ENDINGS))


def test_model_learns_what_follows_and_stays_normalised():
    share = np.array([0.25, 0.25, 0.3, 0.2])
    model = language_model.BilinearModel(share)
    outputs = np.arange(4)
    for _ in range(200):
        before = np.random.default_rng(5).integers(0, 2, 1000)
        model.train(np.zeros(1000, dtype=int), before, before)
    for near in (0, 1):
        logs = model.log_scores(np.zeros(4, dtype=int), np.full(4, near), outputs, model.normalisers())
        assert np.exp(logs).sum() == pytest.approx(1, rel=1e-4)
        assert np.exp(logs[near]) > 0.9


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}


def test_fingerprints_estimate_likeness(documents, texts, nothing):
    rows = by_id(fingerprints.compared_fingerprints(documents))
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = texts[i] or "", texts[following] or ""
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        a, b = shingles(text), shingles(edited)
        assert rows[i].near_edited == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.15)
    assert rows[1].fingerprint == rows[2].fingerprint and len(rows[1].fingerprint) == fingerprints.BINS
    assert fingerprints.compared_fingerprints(nothing).count() == 0


def groups_by_all_pairs(texts, least_percent=85):
    """The smallest id that links reach, from comparing each text's set with every other."""
    root, sets = {i: i for i in texts}, {i: shingles(text) for i, text in texts.items()}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, one in sets.items():
        for b, other in sets.items():
            if a < b and one and 100 * len(one & other) >= least_percent * len(one | other):
                first, second = sorted((find(a), find(b)))
                root[second] = first
    return {i: find(i) for i in texts}


def test_duplicate_groups_match_all_pairs(spark, nothing):
    source, texts = random.Random(3), {}
    for group in range(12):
        words = [f"w{source.randrange(400)}" for _ in range(source.choice([4, 12, 60, 200]))]
        for copy in range(5):
            changed = list(words)
            for _ in range(copy // 2 * max(1, len(words) // 90)):
                changed[source.randrange(len(words))] = f"x{source.randrange(999)}"
            texts[100 + group * 5 + copy] = " ".join(changed)
    texts |= {1: None, 2: " ", 3: ""}
    expected = groups_by_all_pairs(texts)
    frame = spark.createDataFrame([(i, text, None, "x") for i, text in texts.items()], DOCUMENTS)
    found = by_id(near_duplicates.duplicate_groups(frame))
    assert {i: row.component_id for i, row in found.items()} == expected
    assert {row.doc_id for row in near_duplicates.keep_one_of_each(frame).collect()} == set(expected.values())
    assert near_duplicates.duplicate_groups(nothing).count() == 0


def test_crowded_region_loses_no_link(spark):
    """Many variants of one text whose likeness lies around the limit, so that most neighbours aren't linked."""
    source, words = random.Random(8), [f"w{k}" for k in range(120)]
    texts = {}
    for i in range(700):
        changed = list(words)
        for k in source.sample(range(len(words)), source.choice([1, 2, 2, 3])):
            changed[k] = f"x{source.randrange(40)}"
        texts[i] = " ".join(changed)
    frame = spark.createDataFrame([(i, text, None, "x") for i, text in texts.items()], DOCUMENTS)
    found = by_id(near_duplicates.duplicate_groups(frame))
    assert {i: row.component_id for i, row in found.items()} == groups_by_all_pairs(texts)


def test_pipeline_keeps_one_of_copies_that_share_four_fifths(spark):
    """Copies with two changed words share 81% of their union, those with one and ten more at the end 82%."""
    texts = {}
    for i in range(150):
        words = [f"t{i}w{k}" for k in range(100)]
        texts[2 * i] = " ".join(words)
        for k in (20, 60)[:1 + i % 2]:
            words[k] = "x"
        texts[2 * i + 1] = " ".join(words if i % 2 else [*words, *"abcdefghij"])
    frame = spark.createDataFrame([(i, text, None, "x") for i, text in texts.items()], DOCUMENTS)
    kept = {row.doc_id for row in corpus_pipeline.keep_one_of_each(spark, frame, "").collect()}
    assert kept == set(groups_by_all_pairs(texts, 80).values()) != set(groups_by_all_pairs(texts).values())


def test_one_row_of_each_group_stays_if_ids_repeat_or_are_missing(spark):
    """The marks in the last column tell the rows apart."""
    one, two, three = (" ".join(f"{name}{k}" for k in range(100)) for name in "abc")
    rows = [(7, one, None, "kept or copy"), (7, one, None, "kept or copy"), (None, one, None, "dropped"), (8, one + " end", None, "dropped"),
            (8, two, None, "other text"), (None, three, None, "no id"), (None, three, None, "no id")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, DOCUMENTS))
    assert kept.columns == ["doc_id", "text", "lang", "measured"]
    assert sorted(row.measured for row in kept.collect()) == ["kept or copy", "no id", "other text"]


def test_archives_keep_one_payload(spark, scratch):
    page = "<html>" + "é\r\n\r\n" * 60
    rows = [(5, "http://a/\r\nX: y", page), (3, "http://b", page), (9, None, page), (1, "u", "short"), (2, "u", "short"), (4, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {row.page_id: row for row in web_archive.archive_pages(pages, f"{scratch}/archive").collect()}
    assert {i: row.refers_to for i, row in found.items()} == {5: 3, 3: None, 9: 3, 1: None, 2: None, 4: None}
    assert found[3].html == page and found[5].record_type == "revisit" and found[5].payload_bytes == len(page.encode())
    assert all(found[i].payload_digest == hashlib.sha256((html or "").encode()).hexdigest() for i, _, html in rows)
    assert web_archive.archive_pages(pages.limit(0), f"{scratch}/none").count() == 0


def test_pages_are_restored_from_their_responses(spark, scratch):
    source, payloads = random.Random(6), [f"<p>{sentence(k, 40)}</p>" for k in range(30)]
    rows = [(i, f"http://site/{i}", source.choice([payloads[0], *payloads, str(i), None])) for i in range(400)]
    rows += [(None, "http://no-id", payloads[0]), (1000, "http://twice", "x" * 200), (1000, "http://twice", "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    read = web_archive.archive_pages(pages, f"{scratch}/archive")
    restored = web_archive.restore_pages(read).collect()
    assert sorted((row.url, row.html) for row in restored) == sorted((url, html or "") for _, url, html in rows)
    first = {}
    for i, _, html in sorted(row for row in rows if row[0] is not None and len(row[2] or "") >= 100):
        first.setdefault(html, i)
    for row in restored:
        original = first.get(row.html)
        assert row.refers_to == (None if row.page_id == original else original)
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    lost = web_archive.restore_pages(read.filter(f"record_type = 'revisit' or payload_digest != '{hashlib.sha256(payloads[0].encode()).hexdigest()}'"))
    assert {row.payload_digest for row in lost.filter("html is null").collect()} == {hashlib.sha256(payloads[0].encode()).hexdigest()}
