"""Token alignment against a plain Python version, on texts that the tests make up."""

import collections
import hashlib
import os
import random

import pytest
import sentencepiece
import tokenizers

from engagelake.llm import alignment, word_bpe

WORDS = "the of and la le der die ent ion ung heit tion er es en ou ai eux été Größe <|endoftext|> 東京 naïve ½ 🙂 \n \t a b".split(" ")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    made = {k: draw.choice([" ", "  ", "\n", " "]).join(draw.choices(WORDS, k=draw.randrange(1, 60))) for k in range(60)}
    odd = [None, "", " ", "  ", " a", "a ", "\n a", "a \n b", "x" * 300, "▁ is a piece's sign", "\x00 null", "<0x41> <s> </s>",
           "é composed", "　wide", "a\r\n b", "ſ ﬁ", "الله 한국어", made[0], made[0], " ".join(made.values()) * 5]
    return made | {100 + k: text for k, text in enumerate(odd)}


def plain_alignment(text, first, second, first_bytes, second_bytes):
    """Groups as text and the linked pairs, byte by byte."""
    if not text:
        return 0, 0, [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    cover_a = [k for k, token in enumerate(a) for _ in first_bytes(token)]
    cover_b = [k for k, token in enumerate(b) for _ in second_bytes(token)]
    whole = (" " + text).encode()
    if b"".join(map(first_bytes, a)) != whole or b"".join(map(second_bytes, b)) != whole:
        return 0, 0, [], []
    links = sorted(set(zip(cover_a, cover_b)))
    groups, start = [], 0
    for at in range(1, len(whole) + 1):
        if at == len(whole) or cover_a[at] != cover_a[at - 1] and cover_b[at] != cover_b[at - 1]:
            groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(cover[start:at]))) for ids, cover in ((a, cover_a), (b, cover_b))))
            start = at
    return len(a), len(b), groups, [(a[i], b[j]) for i, j in links]


@pytest.fixture(scope="module")
def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = {character: byte for byte, character in word_bpe.byte_characters().items()}

    def second_bytes(token):
        piece = second.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(token) else piece.replace("▁", " ").encode()

    found = {k: plain_alignment(text, first, second, lambda token: bytes(characters[c] for c in first.id_to_token(token)), second_bytes)
             for k, text in texts.items()}
    counts = collections.Counter(pair for *_, links in found.values() for pair in set(links))
    best = collections.defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return {k: (a, b, len(groups), len(links), sum(counts[pair] == best[pair[0]] for pair in links), sum(counts[pair] for pair in links),
                hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "", ";".join(groups))
            for k, (a, b, groups, links) in found.items()}


@pytest.mark.parametrize("most_held", [alignment.MOST_HELD_PAIRS, 40, 0])
def test_links_match_a_byte_by_byte_version(spark, texts, expected, most_held):
    documents = spark.createDataFrame([(k, text, 1) for k, text in texts.items()], "doc_id long, text string, row int").repartition(4)
    rows = alignment.document_links(documents, most_held=most_held).collect()
    assert {row[0]: tuple(row[1:]) for row in rows} == {k: value[:-1] for k, value in expected.items()} and len(rows) == len(texts)


def test_groups_are_given_as_text(spark, texts, expected):
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert dict(map(tuple, alignment.aligned_groups(documents).collect())) == {k: value[-1] for k, value in expected.items()}


def test_repeated_rows_and_missing_ids_count_and_an_empty_table_stays_empty(spark):
    rows = [(1, "the same"), (1, "the same"), (None, "the same"), (None, None)]
    links = alignment.document_links(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((row.doc_id or 0, row.n_links, row.count_sum) for row in links) == [(0, 0, 0), (0, 2, 6), (1, 2, 6), (1, 2, 6)]
    assert alignment.document_links(spark.createDataFrame([], "doc_id long, text string")).collect() == []
