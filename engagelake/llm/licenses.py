"""Licence notices and identifier tags in whole texts.

One Aho-Corasick automaton finds all notice phrases and tags in the text's words, in one pass. Tags
such as ``SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause`` hold expressions
of identifiers with ``and``, ``or`` and ``with``; these are put into operator order with a
shunting-yard parser and evaluated against the accepted licences.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.texts import lower_ascii, text_udf
from engagelake.sources.tables import read_table

BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Names of other licences and characteristic words of well-known notices, which need not name theirs.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge": "mit-notice",
    "redistribution and use in source and binary forms": "bsd-notice",
    "permission to use copy modify and or distribute this software": "isc-notice",
    "this program is free software you can redistribute it": "gpl-notice",
    "this library is free software you can redistribute it": "lgpl-notice",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "dedicated to the public domain": "public-domain",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "artistic license": "artistic",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "reserved",
}
ACCEPTED = frozenset({"mit", "apache-2.0", "bsd-2-clause", "bsd-3-clause", "isc", "0bsd", "unlicense", "cc0-1.0", "cc-by-4.0"})
# Licence identifiers that tags use, in lower case.
IDENTIFIERS = frozenset("""
    0bsd afl-2.1 afl-3.0 agpl-3.0 agpl-3.0-only agpl-3.0-or-later apache-1.1 apache-2.0 artistic-1.0 artistic-2.0
    blueoak-1.0.0 bsd-1-clause bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause bsl-1.0
    busl-1.1 bzip2-1.0.6 cc-by-3.0 cc-by-4.0 cc-by-nc-4.0 cc-by-nc-nd-4.0 cc-by-nc-sa-4.0 cc-by-nd-4.0 cc-by-sa-3.0
    cc-by-sa-4.0 cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 curl ecl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 ftl gfdl-1.3
    gfdl-1.3-only gfdl-1.3-or-later gpl-1.0-or-later gpl-2.0 gpl-2.0-only gpl-2.0-or-later gpl-3.0 gpl-3.0-only
    gpl-3.0-or-later hpnd icu ijg isc lgpl-2.0-only lgpl-2.0-or-later lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0
    lgpl-3.0-only lgpl-3.0-or-later libpng-2.0 lppl-1.3c mit mit-0 mpl-1.1 mpl-2.0 mpl-2.0-no-copyleft-exception ms-pl
    ms-rl mulanpsl-2.0 ncsa odbl-1.0 ofl-1.1 openssl osl-3.0 postgresql psf-2.0 python-2.0 ruby sspl-1.0 unicode-3.0
    unicode-dfs-2016 unlicense upl-1.0 vim w3c wtfpl x11 zlib zpl-2.1
""".split())
# Exceptions may be written in full, as in classpath-exception-2.0, or by their name alone.
EXCEPTION = re.compile(r"(?:autoconf|bison|classpath|font|gcc|llvm|openssl|qt-gpl|u-boot|wxwindows)(?:-exception(?:-[0-9.]+)?)?|linux-syscall-note")
CUSTOM = re.compile(r"licenseref-[a-z0-9.-]*[a-z0-9]")
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(rb"spdx-license-identifier:[ \t]*([^\n]*)")
EXPRESSION_PART = re.compile(rb"[()]|[^\s()]+")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "array<string>",
          "labels": "array<string>", "expressions": "array<string>", "accepted": "boolean", "score": "double"}
# Letters, digits and all characters beyond ASCII make words; everything else separates them.
WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))


def is_identifier(name: str, after_with: bool) -> bool:
    """Whether the lower-case name is a licence (or, after ``with``, an exception); ``+`` means later versions too."""
    if after_with:
        return EXCEPTION.fullmatch(name) is not None
    return name.removesuffix("+") in IDENTIFIERS or CUSTOM.fullmatch(name) is not None


def expression_parts(expression: bytes) -> tuple[list[str], list[str]]:
    """The expression in postfix order and its identifiers; both empty if it isn't well formed.

    Prose after a tag ends the expression before its first word that isn't an identifier, and
    before an operator that leads to that word.
    """
    output, operators, names, operand_next = [], [], [], True
    for part in (found.decode() for found in EXPRESSION_PART.findall(expression)):
        if operand_next and part == "(":
            operators.append(part)
        elif operand_next and is_identifier(part.rstrip(".,;"), operators[-1:] == ["with"]):
            output.append(part.rstrip(".,;"))
            names.append(output[-1])
            operand_next = False
        elif not operand_next and part in PRECEDENCE:
            while operators and operators[-1] != "(" and PRECEDENCE[operators[-1]] >= PRECEDENCE[part]:
                output.append(operators.pop())
            operators.append(part)
            operand_next = True
        elif not operand_next and part == ")" and "(" in operators:
            while (operator := operators.pop()) != "(":
                output.append(operator)
        else:
            if operand_next and operators and operators[-1] != "(" and part not in (*PRECEDENCE, ")"):
                operators.pop()
                operand_next = False
            break
    if operand_next or "(" in operators:
        return [], []
    return output + operators[::-1], names


def is_accepted(postfix: list[str], accepted: frozenset = ACCEPTED) -> bool:
    """Whether the accepted licences satisfy the expression; an exception keeps its licence's standing."""
    values = []
    for part in postfix:
        if part in PRECEDENCE:
            second, first = values.pop(), values.pop()
            values.append({"or": first or second, "and": first and second, "with": first}[part])
        else:
            values.append(part.removesuffix("+") in accepted)
    return bool(values) and values[-1]


@functools.lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """All phrases, each between spaces, with their label and number of words."""
    found = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | NOTICE_PHRASES).items():
        found.add_word(f" {phrase} ", (label, len(phrase.split()), phrase in BASE_PHRASES))
    found.add_word(f" {TAG_PHRASE} ", (None, len(TAG_PHRASE.split()), False))
    found.make_automaton()
    return found


def scan(text: str | None) -> tuple:
    """The licence findings of one whole text, in the order of FIELDS."""
    raw = lower_ascii(text)
    words = raw.translate(WORD_BYTES).split()
    joined = (b" " + b" ".join(words) + b" ").decode("latin-1")
    starts, base, labels, counted, passed, places, tagged = [], set(), set(), 0, 0, 0, False
    for end, (label, length, is_base) in automaton().iter(joined):
        counted += joined.count(" ", passed, end)
        passed = end
        if label is None:
            tagged = True
            continue
        places += 1
        labels.add(label)
        if is_base:
            starts.append(counted - length)
            base.add(label)
    # The automaton sees words only; where it met a tag, the text's own characters give the expressions.
    parsed = [expression_parts(tag) for tag in TAG.findall(raw)] if tagged else []
    expressions = [postfix for postfix, _ in parsed if postfix]
    labels |= {f"spdx-{name}" for _, names in parsed for name in names}
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), sorted(base), sorted(labels),
            [" ".join(postfix) for postfix in expressions],
            all(map(is_accepted, expressions)) if expressions else None,
            1.0 if expressions else 1 - 0.5 ** places)


def license_column(text: Column) -> Column:
    """All licence findings of each whole text as a struct; see ``find_licenses``."""
    return text_udf(FIELDS, lambda: lambda texts: map(scan, texts))(text)


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the licence findings of each row.

    ``n_base``, ``first_word`` and ``last_word`` place the phrases that name a licence, ``labels``
    adds notices and tags, ``expressions`` holds the tags' expressions in postfix order and
    ``accepted`` whether the accepted licences satisfy all of them (null without a tag).
    ``score`` is 1 with a well-formed tag and else grows with the number of phrases from 0.
    A missing text is empty. Repeated rows stay; other columns are ignored.
    """
    return documents.select("doc_id", license_column(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and tags of every document, labels as comma-separated text."""
    return find_licenses(read_table(spark, data_dir, "documents")).withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")})
