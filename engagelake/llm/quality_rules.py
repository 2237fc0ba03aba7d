"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements and one bit
per failed rule; a policy is a set of bits. Other policies, and what each rule costs, are
then bit operations on the ledger: no text is read again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagelake.llm.texts import text_udf, unused_name, window_hashes, word_hashes
from engagelake.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b"\t\n\v\f\r "
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WITHOUT_LETTERS = bytes(b for b in range(0x80) if not chr(b).isalpha() and b not in WHITE_SPACE)
REPEAT_WINDOW = 3

MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_lines": "long", "n_dup_lines": "long",
            "n_repeat_words": "long", "n_letter_words": "long", "n_capitals": "long"}

# Each rule's condition for failure, on the measurements m(name). A rule's place in this list is its bit in the
# ledger, so new rules go last.
RULES = {
    "few_words": lambda m: m("n_words") < 50,
    "repeated_words": lambda m: 100 * m("n_repeat_words") > 50 * m("n_words"),
    "many_symbols": lambda m: 10 * m("n_symbols") > 3 * m("n_words"),
    "repeated_lines": lambda m: 2 * m("n_dup_lines") > m("n_lines"),
    "shouting": lambda m: 10 * m("n_capitals") > 4 * m("word_chars"),
    "few_letters": lambda m: 10 * m("n_letter_words") < 7 * m("n_words"),
    "odd_word_length": lambda m: (m("word_chars") < 2 * m("n_words")) | (m("word_chars") > 14 * m("n_words")),
}
BASE_RULES = ("few_words", "repeated_words")
POLICIES = {"base": BASE_RULES, "v1": tuple(RULES)}
CURRENT_POLICY = "v1"


def bits(rules) -> int:
    """The ledger bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in rules)


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of three words that the text holds at least twice."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    windows = window_hashes(words, REPEAT_WINDOW)
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    covered = np.zeros(len(words), dtype=bool)
    starts = np.concatenate([order[1:][equal], order[:-1][equal]])
    for k in range(REPEAT_WINDOW):
        covered[starts + k] = True
    return int(covered.sum())


def measure(text: str | None) -> tuple:
    """The measurements of one whole text, in the order of MEASURES; a missing text has no words."""
    text = text or ""
    raw = text.encode()
    words = word_hashes(raw)
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE_SPACE)]
    space = len(raw) - len(raw.translate(None, WHITE_SPACE))
    return (len(words), len(text) - space, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words),
            len(raw.translate(None, WITHOUT_LETTERS).split()), len(raw) - len(raw.translate(None, CAPITALS)))


def measure_column(text: Column) -> Column:
    """All measurements of each whole text as a struct."""
    return text_udf(MEASURES, lambda: lambda texts: map(measure, texts))(text)


def failure_bits(measurement: Callable[[str], Column] = F.col) -> Column:
    """The failed rules as a bitmask, from a function that gives the column of each measurement."""
    return sum((F.when(failed(measurement), 1 << place).otherwise(0) for place, failed in enumerate(RULES.values())),
               F.lit(0)).cast("long")


def ledger(documents: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failed``, the bits of the rules that the text fails.

    A missing or empty text has no words and fails as too short. Repeated rows are measured
    each on their own; other columns are ignored.
    """
    measured = documents.select("doc_id", measure_column(F.col("text")).alias("measured"))
    return measured.select("doc_id", "measured.*").withColumn("failed", failure_bits())


def passes(failed: Column, policy: str = CURRENT_POLICY) -> Column:
    """Whether a document with these failure bits passes the named policy."""
    return failed.bitwiseAND(F.lit(bits(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects."""
    mask = bits(POLICIES[policy])
    failed = F.col("failed").bitwiseAND(F.lit(mask))
    sums = rows.agg(*(F.count_if(failed.bitwiseAND(F.lit(bits([rule]))) != 0).alias(f"{rule}_all") for rule in POLICIES[policy]),
                    *(F.count_if(failed == bits([rule])).alias(f"{rule}_alone") for rule in POLICIES[policy]))
    return sums.select(F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}_all").alias("n_failed"), F.col(f"{rule}_alone").alias("n_only"))
        for rule in POLICIES[policy]))).alias("rule")).select("rule.*")


def keep_good_texts(documents: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents, with all their columns, whose text passes the policy."""
    measured = unused_name(documents, "measured")
    failed = failure_bits(lambda name: F.col(measured)[name])
    return (documents.withColumn(measured, measure_column(F.col("text")))
            .filter(passes(failed, policy)).drop(measured))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    rows = ledger(read_table(spark, data_dir, "documents"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed"), "base")).alias("base_failed"), passes(F.col("failed")).alias("kept"),
        "failed", "n_lines", "n_letter_words", "n_capitals")
