"""Keeping documents by what many imperfect quality rules say together.

Each rule votes for or against a document, or abstains. How far a rule can be
trusted is not set by hand: expectation maximisation estimates it from how the
rules agree over the whole corpus, and a document stays if its probability of
being good, given all votes, is at least one half.

Everything runs as DataFrame expressions. Only the counts of distinct vote
patterns, at most ``3**len(RULES)`` rows, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import WORD_SPACE, documents, written

WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

# Votes.
GOOD, BAD, ABSTAIN = 1, -1, 0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW)))
        ),
    )

    def covered(window: Column) -> Column:
        ordered = F.array_sort(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda rows, x, k: F.coalesce(F.get(rows, k)["h"] == x["h"], F.lit(False))
        again = let(
            ordered, lambda rows: F.filter(rows, lambda x, k: same(rows, x, k + 1) | ((k > 0) & same(rows, x, k - 1)))
        )
        # Each window adds the words that the one before it has not covered.
        return F.aggregate(
            F.array_sort(F.transform(again, lambda x: x["i"])),
            F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"],
        )

    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0)))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0)).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at, for every whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WORD_SPACE}]"))
    split = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.array_remove(F.split(text, f"[{WORD_SPACE}]+"), "").alias("words"),
        lines.alias("lines"),
    )
    return split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count("text", F.lit("[!?]{2,}")).alias("n_shouts"),
    )


def _rule(against: Column, in_favour: Column | None = None) -> Column:
    vote = F.when(against, BAD)
    return vote.when(in_favour, GOOD).otherwise(ABSTAIN) if in_favour is not None else vote.otherwise(ABSTAIN)



def rules() -> dict[str, Column]:
    """The votes, from the columns of ``text_statistics``."""
    n, chars, capitals = F.col("n_words"), F.col("word_chars"), F.col("n_capitals")
    symbols, repeats, distinct = F.col("n_symbols"), F.col("n_repeat_words"), F.col("n_distinct_words")
    return {
        "few_symbols": _rule(symbols > 0.1 * n, symbols <= 0.02 * n),
        "words_not_marked": _rule(symbols > 0.03 * chars),
        "word_length": _rule((chars < 2 * n) | (chars > 12 * n)),
        "fresh_lines": _rule(F.col("n_dup_lines") > 0.5 * F.col("n_lines")),
        "fresh_passages": _rule(repeats > 0.2 * n, repeats <= 0.05 * n),
        "varied_words": _rule((n >= 30) & (distinct < 0.2 * n)),
        "mostly_lower_case": _rule(capitals > 0.3 * chars, capitals <= 0.1 * chars),
        "no_shouting": _rule(F.col("n_shouts") > 0.1 * n),
    }


def vote_weights(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good document, and what each vote of each rule adds.

    ``patterns`` are vote tuples with their number of documents. The estimate
    starts from documents that no rule speaks against, then alternates between
    how often good and bad documents get each vote from each rule and how
    likely each pattern is to be good. A vote never counts against its own
    direction.
    """
    outcomes = (GOOD, BAD, ABSTAIN)
    n_rules = len(patterns[0][0])
    chance = [0.95 if BAD not in votes else 0.2 for votes, _ in patterns]
    start, weights = 0.0, [dict.fromkeys(outcomes, 0.0)] * n_rules
    for _ in range(rounds):
        good = sum(n * c for (_, n), c in zip(patterns, chance, strict=True))
        bad = sum(n for _, n in patterns) - good
        start, weights = math.log((good + 1) / (bad + 1)), []
        for k in range(n_rules):
            seen = {v: [0.1, 0.1] for v in outcomes}
            for (votes, n), c in zip(patterns, chance, strict=True):
                seen[votes[k]][0] += n * c
                seen[votes[k]][1] += n * (1 - c)
            weight = {v: math.log(g / (good + 0.3)) - math.log(b / (bad + 0.3)) for v, (g, b) in seen.items()}
            weights.append({GOOD: max(0.0, weight[GOOD]), BAD: min(0.0, weight[BAD]), ABSTAIN: weight[ABSTAIN]})
        odds = [start + sum(w[v] for w, v in zip(weights, votes, strict=True)) for votes, _ in patterns]
        chance = [1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds]
    return start, weights


def judge_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` holds for fewer than ten words, or when over a fifth of the
    words lie in repeated five-word windows; such documents are never kept.
    ``quality`` is the probability from the votes, and ``kept`` the verdict.

    Null and empty texts have no words and fail. Repeated rows and null ids
    stay as they come; other columns are ignored.
    """
    votes = rules()
    measured = written(text_statistics(docs).withColumns(votes), "text-statistics")
    patterns = [(tuple(row[:-1]), row[-1]) for row in measured.groupBy(*votes).count().collect()]
    start, weights = vote_weights(patterns or [((ABSTAIN,) * len(votes), 0)])
    odds = F.lit(start)
    for name, weight in zip(votes, weights, strict=True):
        odds = odds + F.when(F.col(name) == GOOD, weight[GOOD]).when(F.col(name) == BAD, weight[BAD]).otherwise(weight[ABSTAIN])
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    quality = 1 / (1 + F.exp(-odds))
    return measured.withColumns({"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= 0.5)})


def document_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents of the corpus the quality rules keep, and why."""
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept quality"
    return judge_documents(documents(spark, tables_dir)).select(*columns.split())
