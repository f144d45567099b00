"""Grouping the spelling variants of a corpus's words.

A frequent word draws rarer ones that differ from it by one letter: typing
errors, scanning errors, old spellings. Finding them needs every pair of words
that one inserted, deleted or replaced letter separates:

* All words form a trie, and all reversed words another one. Each node of either
  has a number that follows from the letters on its path, so that every task
  numbers alike without holding a trie.
* Skipping one letter of a word leaves a prefix node and a suffix node. Words with
  the same two numbers differ in the skipped letter alone. A word without that
  letter has the same two numbers at the place where the letter could stand.

Two numbers leave one letter open, so no more words than there are letters can
share them, however large the corpus is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.llm.common import written

LEAST_LETTERS = 5
LEAST_COUNT = 3
#: A word's form is at least so many times as frequent as the word.
FORM_FACTOR = 2
#: Words that a task counts before it passes them on.
WORDS_AT_ONCE = 1 << 18

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n`` (occurrences) of the runs of Latin letters in ``text``,
    with A-Z in lower case. Null texts have no words."""
    run = re.compile("[a-zÀ-ÿ]{%d,}" % least_letters)

    def counted(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(run.findall((text or "").encode().translate(LOWER).decode()))
                if len(seen) > WORDS_AT_ONCE:
                    yield counted(seen)
                    seen.clear()
        yield counted(seen)

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def path_numbers(word: str) -> list[int]:
    """The number of the trie node after each letter of ``word``, the root's first."""
    numbers = [1]
    for letter in map(ord, word):
        h = (numbers[-1] ^ letter) * 0x9E3779B97F4A7C15 % 2**64
        numbers.append((h ^ h >> 29) * 0xBF58476D1CE4E5B9 % 2**64)
    return numbers


def near_words(words: DataFrame) -> DataFrame:
    """``id`` and ``near_id`` of all words one edit apart, in both directions.

    ``words`` has the columns ``id`` and ``word``.
    """

    def node_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                before, after, skips, sizes = [], [], [], []
                for word in rows.column("word").to_pylist():
                    prefix, suffix = path_numbers(word), path_numbers(word[::-1])[::-1]
                    # Each letter skipped, then each place where one more could stand.
                    before += prefix[:-1] + prefix
                    after += suffix[1:] + suffix
                    skips += [True] * len(word) + [False] * len(prefix)
                    sizes.append(len(word) + len(prefix))
                ids = np.repeat(rows.column("id").to_numpy(), sizes)
                numbers = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (before, after)]
                yield pa.RecordBatch.from_arrays([*numbers, pa.array(skips, pa.bool_()), pa.array(ids)], ["before", "after", "skips", "id"])

    pairs = words.select("id", "word").mapInArrow(node_pairs, "before long, after long, skips boolean, id long")
    met = pairs.groupBy("before", "after").agg(F.collect_set(F.struct("skips", "id")).alias("met")).where("size(met) > 1")
    one = met.select(F.explode("met").alias("one"), "met").where("one.skips")
    both = one.select("one.id", F.explode("met").alias("other")).where("id != other.id")
    # The longer word skips a letter where the shorter one has a place for it; only the longer one has been listed.
    back = both.where("!other.skips").select(F.col("other.id").alias("id"), F.col("id").alias("near_id"))
    return both.select("id", F.col("other.id").alias("near_id")).unionByName(back).distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``form`` from word to word ends.

    Each round doubles the steps taken, and forms grow in frequency, so few
    rounds are enough.
    """
    steps = written(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = written(moved, "forms")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        steps = moved.select("word", "root")


def spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of ``docs`` with the more frequent spelling that each belongs to.

    Returns ``word``, ``form`` (the most frequent word one edit away if it is at
    least twice as frequent, the first in code-point order on ties; else null),
    ``root`` (where forms lead in the end; the word itself without a form), ``n``
    (occurrences), ``n_near`` (words one edit away) and ``form_n``. Shorter and
    rarer words take no part.

    Null and empty texts have no words, repeated rows count each time, and a table
    without words gives no rows. Columns other than ``text`` are ignored.
    """
    counts = word_counts(docs, least_letters).where(F.col("n") >= least_count)
    words = written(counts.withColumn("id", F.xxhash64("word")), "words")
    near = near_words(words).join(words.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n")), "near_id")
    best = near.groupBy("id").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    described = words.join(best, "id", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    has_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    described = written(
        described.select("word", "n", "n_near", F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")),
        "word-forms",
    )
    roots = last_forms(described.where("form is not null"))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
