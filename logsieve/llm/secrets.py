"""Finding credentials in texts and telling them from harmless look-alikes.

Patterns find candidates: values assigned to names such as ``password``, key
blocks, and long strings with digits. Most long strings are harmless (digests,
identifiers, file names), so a random forest trained on labelled findings
decides from the candidate's length, its character transitions, how much of it
is dictionary words, whether it lies in a path, and the words beside it.
"""

from __future__ import annotations

import functools
import json
import random
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.common import documents, tokenizer_file

SECRET_FROM = 0.5
MASK = "[secret]"
CONTEXT_CHARS = 40

KEY_START = r"AKIA|ASIA|gh[pousr]_|glpat-|xox[abp]-|sk[-_]|AIza|eyJ"
CANDIDATE = re.compile(
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----[^-]*(?:-(?!----(?:BEGIN|END) )[^-]*)*-----END [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----"
    r"|(?:(?<=[=:])|(?<=[=:][ \"'])|(?<=[=:] [\"']))[^\s\"'=:,;]{8,}"
    rf"|(?<![A-Za-z0-9_+/.-])(?:{KEY_START})[A-Za-z0-9_+/.-]{{12,}}={{0,2}}"
    r"|(?<![A-Za-z0-9_+/.-])(?=[A-Za-z_+/.-]*[0-9])[A-Za-z0-9_+/.-]{16,}={0,2}"
)
#: A value of any length after the name of a credential: all between quotes, or up to white space.
NAMED_VALUE = re.compile(
    r"(?:password|passwd|passphrase|passcode|pwd|secret|token|(?:api|access|secret|private|auth)[_ .-]?key|credentials?"
    r"|(?<![a-z])(?:pass|auth))[\"']?\s{0,3}[=:]\s{0,3}"
    r"(?:\"((?:\\.|[^\"\\\n])+)\"|'((?:\\.|[^'\\\n])+)'|[\"']?([^\s\"']\S*(?<![,;\"'])))",
    re.I,
)
SECRET_WORDS = re.compile(r"pass|pwd|secret|token|api.?key|access.?key|auth|bearer|credential|private|login", re.I)
HARMLESS_WORDS = re.compile(
    r"commit|sha|md5|digest|checksum|hash|uuid|guid|\bid\b|example|version|build|file|image|http|www|isbn|doi|order|phone", re.I
)
KEY_PREFIX = re.compile(rf"-----BEGIN|{KEY_START}")
PLAIN_WORDS = "required reset string none true null expired invalid missing optional changed value learn model field your this with".split()


@functools.lru_cache(maxsize=1)
def dictionary(path: str) -> frozenset[str]:
    """Whole words of four letters or more in a word-level vocabulary file."""
    with open(path, encoding="utf-8") as source:
        vocabulary = json.load(source)["model"]["vocab"]
    words = (w.removesuffix("</w>") for w in vocabulary if w.endswith("</w>"))
    return frozenset(w for w in words if len(w) >= 4 and w.isalpha())


def covered(candidate: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary words cover, longest first."""
    total = 0
    for run in re.findall(r"[a-z]{4,}", candidate.lower()):
        at = 0
        while at < len(run) - 3:
            found = next((n for n in range(min(16, len(run) - at), 3, -1) if run[at : at + n] in words), 0)
            total += found
            at += found or 1
    return total / len(candidate)


def _kind(c: str) -> str:
    return "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-"


def describe(before: str, candidate: str, after: str, words: frozenset[str]) -> list[float]:
    """The forest's features of one candidate in its context."""
    kinds = [_kind(c) for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    n = len(candidate)
    return [
        min(len(candidate), 4096),
        changes / n,
        len(set(candidate)) / n,
        kinds.count("0") / n,
        kinds.count("A") / n,
        kinds.count("-") / n,
        covered(candidate, words),
        float("/" in before[-1:] or "://" in before or bool(re.search(r"\w/\w|\.\w{2,4}$", candidate))),
        float(bool(SECRET_WORDS.search(before[-24:]))),
        float(bool(HARMLESS_WORDS.search(before[-24:] + " " + after[:12]))),
        float(before.rstrip(" \"'")[-1:] in ("=", ":")),
        float(bool(KEY_PREFIX.match(candidate))),
    ]


def made_up_findings(each: int = 150, seed: int = 11) -> pd.DataFrame:
    """Labelled findings for a start without reviewed ones: ``before``,
    ``candidate``, ``after``, ``label``.

    All strings are random, in the formats of common credentials (label 1) and
    of common harmless strings (label 0).
    """
    draw = random.Random(seed)
    some = lambda letters, n: "".join(draw.choices(letters, k=n))
    hexa, alnum, word = "0123456789abcdef", string.ascii_letters + string.digits, string.ascii_lowercase
    upper = string.ascii_uppercase + string.digits
    named = lambda: draw.choice(["password", "passwd", "secret", "token", "api_key", "auth_token", "client_secret"])
    plain = lambda: " ".join(some(word, draw.randint(2, 9)) for _ in range(3)) + " "
    assign = lambda: plain() + named() + draw.choice(["=", ": ", ' = "', '="'])
    digits = lambda *sizes: draw.choice(sizes)
    words = lambda low, high, between: between.join(draw.choices(PLAIN_WORDS, k=draw.randint(low, high)))
    formats: list[tuple[int, Callable[[], tuple[str, str]]]] = [
        (1, lambda: (plain(), "AKIA" + some(upper, 16))),
        (1, lambda: (plain(), draw.choice(["ghp_", "gho_", "glpat-", "sk-", "xoxb-", "AIza"]) + some(alnum, 36))),
        (1, lambda: (assign(), some(hexa, draw.randint(16, 64)))),
        (1, lambda: (assign(), some(alnum + "!#%+_-", draw.randint(8, 40)))),
        (1, lambda: (plain() + "authorization: bearer ", some(alnum + "_-", draw.randint(24, 120)))),
        (1, lambda: (plain(), f"-----BEGIN PRIVATE KEY-----{some(alnum + '+/', 800)}-----END PRIVATE KEY-----")),
        (1, lambda: (plain(), f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{some(alnum + '+/', 800)}\n-----END RSA PRIVATE KEY-----")),
        (1, lambda: (plain(), "AKIA" + some(string.ascii_uppercase, 16))),
        (1, lambda: (assign(), some(word, draw.randint(2, 5)) + some(string.digits + "!#:=,;", draw.randint(1, 4)))),
        (1, lambda: (assign(), some(alnum + "!#%+_-:=,;'", draw.randint(4, 20)))),
        (1, lambda: (assign(), "".join(words(1, 1, "") + some(string.digits, draw.randint(1, 3)) for _ in range(draw.randint(1, 3))))),
        (0, lambda: (assign(), words(1, 1, ""))),
        (0, lambda: (assign(), words(2, 12, " "))),
        (0, lambda: (plain(), "sk-" + words(3, 5, "-"))),
        (0, lambda: (plain() + draw.choice(["commit ", "sha256:", "md5 ", "checksum "]), some(hexa, digits(32, 40, 64)))),
        (0, lambda: (plain() + draw.choice(["", "id=", "uuid: "]), "-".join(some(hexa, n) for n in (8, 4, 4, 4, 12)))),
        (0, lambda: (plain(), some(string.digits, digits(16, 18, 20)))),
        (0, lambda: (plain() + "see http:", "//" + some(word, 8) + ".com/" + some(alnum, 12))),
        (0, lambda: (plain(), "/".join(some(word, 6) for _ in range(3)) + some(string.digits, 3) + ".txt")),
        (0, lambda: (plain() + some(word, 6) + ": ", some(word, draw.randint(8, 20)))),
        (0, lambda: (plain(), some(word, draw.randint(12, 25)) + "-" + some(string.digits, draw.randint(1, 4)))),
        (0, lambda: (plain() + "order=", some(string.digits, draw.randint(8, 12)))),
    ]
    rows = [(*make(), " " + plain(), label) for label, make in formats for _ in range(each)]
    return pd.DataFrame(rows, columns=["before", "candidate", "after", "label"])


@dataclass
class Forest:
    """Trees as parallel arrays: ``feature`` (-1 at a leaf), ``cut``, ``low`` and
    ``high`` child, and the share of label 1 in ``value``."""

    trees: list[tuple[np.ndarray, ...]]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for feature, cut, low, high, value in self.trees:
            at = np.zeros(len(rows), np.int64)
            while (inner := feature[at] >= 0).any():
                goes_low = rows[np.arange(len(rows)), feature[at]] < cut[at]
                at = np.where(inner, np.where(goes_low, low[at], high[at]), at)
            total += value[at]
        return total / max(1, len(self.trees))


def grow_tree(rows: np.ndarray, labels: np.ndarray, draw: np.random.Generator, depth: int) -> tuple[np.ndarray, ...]:
    """One tree on a bootstrap sample, each cut chosen among random features."""
    nodes: list[list[float]] = []

    def grow(members: np.ndarray, depth: int) -> int:
        own, y = len(nodes), labels[members]
        nodes.append([-1, 0.0, 0, 0, y.mean()])
        if depth == 0 or len(y) < 4 or y.min() == y.max():
            return own
        best = (len(y) * y.mean() * (1 - y.mean()) - 1e-9, -1, 0.0)
        for feature in draw.choice(rows.shape[1], max(2, int(rows.shape[1] ** 0.5) + 1), replace=False):
            values = rows[members, feature]
            for cut in np.unique(draw.choice(values, 12)):
                low = y[values < cut]
                high = y[values >= cut]
                if len(low) and len(high):
                    impurity = sum(len(s) * s.mean() * (1 - s.mean()) for s in (low, high))
                    best = min(best, (impurity, int(feature), float(cut)))
        if best[1] >= 0:
            goes_low = rows[members, best[1]] < best[2]
            nodes[own][:2] = best[1:]
            nodes[own][2] = grow(members[goes_low], depth - 1)
            nodes[own][3] = grow(members[~goes_low], depth - 1)
        return own

    grow(draw.integers(0, len(rows), len(rows)), depth)
    feature, cut, low, high, value = map(np.array, zip(*nodes, strict=True))
    return feature.astype(int), cut, low.astype(int), high.astype(int), value


def train_forest(findings: pd.DataFrame, words: frozenset[str], trees: int = 40, depth: int = 9, seed: int = 3) -> Forest:
    """A random forest from labelled findings (columns as ``made_up_findings``)."""
    context = findings[["before", "candidate", "after"]].itertuples(index=False)
    rows = np.array([describe(*row, words) for row in context])
    labels, draw = findings["label"].to_numpy(np.float64), np.random.default_rng(seed)
    return Forest([grow_tree(rows, labels, draw, depth) for _ in range(trees)])


def candidates(text: str) -> list[tuple[int, int]]:
    """``(start, end)`` of all strings to judge; some lie within others."""
    found = {match.span() for match in CANDIDATE.finditer(text)}
    return sorted(found | {match.span(match.lastindex) for match in NAMED_VALUE.finditer(text)})


def find_secrets(texts: list[str | None], forest: Forest, words: frozenset[str]) -> list[list[tuple[int, int, float]]]:
    """``(start, end, score)`` of the secrets in each text; those that overlap are one."""
    places, rows = [], []
    for k, text in enumerate(texts):
        for a, b in candidates(text or ""):
            places.append((k, a, b))
            rows.append(describe(text[max(0, a - CONTEXT_CHARS) : a], text[a:b], text[b : b + CONTEXT_CHARS], words))
    out: list[list[tuple[int, int, float]]] = [[] for _ in texts]
    if rows:
        for (k, a, b), score in zip(places, forest.scores(np.array(rows)), strict=True):
            if score >= SECRET_FROM:
                if out[k] and a < out[k][-1][1]:
                    start, end, best = out[k].pop()
                    a, b, score = start, max(b, end), max(score, best)
                out[k].append((a, b, float(score)))
    return out


def _trained(findings: pd.DataFrame | None, words_file: str) -> Forest:
    return train_forest(made_up_findings() if findings is None else findings, dictionary(words_file))


def scan_documents(docs: DataFrame, words_file: str, findings: pd.DataFrame | None = None) -> DataFrame:
    """One row per secret: ``doc_id``, ``start`` and ``length`` in characters, and
    the forest's ``score``.

    ``findings`` are reviewed findings to train on; without them the made-up ones
    serve. Null and empty texts have no secrets. Repeated rows are reported each
    time, null ids stay null, and other columns are ignored.
    """
    forest = _trained(findings, words_file)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary(words_file)
        for batch in batches:
            found = find_secrets(batch.column("text").to_pylist(), forest, words)
            rows = [(d, a, b - a, s) for d, hits in zip(batch.column("doc_id").to_pylist(), found) for a, b, s in hits]
            ids, starts, lengths, scores = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(scores, pa.float64())],
                ["doc_id", "start", "length", "score"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, start long, length long, score double"
    )


def mask_secrets(docs: DataFrame, words_file: str, findings: pd.DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; all rows
    and other columns stay."""
    forest = _trained(findings, words_file)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        out = []
        for text, hits in zip(texts, find_secrets(texts.tolist(), forest, dictionary(words_file)), strict=True):
            for a, b, _ in reversed(hits):
                text = text[:a] + MASK + text[b:]
            out.append(text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", masked("text"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document of the corpus."""
    return scan_documents(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
