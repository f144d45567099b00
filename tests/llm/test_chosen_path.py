import random

from logsieve.llm.chosen_path import copy_groups

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def word_pairs(text):
    words = (text or "").encode().translate(LOWER).split()
    return set(zip(words, words[1:])) or {tuple(words)} - {()}


def brute_groups(docs):
    """All pairs of documents compared."""
    sets = {i: word_pairs(t) for i, t in docs.items()}
    group = {i: i for i in docs}
    for a in docs:
        for b in docs:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), g, i == g) for i, g in group.items()}


def groups(spark, docs):
    rows = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, node int")
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in copy_groups(rows).collect()}


def test_groups_equal_comparing_all_pairs(spark):
    """Made-up texts: copies with more and more words changed, and one sentence that all share."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    common = " ".join(word() for _ in range(12))
    docs = {}
    for size in (1, 2, 3, 11, 12, 30, 60, 100, 200, 400):
        words = [word() for _ in range(size)]
        for changes in (0, 0, 1, size // 20, size // 12, size // 11, size // 10, size // 8):
            copy = list(words)
            for at in draw.sample(range(size), min(changes, size)):
                copy[at] = word()
            docs[len(docs)] = " ".join(copy).upper() + (f"\n {common}" if size > 100 else "")
    assert groups(spark, docs) == brute_groups(docs)


def test_crowded_branches_are_told_apart(spark, monkeypatch):
    """Made-up short texts that share most of their words, more in a branch than are compared at once."""
    monkeypatch.setattr("logsieve.llm.chosen_path.SMALL", 3)
    draw = random.Random(2)
    base = [f"common{k}" for k in range(12)]
    docs = {}
    for k in range(60):
        own = [f"own{k}x{i}" for i in range(draw.randint(1, 9))]
        docs[k] = " ".join(base + own)
        docs[k + 100] = " ".join(base + own + ["end"])
    assert groups(spark, docs) == brute_groups(docs)


def test_nulls_repeats_and_empty_tables(spark, odd_documents):
    rows = copy_groups(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert found[1] == (15, 1, True) and found[2] == (15, 1, False)
    assert found[4] == (0, 4, True) and found[5] == (0, 5, True) and found[6] == (0, 6, True)
    assert found[9] == (1, 9, True) and found[None][1:] == (None, True)
    assert copy_groups(odd_documents.where("false")).count() == 0
