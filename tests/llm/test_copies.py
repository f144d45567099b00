import os
import random

from logsieve.llm.common import passing_tables, written
from logsieve.llm.components import connected
from logsieve.llm.near_copies import drop_near_copies, near_copy_groups

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def sequences(text):
    words = (text or "").encode().translate(LOWER).split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_groups(docs):
    least = {i: i for i in docs}
    sets = {i: sequences(t) for i, t in docs.items()}
    for _ in docs:
        for a in docs:
            for b in docs:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in docs):
            break
    return least


def edited_copies(seed=4):
    """Made-up texts: originals, each with copies that have more and more words changed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghij", k=5))
    docs = {}
    for _ in range(6):
        words = [word() for _ in range(draw.randint(3, 150))]
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(words)
            for at in draw.sample(range(len(words)), min(changes, len(words))):
                copy[at] = word()
            docs[len(docs)] = " ".join(copy)
    return docs


def test_groups_equal_comparing_all_pairs(spark):
    docs = edited_copies()
    rows = near_copy_groups(spark.createDataFrame(list(docs.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(docs)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(sequences(t)) for i, t in docs.items()}


def test_one_document_of_a_group_stays(odd_documents):
    kept = drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((r.doc_id or 0) for r in kept.collect())
    assert ids == [0, 1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert drop_near_copies(odd_documents.where("false")).count() == 0


def test_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 101)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {i: 0 for i in range(21)} | {100: 100, 101: 100}


def edits_apart(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_passing_tables_and_shuffled_files_go(spark):
    shuffled = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()
    before = shuffled()
    with passing_tables(spark):
        with passing_tables(spark):
            kept = written(spark.range(10), "kept", lasting=True)
        assert kept.count() == 10
        passing = written(spark.range(100).repartition(4, "id"), "passing")
        lasting = written(passing.repartition(4, "id"), "lasting", lasting=True)
        folder = passing.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
        assert os.path.isdir(folder)
    assert shuffled() <= before
    assert not os.path.exists(folder)
    assert lasting.count() == 100
