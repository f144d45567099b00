import random
import re
from collections import Counter

from logsieve.llm.spelling import spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_variants(texts):
    """All pairs of words compared."""
    lower = lambda w: "".join(c.lower() if "A" <= c <= "Z" else c for c in w)
    counts = Counter(lower(w) for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, out = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        out[word] = (len(near), n)
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        out[word] = (form, root, out[word][1], out[word][0], counts.get(form))
    return out


def found(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    rows = spelling_variants(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_comparing_all_pairs(spark):
    """Made-up words of few letters, so that many are one edit apart, accents included."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aBé", k=draw.randint(4, 6))) for _ in range(150)]
    texts = [" ".join(draw.choices(words, weights=[1 / (k + 1) for k in range(150)], k=300)) for _ in range(20)]
    expected = brute_variants(texts)
    assert sum(v[0] is not None for v in expected.values()) > 20
    assert found(spark, texts) == expected


def test_forms_lead_to_their_root(spark):
    """Made-up counts: each spelling is twice as frequent as the one before."""
    texts = ["garden " * 24, "Gardan " * 12, "gerdan\n" * 6, "gerdam," * 3, "gerda " * 2]
    assert found(spark, texts) == {
        "garden": (None, "garden", 24, 1, None),
        "gardan": ("garden", "garden", 12, 2, 24),
        "gerdan": ("gardan", "garden", 6, 2, 12),
        "gerdam": ("gerdan", "garden", 3, 1, 6),
    }


def test_ties_repeats_and_texts_without_words(spark):
    texts = ["planta plants plant", None, "", " 12 _ ", "a" * 5000] + ["planta plants plant plant"] * 3 + ["a" * 5000] * 2
    variants = found(spark, texts)
    assert variants == brute_variants(texts)
    assert variants["a" * 5000] == (None, "a" * 5000, 3, 0, None)
    assert found(spark, []) == found(spark, [None]) == {}
