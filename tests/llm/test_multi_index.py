import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsieve.llm.multi_index import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_negatives(rows, every):
    """Every anchor compared with every row."""
    rows = {i: ([math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows}
    out = set()
    for anchor in (i for i in rows if i % every == 0):
        vector, label = rows[anchor]
        scores = {i: sum(a * b for a, b in zip(vector, v)) for i, (v, _) in rows.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if rows[i][1] == label][:5]:
            top = scores[positive]
            near = [i for i in order if rows[i][1] != label and 30 * top <= 100 * scores[i] <= 90 * top]
            out |= {(anchor, positive, k + 1, i, top, scores[i]) for k, i in enumerate(near[:10])}
    return out


def mined(spark, rows, every):
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("block_rows", [60, 16_384])
def test_negatives_equal_comparing_all_rows(spark, monkeypatch, block_rows):
    """Made-up vectors in clusters, one of them many times, in small and in large blocks."""
    monkeypatch.setattr("logsieve.llm.multi_index.BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((12, 8))
    rows = []
    for i in range(900):
        vector = centres[i % 12] + draw.standard_normal(8) * 0.6 if i % 3 else centres[0]
        rows.append((i, (vector / np.linalg.norm(vector)).tolist(), int(draw.integers(0, 4)), "x"))
    expected = brute_negatives(rows, 20)
    assert len(expected) > 500
    assert mined(spark, rows, 20) == expected


def test_rows_that_take_no_part(spark):
    """Made-up rows: nulls, infinite and missing components, another length, a repeated row, a zero vector."""
    fine = [(i, [math.cos(i / 3), math.sin(i / 3)], i % 2, "x") for i in range(30)]
    odd = [
        (40, None, 1, None),
        (50, [1.0, None], 1, None),
        (60, [1.0, math.inf], 0, None),
        (61, [math.nan, 0.0], 0, None),
        (70, [1.0, 0.5], None, None),
        (71, [1.0], 0, None),
        (72, [], 0, None),
        fine[3],
    ]
    zero = (80, [0.0, 0.0], 1, None)
    assert mined(spark, [*fine, *odd, zero], 10) == brute_negatives([*fine, zero], 10)
    assert mined(spark, [], 10) == mined(spark, odd[:3], 10) == mined(spark, fine[:1], 10) == set()


def test_large_components_score_exactly(spark):
    rows = [(i, [float(2**20 + i), float(3 * i), 1.0], i % 2, "x") for i in range(40)]
    assert mined(spark, rows, 10) == brute_negatives(rows, 10)
    rows = [(i, [float(2**21 + i), float(2**18 * i), 1.0], i % 3, "x") for i in range(40)]
    assert mined(spark, rows, 10) == brute_negatives(rows, 10)
