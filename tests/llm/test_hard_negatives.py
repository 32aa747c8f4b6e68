"""Hard negatives against a loop over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gatehouse.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, note string"


def all_pairs(rows, is_anchor, positives=5, negatives=10):
    terms = {i: (label, np.floor(256 * np.asarray(v, np.float32).astype(float))) for i, label, v in rows}
    out = set()
    for anchor, (label, vector) in terms.items():
        if not is_anchor(anchor):
            continue
        scores = sorted(((-int(vector @ v), i, other) for i, (other, v) in terms.items() if i != anchor))
        for positive, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [(-s, j) for s, j, other in scores if other != label and 30 * -positive <= 100 * -s <= 90 * -positive]
            out |= {(anchor, i, rank + 1, j, -positive, s) for rank, (s, j) in enumerate(fits[:negatives])}
    return out


@pytest.mark.parametrize("cells", [(16_384, 8_192), (60, 7)])
def test_negatives_match_all_pairs(spark, monkeypatch, cells):
    monkeypatch.setattr(H, "ROWS", cells[0])
    monkeypatch.setattr(H, "ANCHORS", cells[1])
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 20))
    rows = [(i, int(c), (centres[c] + draw.normal(size=20) * 0.8).astype(np.float32).tolist()) for i, c in enumerate(draw.integers(0, 4, 400))]
    # Repeated vectors make ties; one label has no other rows, and one vector is all zeros.
    rows += [(i, i % 3, rows[5][2]) for i in range(400, 430)] + [(430, 9, rows[7][2]), (440, 1, [0.0] * 20)]
    found = H.mine_hard_negatives(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == all_pairs(rows, lambda i: i % 10 == 0)


def test_unusable_rows_take_no_part(spark):
    good = [(1, 0, [1.0, 0.0]), (2, 0, [1.0, 0.1]), (3, 1, [0.5, 0.0])]
    odd = [(4, None, [0.5, 0.0]), (5, 1, None), (6, 1, [0.5, float("nan")]), (7, 1, [0.5, None]), (None, 1, [0.5, 0.0]), (8, 1, [])]
    repeated = [(3, 1, [0.5, 0.0])]
    found = H.mine_hard_negatives(spark.createDataFrame([(*r, "x") for r in good + odd + repeated], SCHEMA), F.col("vec_id") == 1)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 1, 3, 256 * 256, 128 * 256)]


def test_no_rows_give_no_negatives(spark):
    assert H.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 1).collect() == []
