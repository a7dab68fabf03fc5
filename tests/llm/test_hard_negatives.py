"""Hard negatives against all pairs scored in plain Python, over small vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwise.llm import hard_negatives as mined
from cartwise.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string, id string, anchor string"


def brute_force(rows, every):
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(sound[a][1], sound[b][1]))
    out = set()
    for anchor in (i for i in sound if i % every == 0):
        others = sorted((-score(anchor, i), i) for i in sound if i != anchor)
        same = [(i, -s) for s, i in others if sound[i][0] == sound[anchor][0]][:5]
        for positive, p in same:
            fit = [(i, -s) for s, i in others if sound[i][0] != sound[anchor][0] and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(anchor, positive, rank, i, p, s) for rank, (i, s) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("width", [7, 64, 100])
def test_negatives_match_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(mined, "ANCHORS", 16)
    monkeypatch.setattr(mined, "ROWS", 100)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width)) / math.sqrt(width)
    vectors = np.concatenate([rng.normal(size=(150, width)) / math.sqrt(width),
                              np.repeat(centres, 30, 0) + 0.3 * rng.normal(size=(180, width)) / math.sqrt(width),
                              np.repeat(centres[:2], 20, 0)]).astype(np.float32)
    rows = [(i, int(rng.integers(3)), v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None, rows[3][2]), (1010, 1, None), (1020, 1, [None] * width), (1030, 1, [math.inf] + [0.0] * (width - 1)),
             (1040, 2, [0.0] * width), (1050, 77, rows[4][2]), (1060, 1, [0.5, 0.5])]
    table = spark.createDataFrame([(*r, "x", "y", "z") for r in rows + rows[:9]], SCHEMA).repartition(7)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 300 and len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == brute_force(rows, 10)


def test_intervals_hold_the_true_scores_and_rule_rows_out():
    rng = np.random.default_rng(1)
    centre = rng.normal(size=128)
    vectors = np.floor(256 * np.concatenate([centre + 0.1 * rng.normal(size=(50, 128)), rng.normal(size=(950, 128))]))
    bits, alignment, left_over = mined.one_bit_codes(vectors, mined._rotation(128))
    frame = mined.pd.DataFrame({"id": range(1000), "label": 0, "vector": [v.tobytes() for v in vectors.astype(np.int32)],
                                "bits": [b.tobytes() for b in bits], "alignment": list(alignment), "left_over": left_over})
    rows = mined._Rows(frame)
    guess, slack = rows.estimates(rows, 0)
    true = vectors @ vectors[0]
    assert (np.abs(true - guess) <= slack).all()
    assert (guess + slack >= np.sort(true)[-20]).sum() < 100


def test_an_empty_table_has_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
