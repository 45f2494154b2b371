"""Hard negatives against a comparison of all pairs."""

import itertools
from operator import mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, rank int, score string"


def all_pairs(rows, is_anchor):
    found = []
    for anchor, label, vector in filter(is_anchor, rows):
        scored = sorted((-int(sum(map(mul, vector, v))), i, other)
                        for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            within = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found += [(anchor, positive, rank, negative, -score, -s)
                      for rank, (s, negative, _) in enumerate(within[:10], 1)]
    return sorted(found)


def test_curve_visits_each_cell_once_and_steps_to_neighbours():
    for axes, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("spread", [8, 200])
def test_negatives_match_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "ZONE_GROUP", 3)
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(9, 12)) * 60
    rows = [(i, int(rng.integers(4)), np.floor(centres[i % 9] + rng.normal(size=12) * spread).tolist())
            for i in range(600)]
    rows += [(1000 + i, 1, rows[0][2]) for i in range(30)] + [(1100, 9, rows[1][2]), (1110, 2, [5.0])]
    odd = [(2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [float("nan")] * 12),
           (2030, 1, [None]), (2040, 1, [float("inf")] * 12), (None, 1, rows[0][2])]
    vectors = spark.createDataFrame([(*r, 1, "-") for r in rows + odd + rows[:5]], SCHEMA)
    found = hard_negatives.mine_hard_negatives(vectors.repartition(5), F.col("vec_id") % 10 == 0)
    found = sorted(map(tuple, found.collect()))
    assert found and found == all_pairs(rows, lambda r: r[0] % 10 == 0)


def test_no_vectors_give_no_negatives(spark):
    vectors = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(vectors, F.lit(True)).count() == 0
