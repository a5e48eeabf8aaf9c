"""Hard negatives against a plain search, with ties, odd rows and many small tiles."""

import random

import numpy as np
import pytest

from quercus.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, score double, size string"


def plain(rows, anchors, positives=5, negatives=5):
    rows = {i: (label, x) for i, label, x in rows if None not in (i, label, x) and all(v is not None and np.isfinite(v) for v in x)}
    found = set()
    for a in anchors & set(rows):
        label, x = rows[a]
        scores = sorted((-sum(p * q for p, q in zip(x, y)), i) for i, (_, y) in rows.items() if i != a and len(y) == len(x))
        for p, i in [s for s in scores if rows[s[1]][0] == label][:positives]:
            band = [s for s in scores if rows[s[1]][0] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            found |= {(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(band, 1)}
    return found


@pytest.mark.parametrize("tile", [1 << 20, 300])
def test_hard_negatives_match_a_plain_search(spark, monkeypatch, tile):
    monkeypatch.setattr(H, "TILE_VALUES", tile)
    rng = random.Random(3)
    centres = [[rng.randint(-9, 9) for _ in range(20)] for _ in range(6)]
    rows = [(i, rng.randrange(3), [float(v + rng.randint(-2, 2)) for v in rng.choice(centres)]) for i in range(150)]
    rows += [(200 + i, i % 2, [3.0, 4.0]) for i in range(30)] + [(300, 1, [0.0] * 20), (301, 2, [0.0] * 20), (302, 2, []), (303, 1, [])]
    rows += [(400, None, centres[0]), (None, 1, centres[0]), (401, 1, None), (402, 1, [None] * 20), (403, 1, [float("nan")] * 20), (404, 1, [float("inf")] * 20)]
    rows = [(i, label, None if x is None else [None if v is None else float(v) for v in x]) for i, label, x in rows]
    table = spark.createDataFrame([(*r, 0.5, "clash") for r in rows + rows[:40]], SCHEMA)
    anchors = {r[0] for r in rows if r[0] is not None and r[0] % 4 == 0}
    got = H.mine_hard_negatives(table, spark.createDataFrame([(a,) for a in anchors] + [(None,), (9999,)], "vec_id long")).collect()
    want = plain(rows, anchors)
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 300


def test_bounds_hold_and_get_tighter():
    rng = np.random.default_rng(1)
    x = rng.integers(-50, 50, (80, 30)).astype(float)
    summary = H.segment_summaries(x)
    widths = []
    for bound in H._bounds(summary, summary, x.shape[1]):
        low, high = bound(np.arange(len(x)))
        assert (low <= x @ x.T).all() and (high >= x @ x.T).all()
        widths.append((high - low).mean())
    assert widths[1] < widths[0]


def test_empty_tables_give_no_negatives(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert H.mine_hard_negatives(none, none.select("vec_id")).count() == 0
