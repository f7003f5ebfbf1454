"""Hard negatives against scores of all pairs."""

import numpy as np

from tracemill.llm import negatives


def by_all_pairs(rows, scale=256.0):
    usable = {}
    for i, v, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if all(x is not None and np.isfinite(x) for x in v):
            usable.setdefault(i, ([int(np.floor(x * scale)) for x in v], label))
    for a in (i for i in usable if i % 10 == 0):
        anchor, label = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(anchor, v, strict=True)), i, other) for i, (v, other) in usable.items() if i != a and len(v) == len(anchor))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            close = [(i, -s) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p]
            yield from ((a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(close[:5], 1))


def test_bit_planes_look_up_exact_products():
    draw = np.random.default_rng(0)
    for most, width in ((3, 5), (300, 64), (2**28, 9)):
        anchors, rows = (draw.integers(-most, most, (n, width)) for n in (70, 2100))
        rows[0] = -most
        found = dict(negatives.anchor_scores(anchors, rows))
        assert (np.stack([found[i] for i in range(70)]) == anchors @ rows.T).all()


def test_negatives_match_all_pairs(spark, monkeypatch):
    """With ties, repeated ids, several groups of anchors and rows, and rows that take no part."""
    monkeypatch.setattr(negatives, "STRIPE", 150)
    monkeypatch.setattr(negatives, "CHUNK", 20)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + 0.3 * draw.normal(size=6)).tolist(), int(draw.integers(3)) if i % 5 else i % 4) for i in range(400)]
    rows += [(i, rows[i % 3][1], i % 4) for i in range(400, 460)]  # ties
    rows += [(20, rows[20][1], 9), (21, rows[22][1], 9), (500, None, 1), (510, [0.0] * 6, None), (None, [1.0] * 6, 1), (520, [float("nan")] * 6, 1)]
    rows += [(530, [None] * 6, 1), (540, [float("inf")] * 6, 1), (550, [0.0] * 6, 1), (560, [1.0, 2.0], 1), (570, [], 2), (580, [-1.0] * 6, 3)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, rank string")
    got = sorted(map(tuple, negatives.hard_negatives(table, "vec_id % 10 = 0").collect()))
    assert got == sorted(by_all_pairs(rows)) and len(got) > 300


def test_an_empty_table_has_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(table, "vec_id % 10 = 0").count() == 0
