"""Window anchors from step tables against a walk over the sorted times."""

import random

import pytest

from clinicflow.operators.anchors import SPANS, H, anchor_chain


def _walk(times):
    anchors = []
    for now in sorted(times):
        if not anchors or now - anchors[-1] > H:
            anchors.append(now)
    return anchors


def _times(seed=1):
    """Sparse, dense and regular times of several keys, before and after 1970."""
    draw = random.Random(seed)
    for key in range(30):
        begin, length = draw.randrange(-10 * H, 10**12), draw.choice([2 * H, 30 * H, 3000 * H])
        step = draw.choice([1, 1000, H // 4, H])
        yield from ((f"k{key}", begin + draw.randrange(length) // step * step) for _ in range(draw.choice([1, 3, 50, 400])))


@pytest.mark.parametrize("spans", [(), (2, 3, 4), SPANS])
def test_anchors_of_each_key(spark, spans):
    times = list(_times())
    found, expected = {}, {}
    for row in anchor_chain(spark.createDataFrame(times, "k string, now long"), ["k"], spans).collect():
        found.setdefault(row["k"], []).append(row["a"])
    for key, now in times:
        expected.setdefault(key, []).append(now)
    assert {k: sorted(a) for k, a in found.items()} == {k: _walk(t) for k, t in expected.items()}


def test_steps_do_not_grow_with_the_time_span(spark):
    def exchanges(hours):
        rows = spark.createDataFrame([(h * H,) for h in hours], "now long")
        return anchor_chain(rows)._jdf.queryExecution().toString().count("Exchange")

    assert exchanges([0, 1]) == exchanges([0, 24 * 365 * 100])
