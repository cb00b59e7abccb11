"""The distributed ordered scan against a brute-force running aggregate, with a
hot key spread over many range partitions, a null key, null values and a
chunk boundary inside one key (made-up rows for the test)."""

import math
import random

import pytest

from eddy.operators.scan import ordered_scan

KINDS = ["count", "sum", "product", "last"]


def _rows():
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rng.choice(["a", "b", None, "c"])
        value = None if rng.random() < 0.1 else rng.choice([0.5, 1.5, 2.0, -1.0, 1.0])
        rows.append((i, key, i // 2, value))  # pairs share the order value t
    return rows


def _expected(rows):
    out, state = {}, {}
    for rid, key, t, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or "", r[2], r[0])):
        s = state.setdefault(key, {"count": 0, "sum": None, "product": None, "last": None})
        s["count"] += 1
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["product"] = v if s["product"] is None else s["product"] * v
            s["last"] = v
        out[rid] = dict(s)
    return out


@pytest.mark.parametrize("partitions", [1, 8, 32])
def test_ordered_scan_matches_brute_force(spark, partitions):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k string, t long, v double")
    aggs = {kind: (kind, None if kind == "count" else "v") for kind in KINDS}
    # Order by (t, id) so the scan has no ties and the brute force is exact.
    got = ordered_scan(df, ["k"], ["t", "id"], aggs, partitions=partitions).collect()
    expected = _expected(rows)
    assert len(got) == len(rows)
    for r in got:
        want = expected[r["id"]]
        for kind in KINDS:
            a, b = r[kind], want[kind]
            if a is None or b is None:
                assert a is None and b is None, (r, want)
            else:
                assert math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12), (kind, r, want)
