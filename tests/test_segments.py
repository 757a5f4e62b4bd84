"""Neighbour search, knee and DBSCAN against brute force on small hand-made points and the tables."""

import math
import time

import numpy as np
import pytest

from orderlens.operators import boxes, density
from orderlens.operators.density import connected_components, dbscan, knee
from orderlens.operators.neighbors import NeighborIndex, index_points, knn, search_index
from orderlens.plans import segments as J
from tests.conftest import sf_dir


def brute_knn(pts, k):
    out = {}
    for i, (a, pa) in enumerate(pts):
        ds = sorted(((math.dist(pa, pb), b) for b, pb in pts), key=lambda t: (t[0], t[1]))
        out[a] = ds[:k]
    return out


def brute_dbscan(pts, eps, m):
    ids = [a for a, _ in pts]
    P = {a: p for a, p in pts}
    nb = {a: [b for b in ids if math.dist(P[a], P[b]) <= eps] for a in ids}
    core = {a for a in ids if len(nb[a]) >= m}
    comp = {}
    for a in sorted(core):
        if a in comp:
            continue
        stack, seen = [a], {a}
        while stack:
            x = stack.pop()
            for y in nb[x]:
                if y in core and y not in seen:
                    seen.add(y)
                    stack.append(y)
        root = min(seen)
        for x in seen:
            comp[x] = root
    roots = sorted(set(comp.values()))
    num = {r: i for i, r in enumerate(roots)}
    lab = {}
    for a in ids:
        if a in core:
            lab[a] = num[comp[a]]
        else:
            cs = [num[comp[b]] for b in nb[a] if b in core]
            lab[a] = min(cs) if cs else -1
    return core, lab


def _points(seed=7, n=120):
    rng = np.random.default_rng(seed)
    base = np.concatenate([rng.normal(0, 0.3, (n // 2, 3)), rng.normal(3, 0.5, (n // 2, 3))])
    base = np.round(base, 2)
    pts = [(f"C{i:04d}", tuple(float(v) for v in row)) for i, row in enumerate(base)]
    # duplicates with both larger and smaller ids, and a far outlier
    pts += [("A0000", pts[5][1]), ("Z9999", pts[5][1]), ("Z0001", (40.0, 40.0, 40.0))]
    return pts


def _df(spark, pts):
    return spark.createDataFrame([(a, *p) for a, p in pts], "id string, x double, y double, z double")


def test_knn_equals_brute_force(spark):
    pts = _points()
    df = _df(spark, pts)
    got = knn(df, df.withColumnRenamed("id", "nid"), ["x", "y", "z"], 3, "id", "nid").collect()
    want = brute_knn(pts, 3)
    g = {}
    for r in got:
        g.setdefault(r["id"], []).append((r["rank"], r["nid"], r["distance"]))
    for a, lst in want.items():
        mine = sorted(g[a])
        assert [b for _, b, _ in mine] == [b for _, b in lst]
        assert all(abs(d1 - d2) < 1e-12 for (_, _, d1), (d2, _) in zip(mine, lst))


def test_dbscan_equals_brute_force(spark):
    pts = _points()
    df = _df(spark, pts)
    for eps in (0.3, 0.45):
        got = {r["id"]: (r["is_core"], r["cluster"]) for r in dbscan(df, "id", ["x", "y", "z"], eps, 3).collect()}
        core, lab = brute_dbscan(pts, eps, 3)
        assert {a for a, (c, _) in got.items() if c} == core
        assert {a: c for a, (_, c) in got.items()} == lab


def brute_knee(d):
    n = len(d)
    lo, hi = min(d), max(d)
    D = [i / (n - 1) - (d[i] - lo) / (hi - lo) for i in range(n)]
    ismax = [all(D[i] >= D[j] for j in (i - 1, i + 1) if 0 <= j < n) for i in range(n)]
    ismin = [all(D[i] <= D[j] for j in (i - 1, i + 1) if 0 <= j < n) for i in range(n)]
    cand, T, started = None, None, False
    for i in range(n - 1, 0, -1):
        if ismax[i]:
            started = True
            cand, T = i, D[i] - 1 / (n - 1)
        if started and ismin[i]:
            T = 0.0
        if started and D[i - 1] < T:
            return cand
    best = max(range(n), key=lambda i: (D[i], i))
    return best


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_knee_equals_walk(spark, seed):
    rng = np.random.default_rng(seed)
    d = sorted(float(x) for x in np.round(np.concatenate([rng.exponential(0.2, 80), rng.exponential(2, 8)]), 3))
    df = spark.createDataFrame(list(enumerate(d)), "position long, k_distance double")
    got = knee(df).first()
    assert got["knee_position"] == brute_knee(d)
    assert got["eps"] == d[got["knee_position"]]


def test_knee_of_a_long_curve_takes_time_in_proportion(spark):
    """Reading all later positions again for each one took over 30 seconds here."""
    d = np.sort(np.random.default_rng(5).exponential(1.0, 20_000)).tolist()
    curve = spark.createDataFrame(list(enumerate(d)), "position long, k_distance double").coalesce(1).checkpoint()
    began = time.monotonic()
    assert knee(curve).first()["knee_position"] == brute_knee(d)
    assert time.monotonic() - began < 15


def test_segmentation_on_tables(spark, scratch_dir):
    d = sf_dir("sf0.01")
    pts = J.scaled_points(J.spend_totals(spark, d)).collect()
    P = [(r["customer_id"], (r["total_orders_scaled"], r["total_spent_scaled"], r["avg_order_value_scaled"]))
         for r in pts]
    nb = {r["customer_id"]: r for r in J.k_distance_curve(spark, d).collect()}
    want = brute_knn(P, 3)
    for a, lst in want.items():
        assert abs(nb[a]["k_distance"] - lst[2][0]) < 1e-12
    eps = J.knee_eps(spark, d).first()["eps"]
    seg = {r["customer_id"]: r["cluster"] for r in J.customer_segmentation(spark, d, f"{scratch_dir}/seg").collect()}
    _, lab = brute_dbscan(P, eps, 3)
    assert seg == lab
    out = {r["customer_id"] for r in J.density_outliers(spark, d).collect()}
    assert out == {a for a, c in lab.items() if c == -1}


def test_knn_with_no_queries_or_no_points(spark):
    q = spark.createDataFrame([], "id long, x double, y double")
    p = spark.createDataFrame([(1, 0.0, 0.0, 1)], "pid long, x double, y double, lab int")
    assert knn(q, p, ["x", "y"], 3, "id", "pid", carry=["lab"]).collect() == []
    got = knn(p.withColumnRenamed("pid", "id"), p.limit(0), ["x", "y"], 3, "id", "pid", carry=["lab"])
    assert got.collect() == [] and got.columns == ["id", "rank", "pid", "distance", "lab"]


def test_segment_profile_sums_to_customers(spark, scratch_dir):
    d = sf_dir("sf0.01")
    prof = J.customer_segment_profile(spark, d).collect()
    seg = J.customer_segmentation(spark, d, f"{scratch_dir}/seg2").collect()
    assert sum(r["customers"] for r in prof) == len(seg)
    by = {}
    for r in seg:
        by.setdefault(r["cluster"], []).append(r["total_spent"])
    for r in prof:
        assert abs(r["mean_total_spent"] - sum(by[r["cluster"]]) / len(by[r["cluster"]])) < 1e-6


def _cloud(rng, n, x):
    """A dense cube of points, with repeats, whose nearest side lies at x."""
    p = rng.random((n, 3)) * 0.25
    p[: n // 10] = p[0]
    return p + [x, 0, 0]


@pytest.mark.parametrize("gap", [0.96, 1.02])
def test_dense_cells_are_settled_without_comparing_all_points(spark, monkeypatch, gap):
    """Two crowded cells on either side of a gap near eps: the answer is exact and few pairs of points are compared."""
    rng, eps, n = np.random.default_rng(8), 1.0, 3000
    a, b = _cloud(rng, n, 0.0), _cloud(rng, n, 0.25 + gap)
    want = (((a[:, None] - b[None]) ** 2).sum(axis=2) <= eps * eps).any()
    compared, compare = [], density._compare_points

    def counted(boxes, *rest):
        compared.append(boxes.selectExpr("coalesce(sum(an * bn), 0)").first()[0])
        return compare(boxes, *rest)

    monkeypatch.setattr(density, "_compare_points", counted)
    members = spark.createDataFrame([(c, *map(float, p)) for c, cell in (("a", a), ("b", b)) for p in cell], "_cell string, x double, y double, z double")
    pairs = spark.createDataFrame([("a", "b")], "src string, dst string")
    got = density.touching_cells(pairs, members, ["x", "y", "z"], 0.5, eps).collect()
    assert [tuple(r) for r in got] == ([("a", "b")] if want else [])
    assert sum(compared) < 0.05 * n * n


def test_boxes_find_the_nearest_points_and_skip_far_ones(monkeypatch):
    rng = np.random.default_rng(9)
    points = np.round(np.concatenate([rng.normal(size=(5000, 3)), rng.normal(size=(300, 3)) * 0.01 + 5, [[90.0, 0, 0], [90.0, 0, 0]]]), 2)
    asked = np.concatenate([points[::7], [[200.0, -50, 3], [5.0, 5, 5]]])
    compared, plain = [], boxes.distances
    monkeypatch.setattr(boxes, "distances", lambda a, b: compared.append(len(a) * len(b)) or plain(a, b))
    best, far = boxes.nearest(points, asked, 4)
    for q, n, d in zip(asked, best, far):
        own = plain(q[None], points)[0]
        want = np.lexsort((np.arange(len(points)), own))[:4]
        assert (n == want).all() and (d == own[want]).all()
    assert sum(compared) < 0.2 * len(points) * len(asked)
    compared.clear()
    boxes.nearest(points, np.array([[200.0, -50, 3]]), 4)
    assert sum(compared) < 0.2 * len(points)
    few = boxes.nearest(points[:2], asked[:1], 4)
    assert np.isinf(few[1][0, 2:]).all() and np.isfinite(few[1][0, :2]).all()


def test_saved_index_of_many_boxes_equals_brute_force(spark, tmp_path):
    pts = _points(seed=11, n=400)
    df = _df(spark, pts)
    made = index_points(df.withColumnRenamed("id", "nid"), ["x", "y", "z"], 5, "nid", points_per_box=25)
    made.save(str(tmp_path))
    index = NeighborIndex.load(spark, str(tmp_path), "nid")
    assert len(index.boxes) >= 8
    got = {}
    for r in search_index(index, df, ["x", "y", "z"], 5, "id").collect():
        got.setdefault(r["id"], []).append((r["rank"], r["nid"], r["distance"]))
    for a, lst in brute_knn(pts, 5).items():
        assert [(b, pytest.approx(x)) for _, b, x in sorted(got[a])] == [(b, x) for x, b in lst]


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_long_chains_become_one_component_in_few_jobs(spark, coalesce):
    ids = np.random.default_rng(3).permutation(2000).tolist()
    pairs = [*zip(ids[:-1], ids[1:]), (5000, 4000), (4000, 4500), (7, 7)]
    edges = spark.createDataFrame([*pairs, *((b, a) for a, b in pairs)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*ids, 4000, 4500, 5000, 6000]], "_node long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    spark.sparkContext.setJobGroup(group := f"chains-{coalesce}", "")
    try:
        got = {r["_node"]: r["_label"] for r in connected_components(nodes, edges).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {**dict.fromkeys(ids, 0), 4000: 4000, 4500: 4000, 5000: 4000, 6000: 6000}
    assert jobs <= 12 or coalesce == "false"
