"""Sessions, co-viewed pairs and product groups against brute-force Python."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from clickstar.operators import sessions as ops


def _brute_sessions(rows, gap):
    by_device = defaultdict(list)
    for d, p, t in rows:
        by_device[d].append((t, p))
    out = []
    for d, views in by_device.items():
        views.sort(key=lambda v: v[0])
        cur = [views[0]]
        for v in views[1:]:
            if v[0] - cur[-1][0] > gap:
                out.append((d, cur))
                cur = [v]
            else:
                cur.append(v)
        out.append((d, cur))
    return out


# Made-up views: a busy device whose sessions cross many chunks, ties, gaps of
# exactly the limit, and a product-less view.
ROWS = (
    [("hot", f"p{i % 37}", 1000 + 600 * i) for i in range(300)]
    + [("hot", "p1", 1000 + 600 * 299 + 1801), ("hot", "p2", 1000 + 600 * 299 + 1801)]
    + [("a", "x", 0), ("a", "y", 1800), ("a", None, 3601), ("a", "x", 3601), ("b", "y", 50)]
    + [("c", f"p{j}", 10 + j) for j in range(60)]
    + [("c", f"p{j}", 100000 + j) for j in range(60)]
)


def test_sessions_match_brute_force(spark):
    df = spark.createDataFrame(ROWS, "device_id string, product_id string, t long")
    got = ops.sessions(ops.assign_sessions(df, gap_s=1800, chunk_s=700))
    got = sorted(
        (r["device_id"], r["session_start"].timestamp(), r["session_end"].timestamp(), r["n_views"], r["n_products"])
        for r in got.collect()
    )
    want = sorted(
        (d, float(s[0][0]), float(s[-1][0]), len(s), len({p for _, p in s if p is not None}))
        for d, s in _brute_sessions(ROWS, 1800)
    )
    assert got == want


def test_pairs_match_brute_force_with_split_sessions(spark):
    df = spark.createDataFrame(ROWS, "device_id string, product_id string, t long")
    assigned = ops.assign_sessions(df, gap_s=1800, chunk_s=700)
    got = {(r[0], r[1]): r[2] for r in ops.co_viewed_pairs(assigned, min_sessions=2, split=7).collect()}
    counts = Counter()
    for _, s in _brute_sessions(ROWS, 1800):
        for a, b in itertools.combinations(sorted({p for _, p in s if p is not None}), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 2}


@pytest.mark.parametrize("min_sessions", [1, 2, 3])
def test_pairs_of_long_sessions_match_brute_force(spark, min_sessions):
    # Made-up views: three long sessions that share products, and short ones that repeat some of their pairs.
    rows = ROWS + [("d", f"p{j}", 10 + j) for j in range(30, 80)] + [("e", "p1", 5), ("e", "p70", 6), ("f", "p70", 5), ("f", "p71", 6)]
    assigned = ops.assign_sessions(spark.createDataFrame(rows, "device_id string, product_id string, t long"))
    got = {(r[0], r[1]): r[2] for r in ops.co_viewed_pairs(assigned, min_sessions, split=20, long=10).collect()}
    counts = Counter()
    for _, s in _brute_sessions(rows, 1800):
        counts.update(itertools.combinations(sorted({p for _, p in s if p is not None}), 2))
    assert got == {k: v for k, v in counts.items() if v >= min_sessions}


def _groups(pairs):
    group = {}
    for a, b in pairs:
        old, new = sorted((group.get(a, {a}), group.get(b, {b})), key=len)
        new |= old
        group.update(dict.fromkeys(old, new))
        group.setdefault(a, new), group.setdefault(b, new)
    return {p: min(members) for p, members in group.items()}


@pytest.mark.parametrize("min_sessions", [1, 2, 3])
def test_linking_pairs_connect_what_all_pairs_connect(spark, min_sessions):
    # Made-up views: long sessions of four overlapping ranges of products, of which few share the most popular one.
    rng = random.Random(min_sessions)
    rows = [(f"d{d}", f"p{p:03d}", 0) for d in range(14) for p in rng.sample(range(d % 4 * 55, d % 4 * 55 + 60), 14)]
    rows += [(f"s{d}", f"p{rng.randrange(220):03d}", 0) for d in range(40) for _ in range(3)]
    assigned = ops.assign_sessions(spark.createDataFrame(rows, "device_id string, product_id string, t long"))
    got = {(r[0], r[1]) for r in ops.linking_pairs(assigned, min_sessions, long=8).collect()}
    counts = Counter()
    for _, s in _brute_sessions(rows, 1800):
        counts.update(itertools.combinations(sorted({p for _, p in s}), 2))
    everything = {pair for pair, n in counts.items() if n >= min_sessions}
    assert got <= everything
    assert _groups(got) == _groups(everything)


def test_linking_pairs_of_long_sessions_are_few(spark):
    rows = [(d, f"p{i}", 0) for d in ("a", "b", "c") for i in range(300)]
    assigned = ops.assign_sessions(spark.createDataFrame(rows, "device_id string, product_id string, t long"))
    assert ops.linking_pairs(assigned, long=100).count() == 299


def test_components_match_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "g"), ("g", "h"), ("h", "i"), ("i", "j"), ("c", "k")]
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    df = spark.createDataFrame(edges + chain, "src string, dst string")
    got = {r["node"]: r["group_id"] for r in ops.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v in edges + chain:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    members = defaultdict(set)
    for n in parent:
        members[find(n)].add(n)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want
