"""Iterative graph analyses against brute force, and sketch-based measures
against exact counts within their stated error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from engagekit.network import load_network
from engagekit.operators import approx, clusters, iterative, measures
from engagekit.session import fresh_location
from tests.support import data_dir, duck, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, spark):
    base = data_dir(request.param)
    return load_network(spark, base), duck(base)


def test_components_match_union_find(dataset):
    net, con = dataset
    pairs = con.execute("""
        SELECT DISTINCT a.follower_id, a.followee_id FROM follows a JOIN follows b
        ON a.follower_id = b.followee_id AND a.followee_id = b.follower_id
        WHERE a.follower_id < a.followee_id""").fetchall()
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[int, list[int]] = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.user_id: (r.component_id, r.component_size)
           for r in iterative.mutual_follow_components(net).collect()}
    assert got == expected


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(1000, 1400)]
    star = [(5, i) for i in range(20, 300)]
    odd = [(7, 7), (None, 8), (9, None), (1, 2), (2, 1), (1, 2)]
    links = spark.createDataFrame(chain + star + odd, "a bigint, b bigint")
    got = {r.id: r.component_id
           for r in iterative.connected_components(links, fresh_location(spark, "test-components")).collect()}
    expected = {i: 1000 for i in range(1000, 1401)} | {i: 5 for i in range(20, 300)} | {5: 5, 1: 1, 2: 1}
    assert got == expected


def test_pagerank_says_when_it_has_not_settled(spark):
    net = load_network(spark, data_dir("sf0.001"))
    with pytest.raises(iterative.NotConverged):
        iterative.follower_pagerank(net, max_iter=6)


def test_pagerank_plan_grows_in_proportion_to_its_steps(spark, monkeypatch):
    net = load_network(spark, data_dir("sf0.001"))
    store, joins = iterative._bucketed, []

    def count_joins(df, key, buckets, path, name):
        if "/ranks" in path:
            joins.append(df._jdf.queryExecution().optimizedPlan().toString().count("Join "))
        return store(df, key, buckets, path, name)

    monkeypatch.setattr(iterative, "_bucketed", count_joins)
    for steps in (2, 4, 6):
        joins.clear()
        with pytest.raises(iterative.NotConverged):
            iterative.follower_pagerank(net, max_iter=steps, steps_per_write=steps)
        assert 0 < joins[-1] <= 2 * steps + 2


def test_pagerank_solves_the_linear_system(dataset):
    net, con = dataset
    nodes = [r[0] for r in con.execute(
        "SELECT id FROM users UNION SELECT follower_id FROM follows UNION SELECT followee_id FROM follows"
    ).fetchall()]
    index = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    edges = con.execute("SELECT DISTINCT follower_id, followee_id FROM follows "
                        "WHERE follower_id <> followee_id").fetchall()
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[index[b], index[a]] += 1.0 / out[index[a]]
    dangling = (out == 0).astype(float)
    system = 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(np.eye(n) - system, np.full(n, 0.15 / n))
    got = {r.user_id: r.rank for r in iterative.follower_pagerank(net, max_iter=60).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[u] - exact[index[u]]) for u in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_post_likers_within_bounds(dataset):
    net, con = dataset
    exact = dict(con.execute(approx.EXACT_POST_LIKERS_SQL).fetchall())
    got = {r.photo_id: r.approx_likers for r in approx.approx_post_likers(net).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[p] - exact[p]) <= 0.1 * exact[p] for p in exact)
    assert close >= 0.95 * len(exact)
    assert abs(sum(got.values()) - sum(exact.values())) <= 0.05 * sum(exact.values())


def test_monthly_active_within_three_percent(dataset):
    net, con = dataset
    exact = {(y, m): n for y, m, n in con.execute(approx.EXACT_MONTHLY_ACTIVE_ACCOUNTS_SQL).fetchall()}
    got = {(r.year, r.month): r.approx_accounts
           for r in approx.approx_monthly_active_accounts(net).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.03 * exact[k] for k in exact)


def test_engagement_quantiles_rank_bound(dataset):
    net, _ = dataset
    values = sorted(r.engagement for r in measures.post_stats(net).select("engagement").collect())
    n = len(values)
    for row in approx.approx_engagement_quantiles(net).collect():
        target = row.quantile * n
        below = sum(v < row.engagement for v in values)
        at_or_below = sum(v <= row.engagement for v in values)
        assert row.engagement in values
        assert below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_segments_cover_every_account_and_order_by_engagement(dataset):
    net, _ = dataset
    out = clusters.user_segment_clusters(net, k=4)
    assert out.count() == measures.accounts(net).count()
    means = {r.segment: r.m for r in out.groupBy("segment").avg("total_engagement")
             .withColumnRenamed("avg(total_engagement)", "m").collect()}
    assert sorted(means) == [0, 1, 2, 3]
    assert [means[s] for s in sorted(means)] == sorted(means.values())


def test_posts_with_few_likers_have_small_sketches(spark):
    """A buffer of fixed size for every post would fill a task's memory; these are lists until a post has many likers."""
    likes = spark.range(60_000).selectExpr("id AS user_id", "IF(id < 20000, 0, id % 20000) AS photo_id", "CAST(null AS timestamp_ntz) AS created_at")
    found = approx.approx_post_likers(load_network(spark, data_dir("sf0.001")).with_tables(likes=likes))
    assert "approx_count_distinct" not in found._jdf.queryExecution().executedPlan().toString()
    got = dict(rows_of(found))
    assert abs(got.pop(0) - 20_002) < 2000 and set(got.values()) == {2}
