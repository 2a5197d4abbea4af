"""Test graph algorithms against brute force, or by quality metrics where no exact answer exists."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from footfall.graph import communities, components, embeddings, propagation, reach
from footfall.plans import graph
from footfall.plans.sql_terms import MARKERS
from footfall.sources.datasets import SCHEMAS
from tests.brute_force import SiteGraph, area_under_curve
from tests.comparison import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.plans import measure_shuffle_bytes


def make_edges_df(spark, pairs):
    rows = [
        (index, None, prev, curr, "link", 10)
        for index, (prev, curr) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, SCHEMAS["nav_edges"])


def relax_until_converged(values, links, candidate_fn):
    """Relax edges, updating `values` in place, until no vertex value decreases."""
    changed = True
    while changed:
        changed = False
        for (prev, curr), weight in links.items():
            if prev in values:
                candidate = candidate_fn(values[prev], weight)
                if curr not in values or candidate < values[curr]:
                    values[curr], changed = candidate, True
    return values


def test_page_rank(spark, data_dir):
    links = SiteGraph(data_dir).links
    pages = {page for link in links for page in link}
    out_weights = Counter()
    for (prev, _), weight in links.items():
        out_weights[prev] += weight
    scores = {page: 1 / len(pages) for page in pages}
    for _ in range(20):
        dangling_mass = sum(
            score for page, score in scores.items() if page not in out_weights
        )
        next_scores = {
            page: (0.15 + 0.85 * dangling_mass) / len(pages) for page in pages
        }
        for (prev, curr), weight in links.items():
            next_scores[curr] += 0.85 * scores[prev] * weight / out_weights[prev]
        scores = next_scores
    out_degrees = Counter(prev for prev, _ in links)
    in_degrees = Counter(curr for _, curr in links)
    assert_rows(
        graph.page_rank(spark, data_dir),
        [(p, scores[p], in_degrees[p], out_degrees[p]) for p in pages],
    )


def test_click_depth(spark, data_dir):
    site = SiteGraph(data_dir)
    initial_depths = {page: (0, page) for page in site.top_entries(15)}
    depths = relax_until_converged(
        initial_depths, site.links, lambda state, _: (state[0] + 1, state[1])
    )
    expected = [(page, *depths.get(page, (None, None))) for page in site.pages]
    assert_rows(graph.click_depth(spark, data_dir), expected)


def test_widest_funnels(spark, data_dir):
    site = SiteGraph(data_dir)
    expected = []
    for start in site.top_entries(1):
        costs = relax_until_converged(
            {start: -math.inf}, site.links, lambda cost, weight: max(cost, -weight)
        )
        del costs[start]
        expected = [
            (p, start, -cost, site.links.get((start, p), 0))
            for p, cost in costs.items()
        ]
    assert_rows(graph.widest_funnels(spark, data_dir), expected)


def test_goal_reach_probability(spark, data_dir):
    site = SiteGraph(data_dir)
    out_weights = +site.exits
    for (prev, _), weight in site.links.items():
        out_weights[prev] += weight
    top_goal_sql = f"""SELECT steps[-1] AS goal FROM funnel_defs WHERE goal NOT IN {MARKERS}
                    GROUP BY goal ORDER BY count(*) DESC, goal LIMIT 1"""
    expected = []
    for (goal,) in fetch_sql_rows(top_goal_sql, data_dir):
        probs, min_clicks = {goal: 1.0}, {goal: 0}
        for num_clicks in range(1, 11):
            next_probs = defaultdict(float)
            for (prev, curr), weight in site.links.items():
                if curr in probs:
                    next_probs[prev] += probs[curr] * weight / out_weights[prev]
                    min_clicks.setdefault(prev, num_clicks)
            probs = {**next_probs, goal: 1.0}
        expected = [
            (page, goal, prob, min_clicks[page]) for page, prob in probs.items()
        ]
    assert_rows(graph.goal_reach_probability(spark, data_dir), expected)


def test_connected_components(spark, data_dir):
    site = SiteGraph(data_dir)
    undirected_links = {**site.links, **{link[::-1]: 1 for link in site.links}}
    labels = relax_until_converged(
        {page: page for page in site.pages}, undirected_links, lambda label, _: label
    )
    sizes = Counter(labels.values())
    expected = [(page, label, sizes[label]) for page, label in labels.items()]
    assert_rows(graph.navigation_components(spark, data_dir), expected)


def test_long_chain_forms_single_component(spark):
    chain = [(f"p{step:04}", f"p{step + 1:04}") for step in range(3000)]
    components_df = components.components(
        make_edges_df(spark, [*chain, ("x", "y"), ("z", "other-other")])
    )
    assert_rows(
        components_df.drop("page").distinct(), [("p0000", 3001), ("x", 2), ("z", 1)]
    )


def test_long_chain_converges_in_few_iterations_with_pruned_state(spark, monkeypatch):
    core_edges = [("other-search", "hub"), *(("hub", f"b{n}") for n in range(500))]
    core_edges += [(f"b{n}", f"b{7 * n % 500}") for n in range(1, 500)]
    chain_edges = [
        ("b1", "t0"),
        *((f"t{n}", f"t{n + 1}") for n in range(200)),
        ("t200", "b2"),
    ]
    state_sizes = []
    original_materialize = propagation.materialize_and_measure

    def materialize_spy(df, *metrics):
        materialized_df, values = original_materialize(df, *metrics)
        if "count_if" in str(metrics):
            state_sizes.append(materialized_df.count())
        return materialized_df, values

    monkeypatch.setattr(propagation, "materialize_and_measure", materialize_spy)
    depths_df = reach.click_depth(
        make_edges_df(spark, core_edges + chain_edges)
    ).filter("page LIKE 't%'")
    assert_rows(depths_df, [(f"t{n}", n + 2, "hub") for n in range(201)])
    assert len(state_sizes) < 20 and max(state_sizes[2:]) < 200


def test_isolated_start_or_goal_reaches_only_itself(spark):
    edges_df = make_edges_df(spark, [("other-search", "Lone"), ("a", "b")])
    assert_rows(reach.click_depth(edges_df).dropna(), [("Lone", 0, "Lone")])
    assert_rows(reach.goal_reach(edges_df, "Unknown"), [("Unknown", "Unknown", 1.0, 0)])


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [[f"{prefix}{page}" for page in range(6)] for prefix in "abcd"]
    clique_edges = [(a, b) for pages in cliques for a in pages for b in pages if a < b]
    bridges = [("a0", "b0"), ("b0", "c0"), ("c0", "d0")]
    special_edges = [("lone", "lone"), (None, "a1"), ("other-search", "b1")]
    edges_df = make_edges_df(spark, clique_edges + bridges + special_edges)
    pages_by_community = defaultdict(list)
    for page, *community in collect_sorted_rows(
        communities.detect_communities(edges_df)
    ):
        pages_by_community[tuple(community)].append(page)
    assert sorted(pages_by_community.values()) == [*cliques, ["lone"]]
    assert {("a0", 6, 15 / 16), ("d0", 6, 1.0), ("lone", 1, None)} <= set(
        pages_by_community
    )


def test_community_iterations_do_not_reshuffle_edges(spark):
    rng = random.Random(0)
    # Random page titles in ten densely connected clusters.
    clusters = [[rng.randbytes(20).hex() for _ in range(60)] for _ in range(10)]
    pairs = [(a, b) for pages in clusters for a in pages for b in pages if a < b]
    edges_df = make_edges_df(spark, rng.sample(pairs, 12_000))
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, edges_df.repartition("edge_id").collect
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: communities.detect_communities(edges_df).collect()
        )
        < 10 * full_shuffle_bytes
    )


def test_communities_are_independent_of_edge_order_and_partitioning(spark, monkeypatch):
    rng = random.Random(0)
    pages = [f"p{n}" for n in range(300)]
    pairs = [("hub", page) for page in pages] + [
        rng.sample(pages, 2) for _ in range(100)
    ]
    single_block_rows = collect_sorted_rows(
        communities.detect_communities(make_edges_df(spark, pairs))
    )
    monkeypatch.setattr(propagation, "MOST_ARCS_PER_TASK", 200)
    assert_rows(
        communities.detect_communities(make_edges_df(spark, pairs[::-1])),
        single_block_rows,
    )


def test_communities_have_high_coverage_and_modularity(spark, sample_dir):
    site = SiteGraph(sample_dir)
    labels = {
        row[0]: row[1]
        for row in collect_sorted_rows(graph.navigation_communities(spark, sample_dir))
    }
    total_weight = sum(site.links.values())
    volumes = Counter()
    for link, weight in site.links.items():
        for page in link:
            volumes[labels[page]] += weight
    coverage = (
        sum(weight for (a, b), weight in site.links.items() if labels[a] == labels[b])
        / total_weight
    )
    assert set(labels) == site.pages
    assert coverage > 0.7
    assert (
        coverage - sum((volume / total_weight / 2) ** 2 for volume in volumes.values())
        > 0.6
    )


def test_embedding_similarity_predicts_held_out_links(spark, sample_dir):
    links = SiteGraph(sample_dir).links
    rng = random.Random(0)
    pairs = sorted({tuple(sorted(link)) for link in links})
    held_out = {pair for pair in pairs if rng.random() < 0.1}
    train_rows = [
        (*link, w) for link, w in links.items() if tuple(sorted(link)) not in held_out
    ]
    train_df = spark.createDataFrame(
        train_rows, "prev string, curr string, weight bigint"
    )
    vectors = dict(collect_sorted_rows(embeddings.compute_page_embeddings(train_df)))

    def dot_product(a, b):
        return sum(x * y for x, y in zip(vectors[a], vectors[b], strict=True))

    held_out_scores = [
        dot_product(*pair) for pair in held_out if set(pair) <= set(vectors)
    ]
    random_scores = [dot_product(*rng.sample(list(vectors), 2)) for _ in range(2000)]
    assert all(
        dot_product(page, page) == pytest.approx(1, abs=1e-5) for page in vectors
    )
    assert area_under_curve(held_out_scores, random_scores) > 0.78


@pytest.mark.parametrize("query", [graph.navigation_communities, graph.page_embeddings])
def test_unsupervised_queries_handle_edge_case_and_empty_tables(
    spark, odd_dir, empty_dir, query
):
    pages = [row[0] for row in collect_sorted_rows(query(spark, odd_dir))]
    assert len(pages) == len(set(pages))
    assert {page for link in SiteGraph(odd_dir).links for page in link} <= set(pages)
    assert query(spark, empty_dir).isEmpty()
