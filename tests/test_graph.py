"""Test the graph jobs against plain Python and linear algebra reference implementations."""

from collections import Counter, defaultdict
from itertools import count
from random import Random

import numpy as np
import pytest

from tallyworks.definitions import resolve_definition
from tallyworks.ledger import graph
from tallyworks.ledger.queries import address_flow_edges
from tallyworks.operators import components, reachability
from tallyworks.operators.pagerank import pagerank
from tallyworks.session import overridden
from tests.support.brute_force import records
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.head_start import parametrize_queries
from tests.support.tables import address_of, entry, make_dataframe, page

pytestmark = pytest.mark.side_by_side


def expected_components(groups) -> dict:
    """Map each member to its connected component by merging overlapping groups."""
    clusters = {}
    for group in groups:
        merged = set(group).union(*[clusters.get(member, ()) for member in group])
        clusters.update(dict.fromkeys(merged, merged))
    return clusters


def assert_is_pagerank(ranks, edges: set[tuple], damping=0.85, tolerance=0.01):
    actual = collect_rows(ranks)
    out_degree = Counter(a for a, _ in edges)
    in_degree = Counter(b for _, b in edges)
    assert_same_rows(
        [row[:3] for row in actual],
        [(v, in_degree[v], out_degree[v]) for v in in_degree | out_degree],
    )
    if not actual:
        return
    vertex_index = {row[0]: i for i, row in enumerate(actual)}
    n = len(actual)
    transition_matrix = np.zeros((n, n))
    transition_matrix[
        :, [vertex_index[vertex] for vertex in vertex_index if not out_degree[vertex]]
    ] = (1 / n)
    for a, b in edges:
        transition_matrix[vertex_index[b], vertex_index[a]] = 1 / out_degree[a]
    expected = np.linalg.solve(
        np.eye(n) - damping * transition_matrix, np.full(n, (1 - damping) / n)
    )
    scores = [row[3] for row in actual]
    assert scores == pytest.approx(expected, rel=tolerance)
    assert sum(scores) == pytest.approx(1)


@parametrize_queries("address_clusters")
def test_clusters_group_co_spent_addresses(outcome):
    clusters = expected_components(
        record["senders"] for record in records(outcome.data_dir)
    )
    expected = [
        (address, min(cluster), len(cluster)) for address, cluster in clusters.items()
    ]
    assert_same_rows(collect_rows(outcome.rows), expected)


@parametrize_queries("wallet_flows")
def test_wallet_flows_exclude_self_transfers(outcome):
    ledger_records = records(outcome.data_dir)
    wallet_ids = {
        a: min(cluster)
        for a, cluster in expected_components(
            r["senders"] for r in ledger_records
        ).items()
    }
    shares = defaultdict(list)
    for record in filter(lambda record: record["senders"], ledger_records):
        payer = wallet_ids[min(record["senders"])]
        value = record["transaction_value"]
        payee_counts = Counter(
            wallet_ids.get(address, address) for address in record["receivers"]
        )
        for payee in payee_counts.keys() - {payer}:
            shares[payer, payee].append(
                value and value * payee_counts[payee] / payee_counts.total()
            )
    non_null_shares = {
        pair: [float(s) for s in amounts if s is not None]
        for pair, amounts in shares.items()
    }
    assert_same_rows(
        collect_rows(outcome.rows),
        [
            (*pair, len(shares[pair]), sum(amounts) if amounts else None)
            for pair, amounts in non_null_shares.items()
        ],
    )


@pytest.mark.parametrize("chunk", [1, 100_000])
def test_connected_components_on_long_chain_star_and_random_edges(
    spark, monkeypatch, chunk
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", chunk)
    rng = Random(3)
    edges = [(n, n + 1) for n in range(700)] + [(1000, n) for n in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(300)
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        edges_df = spark.createDataFrame(edges, "a long, b long")
        labels = collect_rows(components.connected_components(edges_df))
    members = {label: set() for _, label in labels}
    for vertex, label in labels:
        members[label].add(vertex)
    assert {vertex: members[label] for vertex, label in labels} == expected_components(
        edges
    )


@parametrize_queries("address_rank")
def test_pagerank_is_within_one_percent_of_exact_solution(outcome):
    ledger_records = records(outcome.data_dir)
    edges = {
        (a, b)
        for r in ledger_records
        for a in r["senders"]
        for b in r["receivers"] - {a}
    }
    assert_is_pagerank(outcome.rows, edges)


def test_pagerank_converges_with_rank_sinks(spark):
    cycles = {(10 * n + i, 10 * n + (i + 1) % n) for n in (2, 3, 5) for i in range(n)}
    edges = (
        cycles | {(n, 0) for n in range(100, 300)} | {(0, 20), (0, 30), (0, 50), (0, 1)}
    )
    ranks_df = pagerank(
        spark.createDataFrame(sorted(edges), "source long, target long"), 0.7, 0.005
    )
    assert_is_pagerank(ranks_df, edges, 0.7, 0.005)


def test_pagerank_converges_on_chain_into_long_cycle(spark):
    edges = (
        {(n, n + 1) for n in range(40)} | {(40, 34)} | {(n, 0) for n in range(100, 400)}
    )
    ranks_df = pagerank(
        spark.createDataFrame(sorted(edges), "source long, target long")
    )
    assert_is_pagerank(ranks_df, edges)


@parametrize_queries("address_trace")
def test_trace_follows_funds_from_most_frequent_sender(outcome):
    ledger_records = records(outcome.data_dir)
    sender_counts = Counter(
        address for record in ledger_records for address in record["senders"]
    )
    source = min(
        sender_counts,
        key=lambda address: (-sender_counts[address], address),
        default=None,
    )
    heights, hops = {source: -np.inf}, {}
    for hop in count(1):
        previous_heights = dict(heights)
        for record in ledger_records:
            height = record["block_height"]
            if any(
                previous_heights.get(sender, np.inf) <= height
                for sender in record["senders"]
            ):
                for receiver in record["receivers"] - {source}:
                    hops.setdefault(receiver, hop)
                    heights[receiver] = min(height, heights.get(receiver, height))
        if heights == previous_heights:
            break
    assert_same_rows(
        collect_rows(outcome.rows), [(a, hops[a], heights[a]) for a in hops]
    )


def test_trace_respects_block_order_and_minimizes_hops_and_height_independently(spark):
    a, b, c, d, e, f = [address_of(bytes([n])) for n in range(6)]
    transfers = [
        (9, a, d),
        (1, a, b),
        (1, b, c),
        (2, c, d),
        (5, d, e),
        (0, b, f),
        (6, e, a),
    ]
    entries = [
        entry(height, inputs=[payer], outputs=[payee])
        for height, payer, payee in transfers
    ]
    pages_df = make_dataframe(spark, "block_pages", [page(1, 1, entries)])
    assert_same_rows(
        graph.trace_funds(pages_df, a), [(b, 1, 1), (c, 2, 1), (d, 1, 2), (e, 4, 5)]
    )


def test_wide_search_prunes_arrivals_to_candidate_vertices(spark, monkeypatch):
    monkeypatch.setattr(reachability, "_FEW_ROWS", 0)
    monkeypatch.setattr(reachability, "MAX_BROADCAST_ROWS", 2)
    compared_vertices = []
    original_improved = reachability._improved

    def spy_improved(arrivals, candidates, hops):
        compared_vertices.append({row["vertex"] for row in arrivals.collect()})
        return original_improved(arrivals, candidates, hops)

    monkeypatch.setattr(reachability, "_improved", spy_improved)
    transfers = [
        (5, [0], [1, 2, 3]),
        (1, [0], [4]),
        (2, [4], [1, 5]),
        (6, [5], [0, 2, 3]),
    ]
    transfers_df = spark.createDataFrame(
        transfers, "time long, senders array<int>, receivers array<int>"
    )
    reachable_df = reachability.find_reachable(
        transfers_df, spark.sql("SELECT 0 AS vertex")
    )
    assert_same_rows(
        reachable_df, [(1, 1, 2), (2, 1, 5), (3, 1, 5), (4, 1, 1), (5, 2, 2)]
    )
    assert compared_vertices == [{0}, {1}, {0, 1, 2, 3, 4, 5}]


def test_tiling_large_records_preserves_flow_edges(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(graph, "TILE_SIDE", 2)
    edges_df = address_flow_edges(spark, sample_dir)
    assert_matches_sql(edges_df, resolve_definition("address_flow_edges"), sample_dir)
