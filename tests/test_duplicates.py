"""Test identity resolution and name clustering against brute-force references, using synthetic leads."""

import itertools
import random
from collections import Counter, defaultdict

import pyarrow as pa

from leadflow.operators.components import connected_components
from leadflow.plans import duplicates
from tests.support import at, lead, submission, collect_sorted_tuples


def reference_connected_components(nodes, edges):
    """Return the sorted connected components, found by breadth-first search."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    unvisited, components = set(nodes), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = set().union(*(neighbors[node] for node in frontier)) - component
        unvisited -= component
        components.append(sorted(component))
    return sorted(components)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_connected_components_on_chain_star_and_random_graphs(spark, no_broadcast):
    rng = random.Random(4)
    edges = [(node, node + 1) for node in range(1500)]
    edges += [(3000, leaf) for leaf in range(2000, 4500)]
    edges += [
        (rng.randrange(4400, 6000), rng.randrange(4400, 6000)) for _ in range(800)
    ] + [(7000, 7000)] * 2
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges)), names=["node", "neighbor"])
    )
    nodes_by_component = defaultdict(list)
    for node, component in collect_sorted_tuples(connected_components(edges_df)):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == reference_connected_components(
        itertools.chain(*edges), edges
    )


def test_identity_resolution_is_transitive_and_matches_within_identifier_type(
    spark, tables
):
    leads = [
        lead("d", email=" A@x "),
        lead("c", email="a@X", phone="06 39 98 12 34"),
        lead("b", phone="+33639981234", linkedin_url="Link "),
        lead("e", linkedin_url="link"),
        lead("f", linkedin_url="a@x", email="no address", phone="330639981234"),
        lead("g", linkedin_url=" ", email="no address", phone="330639981234"),
        lead("h", linkedin_url=""),
    ]
    expected = [(key, "b", 4) for key in "bcde"] + [(key, key, 1) for key in "fgh"]
    assert (
        collect_sorted_tuples(
            duplicates.resolve_lead_identities(spark, tables(leads=leads))
        )
        == expected
    )


def test_name_clusters_match_all_pairs_comparison(spark, tables):
    rng = random.Random(5)
    companies = ["".join(rng.choices("aB😀", k=rng.randint(5, 9))) for _ in range(400)]
    long_name = "".join(rng.choices("abcdefgh", k=300))
    companies += [
        "abcdef",
        "bacdef",
        " ABCDEF\t",
        long_name,
        long_name[:-1],
        "x" + long_name[1:],
    ]
    counts = Counter(company.strip().lower() for company in companies)
    pairs = itertools.combinations((name for name in counts if len(name) >= 6), 2)
    edges = [
        (left, right)
        for left, right in pairs
        if abs(len(left) - len(right)) < 2 and edit_distance(left, right) == 1
    ]
    expected = [
        (
            name,
            counts[name],
            min(cluster, key=lambda name: (-counts[name], name)),
            len(cluster),
        )
        for cluster in reference_connected_components(counts, edges)
        for name in cluster
    ]
    data_dir = tables(
        leads=[
            lead(str(n), company=company)
            for n, company in enumerate([*companies, None, " "])
        ]
    )
    assert collect_sorted_tuples(
        duplicates.cluster_company_names(spark, data_dir)
    ) == sorted(expected)


def test_merge_keeps_latest_non_blank_value(spark, tables):
    leads = [
        lead("new", email="a@x", created_at=at(days=2), phone=" ", role=" CEO "),
        lead("undated", email="A@x ", phone="1", company="Old"),
        lead("mid", email="a@x", created_at=at(days=1), phone="2", role="CTO"),
    ]
    merged_df = duplicates.merge_duplicate_leads(spark, tables(leads=leads))
    assert collect_sorted_tuples(merged_df) == [
        ("a@x", "undated", 3, None, None, "2", "Old", "CEO")
    ]


def test_returning_submitters(spark, tables):
    rows = [
        submission(3),
        submission(3),
        submission(2, email="ADA@acme.example"),
        submission(1, at(hours=1)),
    ]
    data_dir = tables(
        submissions=rows,
        leads=[
            lead("z", email=" Ada@Acme.example"),
            lead("a", email="ada@acme.example"),
        ],
    )
    assert collect_sorted_tuples(
        duplicates.returning_submitters(spark, data_dir).drop("email")
    ) == [
        (1, 3, at(), 2, "z"),
        (2, 1, None, 2, "z"),
        (3, 2, at(), 2, "z"),
    ]
