"""Test graph jobs against pure-Python algorithms and alias resolution on known name variants."""

import json
import random
from collections import Counter, defaultdict

import pytest

from downrange.functions.duckdb_sql import labels, json_strings
from downrange.operators.graph import connected_components, shortest_path_lengths
from downrange.plans.entities.aliases import (
    organisation_aliases,
    resolve_organisation_aliases,
)
from downrange.plans.entities.networks import (
    customer_groups,
    launch_identity_chains,
    supplier_importance,
    supplier_outage_reach,
)
from downrange.plans.facts_sql import LAUNCH_RECORDS, PAYLOAD_PARTY_PAIRS
from downrange.plans.reports.headline_sql import TOP_MANUFACTURERS
from tests.support.compare import assert_same_rows, query
from tests.support.tables import write_tables


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data):
    if request.param == "sample":
        return str(sample_data / "sf0.01")
    request.getfixturevalue("as_if_huge")
    return request.getfixturevalue("awkward_tables")


def compute_shortest_distances(edges, start):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def merge_overlapping_groups(groups):
    """Merge overlapping groups and map each member to its connected component."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(member, ()) for member in group))
        components.update(dict.fromkeys(merged, merged))
    return components


def test_launch_identity_chains(spark, folder):
    sql = f"""SELECT id, name FROM launches UNION
              SELECT id, name FROM {LAUNCH_RECORDS} WHERE id IS NOT NULL AND name IS NOT NULL"""
    pairs = query(sql, folder).fetchall()
    chains = merge_overlapping_groups(
        [("id", row_id), ("name", name)] for row_id, name in pairs
    )
    expected = []
    for row_id in {row_id for row_id, _ in pairs}:
        chain = chains["id", row_id]
        ids = [value for kind, value in chain if kind == "id"]
        expected.append((row_id, min(ids), len(ids), len(chain) - len(ids)))
    assert_same_rows(launch_identity_chains(spark, folder).collect(), expected)


def test_customer_groups(spark, folder):
    customer_lists = query(
        f"SELECT {labels('customers_json')} FROM payloads", folder
    ).fetchall()
    groups = merge_overlapping_groups(names for (names,) in customer_lists)
    expected = [(name, min(group), len(group)) for name, group in groups.items()]
    assert_same_rows(customer_groups(spark, folder).collect(), expected)


def test_supplier_importance(spark, folder):
    sql = f"SELECT customer, manufacturer FROM {PAYLOAD_PARTY_PAIRS} WHERE customer <> manufacturer"
    edges = query(sql, folder).fetchall()
    out_degree = Counter(source for source, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(supplier_importance(spark, folder).collect(), scores.items())


def test_supplier_outage_reach(spark, folder):
    top_manufacturer, _ = query(TOP_MANUFACTURERS, folder).fetchall()[0]
    edges = query(
        f"SELECT manufacturer, customer FROM {PAYLOAD_PARTY_PAIRS}", folder
    ).fetchall()
    expected = compute_shortest_distances(edges, top_manufacturer).items()
    assert_same_rows(supplier_outage_reach(spark, folder).collect(), expected)


@pytest.mark.parametrize(
    "job",
    [
        launch_identity_chains,
        customer_groups,
        supplier_importance,
        supplier_outage_reach,
        organisation_aliases,
        resolve_organisation_aliases,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_connected_components_on_long_chains(spark):
    sources_df = spark.range(1500).where("id % 500 <> 499")
    edges_df = sources_df.selectExpr("id AS source", "id + 1 AS target")
    stats_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert sorted(
        (row["min(node)"], row["count(1)"]) for row in stats_df.collect()
    ) == [
        (0, 500),
        (500, 500),
        (1000, 500),
    ]


def test_shortest_path_lengths_on_cyclic_graph(spark):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(25)] + [
        (3, 9),
        (12, 2),
        (7, 7),
        (40, 0),
    ]
    edges += [(node, rng.randrange(node)) for node in range(1, 25)]
    result = shortest_path_lengths(
        spark.createDataFrame(edges, "source BIGINT, target BIGINT"),
        spark.range(1).toDF("node"),
    )
    assert_same_rows(result.collect(), compute_shortest_distances(edges, 0).items())


def test_alias_resolution_preserves_mention_counts(spark, folder):
    names_expr = f"list_concat({json_strings('customers_json')}, {json_strings('manufacturers_json')})"
    spellings = query(f"SELECT unnest({names_expr}) FROM payloads", folder).fetchall()
    expected = Counter(spelling for (spelling,) in spellings if spelling.strip())

    aliases_df = organisation_aliases(spark, folder)
    assert_same_rows(
        aliases_df.select("spelling", "mentions").collect(), expected.items()
    )
    ranking = resolve_organisation_aliases(spark, folder).collect()
    totals = aliases_df.groupBy("organisation").sum("mentions").collect()
    assert_same_rows([(row.organisation, row.mentions) for row in ranking], totals)
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))


def test_merges_name_variants_but_not_distinct_organisations(spark, tmp_path):
    # Synthetic organisations: (canonical name, its mention count) -> spelling variants.
    organisations = {
        ("Étoile Dynamics", 30): [
            *(
                "ÉTOILE DYNAMICS",
                "  étoile dynamics\t",
                "Étoile Dynamics\xa0",
                "ÉtoileDynamics",
            ),
            *("Étoile Dynamics (Phase II)", "Étoile Dynamics, Ltd.", "Etoile Dynamics"),
            *("Étoile Dynamcs", "Étoile Dynamcs", "Étoile Dynamcs", "Étoile Dynmcs"),
            *("Étoile Dynamiccs", "Étoile Dynaimcs"),
        ],
        ("Vega Launch Works", 40): [],
        ("Vera Launch Works", 12): [],
        ("Société Générale Spatiale", 9): ["SOCIETE GENERALE SPATIALE"],
        ("Étoile Imaging", 8): [],
        ("Kestrel Works", 7): [],
        ("Kestral Works", 6): [],
        ("Mapping Group 1", 5): [],
        ("Mapping Group 2", 1): [],
        ("ESO", 4): [],
        ("ESA", 2): [],
    }
    clusters = {
        name: [name] * count + variants
        for (name, count), variants in organisations.items()
    }
    mentions = [spelling for spellings in clusters.values() for spelling in spellings]
    payloads = [{"customers_json": json.dumps([spelling])} for spelling in mentions]
    payloads.append(
        {"manufacturers_json": json.dumps(["Étoile Dynamics", " ", "\t", None])}
    )
    folder = write_tables(tmp_path, payloads=payloads)

    mapping = (
        organisation_aliases(spark, folder).select("spelling", "organisation").collect()
    )
    assert dict(mapping) == {
        s: name for name, spellings in clusters.items() for s in spellings
    }
    ranking = resolve_organisation_aliases(spark, folder).collect()
    assert ranking[0] == (1, "Étoile Dynamics", 44, 43, 1, 12)
    assert [row.place for row in ranking] == list(range(1, len(clusters) + 1))
    assert [row.mentions for row in ranking] == [44, 40, 12, 10, 8, 7, 6, 5, 4, 2, 1]


def test_short_names_merge_only_with_very_rare_variants(spark, tmp_path):
    names = ["Zenith"] * 200 + ["Zeinth"] + ["Zenit"] * 5
    folder = write_tables(tmp_path, payloads=[{"customers_json": json.dumps(names)}])
    ranking_df = resolve_organisation_aliases(spark, folder).select(
        "organisation", "mentions"
    )
    assert ranking_df.collect() == [("Zenith", 201), ("Zenit", 5)]


def test_outage_reach_handles_long_chains_and_high_fan_out(spark, tmp_path):
    def make_payload(*party_lists):
        return dict(
            zip(("manufacturers_json", "customers_json"), map(json.dumps, party_lists))
        )

    chain = [f"link {i:03}" for i in range(201)]
    suppliers, customers = ([f"{role} {i}" for i in range(3_000)] for role in "mb")
    payloads = [
        make_payload([source], [target]) for source, target in zip(chain, chain[1:])
    ]
    payloads.append(make_payload([chain[-1], *suppliers], customers))
    result = supplier_outage_reach(spark, write_tables(tmp_path, payloads=payloads))
    assert dict(result.collect()) == dict(zip(chain, range(201))) | dict.fromkeys(
        customers, 201
    )
