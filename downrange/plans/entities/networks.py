"""Graph analysis of launch identity chains and the customer-manufacturer network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downrange.functions import alias_columns, compute_once
from downrange.functions.labels import parse_distinct_labels
from downrange.jobs import job
from downrange.operators.graph import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from downrange.operators.ranking import sort_by_mentions, count_labels
from downrange.operators.skew import salted_join
from downrange.plans.reports.market import read_payload_parties
from downrange.schemas import LAUNCHES, PAYLOADS
from downrange.sources.feeds import LAUNCH_RECORDS
from downrange.sources.tables import read_table
from downrange.workspace import materialize

PAGERANK_ITERATIONS = 20
PAGERANK_DAMPING = 0.85


@job
def launch_identity_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace launches across name and id changes, which upserts overwrite.

    Ids that have ever shared a name are linked. Each connected component forms a chain,
    identified by its minimum id.
    """
    incoming = LAUNCH_RECORDS.read(spark, folder, "id", "name", keep=[]).dropna()
    stored = read_table(spark, folder, LAUNCHES).select("id", "name")
    pairs = materialize(stored.unionByName(incoming).distinct())
    # Linking each id to the minimum id for its name connects them all with one edge per id.
    min_ids = pairs.groupBy("name").agg(F.min("id").alias("first_id"))
    links = materialize(salted_join(pairs, min_ids, "name").drop("name"))
    is_min_id = F.col("id") == F.col("first_id")
    return _with_component_totals(
        nodes=links.groupBy("id").agg(F.count_if(is_min_id).alias("names")),
        key="id",
        edges=links.where(~is_min_id).toDF("source", "target"),
        chain_id=F.min("id"),
        id_count=F.count("*"),
        name_count=F.sum("names"),
    )


@job
def customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers that are connected, directly or transitively, by shared payloads."""
    # Linking each customer to the minimum label in its array connects them with one edge each.
    links = materialize(
        read_table(spark, folder, PAYLOADS)
        .select("customers_json")
        .distinct()
        .select(compute_once(parse_distinct_labels("customers_json")).alias("labels"))
        .withColumn("target", F.array_min("labels"))
        .select(F.explode("labels").alias("source"), "target")
        .distinct()
    )
    return _with_component_totals(
        nodes=links.select(F.col("source").alias("customer")).distinct(),
        key="customer",
        edges=links.where("source <> target"),
        group_id=F.min("customer"),
        group_size=F.count("*"),
    )


def _with_component_totals(
    nodes: DataFrame, key: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return each node's key with its component's aggregates. Isolated nodes are singletons."""
    components = connected_components(edges).toDF(key, "component")
    members = materialize(
        nodes.join(components, key, "left").withColumn(
            "component", F.coalesce("component", key)
        )
    )
    component_totals = members.groupBy("component").agg(*alias_columns(aggregates))
    return salted_join(members, component_totals, "component").select(key, *aggregates)


@job
def supplier_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Score organisations by how much of the market depends on them, directly or transitively.

    The score is PageRank along edges from customers to their manufacturers, weighted by
    the number of payloads.
    """
    edges = _build_purchase_edges(spark, folder).toDF("source", "target", "weight")
    scores = page_rank(edges, PAGERANK_ITERATIONS, PAGERANK_DAMPING)
    return scores.toDF("organisation", "score")


@job
def supplier_outage_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return organisations affected by an outage of the top manufacturer, with hop counts.

    The top manufacturer is the one with the most mentions. A payload with M > 1 manufacturers
    and N > 1 customers is modelled as an intermediate node, giving M + N edges instead of M * N.
    """
    counts = count_labels(read_table(spark, folder, PAYLOADS), "manufacturers_json")
    top_manufacturer = sort_by_mentions(counts).limit(1).selectExpr("label AS node")

    def make_edge(source: Column, target: Column, hops: int) -> Column:
        return F.struct(
            source.alias("source"), target.alias("target"), F.lit(hops).alias("hops")
        )

    # Labels never start with a space, so this id cannot collide with an organisation.
    deal_id = F.concat(F.lit(" "), F.sha2(F.to_json("customers"), 256))
    suppliers = F.col("manufacturers")
    customers = F.col("customers")
    deal_node = F.col("deal")
    deal_edges = F.concat(
        F.transform(suppliers, lambda supplier: make_edge(supplier, deal_node, 1)),
        F.transform(customers, lambda customer: make_edge(deal_node, customer, 0)),
    )
    edges = (
        F.when(
            F.size(suppliers) == 1,
            F.transform(
                customers, lambda customer: make_edge(suppliers[0], customer, 1)
            ),
        )
        .when(
            F.size(customers) == 1,
            F.transform(
                suppliers, lambda supplier: make_edge(supplier, customers[0], 1)
            ),
        )
        .otherwise(deal_edges)
    )
    deals = read_payload_parties(spark, folder).withColumn(
        "deal", compute_once(deal_id)
    )
    supply_edges = deals.select(F.inline(edges)).distinct()
    distances = shortest_path_lengths(
        supply_edges, materialize(top_manufacturer), cost=F.col("hops")
    )
    return distances.where(~F.col("node").startswith(" ")).toDF("organisation", "hops")


def _build_purchase_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Count ``payloads`` per ``customer`` and ``manufacturer`` pair, excluding self-loops."""
    return (
        read_payload_parties(spark, folder)
        .withColumn("customer", F.explode("customers"))
        .withColumn("manufacturer", F.explode("manufacturers"))
        .where("customer <> manufacturer")
        .groupBy("customer", "manufacturer")
        .agg(F.sum("copies").alias("payloads"))
    )
