"""Detect networks of providers that share many patients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimtide.operators.joins import lookup_join
from claimtide.runtime.scratch import materialize

# A patient id seen at more providers than this is treated as a placeholder rather than a real patient.
PLACEHOLDER_PROVIDER_THRESHOLD = 50

# An edge requires at least this many shared patients, making up at least this fraction of each provider's patients.
MIN_SHARED_PATIENTS = 3
MIN_SHARED_PATIENT_RATIO = 0.25


def build_provider_networks(silver: DataFrame, flags: DataFrame) -> DataFrame:
    """Add the network id and network-level counts to each provider in ``flags`` (``provider_id``, ``is_flagged``).

    A network is a connected component of the provider graph, identified by its smallest provider id.
    """
    components = find_connected_components(build_provider_edges(silver)).toDF(
        "provider_id", "network_id"
    )
    members = materialize(
        flags.join(components, "provider_id", "left").withColumn(
            "network_id", F.coalesce("network_id", "provider_id")
        )
    )
    network_stats = members.groupBy("network_id").agg(
        F.count("*").alias("network_size"),
        F.count_if("is_flagged").alias("flagged_in_network"),
    )
    return lookup_join(members, network_stats, "network_id").select(
        "provider_id", "network_id", "network_size", "is_flagged", "flagged_in_network"
    )


def build_provider_edges(silver: DataFrame) -> DataFrame:
    """Return one edge per pair of linked providers, as columns ``one`` and ``other``.

    Candidate pairs are generated per shared patient. Placeholder ids are counted and removed before collecting
    each patient's providers, so a visit yields at most ``PLACEHOLDER_PROVIDER_THRESHOLD`` pairs. Pairs whose patient
    counts differ too much to form an edge are pruned, so a very large provider is not paired with every other one.
    """
    visits = (
        silver.filter(F.col("patient_id") != "")
        .select("provider_id", "patient_id")
        .distinct()
    )
    placeholders = (
        visits.groupBy("patient_id")
        .count()
        .filter(F.col("count") > PLACEHOLDER_PROVIDER_THRESHOLD)
    )
    visits = materialize(lookup_join(visits, placeholders, "patient_id", "left_anti"))

    patient_counts = visits.groupBy("provider_id").agg(F.count("*").alias("patients"))
    eligible = lookup_join(
        visits,
        patient_counts.filter(F.col("patients") >= MIN_SHARED_PATIENTS),
        "provider_id",
    )
    patient_providers = eligible.groupBy("patient_id").agg(
        F.collect_list(F.struct("patients", "provider_id")).alias("seen_by")
    )

    smaller = F.col("smaller")
    larger = F.col("larger")

    def can_form_edge(candidate: Column) -> Column:
        return (candidate > smaller) & (
            smaller["patients"] >= candidate["patients"] * MIN_SHARED_PATIENT_RATIO
        )

    candidate_pairs = patient_providers.select(
        F.explode("seen_by").alias("smaller"), "seen_by"
    ).select(
        smaller["provider_id"].alias("one"),
        F.explode(F.filter("seen_by", can_form_edge)).alias("larger"),
    )
    overlaps = candidate_pairs.groupBy("one", larger["provider_id"].alias("other")).agg(
        F.count("*").alias("shared"), F.max(larger["patients"]).alias("patients")
    )
    shared_count = F.col("shared")
    is_edge = (shared_count >= MIN_SHARED_PATIENTS) & (
        shared_count >= F.col("patients") * MIN_SHARED_PATIENT_RATIO
    )
    return overlaps.filter(is_edge).select("one", "other")


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with the root (smallest node) of its component as ``parent``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The iteration count is logarithmic in path length, the edge count never grows, and a
    high-degree node's neighbours are only aggregated or joined, never collected into a list.
    """
    edges = materialize(
        links.select(
            F.greatest("one", "other").alias("node"),
            F.least("one", "other").alias("parent"),
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_parents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return lookup_join(edges, min_parents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        lookup_join(edges, min_parents, "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("as_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("as_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter("is_child = 1 and edges > 1").isEmpty()
