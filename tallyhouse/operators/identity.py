"""Identity resolution: cluster profiles that share a user id or email address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import HotKeys
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import USER_KEY


def identity_clusters(users: DataFrame) -> DataFrame:
    """Return each profile with its cluster's minimum user key, profile count and tenant count.

    Profiles are linked if they share a ``user_id``, or an email after trimming spaces and
    lowercasing ASCII letters. The graph has one node per user id. Users who share an email are
    linked to one representative rather than pairwise, so there are no more edges than profiles.
    """
    scratch = ScratchDir(users.sparkSession)
    email = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase)
    user_emails = users.select("user_id", email.alias("address")).where(
        F.col("address") != ""
    )
    edges = (
        HotKeys.find(user_emails, ["address"])
        .with_aggregate(user_emails, "neighbor", F.min("user_id"))
        .select(F.col("user_id").alias("node"), "neighbor")
    )
    components = connected_components(edges, scratch).withColumnRenamed(
        "node", "user_id"
    )
    members = scratch.keep(
        users.join(components, "user_id", "left").select(
            *USER_KEY, F.coalesce("component", "user_id").alias("component")
        )
    )
    min_user_key = F.min(F.struct(*USER_KEY))
    clusters = members.groupBy("component").agg(
        min_user_key["tenant_id"].alias("cluster_tenant_id"),
        min_user_key["user_id"].alias("cluster_user_id"),
        F.count("*").alias("cluster_size"),
        F.count_distinct("tenant_id").alias("cluster_tenants"),
    )
    hot_keys = HotKeys.find(members, ["component"])
    return hot_keys.join(members, clusters, "inner", spread_by="user_id").drop(
        "component"
    )


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` with a representative of its ``component``, ignoring self-loops.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each iteration labels every node
    with the lowest-hashing node among itself and its neighbors, then merges nodes with the same
    label. The graph shrinks by a constant factor each time, so even a long chain takes a
    logarithmic number of iterations. Only the final result is kept in ``scratch``.
    """
    with type(scratch)(scratch.spark) as iteration_scratch:
        return scratch.keep(_contract_graph(edges, iteration_scratch))


def _contract_graph(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    label_maps = []
    edges = scratch.keep(_symmetrize_edges(edges))
    while not edges.isEmpty():
        # Compare raw ids first, so a star centered on its minimum node collapses in one iteration.
        node_rank, neighbor_rank = (
            (
                F.xxhash64(endpoint, F.lit(len(label_maps)))
                if label_maps
                else F.col(endpoint)
            )
            for endpoint in ("node", "neighbor")
        )
        candidate = F.when(neighbor_rank < node_rank, F.col("neighbor")).otherwise(
            F.col("node")
        )
        label = F.min_by(candidate, F.least(node_rank, neighbor_rank))
        labels = scratch.keep(edges.groupBy("node").agg(label.alias("component")))
        label_maps.append(labels)
        edges = scratch.keep(
            edges.join(labels.toDF("node", "new_node"), "node")
            .join(labels.toDF("neighbor", "new_neighbor"), "neighbor")
            .select(
                F.col("new_node").alias("node"), F.col("new_neighbor").alias("neighbor")
            )
            .where(F.col("node") != F.col("neighbor"))
            .distinct()
        )

    # Compose the label mappings in reverse, starting from the last and smallest.
    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for labels in reversed(label_maps):
        components = labels.join(
            components.toDF("component", "final"), "component", "left"
        ).select("node", F.coalesce("final", "component").alias("component"))
    return components


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = F.struct(
        F.col("neighbor").alias("node"), F.col("node").alias("neighbor")
    )
    return edges.where(F.col("node") != F.col("neighbor")).select(
        F.inline(F.array(F.struct("node", "neighbor"), reverse_edge))
    )
