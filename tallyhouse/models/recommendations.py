"""Recommend products based on the interactions of similar shoppers.

Shoppers and products are clustered by label propagation over the interaction graph, with the
cluster label stored in ``taste``. Each shopper is recommended their cluster's top products, then
their tenant's. No product or shopper pairs are generated, so the cost is linear in the number of
interactions. Each tenant is modeled independently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.funnels import USER_PRODUCT_KEY, get_product_interactions
from tallyhouse.operators.joins import HotKeys
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.sources.scratch import ScratchDir
from tallyhouse.sources.tables import USER_KEY

_PRODUCT_KEY = ["tenant_id", "product_id"]
# A shopper with a single product gives almost no co-occurrence signal.
_SINGLE_INTERACTION_WEIGHT = 0.01
# Paginate rankings so that a shared account covering a whole catalog is spread over many tasks.
_RANKS_PER_PAGE = 1000


def recommend_products(
    events: DataFrame, k: int = 5, num_iterations: int = 1
) -> DataFrame:
    """Return the top ``k`` products in each shopper's tenant that they have not interacted with.

    An interaction is a cart addition or a purchase. ``rnk`` starts at 1 for the best product.
    """
    scratch = ScratchDir(events.sparkSession)
    interactions = scratch.keep(
        get_product_interactions(events).select(*USER_PRODUCT_KEY).distinct()
    )
    hot_products = HotKeys.find(interactions, _PRODUCT_KEY)
    popularity = interactions.groupBy(*_PRODUCT_KEY).agg(F.count("*").alias("shoppers"))

    # Initialize each shopper's cluster label to the most popular product they interacted with.
    shoppers = scratch.keep(
        hot_products.join(interactions, popularity, "inner", spread_by="user_id")
        .groupBy("user_id", "tenant_id")
        .agg(_argmax_cluster("product_id", "shoppers"), F.count("*").alias("chosen"))
    )
    for _ in range(num_iterations):
        votes = _compute_cluster_votes(_compute_affinities(interactions, shoppers))
        shoppers = scratch.keep(
            _assign_shopper_clusters(
                hot_products.join(interactions, votes, "inner", spread_by="user_id")
            )
        )

    # Rank each product within each of its clusters, and tenant-wide under a null cluster label.
    candidates = (
        _compute_affinities(interactions, shoppers)
        .join(popularity, _PRODUCT_KEY)
        .unionByName(popularity, allowMissingColumns=True)
        .withColumn("chart", F.struct("taste"))
    )
    rankings = with_row_number(
        candidates, ["tenant_id", "chart"], _product_rank_order(), scratch
    )
    return _select_top_unseen_products(shoppers, rankings, interactions, k)


def _compute_affinities(interactions: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Compute product-cluster affinities, down-weighting shoppers with many products."""
    product_count = F.col("chosen")
    weight = F.when(product_count > 1, 1 / F.sqrt(product_count)).otherwise(
        _SINGLE_INTERACTION_WEIGHT
    )
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    return (
        interactions.join(shoppers, list(USER_KEY))
        .groupBy(*_PRODUCT_KEY, "taste")
        .agg(F.sum(weight.cast("decimal(7,6)")).alias("affinity"))
    )


def _compute_cluster_votes(affinities: DataFrame) -> DataFrame:
    """Return each product's top cluster, with its share of the product's affinity as ``vote``."""
    vote_weight = (
        (F.max("affinity") / F.sum("affinity")).cast("decimal(7,6)").alias("vote")
    )
    return affinities.groupBy(*_PRODUCT_KEY).agg(
        _argmax_cluster("taste", "affinity"), vote_weight
    )


def _assign_shopper_clusters(interaction_votes: DataFrame) -> DataFrame:
    """Assign each shopper to the cluster with the highest total vote across their products."""
    return (
        interaction_votes.groupBy(*USER_KEY, "taste")
        .agg(F.sum("vote").alias("votes"), F.count("*").alias("chosen"))
        .groupBy("user_id", "tenant_id")
        .agg(_argmax_cluster("taste", "votes"), F.sum("chosen").alias("chosen"))
    )


def _select_top_unseen_products(
    shoppers: DataFrame, rankings: DataFrame, interactions: DataFrame, k: int
) -> DataFrame:
    """Select the top ``k`` products that each shopper has not interacted with.

    At most ``chosen`` products are excluded, so the top ``chosen + k`` of each ranking suffice.
    """
    ranking_keys = F.array(
        F.struct("taste"), F.struct(F.lit(None).cast("string").alias("taste"))
    )
    page_offset = F.col("page")
    max_rank = F.col("chosen") + k
    # Spark pushes the limit on this rank below the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("user_id", "tenant_id").orderBy(*_product_rank_order())
    )
    return (
        shoppers.withColumn(
            "page",
            F.explode(F.sequence(F.lit(0), max_rank - 1, F.lit(_RANKS_PER_PAGE))),
        )
        .repartition("page", "user_id", "tenant_id")
        .withColumn("chart", F.explode(ranking_keys))
        .withColumn(
            "place",
            F.explode(
                F.sequence(
                    page_offset + 1, F.least(page_offset + _RANKS_PER_PAGE, max_rank)
                )
            ),
        )
        # Spark misestimates the size of exploded rows; a left join keeps them from being broadcast.
        .join(rankings, ["place", "tenant_id", "chart"], "left")
        .select(*USER_PRODUCT_KEY, "affinity", "shoppers")
        .unionByName(
            interactions.withColumn("is_own", F.lit(True)), allowMissingColumns=True
        )
        .groupBy(*USER_PRODUCT_KEY)
        .agg(*(F.max(name).alias(name) for name in ("affinity", "shoppers", "is_own")))
        .where(F.col("is_own").isNull() & F.col("shoppers").isNotNull())
        .withColumn("rnk", rank)
        .where(F.col("rnk") <= k)
        .select(*USER_KEY, "rnk", "product_id")
    )


def _argmax_cluster(label_col: str, score_col: str) -> Column:
    return F.max(F.struct(score_col, label_col))[label_col].alias("taste")


def _product_rank_order() -> list[Column]:
    return [F.desc_nulls_last("affinity"), F.desc("shoppers"), F.asc("product_id")]
