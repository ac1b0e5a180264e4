"""Recommend SKUs a customer has not bought yet, ranked by popularity among similar customers.

Customers are clustered into taste groups by purchase history. Each group ranks the whole catalogue
by the share of its members who bought a SKU, and each customer gets their top unpurchased SKUs.
The cost is linear in the number of purchases: no SKU pairs are generated, and no customer is scored
against the whole catalogue.
"""

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.stats.joins import lookup_join
from tallyline.stats.ordering import running_totals
from tallyline.stats.ranking import top_n_per_group
from tallyline.storage.scratch import materialize

HOLDOUT_DAYS = 91
N_RECOMMENDATIONS = 10
TASTE_GROUPS = 16
# SKUs are hashed into this many features, which bounds the size of the model and of each vector.
TASTE_FEATURES = 2**15
CUSTOMERS_PER_TASK = 250_000
# Each group's purchase rates are smoothed with a prior of this many average customers.
PRIOR_CUSTOMERS = 20
# Ranks are processed in chunks of this size to spread a skewed customer over many tasks.
PLACES_PER_RUN = 1000
# Nearly all customers need only the top ranks of their list, so those are broadcast.
HEAD_PLACES = 5000
PURCHASE = ["user_id", "sku_id"]


def summarize_purchases(lines: DataFrame) -> DataFrame:
    """Materialize the first and last purchase date for each customer and SKU."""
    return materialize(
        lines.dropna(subset=[*PURCHASE, "order_date"])
        .filter("quantity > 0")
        .groupBy(*PURCHASE)
        .agg(
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def split_holdout(
    purchases: DataFrame, days: int = HOLDOUT_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Split into history (first bought ``days`` or more before the last purchase) and holdout."""
    latest_day = purchases.agg(F.unix_date(F.max("last_date"))).first()[0] or 0
    is_history = F.unix_date("first_date") <= latest_day - days
    return purchases.filter(is_history).select(*PURCHASE), purchases.filter(
        ~is_history
    ).select(*PURCHASE)


def _count_buyers(history: DataFrame) -> DataFrame:
    return history.groupBy("sku_id").agg(F.count("*").alias("buyers"))


def assign_taste_groups(
    history: DataFrame, k: int = TASTE_GROUPS, seed: int = 0
) -> DataFrame:
    """Materialize each customer's k-means cluster (``taste``) and SKU count (``n_owned``)."""
    hash_buckets = F.collect_set(
        F.pmod(F.xxhash64("sku_id"), F.lit(TASTE_FEATURES))
    ).alias("slots")
    customers = materialize(
        history.groupBy("user_id").agg(F.count("*").alias("n_owned"), hash_buckets)
    )
    n_customers = customers.count()
    if not n_customers:
        return customers.selectExpr("user_id", "n_owned", "0 AS taste")
    # K-means seeding samples by row position, so make the row order deterministic.
    repartitioned = customers.repartition(
        math.ceil(n_customers / CUSTOMERS_PER_TASK), "user_id"
    )
    customers = materialize(repartitioned.sortWithinPartitions("user_id"))
    stages = [
        HashingTF(
            numFeatures=TASTE_FEATURES, binary=True, inputCol="slots", outputCol="owns"
        ),
        IDF(inputCol="owns", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(k=k, seed=seed, maxIter=12, solver="row", predictionCol="taste"),
    ]
    clustered = Pipeline(stages=stages).fit(customers).transform(customers)
    return materialize(clustered.select("user_id", "n_owned", "taste"))


def _join_customers(history: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup_join(
        history, customers.withColumn("n_lines", F.col("n_owned")), "user_id", "inner"
    )


def _score_skus_by_taste(history: DataFrame, customers: DataFrame) -> DataFrame:
    """Score every SKU per taste group as the smoothed share of members who bought it."""
    group_sizes = dict(customers.groupBy("taste").count().collect()) or {0: 1}
    prior = f"count(*) * {PRIOR_CUSTOMERS} / {sum(group_sizes.values())}"
    shares = ", ".join(
        f"{taste}, (count_if(taste = {taste}) + {prior}) / {size + PRIOR_CUSTOMERS}"
        for taste, size in group_sizes.items()
    )
    return (
        _join_customers(history, customers)
        .groupBy("sku_id")
        .agg(F.expr(f"map({shares}) AS shares"))
        .selectExpr("sku_id", "explode(shares) AS (taste, score)")
    )


def _rank_skus_by_taste(scores: DataFrame, customers: DataFrame, n: int) -> DataFrame:
    """Rank SKUs per taste group as ``place``, up to the maximum rank any customer can need."""
    sort_keys = [F.desc("score"), "sku_id"]
    ranked = running_totals(
        scores.withColumn("sku", F.lit(1)), sort_keys, ["sku"], ["taste"]
    )
    ranked = ranked.selectExpr("taste", "sku_so_far AS place", "sku_id", "score")
    max_rank = customers.agg(F.max("n_owned") + n).scalar()
    return materialize(ranked.filter(F.col("place") <= max_rank))


def _join_ranked_lists(
    rows: DataFrame, rankings: DataFrame, keys: list[str], rank_expr: str
) -> DataFrame:
    """Broadcast join the top ranks, and shuffle only the rows whose ``rank_expr`` exceeds them.

    Only customers who bought that many SKUs reach a tail rank, so those join keys are not skewed.
    """
    head = F.broadcast(rankings.filter(F.col("place") <= HEAD_PLACES))
    tail = rankings.filter(F.col("place") > HEAD_PLACES).hint("merge")
    head_matches = rows.join(head, keys)
    if tail.isEmpty():
        return head_matches
    return head_matches.union(
        rows.filter(f"{rank_expr} > {HEAD_PLACES}").join(tail, keys)
    )


def _select_top_unpurchased(
    history: DataFrame, customers: DataFrame, scores: DataFrame, n: int
) -> DataFrame:
    """Return each customer's top ``n`` SKUs that are not in their ``history``.

    These are within the first ``n_owned + n`` ranks of the customer's list, so it is enough to
    exclude the ranks of purchased SKUs from that range.
    """
    rankings = _rank_skus_by_taste(scores, customers, n)
    max_rank = f"n_owned + {n}"
    purchased_ranks = (
        _join_ranked_lists(
            _join_customers(history, customers), rankings, ["taste", "sku_id"], max_rank
        )
        .filter(f"place <= {max_rank}")
        .selectExpr(
            *customers.columns,
            f"place - (place - 1) % {PLACES_PER_RUN} AS start",
            "place",
        )
    )
    chunks = customers.selectExpr(
        "*", f"explode(sequence(1, {max_rank}, {PLACES_PER_RUN})) start"
    )
    chunk_ranks = f"sequence(start, least(start + {PLACES_PER_RUN - 1}, {max_rank}))"
    candidates = (
        purchased_ranks.unionByName(chunks, allowMissingColumns=True)
        .groupBy(*chunks.columns)
        .agg(
            F.expr(
                f"slice(array_except({chunk_ranks}, collect_list(place)), 1, {n}) AS free"
            )
        )
        .selectExpr("user_id", "taste", "explode(free) AS place")
    )
    top_candidates = top_n_per_group(candidates, ["user_id"], ["place"], n)
    recommendations = _join_ranked_lists(
        top_candidates, rankings, ["taste", "place"], "place"
    )
    return recommendations.select("user_id", "rank", "sku_id", "score")


def recommend(history: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Recommend up to ``n`` SKUs per customer that others have bought and they have not."""
    customers = assign_taste_groups(history)
    return _select_top_unpurchased(
        history, customers, _score_skus_by_taste(history, customers), n
    )


def recommend_popular(history: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Recommend each customer's unpurchased SKUs with the most buyers, as a popularity baseline."""
    customers = history.groupBy("user_id").agg(
        F.count("*").alias("n_owned"), F.lit(0).alias("taste")
    )
    scores = _count_buyers(history).selectExpr(
        "sku_id", "0 AS taste", "double(buyers) AS score"
    )
    return _select_top_unpurchased(history, materialize(customers), scores, n)


def with_hits(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Add ``hit``: whether the customer bought the SKU in the holdout period."""
    joined = recommendations.join(
        holdout.withColumn("hit", F.lit(True)), PURCHASE, "left"
    )
    return joined.selectExpr(*recommendations.columns, "hit IS NOT NULL AS hit")


def count_hits(predictor: str, recommendations: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`with_hits` into one row of recommendation and hit counts."""
    return recommendations.agg(
        F.lit(predictor).alias("predictor"),
        F.count("*").alias("n_recommendations"),
        F.count_if("hit").alias("n_hits"),
    )
