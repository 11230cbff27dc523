"""Market basket analysis and co-view product similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.cooccurrence import (
    cosine_candidates,
    frequent_members,
    frequent_pairs,
    item_neighbours,
    pair_occurrences,
)
from tillhouse.operators.frames import union_batches
from tillhouse.operators.joins import matching
from tillhouse.operators.ranking import top_per_group
from tillhouse.session import checkpoint

_BASKET_KEY = ["transaction_id"]


def _build_baskets(items: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products purchased per order and the number of non-empty baskets."""
    purchases = (
        items.filter("quantity > 0")
        .selectExpr(*_BASKET_KEY, "product_id AS item")
        .dropna()
    )
    basket_items = checkpoint(purchases.distinct())
    return basket_items, basket_items.select(*_BASKET_KEY).distinct().count()


def mine_association_rules(
    items: DataFrame, min_baskets: int = 5, min_confidence: float = 0.1
) -> DataFrame:
    """Mine pairwise product association rules with support, confidence and lift."""
    basket_items, basket_count = _build_baskets(items)
    return item_neighbours(
        basket_items, _BASKET_KEY, min_baskets, min_confidence
    ).selectExpr(
        "item AS antecedent_id",
        "neighbour AS consequent_id",
        "shared AS pair_count",
        f"shared / {basket_count} AS support",
        "shared / item_groups AS confidence",
        f"shared / item_groups / (neighbour_groups / {basket_count}) AS lift",
    )


def mine_frequent_itemsets(
    items: DataFrame,
    min_baskets: int = 10,
    inverse_min_support: int = 50_000,
    max_size: int = 4,
) -> DataFrame:
    """Mine frequent itemsets of two to ``max_size`` products, with exact basket counts.

    Itemsets grow level by level, as in Apriori. Two frequent itemsets in the same basket that
    differ only in their last product form an occurrence of the next larger itemset. The cost
    therefore scales with the frequent itemsets in a basket rather than with all of its subsets.
    """
    basket_items, basket_count = _build_baskets(items)
    min_count = max(min_baskets, -(-basket_count // inverse_min_support))
    basket_items, _ = frequent_members(basket_items, min_count)
    product_cols = [f"product_{i}" for i in range(1, max_size + 1)]

    itemsets_by_size = []
    for size in range(2, max_size + 1):
        *prefix, second_last_col, last_col = product_cols[:size]
        occurrences = pair_occurrences(basket_items, _BASKET_KEY, min_count, prefix)
        frequent = checkpoint(frequent_pairs(occurrences, min_count, prefix))
        itemsets = frequent.withColumnsRenamed(
            {"first": second_last_col, "second": last_col}
        )
        itemsets_by_size.append(itemsets.withColumn("set_size", F.lit(size)))
        if size < max_size:
            frequent_occurrences = matching(
                occurrences, frequent, [*prefix, "first", "second"]
            )
            basket_items = checkpoint(
                frequent_occurrences.withColumnsRenamed(
                    {"first": second_last_col, "second": "item"}
                )
            )
    return union_batches(itemsets_by_size).selectExpr(
        *product_cols, "set_size", "shared AS basket_count"
    )


def find_similar_products(
    views: DataFrame, min_sessions: int = 2, limit: int = 5
) -> DataFrame:
    """Return each product's nearest neighbours by cosine similarity of their viewing sessions."""
    session_key = ["customer_key", "session_id"]
    session_items = checkpoint(
        views.selectExpr(*session_key, "product_key AS item").dropna().distinct()
    )
    scored = cosine_candidates(
        session_items, session_key, min_sessions, limit
    ).withColumn(
        "similarity", F.expr("shared / sqrt(double(item_groups) * neighbour_groups)")
    )
    # Round so that equal similarities tie despite floating-point error.
    order_by = [F.round("similarity", 9).desc(), "neighbour"]
    return top_per_group(scored, "item", order_by, limit).selectExpr(
        "item AS product_key",
        "position",
        "neighbour AS similar_product_key",
        "shared AS shared_sessions",
        "similarity",
    )
