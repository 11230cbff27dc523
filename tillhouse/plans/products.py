"""Product, pricing and inventory analytics jobs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, demand, prices, products, sketches, valuation
from tillhouse.plans.registry import job
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.tables import SourceTables


@job
def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales, cost, profit and margin for each product sold."""
    tables = SourceTables(spark, data_dir)
    return products.product_performance(tables.items(), tables.products())


@job
def category_brand_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories and all brands by revenue."""
    return products.compute_group_performance(product_performance(spark, data_dir))


@job
def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten products by revenue and the top ten by margin."""
    return products.top_products(product_performance(spark, data_dir))


@job
def top_catalog_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten categories and the top ten brands by product count."""
    return products.get_largest_groups(SourceTables(spark, data_dir).products())


@job
def top_category_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products in the five largest categories, with their prices."""
    products_df = products.filter_to_largest_categories(
        SourceTables(spark, data_dir).products()
    )
    return products_df.select(
        "product_id", "product_key", "product_name", "category", "unit_price"
    )


@job
def product_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save one row of features per product from its sales, page views and reviews."""
    tables = SourceTables(spark, data_dir)
    source_dfs = tables.products(), tables.items(), tables.views(), tables.catalog()
    return settings.start_run(spark).save(
        "features/products", products.product_features(*source_dfs)
    )


@job
def price_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price paid for each line item with the list price in effect at the time of sale."""
    tables = SourceTables(spark, data_dir)
    return prices.price_at_sale(tables.items(), tables.products(), tables.catalog())


@job
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    tables = SourceTables(spark, data_dir)
    return prices.price_elasticity(tables.items(), tables.products())


@job
def inventory_valuation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forward-fill inventory counts to each month end and value them at cost, per category."""
    tables = SourceTables(spark, data_dir)
    trading_days = settings.trading_days
    return valuation.inventory_valuation(
        tables.inventory(), tables.products(), trading_days
    )


@job
def reorder_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List inventory at or below its reorder point, with recent demand."""
    tables = SourceTables(spark, data_dir)
    return demand.reorder_report(tables.inventory(), tables.items(), settings.as_of)


@job
def seasonal_demand_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Save each category's gap-filled daily demand with lag, trailing mean and seasonal features."""
    tables = SourceTables(spark, data_dir)
    demand_df = demand.compute_daily_demand(
        tables.items(), tables.products(), settings.trading_days
    )
    return settings.start_run(spark).save(
        "features/demand", demand.add_seasonal_features(demand_df)
    )


@job
def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for products bought together, with support, confidence and lift."""
    return baskets.mine_association_rules(SourceTables(spark, data_dir).items())


@job
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of two to four products from orders."""
    return baskets.mine_frequent_itemsets(SourceTables(spark, data_dir).items())


@job
def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five products most often viewed in the same session."""
    return baskets.find_similar_products(SourceTables(spark, data_dir).views())


@job
def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's most frequently sold products, using approximate counts with bounded error."""
    return sketches.estimate_best_sellers(SourceTables(spark, data_dir).items())
