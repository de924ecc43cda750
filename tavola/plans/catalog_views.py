"""Operational catalog listings: menu hierarchy, options, priced items, set menus.

These are the listings a restaurant's back office reads from the operational
snapshot. Each builder takes DataFrames; each ``*_job`` takes a data folder.
The catalog dimension tables are small and fixed-size (menus, categories,
items), but nothing here assumes it: joins are plain equi-joins and Spark's
adaptive execution decides between broadcast and shuffle at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import price_text
from tavola.sources.tables import Tables


def menu_structure(menus: DataFrame, categories: DataFrame) -> DataFrame:
    """Menu type → menu → category, ordered by type, menu and nested-set ``lft``."""
    m = menus.filter(F.col("mt_id").isNotNull()).select(
        "mt_id", "mt_name", "menu_id",
        F.col("name").alias("menu_name"), F.col("description").alias("menu_description"))
    c = categories.select(
        "menu_id", "cat_id", F.col("name").alias("cat_name"),
        F.col("description").alias("cat_description"), F.col("weight").alias("cat_weight"), "lft")
    return (m.join(c, "menu_id")
            .orderBy("mt_id", "menu_id", "lft")
            .select("mt_id", "mt_name", "menu_id", "menu_name", "menu_description",
                    "cat_id", "cat_name", "cat_description", "cat_weight"))


MENU_STRUCTURE_SQL = """
SELECT m.mt_id, m.mt_name, m.menu_id, m.name AS menu_name, m.description AS menu_description,
       c.cat_id, c.name AS cat_name, c.description AS cat_description, c.weight AS cat_weight
FROM menus m JOIN nested_categories c ON c.menu_id = m.menu_id
WHERE m.mt_id IS NOT NULL
ORDER BY m.mt_id, m.menu_id, c.lft
"""


def selection_listing(options: DataFrame) -> DataFrame:
    """Option groups with their options, one row per (group, option)."""
    return (options.filter(F.col("sel_id").isNotNull())
            .select("selg_id", F.col("selg_name").alias("sg_name"), "sel_id", "sel_name",
                    "sel_description")
            .dropDuplicates(["selg_id", "sel_id"])
            .orderBy("selg_id", "sel_id"))


SELECTION_LISTING_SQL = """
SELECT DISTINCT ON (selg_id, sel_id) selg_id, selg_name AS sg_name, sel_id, sel_name, sel_description
FROM selection_options WHERE sel_id IS NOT NULL
ORDER BY selg_id, sel_id
"""


def priced_items(items: DataFrame, prices: DataFrame, categories: DataFrame,
                 menus: DataFrame) -> DataFrame:
    """Regular items of unweighted menus, one row per price, price as 8-wide text."""
    m = menus.filter(F.col("weighted") == F.lit(False)).select(
        "menu_id", "mt_id", "mt_name", F.col("name").alias("menu_name"))
    c = categories.select("cat_id", "menu_id", F.col("name").alias("cat_name"))
    i = items.select("item_id", "cat_id", F.col("name").alias("item_name"),
                     F.col("subtitle").alias("item_subtitle"),
                     F.col("description").alias("item_description"))
    p = prices.dropDuplicates(["item_id", "price"]).select(
        "item_id", "price", F.col("price_name").alias("item_price_name"))
    return (i.join(p, "item_id").join(c, "cat_id").join(m, "menu_id")
            .orderBy("item_id", "price")
            .select("mt_id", "mt_name", "menu_id", "menu_name", "cat_id", "cat_name",
                    "item_id", "item_name", "item_subtitle", "item_description",
                    price_text("price").alias("item_price"), "item_price_name"))


PRICED_ITEMS_SQL = """
SELECT m.mt_id, m.mt_name, m.menu_id, m.name AS menu_name, c.cat_id, c.name AS cat_name,
       i.item_id, i.name AS item_name, i.subtitle AS item_subtitle,
       i.description AS item_description,
       lpad(CAST(CAST(p.price AS DECIMAL(10,2)) AS VARCHAR), 8, ' ') AS item_price,
       p.price_name AS item_price_name
FROM catalog_items i
JOIN (SELECT DISTINCT ON (item_id, price) * FROM item_prices) p ON p.item_id = i.item_id
JOIN nested_categories c ON c.cat_id = i.cat_id
JOIN menus m ON m.menu_id = c.menu_id
WHERE m.weighted = false
ORDER BY i.item_id, p.price
"""


def weighted_items(items: DataFrame, categories: DataFrame, menus: DataFrame) -> DataFrame:
    """Components of set menus with their category weight, in menu order."""
    m = menus.filter(F.col("weighted") == F.lit(True)).select(
        "menu_id", F.col("name").alias("menu_name"))
    c = categories.select("cat_id", "menu_id", F.col("name").alias("cat_name"), "weight", "lft")
    i = items.select("item_id", "cat_id", F.col("name").alias("item_name"),
                     F.col("subtitle").alias("item_subtitle"),
                     F.col("description").alias("item_description"))
    return (i.join(c, "cat_id").join(m, "menu_id")
            .orderBy("menu_id", "weight", "lft", "item_id")
            .select("menu_id", "menu_name", "cat_id", "cat_name", "weight", "item_id",
                    "item_name", "item_subtitle", "item_description"))


WEIGHTED_ITEMS_SQL = """
SELECT m.menu_id, m.name AS menu_name, c.cat_id, c.name AS cat_name, c.weight, i.item_id,
       i.name AS item_name, i.subtitle AS item_subtitle, i.description AS item_description
FROM catalog_items i
JOIN nested_categories c ON c.cat_id = i.cat_id
JOIN menus m ON m.menu_id = c.menu_id
WHERE m.weighted = true
ORDER BY m.menu_id, c.weight, c.lft, i.item_id
"""


def bundle_prices(menus: DataFrame, items: DataFrame, prices: DataFrame) -> DataFrame:
    """Price of each set-menu bundle per menu and weight sum."""
    b = menus.select("menu_id", F.col("name").alias("menu_name"),
                     F.explode("bundles").alias("b")).select(
        "menu_id", "menu_name", F.col("b.weight").alias("weight"),
        F.col("b.item_id").alias("item_id"))
    i = items.select("item_id", F.col("name").alias("item_name"),
                     F.col("subtitle").alias("item_subtitle"),
                     F.col("description").alias("item_description"))
    p = prices.dropDuplicates(["item_id", "price"]).select(
        "item_id", "price", F.col("price_name").alias("item_price_name"))
    return (b.join(i, "item_id").join(p, "item_id")
            .orderBy("menu_id", "weight", "price")
            .select("menu_id", "menu_name", "weight", "item_id", "item_name", "item_subtitle",
                    "item_description", price_text("price").alias("item_price"),
                    "item_price_name"))


BUNDLE_PRICES_SQL = """
WITH b AS (
  SELECT menu_id, name AS menu_name, u.b.weight AS weight, u.b.item_id AS item_id
  FROM menus, UNNEST(bundles) AS u(b)
)
SELECT b.menu_id, b.menu_name, b.weight, i.item_id, i.name AS item_name,
       i.subtitle AS item_subtitle, i.description AS item_description,
       lpad(CAST(CAST(p.price AS DECIMAL(10,2)) AS VARCHAR), 8, ' ') AS item_price,
       p.price_name AS item_price_name
FROM b JOIN catalog_items i ON i.item_id = b.item_id
JOIN (SELECT DISTINCT ON (item_id, price) * FROM item_prices) p ON p.item_id = b.item_id
ORDER BY b.menu_id, b.weight, p.price
"""


def menu_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return menu_structure(t.menus, t.nested_categories)


def selection_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection_listing(Tables(spark, data_dir).selection_options)


def priced_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return priced_items(t.catalog_items, t.item_prices, t.nested_categories, t.menus)


def weighted_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return weighted_items(t.catalog_items, t.nested_categories, t.menus)


def bundle_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return bundle_prices(t.menus, t.catalog_items, t.item_prices)
