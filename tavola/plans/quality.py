"""Data-quality reports over the stored tables and the raw feeds, and spot-check sampling."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.operators.validation import dangling, duplicate_keys, failed_rules, key_text
from tavola.sources.tables import Tables


def check_unique_keys(t: Tables) -> DataFrame:
    """Key values that occur more than once in each keyed table or feed."""
    checks = [
        (t.persons, "persons", [F.col("pers_id")]),
        (t.employee_details, "employee_details", [F.col("emp_id")]),
        (t.menus, "menus", [F.col("menu_id")]),
        (t.nested_categories, "nested_categories", [F.col("cat_id")]),
        (t.catalog_items, "catalog_items", [F.col("item_id")]),
        (t.item_prices, "item_prices", [F.col("item_id"), F.col("price")]),
        (t.selection_options, "selection_options", [F.col("selg_id"), F.col("sel_id")]),
        (t.change_feed, "change_feed", [F.col("file_name"), F.col("line_no")]),
        (t.pos_order_lines, "pos_order_lines",
         [F.col("session_key"), F.col("order_time"), F.col("line_key"), F.col("snapshot_at")]),
        (t.pos_payments, "pos_payments",
         [F.col("session_key"), F.col("paid_time"), F.col("snapshot_at")]),
    ]
    out = None
    for df, name, key in checks:
        part = duplicate_keys(df, name, key)
        out = part if out is None else out.unionByName(part)
    return out


LINE_ITEM = "pos_order_lines.item_key"
LINE_COMPONENT = "pos_order_lines.customizations.custom_item_key"
LINE_OPTION = "pos_order_lines.selections"


def _reference(ref: str, k1: Column, k2: Column | None = None) -> Column:
    return F.struct(F.lit(ref).alias("ref"), k1.cast("bigint").alias("k1"),
                    (F.lit(0) if k2 is None else k2).cast("bigint").alias("k2"))


def dangling_line_references(t: Tables) -> DataFrame:
    """Items, components and options that order lines name but the catalog lacks.

    The lines are by far the largest table, so one scan feeds all three checks.
    References are counted per value before they meet the catalog.
    """
    none = F.array().cast("array<struct<ref:string,k1:bigint,k2:bigint>>")
    refs = F.concat(
        F.array(_reference(LINE_ITEM, F.col("item_key"))),
        F.coalesce(F.transform("customizations", lambda c: _reference(
            LINE_COMPONENT, c["custom_item_key"])), none),
        F.coalesce(F.transform("selections", lambda s: _reference(
            LINE_OPTION, s["group_key"], s["selection_key"])), none))
    counted = (t.pos_order_lines.select(F.explode(refs).alias("r")).select("r.*").dropna()
               .groupBy("ref", "k1", "k2").count())
    known = t.catalog_items.select(
        F.explode(F.array(F.lit(LINE_ITEM), F.lit(LINE_COMPONENT))).alias("ref"),
        F.col("item_id").alias("k1"), F.lit(0).cast("bigint").alias("k2")).unionByName(
        t.selection_options.select(F.lit(LINE_OPTION).alias("ref"), F.col("selg_id").alias("k1"),
                                   F.col("sel_id").alias("k2")))
    option = F.when(F.col("ref") == LINE_OPTION, F.col("k2").cast("string"))
    return (counted.join(known, ["ref", "k1", "k2"], "left_anti")
            .select("ref", F.concat_ws("|", F.col("k1").cast("string"), option).alias("missing"),
                    F.col("count").alias("rows")))


def check_references(t: Tables) -> DataFrame:
    """References that point to nothing, per check and distinct missing value."""
    parts = [
        dangling(t.employee_details, "employee_details.emp_id", [F.col("emp_id")],
                 t.persons, ["pers_id"]),
        dangling(t.employee_details, "employee_details.manager_id", [F.col("manager_id")],
                 t.persons, ["pers_id"]),
        dangling(t.nested_categories, "nested_categories.menu_id", [F.col("menu_id")],
                 t.menus, ["menu_id"]),
        dangling(t.catalog_items, "catalog_items.cat_id", [F.col("cat_id")],
                 t.nested_categories, ["cat_id"]),
        dangling(t.item_prices, "item_prices.item_id", [F.col("item_id")],
                 t.catalog_items, ["item_id"]),
        dangling(t.menus.select(F.explode("bundles").alias("b")), "menus.bundles.item_id",
                 [F.col("b.item_id")], t.catalog_items, ["item_id"]),
        dangling(t.catalog_items.select(F.explode("selg_ids").alias("g")),
                 "catalog_items.selg_ids", [F.col("g")], t.selection_options, ["selg_id"]),
        dangling_line_references(t),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _text_rules(names: list[str], descriptions: list[str], filled: list[Column]) -> list[tuple[str, Column]]:
    """Required texts are filled, and no text is too long."""
    limits = {**dict.fromkeys(names, 50), "subtitle": 200, **dict.fromkeys(descriptions, 1000)}
    fits = [F.coalesce(F.length(name) <= limits[name], F.lit(True)) for name in [*names, *descriptions]]
    return [("not_null", reduce(and_, [F.coalesce(text, F.lit("")) != "" for text in filled], F.lit(True))),
            ("length", reduce(and_, fits, F.lit(True)))]


def check_catalog_rows(t: Tables) -> DataFrame:
    """Stored catalog rows that break the catalog's rules, each with all the rules it breaks."""
    components = (t.nested_categories.join(t.menus.where("weighted").select("menu_id"), "menu_id", "left_semi")
                  .select("cat_id", F.lit(True).alias("component")))
    bundles = t.menus.select(F.explode("bundles.item_id").alias("item_id")).distinct().withColumn("bundle", F.lit(True))
    prices = t.item_prices.select("item_id", "price").distinct().groupBy("item_id").agg(F.count("*").alias("prices"))
    items = (t.catalog_items.join(components, "cat_id", "left").join(bundles, "item_id", "left")
             .join(prices, "item_id", "left").withColumn("prices", F.coalesce("prices", F.lit(0))))

    def long_enough(name: str) -> Column:
        return F.coalesce(F.length(F.nullif(F.col(name), F.lit(""))) >= 3, F.lit(True))

    checks = [
        (t.menus, "menus", [F.col("menu_id")], [
            *_text_rules(["name", "mt_name"], ["description"], [F.col("name")]),
            ("weight", ~F.exists("bundles", lambda bundle: F.coalesce(bundle["weight"] <= 0, F.lit(False))))]),
        (t.nested_categories, "nested_categories", [F.col("cat_id")], [
            *_text_rules(["name"], ["description"], [F.col("name")]),
            ("bounds", F.col("lft") < F.col("rgt")), ("weight", F.col("weight") >= 0)]),
        (items, "catalog_items", [F.col("item_id")], [
            *_text_rules(["name", "subtitle"], ["description"], [F.col("name")]),
            ("allergens", F.col("allergenes").between(0, 16383)),
            ("role_price", (F.col("component").isNull() | (F.col("prices") == 0))
             & (F.col("bundle").isNull() | (F.col("prices") == 1)))]),
        (t.item_prices, "item_prices", [F.col("item_id"), F.col("price").cast("decimal(10,2)")], [
            *_text_rules(["price_name"], [], []), ("price", F.col("price") >= 0)]),
        (t.selection_options, "selection_options", [F.col("selg_id"), F.col("sel_id")], [
            *_text_rules(["selg_name", "sel_name"], ["sel_description"], [
                F.col("selg_name"), F.when(F.col("sel_id").isNull(), "-").otherwise(F.col("sel_name"))]),
            ("short_name", long_enough("selg_name") & long_enough("sel_name"))]),
    ]
    parts = [rows.select(F.lit(table).alias("tbl"), key_text(*key).alias("row_key"), failed_rules(rules).alias("failed"))
             for rows, table, key, rules in checks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.size("failed") > 0).distinct()


def sample_one_per_group(items: DataFrame, seed: int = 42) -> DataFrame:
    """One item per category, chosen by a seeded hash of the item id.

    The pick depends only on the seed and the item ids (not on order or
    partitioning), and ``min_by`` aggregates partially, so even a category
    holding most items is reduced map-side.
    """
    return (items.filter(F.col("cat_id").isNotNull())
            .groupBy("cat_id")
            .agg(F.min_by("item_id", F.xxhash64(F.lit(seed), F.col("item_id"))).alias("item_id")))


def check_unique_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_unique_keys(Tables(spark, data_dir))


def check_catalog_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_catalog_rows(Tables(spark, data_dir))


def check_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_references(Tables(spark, data_dir))


def sample_one_per_group_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_one_per_group(Tables(spark, data_dir).catalog_items)


CHECK_UNIQUE_KEYS_SQL = """
WITH k AS (
  SELECT 'persons' AS tbl, coalesce(CAST(pers_id AS VARCHAR), '') AS key_value FROM persons
  UNION ALL SELECT 'employee_details', coalesce(CAST(emp_id AS VARCHAR), '') FROM employee_details
  UNION ALL SELECT 'menus', coalesce(CAST(menu_id AS VARCHAR), '') FROM menus
  UNION ALL SELECT 'nested_categories', coalesce(CAST(cat_id AS VARCHAR), '') FROM nested_categories
  UNION ALL SELECT 'catalog_items', coalesce(CAST(item_id AS VARCHAR), '') FROM catalog_items
  UNION ALL SELECT 'item_prices', coalesce(CAST(item_id AS VARCHAR), '') || '|'
                   || coalesce(CAST(price AS VARCHAR), '') FROM item_prices
  UNION ALL SELECT 'selection_options', coalesce(CAST(selg_id AS VARCHAR), '') || '|'
                   || coalesce(CAST(sel_id AS VARCHAR), '') FROM selection_options
  UNION ALL SELECT 'change_feed', coalesce(file_name, '') || '|'
                   || coalesce(CAST(line_no AS VARCHAR), '') FROM change_feed
  UNION ALL SELECT 'pos_order_lines', coalesce(session_key, '') || '|' || coalesce(order_time, '')
                   || '|' || coalesce(line_key, '') || '|'
                   || coalesce(strftime(snapshot_at, '%Y-%m-%d %H:%M:%S'), '') FROM pos_order_lines
  UNION ALL SELECT 'pos_payments', coalesce(session_key, '') || '|' || coalesce(paid_time, '')
                   || '|' || coalesce(strftime(snapshot_at, '%Y-%m-%d %H:%M:%S'), '') FROM pos_payments
)
SELECT tbl, key_value, count(*) AS occurrences FROM k GROUP BY tbl, key_value HAVING count(*) > 1
"""

CHECK_REFERENCES_SQL = """
WITH r AS (
  SELECT 'employee_details.emp_id' AS ref, CAST(emp_id AS VARCHAR) AS missing FROM employee_details
   WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT pers_id FROM persons WHERE pers_id IS NOT NULL)
  UNION ALL SELECT 'employee_details.manager_id', CAST(manager_id AS VARCHAR) FROM employee_details
   WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT pers_id FROM persons WHERE pers_id IS NOT NULL)
  UNION ALL SELECT 'nested_categories.menu_id', CAST(menu_id AS VARCHAR) FROM nested_categories
   WHERE menu_id IS NOT NULL AND menu_id NOT IN (SELECT menu_id FROM menus WHERE menu_id IS NOT NULL)
  UNION ALL SELECT 'catalog_items.cat_id', CAST(cat_id AS VARCHAR) FROM catalog_items
   WHERE cat_id IS NOT NULL AND cat_id NOT IN (SELECT cat_id FROM nested_categories WHERE cat_id IS NOT NULL)
  UNION ALL SELECT 'item_prices.item_id', CAST(item_id AS VARCHAR) FROM item_prices
   WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM catalog_items WHERE item_id IS NOT NULL)
  UNION ALL SELECT 'menus.bundles.item_id', CAST(b.item_id AS VARCHAR)
   FROM (SELECT unnest(bundles) AS b FROM menus)
   WHERE b.item_id IS NOT NULL AND b.item_id NOT IN (SELECT item_id FROM catalog_items WHERE item_id IS NOT NULL)
  UNION ALL SELECT 'pos_order_lines.item_key', CAST(item_key AS VARCHAR) FROM pos_order_lines
   WHERE item_key IS NOT NULL AND item_key NOT IN (SELECT item_id FROM catalog_items WHERE item_id IS NOT NULL)
  UNION ALL SELECT 'pos_order_lines.customizations.custom_item_key', CAST(c.custom_item_key AS VARCHAR)
   FROM (SELECT unnest(customizations) AS c FROM pos_order_lines)
   WHERE c.custom_item_key IS NOT NULL
     AND c.custom_item_key NOT IN (SELECT item_id FROM catalog_items WHERE item_id IS NOT NULL)
  UNION ALL SELECT 'catalog_items.selg_ids', CAST(g AS VARCHAR)
   FROM (SELECT unnest(selg_ids) AS g FROM catalog_items)
   WHERE g IS NOT NULL AND g NOT IN (SELECT selg_id FROM selection_options WHERE selg_id IS NOT NULL)
  UNION ALL SELECT 'pos_order_lines.selections',
         CAST(s.group_key AS VARCHAR) || '|' || CAST(s.selection_key AS VARCHAR)
   FROM (SELECT unnest(selections) AS s FROM pos_order_lines) x
   WHERE s.group_key IS NOT NULL AND s.selection_key IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM selection_options o
                     WHERE o.selg_id = x.s.group_key AND o.sel_id = x.s.selection_key)
)
SELECT ref, missing, count(*) AS rows FROM r GROUP BY ref, missing
"""
