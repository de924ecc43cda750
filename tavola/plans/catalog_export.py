"""The nested catalog document read by ordering tablets.

The document is an array of eight sections: a META-INFO header, then option
groups, items, categories, menus, and the three content lists. Each section
builder returns one row per entity (so it stays distributed); only the final
assembly folds a section into one JSON value, which is bounded by the size of
the catalog, not by the sales volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import text_entry
from tavola.sources.tables import Tables

DEFAULT_AT = "2025-01-01 00:00:00"

# Section order of the catalog document (position 1..8).
SECTION_TYPES = [
    "META-INFO",
    "SelectionGroupDefinitions",
    "ItemDefinitions",
    "CategoryDefinitions",
    "MenuDefinitions",
    "MenuContentDefinition",
    "CategoryItemContentDefinition",
    "ItemSelectionGroupsDefinition",
]


def catalog_meta(spark: SparkSession, at: str = DEFAULT_AT, sequence: int = 1,
                 menus: DataFrame | None = None) -> DataFrame:
    """The META-INFO header: version ``<year>.<sequence>``, languages, creation time.

    Given the menus of the catalog, the header is derived from them: a global
    aggregate yields exactly one row, also for an empty catalog.
    """
    stamp = dt.datetime.strptime(at, "%Y-%m-%d %H:%M:%S")
    base = spark.range(1) if menus is None else menus.agg(F.count(F.lit(1)).alias("menus"))
    return base.select(
        F.lit("META-INFO").alias("type"),
        F.lit(f"{stamp.year}.{sequence}").alias("version"),
        F.array(F.lit("en")).alias("acceptedLanguages"),
        F.lit("en").alias("standardLanguage"),
        F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S")).alias("creationDate"),
    )


def catalog_selection_groups(options: DataFrame) -> DataFrame:
    """Each option group with its options sorted by id; ``[]`` for an empty group."""
    o = options.dropDuplicates(["selg_id", "sel_id"])
    entry = F.struct(
        F.lit("selection").alias("type"), F.col("sel_id").alias("id"),
        text_entry("sel_name").alias("names"), text_entry("sel_description").alias("descriptions"))
    return (o.groupBy("selg_id")
            .agg(F.min("selg_name").alias("selg_name"),
                 F.sort_array(F.collect_list(F.when(F.col("sel_id").isNotNull(), entry)))
                 .alias("contents"))
            .select(F.lit("selectionGroup").alias("type"), F.col("selg_id").alias("id"),
                    text_entry("selg_name").alias("names"), "contents"))


def catalog_item_definitions(items: DataFrame, prices: DataFrame) -> DataFrame:
    """Every item with texts, ascending prices (absent when none) and allergens."""
    p = (prices.dropDuplicates(["item_id", "price"])
         .groupBy("item_id")
         .agg(F.sort_array(F.collect_list(F.struct("price", "price_name"))).alias("ps")))
    price_list = F.transform(
        "ps", lambda x: F.struct(
            F.when(x["price_name"].isNotNull(), text_entry(x["price_name"])).alias("names"),
            x["price"].alias("price")))
    return (items.join(p, "item_id", "left")
            .select(F.lit("item").alias("type"), F.col("item_id").alias("id"),
                    text_entry("name").alias("names"), text_entry("subtitle").alias("subtitles"),
                    text_entry("description").alias("descriptions"),
                    F.when(F.size("ps") > 0, price_list).alias("prices"),
                    "allergenes"))


def catalog_category_definitions(categories: DataFrame) -> DataFrame:
    """Categories; customizable ones (weight > 0) carry their weight."""
    custom = F.col("weight") > 0
    return categories.select(
        F.when(custom, "customizableCategory").otherwise("category").alias("type"),
        F.when(custom, F.col("weight")).alias("weight"),
        F.col("cat_id").alias("id"), text_entry("name").alias("names"),
        text_entry("description").alias("descriptions"))


def catalog_menu_definitions(menus: DataFrame) -> DataFrame:
    """Menus tagged by their type's JSON tag, with bundles sorted by item id."""
    bundles = F.sort_array(F.transform(
        "bundles", lambda b: F.struct(b["item_id"].alias("id"), b["weight"].alias("weight"))))
    return (menus.filter(F.col("mt_id").isNotNull())
            .select(F.col("json_tag").alias("type"), F.col("menu_id").alias("id"),
                    text_entry("name").alias("names"),
                    text_entry("description").alias("descriptions"),
                    F.when(F.size("bundles") > 0, bundles).alias("contents")))


def _child_ids(parents: DataFrame, parent_key: str, children: DataFrame, child_parent: str,
               child_key: str, out_parent: str) -> DataFrame:
    """Sorted child ids per parent, ``[]`` when a parent has no children."""
    ids = (children.filter(F.col(child_parent).isNotNull())
           .groupBy(F.col(child_parent).alias(parent_key))
           .agg(F.sort_array(F.collect_set(child_key)).alias("ids")))
    return (parents.select(parent_key).distinct().join(ids, parent_key, "left")
            .select(F.col(parent_key).alias(out_parent),
                    F.coalesce("ids", F.array().cast("array<bigint>")).alias("contents")))


def catalog_menu_contents(menus: DataFrame, categories: DataFrame) -> DataFrame:
    """The category ids of each menu, ascending."""
    return _child_ids(menus, "menu_id", categories, "menu_id", "cat_id", "menuID")


def catalog_category_items(categories: DataFrame, items: DataFrame) -> DataFrame:
    """The item ids of each category, ascending."""
    return _child_ids(categories, "cat_id", items, "cat_id", "item_id", "categoryID")


def catalog_item_selection_groups(items: DataFrame, options: DataFrame) -> DataFrame:
    """Option groups each item offers, restricted to groups that exist."""
    groups = options.select("selg_id").distinct()
    offered = items.select("item_id", F.explode("selg_ids").alias("selg_id"))
    return (offered.join(groups, "selg_id", "left_semi")
            .groupBy("item_id")
            .agg(F.sort_array(F.collect_set("selg_id")).alias("contents"))
            .select(F.col("item_id").alias("itemID"), "contents"))


def catalog_sections(spark: SparkSession, t: Tables, at: str = DEFAULT_AT,
                     sequence: int = 1) -> DataFrame:
    """One row per section: position, type, number of entries and the JSON text."""
    sections = [
        (2, catalog_selection_groups(t.selection_options), "id"),
        (3, catalog_item_definitions(t.catalog_items, t.item_prices), "id"),
        (4, catalog_category_definitions(t.nested_categories), "id"),
        (5, catalog_menu_definitions(t.menus), "id"),
        (6, catalog_menu_contents(t.menus, t.nested_categories), "menuID"),
        (7, catalog_category_items(t.nested_categories, t.catalog_items), "categoryID"),
        (8, catalog_item_selection_groups(t.catalog_items, t.selection_options), "itemID"),
    ]
    parts = []
    for position, df, key in sections:
        parts.append(df.select(F.lit(position).alias("position"),
                               F.col(key).cast("long").alias("k"),
                               F.to_json(F.struct(*df.columns)).alias("entry")))
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.unionByName(part)
    # One group per section: bounded by the catalog size (menus, items, options).
    folded = (entries.groupBy("position")
              .agg(F.sort_array(F.collect_list(F.struct("k", "entry"))).alias("rows"))
              .select("position", F.size("rows").alias("entries"),
                      F.concat(F.lit('{"type":"'), F.element_at(F.lit(SECTION_TYPES), F.col("position")),
                               F.lit('","contents":['),
                               F.array_join(F.transform("rows", lambda r: r["entry"]), ","),
                               F.lit("]}")).alias("json")))
    present = spark.createDataFrame([(p,) for p in range(2, 9)], "position int")
    body = (present.join(folded, "position", "left")
            .select("position",
                    F.element_at(F.lit(SECTION_TYPES), F.col("position")).alias("type"),
                    F.coalesce("entries", F.lit(0)).alias("entries"),
                    F.coalesce("json", F.concat(
                        F.lit('{"type":"'), F.element_at(F.lit(SECTION_TYPES), F.col("position")),
                        F.lit('","contents":[]}'))).alias("json")))
    meta = catalog_meta(spark, at, sequence, t.menus)
    head = meta.select(F.lit(1).alias("position"), F.col("type"), F.lit(0).alias("entries"),
                       F.to_json(F.struct(*meta.columns)).alias("json"))
    return head.unionByName(body).select(
        F.col("position").cast("int"), "type", F.col("entries").cast("int"), "json")


def write_catalog(sections: DataFrame, out_dir: str) -> None:
    """Write the document as one JSON array file (the catalog is bounded in size)."""
    (sections.agg(F.sort_array(F.collect_list(F.struct("position", "json"))).alias("s"))
     .select(F.concat(F.lit("["), F.array_join(F.transform("s", lambda x: x["json"]), ","),
                      F.lit("]")).alias("value"))
     .coalesce(1).write.mode("errorifexists").text(out_dir))


def catalog_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_meta(spark, menus=Tables(spark, data_dir).menus)


def catalog_selection_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_selection_groups(Tables(spark, data_dir).selection_options)


def catalog_item_definitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog_item_definitions(t.catalog_items, t.item_prices)


def catalog_category_definitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_category_definitions(Tables(spark, data_dir).nested_categories)


def catalog_menu_definitions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_menu_definitions(Tables(spark, data_dir).menus)


def catalog_menu_contents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog_menu_contents(t.menus, t.nested_categories)


def catalog_category_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog_category_items(t.nested_categories, t.catalog_items)


def catalog_item_selection_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog_item_selection_groups(t.catalog_items, t.selection_options)


def export_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_sections(spark, Tables(spark, data_dir))


CATALOG_META_SQL = """
SELECT 'META-INFO' AS type, '2025.1' AS version, ['en'] AS acceptedLanguages,
       'en' AS standardLanguage, '2025-01-01 00:00:00' AS creationDate
"""

CATALOG_SELECTION_GROUPS_SQL = """
WITH o AS (SELECT DISTINCT ON (selg_id, sel_id) * FROM selection_options)
SELECT 'selectionGroup' AS type, selg_id AS id,
       [{'language': 'en', 'value': coalesce(min(selg_name), '')}] AS names,
       coalesce(list({'type': 'selection', 'id': sel_id,
                      'names': [{'language': 'en', 'value': coalesce(sel_name, '')}],
                      'descriptions': [{'language': 'en', 'value': coalesce(sel_description, '')}]}
                     ORDER BY sel_id) FILTER (WHERE sel_id IS NOT NULL), []) AS contents
FROM o GROUP BY selg_id
"""

CATALOG_ITEM_DEFINITIONS_SQL = """
WITH p AS (
  SELECT item_id, list({'names': CASE WHEN price_name IS NOT NULL
                                      THEN [{'language': 'en', 'value': price_name}] END,
                        'price': price} ORDER BY price) AS prices
  FROM (SELECT DISTINCT ON (item_id, price) * FROM item_prices) GROUP BY item_id
)
SELECT 'item' AS type, i.item_id AS id,
       [{'language': 'en', 'value': coalesce(i.name, '')}] AS names,
       [{'language': 'en', 'value': coalesce(i.subtitle, '')}] AS subtitles,
       [{'language': 'en', 'value': coalesce(i.description, '')}] AS descriptions,
       p.prices, i.allergenes
FROM catalog_items i LEFT JOIN p ON p.item_id = i.item_id
"""

CATALOG_CATEGORY_DEFINITIONS_SQL = """
SELECT CASE WHEN weight > 0 THEN 'customizableCategory' ELSE 'category' END AS type,
       CASE WHEN weight > 0 THEN weight END AS weight, cat_id AS id,
       [{'language': 'en', 'value': coalesce(name, '')}] AS names,
       [{'language': 'en', 'value': coalesce(description, '')}] AS descriptions
FROM nested_categories
"""

CATALOG_MENU_DEFINITIONS_SQL = """
SELECT json_tag AS type, menu_id AS id,
       [{'language': 'en', 'value': coalesce(name, '')}] AS names,
       [{'language': 'en', 'value': coalesce(description, '')}] AS descriptions,
       CASE WHEN len(bundles) > 0 THEN
         list_sort(list_transform(bundles, lambda b: {'id': b.item_id, 'weight': b.weight})) END AS contents
FROM menus WHERE mt_id IS NOT NULL
"""

CATALOG_MENU_CONTENTS_SQL = """
SELECT m.menu_id AS menuID,
       coalesce((SELECT list(DISTINCT c.cat_id ORDER BY c.cat_id) FROM nested_categories c
                 WHERE c.menu_id = m.menu_id), []) AS contents
FROM (SELECT DISTINCT menu_id FROM menus) m
"""

CATALOG_CATEGORY_ITEMS_SQL = """
SELECT c.cat_id AS categoryID,
       coalesce((SELECT list(DISTINCT i.item_id ORDER BY i.item_id) FROM catalog_items i
                 WHERE i.cat_id = c.cat_id), []) AS contents
FROM (SELECT DISTINCT cat_id FROM nested_categories) c
"""

CATALOG_ITEM_SELECTION_GROUPS_SQL = """
SELECT i.item_id AS itemID, list(DISTINCT g.selg_id ORDER BY g.selg_id) AS contents
FROM catalog_items i, UNNEST(i.selg_ids) AS g(selg_id)
WHERE g.selg_id IN (SELECT selg_id FROM selection_options)
GROUP BY i.item_id
"""
