"""Refill a warehouse from the operational tables, and find where the two disagree.

Both sides are brought to one form, a row per dimension member with its columns
as the text that change files carry, so that one outer join compares everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.functions.columns import BIRTHDATE_FORMAT, CHANGE_TIME_FORMAT, open_end, ts_literal
from tavola.operators.numbering import dense_sequence
from tavola.plans import dimensions as dm
from tavola.plans.changes import load_change_files, scd1_customers
from tavola.plans.requests import write_change_files
from tavola.sources.tables import Tables

PERSON_COLUMNS = ["last_name", "first_name", "middle_names", "gender", "birthdate"]
ITEM_COLUMNS = ["name", "subtitle", "description", "allergenes", "original_cat_id", "original_menu_id"]

# Each dimension's key and value columns, parents before the members that name them.
MEMBERS = {
    "PROD_MENUS": (["original_menu_id"], ["menu_name", "menu_description", "mt_name", "original_mt_id"]),
    "PROD_CATEGORIES": (["original_cat_id"], ["name", "description", "lft", "rgt", "original_menu_id"]),
    "PROD_CUSTOM_ITEMS": (["original_item_id"], ITEM_COLUMNS),
    "PROD_ITEMS": (["original_item_id", "price"], [*ITEM_COLUMNS, "price", "price_name"]),
    "DIM_SELECTIONS": (["original_selg_id", "original_sel_id"], ["selg_name", "sel_name", "sel_description"]),
    "DIM_CUSTOMERS": (["original_pers_id"], [*PERSON_COLUMNS, "email"]),
    "DIM_EMPLOYEES": (["original_emp_id"], [*PERSON_COLUMNS, "original_job_id", "job_title"]),
}
BUNDLE_CATEGORY = -1


def _text(column: str) -> Column:
    if column == "price":
        return F.col(column).cast("decimal(10,2)").cast("string")
    if column == "birthdate":
        return F.date_format(column, BIRTHDATE_FORMAT)
    return F.col(column).cast("string")


def _as_members(tables: dict[str, DataFrame]) -> DataFrame:
    """(target, key, vals) of typed rows; NULL becomes '', and rows without a full key are left out."""
    parts = []
    for target, rows in tables.items():
        keys, values = MEMBERS[target]
        parts.append(rows.dropna(subset=keys).select(
            F.lit(target).alias("target"),
            F.create_map(*[x for k in keys for x in (F.lit(k), _text(k))]).alias("key"),
            F.create_map(*[x for v in values for x in (F.lit(v), F.coalesce(_text(v), F.lit("")))])
            .alias("vals")))
    return reduce(DataFrame.unionByName, parts).withColumn("member", F.concat_ws("|", F.map_values("key")))


def _stored_items(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Components of set menus, and the priced variants of all other items on a menu."""
    categories = t.nested_categories.join(t.menus.select("menu_id", "weighted"), "menu_id", "left").select(
        "cat_id", "menu_id", F.coalesce("weighted", F.lit(False)).alias("component"))
    bundles = (t.menus.select("menu_id", F.explode("bundles.item_id").alias("item_id"))
               .groupBy("item_id").agg(F.min("menu_id").alias("bundle_menu")))
    bundled = F.col("bundle_menu").isNotNull()
    items = (t.catalog_items.join(categories, "cat_id", "left").join(bundles, "item_id", "left")
             .where(bundled | F.col("cat_id").isNotNull())
             .select(F.col("item_id").alias("original_item_id"), "name", "subtitle", "description", "allergenes",
                     F.coalesce("component", F.lit(False)).alias("component"),
                     F.when(bundled, BUNDLE_CATEGORY).otherwise(F.col("cat_id")).alias("original_cat_id"),
                     F.coalesce("bundle_menu", "menu_id").alias("original_menu_id")))
    prices = t.item_prices.withColumnRenamed("item_id", "original_item_id")
    return items.where("component"), items.where("NOT component").join(prices, "original_item_id")


def stored_members(t: Tables) -> DataFrame:
    """(target, member, key, vals) of everything that the operational tables hold.

    Of rows that repeat a key, the one with the smallest values counts.
    """
    components, priced = _stored_items(t)
    people = t.persons.withColumn("role", F.upper("ptype"))
    jobs = t.employee_details.select(F.col("emp_id").alias("pers_id"), F.col("job_id").alias("original_job_id"),
                                     "job_title")
    members = _as_members({
        "PROD_MENUS": t.menus.select(
            F.col("menu_id").alias("original_menu_id"), F.col("name").alias("menu_name"),
            F.col("description").alias("menu_description"), "mt_name", F.col("mt_id").alias("original_mt_id")),
        "PROD_CATEGORIES": t.nested_categories.withColumnsRenamed(
            {"cat_id": "original_cat_id", "menu_id": "original_menu_id"}),
        "PROD_CUSTOM_ITEMS": components,
        "PROD_ITEMS": priced,
        "DIM_SELECTIONS": t.selection_options.withColumnsRenamed(
            {"selg_id": "original_selg_id", "sel_id": "original_sel_id"}),
        "DIM_CUSTOMERS": people.where("role = 'C'").withColumnRenamed("pers_id", "original_pers_id"),
        "DIM_EMPLOYEES": people.where("role = 'E'").join(jobs, "pers_id", "left").withColumnRenamed(
            "pers_id", "original_emp_id")})
    return (members.groupBy("target", "member")
            .agg(F.min(F.struct(F.map_entries("key").alias("key"), F.map_entries("vals").alias("vals"))).alias("m"))
            .select("target", "member", F.map_from_entries("m.key").alias("key"),
                    F.map_from_entries("m.vals").alias("vals")))


def warehouse_members(accepted: DataFrame) -> DataFrame:
    """(target, member, key, vals) of what the warehouse holds now: all customers, and open versions of the rest."""
    h = dm.build_histories(accepted, ("menus", "categories", "items", "custom_items", "selections", "employees"))
    versions = {
        "PROD_MENUS": dm.scd4_menus(h.menus), "PROD_CATEGORIES": dm.scd4_categories(h.categories),
        "PROD_CUSTOM_ITEMS": dm.scd2_custom_items(h.custom_items), "PROD_ITEMS": dm.scd4_items(h.items),
        "DIM_SELECTIONS": dm.scd2_selections(h.selections), "DIM_EMPLOYEES": dm.scd4_employees(h.employees)}
    current = {target: rows.where(F.col("end_date") == open_end()) for target, rows in versions.items()}
    return _as_members(current | {"DIM_CUSTOMERS": scd1_customers(accepted)})


def reconcile_warehouse(stored: DataFrame, warehouse: DataFrame) -> DataFrame:
    """One row per member on which the operational tables and the warehouse disagree.

    A member is ``missing`` from the warehouse, ``left_over`` there, or ``differs`` in the
    columns listed. Customers are never left over, as the warehouse keeps deleted ones.
    """
    ours, theirs = F.col("vals"), F.col("held")
    differing = F.array_sort(F.filter(F.map_keys(ours), lambda c: F.element_at(ours, c) != F.element_at(theirs, c)))
    problem = (F.when(theirs.isNull(), "missing").when(ours.isNull() & (F.col("target") != "DIM_CUSTOMERS"), "left_over")
               .when(F.size("differing") > 0, "differs"))
    held = warehouse.select("target", "member", F.col("vals").alias("held"))
    return (stored.select("target", "member", "vals").join(held, ["target", "member"], "full")
            .withColumn("differing", F.coalesce(differing, F.array().cast("array<string>")))
            .withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("target", "member", "problem", "differing"))


def snapshot_changes(stored: DataFrame, at: str, first_seq: int = 1) -> DataFrame:
    """(seq, body) of insert changes for all members, published at ``at``, parents first."""
    rank = F.array_position(F.array(*[F.lit(target) for target in MEMBERS]), F.col("target"))
    numbered = dense_sequence(stored.withColumn("rank", rank), ["rank", "member"]).withColumn(
        "seq", F.col("seq") + (first_seq - 1))
    return numbered.select("seq", F.to_json(F.struct(
        F.lit("INSERT").alias("action"), F.col("target").alias("targetDimension"), F.col("key").alias("primaryKey"),
        F.col("vals").alias("values"), F.date_format(ts_literal(at), CHANGE_TIME_FORMAT).alias("timestamp"),
        F.col("seq").cast("string").alias("seq"))).alias("body"))


def write_snapshot(t: Tables, out_dir: str, at: str, first_seq: int = 1) -> None:
    """Write all members as change files in the new folder ``out_dir``.

    To refill a warehouse that has read changes before, start after their largest ``seq``.
    """
    write_change_files(snapshot_changes(stored_members(t), at, first_seq), out_dir)


def publish_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_members(Tables(spark, data_dir)).select("target", "member", "vals")


def reconcile_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reconcile_warehouse(stored_members(t), warehouse_members(load_change_files(t.change_feed)))
