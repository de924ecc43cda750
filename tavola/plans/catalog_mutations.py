"""Catalog calls as a batch: what each call does, what it emits, and the catalog after it.

Calls take effect in request order: each sees what the earlier ones of the batch left. Calls
and stored rows that name the same ids, directly or through others, form a group. Groups are
independent, so Spark replays them side by side, each in one task that holds only the group's
catalog rows. Accepted calls emit change envelopes for the warehouse, routed by the item's role
(regular item, set-menu component or bundle).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tavola.operators.catalog_replay import Catalog
from tavola.operators.components import connected_components
from tavola.plans.requests import (CATALOG_IDS, CREATED_ID, CUSTOMER_PROCEDURES, EMPLOYEE_PROCEDURES, arg, arg_id,
                                   encode_customer_changes, publish_changes, validate_catalog_requests,
                                   validate_employee_requests)
from tavola.session import intermediate_tables, written
from tavola.sources.tables import SCHEMAS, Tables
from tavola.sources.warehouse import Load, Warehouse

ENVELOPE = ["request_id", "requested_at", "action", "target_dimension", "primary_key", "vals"]
# Rules that depend on what earlier calls of the batch left; the replay decides them.
STATE_RULES = ["not_found", "duplicate"]


def _text(c: Column) -> Column:
    """Envelope scalar: text, NULL written as ''."""
    return F.coalesce(c.cast("string"), F.lit(""))


def _map(**kv: Column) -> Column:
    return F.create_map(*[x for k, v in kv.items() for x in (F.lit(k), _text(v))])


def catalog_calls(requests: DataFrame) -> DataFrame:
    return requests.filter(~F.col("procedure").isin(*CUSTOMER_PROCEDURES, *EMPLOYEE_PROCEDURES))


def catalog_rows(t: Tables) -> DataFrame:
    """The stored catalog as rows of single tables: ``tbl`` and ``vals``, its columns as text."""
    def rows(table: str, source: DataFrame, **renamed: str) -> DataFrame:
        columns = [F.struct(F.lit(renamed.get(f.name, f.name)).alias("key"), F.col(f.name).cast("string").alias("value"))
                   for f in source.schema.fields]
        return source.select(F.lit(table).alias("tbl"), F.map_from_entries(F.array(*columns)).alias("vals"))

    types = (t.menus.filter("mt_id IS NOT NULL").groupBy("mt_id")
             .agg(F.min_by(F.struct("mt_name", "json_tag", "weighted"), "menu_id").alias("type")).select("mt_id", "type.*"))
    options = t.selection_options
    found = [
        rows("types", types, mt_name="name"),
        rows("menus", t.menus.select("menu_id", "mt_id", "name", "description")),
        rows("categories", t.nested_categories),
        rows("items", t.catalog_items.drop("selg_ids")),
        rows("prices", t.item_prices.dropDuplicates(["item_id", "price"])),
        rows("bundles", t.menus.select("menu_id", F.inline("bundles"))),
        rows("groups", options.groupBy("selg_id").agg(F.min("selg_name").alias("name"))),
        rows("options", options.filter("sel_id IS NOT NULL").groupBy("sel_id").agg(
            F.min_by(F.struct("sel_name", "sel_description"), "selg_id").alias("o")).select("sel_id", "o.*"),
             sel_name="name", sel_description="description"),
        rows("pairs", options.filter("sel_id IS NOT NULL").select("selg_id", "sel_id").distinct()),
        rows("offers", t.catalog_items.select("item_id", F.explode("selg_ids").alias("selg_id")).distinct()),
    ]
    union = found[0]
    for rest in found[1:]:
        union = union.unionByName(rest)
    return union


def _calls(requests: DataFrame, t: Tables) -> DataFrame:
    """Catalog calls with the id that each creates, and the first value rule that each breaks."""
    checked = validate_catalog_requests(requests, t).select(
        "request_id", F.get(F.array_except("errors", F.array(*map(F.lit, STATE_RULES))), F.lit(0)).alias("bad_value"))
    largest = catalog_rows(t).select(F.explode(F.map_values(F.map_filter(
        "vals", lambda name, _: name.isin(*CATALOG_IDS)))).alias("id")).agg(
        F.coalesce(F.max(F.col("id").try_cast("bigint")), F.lit(0)).alias("largest"))
    created = F.element_at(F.create_map(*[F.lit(x) for pair in CREATED_ID.items() for x in pair]), F.col("procedure"))
    filled = F.map_filter("args", lambda _, value: value != "")
    new_id = F.when(created.isNotNull() & ~F.map_contains_key(filled, F.coalesce(created, F.lit(""))),
                    F.create_map(F.coalesce(created, F.lit("")), (F.col("largest") + F.col("request_id")).cast("string")))
    # One row, so every call may have it.
    return (requests.join(checked, "request_id").join(F.broadcast(largest), F.lit(True))
            .select("request_id", "requested_at", "procedure", "bad_value",
                    F.map_concat(filled, F.coalesce(new_id, F.create_map().cast("map<string,string>"))).alias("vals")))


TEXT, TEXTS = T.StringType(), T.MapType(T.StringType(), T.StringType())
CHANGE = (T.StructType().add("action", TEXT).add("target_dimension", TEXT).add("primary_key", TEXTS).add("vals", TEXTS))
REPLAYED = (T.StructType().add("request_id", T.LongType()).add("requested_at", T.TimestampNTZType()).add("procedure", TEXT)
            .add("error", TEXT).add("changes", T.ArrayType(CHANGE)).add("tbl", TEXT).add("vals", TEXTS))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay groups, whose rows arrive together: stored rows first, then calls in request order.

    Returns a row per call, and a row per catalog row that is left.
    """
    schema = to_arrow_schema(REPLAYED)

    def left(catalog: Catalog) -> list[tuple]:
        return [(None, None, None, None, None, table, list(row.items()))
                for table, rows in catalog.rows.items() for row in rows.values()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), schema.types)], schema=schema)

    group, catalog = None, Catalog()
    for frame in batches:
        rows: list[tuple] = []
        for key, table, procedure, request_id, requested_at, bad_value, vals in zip(*(c.to_pylist() for c in frame.columns)):
            if key != group:
                rows += left(catalog)
                group, catalog = key, Catalog()
            if procedure is None:
                catalog.put(table, dict(vals))
                continue
            error, changes = (bad_value, []) if bad_value else catalog.apply(procedure, dict(vals))
            rows.append((request_id, requested_at, procedure, error, [
                {"action": action, "target_dimension": target, "primary_key": list(key.items()),
                 "vals": None if action == "DELETE" else [(name, value or "") for name, value in new.items()]}
                for action, target, key, new in changes], None, None))
        if rows:
            yield batch(rows)
    if rows := left(catalog):
        yield batch(rows)


def replay_catalog_calls(requests: DataFrame, t: Tables) -> DataFrame:
    """Apply the catalog calls in request order (ties: by id) to the stored catalog.

    One row per call (``request_id``, ``procedure``, ``error`` or NULL, emitted ``changes``) and
    one per catalog row after the batch (``tbl``, ``vals``).
    """
    stored = catalog_rows(t).select("tbl", F.lit(None).cast("string").alias("procedure"), F.lit(None).cast("bigint")
                                    .alias("request_id"), F.lit(None).cast("timestamp_ntz").alias("requested_at"),
                                    F.lit(None).cast("string").alias("bad_value"), "vals")
    calls = _calls(requests, t).withColumn("tbl", F.lit(None).cast("string")).select(*stored.columns)
    ids = F.filter(F.array(*[F.when(F.element_at("vals", name).isNotNull(),
                                    F.xxhash64(F.lit(name), F.element_at("vals", name))) for name in CATALOG_IDS]),
                   lambda x: x.isNotNull())
    entries = written(stored.unionByName(calls).withColumn("ids", ids), "catalog-entries")
    links = entries.select(F.element_at("ids", 1).alias("a"), F.explode("ids").alias("b")).where("a <> b")
    groups = connected_components(links)
    first = F.get("ids", F.lit(0))
    return (entries.join(groups, first == F.col("node"), "left")
            .select(F.coalesce("component", first, F.lit(0)).alias("group"), *stored.columns)
            .repartition("group").sortWithinPartitions("group", F.asc_nulls_first("requested_at"),
                                                       F.asc_nulls_first("request_id"))
            .mapInArrow(_replay, REPLAYED))


def catalog_call_outcomes(replayed: DataFrame) -> DataFrame:
    """Each call with the reason for which it was refused (NULL: accepted) and the changes it emits."""
    return replayed.filter("request_id IS NOT NULL").select("request_id", "procedure", "error", "changes")


def emitted_catalog_changes(requests: DataFrame, t: Tables) -> DataFrame:
    """The change envelopes that the accepted calls emit for the warehouse."""
    return _emitted(replay_catalog_calls(requests, t))


def _emitted(replayed: DataFrame) -> DataFrame:
    return replayed.select("request_id", "requested_at", F.inline("changes")).select(*ENVELOPE)


def catalog_tables(replayed: DataFrame) -> dict[str, DataFrame]:
    """The catalog tables after the batch, as they are stored."""
    def rows(table: str, **columns: str) -> DataFrame:
        return replayed.filter(F.col("tbl") == table).select(*[
            F.element_at("vals", F.lit(name)).cast(kind).alias(name) for name, kind in columns.items()])

    texts = {"name": "string", "description": "string"}
    types = rows("types", mt_id="bigint", name="string", json_tag="string", weighted="string").select(
        "mt_id", F.col("name").alias("mt_name"), "json_tag", F.col("weighted").isin("1", "true").alias("weighted"))
    bundles = rows("bundles", menu_id="bigint", weight="int", item_id="bigint").groupBy("menu_id").agg(
        F.sort_array(F.collect_list(F.struct("weight", "item_id"))).alias("bundles"))
    menus = rows("menus", menu_id="bigint", mt_id="bigint", **texts).join(types, "mt_id", "left").join(bundles, "menu_id", "left")
    offers = rows("offers", item_id="bigint", selg_id="bigint").groupBy("item_id").agg(
        F.sort_array(F.collect_list("selg_id")).alias("selg_ids"))
    items = rows("items", item_id="bigint", cat_id="bigint", subtitle="string", allergenes="int", **texts)
    options = (rows("groups", selg_id="bigint", name="string").withColumnRenamed("name", "selg_name")
               .join(rows("pairs", selg_id="bigint", sel_id="bigint"), "selg_id", "left")
               .join(rows("options", sel_id="bigint", **texts).withColumnsRenamed(
                   {"name": "sel_name", "description": "sel_description"}), "sel_id", "left"))
    found = {
        "menus": menus.withColumn("bundles", F.coalesce("bundles", F.array().cast("array<struct<weight:int,item_id:bigint>>"))),
        "nested_categories": rows("categories", cat_id="bigint", menu_id="bigint", lft="int", rgt="int", weight="int", **texts),
        "catalog_items": items.join(offers, "item_id", "left").withColumn(
            "selg_ids", F.coalesce("selg_ids", F.array().cast("array<bigint>"))),
        "item_prices": rows("prices", item_id="bigint", price="decimal(6,2)", price_name="string"),
        "selection_options": options,
    }
    return {name: table.select(*SCHEMAS[name].fieldNames()) for name, table in found.items()}


def catalog_after(requests: DataFrame, t: Tables) -> dict[str, DataFrame]:
    """The catalog tables after the accepted calls of the batch."""
    return catalog_tables(written(replay_catalog_calls(requests, t), "replayed-catalog"))


def apply_catalog_batch(requests: DataFrame, t: Tables, store: Warehouse) -> None:
    """Store the catalog after a batch, queue the emitted changes and note every call's outcome, in one commit."""
    load = Load(store)
    with intermediate_tables(store.spark):
        replayed = written(replay_catalog_calls(requests, t), "replayed-catalog")
        for name, table in catalog_tables(replayed).items():
            load.put(name, table)
        load.append("pending_changes", _emitted(replayed))
        load.append("catalog_calls", catalog_call_outcomes(replayed).drop("changes"))
        load.commit()


def publish_pending(store: Warehouse, at: str) -> None:
    """Publish all queued changes as numbered envelopes, and empty the queue, in one commit.

    If anything fails, the queue stays full and nothing is published. With an empty queue
    nothing happens.
    """
    load = Load(store)
    if "pending_changes" not in load.state["tables"]:
        return
    pending = load.table("pending_changes")
    if pending.isEmpty():
        return
    with intermediate_tables(store.spark):
        load.append("published_changes", publish_changes(pending.select(*ENVELOPE), at))
        load.put("pending_changes", store.spark.createDataFrame([], pending.select(*ENVELOPE).schema))
        load.commit()


def encode_employee_changes(requests: DataFrame, persons: DataFrame,
                            details: DataFrame) -> DataFrame:
    """DIM_EMPLOYEES envelopes: names, gender, birthdate, job id and title (no e-mail,
    manager, salary or social-security number)."""
    ok = validate_employee_requests(requests, persons, details).filter("accepted")
    r = requests.join(ok.select("request_id"), "request_id", "left_semi")
    titles = details.groupBy(F.col("job_id").alias("j")).agg(F.min("job_title").alias("title"))
    base = persons.agg(F.coalesce(F.max("pers_id"), F.lit(0)).alias("max_id")).withColumn(
        "k", F.lit(0))
    r = (r.withColumn("k", F.lit(0)).join(F.broadcast(base), "k")
         .join(titles, arg_id("job_id") == F.col("j"), "left"))
    pid = F.when(F.col("procedure") == "insert_employee", F.col("max_id") + F.col("request_id")) \
        .otherwise(arg_id("emp_id"))
    action = (F.when(F.col("procedure") == "insert_employee", "INSERT")
              .when(F.col("procedure") == "update_employee", "UPDATE").otherwise("DELETE"))
    vals = F.when(action != "DELETE", _map(
        last_name=F.trim(arg("last_name")), first_name=F.trim(arg("first_name")),
        middle_names=F.trim(arg("middle_names")), gender=F.upper(F.trim(arg("gender"))),
        birthdate=arg("birthdate"), original_job_id=arg("job_id"), job_title=F.col("title")))
    return r.select("request_id", "requested_at", action.alias("action"),
                    F.lit("DIM_EMPLOYEES").alias("target_dimension"),
                    _map(original_emp_id=pid).alias("primary_key"), vals.alias("vals"))


def apply_mutations(requests: DataFrame, t: Tables, at: str = "2025-01-01 00:00:00"
                    ) -> DataFrame:
    """One mixed batch: every accepted call's envelope, netted per member and published."""
    cust = encode_customer_changes(requests, t.persons).select(*ENVELOPE)
    emp = encode_employee_changes(requests.filter(F.col("procedure").isin(*EMPLOYEE_PROCEDURES)),
                                  t.persons, t.employee_details)
    cat = emitted_catalog_changes(catalog_calls(requests), t)
    return publish_changes(cust.unionByName(emp).unionByName(cat), at)


def apply_catalog_mutations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every catalog call, and the changes it emits."""
    t = Tables(spark, data_dir)
    return catalog_call_outcomes(replay_catalog_calls(catalog_calls(t.mutation_requests), t))


def apply_mutations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return apply_mutations(t.mutation_requests, t)
