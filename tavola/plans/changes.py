"""The change feed: published change files, parsed, validated, netted and decoded.

A change line holds one JSON envelope
``{action, targetDimension, primaryKey{..}, values{..}, timestamp, seq}``.
Lines are parsed once with ``try_parse_json`` (a variant), so a malformed
line becomes a quarantined row instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavola.functions.columns import CHANGE_TIME_FORMAT, parse_date, parse_ts
from tavola.sources.tables import Tables

# Dimensions a change may target, matched exactly.
TARGETS = ["PROD_MENUS", "PROD_CATEGORIES", "PROD_ITEMS", "PROD_CUSTOM_ITEMS",
           "DIM_EXTRA_ITEMS", "DIM_SELECTIONS", "DIM_CUSTOMERS", "DIM_EMPLOYEES"]
ACTIONS = ["INSERT", "UPDATE", "DELETE"]

# Quarantine reasons, in the order they are tested.
REASONS = ["unparsable", "bad_action", "bad_target", "bad_key", "bad_time", "bad_seq",
           "missing_values", "bad_value"]

# Value names that must hold numbers: ids (…_id), price, lft, rgt, allergenes.
NUMERIC_VALUE = r"(_id|^price|^lft|^rgt|^allergenes)$"

ACCEPTED_COLUMNS = ["file_name", "line_no", "seq", "action", "target", "change_time", "key",
                    "vals"]

MAP_TYPE = "map<string,string>"


def _empty_map() -> Column:
    return F.create_map().cast(MAP_TYPE)


def parse_change_lines(feed: DataFrame) -> DataFrame:
    """Every distinct change line with its typed fields and the first broken rule.

    ``reason`` is NULL for an accepted line. Lines equal in (file_name,
    line_no) are copies of one line and count once.
    """
    # Copies of a line are whole-row duplicates, so a plain distinct (a hash
    # aggregation on the three columns) removes them.
    lines = feed.select("file_name", "line_no", "body").distinct()
    v = F.try_parse_json("body")
    parsed = lines.select(
        "file_name", "line_no", "body", v.alias("v"),
        F.schema_of_variant(v).startswith("OBJECT").alias("is_object"))
    fields = parsed.select(
        "file_name", "line_no", "body", "is_object",
        F.try_variant_get("v", "$.action", "string").alias("raw_action"),
        F.try_variant_get("v", "$.targetDimension", "string").alias("target"),
        F.try_variant_get("v", "$.primaryKey", MAP_TYPE).alias("key"),
        F.try_variant_get("v", "$.values", MAP_TYPE).alias("raw_vals"),
        F.try_variant_get("v", "$.timestamp", "string").alias("raw_time"),
        F.try_variant_get("v", "$.seq", "bigint").alias("seq"),
    )
    action = F.upper(F.trim("raw_action"))
    key_ok = (F.size("key") > 0) & F.forall(
        F.map_entries("key"),
        lambda e: F.when(e["key"] == "price", _is_number(e["value"]))
        .otherwise(_is_integer(e["value"])))
    vals_ok = F.coalesce(F.forall(
        F.map_entries("raw_vals"),
        lambda e: F.when(e["value"].isNull() | (e["value"] == ""), F.lit(True))
        .when(e["key"].rlike(NUMERIC_VALUE), _is_number(e["value"]))
        .when(e["key"] == "birthdate", parse_date(e["value"]).isNotNull())
        .otherwise(F.lit(True))), F.lit(True))
    change_time = parse_ts("raw_time", CHANGE_TIME_FORMAT)
    reason = (F.when(~F.coalesce(F.col("is_object"), F.lit(False)), "unparsable")
              .when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), "bad_action")
              .when(~F.coalesce(F.col("target").isin(*TARGETS), F.lit(False)), "bad_target")
              .when(~F.coalesce(key_ok, F.lit(False)), "bad_key")
              .when(change_time.isNull(), "bad_time")
              .when(F.col("seq").isNull(), "bad_seq")
              .when(action.isin("INSERT", "UPDATE") & F.col("raw_vals").isNull(),
                    "missing_values")
              .when(action.isin("INSERT", "UPDATE") & ~vals_ok, "bad_value"))
    vals = F.when(action != "DELETE", F.transform_values(
        "raw_vals", lambda k, x: F.when(x != "", x)))
    return fields.select(
        "file_name", "line_no", "body", "seq", action.alias("action"), "target",
        change_time.alias("change_time"), "key", vals.alias("vals"), reason.alias("reason"))


def _is_integer(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[+-]?[0-9]+$"), F.lit(False))


def _is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))


def load_change_files(feed: DataFrame) -> DataFrame:
    """Accepted change lines, typed: action, target, change_time, key and vals maps."""
    return parse_change_lines(feed).filter(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantine_bad_changes(feed: DataFrame) -> DataFrame:
    """Lines that cannot be applied, with the first broken rule and the original text."""
    return (parse_change_lines(feed).filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "body"))


def compact_changes(accepted: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Net the changes one publication holds for the same member.

    Within a (file, target, key) group, in seq order, a change that cannot
    follow the previous one (INSERT on a live member, UPDATE or DELETE on a
    deleted one) is rejected. The accepted ones split into runs that end at
    each DELETE; a run nets to at most one change:
    I U* → I, U+ → U, I U* D → nothing, U+ D → D, a lone D stays.
    Merged vals take, per name, the value of the latest change naming it.
    """
    order = order or ["seq"]
    rank = F.struct(*order)
    group = ["file_name", "target", "key_text"]
    c = accepted.withColumn("key_text", F.to_json(F.map_from_entries(
        F.array_sort(F.map_entries("key"))))).withColumn("_order", rank)
    w = Window.partitionBy(*group).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last_id = F.last(F.when(F.col("action").isin("INSERT", "DELETE"), F.col("action")),
                     ignorenulls=True).over(before)
    position = F.row_number().over(w)
    alive = F.when(last_id.isNotNull(), last_id == "INSERT").otherwise(position > 1)
    rejected = (position > 1) & F.when(F.col("action") == "INSERT", alive).otherwise(~alive)
    c = c.withColumn("rejected", rejected)
    kept = c.filter(~F.col("rejected"))
    deletes_before = F.coalesce(F.sum(F.when(F.col("action") == "DELETE", 1)).over(
        Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))
    runs = kept.withColumn("run", deletes_before)
    merged_vals = F.aggregate(
        F.array_sort(F.collect_list(F.struct("_order", "vals")),
                     lambda a, b: F.when(a["_order"] < b["_order"], -1)
                     .when(a["_order"] > b["_order"], 1).otherwise(0)),
        _empty_map(),
        lambda acc, x: F.map_concat(
            F.map_filter(acc, lambda k, _: ~F.array_contains(
                F.map_keys(F.coalesce(x["vals"], _empty_map())), k)),
            F.coalesce(x["vals"], _empty_map())))
    netted = runs.groupBy(*group, "run").agg(
        F.first("key").alias("key"),
        F.min_by("action", "_order").alias("first_action"),
        F.max_by("action", "_order").alias("last_action"),
        F.max_by("seq", "_order").alias("seq"),
        F.max_by("change_time", "_order").alias("change_time"),
        F.max("_order").alias("_order"),
        merged_vals.alias("merged"))
    action = (F.when(F.col("last_action") == "DELETE",
                     F.when(F.col("first_action") == "INSERT", F.lit(None)).otherwise("DELETE"))
              .otherwise(F.col("first_action")))
    result = (netted.withColumn("action", action).filter(F.col("action").isNotNull())
              .select("file_name", "target", "key", "seq", "action", "change_time",
                      F.when(F.col("action") != "DELETE", F.col("merged")).alias("vals"),
                      F.lit("kept").alias("status"), "_order"))
    refused = c.filter("rejected").select(
        "file_name", "target", "key", "seq", "action", "change_time", "vals",
        F.lit("rejected").alias("status"), "_order")
    out = result.unionByName(refused)
    return out if order != ["seq"] else out.drop("_order")


PERSON_FIELDS = [
    ("last_name", "last_name", "string"), ("first_name", "first_name", "string"),
    ("middle_names", "middle_names", "string"), ("gender", "gender", "string"),
    ("email", "email", "string"), ("birthdate", "birthdate", "date"),
    ("job_id", "original_job_id", "bigint"), ("job_title", "job_title", "string"),
]


def decode_person_changes(accepted: DataFrame) -> DataFrame:
    """Customer and employee changes as typed person columns with ``set_`` flags."""
    people = accepted.filter(F.col("target").isin("DIM_CUSTOMERS", "DIM_EMPLOYEES"))
    cols = []
    for out, name, dtype in PERSON_FIELDS:
        named = F.coalesce(F.map_contains_key("vals", name), F.lit(False))
        raw = F.element_at("vals", F.lit(name))
        value = parse_date(raw) if dtype == "date" else raw.cast(dtype) if dtype != "string" \
            else raw
        cols += [F.when(named, value).alias(out), named.alias(f"set_{out}")]
    pers_id = F.coalesce(F.element_at("key", F.lit("original_pers_id")),
                         F.element_at("key", F.lit("original_emp_id"))).cast("bigint")
    return people.select("seq", "target", "action", "change_time", pers_id.alias("pers_id"),
                         *cols)


def scd1_customers(accepted: DataFrame) -> DataFrame:
    """The customer dimension: each customer with its latest values.

    Changes before a customer's first INSERT are ignored; later INSERTs and
    UPDATEs overwrite the columns they name; DELETEs change nothing. Every
    column is a partial ``max_by`` aggregation, so no member's history is
    ever collected in one place.
    """
    c = (accepted.filter(F.col("target") == "DIM_CUSTOMERS")
         .withColumn("pers_id", F.element_at("key", F.lit("original_pers_id")).cast("bigint"))
         .filter(F.col("pers_id").isNotNull()))
    first = (c.filter(F.col("action") == "INSERT").groupBy("pers_id")
             .agg(F.min("seq").alias("first_insert")))
    live = (c.join(first, "pers_id")
            .filter((F.col("seq") >= F.col("first_insert"))
                    & F.col("action").isin("INSERT", "UPDATE")))
    aggs = []
    for name in ["last_name", "first_name", "middle_names", "gender", "birthdate", "email"]:
        named_seq = F.when(F.map_contains_key("vals", name), F.col("seq"))
        aggs.append(F.max_by(F.element_at("vals", F.lit(name)), named_seq).alias(name))
    dim = live.groupBy("pers_id").agg(*aggs)
    # Natural person ids are unique and non-negative, so they serve as stable
    # surrogates that never meet the negative placeholder members.
    return dim.select(
        F.col("pers_id").alias("dim_customers_id"),
        F.col("pers_id").alias("original_pers_id"), "last_name", "first_name", "middle_names",
        "gender", parse_date("birthdate").alias("birthdate"), "email")


def load_change_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_change_files(Tables(spark, data_dir).change_feed)


def quarantine_bad_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_bad_changes(Tables(spark, data_dir).change_feed)


def compact_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compact_changes(load_change_files(Tables(spark, data_dir).change_feed))


def decode_person_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_person_changes(load_change_files(Tables(spark, data_dir).change_feed))


def scd1_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd1_customers(load_change_files(Tables(spark, data_dir).change_feed))


_PARSED_LINES_CTE = """
l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, body FROM change_feed),
j AS (SELECT file_name, line_no, body,
             CASE WHEN json_valid(body) AND body <> '' THEN body::JSON END AS js FROM l),
f AS (
  SELECT file_name, line_no, body, json_type(js) = 'OBJECT' AS is_object,
         upper(trim(json_extract_string(js, '$.action'))) AS action,
         json_extract_string(js, '$.targetDimension') AS target,
         CASE WHEN json_type(js, '$.primaryKey') = 'OBJECT'
              THEN CAST(json_extract(js, '$.primaryKey') AS MAP(VARCHAR, VARCHAR)) END AS key,
         CASE WHEN json_type(js, '$.values') = 'OBJECT'
              THEN CAST(json_extract(js, '$.values') AS MAP(VARCHAR, VARCHAR)) END AS raw_vals,
         try_strptime(json_extract_string(js, '$.timestamp'), '%Y.%m.%d %H:%M:%S') AS change_time,
         TRY_CAST(json_extract_string(js, '$.seq') AS BIGINT) AS seq
  FROM j
),
r AS (
  SELECT *,
    CASE WHEN NOT coalesce(is_object, false) THEN 'unparsable'
         WHEN NOT coalesce(action IN ('INSERT', 'UPDATE', 'DELETE'), false) THEN 'bad_action'
         WHEN NOT coalesce(target IN ('PROD_MENUS', 'PROD_CATEGORIES', 'PROD_ITEMS',
              'PROD_CUSTOM_ITEMS', 'DIM_EXTRA_ITEMS', 'DIM_SELECTIONS', 'DIM_CUSTOMERS',
              'DIM_EMPLOYEES'), false) THEN 'bad_target'
         WHEN NOT coalesce(cardinality(key) > 0 AND list_bool_and(list_transform(map_entries(key),
              lambda e: coalesce(CASE WHEN e.key = 'price'
                   THEN regexp_full_match(e.value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                   ELSE regexp_full_match(e.value, '[+-]?[0-9]+') END, false))), false)
              THEN 'bad_key'
         WHEN change_time IS NULL THEN 'bad_time'
         WHEN seq IS NULL THEN 'bad_seq'
         WHEN action IN ('INSERT', 'UPDATE') AND raw_vals IS NULL THEN 'missing_values'
         WHEN action IN ('INSERT', 'UPDATE') AND NOT coalesce(list_bool_and(list_transform(
              map_entries(raw_vals), lambda e: CASE
                WHEN e.value IS NULL OR e.value = '' THEN true
                WHEN regexp_matches(e.key, '(_id|^price|^lft|^rgt|^allergenes)$')
                  THEN coalesce(regexp_full_match(e.value, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'), false)
                WHEN e.key = 'birthdate' THEN try_strptime(e.value, '%d.%m.%Y') IS NOT NULL
                ELSE true END)), true) THEN 'bad_value'
    END AS reason
  FROM f
)"""

LOAD_CHANGE_FILES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, line_no, seq, action, target, change_time, key,
       CASE WHEN action <> 'DELETE' THEN map_from_entries(list_transform(map_entries(raw_vals),
            lambda e: {{'key': e.key, 'value': nullif(e.value, '')}})) END AS vals
FROM r WHERE reason IS NULL
"""

QUARANTINE_BAD_CHANGES_SQL = f"""
WITH {_PARSED_LINES_CTE}
SELECT file_name, line_no, reason, body FROM r WHERE reason IS NOT NULL
"""

DECODE_PERSON_CHANGES_SQL = f"""
WITH {_PARSED_LINES_CTE},
a AS (
  SELECT seq, action, target, change_time, key,
         CASE WHEN action <> 'DELETE' THEN map_from_entries(list_transform(map_entries(raw_vals),
              lambda e: {{'key': e.key, 'value': nullif(e.value, '')}})) END AS vals
  FROM r WHERE reason IS NULL AND target IN ('DIM_CUSTOMERS', 'DIM_EMPLOYEES')
)
SELECT seq, target, action, change_time,
       CAST(coalesce(key['original_pers_id'], key['original_emp_id']) AS BIGINT) AS pers_id,
       vals['last_name'] AS last_name, coalesce(contains(map_keys(vals), 'last_name'), false) AS set_last_name,
       vals['first_name'] AS first_name, coalesce(contains(map_keys(vals), 'first_name'), false) AS set_first_name,
       vals['middle_names'] AS middle_names,
       coalesce(contains(map_keys(vals), 'middle_names'), false) AS set_middle_names,
       vals['gender'] AS gender, coalesce(contains(map_keys(vals), 'gender'), false) AS set_gender,
       vals['email'] AS email, coalesce(contains(map_keys(vals), 'email'), false) AS set_email,
       CAST(try_strptime(vals['birthdate'], '%d.%m.%Y') AS DATE) AS birthdate,
       coalesce(contains(map_keys(vals), 'birthdate'), false) AS set_birthdate,
       CAST(vals['original_job_id'] AS BIGINT) AS job_id,
       coalesce(contains(map_keys(vals), 'original_job_id'), false) AS set_job_id,
       vals['job_title'] AS job_title, coalesce(contains(map_keys(vals), 'job_title'), false) AS set_job_title
FROM a
"""

SCD1_CUSTOMERS_SQL = f"""
WITH {_PARSED_LINES_CTE},
c AS (
  SELECT seq, action, TRY_CAST(key['original_pers_id'] AS BIGINT) AS pers_id,
         map_from_entries(list_transform(map_entries(raw_vals),
              lambda e: {{'key': e.key, 'value': nullif(e.value, '')}})) AS vals
  FROM r WHERE reason IS NULL AND target = 'DIM_CUSTOMERS'
), first_inserts AS (
  SELECT pers_id, min(seq) AS first_insert FROM c WHERE action = 'INSERT' GROUP BY pers_id
), live AS (
  SELECT c.* FROM c JOIN first_inserts fi ON fi.pers_id = c.pers_id
  WHERE c.seq >= fi.first_insert AND c.action IN ('INSERT', 'UPDATE') AND c.pers_id IS NOT NULL
)
SELECT pers_id AS dim_customers_id, pers_id AS original_pers_id,
       arg_max(vals['last_name'], seq) FILTER (WHERE contains(map_keys(vals), 'last_name')) AS last_name,
       arg_max(vals['first_name'], seq) FILTER (WHERE contains(map_keys(vals), 'first_name')) AS first_name,
       arg_max(vals['middle_names'], seq) FILTER (WHERE contains(map_keys(vals), 'middle_names'))
         AS middle_names,
       arg_max(vals['gender'], seq) FILTER (WHERE contains(map_keys(vals), 'gender')) AS gender,
       CAST(try_strptime(arg_max(vals['birthdate'], seq)
                         FILTER (WHERE contains(map_keys(vals), 'birthdate')), '%d.%m.%Y') AS DATE)
         AS birthdate,
       arg_max(vals['email'], seq) FILTER (WHERE contains(map_keys(vals), 'email')) AS email
FROM live GROUP BY pers_id
"""
