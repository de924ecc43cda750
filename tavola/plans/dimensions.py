"""Warehouse dimensions built from the accepted change feed.

Seven versioned dimensions: option pairs, add-ons and set-menu components
keep one surrogate per version (type 2); menus, categories, employees and
priced items keep one stable key per member with a history of versions
(type 4, the current table being each member's last version). All are built
by the per-member fold of ``tavola.operators.versioning``; everything around
it (routing, partial-key expansion, parent resolution, typing, point-in-time
filters) is plain DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tavola.functions.columns import open_end, parse_date, stable_key, ts_literal
from tavola.operators.versioning import (EVENT_APPLIED, EVENT_DELETE, EVENT_KNOWN, EVENT_OPEN,
                                         EVENT_REACHED, EVENT_SPLICE, EVENT_VERSION, FoldInput, Spec,
                                         fold_together, fold_versions)
from tavola.plans.changes import load_change_files
from tavola.session import written
from tavola.sources.tables import Tables

DEFAULT_AT = "2024-12-31 23:59:00"
DEFAULT_BACKDATE = "2020-01-01 00:00:00"

LONG = T.LongType()


def _key_id(name: str) -> Column:
    return F.element_at("key", F.lit(name)).try_cast("bigint")


def _val(name: str) -> Column:
    return F.element_at("vals", F.lit(name))


def _has_key(name: str) -> Column:
    return F.coalesce(F.map_contains_key("key", name), F.lit(False))


def _for(accepted: DataFrame, target: str) -> DataFrame:
    return accepted.filter(F.col("target") == target)


def _versions(history: DataFrame) -> DataFrame:
    return history.filter(F.col("event") == EVENT_VERSION)


def _spans(history: DataFrame, id_col: str, kind: str) -> DataFrame:
    """(pid, after, until): changes with after < seq <= until find the member in that state."""
    return history.filter(F.col("event") == kind).select(
        F.col(id_col).alias("pid"), F.col("seq").alias("after"), F.col("until_seq").alias("until"))


# ---------------------------------------------------------------- menus

MENU_SPEC = Spec(versioned=["menu_name", "menu_description", "mt_name"],
                 overwritten=["original_mt_id"],
                 key_overwrites={"original_mt_id": "original_mt_id"}, spans=True)


MENU_MEMBER = [("original_menu_id", LONG)]


def _menu_changes(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    ch = _for(accepted, "PROD_MENUS")
    by_menu = ch.filter(_has_key("original_menu_id")).withColumn(
        "original_menu_id", _key_id("original_menu_id"))
    by_type = ch.filter(~_has_key("original_menu_id") & _has_key("original_mt_id"))
    return by_menu, by_type


def _menus_reached(by_menu: DataFrame, by_type: DataFrame, first: DataFrame) -> DataFrame:
    """Menu changes plus type-keyed changes expanded to the type's menus live at the time."""
    live = _versions(first).select(
        "original_menu_id", "from_date", "end_date",
        F.col("original_mt_id").try_cast("bigint").alias("mt"))
    reached = (by_type.withColumn("mt_key", _key_id("original_mt_id"))
               .join(live, (F.col("mt_key") == F.col("mt"))
                     & (F.col("from_date") <= F.col("change_time"))
                     & (F.col("change_time") < F.col("end_date")))
               .select(*by_menu.columns))
    return by_menu.unionByName(reached)


def menu_history(accepted: DataFrame) -> DataFrame:
    """Menu versions; a change keyed by menu type alone reaches the type's live menus."""
    by_menu, by_type = _menu_changes(accepted)
    first = fold_versions(by_menu, MENU_MEMBER, MENU_SPEC)
    return fold_versions(_menus_reached(by_menu, by_type, first), MENU_MEMBER, MENU_SPEC)


def scd4_menus(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        F.col("original_menu_id").alias("prod_menus_id"), "original_menu_id", "from_date",
        "end_date", "menu_name", "menu_description", "mt_name",
        F.col("original_mt_id").try_cast("bigint").alias("original_mt_id"))


# ----------------------------------------------------------- categories

CATEGORY_SPEC = Spec(versioned=["name", "description", "lft", "rgt", "original_menu_id"],
                     parent="original_menu_id", spans=True)


def _with_parents(changes: DataFrame, member: str, parent_val: str,
                  parent_spans: DataFrame) -> DataFrame:
    """Attach the seq ranges in which each parent that a member's changes name is open."""
    refs = (changes.select(member, _val(parent_val).try_cast("bigint").alias("pid"))
            .filter(F.col("pid").isNotNull()).distinct())
    lives = (refs.join(parent_spans, "pid")
             .groupBy(member).agg(F.collect_list(F.struct("pid", "after", "until")).alias("parents")))
    return changes.join(lives, member, "left")


CATEGORY_MEMBER = [("original_cat_id", LONG)]


def _category_changes(accepted: DataFrame, menus: DataFrame) -> DataFrame:
    ch = (_for(accepted, "PROD_CATEGORIES").filter(_has_key("original_cat_id"))
          .withColumn("original_cat_id", _key_id("original_cat_id")))
    return _with_parents(ch, "original_cat_id", "original_menu_id",
                         _spans(menus, "original_menu_id", EVENT_OPEN))


def category_history(accepted: DataFrame, menus: DataFrame) -> DataFrame:
    """Category versions; a change whose menu has no open version when its turn comes is ignored."""
    return fold_versions(_category_changes(accepted, menus), CATEGORY_MEMBER, CATEGORY_SPEC)


def scd4_categories(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        F.col("original_cat_id").alias("prod_cat_id"), "original_cat_id", "from_date",
        "end_date", "name", "description", F.col("lft").try_cast("int").alias("lft"),
        F.col("rgt").try_cast("int").alias("rgt"),
        F.col("original_menu_id").try_cast("bigint").alias("original_menu_id"))


# --------------------------------------------------- parent resolution

def resolve_parent_keys(accepted: DataFrame, menus: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Whether the category and menu a catalog change names are known when it is applied.

    Known means that changes with a smaller seq left a version of it, open or ended; a
    category's menu must have an open one. No parent named, or the bundle category -1,
    counts as resolved.
    """
    ch = (accepted.filter(F.col("target").isin("PROD_CATEGORIES", "PROD_ITEMS",
                                               "PROD_CUSTOM_ITEMS"))
          .filter(F.map_contains_key("vals", "original_menu_id")
                  | F.map_contains_key("vals", "original_cat_id"))
          .select("seq", (F.col("target") == "PROD_CATEGORIES").alias("of_category"),
                  _val("original_cat_id").try_cast("bigint").alias("original_cat_id"),
                  _val("original_menu_id").try_cast("bigint").alias("original_menu_id")))
    cats = _spans(categories, "original_cat_id", EVENT_KNOWN)
    menu_spans = (_spans(menus, "original_menu_id", EVENT_OPEN).withColumn("for_category", F.lit(True))
                  .unionByName(_spans(menus, "original_menu_id", EVENT_KNOWN)
                               .withColumn("for_category", F.lit(False))))
    in_span = (F.col("after") < F.col("seq")) & (F.col("until").isNull() | (F.col("seq") <= F.col("until")))
    # The spans of one member and state never overlap, so no join repeats a change.
    by_cat = ch.join(cats, (F.col("original_cat_id") == F.col("pid")) & in_span, "left").select(
        *ch.columns, (F.col("original_cat_id").isNull() | (F.col("original_cat_id") == -1)
                      | F.col("pid").isNotNull()).alias("cat_resolved"))
    return by_cat.join(menu_spans, (F.col("original_menu_id") == F.col("pid"))
                       & (F.col("of_category") == F.col("for_category")) & in_span, "left").select(
        "seq", "original_cat_id", "cat_resolved", "original_menu_id",
        (F.col("original_menu_id").isNull() | F.col("pid").isNotNull()
         | (~F.col("of_category") & (F.col("original_menu_id") == -1))).alias("menu_resolved"))


def unresolved_changes(accepted: DataFrame, resolved: DataFrame) -> DataFrame:
    """Catalog changes whose named parent is not known: the parent quarantine."""
    bad = resolved.filter(~F.col("cat_resolved") | ~F.col("menu_resolved")).select("seq")
    return accepted.join(bad, "seq", "left_semi")


# ------------------------------------------------------------- items

ITEM_SPEC = Spec(versioned=["name", "subtitle", "description", "price", "price_name",
                            "allergenes", "original_cat_id", "original_menu_id"],
                 skip_unchanged=True, priced=True)

CUSTOM_ITEM_SPEC = Spec(versioned=["name", "subtitle", "description", "allergenes",
                                   "original_cat_id", "original_menu_id"])


ITEM_MEMBER = [("original_item_id", LONG)]


def _item_changes(accepted: DataFrame, target: str) -> DataFrame:
    return (_for(accepted, target).filter(_has_key("original_item_id"))
            .withColumn("original_item_id", _key_id("original_item_id")))


def item_history(accepted: DataFrame) -> DataFrame:
    return fold_versions(_item_changes(accepted, "PROD_ITEMS"), ITEM_MEMBER, ITEM_SPEC)


def scd4_items(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        stable_key("original_item_id", "member_seq").alias("prod_items_id"),
        "original_item_id", F.col("price").try_cast("decimal(10,2)").alias("price"),
        "from_date", "end_date", "name", "subtitle", "description", "price_name",
        F.col("allergenes").try_cast("int").alias("allergenes"),
        F.col("original_cat_id").try_cast("bigint").alias("original_cat_id"),
        F.col("original_menu_id").try_cast("bigint").alias("original_menu_id"))


def custom_item_history(accepted: DataFrame) -> DataFrame:
    return fold_versions(_item_changes(accepted, "PROD_CUSTOM_ITEMS"), ITEM_MEMBER,
                         CUSTOM_ITEM_SPEC)


def scd2_custom_items(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        stable_key("original_item_id", "from_date").alias("prod_custom_items_id"),
        "original_item_id", "from_date", "end_date", "name", "subtitle", "description",
        F.col("allergenes").try_cast("int").alias("allergenes"),
        F.col("original_cat_id").try_cast("bigint").alias("original_cat_id"),
        F.col("original_menu_id").try_cast("bigint").alias("original_menu_id"))


# ------------------------------------------------------ option pairs

SELECTION_SPEC = Spec(versioned=["selg_name", "sel_name", "sel_description"])
SELECTION_IDS = ["original_selg_id", "original_sel_id"]
SELECTION_MEMBER = [(name, LONG) for name in SELECTION_IDS]


def _selection_changes(accepted: DataFrame) -> tuple[DataFrame, DataFrame]:
    ch = (_for(accepted, "DIM_SELECTIONS")
          .withColumn("original_selg_id", _key_id("original_selg_id"))
          .withColumn("original_sel_id", _key_id("original_sel_id")))
    full = ch.filter(F.col("original_selg_id").isNotNull()
                     & F.col("original_sel_id").isNotNull())
    partial = ch.filter(F.col("original_selg_id").isNull() | F.col("original_sel_id").isNull())
    return full, partial


def _selection_inputs(accepted: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Fully keyed option changes, and each other one once per pair it may reach, with an empty key.

    ``first`` is the history of the fully keyed changes alone; it is built here
    when not given. Pairs that a partly keyed deletion closed before are still among
    them; the fold finds them not in force.
    """
    full, partial = _selection_changes(accepted)
    if first is None:
        first = fold_versions(full, SELECTION_MEMBER, SELECTION_SPEC)
    life = _versions(first).select(
        F.col("original_selg_id").alias("m_selg"), F.col("original_sel_id").alias("m_sel"),
        "from_date", "end_date")
    live = (F.col("from_date") <= F.col("change_time")) & (F.col("change_time") < F.col("end_date"))
    columns = [*SELECTION_IDS, "seq", "action", "change_time", "key", "vals"]
    inputs = full.select(*columns)
    for given, member in zip(SELECTION_IDS, ("m_selg", "m_sel")):
        inputs = inputs.unionByName(
            partial.join(life, (F.col(given) == F.col(member)) & live)
            .withColumns({"original_selg_id": F.col("m_selg"), "original_sel_id": F.col("m_sel"),
                          "key": F.create_map().cast("map<string,string>")})
            .select(*columns))
    return inputs


def expand_partial_keys(accepted: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Option changes keyed by one id, expanded to the pairs in force when they apply.

    ``history`` is the option history, which records what each change reached;
    it is built here when not given.
    """
    full, partial = _selection_changes(accepted)
    if history is None:
        history = selection_history(accepted)
    pair = [F.col(name).alias(short) for name, short in zip(SELECTION_IDS, ("selg_id", "sel_id"))]
    reached = history.filter(F.col("event") == EVENT_REACHED).select("seq", *pair)
    expanded = partial.drop(*SELECTION_IDS).join(reached, "seq", "left").select(
        "seq", "selg_id", "sel_id", "action", "change_time", "vals",
        F.col("selg_id").isNotNull().alias("matched"))
    return full.select("seq", *pair, "action", "change_time", "vals",
                       F.lit(True).alias("matched")).unionByName(expanded)


def selection_history(accepted: DataFrame) -> DataFrame:
    return fold_versions(_selection_inputs(accepted), SELECTION_MEMBER, SELECTION_SPEC)


def scd2_selections(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        stable_key("original_selg_id", "original_sel_id", "from_date").alias("dim_selections_id"),
        "original_selg_id", "original_sel_id", "from_date", "end_date", "selg_name", "sel_name",
        "sel_description")


# ---------------------------------------------------------- add-ons

EXTRA_SPEC = Spec(versioned=["name", "price", "allergenes"])


EXTRA_MEMBER = [("original_exitem_id", LONG)]


def _extra_changes(accepted: DataFrame) -> DataFrame:
    return (_for(accepted, "DIM_EXTRA_ITEMS").filter(_has_key("original_exitem_id"))
            .withColumn("original_exitem_id", _key_id("original_exitem_id")))


def extra_history(accepted: DataFrame) -> DataFrame:
    return fold_versions(_extra_changes(accepted), EXTRA_MEMBER, EXTRA_SPEC)


def scd2_extras(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        stable_key("original_exitem_id", "from_date").alias("dim_extra_items_id"),
        "original_exitem_id", "from_date", "end_date", "name",
        F.col("price").try_cast("decimal(3,2)").alias("price"),
        F.col("allergenes").try_cast("int").alias("allergenes"))


# --------------------------------------------------------- employees

EMPLOYEE_SPEC = Spec(versioned=["last_name", "first_name", "middle_names", "job_title"],
                     overwritten=["gender", "birthdate", "original_job_id"],
                     needs_versioned=True)


EMPLOYEE_MEMBER = [("original_emp_id", LONG)]


def _employee_changes(accepted: DataFrame) -> DataFrame:
    return (_for(accepted, "DIM_EMPLOYEES").filter(_has_key("original_emp_id"))
            .withColumn("original_emp_id", _key_id("original_emp_id")))


def employee_history(accepted: DataFrame) -> DataFrame:
    return fold_versions(_employee_changes(accepted), EMPLOYEE_MEMBER, EMPLOYEE_SPEC)


def scd4_employees(history: DataFrame) -> DataFrame:
    return _versions(history).select(
        F.col("original_emp_id").alias("dim_employees_id"), "original_emp_id", "from_date",
        "end_date", "last_name", "first_name", "middle_names", "job_title", "gender",
        parse_date("birthdate").alias("birthdate"),
        F.col("original_job_id").try_cast("bigint").alias("original_job_id"))


# ------------------------------------------------------ the whole set

ALL_DIMENSIONS = ("menus", "categories", "items", "custom_items", "selections", "extras",
                  "employees")


@dataclass
class Histories:
    """Raw fold outputs (versions and events) of the versioned dimensions that were built."""

    menus: DataFrame | None = None
    categories: DataFrame | None = None
    items: DataFrame | None = None
    custom_items: DataFrame | None = None
    selections: DataFrame | None = None
    extras: DataFrame | None = None
    employees: DataFrame | None = None
    resolve: Callable[[], DataFrame] | None = None

    @property
    def resolved(self) -> DataFrame:
        """Parent resolution of catalog changes (built on first use)."""
        return self.resolve()


def build_histories(accepted: DataFrame, dims: tuple[str, ...] = ALL_DIMENSIONS
                    ) -> Histories:
    """The histories of ``dims`` (categories bring menus along) in up to three passes.

    Pass 1 folds the independent dimensions together with the first passes of
    menus and options (fully keyed changes only). Pass 2 refolds menus and
    options with the partial-key changes expanded to the members live in pass 1.
    Pass 3 folds categories, whose changes need to know which menus are open when they are applied.
    Dimensions that are not asked for are not folded at all. Each pass is written
    to the shared folder, as one report reads the histories several times.
    """
    want = set(dims) | ({"menus"} if "categories" in dims else set())
    accepted = written(accepted, "accepted-changes")
    by_menu, by_type = _menu_changes(accepted)
    full, _ = _selection_changes(accepted)
    builders = {
        "menus": lambda: FoldInput(by_menu, MENU_MEMBER, MENU_SPEC),
        "selections": lambda: FoldInput(full, SELECTION_MEMBER, SELECTION_SPEC),
        "items": lambda: FoldInput(_item_changes(accepted, "PROD_ITEMS"), ITEM_MEMBER,
                                   ITEM_SPEC),
        "custom_items": lambda: FoldInput(_item_changes(accepted, "PROD_CUSTOM_ITEMS"),
                                          ITEM_MEMBER, CUSTOM_ITEM_SPEC),
        "extras": lambda: FoldInput(_extra_changes(accepted), EXTRA_MEMBER, EXTRA_SPEC),
        "employees": lambda: FoldInput(_employee_changes(accepted), EMPLOYEE_MEMBER,
                                       EMPLOYEE_SPEC),
    }
    first = fold_together({d: b() for d, b in builders.items() if d in want}, write=True)
    out = Histories(**{d: first[d] for d in ("items", "custom_items", "extras", "employees")
                       if d in want})
    second_inputs = {}
    if "menus" in want:
        second_inputs["menus"] = FoldInput(_menus_reached(by_menu, by_type, first["menus"]),
                                           MENU_MEMBER, MENU_SPEC)
    if "selections" in want:
        second_inputs["selections"] = FoldInput(_selection_inputs(accepted, first["selections"]),
                                                SELECTION_MEMBER, SELECTION_SPEC)
    if second_inputs:
        second = fold_together(second_inputs, write=True)
        out.menus = second.get("menus")
        out.selections = second.get("selections")
    if "categories" in want:
        out.categories = written(category_history(accepted, out.menus), "category-history")
        menus, categories = out.menus, out.categories
        out.resolve = lambda: resolve_parent_keys(accepted, menus, categories)
    return out


def _price2(c: str) -> Column:
    return F.col(c).try_cast("decimal(10,2)").cast("string")


# (target, history, member text, member key columns) for the event reports.
def _members(h: Histories) -> list[tuple[str, DataFrame, Column, list[str]]]:
    return [
        ("DIM_EXTRA_ITEMS", h.extras, F.col("original_exitem_id").cast("string"),
         ["original_exitem_id"]),
        ("DIM_SELECTIONS", h.selections, F.concat_ws("|", F.col("original_selg_id").cast(
            "string"), F.col("original_sel_id").cast("string")),
         ["original_selg_id", "original_sel_id"]),
        ("PROD_CUSTOM_ITEMS", h.custom_items, F.col("original_item_id").cast("string"),
         ["original_item_id"]),
        ("PROD_MENUS", h.menus, F.col("original_menu_id").cast("string"),
         ["original_menu_id"]),
        ("PROD_CATEGORIES", h.categories, F.col("original_cat_id").cast("string"),
         ["original_cat_id"]),
        ("DIM_EMPLOYEES", h.employees, F.col("original_emp_id").cast("string"),
         ["original_emp_id"]),
        ("PROD_ITEMS", h.items, F.concat_ws("|", F.col("original_item_id").cast("string"),
                                            _price2("price")),
         ["original_item_id", "member_seq"]),
    ]


def close_deleted_versions(h: Histories) -> DataFrame:
    """Members closed by accepted deletions, with the closing time."""
    parts = [hist.filter(F.col("event") == EVENT_DELETE).select(
        F.lit(target).alias("target"), member.alias("member"), "seq", "end_date")
        for target, hist, member, _ in _members(h)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def splice_late_versions(h: Histories) -> DataFrame:
    """Versions opened by back-dated changes, with the version they cut short."""
    parts = [hist.filter(F.col("event") == EVENT_SPLICE).select(
        F.lit(target).alias("target"), member.alias("member"), "seq", "from_date", "end_date",
        F.col("cut_start").alias("cut_version_start"))
        for target, hist, member, _ in _members(h)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backdate_history(h: Histories, start: str = DEFAULT_BACKDATE) -> DataFrame:
    """Members whose first version starts after ``start`` and moves back to it."""
    at = ts_literal(start)
    parts = []
    for target, hist, member, key_cols in _members(h):
        v = _versions(hist)
        first = (v.groupBy(*key_cols).agg(F.min_by(F.struct(*v.columns), "from_date").alias("f"))
                 .select("f.*"))
        parts.append(first.filter(F.col("from_date") > at).select(
            F.lit(target).alias("target"), member.alias("member"),
            F.col("from_date").alias("old_from_date"), at.alias("new_from_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_backdate(versions: DataFrame, key_cols: list[str],
                   start: str = DEFAULT_BACKDATE) -> DataFrame:
    """Move each member's earliest version start back to ``start``; keys stay."""
    first = versions.groupBy(*key_cols).agg(F.min("from_date").alias("_first"))
    at = ts_literal(start)
    return (versions.join(first, key_cols)
            .withColumn("from_date", F.when((F.col("from_date") == F.col("_first"))
                                            & (F.col("from_date") > at), at)
                        .otherwise(F.col("from_date")))
            .drop("_first"))


def check_version_changes(accepted: DataFrame, h: Histories) -> DataFrame:
    """UPDATEs that alter an id of their key (-20000) or reuse a version start (-20011).

    An item may change its price and a menu its type, so these are no alterations.
    """
    updates = accepted.filter(F.col("action") == "UPDATE")
    key_change = F.exists(
        F.map_entries("key"),
        lambda e: e["key"].startswith("original_") & (e["key"] != "original_mt_id")
        & F.map_contains_key("vals", e["key"]) & ~F.coalesce(
            F.element_at("vals", e["key"]).try_cast("decimal(38,10)")
            == e["value"].try_cast("decimal(38,10)"), F.lit(False)))
    k20000 = updates.filter(key_change).select("seq", "target", F.lit(-20000).alias("code"))
    sel = h.selections.filter(F.col("event") == EVENT_APPLIED)
    cus = h.custom_items.filter(F.col("event") == EVENT_APPLIED)
    expanded = expand_partial_keys(accepted, h.selections).filter("matched").select(
        "seq", F.col("selg_id").alias("original_selg_id"),
        F.col("sel_id").alias("original_sel_id"), "change_time")

    def same_instant(changes: DataFrame, applied: DataFrame, members: list[str],
                     target: str) -> DataFrame:
        a = applied.select(*members, F.col("seq").alias("a_seq"),
                           F.col("from_date").alias("a_from"))
        return (changes.join(a, members)
                .filter((F.col("a_seq") < F.col("seq")) & (F.col("a_from") == F.col("change_time")))
                .select("seq", F.lit(target).alias("target"), F.lit(-20011).alias("code"))
                .distinct())

    sel_updates = expanded.join(updates.filter(F.col("target") == "DIM_SELECTIONS")
                                .select("seq"), "seq", "left_semi")
    cus_updates = (updates.filter(F.col("target") == "PROD_CUSTOM_ITEMS")
                   .select("seq", _key_id("original_item_id").alias("original_item_id"),
                           "change_time"))
    k20011 = same_instant(sel_updates, sel, ["original_selg_id", "original_sel_id"],
                          "DIM_SELECTIONS").unionByName(
        same_instant(cus_updates, cus, ["original_item_id"], "PROD_CUSTOM_ITEMS"))
    return k20000.unionByName(k20011)


def apply_change_batch(accepted: DataFrame, h: Histories) -> DataFrame:
    """The outcome of every accepted change of a mixed batch, per target dimension.

    The eight targets are applied in dependency order (menus, categories, then
    items and components; the others are independent) and each change is
    isolated: ``applied`` when it opened, replaced or closed a version,
    ``ignored`` when the rules skip it (no version in force, duplicate insert,
    nothing changed, parent menu not in force), ``kept`` for customer
    deletions, which never remove a customer. ``parent_resolved`` is false for
    catalog changes whose named category or menu is not in force.
    """
    effects = [hist.filter(F.col("event").isin(EVENT_APPLIED, EVENT_DELETE)).select("seq")
               for _, hist, _, _ in _members(h)]
    done = effects[0]
    for e in effects[1:]:
        done = done.unionByName(e)
    done = done.distinct().withColumn("effect", F.lit(True))
    cust = _for(accepted, "DIM_CUSTOMERS").withColumn(
        "pid", _key_id("original_pers_id"))
    first = (cust.filter(F.col("action") == "INSERT").groupBy("pid")
             .agg(F.min("seq").alias("first_insert")))
    cust_outcome = (cust.join(first, "pid", "left").select(
        "seq", F.when(F.col("action") == "DELETE", "kept")
        .when(F.col("first_insert").isNotNull() & (F.col("seq") >= F.col("first_insert")),
              "applied").otherwise("ignored").alias("cust_outcome")))
    unresolved = h.resolved.filter(~F.col("cat_resolved") | ~F.col("menu_resolved")).select(
        "seq", F.lit(False).alias("resolved_flag"))
    out = (accepted.join(done, "seq", "left").join(cust_outcome, "seq", "left")
           .join(unresolved, "seq", "left"))
    outcome = F.coalesce(F.col("cust_outcome"),
                         F.when(F.col("effect"), "applied").otherwise("ignored"))
    return out.select("seq", "file_name", "line_no", "target", "action", "change_time",
                      outcome.alias("outcome"),
                      F.coalesce("resolved_flag", F.lit(True)).alias("parent_resolved"))


def repoint_detail_facts(details: DataFrame, h: Histories) -> DataFrame:
    """Detail facts that back-dated option or component changes move to a new version.

    ``details`` carries ``sold_at``. A detail sold inside a spliced interval
    ``[from_date, end_date)`` of its member moves from the version that was cut
    short (``old_version_from``) to the version the late change opened.
    """
    sel = (h.selections.filter(F.col("event") == EVENT_SPLICE)
           .select(F.lit("selection").alias("kind"), F.col("original_selg_id").alias("selg_id"),
                   F.col("original_sel_id").alias("sel_id"),
                   F.lit(None).cast("bigint").alias("custom_item_id"), "seq", "from_date",
                   "end_date", "cut_start"))
    comp = (h.custom_items.filter(F.col("event") == EVENT_SPLICE)
            .select(F.lit("component").alias("kind"), F.lit(None).cast("bigint").alias("selg_id"),
                    F.lit(None).cast("bigint").alias("sel_id"),
                    F.col("original_item_id").alias("custom_item_id"), "seq", "from_date",
                    "end_date", "cut_start"))
    splices = sel.unionByName(comp).select(
        F.col("kind").alias("s_kind"), F.col("selg_id").alias("s_selg"),
        F.col("sel_id").alias("s_sel"), F.col("custom_item_id").alias("s_item"),
        F.col("seq").alias("change_seq"), F.col("from_date").alias("s_from"),
        F.col("end_date").alias("s_end"), F.col("cut_start").alias("old_version_from"))
    member = ((F.col("kind") == F.col("s_kind")) & F.col("selg_id").eqNullSafe(F.col("s_selg"))
              & F.col("sel_id").eqNullSafe(F.col("s_sel"))
              & F.col("custom_item_id").eqNullSafe(F.col("s_item")))
    inside = (F.col("s_from") <= F.col("sold_at")) & (F.col("sold_at") < F.col("s_end"))
    return (details.join(splices, member & inside)
            .select("session_guid", "order_time", "line_key", "kind", "position", "change_seq",
                    "old_version_from", F.col("s_from").alias("new_version_from")))


def at_instant(versions: DataFrame, at: str = DEFAULT_AT) -> DataFrame:
    """Versions in force at ``at`` (half-open validity)."""
    t = ts_literal(at)
    return versions.filter((F.col("from_date") <= t) & (t < F.col("end_date")))


# ------------------------------------------------------- query entry points

def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_change_files(Tables(spark, data_dir).change_feed)


def _histories(spark: SparkSession, data_dir: str) -> Histories:
    return build_histories(_accepted(spark, data_dir))


def scd4_menus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd4_menus(menu_history(_accepted(spark, data_dir)))


def scd4_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _accepted(spark, data_dir)
    return scd4_categories(category_history(acc, menu_history(acc)))


def scd4_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd4_items(item_history(_accepted(spark, data_dir)))


def scd2_custom_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2_custom_items(custom_item_history(_accepted(spark, data_dir)))


def scd2_selections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2_selections(selection_history(_accepted(spark, data_dir)))


def scd2_extras_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd2_extras(extra_history(_accepted(spark, data_dir)))


def scd4_employees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scd4_employees(employee_history(_accepted(spark, data_dir)))


def expand_partial_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_partial_keys(_accepted(spark, data_dir))


def resolve_parent_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _histories(spark, data_dir).resolved


def close_deleted_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_deleted_versions(_histories(spark, data_dir))


def splice_late_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return splice_late_versions(_histories(spark, data_dir))


def backdate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return backdate_history(_histories(spark, data_dir))


def check_version_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _accepted(spark, data_dir)
    return check_version_changes(acc, build_histories(acc))


def apply_change_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _accepted(spark, data_dir)
    return apply_change_batch(acc, build_histories(acc))


def current_items_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd4_items_job(spark, data_dir)).drop("subtitle", "description")


def current_categories_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd4_categories_job(spark, data_dir))


def current_menus_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd4_menus_job(spark, data_dir))


def current_custom_items_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd2_custom_items_job(spark, data_dir)).drop("subtitle", "description")


def current_employees_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd4_employees_job(spark, data_dir))


def current_extras_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd2_extras_job(spark, data_dir))


def current_selections_at_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return at_instant(scd2_selections_job(spark, data_dir))
