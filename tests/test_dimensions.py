"""Version histories on small hand-built change feeds."""

import datetime as dt

from tavola.plans import changes, dimensions as dm
from tavola.sources.tables import SCHEMAS

OPEN = dt.datetime(2999, 12, 31)


def _env(action, target, key, vals, ts, seq):
    import json
    body = {"action": action, "targetDimension": target, "primaryKey": key}
    if vals is not None:
        body["values"] = vals
    body.update({"timestamp": ts, "seq": seq})
    return json.dumps(body)


def _accepted(spark, envelopes):
    feed = spark.createDataFrame([("f", i + 1, b) for i, b in enumerate(envelopes)],
                                 SCHEMAS["change_feed"])
    return changes.load_change_files(feed)


def test_menu_versions_half_open_one_key(spark):
    acc = _accepted(spark, [
        _env("INSERT", "PROD_MENUS", {"original_menu_id": "1", "original_mt_id": "1"},
             {"menu_name": "Lunch", "mt_name": "A la carte"}, "2024.01.01 00:00:00", 1),
        _env("UPDATE", "PROD_MENUS", {"original_menu_id": "1"}, {"menu_name": "Noon"},
             "2024.02.01 00:00:00", 2),
        _env("UPDATE", "PROD_MENUS", {"original_menu_id": "1"}, {"menu_description": ""},
             "2024.03.01 00:00:00", 3),
    ])
    rows = sorted(dm.scd4_menus(dm.menu_history(acc)).collect(), key=lambda r: r.from_date)
    assert [(r.from_date, r.end_date) for r in rows] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)),
        (dt.datetime(2024, 3, 1), OPEN)]
    assert {r.prod_menus_id for r in rows} == {1}
    assert [r.menu_name for r in rows] == ["Lunch", "Noon", "Noon"]
    assert all(r.original_mt_id == 1 and r.mt_name == "A la carte" for r in rows)


def test_price_variants_keep_their_key(spark):
    item = {"original_item_id": "7"}
    acc = _accepted(spark, [
        _env("INSERT", "PROD_ITEMS", {**item, "price": "10"}, {"name": "Soup", "price": "10"},
             "2024.01.01 00:00:00", 1),
        _env("INSERT", "PROD_ITEMS", {**item, "price": "18"}, {"name": "Soup", "price": "18"},
             "2024.01.01 00:00:00", 2),
        _env("UPDATE", "PROD_ITEMS", {**item, "price": "10"}, {"price": "12"},
             "2024.02.01 00:00:00", 3),
        _env("UPDATE", "PROD_ITEMS", {**item, "price": "12"}, {"price": "15"},
             "2024.03.01 00:00:00", 4),
        _env("UPDATE", "PROD_ITEMS", item, {"name": "Broth"}, "2024.04.01 00:00:00", 5),
        _env("UPDATE", "PROD_ITEMS", item, {"name": "Broth"}, "2024.05.01 00:00:00", 6),
    ])
    rows = dm.scd4_items(dm.item_history(acc)).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.prod_items_id, []).append(r)
    sizes = sorted(len(v) for v in by_key.values())
    assert sizes == [2, 4]
    four = sorted(max(by_key.values(), key=len), key=lambda r: r.from_date)
    assert [str(r.price) for r in four] == ["10.00", "12.00", "15.00", "15.00"]
    assert four[-1].name == "Broth" and four[-1].end_date == OPEN


def test_delete_closes_extra_and_keeps_customer(spark):
    acc = _accepted(spark, [
        _env("INSERT", "DIM_EXTRA_ITEMS", {"original_exitem_id": "3"},
             {"name": "Extra cheese", "price": "0.50", "allergenes": "1"},
             "2024.01.01 00:00:00", 1),
        _env("DELETE", "DIM_EXTRA_ITEMS", {"original_exitem_id": "3"}, None,
             "2024.02.01 10:00:00", 2),
        _env("INSERT", "DIM_CUSTOMERS", {"original_pers_id": "5"},
             {"last_name": "Lund", "first_name": "Ada"}, "2024.01.01 00:00:00", 3),
        _env("DELETE", "DIM_CUSTOMERS", {"original_pers_id": "5"}, None,
             "2024.02.01 00:00:00", 4),
    ])
    extras = dm.scd2_extras(dm.extra_history(acc)).collect()
    assert [(r.from_date, r.end_date) for r in extras] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1, 10))]
    assert str(extras[0].price) == "0.50"
    cust = changes.scd1_customers(acc).collect()
    assert [(r.original_pers_id, r.last_name) for r in cust] == [(5, "Lund")]
    closed = dm.close_deleted_versions(dm.build_histories(acc)).collect()
    assert [(r.target, r.member, r.seq) for r in closed] == [("DIM_EXTRA_ITEMS", "3", 2)]


def test_late_change_splices_and_keeps_later_values(spark):
    key = {"original_selg_id": "1", "original_sel_id": "2"}
    acc = _accepted(spark, [
        _env("INSERT", "DIM_SELECTIONS", key, {"selg_name": "Side", "sel_name": "Rice"},
             "2024.01.01 00:00:00", 1),
        _env("UPDATE", "DIM_SELECTIONS", key, {"sel_name": "Fries"}, "2024.03.01 00:00:00", 2),
        _env("UPDATE", "DIM_SELECTIONS", key, {"sel_description": "late"},
             "2024.02.01 00:00:00", 3),
    ])
    h = dm.build_histories(acc)
    rows = sorted(dm.scd2_selections(h.selections).collect(), key=lambda r: r.from_date)
    assert [(r.from_date, r.end_date, r.sel_name, r.sel_description) for r in rows] == [
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), "Rice", None),
        (dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), "Rice", "late"),
        (dt.datetime(2024, 3, 1), OPEN, "Fries", None)]
    spliced = dm.splice_late_versions(h).collect()
    assert [(r.member, r.seq, r.from_date, r.end_date, r.cut_version_start) for r in spliced] == [
        ("1|2", 3, dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 1, 1))]


def test_group_rename_reaches_live_options_only(spark):
    def ins(sel, ts, seq):
        return _env("INSERT", "DIM_SELECTIONS",
                    {"original_selg_id": "4", "original_sel_id": str(sel)},
                    {"selg_name": "Sauce", "sel_name": f"S{sel}"}, ts, seq)
    acc = _accepted(spark, [
        ins(1, "2024.01.01 00:00:00", 1), ins(2, "2024.01.01 00:00:00", 2),
        ins(3, "2024.01.01 00:00:00", 3),
        _env("UPDATE", "DIM_SELECTIONS", {"original_selg_id": "4"}, {"selg_name": "Dip"},
             "2024.02.01 00:00:00", 4),
        ins(5, "2024.03.01 00:00:00", 5),
    ])
    rows = dm.scd2_selections(dm.selection_history(acc)).collect()
    closed = [r for r in rows if r.end_date == dt.datetime(2024, 2, 1)]
    opened = [r for r in rows if r.from_date == dt.datetime(2024, 2, 1)]
    assert len(closed) == 3 and len(opened) == 3
    assert all(r.selg_name == "Dip" for r in opened)
    late = [r for r in rows if r.original_sel_id == 5]
    assert [r.selg_name for r in late] == ["Sauce"]
    exp = dm.expand_partial_keys(acc).filter("seq = 4").collect()
    assert sorted(r.sel_id for r in exp) == [1, 2, 3] and all(r.matched for r in exp)


def test_ignored_changes(spark):
    key = {"original_exitem_id": "9"}
    acc = _accepted(spark, [
        _env("UPDATE", "DIM_EXTRA_ITEMS", key, {"name": "early"}, "2024.01.01 00:00:00", 1),
        _env("INSERT", "DIM_EXTRA_ITEMS", key, {"name": "a", "price": "1.00"},
             "2024.02.01 00:00:00", 2),
        _env("INSERT", "DIM_EXTRA_ITEMS", key, {"name": "b"}, "2024.03.01 00:00:00", 3),
        _env("UPDATE", "DIM_EXTRA_ITEMS", key, {"name": "c"}, "2024.02.01 00:00:00", 4),
    ])
    rows = dm.scd2_extras(dm.extra_history(acc)).collect()
    assert [(r.from_date, r.end_date, r.name) for r in rows] == [
        (dt.datetime(2024, 2, 1), OPEN, "c")]


def test_late_change_repoints_only_details_inside_the_splice(spark):
    key = {"original_selg_id": "1", "original_sel_id": "2"}
    acc = _accepted(spark, [
        _env("INSERT", "DIM_SELECTIONS", key, {"selg_name": "Side", "sel_name": "Rice"},
             "2024.01.01 00:00:00", 1),
        _env("UPDATE", "DIM_SELECTIONS", key, {"sel_name": "Fries"}, "2024.03.01 00:00:00", 2),
        _env("UPDATE", "DIM_SELECTIONS", key, {"sel_name": "Wedges"}, "2024.02.01 00:00:00", 3),
    ])
    h = dm.build_histories(acc)
    details = spark.createDataFrame(
        [("S", "2024-01-15 12:00:00", "0", "selection", 1, 1, 2, None,
          dt.datetime(2024, 1, 15, 12)),
         ("S", "2024-02-15 12:00:00", "0", "selection", 1, 1, 2, None,
          dt.datetime(2024, 2, 15, 12))],
        "session_guid string, order_time string, line_key string, kind string, position int, "
        "selg_id bigint, sel_id bigint, custom_item_id bigint, sold_at timestamp_ntz")
    moved = dm.repoint_detail_facts(details, h).collect()
    assert [(r.order_time, r.old_version_from, r.new_version_from) for r in moved] == [
        ("2024-02-15 12:00:00", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))]
    versions = dm.scd2_selections(h.selections).collect()
    assert len(versions) == 3


def test_combined_folds_equal_single_folds(spark, sf001):
    from tavola.sources.tables import Tables
    acc = changes.load_change_files(Tables(spark, sf001).change_feed)
    h = dm.build_histories(acc)
    pairs = [
        (dm.scd4_menus(h.menus), dm.scd4_menus(dm.menu_history(acc))),
        (dm.scd4_items(h.items), dm.scd4_items(dm.item_history(acc))),
        (dm.scd2_custom_items(h.custom_items), dm.scd2_custom_items(dm.custom_item_history(acc))),
        (dm.scd2_selections(h.selections), dm.scd2_selections(dm.selection_history(acc))),
        (dm.scd2_extras(h.extras), dm.scd2_extras(dm.extra_history(acc))),
        (dm.scd4_employees(h.employees), dm.scd4_employees(dm.employee_history(acc))),
    ]
    for combined, single in pairs:
        assert combined.count() == single.count() > 0
        assert combined.exceptAll(single).count() == 0


def test_history_laws_on_sample_feed(spark, sf001):
    """Versions never overlap, at most one is open, and every closure is visible."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tavola.sources.tables import Tables
    acc = changes.load_change_files(Tables(spark, sf001).change_feed)
    h = dm.build_histories(acc)
    for target, hist, member, keys in dm._members(h):
        v = hist.filter(F.col("event") == "version").withColumn("member", member)
        w = Window.partitionBy(*keys).orderBy("from_date")
        overlaps = (v.withColumn("next_from", F.lead("from_date").over(w))
                    .filter(F.col("next_from").isNotNull()
                            & (F.col("end_date") > F.col("next_from"))))
        assert overlaps.count() == 0, target
        assert v.filter(F.col("from_date") >= F.col("end_date")).count() == 0, target
        open_ = v.filter(F.col("end_date") == OPEN).groupBy(*keys).count()
        assert open_.filter("count > 1").count() == 0, target
    closed = dm.close_deleted_versions(h)
    ends = None
    for target, hist, member, keys in dm._members(h):
        part = hist.filter(F.col("event") == "version").select(
            F.lit(target).alias("target"), member.alias("member"), "end_date")
        ends = part if ends is None else ends.unionByName(part)
    missing = closed.join(ends, ["target", "member", "end_date"], "left_anti")
    assert missing.count() == 0


def test_back_dated_price_variant_ends_where_the_next_one_at_its_price_starts(spark):
    def insert(price, ts, seq):
        return _env("INSERT", "PROD_ITEMS", {"original_item_id": "7", "price": price},
                    {"name": f"Soup {seq}", "price": price}, ts, seq)
    acc = _accepted(spark, [insert("10", "2024.03.01 00:00:00", 1),
                            insert("10", "2024.01.01 00:00:00", 2),
                            insert("12", "2024.02.01 00:00:00", 3)])
    rows = sorted(dm.scd4_items(dm.item_history(acc)).collect(), key=lambda r: r.from_date)
    assert [(r.name, r.from_date, r.end_date) for r in rows] == [
        ("Soup 2", dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
        ("Soup 3", dt.datetime(2024, 2, 1), OPEN),
        ("Soup 1", dt.datetime(2024, 3, 1), OPEN)]
    assert len({r.prod_items_id for r in rows}) == 3


def test_deletion_at_the_start_of_the_only_version_closes_nothing(spark):
    gone, ended = {"original_exitem_id": "1"}, {"original_exitem_id": "2"}
    acc = _accepted(spark, [
        _env("INSERT", "DIM_EXTRA_ITEMS", gone, {"name": "a"}, "2024.01.01 00:00:00", 1),
        _env("DELETE", "DIM_EXTRA_ITEMS", gone, None, "2024.01.01 00:00:00", 2),
        _env("INSERT", "DIM_EXTRA_ITEMS", ended, {"name": "b"}, "2024.01.01 00:00:00", 3),
        _env("UPDATE", "DIM_EXTRA_ITEMS", ended, {"name": "c"}, "2024.02.01 00:00:00", 4),
        _env("DELETE", "DIM_EXTRA_ITEMS", ended, None, "2024.02.01 00:00:00", 5),
    ])
    h = dm.build_histories(acc)
    assert [(r.member, r.seq) for r in dm.close_deleted_versions(h).collect()] == [("2", 5)]
    assert [r.name for r in dm.scd2_extras(h.extras).collect()] == ["b"]
    outcomes = {r.seq: r.outcome for r in dm.apply_change_batch(acc, h).collect()}
    assert outcomes == dict.fromkeys(range(1, 6), "applied")


def test_partly_keyed_changes_reach_no_pair_that_one_of_them_closed(spark):
    def pair(sel, seq):
        return _env("INSERT", "DIM_SELECTIONS",
                    {"original_selg_id": "4", "original_sel_id": str(sel)},
                    {"selg_name": "Sauce", "sel_name": f"S{sel}"}, "2024.01.01 00:00:00", seq)
    acc = _accepted(spark, [
        pair(1, 1), pair(2, 2),
        _env("DELETE", "DIM_SELECTIONS", {"original_sel_id": "1"}, None, "2024.02.01 00:00:00", 3),
        _env("UPDATE", "DIM_SELECTIONS", {"original_selg_id": "4"}, {"selg_name": "Dip"},
             "2024.03.01 00:00:00", 4),
        _env("UPDATE", "DIM_SELECTIONS", {"original_sel_id": "1"}, {"sel_name": "x"},
             "2024.04.01 00:00:00", 5),
    ])
    rows = dm.expand_partial_keys(acc).filter("seq > 2").collect()
    assert sorted((r.seq, r.selg_id, r.sel_id, r.matched) for r in rows) == [
        (3, 4, 1, True), (4, 4, 2, True), (5, None, None, False)]


def test_employee_details_without_a_version_count_as_applied(spark):
    key = {"original_emp_id": "1"}
    acc = _accepted(spark, [
        _env("INSERT", "DIM_EMPLOYEES", key, {"last_name": "Lund", "job_title": "Cook"},
             "2024.01.01 00:00:00", 1),
        _env("UPDATE", "DIM_EMPLOYEES", key, {"gender": "F"}, "2024.02.01 00:00:00", 2),
        _env("UPDATE", "DIM_EMPLOYEES", {"original_emp_id": "2"}, {"gender": "F"},
             "2024.02.01 00:00:00", 3),
    ])
    h = dm.build_histories(acc)
    assert [(r.last_name, r.gender) for r in dm.scd4_employees(h.employees).collect()] == [("Lund", "F")]
    outcomes = {r.seq: r.outcome for r in dm.apply_change_batch(acc, h).collect()}
    assert outcomes == {1: "applied", 2: "applied", 3: "ignored"}


def test_only_changed_ids_and_reused_starts_are_flagged(spark):
    item, part = {"original_item_id": "7", "price": "10"}, {"original_item_id": "8"}
    acc = _accepted(spark, [
        _env("INSERT", "PROD_ITEMS", item, {"name": "Soup", "price": "10"}, "2024.01.01 00:00:00", 1),
        _env("UPDATE", "PROD_ITEMS", item, {"price": "12"}, "2024.02.01 00:00:00", 2),
        _env("UPDATE", "PROD_ITEMS", item, {"original_item_id": "9"}, "2024.03.01 00:00:00", 3),
        _env("INSERT", "PROD_CUSTOM_ITEMS", part, {"name": "Rice"}, "2024.01.01 00:00:00", 4),
        _env("UPDATE", "PROD_CUSTOM_ITEMS", part, {"name": "Bread"}, "2024.01.01 00:00:00", 5),
        _env("UPDATE", "PROD_CUSTOM_ITEMS", part, {"name": "Fries"}, "2024.02.01 00:00:00", 6),
    ])
    flagged = dm.check_version_changes(acc, dm.build_histories(acc)).collect()
    assert sorted((r.seq, r.target, r.code) for r in flagged) == [
        (3, "PROD_ITEMS", -20000), (5, "PROD_CUSTOM_ITEMS", -20011)]


def _menu(action, menu, ts, seq):
    return _env(action, "PROD_MENUS", {"original_menu_id": str(menu)},
                None if action == "DELETE" else {"menu_name": f"M{menu}"}, ts, seq)


def _category(action, cat, vals, ts, seq):
    return _env(action, "PROD_CATEGORIES", {"original_cat_id": str(cat)}, vals, ts, seq)


def test_categories_follow_menus_in_the_order_of_application(spark):
    """A category stamped before its menu counts; one applied while the menu is deleted does not."""
    acc = _accepted(spark, [
        _category("INSERT", 10, {"name": "too soon", "original_menu_id": "1"}, "2024.03.01 00:00:00", 1),
        _menu("INSERT", 1, "2024.02.01 00:00:00", 2),
        _category("INSERT", 11, {"name": "Soups", "original_menu_id": "1"}, "2024.01.01 00:00:00", 3),
        _menu("DELETE", 1, "2024.06.01 00:00:00", 4),
        _category("UPDATE", 11, {"name": "Stews"}, "2024.02.15 00:00:00", 5),
        _category("INSERT", 12, {"name": "gone", "original_menu_id": "1"}, "2024.02.15 00:00:00", 6),
        _menu("INSERT", 1, "2024.07.01 00:00:00", 7),
        _category("UPDATE", 11, {"name": "Broths"}, "2024.02.20 00:00:00", 8),
        _category("INSERT", 13, {"name": "no menu"}, "2024.02.20 00:00:00", 9),
    ])
    h = dm.build_histories(acc)
    rows = sorted(dm.scd4_categories(h.categories).collect(), key=lambda r: (r.original_cat_id, r.from_date))
    assert [(r.original_cat_id, r.name, r.from_date, r.end_date) for r in rows] == [
        (11, "Soups", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 20)),
        (11, "Broths", dt.datetime(2024, 2, 20), OPEN),
        (13, "no menu", dt.datetime(2024, 2, 20), OPEN)]
    assert {r.seq: r.menu_resolved for r in h.resolved.collect()} == {1: False, 3: True, 6: False}


def test_items_may_name_parents_that_have_ended_but_none_that_come_later(spark):
    def item(vals, seq):
        return _env("INSERT", "PROD_ITEMS", {"original_item_id": str(seq), "price": "5"},
                    {"name": "x", **vals}, "2024.01.01 00:00:00", seq)
    both = {"original_cat_id": "10", "original_menu_id": "1"}
    acc = _accepted(spark, [
        item(both, 1), _menu("INSERT", 1, "2024.02.01 00:00:00", 2), item(both, 3),
        _category("INSERT", 10, {"name": "Soups", "original_menu_id": "1"}, "2024.02.01 00:00:00", 4),
        _category("DELETE", 10, None, "2024.03.01 00:00:00", 5), _menu("DELETE", 1, "2024.03.01 00:00:00", 6),
        item(both, 7), item({"original_cat_id": "-1", "original_menu_id": ""}, 8), item({}, 9),
    ])
    rows = dm.build_histories(acc).resolved.collect()
    assert sorted((r.seq, r.cat_resolved, r.menu_resolved) for r in rows) == [
        (1, False, False), (3, False, True), (4, True, True), (7, True, True), (8, True, True)]
    bad = dm.unresolved_changes(acc, dm.build_histories(acc).resolved).collect()
    assert sorted(r.seq for r in bad) == [1, 3]


def _price_history(spark, envelopes):
    rows = dm.scd4_items(dm.item_history(_accepted(spark, envelopes))).collect()
    return sorted((str(r.price), r.from_date, r.end_date) for r in rows)


def test_one_change_cannot_move_two_variants_to_one_price(spark):
    item = {"original_item_id": "7"}
    assert _price_history(spark, [
        _env("INSERT", "PROD_ITEMS", {**item, "price": "10"}, {"name": "a"}, "2024.01.01 00:00:00", 1),
        _env("INSERT", "PROD_ITEMS", {**item, "price": "12"}, {"name": "a"}, "2024.01.01 00:00:00", 2),
        _env("UPDATE", "PROD_ITEMS", item, {"price": "15"}, "2024.02.01 00:00:00", 3),
    ]) == [("10.00", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
           ("12.00", dt.datetime(2024, 1, 1), OPEN),
           ("15.00", dt.datetime(2024, 2, 1), OPEN)]


def test_back_dated_price_ends_where_another_variant_takes_it(spark):
    item = {"original_item_id": "7"}
    assert _price_history(spark, [
        _env("INSERT", "PROD_ITEMS", {**item, "price": "10"}, {"name": "a"}, "2024.01.01 00:00:00", 1),
        _env("INSERT", "PROD_ITEMS", {**item, "price": "12"}, {"name": "a"}, "2024.05.01 00:00:00", 2),
        _env("UPDATE", "PROD_ITEMS", {**item, "price": "10"}, {"price": "12"}, "2024.02.01 00:00:00", 3),
    ]) == [("10.00", dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
           ("12.00", dt.datetime(2024, 2, 1), dt.datetime(2024, 5, 1)),
           ("12.00", dt.datetime(2024, 5, 1), OPEN)]
