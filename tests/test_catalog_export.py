import json
import os

import pytest

from tavola.plans import catalog_export as ce
from tavola.sources.tables import Tables
from tests.compare import assert_same

CASES = [
    (ce.catalog_meta_job, ce.CATALOG_META_SQL),
    (ce.catalog_selection_groups_job, ce.CATALOG_SELECTION_GROUPS_SQL),
    (ce.catalog_item_definitions_job, ce.CATALOG_ITEM_DEFINITIONS_SQL),
    (ce.catalog_category_definitions_job, ce.CATALOG_CATEGORY_DEFINITIONS_SQL),
    (ce.catalog_menu_definitions_job, ce.CATALOG_MENU_DEFINITIONS_SQL),
    (ce.catalog_menu_contents_job, ce.CATALOG_MENU_CONTENTS_SQL),
    (ce.catalog_category_items_job, ce.CATALOG_CATEGORY_ITEMS_SQL),
    (ce.catalog_item_selection_groups_job, ce.CATALOG_ITEM_SELECTION_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sections_match_sql(spark, data_root, job, sql, folder):
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def test_document_round_trip(spark, sf001):
    rows = ce.export_catalog_job(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 9))
    assert [r.type for r in rows] == ce.SECTION_TYPES
    meta = json.loads(rows[0].json)
    assert meta == {"type": "META-INFO", "version": "2025.1", "acceptedLanguages": ["en"],
                    "standardLanguage": "en", "creationDate": "2025-01-01 00:00:00"}
    items = json.loads(rows[2].json)
    assert items["type"] == "ItemDefinitions"
    t = Tables(spark, sf001)
    assert len(items["contents"]) == rows[2].entries == t.catalog_items.count()
    ids = [e["id"] for e in items["contents"]]
    assert ids == sorted(ids)
    # Items without prices carry no "prices" field at all.
    no_price = [e for e in items["contents"] if "prices" not in e]
    priced = t.item_prices.select("item_id").distinct().count()
    assert len(no_price) == len(ids) - priced
    cats = json.loads(rows[3].json)["contents"]
    for c in cats:
        assert ("weight" in c) == (c["type"] == "customizableCategory")


def test_write_catalog_single_file(spark, sf0001, tmp_path):
    out = str(tmp_path / "catalog")
    ce.write_catalog(ce.export_catalog_job(spark, sf0001), out)
    parts = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(parts) == 1
    doc = json.loads(open(os.path.join(out, parts[0]), encoding="utf-8").read())
    assert [s["type"] for s in doc] == ce.SECTION_TYPES
