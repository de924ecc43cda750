import pytest

from tavola.plans import catalog_views as cv
from tests.compare import assert_same

CASES = [
    (cv.menu_structure_job, cv.MENU_STRUCTURE_SQL),
    (cv.selection_listing_job, cv.SELECTION_LISTING_SQL),
    (cv.priced_items_job, cv.PRICED_ITEMS_SQL),
    (cv.weighted_items_job, cv.WEIGHTED_ITEMS_SQL),
    (cv.bundle_prices_job, cv.BUNDLE_PRICES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    import os
    d = os.path.join(data_root, folder)
    assert_same(job(spark, d), d, sql)


def test_price_text_is_eight_wide(spark, sf001):
    rows = cv.priced_items_job(spark, sf001).select("item_price").collect()
    assert rows and all(len(r.item_price) == 8 for r in rows)


def test_menu_structure_is_ordered(spark, sf001):
    rows = cv.menu_structure_job(spark, sf001).collect()
    keys = [(r.mt_id, r.menu_id) for r in rows]
    assert keys == sorted(keys)
