import pytest

from tablesync.plans import shelves
from tablesync.tables import read_feed
from tests.expected import assert_matches_sql


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_availability_matches_sql(spark, request, tables):
    base = request.getfixturevalue(tables)
    assert_matches_sql(shelves.availability_by_shop_day(spark, base), base, shelves.AVAILABILITY_SQL)


def test_each_listing_shop_gets_one_label_per_changed_price(spark, sf0001):
    feeds = [read_feed(spark, sf0001, name) for name in ("products", "product_feed", "assortment")]
    products, feed, assortment = ([row.asDict() for row in df.collect()] for df in feeds)
    prices = {}
    for row in sorted(feed, key=lambda r: (r["seq"], r["feed_id"])):
        if row["op"] in "IU" and row["plu"] is not None and row["list_price"]:
            prices[row["plu"]] = row["list_price"]
    expected = set()
    for p in products:
        new = prices.get(p["plu"], p["list_price"])
        text = f"{p['product_name'].strip()} {new}/{p['unit']}"
        shops = {a["shop_id"] for a in assortment if a["plu"] == p["plu"] and a["out_date"] is None}
        expected |= {(shop, p["plu"], p["list_price"], new, text) for shop in shops if new != p["list_price"]}
    labels = shelves.price_labels_insert(spark, sf0001)
    assert expected and sorted(map(tuple, labels.collect())) == sorted(expected)
    assert shelves.order_labels(labels, *feeds).count() == len(expected)
