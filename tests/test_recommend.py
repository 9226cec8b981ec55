"""Product suggestions: complete lists, and better than chance on later orders."""

import datetime as dt

import pytest

from tillroll.plans import recommend as R
from tillroll.sources.schemas import ORDER_LINES, PRODUCTS
from tillroll.sources.tables import Tables


def check_lists(found, bought, catalogue, k=R.K):
    """Every customer has k products, or all that are left, none of them bought, with scores that never rise."""
    lists = {}
    for r in found:
        lists.setdefault(r.customer_id, []).append((r["rank"], r.product_id, r.score))
    assert lists.keys() == bought.keys()
    for customer, rows in lists.items():
        rows.sort()
        ids = {p for _, p, _ in rows}
        assert [rank for rank, _, _ in rows] == list(range(1, min(k, len(catalogue - bought[customer])) + 1))
        assert len(ids) == len(rows) and ids <= catalogue - bought[customer]
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_and_hits(spark, data_root, tmp_path, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    catalogue = {r.id for r in t.products.select("id").collect()}
    bought = {}
    for r in t.order_lines.where("customer_id is not null").select("customer_id", "product_id").distinct().collect():
        if r.product_id in catalogue:
            bought.setdefault(r.customer_id, set()).add(r.product_id)
    check_lists(R.run_recommend_products(spark, t.data_dir, root=str(tmp_path)).collect(), bought, catalogue)
    test = spark.read.parquet(str(tmp_path / "test")).first()
    assert test.hits >= 2 * test.hits_by_chance > 0


def test_customers_who_bought_nearly_everything(spark, monkeypatch):
    monkeypatch.setattr(R, "SPAN", 4)
    catalogue = set(range(1, 41))
    bought = {1: catalogue - {5, 17, 30}, 2: catalogue, 3: {1}, 4: set(range(1, 38)), 5: {2, 3, 39}}
    lines = [(c, 1, p, 1, dt.date(2019, 1, 1), "x") for c, ps in bought.items() for p in ps]
    lines += [(None, 1, 1, 1, None, "x"), (9, 1, None, 1, None, "x"), (9, 1, 99, 1, None, "x"), (3, 1, 1, 1, None, "x")]
    products = spark.createDataFrame([(i, ["Phone", "Tab", "cable", None][i % 4], 1.0, 1) for i in catalogue] + [(1, "Phone", 2.0, 1)], PRODUCTS)
    found = R.recommend(spark.createDataFrame(lines, ORDER_LINES), products).collect()
    del bought[2]  # nothing is left to suggest
    check_lists(found, bought, catalogue)
    assert R.recommend(spark.createDataFrame([], ORDER_LINES), products).collect() == []


def test_bought_products_are_written_once(spark, data_root, tmp_path, monkeypatch):
    """What is written grows with the products bought, not with the steps that look at them."""
    rows, keep = {}, R.stored

    def counted(df, purpose):
        table = keep(df, purpose)
        rows[purpose] = rows.get(purpose, 0) + table.count()
        return table

    monkeypatch.setattr(R, "stored", counted)
    t = Tables(spark, f"{data_root}/sf0.01")
    R.run_recommend_products(spark, t.data_dir, root=str(tmp_path))
    pairs = t.order_lines.where("customer_id is not null").join(t.products.selectExpr("id as product_id"), "product_id", "left_semi")
    bought = pairs.select("customer_id", "product_id").distinct().count()
    assert rows["bought-products"] == bought and rows["bought-places"] < bought
