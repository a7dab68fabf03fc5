"""Raw CSV and XML scans: text cells bound by name, file order kept."""

from __future__ import annotations

import os

import pytest

from cartwise.sources.files import read_csv_feed, read_xml_feed, xml_is_complete


def test_csv_scan_binds_by_name_and_keeps_text(spark, scratch):
    path = os.path.join(scratch, "product.csv")
    with open(path, "w", encoding="utf-8-sig") as f:
        f.write('price_date,product_id,product_name,product_price\n'
                '2026-01-01,007,"Lamp ""XL""",NA\n2026-02-01,PRD2, Desk ,12.5\n')
    rows = read_csv_feed(spark, path, "catalogue_internal").orderBy("record_pos").collect()
    assert [tuple(r) for r in rows] == [
        ("007", 'Lamp "XL"', "NA", "2026-01-01", 0), ("PRD2", " Desk ", "12.5", "2026-02-01", 1)]


def test_csv_scan_rejects_a_row_with_extra_fields(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("product_id,product_name,product_price,price_date\nPRD1,Lamp,1,2026-01-01,extra\n")
    with pytest.raises(Exception):
        read_csv_feed(spark, path, "catalogue_internal").collect()


def test_csv_positions_follow_file_order_over_many_splits(spark, scratch):
    path = os.path.join(scratch, "many.csv")
    with open(path, "w") as f:
        f.write("product_id,product_name,product_price,price_date\n")
        for i in range(20000):
            f.write(f"PRD{i:08d},name {i},{i}.5,2026-01-01\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_feed(spark, path, "catalogue_internal")
        rows = df.select("product_id", "record_pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["record_pos"] for r in rows) == list(range(20000))
    assert all(int(r["product_id"][3:]) == r["record_pos"] for r in rows)


def test_positions_are_found_without_shuffling_the_rows(spark, scratch):
    path = os.path.join(scratch, "product.csv")
    with open(path, "w") as f:
        f.write("product_id,product_name,product_price,price_date\nPRD1,Lamp,1,2026-01-01\n")
    # As with files too large for Spark to broadcast by itself.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = read_csv_feed(spark, path, "catalogue_internal")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_xml_scan(spark, scratch):
    path = os.path.join(scratch, "client.xml")
    with open(path, "w") as f:
        f.write("<Clients><Client><client_id>007</client_id><name> Ada </name><age></age>"
                "<status>a</status><status>active</status></Client>"
                "<Client><client_id>CLI2</client_id></Client></Clients>")
    rows = read_xml_feed(spark, path, "shopper_feed", "Client").orderBy("record_pos").collect()
    assert rows[0]["client_id"] == "007" and rows[0]["name"] == " Ada " and rows[0]["age"] is None
    assert rows[0]["status"] == "active" and rows[1]["name"] is None
    assert xml_is_complete(spark, path)
    cut = os.path.join(scratch, "cut.xml")
    with open(cut, "w") as f:
        f.write("<Clients><Client><client_id>1</client_id></Client>")
    assert not xml_is_complete(spark, cut)
