"""Jobs that compare editions, sources, agreements and dates, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import os

from tarifflow.plans import  egypt, vat_history


def day(number):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=number)


def test_cheapest_agreements(spark):
    rows = [("a", " 5% ", [("EU", "Free"), ("COMESA", " FREE "), ("EU", "free"), ("Agadir", "1%")]), ("b", "10%", [("EU", "50% of MFN"), ("Agadir", "7.5%"), ("Gafta", "see note")]),
            ("c", "varies", [("EU", "50% of MFN"), ("Agadir", "20%")]), ("d", "5%", [("EU", "12%")]), ("e", "5%", None), ("f", None, [("EU", None)])]
    items = spark.createDataFrame(rows, "item string, custom_fee string, pairs array<struct<agreement:string,rate:string>>")
    assert sorted(tuple(r) for r in egypt.cheapest_agreements(items).collect()) == [
        ("a", 5.0, 0.0, ["COMESA", "EU"], 5.0), ("b", 10.0, 5.0, ["EU"], 5.0), ("c", None, 20.0, ["Agadir"], None),
        ("d", 5.0, 12.0, ["EU"], 0.0), ("e", 5.0, None, [], None), ("f", None, None, [], None)]


def test_rates_in_force(spark):
    periods = spark.createDataFrame([("0101210010", day(0), day(10), "13%"), ("0101210010", day(10), None, "9%"), ("0101290000", day(5), None, "13%"), ("0102", day(0), None, "5%")],
                                    "tax_id string, valid_from timestamp, valid_to timestamp, vat_rate string")
    asked = [(1, "0101", day(0)), (2, "0101", day(7)), (3, "0101", day(10)), (4, "0101", day(10)), (5, "0101210010", day(9)), (6, "0102", day(1)), (7, "01021", day(1)), (8, None, day(1)), (9, "0101290000", day(4))]
    found = vat_history.rates_in_force(spark.createDataFrame(asked, "request_id long, id string, requested_at timestamp"), periods)
    assert sorted((r.request_id, r.tax_ids, r.vat_rates) for r in found.collect()) == [
        (1, 1, ["13%"]), (2, 2, ["13%"]), (3, 2, ["13%", "9%"]), (4, 2, ["13%", "9%"]), (5, 1, ["13%"]), (6, 1, ["5%"]), (7, 0, []), (8, 0, []), (9, 0, [])]
