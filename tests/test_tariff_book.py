"""The tariff book, the concordance of two schedules, and VAT rate periods."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from tarifflow.plans import vat_history


def words(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def test_rate_periods(spark):
    at = lambda day, hour=0: dt.datetime(2024, 1, 1, hour) + dt.timedelta(days=day)
    seen = [("a", 5, at(70), "13%"), ("a", 1, at(0), "13%"), ("a", 2, at(40), "13%"), ("a", 3, at(50), "9%"), ("a", 4, at(50), "13%"),
            ("a", 6, at(80), "9%"), ("a", 7, at(81), "9%"), ("a", 8, at(200), "13%"), ("b", 9, at(3), "5%")]
    random.Random(3).shuffle(seen)
    periods = vat_history.rate_periods(spark.createDataFrame(seen, "tax_id string, fetch_id long, at timestamp, vat_rate string"))
    assert sorted(tuple(r) for r in periods.collect()) == [
        ("a", at(0), at(80), "13%", 4), ("a", at(80), at(200), "9%", 2), ("a", at(200), None, "13%", 1), ("b", at(3), None, "5%", 1)]


def test_history_of_the_landed_pages(spark, data_dir):
    periods = vat_history.vat_rate_history(spark, os.path.join(data_dir, "sf0.001")).orderBy("tax_id", "valid_from").collect()
    assert periods
    for one, following in zip(periods, periods[1:]):
        if one.tax_id == following.tax_id:
            assert one.valid_to == following.valid_from and one.vat_rate != following.vat_rate
        else:
            assert one.valid_to is None
