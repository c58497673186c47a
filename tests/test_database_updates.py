"""Changes of database tables in one transaction: whole or not at all, and safe to repeat."""

import datetime
import uuid

import pytest
from rulepipe.plans.analytics import facility_limit_use

TEXT_TYPES = {"createTableColumnTypes": "book VARCHAR(8)"}


def test_limit_use_of_odd_rows(spark):
    old, new = datetime.date(2025, 1, 1), datetime.date(2025, 2, 1)
    rows = [(1, new, 5), (1, new, 5), (1, old, 99), (2, new, None), (3, new, None), (4, new, 11), (5, old, 1), (6, new, 1)]
    exposures = spark.createDataFrame(rows, "facility_id long, as_of_date date, exposure_amount int")
    limits = spark.createDataFrame([(1, 10), (2, 10), (4, 10), (6, 0)], "facility_id long, limit_amount int")
    found = {r.facility_id: (r.used, r.status) for r in facility_limit_use(exposures, limits).collect()}
    assert found == {1: (0.5, "ok"), 2: (None, "unknown"), 3: (None, "no limit"), 4: (1.1, "breach"), 6: (None, "breach")}
