"""Customer growth and the check of the order export."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.plans import export_check, export_check_sql, growth, growth_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(export_check.run_export_check, export_check_sql.EXPORT_CHECK), (growth.run_customer_growth, growth_sql.CUSTOMER_GROWTH)])
def test_jobs_equal_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_export_names_missing_fields(spark, tmp_path):
    # A made-up export: the notes hold a line break, and one order comes twice.
    (tmp_path / "orders.csv").write_text("""id,updated_at,order_number,state,customer_id,fulfillment_date,opened_at,line_items_count,total
o1,2026-02-01 00:00:00,A1, Open ,c1,2026-02-09,2026-01-31 20:00:00,2,10.5
o1,2026-02-03 00:00:00,"A
1",confirmed,c1,2026-02-09,2026-01-31 20:00:00,3,12
o2,2026-02-01 00:00:00,A2,lost,,2026-02-09,,x,
o3,2026-02-01 00:00:00,A3,open,c1,,2026-02-28 20:00:00,1,1
o4,2026-02-01 00:00:00,A4,cancelled,c1,,2026-02-20 20:00:00,1,1
""")
    found = {r["order_id"]: tuple(r)[1:] for r in export_check.checked_export(spark, str(tmp_path), "2026-02").collect()}
    assert found == {"o1": ("A\n1", "confirmed", dt.date(2026, 2, 1), 3, 12.0, []),
                     "o2": ("A2", None, None, None, None, ["missing state", "missing customer_id"])}


def test_growth_compares_three_quarters(spark):
    day = dt.date
    rows = [(1, day(2026, 1, 1), 30.0), (1, day(2026, 3, 31), -5.0), (1, day(2025, 12, 31), 7.0), (1, day(2025, 1, 1), 20.0), (2, day(2024, 1, 1), 9.0)]
    found = growth.customer_growth(spark.createDataFrame(rows, "customer_id long, txn_date date, amt double"), day(2026, 2, 1)).orderBy("customer_id")
    assert [tuple(r) for r in found.collect()] == [(1, 25.0, 7.0, 20.0, 25.0), (2, 0.0, 0.0, 0.0, None)]
