"""Jobs over one table read it once, and write their separate outputs."""

from __future__ import annotations

import pytest

from eventlens.plans import logins, orders
from eventlens.sources.sinks import routed
from eventlens.sources.tables import read_table


@pytest.mark.parametrize("table,build", [("logins", logins.consecutive_failures), ("logins", logins.repeated_failures),
                                         ("order_events", orders.payment_matches), ("order_events", orders.payment_status)])
def test_one_scan_per_table(spark, small, table, build):
    plan = build(read_table(spark, small, table))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_timed_out_orders_have_their_own_output(spark, small, tmp_path):
    matches = orders.payment_matches(read_table(spark, small, "order_events"))
    whole = routed(matches, str(tmp_path / "out"), "status")
    assert whole.columns == matches.columns
    late = spark.read.parquet(str(tmp_path / "out" / "status=timed_out")).count()
    assert 0 < late == matches.where("status = 'timed_out'").count() < whole.count()
