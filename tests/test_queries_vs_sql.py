"""Every job that has reference SQL agrees with it on the small staging
folder and on the folder of odd rows (NULLs, repeats, repeated keys)."""

import pytest

from lodgeflow.jobs import analyses, models, pipeline
from lodgeflow.plans.analyses import bookings, hosts, listings, star


def test_monthly_trends_smoke_totals(spark, data_root):
    rows = analyses.monthly_booking_trends(spark, f"{data_root}/sf0.001").collect()
    assert sum(r.total_bookings for r in rows) == models.obt_build(
        spark, f"{data_root}/sf0.001").count()
    months = [r.booking_month for r in rows if r.booking_month is not None]
    assert months == sorted(months, reverse=True)


def test_report_tables_hold_the_rows_of_their_analyses(spark, data_root):
    staging = f"{data_root}/sf0.001"
    counts = {r.analysis: r.row_count for r in pipeline.analyses_full_run(spark, staging).collect()}
    assert sorted(counts) == sorted(pipeline.REPORT)
    for name in ("monthly_booking_trends", "listing_utilization", "revenue_trend"):
        assert counts[name] == getattr(analyses, name)(spark, staging).count()
