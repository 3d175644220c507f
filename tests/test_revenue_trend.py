"""Growth and moving averages of monthly revenue, on hand-made months."""

import datetime as dt
from decimal import Decimal as D

from lodgeflow.plans.analyses.revenue import revenue_trend


def test_growth_and_moving_averages(spark):
    rows = [(dt.date(2023, 12, 31), 999), (dt.date(2024, 1, 1), 100), (dt.date(2024, 1, 31), 100),
            (dt.date(2024, 2, 10), 300), (dt.date(2024, 4, 1), 0), (dt.date(2024, 5, 1), 50),
            (dt.date(2024, 5, 2), None), (dt.date(2025, 3, 1), 75), (None, 10)]
    b = spark.createDataFrame([(d, None if a is None else D(a)) for d, a in rows],
                              "booking_date date, total_booking_amount decimal(38,2)")
    got = [tuple(r)[:1] + tuple(None if v is None else float(v) for v in tuple(r)[1:]) for r in revenue_trend(b).collect()]
    assert got == [
        (dt.date(2025, 3, 1), 75, 1, 50, 41.67, -25),       # mean of 0, 50, 75; growth of May is unknown
        (dt.date(2024, 5, 1), 50, 2, None, 116.67, -25),    # April's revenue is 0
        (dt.date(2024, 4, 1), 0, 1, -100, 166.67, -25),     # the previous row is February
        (dt.date(2024, 2, 1), 300, 1, 50, 250, 50),
        (dt.date(2024, 1, 1), 200, 2, None, 200, None)]
