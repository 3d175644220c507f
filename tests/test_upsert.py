import datetime as dt
from decimal import Decimal

from lodgeflow.operators.upsert import latest_per_key, upsert, upsert_latest
from lodgeflow.plans.silver import silver_booking, silver_hosts

T = dt.datetime


def test_latest_per_key_prefers_created_then_loaded(spark):
    rows = [
        (1, "a", T(2024, 1, 1), T(2024, 1, 2)),
        (1, "b", T(2024, 1, 3), T(2024, 1, 3)),
        (1, "c", None, T(2024, 2, 1)),           # NULL version time counts as earliest
        (2, "x", T(2024, 1, 1), T(2024, 1, 5)),
        (2, "y", T(2024, 1, 1), T(2024, 1, 4)),   # same created_at, loaded earlier
        (None, "z", T(2024, 1, 1), T(2024, 1, 1)),  # NULL key is dropped
        (3, "n", None, T(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, v string, created_at timestamp_ntz, "
                                     "loaded_at timestamp_ntz")
    got = {r.k: r.v for r in latest_per_key(df, "k", ["v"]).collect()}
    assert got == {1: "b", 2: "x", 3: "n"}


def test_latest_per_key_is_deterministic_on_full_ties(spark):
    rows = [(1, "b", T(2024, 1, 1), T(2024, 1, 1)), (1, "a", T(2024, 1, 1), T(2024, 1, 1))]
    df = spark.createDataFrame(rows, "k long, v string, created_at timestamp_ntz, "
                                     "loaded_at timestamp_ntz")
    assert latest_per_key(df, "k", ["v"]).collect()[0].v == "b"
    assert latest_per_key(df.orderBy("v"), "k", ["v"]).collect()[0].v == "b"


def test_upsert_replaces_inserts_and_keeps(spark):
    old = spark.createDataFrame([(1, "old"), (2, "keep")], "k long, v string")
    new = spark.createDataFrame([(1, "new"), (3, "ins"), (None, "null key")], "k long, v string")
    got = {r.k: r.v for r in upsert(old, new, "k").collect()}
    assert got == {1: "new", 2: "keep", 3: "ins"}


def test_upsert_latest_never_lets_older_version_win(spark):
    schema = "k long, v string, created_at timestamp_ntz, loaded_at timestamp_ntz"
    stored = spark.createDataFrame([(1, "newer", T(2024, 5, 1), T(2024, 5, 1))], schema)
    late = spark.createDataFrame([(1, "older", T(2024, 4, 1), T(2024, 6, 1)),
                                  (2, "fresh", T(2024, 4, 1), T(2024, 6, 1))], schema)
    got = {r.k: r.v for r in upsert_latest(stored, late, "k").collect()}
    assert got == {1: "newer", 2: "fresh"}


def test_silver_booking_total_and_text_kept(spark):
    schema = ("booking_id long, listing_id long, booking_date date, nights_booked int, "
              "booking_amount decimal(18,2), cleaning_fee decimal(18,2), "
              "service_fee decimal(18,2), booking_status string, created_at timestamp_ntz, "
              "loaded_at timestamp_ntz")
    rows = [
        (1, 10, dt.date(2024, 1, 1), 3, Decimal("33.34"), None, None, " Cancelled",
         T(2024, 1, 1), T(2024, 1, 1)),
        (2, 10, dt.date(2024, 1, 1), None, Decimal("10.00"), None, None, "pending",
         T(2024, 1, 1), T(2024, 1, 1)),
        (3, 10, dt.date(2024, 1, 1), -2, Decimal("10.00"), None, None, "pending",
         T(2024, 1, 1), T(2024, 1, 1)),
    ]
    got = {r.booking_id: r for r in silver_booking(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].total_booking_amount == Decimal("100.02")
    assert got[1].booking_status == " Cancelled"
    assert got[2].total_booking_amount is None
    assert got[3].total_booking_amount == Decimal("-20.00")


def test_silver_hosts_categories_and_fraction_rates(spark):
    schema = ("host_id long, host_name string, host_since date, is_superhost boolean, "
              "response_rate decimal(5,2), created_at timestamp_ntz, loaded_at timestamp_ntz")
    rows = [(1, " Ana ", None, None, Decimal("0.97"), T(2024, 1, 1), T(2024, 1, 1)),
            (2, "Bo", None, True, Decimal("95"), T(2024, 1, 1), T(2024, 1, 1))]
    got = {r.host_id: r for r in silver_hosts(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].response_rate_category == "Poor" and got[1].host_name == " Ana "
    assert got[2].response_rate_category == "Excellent"
