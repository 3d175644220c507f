"""Places, comparable listings and bookings as of their time, on hand-made rows."""

import datetime as dt
from decimal import Decimal as D

from lodgeflow.plans import locations

LISTING = "listing_id long, country string, city string, property_type string, bedrooms int, price_per_night decimal(18,2)"


def test_spelling_variants_are_one_place(spark):
    rows = [("Peru", "Cuscó"), (" PERU", "cusco"), ("Peru ", "Cuscó"), ("Peru", " Cuscó"), ("Chile", "Cusco"),
            (None, "Cusco"), ("  ", "CUSCO"), ("Peru", None), ("Perú", ""), ("perú", "́ ")]
    df = spark.createDataFrame([(i, *row, None, None, None) for i, row in enumerate(rows)], LISTING)
    spellings = locations.place_spellings(df)
    found = {(r.country, r.city): (r.listings, r.spellings) for r in locations.dim_locations(spellings).collect()}
    assert found == {("Peru", "Cuscó"): (4, 4), ("Chile", "Cusco"): (1, 1), (None, "CUSCO"): (2, 2), ("Peru", None): (3, 3)}
    assert spellings.count() == len({*rows})   # every stored text has exactly one place


def test_medians_of_even_groups_and_missing_prices(spark):
    prices = [("10.00", 0), ("10.05", 1), ("30.00", 5), ("99.99", 0), (None, 0)]
    rows = [(i, "Peru", "Lima", "Loft" if i % 2 else "LOFT ", 2, p and D(p)) for i, (p, _) in enumerate(prices)]
    rows += [(10, "Peru", "Lima", "Loft", None, None), (11, "Peru", "Lima", None, 2, D(0))]
    bookings = spark.createDataFrame([(i,) for i, (_, n) in enumerate(prices) for _ in range(n)] + [(None,)], "listing_id long")
    found = {r.listing_id: tuple(r)[2:] for r in locations.price_benchmark(spark.createDataFrame(rows, LISTING), bookings).collect()}
    median = D("20.03")   # of 20.025
    assert found[0] == (5, median, D("-50.06"), 0, D("1.20"))
    assert found[2] == (5, median, D("49.81"), 5, D("1.20"))
    assert found[4] == (5, median, None, 0, D("1.20"))
    assert found[10] == (1, None, None, 0, D("0.00"))
    assert found[11] == (1, D("0.00"), None, 0, D("0.00"))
