"""Places without spelling variants, and listings compared within them.

Names are compared by a canonical form: letters without accents, in lower case
and without outer blanks.  The form only decides which texts belong together;
what is shown is always a spelling that listings use, the most common one.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import exact_ratio
from lodgeflow.functions.sqltext import r2_sql
from lodgeflow.plans.silver import SILVER_CTES


def _canonical(text: str | None) -> str:
    letters = [c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M")]
    return "".join(letters).lower().strip()


def canonical_name(text: str | Column) -> Column:
    """The canonical form of a name; '' for NULL and for texts of which nothing is left.

    Spark has no function for Unicode decomposition, so this one runs in
    Python: apply it to distinct texts, not to every row that holds one.
    """
    return F.pandas_udf(lambda texts: pd.Series([_canonical(t) for t in texts], dtype="str"), "string")(text)


def place_spellings(silver_listing: DataFrame) -> DataFrame:
    """Every stored pair of country and city text with its place.

    Returns country_text, city_text and listings (those with this pair), the
    canonical names country_name and city_name, and country and city as shown:
    the trimmed text that most listings of that country name, and of that
    place, have; the smallest one if several are as common.  All steps after
    the first aggregate work on distinct pairs.
    """
    blank = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
    pairs = (silver_listing.groupBy(F.col("country").alias("country_text"), F.col("city").alias("city_text"))
             .agg(F.count("*").alias("listings"))
             .withColumns({f"{c}_name": canonical_name(f"{c}_text") for c in ("country", "city")})
             .withColumns({c: F.regexp_replace(f"{c}_text", blank, "") for c in ("country", "city")}))

    def most_common(shown: str, *names: str) -> DataFrame:
        return (pairs.groupBy(*names, shown).agg(F.sum("listings").alias("n"))
                .groupBy(*names).agg(F.min(F.struct(-F.col("n"), shown))[shown].alias(shown))
                .withColumn(shown, F.when(F.col(names[-1]) != "", F.col(shown))))

    return (pairs.drop("country", "city")
            .join(most_common("country", "country_name"), "country_name")
            .join(most_common("city", "country_name", "city_name"), ["country_name", "city_name"]))


def dim_locations(spellings: DataFrame) -> DataFrame:
    """One row per place with its listings and the number of spellings they use."""
    return spellings.groupBy("country_name", "city_name").agg(
        F.first("country").alias("country"), F.first("city").alias("city"), F.sum("listings").alias("listings"),
        F.count("*").alias("spellings")).drop("country_name", "city_name")


def price_benchmark(silver_listing: DataFrame, silver_booking: DataFrame) -> DataFrame:
    """Every listing's price and bookings beside those of comparable listings:
    the same place, kind of property and number of bedrooms, itself included.

    Medians come from counts per distinct price, so a place with very many
    listings reaches the ordering step as one row per price.
    """
    texts = ["country", "city", "property_type"]
    groups = [*(f"{c}_name" for c in texts), "rooms"]
    names = silver_listing.select(*texts).distinct().select(
        *[F.col(c).alias(f"{c}_text") for c in texts], *[canonical_name(c).alias(f"{c}_name") for c in texts])
    same = [silver_listing[c].eqNullSafe(names[f"{c}_text"]) for c in texts]
    booked = silver_booking.groupBy("listing_id").agg(F.count("*").alias("bookings"))
    listings = (silver_listing.join(names, same).join(booked, "listing_id", "left")
                .select("listing_id", "price_per_night", *groups[:-1], F.coalesce("bookings", F.lit(0)).alias("bookings"),
                        F.coalesce(F.col("bedrooms").cast("string"), F.lit("")).alias("rooms")))

    prices = listings.groupBy(*groups, "price_per_night").agg(F.count("*").alias("n"), F.sum("bookings").alias("bookings"))
    by_price = Window.partitionBy(*groups).orderBy(F.asc_nulls_last("price_per_night"))
    priced = F.when(F.col("price_per_night").isNotNull(), F.col("n"))
    total = F.sum(priced).over(Window.partitionBy(*groups))
    reached = F.sum(priced).over(by_price)
    # The first prices that cover the two middle listings; with an odd number both are the same.
    middle = lambda place: F.min(F.when(F.col("reached") >= place, F.col("price_per_night")))
    medians = (prices.withColumns({"priced": total, "reached": reached}).groupBy(*groups)
               .agg(F.sum("n").alias("comparables"), F.sum("bookings").alias("group_bookings"),
                    (middle(F.floor((F.col("priced") + 1) / 2)) + middle(F.floor(F.col("priced") / 2) + 1))
                    .alias("two_medians")))
    gap = (F.col("price_per_night") * 2 - F.col("two_medians")) * 100
    return listings.join(medians, groups).select(
        "listing_id", "price_per_night", "comparables", exact_ratio("two_medians", F.lit(2)).alias("median_price"),
        exact_ratio(gap, "two_medians").alias("price_gap_percent"), "bookings",
        exact_ratio("group_bookings", "comparables").alias("avg_bookings"))


def _name_sql(column: str) -> str:
    return f"coalesce(trim(lower(strip_accents({column}))), '')"


# Silver listings with canonical names (DuckDB), for the two reference queries.
_NAMED_SQL = f"""WITH {SILVER_CTES},
named AS (SELECT *, {_name_sql("country")} AS country_name, {_name_sql("city")} AS city_name,
                 {_name_sql("property_type")} AS type_name FROM silver_listing)"""

DIM_LOCATIONS_SQL = f"""{_NAMED_SQL},
countries AS (SELECT country_name, trim(country) AS country, row_number() OVER (
                PARTITION BY country_name ORDER BY count(*) DESC, trim(country)) AS rank_ FROM named GROUP BY 1, 2),
cities AS (SELECT country_name, city_name, trim(city) AS city, row_number() OVER (
             PARTITION BY country_name, city_name ORDER BY count(*) DESC, trim(city)) AS rank_ FROM named GROUP BY 1, 2, 3)
SELECT nullif(c.country, '') AS country, nullif(t.city, '') AS city, count(*) AS listings,
       count(DISTINCT (n.country, n.city)) AS spellings
FROM named n JOIN countries c ON c.country_name = n.country_name AND c.rank_ = 1
JOIN cities t ON t.country_name = n.country_name AND t.city_name = n.city_name AND t.rank_ = 1
GROUP BY n.country_name, n.city_name, 1, 2"""

LISTING_PRICE_BENCHMARK_SQL = f"""{_NAMED_SQL},
counts AS (SELECT listing_id, count(*) AS n FROM silver_booking GROUP BY 1),
rows_ AS (SELECT n.*, coalesce(c.n, 0) AS bookings_,
                 row_number() OVER (PARTITION BY country_name, city_name, type_name, bedrooms
                                    ORDER BY price_per_night NULLS LAST) AS place_,
                 count(price_per_night) OVER (PARTITION BY country_name, city_name, type_name, bedrooms) AS priced_
          FROM named n LEFT JOIN counts c USING (listing_id)),
groups_ AS (SELECT country_name, city_name, type_name, bedrooms, count(*) AS comparables, sum(bookings_) AS all_bookings,
                   max(price_per_night) FILTER (WHERE place_ = (priced_ + 1) // 2)
                   + max(price_per_night) FILTER (WHERE place_ = priced_ // 2 + 1 AND place_ <= priced_) AS two_
            FROM rows_ GROUP BY 1, 2, 3, 4)
SELECT r.listing_id, r.price_per_night, g.comparables, {r2_sql("g.two_", "2")} AS median_price,
       {r2_sql("100 * (2 * r.price_per_night - g.two_)", "g.two_")} AS price_gap_percent, r.bookings_ AS bookings,
       {r2_sql("g.all_bookings", "g.comparables")} AS avg_bookings
FROM rows_ r JOIN groups_ g ON r.country_name = g.country_name AND r.city_name = g.city_name
  AND r.type_name = g.type_name AND r.bedrooms IS NOT DISTINCT FROM g.bedrooms"""
