"""lodgeflow: a short-term-rental booking warehouse built on Spark DataFrames.

Staging feeds of bookings, listings and hosts are refined through bronze
(append-only copies), silver (one current row per key) and gold (a star
schema plus one wide reporting table), with type 2 history of each
dimension, data-quality checks on every layer and a set of analyses over
the wide table.  Every step is a DataFrame transformation, so Catalyst
plans, prunes and pushes down the whole chain.
"""

__version__ = "0.1.0"
