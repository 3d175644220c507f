"""The likelihood that an open booking is cancelled, learned from those resolved."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.session import new_job_dir

# Attributes that are compared as they are, and amounts that are compared by magnitude.
LABELS = ["property_type", "room_type", "country", "price_category", "response_rate_category", "is_superhost",
          "bedrooms", "bathrooms", "season"]
AMOUNTS = ["total_booking_amount", "cleaning_fee", "service_fee", "price_per_night", "response_rate"]


def booking_attributes(obt: DataFrame, held_back_every: int = 5) -> DataFrame:
    """What is known of every open and every resolved booking, with its outcome
    and whether it is held back to test the model."""
    status = F.col("booking_status")
    rows = obt.where(status.isin("completed", "cancelled", "pending", "confirmed")).withColumn("season", F.month("booking_date"))
    resolved = status.isin("completed", "cancelled")
    magnitude = lambda c: F.coalesce(F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))), F.lit(0.0))
    return rows.select(
        "booking_id", (status == "cancelled").cast("double").alias("label"), resolved.alias("resolved"),
        (resolved & (F.col("booking_id") % held_back_every == 0)).alias("held_back"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in LABELS], *[magnitude(c).alias(c) for c in AMOUNTS])


def likely_cancelled(seen: DataFrame) -> DataFrame:
    """Cancellation probability of every open booking and of the resolved ones
    held back to test the model.

    A regularised logistic regression learns from all other resolved
    bookings.  It sees where, when and for how much a listing was booked, but
    not the booking's id, status or record time.  Unknown attributes count as
    a label of their own, and labels never seen in learning add nothing.
    Without any booking to learn from, every probability is one half.
    """
    learned = seen.where("resolved AND NOT held_back")
    judged = seen.where("held_back OR NOT resolved")
    if learned.isEmpty():
        return judged.select("booking_id", "held_back", F.lit(0.5).alias("cancellation_probability"))
    model = Pipeline(stages=[FeatureHasher(inputCols=[*LABELS, *AMOUNTS], outputCol="features", numFeatures=1024),
                             LogisticRegression(regParam=0.1, maxIter=50)]).fit(learned)
    # A model just learned holds on to its session, which can't be sent to executors
    # once a table has been stored in it; one read back doesn't.
    path = new_job_dir(seen.sparkSession, "cancellation-model")
    model.save(path)
    model = PipelineModel.load(path)
    likely = vector_to_array("probability")[1]
    return model.transform(judged).select("booking_id", "held_back", F.least(F.greatest(
        likely, F.lit(1e-6)), F.lit(1 - 1e-6)).alias("cancellation_probability"))


def cancellation_risk(obt: DataFrame, held_back_every: int = 5) -> DataFrame:
    """Cancellation probabilities straight from the wide table."""
    return likely_cancelled(booking_attributes(obt, held_back_every))
