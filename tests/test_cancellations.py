"""Cancellation estimates beat or equal a constant guess on bookings that were held back."""

import math

import pytest
from pyspark.sql import functions as F

from lodgeflow.jobs import analyses
from lodgeflow.plans.analyses.cancellations import cancellation_risk
from lodgeflow.plans.warehouse import WarehouseFrames


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_held_back_bookings_are_predicted_no_worse_than_by_a_constant(spark, data_root, folder):
    obt = WarehouseFrames(spark, f"{data_root}/{folder}").obt.cache()
    found = cancellation_risk(obt).cache()
    resolved = obt.where("booking_status IN ('completed', 'cancelled')").withColumn("y", F.col("booking_status") == "cancelled")
    share = resolved.where("booking_id % 5 <> 0").agg(F.avg(F.col("y").cast("double"))).first()[0]
    truth = {r.booking_id: r.y for r in resolved.where("booking_id % 5 = 0").collect()}
    held = {r.booking_id: r.cancellation_probability for r in found.where("held_back").collect()}
    assert held.keys() == truth.keys()
    loss = lambda guess: sum(-math.log(guess(i) if y else 1 - guess(i)) for i, y in truth.items()) / len(truth)
    assert loss(held.get) <= 1.05 * loss(lambda i: share)
    open_ids = obt.where("booking_status IN ('pending', 'confirmed')").count()
    assert found.where("NOT held_back").count() == open_ids
    assert found.where("cancellation_probability > 0 AND cancellation_probability < 1").count() == found.count()


def test_nothing_to_learn_from(spark, data_root):
    obt = WarehouseFrames(spark, f"{data_root}/sf0.001").obt
    pending = cancellation_risk(obt.where("booking_status = 'pending'"))
    assert {r.cancellation_probability for r in pending.collect()} == {0.5}
    one_kind = cancellation_risk(obt.where("booking_status IN ('pending', 'cancelled')"))
    assert all(0 < r.cancellation_probability < 1 for r in one_kind.collect())


def test_the_wide_table_is_built_once_for_learning_and_predicting(spark, data_root):
    found = analyses.cancellation_risk(spark, f"{data_root}/sf0.001")
    assert found.inputFiles() and all("booking_attributes" in file for file in found.inputFiles())
    want = cancellation_risk(WarehouseFrames(spark, f"{data_root}/sf0.001").obt)
    rounded = lambda df: {r.booking_id: (r.held_back, round(r.cancellation_probability, 4)) for r in df.collect()}
    assert rounded(found) == rounded(want)
