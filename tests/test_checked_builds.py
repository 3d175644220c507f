"""Reports on stored builds: one pass over each table, choices of checks, and trusted tables."""

import datetime as dt

import pytest

from lodgeflow.jobs import pipeline
from lodgeflow.operators.quality import Check, DataQualityError, run_checks
from lodgeflow.plans import quality
from lodgeflow.plans.build import WarehouseBuild
from lodgeflow.plans.trusted import build_trusted


def test_each_kind_of_check_on_made_up_rows(spark):
    child = spark.createDataFrame([(1, "a", 7), (1, None, 8), (2, "b", 8), (None, "zz", None), (3, "zz", 9), (3, "y", 7)],
                                  "id long, label string, parent int")
    parent = spark.createDataFrame([(7, None), (7, None), (None, "x")], "key long, other string")
    checks = [Check("child", "id", "unique"), Check("child", "id", "not_null"),
              Check("child", "label", "accepted_values", values=("a", "b")),
              Check("child", "parent", "relationships", parent="parent", parent_field="key"),
              Check("child", "parent", "predicate", predicate="parent > 7", severity="warn"),
              Check("parent", "key", "unique"), Check("parent", "other", "accepted_values", values=("x",))]
    report = run_checks({"child": child, "parent": parent}, checks)
    assert [(r.failures, r.status) for r in report.collect()] == [
        (2, "fail"), (1, "fail"), (2, "fail"), (3, "fail"), (3, "warn"), (1, "fail"), (0, "pass")]
    scans = report._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD")
    assert scans == 3   # both tables and the declared checks
    empty = run_checks({"child": child.limit(0), "parent": parent.limit(0)}, checks)
    assert {(r.failures, r.status) for r in empty.collect()} == {(0, "pass")}


@pytest.fixture(scope="module")
def build(spark, data_root, tmp_path_factory):
    out = WarehouseBuild(spark, f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("warehouse")), as_of=dt.date(2025, 1, 1))
    out.load_new()
    return out


def test_checks_are_chosen_by_layer_table_and_kind(build):
    found = pipeline.check_warehouse(build, fail=False, layers=["gold"], tables=["fact", "silver_hosts"], kinds=["not_null"])
    assert {(r.layer, r.table_name, r.check_kind) for r in found.collect()} == {("gold", "fact", "not_null")}
    assert found.count() == 5
    pipeline.check_warehouse(build, tables=["silver_booking"], kinds=["unique"])
    with pytest.raises(DataQualityError):
        pipeline.check_warehouse(build, layers=["bronze"])
    with pytest.raises(ValueError):
        pipeline.check_warehouse(build, layers=["bronze"], tables=["fact"])


def test_trusted_tables_pass_all_checks(build):
    failing = build_trusted(build)
    chosen = quality.select_checks(["silver", "gold"])
    tables = {name: build.store.read(f"trusted.{name}") for name in {c.table for c in chosen}}
    assert {r.failures for r in run_checks(tables, chosen).collect()} == {0}
    for name, key in (("silver_booking", "booking_id"), ("silver_listing", "listing_id"), ("silver_hosts", "host_id")):
        aside = failing.where(f"table_name = '{name}'").select("record_id").distinct()
        assert tables[name].count() + aside.count() == build.read("silver", name).count()
        assert tables[name].join(aside, tables[name][key] == aside.record_id).isEmpty()
