import datetime as dt

from lodgeflow.operators.quality import Check, DataQualityError, enforce, run_checks
from lodgeflow.sources.landed import file_summary, parse_booking_lines, valid_bookings

HEADER = ("booking_id,listing_id,booking_date,nights_booked,booking_amount,cleaning_fee,"
          "service_fee,booking_status,created_at")
# Made-up landed lines covering each rule (line 1 starts with a byte-order mark).
LINES = [
    ("\ufeff" + HEADER, "header"),
    ("1,10,2024-01-02,3,10.50,,2.00,confirmed,2024-01-02 10:00:00\r", "valid"),
    ("1,10,2024-01-02,3,10.50,,2.00,confirmed,2024-01-02 10:00:00", "valid"),
    ('2 , 11 ,2024-02-29,1,"5",1,1," Pending ",2024-02-29 23:59:59', "valid"),
    ("", "blank"),
    ("3,10,2023-02-29,1,5,1,1,pending,2023-03-01 00:00:00", "booking_date"),
    ("4,10,02-01-2024,1,5,1,1,pending,2024-01-01 00:00:00", "booking_date"),
    ("5,10,2024-01-02,1,N/A,1,1,pending,2024-01-01 00:00:00", "booking_amount"),
    ("6,10,2024-01-02,1,5.123,1,1,pending,2024-01-01 00:00:00", "booking_amount"),
    (",10,2024-01-02,1,5,1,1,pending,2024-01-01 00:00:00", "booking_id"),
    ("7,10,2024-01-02,1,5,1,1,pending,2024-01-01 00:00:00,extra", "field_count"),
    ("8,10,2024-01-02,1,5,1,1,pending", "field_count"),
    ("9,x,2024-01-02,1,5,1,1,pending,2024-01-01 00:00:00", "listing_id"),
    ("10,10,2024-01-02,1,5,1,1,pending,2024-01-01 24:00:00", "created_at"),
    ("11,,2024-01-02,,,,,,2024-01-01 00:00:00", "valid"),
]


def _lines(spark):
    rows = [("f.csv", i + 1, text, dt.datetime(2024, 3, 1)) for i, (text, _) in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_number int, line string, "
                                       "landed_at timestamp_ntz")


def test_each_line_is_classified(spark):
    parsed = {r.line_number: r for r in parse_booking_lines(_lines(spark)).collect()}
    for i, (_, want) in enumerate(LINES):
        r = parsed[i + 1]
        if want in ("header", "blank", "valid"):
            assert r.kind == want, (i, r)
        else:
            assert (r.kind, r.reason) == ("invalid", want), (i, r)


def test_valid_rows_are_typed(spark):
    rows = {r.line_number: r for r in valid_bookings(parse_booking_lines(_lines(spark))).collect()}
    assert rows[4].booking_id == 2 and rows[4].booking_status == " Pending "
    assert str(rows[4].booking_amount) == "5.00"
    assert rows[15].listing_id is None and rows[15].booking_status is None


def test_file_summary_counts(spark):
    s = file_summary(parse_booking_lines(_lines(spark))).first()
    assert (s.lines, s.has_header, s.blank_lines, s.valid_lines, s.invalid_lines,
            s.repeated_lines) == (15, True, 1, 4, 9, 1)


def test_report_and_enforce(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, "zz")], "k long, v string")
    parent = spark.createDataFrame([(1,)], "k long")
    checks = [Check("t", "k", "unique"), Check("t", "k", "not_null"), Check("t", "v", "not_null"),
              Check("t", "v", "accepted_values", values=("a",)),
              Check("t", "k", "relationships", parent="p", parent_field="k"),
              Check("t", "v", "predicate", predicate="v = 'zz'", severity="warn")]
    report = run_checks({"t": df, "p": parent}, checks).collect()
    assert [(r.check_kind, r.failures, r.status) for r in report] == [
        ("unique", 1, "fail"), ("not_null", 1, "fail"), ("not_null", 1, "fail"),
        ("accepted_values", 1, "fail"), ("relationships", 0, "pass"), ("predicate", 1, "warn")]
    try:
        enforce(run_checks({"t": df, "p": parent}, checks))
        raise AssertionError("expected a failure")
    except DataQualityError:
        pass
    warn_only = run_checks({"t": df}, [checks[-1]])
    assert enforce(warn_only).count() == 1
