"""Landed partner booking files: parse, validate, stage and summarize.

Partner files arrive as comma-separated text and land line by line (file
name, 1-based line number, raw line, landing time).  Parsing is plain column
arithmetic — split, trim, pattern checks and ``try_*`` conversions — so every
line is handled in whole-stage generated code and bad lines never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.sources.staging import SCHEMAS
from lodgeflow.sources.tables import TableStore

# Header line of a landed booking file, and its fields in order.
BOOKING_FILE_HEADER = ("booking_id,listing_id,booking_date,nights_booked,booking_amount,"
                       "cleaning_fee,service_fee,booking_status,created_at")
BOOKING_FILE_FIELDS = BOOKING_FILE_HEADER.split(",")

# Field patterns: whole numbers, money with at most two decimal places, ISO
# dates and ISO date-times.
INTEGER = r"^[+-]?[0-9]+$"
MONEY = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"
DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

STAGED_COLUMNS = ["file_name", "line_number", *BOOKING_FILE_FIELDS]


def clean_line(line: Column, line_number: Column) -> Column:
    """Drop one trailing carriage return and, on line 1, a byte-order mark."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(line_number == 1, F.regexp_replace(no_cr, "^\ufeff", "")).otherwise(no_cr)


def _field(fields: Column, i: int) -> Column:
    """Field ``i``: blanks trimmed, then one pair of enclosing quotes removed."""
    raw = F.trim(F.get(fields, i))
    return F.regexp_replace(raw, r'^"(.*)"$', "$1")


def _timestamp(s: Column) -> Column:
    """A checked ``YYYY-MM-DD HH:MM:SS`` text as timestamp_ntz (NULL when the
    date or time does not exist), independent of the session time zone."""
    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).cast("int")
    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                    part(15, 2), part(18, 2))


def _bad(raw: Column, typed: Column, pattern: str) -> Column:
    """A non-empty field that breaks ``pattern`` or does not fit its type."""
    return raw.isNotNull() & (~raw.rlike(pattern) | typed.isNull())


def parse_booking_lines(drops: DataFrame) -> DataFrame:
    """Classify and parse every landed line.

    Adds ``kind`` ('header', 'blank', 'valid' or 'invalid'), ``reason`` (the
    first rule an invalid line breaks), ``text`` (the line without its
    carriage return and byte-order mark) and the nine typed booking fields.
    """
    text = clean_line(F.col("line"), F.col("line_number"))
    df = drops.withColumn("text", text).withColumn("_f", F.split(F.col("text"), ",", -1))
    # Fields, then typed values, then the verdict, each step over named
    # columns so the generated code stays small.
    raw = df.select("*", F.size("_f").alias("_nf"), *[
        F.nullif(_field(F.col("_f"), i), F.lit("")).alias(f"_r_{name}")
        for i, name in enumerate(BOOKING_FILE_FIELDS)])
    f = {name: F.col(f"_r_{name}") for name in BOOKING_FILE_FIELDS}
    typed = {
        "booking_id": f["booking_id"].try_cast("bigint"),
        "listing_id": f["listing_id"].try_cast("bigint"),
        "booking_date": F.when(f["booking_date"].rlike(DATE),
                               F.try_to_date(f["booking_date"], "yyyy-MM-dd")),
        "nights_booked": f["nights_booked"].try_cast("int"),
        "booking_amount": f["booking_amount"].try_cast("decimal(18,2)"),
        "cleaning_fee": f["cleaning_fee"].try_cast("decimal(18,2)"),
        "service_fee": f["service_fee"].try_cast("decimal(18,2)"),
        "booking_status": f["booking_status"],
        "created_at": F.when(f["created_at"].rlike(DATETIME), _timestamp(f["created_at"])),
    }
    typed_df = raw.select("*", *[c.alias(n) for n, c in typed.items()])
    t = {n: F.col(n) for n in typed}
    reason = (
        F.when(F.col("_nf") != 9, F.lit("field_count"))
         .when(f["booking_id"].isNull() | _bad(f["booking_id"], t["booking_id"], INTEGER),
               "booking_id")
         .when(_bad(f["listing_id"], t["listing_id"], INTEGER), "listing_id")
         .when(t["booking_date"].isNull(), "booking_date")
         .when(_bad(f["nights_booked"], t["nights_booked"], INTEGER), "nights_booked")
         .when(_bad(f["booking_amount"], t["booking_amount"], MONEY), "booking_amount")
         .when(_bad(f["cleaning_fee"], t["cleaning_fee"], MONEY), "cleaning_fee")
         .when(_bad(f["service_fee"], t["service_fee"], MONEY), "service_fee")
         .when(t["created_at"].isNull(), "created_at"))
    kind = (F.when((F.col("line_number") == 1) & (F.col("text") == BOOKING_FILE_HEADER), "header")
             .when(F.trim(F.col("text")) == "", "blank")
             .when(F.col("reason").isNull(), "valid").otherwise("invalid"))
    out = typed_df.withColumn("reason", reason).withColumn("kind", kind)
    return (out.withColumn("reason", F.when(F.col("kind") == "invalid", F.col("reason")))
               .drop("_f", "_nf", *[f"_r_{n}" for n in BOOKING_FILE_FIELDS]))


def valid_bookings(parsed: DataFrame) -> DataFrame:
    """Valid data lines as typed booking rows (repeated lines included)."""
    return parsed.where(F.col("kind") == "valid").select(*STAGED_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file, line number, text and the rule they break."""
    return parsed.where(F.col("kind") == "invalid").select(
        "file_name", "line_number", F.col("line").alias("text"), "reason", "landed_at")


def file_summary(parsed: DataFrame) -> DataFrame:
    """Per landed file: landing time, lines, header, blank, valid, invalid and
    repeated lines (valid lines whose text equals an earlier valid line of the
    same file).  Repeats are counted per (file, text) group, never by pairing
    lines with each other."""
    per_text = (parsed.where(F.col("kind") == "valid")
                      .groupBy("file_name", "text")
                      .agg((F.count(F.lit(1)) - 1).alias("repeats"))
                      .groupBy("file_name").agg(F.sum("repeats").alias("repeated_lines")))
    per_file = parsed.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("kind") == "header", True).otherwise(False)).alias("has_header"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("blank_lines"),
        F.count(F.when(F.col("kind") == "valid", 1)).alias("valid_lines"),
        F.count(F.when(F.col("kind") == "invalid", 1)).alias("invalid_lines"))
    return (per_file.join(per_text, "file_name", "left")
                    .select("file_name", "landed_at", "lines", "has_header", "blank_lines",
                            "valid_lines", "invalid_lines",
                            F.coalesce("repeated_lines", F.lit(0)).cast("bigint")
                            .alias("repeated_lines")))


# What is known of each loaded file, and the lines of these files that were set aside.
FILE_LEDGER, FILE_QUARANTINE = "bronze.booking_files", "bronze.booking_files_quarantine"


def booking_versions(parsed: DataFrame) -> DataFrame:
    """Valid lines as rows of the bookings feed, loaded when their file landed;
    columns that the files lack are NULL."""
    given = {*BOOKING_FILE_FIELDS, "loaded_at"}
    rows = parsed.where(F.col("kind") == "valid").withColumn("loaded_at", F.col("landed_at"))
    return rows.select(*[(F.col(f.name) if f.name in given else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in SCHEMAS["bookings"].fields])


def load_new_files(store: TableStore, lines: DataFrame, table: str, run_id: str) -> None:
    """Append the bookings of landed files to ``table``, each file once.

    A ledger names the files loaded so far; their lines are skipped, so a file
    that is delivered again changes nothing.  Invalid lines go to quarantine
    with the rule they break.  The table's high-water mark stays as it is: it
    belongs to the regular feed, whose next load must not skip rows because a
    file held later ones.
    """
    ledger = store.read(FILE_LEDGER)
    if ledger is not None:
        lines = lines.join(ledger.select("file_name"), "file_name", "left_anti")
    path = f"{store.root}/bronze/_parsed_lines/{run_id}"   # parsed once for three tables
    parse_booking_lines(lines).write.mode("overwrite").parquet(path)
    parsed = store.spark.read.parquet(path)
    store.append(table, booking_versions(parsed), mark=store.mark(table), run_id=run_id)
    store.append(FILE_QUARANTINE, quarantined_lines(parsed), mark=None, run_id=run_id)
    store.append(FILE_LEDGER, file_summary(parsed), mark=None, run_id=run_id)


def _sql_valid(i: int, pattern: str, cast: str) -> str:
    return (f"(v[{i}] IS NULL OR (regexp_full_match(v[{i}], '{pattern}') "
            f"AND TRY_CAST(v[{i}] AS {cast}) IS NOT NULL))")


# Reference SQL (DuckDB) for the classification of landed lines.
PARSED_LINES_SQL = f"""
WITH t AS (
  SELECT file_name, line_number, line, landed_at,
         CASE WHEN line_number = 1
              THEN regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, chr(13) || '$', '') END AS text
  FROM booking_drops),
f AS (SELECT *, string_split(text, ',') AS parts FROM t),
g AS (SELECT *, len(parts) AS nf,
             list_transform(parts, lambda p: nullif(regexp_replace(trim(p), '^"(.*)"$', '\\1'), '')) AS v
      FROM f),
c AS (
  SELECT *,
    nf = 9
    AND v[1] IS NOT NULL AND regexp_full_match(v[1], '[+-]?[0-9]+') AND TRY_CAST(v[1] AS BIGINT) IS NOT NULL
    AND {_sql_valid(2, "[+-]?[0-9]+", "BIGINT")}
    AND regexp_full_match(coalesce(v[3], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND try_strptime(v[3], '%Y-%m-%d') IS NOT NULL
    AND {_sql_valid(4, "[+-]?[0-9]+", "INTEGER")}
    AND {_sql_valid(5, "[+-]?[0-9]+([.][0-9]{1,2})?", "DECIMAL(18,2)")}
    AND {_sql_valid(6, "[+-]?[0-9]+([.][0-9]{1,2})?", "DECIMAL(18,2)")}
    AND {_sql_valid(7, "[+-]?[0-9]+([.][0-9]{1,2})?", "DECIMAL(18,2)")}
    AND regexp_full_match(coalesce(v[9], ''), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(v[9], '%Y-%m-%d %H:%M:%S') IS NOT NULL AS ok
  FROM g),
k AS (
  SELECT *, CASE WHEN line_number = 1 AND text = '{BOOKING_FILE_HEADER}' THEN 'header'
                 WHEN trim(text) = '' THEN 'blank'
                 WHEN ok THEN 'valid' ELSE 'invalid' END AS kind
  FROM c)"""

STAGE_BOOKING_FILES_SQL = f"""{PARSED_LINES_SQL}
SELECT file_name, line_number, CAST(v[1] AS BIGINT) AS booking_id, CAST(v[2] AS BIGINT) AS listing_id,
       CAST(strptime(v[3], '%Y-%m-%d') AS DATE) AS booking_date,
       CAST(v[4] AS INTEGER) AS nights_booked, CAST(v[5] AS DECIMAL(18,2)) AS booking_amount,
       CAST(v[6] AS DECIMAL(18,2)) AS cleaning_fee, CAST(v[7] AS DECIMAL(18,2)) AS service_fee,
       v[8] AS booking_status, CAST(strptime(v[9], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS created_at
FROM k WHERE kind = 'valid'"""

LANDED_FILE_SUMMARY_SQL = f"""{PARSED_LINES_SQL}
SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
       bool_or(kind = 'header') AS has_header,
       count(*) FILTER (WHERE kind = 'blank') AS blank_lines,
       count(*) FILTER (WHERE kind = 'valid') AS valid_lines,
       count(*) FILTER (WHERE kind = 'invalid') AS invalid_lines,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM k k2
         WHERE k2.file_name = k.file_name AND k2.kind = 'valid' GROUP BY k2.text)) AS repeated_lines
FROM k GROUP BY file_name"""
