"""Web archives: writing pages as WARC records, and reading records back safely.

A reader that starts in the middle of an archive finds records by their magic
line, but a page may contain that line too.  Every occurrence is therefore
only a candidate that names its successor, the place where its record would
end.  Starting from the beginning of each file, pointer jumping keeps the
candidates that the chain of records really reaches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import read_table, stored
from lodgeflow.session import new_job_dir

#: What records begin with, whatever their minor version, and the version that is written.
MAGIC, VERSION = "WARC/1.", "1\r\n"
GAP = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data or text in upper-case base32, as archives state it."""
    digits = F.sha1(data.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   per_file: int = 50_000) -> None:
    """Write one record per page (page_id, url, html) to compressed archives under ``path``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is stored as a response; the others become
    revisits that refer to it and hold no payload.  Null html counts as an
    empty payload; a page without an id is always a response.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    slim = pages.where(F.octet_length("html") >= least_bytes).select("page_id", "digest")
    first = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = slim.join(first, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    pages = pages.join(revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                      F.octet_length("html"), F.lit(GAP), F.when(again, "").otherwise(F.col("html")))
    urn = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC + VERSION + "WARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), urn(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), "[\r\n]+", ""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: "), urn(F.col("refers_to")),
                               F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("answer"),
        F.lit(GAP), F.col("answer"), F.lit("\r\n\r"))   # the writer ends each record with the last line feed
    (pages.withColumn("answer", answer).select(record.alias("value")).write
     .option("compression", "gzip").option("maxRecordsPerFile", per_file).text(path))


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("header", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of the archives under ``path`` that follow from each file's beginning.

    Returns file, offset, type, record_id, uri, digest, refers_to, http_length
    (of the payload, as the HTTP header states it), payload (binary, unless
    ``payloads`` is false) and payload_digest (of the payload read).  Versions 1.0 and 1.1 are read.

    A record is whole if its file holds as many bytes as it states, even if
    stray bytes follow.  Nothing after these is returned, as nothing proves
    where the next record starts; neither is anything from a file that doesn't
    begin with a record.  Every file is judged by itself.
    """
    candidates = stored(_candidates(spark, path, payloads), "candidates")
    rows = candidates.join(_reached(candidates), ["file", "offset"], "left")
    whole = rows.where("reached and whole").drop("reached", "next", "whole", "end")
    if candidates.where("not whole").isEmpty():
        return whole
    # Records whose payload contains the magic line were cut there; read their parts again and join them.
    order = Window.partitionBy("file").orderBy("offset")
    record = F.struct("offset", "whole")
    parts = (rows.withColumn("record", F.last(F.when(F.col("reached"), record), True).over(order))
             .where("not record.whole").select("file", "offset", F.col("record.offset").alias("start")))
    cut = (_placed(_pieces(spark, path)).join(parts, ["file", "offset"]).groupBy("file", "start")
           .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("parts"))
           .select("file", F.col("start").alias("offset"), F.array_join("parts.value", MAGIC).alias("value")))
    return whole.unionByName(_parsed(cut).where("whole").select(whole.columns))


def _parsed(pieces: DataFrame) -> DataFrame:
    """Header fields, payload and the supposed length of the record that ``value`` begins with."""
    header = F.substring_index("value", GAP, 1)
    pieces = pieces.withColumn("header", F.concat(F.lit("\n"), header))
    start = F.octet_length(header) + 4
    length = F.expr("try_cast(regexp_extract(header, '(?im)^Content-Length: *([0-9]+)', 1) AS bigint)")
    http = F.octet_length(F.substring_index("value", GAP, 2)) + 4
    body = F.col("value").cast("binary")
    pieces = pieces.select(
        "*", F.when(F.col("value").rlike("^[01]\r\n"), start + length + 4).alias("size"), http.alias("http"))
    payload = F.substring(body, F.col("http") + 1, F.greatest(F.col("size") - 4 - F.col("http"), F.lit(0)).cast("int"))
    return pieces.select(
        "*", F.coalesce(F.col("size") - 4 <= F.octet_length("value"), F.lit(False)).alias("whole"),
        _field("WARC-Type").alias("type"), _field("WARC-Record-ID").alias("record_id"),
        _field("WARC-Target-URI").alias("uri"), _field("WARC-Payload-Digest").alias("digest"),
        _field("WARC-Refers-To").alias("refers_to"),
        F.expr("try_cast(regexp_extract(substring_index(value, '\r\n\r\n', 2), "
               "'(?is)HTTP/.*Content-Length: *([0-9]+)', 1) AS bigint)").alias("http_length"),
        payload.alias("payload"), base32_sha1(payload).alias("payload_digest"))


def _candidates(spark: SparkSession, path: str, payloads: bool) -> DataFrame:
    """Every occurrence of the magic line, with its offset and that of the successor it names."""
    parsed = _parsed(_pieces(spark, path)).drop("value", "header", "http", *([] if payloads else ["payload"]))
    return (_placed(parsed).withColumn("next", F.col("offset") + len(MAGIC) + F.col("size"))
            .withColumn("end", F.col("offset") + len(MAGIC) + F.col("bytes")).drop("size", "bytes"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What stands between the magic lines of the archives, in the order of part and seq within a file."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.octet_length("value").alias("bytes"), F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("seq")))


def _placed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the offset of the magic line before each; the part before the first one goes."""
    order = Window.partitionBy("file").orderBy("part", "seq")
    return (pieces.withColumn("offset", F.sum(F.col("bytes") + len(MAGIC)).over(order) - F.col("bytes") - 2 * len(MAGIC))
            .where("offset >= 0").drop("part", "seq"))


def _reached(candidates: DataFrame) -> DataFrame:
    """(file, offset, reached) of the candidates on the chain of records from offset 0.

    Candidates that simply follow each other form a run.  Only runs take part
    in the pointer jumping, whose steps double in length each round.
    """
    slim = candidates.select("file", "offset", "next", "end")
    jumps = slim.where("next is null or next <> end")
    if jumps.isEmpty():   # each file is a single run
        return slim.join(slim.where("offset = 0").select("file"), "file").select("file", "offset", F.lit(True).alias("reached"))
    order = Window.partitionBy("file").orderBy("offset")
    aims = jumps.select("file", F.col("next").alias("offset"), F.lit(True).alias("aim")).distinct()
    after_jump = F.lag(F.coalesce(F.col("next") != F.col("end"), F.lit(True)), 1, True).over(order)
    runs = (slim.join(aims, ["file", "offset"], "left")
            .withColumn("head", (after_jump | F.col("aim").isNotNull()).cast("long"))
            .withColumn("run", F.sum("head").over(order)))
    runs = stored(runs.select("file", "offset", "next", "run"), "runs")
    nodes = runs.groupBy("file", "run").agg(F.min("offset").alias("start"), F.max_by("next", "offset").alias("to"))
    pointers = stored(nodes.select("file", F.col("start").alias("at"), "to"), "pointers")
    reached, known = pointers.where("at = 0").select("file", "at"), -1
    while (count := reached.count()) != known:
        known = count
        further = reached.join(pointers, ["file", "at"]).where("to is not null").select("file", F.col("to").alias("at"))
        reached = stored(reached.unionByName(further).distinct(), "reached")
        onward = pointers.select("file", F.col("at").alias("to"), F.col("to").alias("beyond"))
        pointers = stored(pointers.join(onward, ["file", "to"]).select("file", "at", F.col("beyond").alias("to")), "pointers")
    starts = nodes.join(reached.withColumnRenamed("at", "start"), ["file", "start"]).select("file", "run")
    return runs.join(starts, ["file", "run"]).select("file", "offset", F.lit(True).alias("reached"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write ``pages`` to archives and list the records read back from them."""
    path = new_job_dir(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), path)
    number = lambda c: F.expr(f"try_cast(regexp_extract({c}, 'urn:page:([-0-9]+)', 1) AS bigint)")
    return read_archives(spark, path, payloads=False).select(
        number("record_id").alias("page_id"), F.col("http_length").alias("payload_bytes"),
        F.when(F.col("type") == "response", F.col("payload_digest"))
        .otherwise(F.regexp_replace("digest", "^sha1:", "")).alias("payload_digest"),
        F.col("type").alias("record_type"), number("refers_to").alias("refers_to"))
