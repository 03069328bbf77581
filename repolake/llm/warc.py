"""Write web pages to WARC archives and read archives back in parallel.

Spark's own text writer and reader do the input and output, so archives may lie in
any storage that Spark reaches, and large ones are read in pieces.  The reader
cuts a file wherever the words that open a record occur.  Such a place is only
a candidate, since a page may hold the same words.  Each candidate names its
successor by its length, and only what the chain from the start of the file
reaches is a record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.session import stored

MAGIC, END = "WARC/1.0\r\n", "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
# Payloads from this size on are written once, and pages that repeat them refer to the first.
MIN_REVISIT = 1000
RECORDS_IN_FILE = 50_000
# Tasks over which the revisits of one response are spread.
SALTS = 32


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to a new folder.

    Of pages with the same payload of at least MIN_REVISIT bytes, the one with the largest
    page_id is a response and the others are revisits of it.  A null html is an empty payload, and a
    null url is left out.  Rows without a page_id never are the one that others refer to.
    """
    html = F.coalesce("html", F.lit(""))
    sized = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"),
                         F.sha1(html.cast("binary")).alias("digest"))
    # Stored first, so that Spark knows its size and leaves the pages where they are if it is small.
    repeated = stored(sized.where(F.col("bytes") >= MIN_REVISIT).groupBy("digest")
                      .agg(F.max("page_id").alias("response"), F.count("*").alias("n"))
                      .where("n > 1 and response is not null"), "warc-repeated")
    revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("response"))
    block = F.when(revisit, F.lit("")).otherwise(F.concat(F.lit(HTTP), "html"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    uri = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(MAGIC), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(uri("page_id"), F.lit("<urn:page:>"))),
        field("WARC-Date", F.lit(stamp)), field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Refers-To", F.when(revisit, uri("response"))),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    (sized.join(repeated, "digest", "left").select(record.alias("value")).write
     .option("lineSep", END).option("maxRecordsPerFile", RECORDS_IN_FILE).text(folder))


def _parsed(text: Column) -> dict[str, Column]:
    """What a candidate holds, if it is a record: ``text`` is all that follows MAGIC."""
    head = F.substring_index(text, END, 1)
    value = lambda name: F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(value(name), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    length = value("Content-Length").try_cast("long")
    http = F.when(length > 0, F.octet_length(F.substring_index(F.substr(text, F.length(head) + 5), END, 1)) + 4)
    skip = F.octet_length(head) + 4 + F.coalesce(http, F.lit(0))
    payload = F.substring(text.cast("binary"), skip + 1, (length - F.coalesce(http, F.lit(0))).cast("int"))
    return {"page_id": page("WARC-Record-ID"), "record_type": value("WARC-Type"), "refers_to": page("WARC-Refers-To"),
            "size": F.octet_length(head) + len(MAGIC) + 4 + length + len(END),
            "payload_bytes": F.octet_length(payload).cast("long"), "payload_digest": F.sha1(payload)}


def _linked_runs(candidates: DataFrame) -> DataFrame:
    """Add ``reached``: whether the chain from the start of the file reaches a candidate.

    Candidates that each name the next one as successor form a run.  A file has one run unless a
    payload holds MAGIC.  Between runs the pointers are doubled in every round.
    """
    by_offset = Window.partitionBy("file").orderBy("offset")
    broken = ~F.lag("successor").over(by_offset).eqNullSafe(F.col("offset"))
    runs = stored(candidates.withColumn("broken", broken.cast("int"))
                  .withColumn("run", F.sum("broken").over(by_offset)).drop("broken"), "warc-runs")
    reached = runs.where("offset = 0").select("file", "run", F.col("offset").alias("from"))
    ends = runs.groupBy("file", "run").agg(F.max_by("successor", "offset").alias("offset"))
    hops = stored(ends.join(runs.select("file", "offset", F.col("run").alias("to")), ["file", "offset"])
                  .select("file", "run", "to", F.col("offset").alias("from")), "warc-hops")
    while not hops.isEmpty():
        onward = reached.select("file", "run").join(hops, ["file", "run"]).select("file", F.col("to").alias("run"), "from")
        reached = stored(reached.unionByName(onward).groupBy("file", "run").agg(F.min("from").alias("from")), "warc-reached")
        second = hops.select("file", F.col("run").alias("to"), F.col("to").alias("end"), F.col("from").alias("last"))
        hops = stored(hops.join(second, ["file", "to"]).select("file", "run", F.col("end").alias("to"),
                                                               F.col("last").alias("from")), "warc-hops")
    return (runs.join(reached, ["file", "run"], "left")
            .withColumn("reached", F.coalesce(F.col("offset") >= F.col("from"), F.lit(False))).drop("run", "from"))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records of the archives in ``folder``, which are not compressed.

    Returns page_id, payload_bytes, payload_digest (hexadecimal SHA-1), record_type
    and refers_to.  A revisit has the payload of the page that it refers to.  What is no
    record is left out, and archives without records give no rows.
    """
    text, file = F.col("value"), F.col("_metadata.file_path").alias("file")
    scan = spark.read.option("lineSep", MAGIC).text(folder)
    # Texts stay in the archives; each piece is known by its hash.
    pieces = scan.select(file, F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("nth"),
                         F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("mark"),
                         F.struct(*(c.alias(n) for n, c in _parsed(text).items())).alias("found"))
    in_file = Window.partitionBy("file").orderBy("part", "nth")
    # Each piece but the first of a file follows MAGIC, which is where its record would start.
    start = F.sum(F.col("bytes") + len(MAGIC)).over(in_file) - F.col("bytes") - 2 * len(MAGIC)
    placed = (stored(pieces, "warc-pieces").select("file", "mark", "bytes", "found", start.alias("offset")).where("offset >= 0")
              .withColumn("successor", F.col("offset") + F.col("found.size"))
              .withColumn("next", F.col("offset") + F.col("bytes") + len(MAGIC)))
    # A record that reaches beyond its piece holds MAGIC itself.  Its pieces are all up to the next record.
    before = Window.partitionBy("file").orderBy("offset")
    record = F.last(F.when(F.col("reached"), F.struct("offset", "successor", "next")), ignorenulls=True).over(before)
    linked = stored(_linked_runs(placed).withColumn("record", record), "warc-records")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = linked.where("reached and successor <= next").select("found.*").select(columns)
    parts = linked.where("record.successor > record.next and offset < record.successor").select("file", "mark", "offset", "record")
    if not parts.isEmpty():
        # Read their texts again and put them together.  Equal pieces are interchangeable.
        texts = (scan.select(file, F.xxhash64(text).alias("mark"), text)
                 .join(parts.select("file", "mark").distinct(), ["file", "mark"], "left_semi").dropDuplicates(["file", "mark"]))
        whole = (parts.join(texts, ["file", "mark"]).groupBy("file", "record.offset")
                 .agg(F.array_sort(F.collect_list(F.struct("offset", "value"))).alias("all"))
                 .select(F.array_join(F.col("all.value"), MAGIC).alias("value")))
        found = found.unionByName(whole.select(*(c.alias(n) for n, c in _parsed(text).items())).select(columns))
    found = stored(found, "warc-found")
    # Most pages may refer to one response, so its revisits are spread over several tasks.
    revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = found.where(revisit).withColumn("salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
    wanted = revisits.select(F.col("refers_to").alias("page_id")).distinct()
    responses = (found.where("record_type = 'response'").join(wanted, "page_id", "left_semi")
                 .groupBy(F.col("page_id").alias("refers_to"))
                 .agg(F.max_by(F.struct("payload_bytes", "payload_digest"), "payload_bytes").alias("of"))
                 .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    full = (revisits.drop("payload_bytes", "payload_digest").join(responses, ["refers_to", "salt"], "left")
            .select("page_id", "of.payload_bytes", "of.payload_digest", "record_type", "refers_to"))
    return found.where(~revisit).unionByName(full)
