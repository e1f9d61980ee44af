"""Web archives (WARC 1.1): write pages as records, and read archives back safely.

Archives are written by Spark's text writer and read by its text reader, cut
at each occurrence of the version line that starts a record.  A payload may
contain that line too, so an occurrence is only a candidate.  Each candidate
names its successor by its content length; those that the chain from the
start of the file doesn't reach are part of a payload.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from occasio.llm.common import staged, table
from occasio.session import fresh_dir

MAGIC = "WARC/1.1\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32, as archives give it: 40 hex digits become 32 letters, five bits each."""
    # Five hex digits are 20 bits, which are four letters.
    digits = F.sha1(payload)
    return F.concat(*[F.substring(F.lit(BASE32), (F.shiftright(
        F.conv(F.substring(digits, 5 * part + 1, 5), 16, 10).cast("int"), 15 - 5 * i).bitwiseAND(31) + 1), F.lit(1))
        for part in range(8) for i in range(4)])


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 4096) -> None:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) to new archives in folder ``path``.

    Among rows with equal payloads of at least ``revisit_bytes`` bytes, the
    one with the smallest ``page_id`` is a response with the payload; the
    others are revisits that refer to it.  Smaller payloads are all
    responses.  Null html is an empty payload.  Line breaks in an address
    are escaped.  Rows that repeat a response's ``page_id`` are responses too.
    Files are compressed and hold at most ``records_per_file`` records.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"),
                        F.octet_length(payload).alias("bytes"), payload_digest(payload).alias("digest"))
    first = staged(rows.where(F.col("bytes") >= revisit_bytes).groupBy("digest", "bytes").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select(
        F.col("digest").alias("first_digest"), "first_id"), "first_payloads")
    rows = rows.join(first, (F.col("digest") == F.col("first_digest")) & (F.col("bytes") >= revisit_bytes), "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    # A revisit has the head of the response, but no payload.
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    url = F.coalesce(F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")), F.lit(""))
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), page, F.lit(">\r\nWARC-Date: " + date + "\r\nWARC-Target-URI: "), url,
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nWARC-Payload-Length: "), F.col("bytes").cast("string"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)
    rows.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option(
        "maxRecordsPerFile", records_per_file).text(path)


class _Candidate:
    """A possible record: its header, and the digest of as much of its payload as was read."""

    def __init__(self, offset: int, data: bytes):
        head, found, _ = data.partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)
        self.offset, length = offset, fields.get(b"Content-Length", b"")
        self.valid = bool(found) and length.isdigit()
        self.missing = int(length) if self.valid else 0
        self.successor = offset + len(MAGIC) + len(head) + 4 + self.missing + 4 if self.valid else None
        self.fields = {k.decode("latin-1"): v.decode("utf-8", "replace") for k, v in fields.items()}
        self.sha, self.bytes, self.http_head = hashlib.sha1(), 0, b""
        if self.valid:
            self.read(data[len(head) + 4:])

    def read(self, data: bytes) -> None:
        data = data[:self.missing]
        self.missing -= len(data)
        if self.http_head is not None:  # the payload starts after the HTTP head
            self.http_head += data
            _, found, data = self.http_head.partition(b"\r\n\r\n")
            if not found:
                return
            self.http_head = None
        self.sha.update(data)
        self.bytes += len(data)

    def row(self, file: str) -> tuple:
        return (file, self.offset, self.successor if not self.missing else None, self.fields.get("WARC-Type"),
                self.fields.get("WARC-Record-ID"), self.fields.get("WARC-Refers-To"), self.fields.get("WARC-Target-URI"),
                self.fields.get("WARC-Payload-Digest"), self.fields.get("WARC-Payload-Length"),
                self.bytes, b32encode(self.sha.digest()).decode())


CANDIDATE = ("file string, offset long, successor long, type string, record_id string, refers_to string, url string, "
             "stated_digest string, stated_bytes string, payload_bytes long, payload_digest string")


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidates of each file in order; a payload that goes on behind a version line is read on there."""
    file, offset, open_ = None, 0, []
    for batch in batches:
        out = []
        for name, data in zip(batch["file"], batch["data"]):
            data = bytes(data)
            if name != file:
                out += [c.row(file) for c in open_]
                file, offset, open_ = name, 0, []
                # The text before the first version line; empty in a sound archive.
                offset = len(data)
                continue
            for c in open_:
                c.read(MAGIC.encode())
                c.read(data)
            candidate = _Candidate(offset, data)
            if candidate.valid:
                open_.append(candidate)
            out += [c.row(file) for c in open_ if not c.missing]
            open_ = [c for c in open_ if c.missing]
            offset += len(MAGIC) + len(data)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in CANDIDATE.split(", ")])
    yield pd.DataFrame([c.row(file) for c in open_], columns=[c.split()[0] for c in CANDIDATE.split(", ")])


def reachable(candidates: DataFrame) -> DataFrame:
    """The rows of ``candidates`` (``file``, ``offset``, ``successor``) on the chain from the start of their file.

    Pointer jumping: each round, what is reached marks where its pointers
    lead, and every pointer is replaced by that of its goal, so it leaps
    twice as far.  A chain of n records takes about log2(n) rounds.
    """
    state = candidates.select("file", "offset", F.col("successor").alias("jump"), (F.col("offset") == 0).alias("reached")).checkpoint()
    count = 0
    while True:
        now = state.where("reached").count()
        if now == count:
            break
        count = now
        goals = state.select(F.col("file").alias("f"), F.col("offset").alias("o"), F.col("jump").alias("next"))
        jumped = state.join(goals, (F.col("file") == F.col("f")) & (F.col("jump") == F.col("o")), "left").drop("f", "o")
        marks = state.where("reached and jump is not null").select(
            F.col("file").alias("f"), F.col("jump").alias("o"), F.lit(True).alias("marked")).distinct()
        state = (jumped.join(marks, (F.col("file") == F.col("f")) & (F.col("offset") == F.col("o")), "left").select(
            "file", "offset", F.col("next").alias("jump"), (F.col("reached") | F.coalesce("marked", F.lit(False))).alias("reached"))
            .checkpoint())
    reached = state.where("reached").select(F.col("file").alias("f"), F.col("offset").alias("o"))
    return candidates.join(reached, (F.col("file") == F.col("f")) & (F.col("offset") == F.col("o")), "left_semi")


def _whole_file_session(spark: SparkSession) -> SparkSession:
    """A session that reads each file in one task of its own, as offsets are counted from the file's start."""
    session = spark.newSession()
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        session.conf.set(setting, str(1 << 60))
    return session


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in folder ``path``.

    Returns ``file``, ``offset``, ``type``, ``record_id``, ``refers_to``,
    ``url``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in base32).
    Size and digest are computed from the payload as read; a revisit, whose
    payload is elsewhere, has those that its header states.  Version lines
    within payloads start no record.  A file that ends within a record loses
    that record only.  A task reads one file, record by record, whatever its size.
    """
    lines = _whole_file_session(spark).read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("data"))
    found = fresh_dir(spark, "llm", "record_candidates")
    lines.mapInPandas(_candidates, CANDIDATE).write.parquet(found)
    candidates = spark.read.schema(CANDIDATE).parquet(found)
    revisit = F.col("type") == "revisit"
    return reachable(candidates).where("successor is not null").select(
        "file", "offset", "type", "record_id", "refers_to", "url",
        F.when(revisit, F.col("stated_bytes").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("stated_digest", "^sha1:", "")).otherwise(F.col("payload_digest")).alias("payload_digest"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return one row a record."""
    path = fresh_dir(spark, "llm", "archives")
    write_archives(table(spark, base_dir, "pages"), path)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"))
