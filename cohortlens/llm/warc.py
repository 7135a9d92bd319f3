"""WARC archives of web pages: writing, segment reassembly and transfer decoding.

Pages become HTTP response records with chunked transfer framing. Payloads over
``segment_chars`` are cut into continuation records, which may lie in any archive
file. Payloads that several pages share are stored once; the others become revisit
records that refer to it. Reading groups continuation records by the id of the
record they continue, orders them by segment number, verifies the total length and
removes the chunk framing.

Archives are written by Spark's own file writer, so they go to any store Spark can
reach, are committed whole, and a lost task writes its file again.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.common import shared_path, table

CRLF = "\r\n"
RECORD_ID = "urn:page:"
PARSED = (
    "record_id string, record_type string, origin_id string, segment long, total_length long,"
    " payload_digest string, refers_to string, block binary"
)


def _revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """digest, size, keeper of payloads that more than one page has; ``keeper`` is the largest id."""
    groups = pages.groupBy("digest", "size").agg(F.max("id").alias("keeper"), F.count(F.lit(1)).alias("pages"))
    return groups.where((F.col("pages") > 1) & (F.col("size") >= least_bytes)).drop("pages")


def _chunked(payload: Column, chunk_chars: int) -> Column:
    """HTTP chunked framing: hexadecimal byte length, line end, data, line end; a zero chunk ends it.

    Chunks are cut between characters, so the framed text stays valid UTF-8.
    """
    chunks = F.regexp_extract_all(payload, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    framed = F.transform(chunks, lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(CRLF), c, F.lit(CRLF)))
    return F.concat(F.array_join(framed, ""), F.lit(f"0{CRLF}{CRLF}"))


def _record(headers: list[Column], block: Column) -> Column:
    """One record; the line end that the file writer adds completes its two closing ones."""
    lines = [F.lit("WARC/1.1"), *headers, F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block, F.lit(CRLF))


def write_warc(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 1000, segment_chars: int = 65_536, chunk_chars: int = 8_192, records_per_file: int = 2_000,
) -> None:
    """Write every page as a record. Null pages have empty payloads, null addresses stay empty.

    Each file holds at most ``records_per_file`` records of at most ``segment_chars``
    characters, so one file fits a task's memory.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    url = F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\r\n]", "")
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), html.alias("html"))
    rows = rows.withColumns({"digest": F.sha1("html"), "size": F.octet_length("html")})
    shared = _revisits(rows.select("id", "digest", "size"), least_bytes)
    again = rows.select("id", "digest", "size").join(shared, ["digest", "size"]).where("id != keeper").select("id", "keeper").distinct()
    rows = rows.join(again, "id", "left")

    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    uri = F.concat(F.lit("WARC-Target-URI: "), F.col("url"))
    named = lambda label, key: F.concat(F.lit(f"{label}: <{RECORD_ID}"), key, F.lit(">"))
    date = F.lit("WARC-Date: 1970-01-01T00:00:00Z")
    http = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}")
    framed = F.concat(http, F.lit(f"Transfer-Encoding: chunked{CRLF}{CRLF}"), _chunked(F.col("html"), chunk_chars))
    only_head = F.concat(http, F.lit("Content-Length: "), F.col("size"), F.lit(CRLF * 2))
    segments = F.regexp_extract_all(F.when(F.col("keeper").isNull(), framed).otherwise(only_head), F.lit(f"(?s).{{1,{segment_chars}}}"), F.lit(0))
    parts = rows.select("id", "url", "digest", "keeper", segments.alias("segments"))
    parts = parts.select(
        "id", "url", "digest", "keeper", F.size("segments").alias("last"),
        F.aggregate("segments", F.lit(0).cast("long"), lambda n, s: n + F.octet_length(s)).alias("total"),
        F.posexplode("segments").alias("at", "block"),
    )
    several, first = F.col("last") > 1, F.col("at") == 0
    segment = F.when(several, F.concat(F.lit("WARC-Segment-Number: "), F.col("at") + 1))
    ends = F.when(several & (F.col("at") + 1 == F.col("last")), F.concat(F.lit("WARC-Segment-Total-Length: "), F.col("total")))
    record = (
        F.when(~first, _record([
            F.lit("WARC-Type: continuation"), named("WARC-Record-ID", F.concat_ws(":", "id", F.col("at") + 1)),
            named("WARC-Segment-Origin-ID", F.col("id")), segment, ends, date, uri,
        ], F.col("block")))
        .when(F.col("keeper").isNull(), _record([
            F.lit("WARC-Type: response"), named("WARC-Record-ID", F.col("id")), segment, date, uri, digest,
            F.lit("Content-Type: application/http; msgtype=response"),
        ], F.col("block")))
        .otherwise(_record([
            F.lit("WARC-Type: revisit"), named("WARC-Record-ID", F.col("id")), date, uri, digest,
            named("WARC-Refers-To", F.col("keeper")),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            F.lit("Content-Type: application/http; msgtype=response"),
        ], F.col("block")))
    )
    files = parts.select(record.alias("value")).write.option("lineSep", CRLF).option("maxRecordsPerFile", records_per_file)
    files.option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive, gzipped or not; a block ends where its stated length says."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        fields = (line.split(":", 1) for line in data[at:end].decode("utf-8", "replace").split(CRLF)[1:] if ":" in line)
        header = {name.strip().lower(): value.strip() for name, value in fields}
        start = end + 4
        at = start + int(header["content-length"])
        if at > len(data):
            raise ValueError(f"record {header.get('warc-record-id')} is cut off")
        yield header | {"block": data[start:at]}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Raw records of all archives under ``path``, continuation records still apart."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bare = lambda value: value and value.strip("<>")
        number = lambda value: value and int(value)
        for batch in batches:
            for content in batch.column(0):
                rows = [
                    {
                        "record_id": bare(r.get("warc-record-id")), "record_type": r.get("warc-type"),
                        "origin_id": bare(r.get("warc-segment-origin-id")), "segment": number(r.get("warc-segment-number")),
                        "total_length": number(r.get("warc-segment-total-length")), "payload_digest": r.get("warc-payload-digest"),
                        "refers_to": bare(r.get("warc-refers-to")), "block": r["block"],
                    }
                    for r in parse_records(content.as_py())
                ]
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD_BATCH)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, PARSED)


RECORD_BATCH = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("origin_id", pa.string()), ("segment", pa.int64()),
    ("total_length", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string()), ("block", pa.binary()),
])


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records: segments joined in order, their number and total length verified.

    Only records that have segments are shuffled. A missing or surplus segment is an error.
    """
    cut = F.col("segment").isNotNull()
    parts = records.where(cut).groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("origin_id").isNull(), F.col(c))).alias(c) for c in ("record_type", "payload_digest", "refers_to")],
        F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.max("total_length").alias("total_length"),
    )
    block = F.aggregate("parts", F.lit(b""), lambda whole, part: F.concat(whole, part["block"]))
    whole = parts.withColumn("block", block)
    sound = (F.octet_length("block") == F.col("total_length")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    problem = F.concat(F.lit("segments of "), F.col("record_id"), F.lit(" do not add up to its stated length"))
    whole = whole.withColumn("block", F.when(sound, F.col("block")).otherwise(F.raise_error(problem).cast("binary")))
    columns = ["record_id", "record_type", "payload_digest", "refers_to", "block"]
    return records.where(~cut).select(columns).unionByName(whole.select(columns))


def decode_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of an HTTP message, chunk framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    lines = head.decode("latin-1").split(CRLF)[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if fields.get("transfer-encoding", "").lower() != "chunked":
        return fields, body
    data, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return fields, b"".join(data)
        data.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload."""
    path = shared_path(spark, "warc")
    write_warc(table(spark, data_dir, "pages"), path)

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                fields, body = decode_http(r["block"])
                revisit = r["record_type"] == "revisit"
                rows.append({
                    "page_id": int(r["record_id"].removeprefix(RECORD_ID)),
                    "payload_bytes": int(fields["content-length"]) if revisit else len(body),
                    "payload_digest": r["payload_digest"].removeprefix("sha1:") if revisit else hashlib.sha1(body).hexdigest(),
                    "record_type": r["record_type"],
                    "refers_to": int(r["refers_to"].removeprefix(RECORD_ID)) if revisit else None,
                })
            yield pa.RecordBatch.from_pylist(rows, schema=pages)

    pages = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    columns = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return reassemble(read_warc(spark, path)).mapInArrow(payloads, columns)
