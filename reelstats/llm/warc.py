"""Web archives: writing captures as WARC records and merging their indexes.

Pages are written as WARC 1.1 records. Pages with equal payloads are stored once:
the one with the smallest id as a response, the others as revisit records that
refer to it. Every archive file is a run of captures sorted by URL key and time.

Reading an archive gives an index entry per capture. The capture history of a
collection is the merge of all runs: the key space is divided into ranges, and
within a range the sorted runs are merged by a loser tree, so the entries come
out in one global order.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelstats.sources import tables, workspace

# When a page was captured, for pages that don't say.
CAPTURED_AT = "2024-01-01T00:00:00Z"
RECORDS_PER_FILE = 5000
_BREAK = "\r\n\r\n"
_URN = "urn:capture:"
_INDEX = pa.schema(
    {
        "url_key": pa.string(), "captured_at": pa.string(), "page_id": pa.int64(), "record_type": pa.string(),
        "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "run": pa.string(),
        "offset": pa.int64(),
    }
)


def _base32(hexadecimal: str) -> Column:
    @F.pandas_udf("string")
    def convert(values: pd.Series) -> pd.Series:
        return values.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())

    return convert(hexadecimal)


def url_key(url: str | None) -> str:
    """The URL with its host reversed, so that captures of a site sort together."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:  # not a URL; it sorts as it stands
        return (url or "").lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){parts.path or '/'}{query}".lower()


def _record(captured_at: Column) -> Column:
    """A WARC record without its closing line breaks."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(_BREAK),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    # A header line ends at a line break: none may stand in the URL.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{_URN}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), captured_at,
        F.lit("\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32("_sha1"),
        F.when(revisit, F.concat(
            F.lit(f"\r\nWARC-Refers-To: <{_URN}"), F.col("refers_to").cast("string"),
            F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        )).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(_BREAK),
    )
    return F.concat(header, block)


def _capture_time(pages: DataFrame) -> Column:
    """The capture time as archives write it, in UTC. Texts are taken as they are."""
    kind = dict(pages.dtypes).get("captured_at")
    if kind is None:
        return F.lit(CAPTURED_AT)
    when = F.col("captured_at")
    if kind != "string":
        when = F.to_utc_timestamp(when, F.current_timezone()) if kind == "timestamp" else when
        when = F.date_format(when, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.coalesce(when, F.lit(CAPTURED_AT))


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Write ``pages`` (page_id, url, html, perhaps captured_at) as gzip-compressed
    WARC files. A null html is an empty payload and a null url an empty one. Pages
    that share a page_id keep their own payloads, and a page without a page_id is
    always stored whole."""
    captures = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
        _capture_time(pages).alias("captured_at"),
    ).withColumn("_sha1", F.sha1(F.col("html").cast("binary")))
    digests = captures.select("page_id", "_sha1")
    first = digests.groupBy("_sha1").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    revisits = digests.join(first, "_sha1").where("page_id > _first").select(
        "page_id", "_sha1", F.col("_first").alias("refers_to")
    )
    (
        captures.join(revisits.distinct(), ["page_id", "_sha1"], "left")
        .sortWithinPartitions("url", "captured_at", "page_id")
        .select(_record(F.col("captured_at")).alias("value"))
        .write.option("lineSep", _BREAK)  # what ends a record
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(folder)
    )


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields (lower case) and block of every record in a WARC
    file, compressed or not."""
    if content[:2] == b"\x1f\x8b":
        parts = []
        while content:
            member = zlib.decompressobj(31)
            parts.append(member.decompress(content))
            content = member.unused_data
        content = b"".join(parts)
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        block = end + 4 + int(header["content-length"])
        yield at, header, content[end + 4 : block]
        at = block + 4


def _entry(run: str, offset: int, header: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    page = header["warc-record-id"].removeprefix(f"<{_URN}").rstrip(">")
    page = int(page) if page else None
    if header["warc-type"] == "revisit":
        # The payload itself is in the record referred to.
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = header["warc-payload-digest"].removeprefix("sha1:")
        refers_to = int(header["warc-refers-to"].removeprefix(f"<{_URN}").rstrip(">"))
    else:
        size, refers_to = len(payload), None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (url_key(header["warc-target-uri"]), header["warc-date"], page, header["warc-type"], refers_to, size,
            digest, run, offset)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """An index entry for each capture in a folder of WARC files."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                yield _batch([_entry(path, *record) for record in records(content.as_py())])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(indexed, from_arrow_schema(_INDEX))


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    columns = zip(*entries, strict=True) if entries else [()] * len(_INDEX)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(columns, _INDEX, strict=True)], schema=_INDEX
    )


def merge_runs(runs: Sequence[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node remembers the loser
    of its match, so the next winner needs one match per level."""
    width = len(runs)
    heads = [next(run, None) for run in runs]

    def beats(a: int, b: int) -> bool:
        """An exhausted run loses; equal heads come in the order of the runs."""
        if heads[a] is None or heads[b] is None:
            return heads[b] is None and (heads[a] is not None or a < b)
        return (heads[a], a) < (heads[b], b)

    losers = [0] * width
    winners = [0] * width + list(range(width))  # leaves stand behind the inner nodes
    for node in range(width - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if width > 1 else 0
    while width and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (winner + width) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_index(index: DataFrame, rows_per_range: int = 100_000) -> DataFrame:
    """The entries of all runs in one order: by URL key, capture time and page.

    Ranges are cut at all three, so captures of one URL may span several. Every
    output partition is one range and the partitions follow each other.
    """
    key = ["url_key", "captured_at", "page_id"]
    ranges = max(1, index.count() // rows_per_range)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:  # sorted within each run
            for entry in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                url, when, page, *_, run, offset = entry
                # A missing page_id comes first; the offset tells equal captures apart.
                runs.setdefault(run, []).append((url, when, page is not None, page or 0, offset, entry))
        out = []
        for *_, entry in merge_runs([iter(run) for run in runs.values()]):
            out.append(entry)
            if len(out) == 10_000:
                yield _batch(out)
                out = []
        yield _batch(out)

    return (
        index.select(_INDEX.names)
        .repartitionByRange(ranges, *key)
        .sortWithinPartitions("run", *key, "offset")
        .mapInArrow(merged, from_arrow_schema(_INDEX))
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives and return their capture history, read back
    from the files: one row per page with its payload size and digest, whether
    it is stored as a response or a revisit, and what a revisit refers to. Rows that
    repeat a page_id, or have none, are captures of their own. An empty table gives
    an empty history."""
    spark = pages.sparkSession
    run = workspace.new_run_folder(spark, "archives")
    write_archives(pages, f"{run}/warc")
    read_index(spark, f"{run}/warc").write.parquet(f"{run}/index")
    return merge_index(spark.read.parquet(f"{run}/index"))


def page_archives(spark: SparkSession, store: str) -> DataFrame:
    """The capture history of a store's pages."""
    return archive_pages(tables.read_table(spark, store, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "run", "offset"
    )
