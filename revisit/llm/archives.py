"""Convert legacy ARC web archives to WARC with payload deduplication, and read WARC files as a DataFrame.

Conversion makes two passes. The first indexes each capture's payload digest and aggregates by digest
to select the originals. The second rewrites each ARC file as one WARC file, storing duplicate captures
as revisit records. Payloads are streamed within a task and never shuffled.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.llm.archive_formats import (
    ArcRecord,
    iter_arc_records,
    create_archive,
    open_archive,
    sha256,
    split_http,
    build_warc_record,
    iter_warc_records,
)
from revisit.llm.batches import Batches, map_batches_to_rows
from revisit.operators.skew import compute_salts, lookup
from revisit.sources.files import Files, join
from revisit.sources.workspace import materialize

# Values defined by the WARC 1.1 specification.
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_RESPONSE = "application/http;msgtype=response"

_GZIP_LEVEL = 3
_RECORD_SCHEMA = """path string, record_id string, record_type string, url string, date string, ip string,
    refers_to string, http_head string, payload_bytes long, payload_digest string, payload binary"""


def http_header(name: str) -> Column:
    """Extract a header value from the ``http_head`` column, or null if it is missing or empty."""
    value = F.regexp_extract(
        "http_head", rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(value, F.lit(""))


def _list_archives(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of every archive under ``folder``, with partitions balanced by file size."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return spark.read.load(str(folder), "binaryFile", **options).select("path")


def _iter_paths(batches: Batches) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _iter_records_with_ids(path: str) -> Iterator[tuple[int, str, ArcRecord]]:
    """Yield each ARC record with its index and a deterministic WARC record id."""
    with open_archive(path) as stream:
        for record_index, record in enumerate(iter_arc_records(stream, path)):
            yield record_index, f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{record_index}').urn}>", record


def _index_responses(batches: Batches, min_bytes: int) -> Iterator[tuple]:
    for path in _iter_paths(batches):
        for record_index, record_id, record in _iter_records_with_ids(path):
            head, payload = split_http(record.content)
            if head and len(payload) >= min_bytes:
                yield path, record_index, record_id, record.url, record.date, head.decode(
                    "latin-1"
                ), sha256(
                    payload
                )


def _to_warc_record(
    record_id: str, record: ArcRecord, warcinfo_id: str, original: dict | None
) -> bytes:
    head, payload = split_http(record.content)
    headers = {
        "WARC-Type": (
            "response" if head or record.url.startswith("dns:") else "resource"
        ),
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.url,
        "WARC-IP-Address": None if record.ip in ("-", "0", "0.0.0.0") else record.ip,
        "WARC-Warcinfo-ID": warcinfo_id,
        "WARC-Payload-Digest": f"sha256:{sha256(payload)}",
        "Content-Type": (
            _HTTP_RESPONSE
            if head
            else record.content_type if "/" in record.content_type else None
        ),
    }
    if original is None:
        return build_warc_record(headers, record.content)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
    return build_warc_record(headers | revisit_headers, head)


def _to_warcinfo_record(record_id: str, record: ArcRecord, file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    version = record.content.splitlines()[0].decode("latin-1")
    fields = f"format: WARC File Format 1.1\r\nconverted-from: {record.url}\r\narc-version: {version}\r\n"
    return build_warc_record(headers, fields.encode())


def _convert_archives(batches: Batches, folder: str) -> Iterator[tuple]:
    for archive in (row for batch in batches for row in batch.to_pylist()):
        path = archive["path"]
        originals = {
            revisit["number"]: revisit["original"]
            for revisit in archive["revisits"] or ()
        }
        stem = path.rpartition("/")[2].removesuffix(".gz").removesuffix(".arc")
        file_name = f"{stem}-{sha256(path.encode())[:16]}.warc.gz"
        warcinfo_id = None
        record_count = 0
        with create_archive(join(folder, file_name)) as output:
            for record_index, record_id, record in _iter_records_with_ids(path):
                if record.is_version_block:
                    warcinfo_id, warc_record = record_id, _to_warcinfo_record(
                        record_id, record, file_name
                    )
                else:
                    warc_record = _to_warc_record(
                        record_id, record, warcinfo_id, originals.get(record_index)
                    )
                # Compress each record as a separate gzip member so that readers can seek to it.
                output.write(gzip.compress(warc_record, _GZIP_LEVEL, mtime=0))
                record_count += 1
        yield path, file_name, record_count, len(originals)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 100,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert ``.arc`` and ``.arc.gz`` files under ``source`` to WARC in ``target`` and return a per-file report.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated: the one with the
    lowest ``precedence`` remains a response and the rest become revisit records. ``precedence`` is an expression
    over ``url``, ``date`` and ``http_head`` and defaults to the date. Nulls sort last. Ties, including repeated
    captures, are broken by file path and record index.

    Empty and very large payloads need no special handling. If there are no archives, no WARC files are
    written. A corrupt record fails the job with its file path and index. ``target`` must not exist and is
    created only once the output is complete. Both folders must be on a file system supported by PyArrow.
    """
    files = Files(spark)
    archives_df = _list_archives(spark, source, "arc")
    if files.exists(target):
        raise FileExistsError(target)
    schema = "path string, number long, record_id string, url string, date string, http_head string, digest string"
    index_df = map_batches_to_rows(
        archives_df, partial(_index_responses, min_bytes=min_revisit_bytes), schema
    )
    index_df = materialize(
        index_df.withColumn(
            "rank", F.col("date") if precedence is None else precedence
        ).drop("http_head")
    )
    first_capture = "min(struct(rank IS NULL AS unranked, rank, path, number, record_id, url, date)) AS first"
    originals_df = (
        index_df.groupBy("digest")
        .agg(F.expr(first_capture), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    originals_df = originals_df.selectExpr(
        "digest", "struct(first.record_id, first.url, first.date) AS original"
    )
    captures_df = index_df.select("path", "number", "record_id", "digest")
    duplicates_df = lookup(
        captures_df,
        originals_df,
        ["digest"],
        "inner",
        compute_salts(captures_df, ["digest"]),
    )
    # Each collected list is bounded by the record count of a single file.
    revisits = duplicates_df.filter("record_id != original.record_id").groupBy("path")
    revisits = revisits.agg(
        F.collect_list(F.struct("number", "original")).alias("revisits")
    )
    # Each row is tiny but represents a whole file, so prevent Spark from coalescing the partitions.
    manifest_df = archives_df.join(revisits, "path", "left").repartition(
        max(1, archives_df.rdd.getNumPartitions())
    )
    with files.draft(files.parent(target)) as staging_dir:
        schema = "source string, name string, n_records long, n_revisits long"
        report_df = materialize(
            map_batches_to_rows(
                manifest_df,
                partial(_convert_archives, folder=files.qualified(staging_dir)),
                schema,
            )
        )
        files.write_bytes(join(staging_dir, "_SUCCESS"), b"")
        files.move(staging_dir, target)
    return report_df


def read_warc(
    spark: SparkSession, folder: str, include_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into a DataFrame with one row per record.

    ``payload`` is null unless ``include_payloads`` is set. Size and hex SHA-256 are computed from the bytes read.
    Revisit records have no payload, so their payload columns are null; :func:`resolve_revisits` populates them.
    """

    def parse_records(batches: Batches) -> Iterator[tuple]:
        header_names = (
            "record-id",
            "type",
            "target-uri",
            "date",
            "ip-address",
            "refers-to",
        )
        for path in _iter_paths(batches):
            with open_archive(path) as stream:
                for headers, block in iter_warc_records(stream, path):
                    head, payload = split_http(block)
                    payload_fields = (
                        len(payload),
                        sha256(payload),
                        payload if include_payloads else None,
                    )
                    payload_fields = (
                        (None, None, None)
                        if headers.get("warc-type") == "revisit"
                        else payload_fields
                    )
                    yield path, *(
                        headers.get(f"warc-{name}") for name in header_names
                    ), head.decode("latin-1"), *payload_fields

    records_df = map_batches_to_rows(
        _list_archives(spark, folder, "warc"), parse_records, _RECORD_SCHEMA
    )
    return records_df.withColumn("date", F.try_to_timestamp("date"))


def resolve_revisits(
    records_df: DataFrame, original_cols: Sequence[str] = ("url", "date")
) -> DataFrame:
    """Populate the payload columns of revisit records from :func:`read_warc` by joining to their originals.

    The added ``original`` struct holds the referenced record's ``original_cols``. It is null for non-revisit
    records and for revisits whose original is not in ``records_df``.
    """
    payload_cols = ("payload_bytes", "payload_digest", "payload")
    is_revisit = F.expr("record_type <=> 'revisit'")
    non_revisits_df = records_df.filter(~is_revisit)
    revisits_df = records_df.filter(is_revisit).drop(*payload_cols)
    originals_df = non_revisits_df.filter("record_id IS NOT NULL").dropDuplicates(
        ["record_id"]
    )
    originals_df = originals_df.select(
        F.col("record_id").alias("refers_to"),
        F.struct(*original_cols).alias("original"),
        *payload_cols,
    )
    resolved_df = lookup(
        revisits_df,
        originals_df,
        ["refers_to"],
        salts=compute_salts(revisits_df, ["refers_to"]),
    )
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)
