"""Write pages to WARC archives and assemble WARC records into captures.

A capture is a response, or a revisit of an earlier one, plus its associated request and metadata
records. These records may appear in any order and in different files, so they are joined on their
``WARC-Concurrent-To`` identifiers.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    length,
    lit,
    lpad,
    md5,
    regexp_extract,
    regexp_replace,
    struct,
    substring,
    to_json,
    translate,
    try_to_timestamp,
    when,
)

from cellcohort.llm.tables import stored
from cellcohort.llm.warc_files import write_records
from cellcohort.operators.grouping import aggregate
from cellcohort.operators.joins import broadcast_if_small, join_skewed
from cellcohort.runtime import staged

CAPTURES_PER_FILE = 10_000
RECORDS_PER_CAPTURE = 3
# The profile that WARC 1.1 defines for a revisit whose payload is unchanged.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv() and by RFC 4648.
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write a request, a response or revisit, and a metadata record per row to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    key becomes the response and the others become revisits. Null keys sort first, and exactly one
    of any duplicate rows is the response. Null HTML gives an empty payload, and pages are never
    truncated. The metadata is JSON with the row's ``key`` and unmodified ``url``. In headers, a
    missing URL becomes ``about:blank``, and whitespace and control characters become ``%20``.
    Other columns are ignored, and empty input gives an empty archive.
    """
    df = pages.select(
        col(key).alias("key"),
        col(url).alias("url"),
        coalesce(col(html).cast("binary"), lit(b"")).alias("payload"),
    ).selectExpr(
        "*",
        "sha1(payload) AS sha1",
        "length(payload) AS size",
        "monotonically_increasing_id() AS row",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with staged(df) as staged_pages:
        digest_groups = aggregate(
            staged_pages.filter(f"size >= {min_revisit_bytes}"),
            ["sha1"],
            "max(struct(key, url, row)) AS original",
            "count(*) AS copies",
        )
        with staged(digest_groups.filter("copies > 1").drop("copies")) as originals:
            joined = join_skewed(
                staged_pages, broadcast_if_small(originals), ["sha1"], "left"
            )
            records = _build_transaction_records(joined, output_dir, date)
            write_records(records, output_dir, RECORDS_PER_CAPTURE * captures_per_file)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one nested row per response or revisit in the output of ``warc_files.read_records``.

    Each row has ``record_id``, ``record_type``, ``target_uri``, ``date``, ``http_head``,
    ``request``, a ``metadata`` array, ``payload``, ``payload_bytes`` and ``payload_digest``
    (Base32 SHA-1, computed from the bytes that were read). A revisit gets the payload of the
    response that it refers to, which is described in ``original``.

    A record belongs to a capture if either references the other as concurrent, or both reference
    a third ID that no other capture does. A missing request or original is null, and missing
    metadata is an empty array. If several requests match, the one with the lowest ID is used.
    Orphan records are dropped.
    """
    records = stored(
        records.filter("record_type IN ('request', 'response', 'revisit', 'metadata')")
    )
    is_capture = col("record_type").isin("response", "revisit")
    attachments = stored(
        _join_attachments(records.filter(is_capture), records.filter(~is_capture))
    )
    captures = join_skewed(
        records.filter(is_capture).selectExpr(
            "*", "bigint(length(payload)) AS payload_bytes", "sha1(payload) AS sha1"
        ),
        attachments,
        ["record_id"],
        "left",
    ).withColumn("metadata", coalesce("metadata", array()))

    payload_cols = ["payload", "payload_bytes", "sha1"]
    responses = captures.filter("record_type = 'response'")
    revisits = captures.filter("record_type = 'revisit'").drop(*payload_cols)
    referenced_ids = (
        records.filter("record_type = 'revisit'").select("refers_to").distinct()
    )
    originals = (
        responses.selectExpr(
            "record_id AS refers_to",
            *payload_cols,
            "struct(record_id, target_uri, metadata) AS original",
        )
        .join(referenced_ids, "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved_revisits = join_skewed(revisits, originals, ["refers_to"], "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "record_id",
        "record_type",
        "target_uri",
        try_to_timestamp("date").alias("date"),
        "http_head",
        "request",
        "metadata",
        "payload",
        "payload_bytes",
        _hex_to_base32("sha1").alias("payload_digest"),
        "declared_digest",
        "original",
    )


def _join_attachments(captures: DataFrame, attachments: DataFrame) -> DataFrame:
    """Collect each capture's ``request`` and ``metadata`` without shuffling response bodies."""
    links = attachments.selectExpr(
        "explode(array_union(array(record_id), concurrent_to)) AS link",
        "record_type",
        "struct(record_id, http_head, payload) AS member",
    ).selectExpr("*", "link = member.record_id AS is_member_id")
    joined = join_skewed(links, _capture_join_keys(captures), ["link", "is_member_id"])
    metadata = (
        "struct(member.record_id, make_valid_utf8(string(member.payload)) AS content)"
    )
    return aggregate(
        joined,
        ["record_id"],
        "min(member) FILTER (WHERE record_type = 'request') AS request",
        f"sort_array(collect_set({metadata}) FILTER (WHERE record_type = 'metadata')) AS metadata",
    )


def _capture_join_keys(captures: DataFrame) -> DataFrame:
    """Return each capture's ``link`` join keys, which match a record's ID or one it references.

    An ID referenced by several captures is not used for indirect matches: it is ambiguous, and
    joining on it would attach a record to all of those captures.
    """
    own_ids = captures.selectExpr(
        "record_id", "record_id AS link", "false AS is_member_id"
    )
    refs = captures.selectExpr("record_id", "explode(concurrent_to) AS link", "true")
    referrers = aggregate(
        refs, ["link"], "min(record_id) AS least", "max(record_id) AS greatest"
    )
    unambiguous_refs = referrers.filter("least = greatest").selectExpr(
        "least", "link", "false"
    )
    return own_ids.union(refs).union(unambiguous_refs).distinct()


def _build_transaction_records(
    pages: DataFrame, output_dir: str, date: str
) -> DataFrame:
    """Build consecutive request, response or revisit, and metadata records for each page."""

    def make_record_id(row_col: str, role: str) -> Column:
        digest = md5(concat_ws(" ", lit(output_dir), lit(role), col(row_col)))
        uuid_pattern = "(.{8})(.{4}).(...).(...)(.+)"
        return regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    def sanitize_uri(url: str) -> Column:
        escaped = regexp_replace(url, r"[\x00-\x20\x7f]", "%20")
        return when(col(url) != "", escaped).otherwise("about:blank")

    def build_record(
        record_type: Column | str, record_id: Column, block: Column, fields: dict
    ) -> Column:
        header = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": col("uri"),
            **fields,
            "Content-Length": length(block),
        }
        return concat(_format_header("WARC/1.1", header), block, lit(b"\r\n\r\n"))

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        fields = {"WARC-Concurrent-To": col("capture_id"), "Content-Type": content_type}
        return build_record(
            record_type, make_record_id("row", record_type), block, fields
        )

    is_revisit = col("original.row") != col("row")
    response_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    capture = build_record(
        when(is_revisit, "revisit").otherwise("response"),
        col("capture_id"),
        concat(response_header, when(is_revisit, lit(b"")).otherwise(col("payload"))),
        {
            "WARC-Payload-Digest": concat(lit("sha1:"), _hex_to_base32("sha1")),
            "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": when(
                is_revisit, make_record_id("original.row", "capture")
            ),
            "WARC-Refers-To-Target-URI": when(is_revisit, sanitize_uri("original.url")),
            "WARC-Refers-To-Date": when(is_revisit, date),
            "Content-Type": "application/http;msgtype=response",
        },
    )
    request_target = regexp_extract("uri", "://[^/?#]*/?([^#]*)", 1)
    request_header = _format_header(
        concat(lit("GET /"), request_target, lit(" HTTP/1.1")),
        {"Host": regexp_extract("uri", "://([^/?#]*)", 1)},
    )
    request = build_concurrent_record(
        "request", "application/http;msgtype=request", request_header
    )
    metadata_json = to_json(struct("key", "url")).cast("binary")
    metadata = build_concurrent_record("metadata", "application/json", metadata_json)
    df = pages.withColumns(
        {"uri": sanitize_uri("url"), "capture_id": make_record_id("row", "capture")}
    )
    return df.select(explode(array(request, capture, metadata)).alias("record"))


def _format_header(start_line: Column | str, fields: dict[str, Column | str]) -> Column:
    """Serialize the start line, non-null header fields and terminating blank line as bytes."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n")).cast("binary")


def _hex_to_base32(sha1: str) -> Column:
    """Convert a hex SHA-1 digest to Base32. Every ten hex digits map to eight Base32 digits."""
    chunks = [
        lpad(conv(substring(sha1, i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)
    ]
    return translate(concat(*chunks), SPARK_DIGITS, BASE32_DIGITS)
