"""Store web pages as WARC records with deduplicated payloads, and read them back."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    format_string,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sha1,
    sha2,
    struct,
    to_json,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from propensa.llm.frames import checkpoint_and_cleanup, salt, utf8_bytes
from propensa.llm.warc.source import read_warc

PAGE_ID_HEADER = "WARC-Page-ID"
NO_URL = "about:blank"

# Standard WARC profile for a revisit whose payload digest matches that of an earlier record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into a record for ``write_warc``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id
    becomes a ``response``. The others become ``revisit`` records, which reference it and have no payload.

    A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and null ids sort last.
    Ties are broken by URL, and only one copy of a duplicate row can be the response. Empty input returns no records.
    """
    url = coalesce("url", lit(NO_URL)).alias("url")
    page_key = struct(col("page_id").isNull().alias("unnumbered"), "page_id", url)
    df = pages.select(page_key.alias("page"), utf8_bytes("html").alias("payload"))
    df = df.withColumns(
        {"content": unhex(sha2("payload", 256)), "salt": salt(pages, "page")}
    )
    min_page_across_salts = F.min(F.min("page")).over(Window.partitionBy("content"))
    canonical_pages = df.groupBy("content", "salt").agg(
        min_page_across_salts.alias("first")
    )
    copy_number = row_number().over(
        Window.partitionBy("content", "salt", "page").orderBy("page")
    )
    df = df.join(canonical_pages, ["content", "salt"]).withColumn("copy", copy_number)

    payload_size = length("payload")
    is_revisit = (payload_size >= min_revisit_bytes) & (
        (col("page") != col("first")) | (col("copy") > 1)
    )
    headers = {
        PAGE_ID_HEADER: col("page.page_id").cast("string"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("first.url")),
    }
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page", col("copy")).alias("record_id"),
        lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        col("page.url").alias("target_uri"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("first", lit(1))).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(http_head, payload_size).cast("binary").alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_pages(
    spark: SparkSession, path: str, payload_exprs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read archived pages as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html``.

    A revisit gets its response's page id as ``refers_to``, along with that response's content; both are
    null if the response is missing. ``payload_exprs`` maps column names to expressions over ``payload`` to
    return instead of ``html``. They are evaluated before the join so that only their results are shuffled.
    """
    payload_exprs = payload_exprs or {"html": col("payload").cast("string")}
    page_id = try_element_at("headers", lit(PAGE_ID_HEADER.lower())).try_cast("long")
    page_cols = (
        page_id.alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
    )

    responses = read_warc(spark, path, "record_type = 'response'").withColumns(
        dict(payload_exprs)
    )
    responses = checkpoint_and_cleanup(
        responses.select(*page_cols, "record_id", *payload_exprs)
    )
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = revisits.select(
        *page_cols,
        salt(revisits, "record_id").alias("salt"),
        col("refers_to").alias("record_id"),
    )
    revisits = checkpoint_and_cleanup(revisits)

    # Salt the join to avoid skew on frequently revisited responses: replicate each one per salt that references it.
    originals = responses.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    salted_originals = (
        revisits.select("record_id", "salt").distinct().join(originals, "record_id")
    )
    pages = revisits.join(salted_originals, ["record_id", "salt"], "left").unionByName(
        responses, allowMissingColumns=True
    )
    return pages.select("page_id", "url", "record_type", "refers_to", *payload_exprs)


def sha1_base32(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC. Every ten hex digits encode to eight characters."""
    hex_chunks = regexp_extract_all(sha1(content), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def _record_id(page_col: str, copy_number: Column) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's id and task retries write the same ids."""
    name = to_json(
        struct(col(page_col).alias("page"), "content", copy_number.alias("copy"))
    )
    return regexp_replace(
        md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
