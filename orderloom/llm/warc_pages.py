"""Convert web pages to WARC records, deduplicating repeated payloads with revisit records.

Both writing and reading use the chunk table defined in :mod:`orderloom.llm.warc_files`.
"""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import text_or_empty
from orderloom.llm.warc_files import CHUNK_BYTES, header_field
from orderloom.scratch import materialize

# WARC 1.1 profile for a revisit whose payload is identical to that of an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_ID_FIELD = "WARC-Page-ID"
_DIGEST_PREFIX = "sha256:"


def _build_warc_header(fields: dict[str, Column]) -> Column:
    """Build a WARC record header from ``fields``, omitting null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))


def _described(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Normalize each page and add its payload size, digest and record ID (a name-based UUID)."""
    url = F.regexp_replace(
        F.replace(text_or_empty(url_col), F.lit(" "), F.lit("%20")), r"\p{Cntrl}", ""
    )
    page_hash = F.md5(F.concat_ws(" ", "digest", "url", "id"))
    record_id = F.regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return (
        pages.select(
            F.col(id_col).cast("long").alias("id"),
            F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank")).alias("url"),
            text_or_empty(html_col).cast("binary").alias("payload"),
        )
        .withColumns(
            {"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)}
        )
        .withColumn("record_id", record_id)
    )


def pages_to_chunks(
    pages: DataFrame,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert pages to an ordered chunk table with one record per page and UTF-8 payloads.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    integer ID becomes a response, and the others become revisit records with no payload. The
    aggregation uses digests rather than payloads. ``captured_at`` sets the record timestamp and
    defaults to the current time.

    Null pages are treated as empty, and pages are never truncated. Control characters are stripped
    from URLs, and a null or empty URL becomes ``about:blank``. Null IDs sort last. Rows with the
    same ID, URL and content produce identical records, one per row. Empty input produces no chunks.
    """
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    warc_date = F.lit(captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ"))
    payloads = _described(pages, id_col, url_col, html_col)
    first_record = F.min(
        F.struct(F.col("id").isNull().alias("unnamed"), "id", "record_id", "url")
    )
    originals = materialize(
        payloads.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_record.alias("original"), F.count("*").alias("pages"))
        .filter(F.col("pages") > 1)
        .drop("pages")
    )

    is_revisit = F.col("original.record_id") != F.col("record_id")
    stored_bytes = F.col("stored")
    chunk_no = F.col("chunk_no")
    header = _build_warc_header(
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": warc_date,
            "WARC-Target-URI": F.col("url"),
            _PAGE_ID_FIELD: F.col("id"),
            "WARC-Payload-Digest": F.concat(F.lit(_DIGEST_PREFIX), "digest"),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
            "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length("http_header") + stored_bytes,
        }
    )
    offsets = F.sequence(
        F.lit(1), F.greatest(stored_bytes, F.lit(1)).cast("int"), F.lit(chunk_bytes)
    )
    chunk_length = F.least(stored_bytes, F.lit(chunk_bytes)).cast("int")
    chunks = F.transform(
        offsets, lambda offset: F.substring("payload", offset, chunk_length)
    )
    return (
        payloads.join(originals, "digest", "left")
        .withColumn("stored", F.when(is_revisit, 0).otherwise(F.col("size")))
        .withColumn("http_header", F.format_string(_HTTP_HEADER, "size").cast("binary"))
        .select(
            "record_id",
            header.alias("header"),
            "http_header",
            stored_bytes,
            chunks.alias("cut"),
        )
        .select("*", F.posexplode("cut").alias("chunk_no", "data"))
        .withColumn(
            "is_last", (chunk_no.cast("long") + 1) * chunk_bytes >= stored_bytes
        )
        .drop("stored", "cut")
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the size and digest of its full payload.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``n_chunks``,
    ``payload_bytes``, ``payload_digest``, ``refers_to`` and ``verified``. Size and digest are
    computed at read time. A revisit takes them, and ``refers_to``, from the page it references;
    they are null if that page is missing from ``chunks``. ``verified`` indicates whether the digest
    matches the header, and is null if the header digest is not a hexadecimal SHA-256.
    """
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            header_field("WARC-Type").alias("record_type"),
            header_field(_PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            header_field("WARC-Target-URI").alias("url"),
            (F.col("chunk_no") + 1).alias("n_chunks"),
            F.col("bytes_so_far").alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
            header_field("WARC-Refers-To").alias("target"),
            F.lower(header_field("WARC-Payload-Digest")).alias("stated"),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    revisits = records.filter(is_revisit).drop(*payload_cols)
    non_revisits = records.filter(~is_revisit)
    targets = materialize(
        non_revisits.select("record_id", "page_id", *payload_cols)
        .toDF("target", "refers_to", *payload_cols)
        .join(revisits.select("target").distinct(), "target", "left_semi")
        .dropDuplicates(["target"])
    )
    revisits = revisits.join(targets, "target", "left")
    resolved = non_revisits.unionByName(revisits, allowMissingColumns=True)
    header_digest = F.regexp_extract("stated", f"^{_DIGEST_PREFIX}([0-9a-f]{{64}})$", 1)
    verified = F.when(header_digest != "", header_digest == F.col("payload_digest"))
    return resolved.withColumn("verified", verified).drop("target", "stated")
