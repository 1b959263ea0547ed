"""Read and write web archive (WARC) files, and derive metadata and plain text from them.

A *record* is a row with ``headers``, an ordered array of ``name`` and ``value`` structs, and a
binary ``block``. From each response, :func:`derive_records` builds a metadata record (as in WAT
files) and a plain-text conversion record (as in WET files). Records are never shuffled.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from epimart.functions.frames import (
    explode_alternatives,
    let,
    alias_columns,
    with_computed_columns,
)
from epimart.llm.frames import as_bytes, limit_arrow_batch_size
from epimart.llm.tasks import warc_files
from epimart.llm.tasks.http_responses import parse_responses
from epimart.runtime import materialize
from epimart.storage.files import Folder

_HEADERS_TYPE = "array<struct<name: string, value: string>>"
_RECORD_SCHEMA = (
    f"file string, record_no long, headers {_HEADERS_TYPE}, block binary, error string"
)
_RESPONSE_SCHEMA = f"""
    status int, headers {_HEADERS_TYPE}, block_digest string, payload_digest string, error string,
    text string, title string, metas {_HEADERS_TYPE}, links array<struct<tag: string, url: string>>
"""
_INDEXED_HEADERS = {
    "warc_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "concurrent_to": "WARC-Concurrent-To",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "block_digest": "WARC-Block-Digest",
    "source_payload_digest": "WARC-Source-Payload-Digest",
}


def get_header(name: str, headers_col: str = "headers") -> Column:
    """Return the value of the first header matching ``name`` case-insensitively, or null."""
    matches = F.filter(headers_col, lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def build_headers(values: dict[str, Column]) -> Column:
    """Build a headers array in the given order, dropping headers with null values."""
    fields = (
        struct(*alias_columns({"name": lit(k), "value": v})) for k, v in values.items()
    )
    return F.filter(array(*fields), lambda field: field["value"].isNotNull())


def record_id(*parts: Column) -> Column:
    """Build a record id from a name-based UUID, so ids are deterministic across reruns."""

    def format_uuid_urn(hex_digest: Column) -> Column:
        spans = [(1, 8), (9, 4), (14, 3), (18, 3), (21, 12)]
        groups = (substring(hex_digest, start, length) for start, length in spans)
        return format_string("<urn:uuid:%s-%s-3%s-8%s-%s>", *groups)

    return let(md5(concat_ws("\n", *parts)), format_uuid_urn)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all plain or gzipped WARC files under ``path``, adding ``file`` and ``record_no``.

    Files are streamed, so they can be any size. A corrupt file yields its records up to the point
    of corruption, followed by one row with an ``error`` and no record.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    binary_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    file_paths = binary_files.select(col("_metadata.file_path").alias("file"))
    return file_paths.mapInArrow(
        partial(warc_files.read, schema=to_arrow_schema(schema)), schema
    )


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata record for each response, plus a conversion record if it contains text.

    Both reference the response by id, URI and date, and include its payload digest. The metadata
    record also references the conversion record. Its JSON block contains the response's original
    WARC and HTTP headers, its recomputed digests, and the page's title, meta tags and links. The
    conversion block contains all visible text of an HTML or plain-text payload, in UTF-8.

    Null, non-HTTP and undecodable responses produce only a metadata record with the error.
    Responses without an id are referenced by one generated from their content. Other record types
    and rows without headers are skipped. Duplicate responses produce duplicate records. Long
    payloads are not truncated, extra columns are ignored, and empty input produces no records.
    """
    limit_arrow_batch_size(records.sparkSession)
    response_type = StructType.fromDDL(_RESPONSE_SCHEMA)
    arrow_type = to_arrow_type(response_type)
    parse_udf = arrow_udf(
        lambda blocks: parse_responses(blocks, arrow_type), response_type
    )
    responses = records.where(lower(get_header("WARC-Type")) == "response").select(
        "headers", parse_udf(as_bytes(col("block"))).alias("http")
    )
    fallback_id = record_id(to_json("headers"), col("http.block_digest"))
    sources = with_computed_columns(
        responses,
        source_id=coalesce(get_header("WARC-Record-ID"), fallback_id),
        uri=get_header("WARC-Target-URI"),
        date=get_header("WARC-Date"),
        digest=coalesce(get_header("WARC-Payload-Digest"), "http.payload_digest"),
    )
    conversion_id = record_id(lit("conversion"), col("source_id"))
    metadata = {
        "type": lit("metadata"),
        "sibling": when(isnotnull("http.text"), conversion_id),
        "content_type": lit("application/json"),
        "block": to_json(_build_wat_envelope()).cast("binary"),
    }
    conversion = {
        "type": lit("conversion"),
        "sibling": lit(None).cast("string"),
        "content_type": lit("text/plain; charset=utf-8"),
        "block": col("http.text").cast("binary"),
    }
    headers = {
        "WARC-Type": col("type"),
        "WARC-Record-ID": record_id(col("type"), col("source_id")),
        "WARC-Date": col("date"),
        "WARC-Target-URI": col("uri"),
        "WARC-Refers-To": col("source_id"),
        "WARC-Concurrent-To": col("sibling"),
        "WARC-Source-Payload-Digest": col("digest"),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2("block", 256)),
        "Content-Type": col("content_type"),
        "Content-Length": octet_length("block").cast("string"),
    }
    derived = sources.select(
        "source_id", "uri", "date", "digest", explode_alternatives(metadata, conversion)
    )
    return derived.dropna(subset="block").select(
        build_headers(headers).alias("headers"), "block"
    )


def write_records(records: DataFrame, location: str, level: int = 1) -> DataFrame:
    """Write records to a new directory and return an index with one row per record.

    Each task writes metadata records to a ``.warc.wat.gz`` file, conversions to a ``.warc.wet.gz``
    and others to a ``.warc.gz``, at the given gzip ``level``. The index's ``file``, ``offset`` and
    ``length`` allow random access to each record. Content-Length is recomputed from the block, null
    blocks are written as empty, and line breaks in headers are replaced with spaces. Rows with null
    headers are skipped.
    """
    limit_arrow_batch_size(records.sparkSession)
    folder = Folder(records.sparkSession, location)
    if folder.exists("."):
        raise FileExistsError(
            f"{location} exists, and files of an earlier run might stay in it"
        )

    def format_header(field: Column) -> Column:
        text = concat(field["name"], lit(": "), field["value"])
        return regexp_replace(text, r"[\r\n]", " ")

    block = as_bytes(col("block"))
    headers = F.filter(
        "headers", lambda field: lower(field["name"]) != "content-length"
    )
    length_header = format_string("Content-Length: %d\r\n\r\n", octet_length(block))
    header_text = concat_ws(
        "\r\n", lit("WARC/1.1"), transform(headers, format_header), length_header
    )
    entry = {column: get_header(name) for column, name in _INDEXED_HEADERS.items()}
    suffix = when(entry["warc_type"] == "metadata", "warc.wat")
    suffix = suffix.when(entry["warc_type"] == "conversion", "warc.wet").otherwise(
        "warc"
    )
    serialized = records.where(isnotnull("headers")).select(
        struct(*alias_columns(entry | {"content_length": octet_length(block)})).alias(
            "entry"
        ),
        suffix.alias("suffix"),
        concat(header_text.cast("binary"), block, lit(b"\r\n\r\n")).alias("record"),
    )
    write_partition = partial(
        warc_files.write, folder=folder.uri(folder.create(".")), level=level
    )
    entry_type = serialized.schema["entry"].dataType.simpleString()
    schema = f"entry {entry_type}, file string, offset long, length long"
    index = serialized.mapInArrow(write_partition, schema)
    return materialize(index.select("entry.*", "file", "offset", "length"))


def write_derived_records(records: DataFrame, location: str) -> DataFrame:
    """Write the metadata (WAT) and text (WET) files for ``records`` and return their index."""
    return write_records(derive_records(records), location)


def _build_wat_envelope() -> Column:
    """Build the struct that describes a response in its metadata record's JSON block."""
    http = col("http")
    source = {
        "record_id": col("source_id"),
        "warc_headers": col("headers"),
        "block_digest": http["block_digest"],
        "payload_digest": http["payload_digest"],
    }
    html_metadata = struct("http.title", "http.metas", "http.links")
    fields = {
        "source": struct(*alias_columns(source)),
        "http": when(isnotnull(http["status"]), struct("http.status", "http.headers")),
        "html": when(isnotnull(http["links"]), html_metadata),
        "error": http["error"],
    }
    return struct(*alias_columns(fields))
