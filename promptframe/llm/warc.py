"""Write pages to ZIP-packaged web archives (WACZ) and read their records back.

A package holds uncompressed ZIP members with individually gzipped WARC records, and a CDXJ index
of their offsets. Any record can therefore be fetched with one range read, and a large package can
be read by many tasks in parallel. Files are accessed through ``pyarrow.fs``, using any URI scheme
it supports or the equivalent Hadoop scheme.
"""

import gzip
import hashlib
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import batched, chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from promptframe.llm import warc_records
from promptframe.llm.frames import row_key, spread, store, anti_join_keys
from promptframe.llm.zip_directory import DEFLATED, STORED, ZipMember, list_members
from promptframe.operators.relational import join_lookup

MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 250_000
READ_BYTES = 1 << 19
ROWS_PER_BATCH = 10_000
COMPRESSION_LEVEL = 3
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

PACKAGES_SCHEMA = "path string, records long"
LOCATIONS_SCHEMA = "path string, offset long, length long"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long,"
    " payload_digest string, payload binary, path string, offset long"
)


def write_packages(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row and return :func:`list_packages`.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes a response record and the others become revisit records. Only digests are shuffled to
    find duplicates. Null html is written as an empty payload, a missing url becomes
    ``urn:page:<id>``, and null ids sort first. Duplicate rows produce duplicate records, extra
    columns are ignored, and empty input produces no packages.

    Each task attempt writes to unique file names, and only files from successful attempts are added
    to the folder's manifest. At worst, a lost executor leaves orphaned files.
    """
    fetched_at = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    html = F.coalesce("html", F.lit("")).cast("binary").alias("html")
    pages = pages.select(F.col("page_id").cast("long"), "url", html)
    pages = pages.withColumns(
        {"payload_bytes": F.length("html"), "sha1": F.unhex(F.sha1("html"))}
    )
    key = row_key(["url", "html"], "page_id")
    revisits = _find_revisits(
        pages.where(F.col("payload_bytes") >= min_revisit_bytes), key
    )
    responses = anti_join_keys(pages, key, revisits.select("key"))
    records = responses.unionByName(revisits.drop("key"), allowMissingColumns=True)

    def write_partition(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for first_row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count = _write_package(
                path, chain([first_row], rows), fetched_at, package_bytes
            )
            yield [{"path": path, "records": count}]

    _map_partitions(records, write_partition, PACKAGES_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return list_packages(pages.sparkSession, folder)


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and the number of ``records`` of each package written to ``folder``."""
    return spark.read.schema(PACKAGES_SCHEMA).parquet(f"{folder}/manifest")


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the ``offset`` and ``length`` of every indexed record in the packages at ``path``.

    Only ZIP directories and indexes are read. An index may be deflated or gzipped. A package is
    rejected if it has no index, or if its records are ZIP-compressed, which prevents range reads.
    """

    def locate(rows: Iterator[dict]) -> Iterator[tuple[dict, ...]]:
        for row in rows:
            yield from batched(_read_record_locations(row["path"]), ROWS_PER_BATCH)

    n_partitions = packages.sparkSession.sparkContext.defaultParallelism
    return _map_partitions(
        packages.select("path").dropna().repartition(n_partitions),
        locate,
        LOCATIONS_SCHEMA,
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Fetch and parse the records at ``locations``, coalescing nearby records into one range read.

    For a response, ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from the
    ``payload`` and validated against the header. A revisit has no payload, so both values come from
    its headers.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[list[dict]]:
        for row in rows:
            yield _read_record_range(row["path"], row["records"])

    bucket = F.floor(F.col("offset") / READ_BYTES).alias("stretch")
    bucketed = locations.select(
        "path", bucket, F.struct("offset", "length").alias("record")
    )
    read_ranges = (
        spread(bucketed, "path", "stretch")
        .groupBy("path", "stretch")
        .agg(F.collect_set("record").alias("records"))
    )
    return _map_partitions(read_ranges, read_partition, RECORDS_SCHEMA)


def read_packages(packages: DataFrame) -> DataFrame:
    """Return all indexed records of the packages at ``path``; see :func:`read_records`."""
    return read_records(locate_records(packages))


def to_arrow_uri(path: str) -> str:
    """Convert a Spark path to the equivalent Arrow URI.

    Spark treats path characters literally, whereas Arrow expects URIs to be percent-encoded.
    """
    if not (uri_match := re.fullmatch(r"([a-z][a-z0-9]+):(//[^/]*)?(/.*)", path)):
        return path
    scheme, authority, file_path = uri_match.groups("")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{authority}{quote(file_path)}"


def _find_revisits(pages: DataFrame, key: Column) -> DataFrame:
    content_hash = F.unhex(F.sha2("html", 256))
    digests = pages.withColumns({"key": key, "content": content_hash}).drop("html")
    digests = store(digests, "page_digests")
    originals = digests.groupBy("content").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("pages")
    )
    revisits = (
        join_lookup(digests, originals.where("pages > 1"), "content", "inner")
        .where(F.struct("page_id", "url") != F.col("original"))
        .withColumn("refers_to", F.col("original.page_id"))
        .withColumn("refers_to_url", F.col("original.url"))
    )
    return store(revisits.drop("content", "original", "pages"), "revisits")


def _write_package(
    path: str, pages: Iterable[dict], fetched_at: datetime, max_bytes: int
) -> int:
    """Stream pages into one package up to its byte or record limit, and return the record count."""
    fs, file_path = FileSystem.from_uri(to_arrow_uri(path))
    fs.create_dir(posixpath.dirname(file_path))
    index_lines = []
    size = 0
    digest = hashlib.sha256()
    with fs.open_output_stream(file_path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as package:
        with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                record, entry = warc_records.format_record(page, fetched_at)
                compressed = gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
                entry |= {"offset": size, "length": len(compressed)}
                entry["filename"] = posixpath.basename(WARC_MEMBER)
                index_lines.append(warc_records.format_index_line(entry, fetched_at))
                digest.update(compressed)
                size += member.write(compressed)
                if size >= max_bytes or len(index_lines) >= MAX_PACKAGE_RECORDS:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(INDEX_MEMBER, index)
        contents = {
            WARC_MEMBER: (size, digest),
            INDEX_MEMBER: (len(index), hashlib.sha256(index)),
        }
        package.writestr("datapackage.json", _format_datapackage_json(contents))
    return len(index_lines)


def _format_datapackage_json(contents: dict) -> str:
    resources = [
        {"name": posixpath.basename(path), "path": path, "bytes": size}
        | {"hash": f"sha256:{digest.hexdigest()}"}
        for path, (size, digest) in contents.items()
    ]
    return json.dumps(
        {"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}
    )


def _read_record_locations(path: str) -> Iterator[dict]:
    with _open(path) as file:
        members = list(list_members(file))
        by_name = {
            name: m for m in members for name in (posixpath.basename(m.name), m.name)
        }
        indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
        if not indexes:
            raise ValueError(f"{path} has no CDXJ index")
        lines = chain.from_iterable(_iter_lines(file, index) for index in indexes)
        for name, offset, length in filter(
            None, map(warc_records.parse_index_line, lines)
        ):
            archive = by_name.get(name)
            if (
                not archive
                or archive.method != STORED
                or not 0 <= offset <= archive.size - length
            ):
                raise ValueError(
                    f"{path} has no stored member {name} with a record at {offset}"
                )
            yield {"path": path, "offset": archive.start + offset, "length": length}


def _iter_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a ZIP member, decompressing it if needed."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"The ZIP member {member.name} is packed by an unknown method")
    end = member.start + member.size
    offsets = range(member.start, end, READ_BYTES)
    chunks = (file.read_at(min(READ_BYTES, end - offset), offset) for offset in offsets)
    if member.method == DEFLATED:
        chunks = _decompress_stream(chunks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        chunks = _decompress_stream(chunks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _decompress_stream(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(wbits)
    for chunk in chunks:
        while chunk:
            decompressor = (
                zlib.decompressobj(wbits) if decompressor.eof else decompressor
            )
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("A compressed index is cut off")


def _read_record_range(path: str, records: list[dict]) -> list[dict]:
    start = min(record["offset"] for record in records)
    end = max(record["offset"] + record["length"] for record in records)
    with _open(path) as file:
        data = memoryview(file.read_at(end - start, start))
    return [
        warc_records.parse_record(
            bytes(data[record["offset"] - start :][: record["length"]])
        )
        | {"path": path, "offset": record["offset"]}
        for record in records
    ]


def _open(path: str) -> pa.NativeFile:
    fs, file_path = FileSystem.from_uri(to_arrow_uri(path))
    return fs.open_input_file(file_path)


def _map_partitions(df: DataFrame, func, schema_ddl: str) -> DataFrame:
    """Apply ``func`` to each partition's rows. Each list it yields becomes one Arrow batch."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
        )
        for results in func(chain.from_iterable(chunk.to_pylist() for chunk in chunks)):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return df.mapInArrow(process_batches, schema_ddl)
