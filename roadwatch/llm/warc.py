"""Web archives: written from a table of pages, read as a Spark data source.

``write_archive`` stores each distinct payload once and records its other
captures as revisits.  ``WarcDataSource`` (format ``warc``) plans one partition per
archive file, reads a record's headers first, and skips the payload of every
record that a pushed-down filter on header columns rules out, or all payloads with
option ``payload=false``.
"""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith)

from roadwatch.llm.common import read_table
from roadwatch.session import work_path

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 10_000
RECORD_URN = "urn:page:"
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_length bigint, payload binary")


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES,
                  date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of rows with equal payloads of at least ``min_revisit_bytes``, those with the
    smallest ``page_id`` are responses and the others revisit them; smaller
    payloads are all responses.  A null html is an empty payload; null ids and
    urls give empty ones.  Every record ends a line of Spark's text writer,
    which reaches any file system that Spark does.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
                        .alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"),
                        F.octet_length(html).alias("bytes"))
    repeated = (rows.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    revisit = F.coalesce(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")),
                         F.lit(False))
    urn = lambda page_id: F.concat(F.lit(f"<{RECORD_URN}"),
                                   F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, F.lit(HTTP_HEADER)).otherwise(F.concat(F.lit(HTTP_HEADER), "html"))
    header = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              ("WARC-Record-ID", urn(F.col("page_id"))), ("WARC-Date", F.lit(date)),
              ("WARC-Target-URI", F.col("url")),
              ("WARC-Refers-To", F.when(revisit, urn(F.col("first")))),
              ("WARC-Profile", F.when(revisit, F.lit(
                  "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
              ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
              ("X-Payload-Length", F.col("bytes").cast("string")),
              ("Content-Type", F.lit("application/http;msgtype=response")),
              ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in header]
    record = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)
    (rows.join(repeated, "digest", "left").select(record.alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class ArchiveFile(InputPartition):
    """One archive file, read by one task."""


class WarcReader(DataSourceReader):
    """Reads the files below ``path``; header columns filter before payloads are read."""

    columns = [field.split()[0] for field in SCHEMA.split(", ")]

    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = re.sub(r"^file:/+", "/", path), with_payload
        self.wanted: list[tuple[str, tuple | str]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") else None
            if name not in self.columns[:5]:
                yield f
            elif isinstance(f, EqualTo):
                self.wanted.append((name, (f.value,)))
            elif isinstance(f, In):
                self.wanted.append((name, tuple(f.value)))
            elif isinstance(f, StringStartsWith):
                self.wanted.append((name, f.value))
            else:
                yield f

    def _file_system(self):
        from pyarrow import fs
        return fs.FileSystem.from_uri(self.path)

    def partitions(self) -> list[ArchiveFile]:
        from pyarrow import fs
        system, root = self._file_system()
        found = system.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in found
                if f.is_file and f.size and not f.base_name.startswith(("_", "."))]

    def _accepts(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name].startswith(value) if isinstance(value, str)
                                              else row[name] in value)
                   for name, value in self.wanted)

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        import io
        system, _ = self._file_system()
        kind = "gzip" if partition.value.endswith(".gz") else None
        with io.BufferedReader(system.open_input_stream(partition.value, compression=kind),
                               1 << 20) as stream:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue  # the blank lines between records
                header = {}
                while (line := stream.readline()).strip():
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    header[name.strip().lower()] = value.strip()
                row = {"record_type": header.get("warc-type"),
                       "record_id": header.get("warc-record-id", "").strip("<>"),
                       "target_uri": header.get("warc-target-uri"),
                       "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
                       "payload_digest": header.get("warc-payload-digest"),
                       "payload_length": int(header["x-payload-length"])
                       if "x-payload-length" in header else None, "payload": None}
                length = int(header.get("content-length", 0))
                accepted = self._accepts(row)
                if accepted and self.with_payload and row["record_type"] != "revisit":
                    block = stream.read(length)
                    if header.get("content-type", "").startswith("application/http"):
                        block = block.partition(b"\r\n\r\n")[2]
                    row["payload"] = block
                else:
                    while length:  # skip without keeping or decoding
                        length -= len(stream.read(min(length, 1 << 20))) or length
                if accepted:
                    yield tuple(row[name] for name in self.columns)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)`` after registering this class."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true") != "false")


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of the archives below ``path``; filters on ``record_type``,
    ``record_id``, ``target_uri``, ``refers_to`` and ``payload_digest`` are pushed down."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive ``pages`` at ``path`` and describe what was read back: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    For responses, size and digest are those of the payload itself."""
    write_archive(pages, path)
    page = lambda name: F.expr(f"nullif(replace({name}, '{RECORD_URN}'), '')").cast("bigint")
    return read_archive(pages.sparkSession, path).select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("bigint"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.replace("payload_digest", F.lit("sha256:")))
        .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``pages`` table archived in the shared folder and read back."""
    return archived_pages(read_table(spark, folder, "pages"), work_path(spark, "archive"))
