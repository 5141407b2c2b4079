"""Web archives (WARC) with a two-level capture index.

Archives are written by one task each, every record a gzip member of its own, so that a record can be
read by its byte range. A payload that an earlier capture already holds is not stored again: its record
is a revisit that names the first one.

The index sorts the captures by URL key, host labels reversed (``com,example,www)/path``), and keeps them
in compressed blocks. Each index file ends with a sparse directory of its blocks' first keys. A lookup
finds the file by its first key, the block by binary search in the directory, and reads only the ranges
that it needs. The list of index files, one line for each task that wrote one, is all the driver sees.

Files are read and written through Arrow's file systems, so ``folder`` may be any URI they open.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockstats.llm.tables import map_arrow, stored
from blockstats.session import fresh_path

BLOCK_LINES = 1000
MIN_REVISIT_BYTES = 100
_BATCH = 500


def url_key(url: Column) -> Column:
    """The sort key of a URL: lower-case host labels reversed, then the path and query as they are.

    Scheme, user and port do not count. What is not an absolute URL is its own key; null gives ``-``.
    """
    parts = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
    host = F.lower(F.regexp_extract(url, parts, 1))
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2))
    return F.regexp_replace(F.when(url.isNull(), "-").when(url.rlike(parts), key).otherwise(url), r"[\x00-\x20]", "%20")


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder[len("file:"):]
    return pafs.FileSystem.from_uri(folder)


def _new_file(folder: str, suffix: str):
    """A new file for this task attempt; a repeated attempt writes another and the first is never listed."""
    system, root = _open_folder(folder)
    system.create_dir(root, recursive=True)
    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"
    return name, system.open_output_stream(f"{root}/{name}", compression=None)


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:capture:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]|"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:capture:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html); returns (key, file, offset, length).

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` bytes, the smallest page_id is the response and
    the others revisit it; smaller payloads are all responses. A null html is an empty payload. Rows with
    the smallest page_id of their payload are all responses, repeated rows included; a null page_id ranks
    last. Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2("html", 256))
    first = stored(rows.filter(F.octet_length("html") >= MIN_REVISIT_BYTES).groupBy("digest")
                   .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    ready = rows.join(first, "digest", "left").select(
        F.concat_ws(" ", url_key(F.col("url")), F.coalesce(F.col("page_id").cast("string"), F.lit("-"))).alias("key"),
        "page_id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches):
        name, file, offset = None, None, 0
        for batch in batches:
            found = []
            for start in range(0, len(batch), _BATCH):
                for row in batch.slice(start, _BATCH).to_pylist():
                    if file is None:
                        name, file = _new_file(folder, ".warc.gz")
                    packer = zlib.compressobj(1, wbits=31)
                    data = packer.compress(_record(row["page_id"], row["url"], row["html"].encode(), row["digest"],
                                                   row["refers_to"], date)) + packer.flush()
                    file.write(data)
                    found.append((row["key"], name, offset, len(data)))
                    offset += len(data)
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["key", "file", "offset", "length"])
        if file is not None:
            file.close()

    return stored(map_arrow(ready, write, "key string, file string, offset bigint, length bigint"), "captures")


class CaptureIndex:
    """A two-level index over captures, kept in ``folder``."""

    def __init__(self, folder: str, files: list[tuple[str, str, int, int]]):
        self.folder = folder
        self.files = files

    @classmethod
    def build(cls, captures: DataFrame, folder: str) -> CaptureIndex:
        """Sorts (key, file, offset, length) rows over the cluster; each task writes one index file."""

        def write(batches):
            directory, lines, name, file, offset = [], [], None, None, 0

            def close_block():
                nonlocal offset
                data = zlib.compress("\n".join(lines).encode(), 6)
                directory.append(f"{lines[0].split(chr(9))[0]}\t{offset}\t{len(data)}")
                file.write(data)
                offset += len(data)
                lines.clear()

            for batch in batches:
                for row in zip(*[c.to_pylist() for c in batch.columns]):
                    if file is None:
                        name, file = _new_file(folder, ".index")
                    lines.append("\t".join(map(str, row)))
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if file is not None:
                if lines:
                    close_block()
                data = zlib.compress("\n".join(directory).encode(), 6)
                file.write(data)
                file.close()
                yield pa.record_batch([[directory[0].split("\t")[0]], [name], [offset], [len(data)]],
                                      names=["first_key", "file", "offset", "length"])

        ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key", "file", "offset") \
            .sortWithinPartitions("key", "file", "offset")
        files = stored(map_arrow(ordered, write, "first_key string, file string, offset bigint, length bigint"), "index-files")
        return cls(folder, sorted(tuple(row) for row in files.collect()))

    def locate(self, keys: DataFrame) -> DataFrame:
        """(key, file, offset, length) of every capture with one of the wanted ``key`` values.

        The wanted keys are sorted over the cluster, so each task reads a stretch of the index once.
        """
        folder, files = self.folder, self.files

        def find(batches):
            reader = _IndexReader(folder, files)
            for batch in batches:
                found = [line for key in batch.column(0).to_pylist() for line in reader.find(key)]
                yield pa.record_batch([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string()),
                                       pa.array([int(f[2]) for f in found], pa.int64()),
                                       pa.array([int(f[3]) for f in found], pa.int64())], names=["key", "file", "offset", "length"])

        wanted = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
        return map_arrow(wanted, find, "key string, file string, offset bigint, length bigint")

    def locate_prefixes(self, prefixes: DataFrame) -> DataFrame:
        """(prefix, key, file, offset, length) of every capture whose key begins with a wanted ``prefix``.

        A key is a URL's :func:`url_key`, a space and the page id, so no page id need be known: the URL key with
        the space finds all captures of a URL, ``org,example)`` those of a host, and ``org,example,`` those of
        the hosts below it. Each index file is searched on its own, which spreads a large host over many tasks.
        A null prefix finds nothing, an empty one everything; a capture comes once for each prefix it has.
        """
        folder, files = self.folder, self.files
        places = "key string, file string, offset bigint, length bigint"

        def files_of(batches):
            reader = _IndexReader(folder, files)
            for batch in batches:
                for prefix in batch.column(0).to_pylist():
                    found = reader.files_with(prefix)
                    yield pa.record_batch([pa.array(found, pa.int32()), pa.array([prefix] * len(found), pa.string())],
                                          names=["part", "prefix"])

        def find(batches):
            reader = _IndexReader(folder, files)
            for batch in batches:
                for part, prefix in zip(*[c.to_pylist() for c in batch.columns]):
                    for lines in reader.starting(prefix, part):
                        key, file, offset, length = zip(*lines)
                        yield pa.record_batch([[prefix] * len(lines), key, file, pa.array(map(int, offset), pa.int64()),
                                               pa.array(map(int, length), pa.int64())],
                                              names=["prefix", "key", "file", "offset", "length"])

        wanted = prefixes.select("prefix").where("prefix is not null").distinct()
        parts = map_arrow(wanted, files_of, "part int, prefix string")
        return map_arrow(parts.repartition("part").sortWithinPartitions("part", "prefix"), find, f"prefix string, {places}")


class _IndexReader:
    """Binary search in the file list, then in a file's block directory, then in a block."""

    def __init__(self, folder: str, files: list[tuple[str, str, int, int]]):
        self._system, self._root = _open_folder(folder)
        self._files = files
        self._first_keys = [f[0] for f in files]
        self._directory: tuple[int, list[tuple[str, int, int]]] = (-1, [])
        self._block: tuple[tuple[int, int], list[list[str]], list[str]] = ((-1, -1), [], [])

    def _range(self, file: int, offset: int, length: int) -> list[list[str]]:
        with self._system.open_input_file(f"{self._root}/{self._files[file][1]}") as source:
            data = zlib.decompress(source.read_at(length, offset))
        return [line.split("\t") for line in data.decode().split("\n")]

    def _blocks(self, file: int) -> list[tuple[str, int, int]]:
        if self._directory[0] != file:
            lines = self._range(file, self._files[file][2], self._files[file][3])
            self._directory = file, [(key, int(offset), int(length)) for key, offset, length in lines]
        return self._directory[1]

    def find(self, key: str) -> Iterator[list[str]]:
        """The lines with this key, in order; they may run on into further blocks and files."""
        file = max(0, bisect_left(self._first_keys, key) - 1)
        block = None
        while file < len(self._files):
            blocks = self._blocks(file)
            if block is None:
                block = max(0, bisect_left(blocks, (key,)) - 1)
            while block < len(blocks):
                if self._block[0] != (file, block):
                    lines = self._range(file, *blocks[block][1:])
                    self._block = (file, block), lines, [line[0] for line in lines]
                _, lines, line_keys = self._block
                at = bisect_left(line_keys, key)
                while at < len(lines) and line_keys[at] == key:
                    yield lines[at]
                    at += 1
                if at < len(lines):
                    return
                block += 1
            file, block = file + 1, 0

    def files_with(self, prefix: str) -> list[int]:
        """The numbers of the index files that may hold keys with this prefix."""
        start = bisect_left(self._first_keys, prefix)
        end = start
        while end < len(self._files) and self._first_keys[end].startswith(prefix):
            end += 1
        return list(range(max(0, start - 1), end))

    def starting(self, prefix: str, file: int) -> Iterator[list[list[str]]]:
        """The lines of one index file whose keys begin with the prefix, block by block."""
        blocks = self._blocks(file)
        for first_key, offset, length in blocks[max(0, bisect_left(blocks, (prefix,)) - 1):]:
            if first_key > prefix and not first_key.startswith(prefix):
                return
            lines = [line for line in self._range(file, offset, length) if line[0].startswith(prefix)]
            if lines:
                yield lines


def read_records(locations: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """Reads records by byte range: (page_id, url, record_type, payload, payload_bytes, payload_digest, refers_to).

    ``payload`` is null for a revisit; its length and digest are those of the full payload all the same.
    A response whose payload does not match its digest is an error. Locations are sorted by place, so an
    archive is read from front to back.
    """

    def read(batches):
        system, root = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            rows = []
            for file, offset, length in zip(*[c.to_pylist() for c in batch.columns]):
                if file != name:
                    name, source = file, system.open_input_file(f"{root}/{file}")
                rows.append(_parse(zlib.decompress(source.read_at(length, offset), wbits=31)))
                if len(rows) == _BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=_RECORDS)

    ordered = locations.select("file", "offset", "length").repartitionByRange("file", "offset") \
        .sortWithinPartitions("file", "offset")
    read_back = map_arrow(ordered, read, "page_id string, url string, record_type string, payload binary, "
                                         "payload_bytes bigint, payload_digest string, refers_to string")
    return read_back.withColumn("page_id", F.col("page_id").cast(id_type)).withColumn("refers_to", F.col("refers_to").cast(id_type))


_RECORDS = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])


def _parse(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its payload digest")

    def capture(field):
        return fields.get(field, "").removeprefix("<urn:capture:").removesuffix(">") or None

    return {"page_id": capture("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload": payload if response else None, "payload_bytes": length, "payload_digest": digest,
            "refers_to": capture("WARC-Refers-To")}


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every row of the ``pages`` table, looks each capture up in the index and reads it back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = fresh_path(spark, "llm", "archive")
    captures = write_archives(pages, archive)
    index = CaptureIndex.build(captures, fresh_path(spark, "llm", "capture-index"))
    wanted = pages.select(F.concat_ws(" ", url_key(F.col("url")), F.coalesce(F.col("page_id").cast("string"), F.lit("-"))).alias("key"))
    records = read_records(index.locate(wanted), archive, pages.schema["page_id"].dataType.simpleString())
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
