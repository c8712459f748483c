"""Reading a landing folder: the manifest of its files, and the lines of its signal exports.

An export is a semicolon-delimited text file named after its signal, in the
folder of its building. Some names start with '_', which Spark's own file
sources hide, so tasks list and read the files through Arrow's file systems.
Large exports are read by several tasks. A quoted field can hold line breaks, so
a block of a file can't tell by itself where its first record starts: the quotes
of all blocks are counted first, and an odd number before a block means that it
starts inside a field.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["building_id", "signal", "time_text", "value_text", "measurement"]
SUFFIX = ".csv"
FIELDS = 5
BATCH_LINES = 50_000
# Bytes of a file that one task reads, and those read at once.
BLOCK_BYTES = 128 << 20
CHUNK_BYTES = 1 << 20
HEAD_BYTES = 6_144

# Executors run this module's functions without the package being installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder given as path or URI, and its path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def dealt_out(files: DataFrame) -> DataFrame:
    """``files`` in equal shares over as many tasks as shuffles have.

    The number is named because a row about a file is tiny, however large the
    file: Spark would otherwise join all of these partitions into one.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file at any depth below ``folder``: path (as the file system has it), size_bytes and modified_at.

    Empty files and names starting with '_' or '.' are included. The folders
    next to the root are listed by tasks of their own.
    """

    def row(found: fs.FileInfo) -> tuple:
        return found.path, found.size, found.mtime_ns // 1000

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = file_system(folder)
        for batch in batches:
            for path in batch["path"]:
                found = files.get_file_info(fs.FileSelector(path, recursive=True))
                yield pd.DataFrame([row(f) for f in found if f.is_file], columns=["path", "size_bytes", "modified"])

    files, root = file_system(folder)
    top = files.get_file_info(fs.FileSelector(root))
    schema = "path string, size_bytes bigint, modified bigint"
    folders = spark.createDataFrame([(f.path,) for f in top if f.type == fs.FileType.Directory], "path string")
    below = folders.repartition(max(1, min(len(top), 1000)), "path").mapInPandas(listed, schema)
    found = below.union(spark.createDataFrame([row(f) for f in top if f.is_file], schema))
    return found.select("path", "size_bytes", F.timestamp_micros("modified").alias("modified_at"))


def landing_manifest(spark: SparkSession, folder: str, head_bytes: int = HEAD_BYTES) -> DataFrame:
    """One row per file below ``folder``: path, file_name, size_bytes, modified_at and head.

    ``path`` is relative to the folder, as the names are, with nothing encoded.
    ``head`` holds the first ``head_bytes`` bytes, and is empty for an empty
    file. Only these bytes are read.
    """

    def with_heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = file_system(folder)
        for batch in batches:
            heads = []
            for path in batch["path"]:
                with files.open_input_file(path) as file:
                    heads.append(file.read(head_bytes))
            relative = batch["path"].str.slice(len(root.rstrip("/")) + 1)
            yield batch.assign(path=relative, file_name=relative.str.rsplit("/", n=1).str[-1], head=heads)

    schema = "path string, size_bytes bigint, modified_at timestamp, file_name string, head binary"
    found = dealt_out(list_files(spark, folder)).mapInPandas(with_heads, schema)
    return found.select("path", "file_name", "size_bytes", "modified_at", "head")


class FileRange(io.RawIOBase):
    """The bytes of an open file from ``start`` to ``end``."""

    def __init__(self, file, start: int, end: int):
        self.file, self.left = file, end - start
        file.seek(start)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        buffer[: len(data)] = data
        self.left -= len(data)
        return len(data)


def record_start(file, at: int, size: int, quoted: bool) -> int:
    """The first position from ``at`` on where a record starts; ``quoted``: a quoted field is open at ``at``."""
    if at == 0 or at >= size:
        return min(at, size)
    file.seek(at - 1)
    if file.read(1) == b"\n" and not quoted:
        return at
    while data := file.read(CHUNK_BYTES):
        # Every other stretch between quotes lies outside of fields with quotes.
        for number, stretch in enumerate(data.split(b'"')):
            if number:
                quoted, at = not quoted, at + 1
            if not quoted and b"\n" in stretch:
                return at + stretch.index(b"\n") + 1
            at += len(stretch)
    return size


def export_lines(stream: io.TextIOBase, header: bool = True) -> Iterator[tuple]:
    """Time, value and measurement of the data lines with exactly five fields; empty text is null."""
    csv.field_size_limit(2**31 - 1)
    for fields in islice(csv.reader(stream, delimiter=";"), int(header), None):
        if len(fields) == FIELDS:
            _, time_text, value_text, _, measurement = fields
            yield time_text or None, value_text or None, measurement or None


def _blocks(exports: DataFrame, folder: str, block_bytes: int) -> DataFrame:
    """The files cut into blocks: path, size_bytes, start, end, and whether a quoted field is open at either."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = file_system(folder)
        for batch in batches:
            quotes = []
            for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
                with files.open_input_file(path) as file:
                    block = FileRange(file, start, end)
                    quotes.append(sum(data.count(b'"') for data in iter(lambda: block.read(CHUNK_BYTES), b"")))
            yield batch.assign(quotes=quotes)

    end = F.least(F.col("start") + block_bytes, "size_bytes")
    starts = F.explode(F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))).alias("start")
    large = exports.where(F.col("size_bytes") > block_bytes).select("path", "size_bytes", starts).withColumn("end", end)
    schema = "path string, size_bytes bigint, start bigint, end bigint, quotes bigint"
    blocks = dealt_out(large).mapInPandas(counted, schema)
    file = Window.partitionBy("path")
    before = F.sum("quotes").over(file.orderBy("start"))
    blocks = blocks.withColumn("after", before).withColumn("total", F.sum("quotes").over(file))
    # With an odd number of quotes some are not in pairs, so only the file's start is certain.
    sound = F.col("total") % 2 == 0
    cut = blocks.where(sound | (F.col("start") == 0)).select(
        "path",
        "size_bytes",
        "start",
        F.when(sound, F.col("end")).otherwise(F.col("size_bytes")).alias("end"),
        ((F.col("after") - F.col("quotes")) % 2 == 1).alias("quoted_start"),
        (F.col("after") % 2 == 1).alias("quoted_end"),
    )
    whole = exports.where(F.col("size_bytes").between(1, block_bytes)).select(
        "path", "size_bytes", F.lit(0).alias("start"), F.col("size_bytes").alias("end"), F.lit(False), F.lit(False)
    )
    return whole.union(cut.select(*cut.columns)).toDF(*cut.columns)


def read_signal_files(spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every data line of the export files under ``folder``, as text.

    ``folder`` holds one folder per building. Files whose name ends in '.csv',
    in any case, are read; other files and lines without exactly five fields
    are skipped. Texts stay as written. A file of more than ``block_bytes`` is
    read by several tasks, unless its quotes are not in pairs.
    """

    def read_exports(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = file_system(folder)
        for batch in batches:
            for row in batch.itertuples(index=False):
                building, name = row.path.split("/")[-2:]
                with files.open_input_file(row.path) as file:
                    start = record_start(file, row.start, row.size_bytes, row.quoted_start)
                    end = record_start(file, row.end, row.size_bytes, row.quoted_end)
                    raw = io.BufferedReader(FileRange(file, start, end), CHUNK_BYTES)
                    encoding = "utf-8" if start else "utf-8-sig"
                    lines = export_lines(io.TextIOWrapper(raw, encoding=encoding, errors="replace", newline=""), not start)
                    while rows := list(islice(lines, BATCH_LINES)):
                        texts = pd.DataFrame(rows, columns=LINE_COLUMNS[2:], dtype=object)
                        yield texts.assign(building_id=building, signal=name[: -len(SUFFIX)])[LINE_COLUMNS]

    _, root = file_system(folder)
    depth = len(root.rstrip("/").split("/")) + 2
    is_export = F.lower("path").endswith(SUFFIX) & (F.size(F.split("path", "/")) == depth)
    blocks = _blocks(list_files(spark, folder).where(is_export), folder, block_bytes)
    schema = ", ".join(f"{name} string" for name in LINE_COLUMNS)
    return dealt_out(blocks).mapInPandas(read_exports, schema)
