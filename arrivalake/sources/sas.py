"""Decode SAS7BDAT arrival files in parallel.

Spark has no built-in SAS reader, so the files are listed with Spark's
``binaryFile`` source (paths only; file contents are not loaded into rows).
A first pass reads each file's header and cuts the file into runs of data
pages (about ``split_bytes`` each); the runs are spread over tasks, and each
task reads its run with one ranged read and decodes it in chunks with
``pandas.read_sas`` inside ``mapInPandas``, fed the file's header and metadata
pages followed by the run's data pages.  A file holding a large share of
all rows is therefore decoded by many tasks.  Rows that share a page with
metadata belong to the first run, and pages without rows are passed over wherever
they stand, so the way a file is cut never changes its rows.  A compressed file is cut
likewise: each of its rows is packed on its own, so any page can be decoded once the
metadata is known.  Files are opened through Arrow's file system layer (local, HDFS or
object store); a task holds at most one run (``split_bytes``) and one decoded
chunk (``chunk_rows``) in memory.
"""

from __future__ import annotations

import io
import struct
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrivalake.schemas import ARRIVALS_RAW

DEFAULT_CHUNK_ROWS = 100_000
# Target size of one decoding task's run of data pages.
DEFAULT_SPLIT_BYTES = 128 * 1024 * 1024
# Page type of a page holding only rows.
DATA_PAGE = 0x0100
# Page type of a page holding metadata and rows, and the bits of the page-type field.
MIXED_PAGE = 0x0200
# Page types of pages made of blocks; in a compressed file the rows are such blocks.
BLOCK_PAGES = (0x0000, 0x4000)
PAGE_TYPE_MASK = 0xF000 | 0x0F00
SPLIT_SCHEMA = (
    "path string, header long, page long, first long, start long, stop long, bit_offset long, order string, mixed_rows long, leading_rows long, compressed boolean"
)

# The decoder is the only Python code that runs in executors; shipping this
# module's functions with the task means executors need pandas and pyarrow
# but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open(path: str):
    """Open ``path`` (a URI as listed by Spark) for reading through Arrow."""
    from pyarrow import fs

    if path.startswith("file:"):
        local = "/" + path[len("file:"):].lstrip("/")
        return fs.LocalFileSystem().open_input_file(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _decoded(col: pd.Series, encoding: str) -> pd.Series:
    """Text from stored bytes, each distinct value decoded once."""
    codes, values = pd.factorize(col)
    # Missing values have the code -1: the last text.
    texts = pd.Series([*(v.decode(encoding) for v in values), None], dtype=object)
    return pd.Series(texts.to_numpy()[codes], index=col.index, dtype=object)


def _reader(source, encoding: str, **kind):
    """A reader that leaves text as stored: only the declared columns are decoded, by ``_conform``."""
    reader = pd.read_sas(source, format="sas7bdat", encoding=encoding, **kind)
    reader.convert_text = False
    return reader


def _conform(chunk: pd.DataFrame, schema: T.StructType, encoding: str) -> pd.DataFrame:
    """Select the declared columns by name; blank SAS strings are missing values."""
    out = {}
    for field in schema.fields:
        if field.name in chunk.columns:
            col = chunk[field.name]
            if col.dtype == object:
                col = _decoded(col, encoding)
        else:
            col = pd.Series([None] * len(chunk), index=chunk.index, dtype=object)
        if isinstance(field.dataType, T.StringType):
            col = col.astype(object).where(col.notna(), None)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            col = pd.to_numeric(col, errors="coerce").astype("float64")
        out[field.name] = col
    return pd.DataFrame(out, index=chunk.index)


def plan_splits(paths: Iterator[pd.DataFrame], split_bytes: int):
    """mapInPandas body: cut each file into runs of data pages.

    A run row is (path, header bytes, page bytes, metadata pages, start page,
    stop page, page-bit offset, byte order, rows of any mixed page, rows in the metadata pages,
    whether rows are compressed); start -1 means the file is decoded whole.  A page of
    metadata and rows that follows the header counts as metadata here; every run but the
    first skips its rows.  Only the header
    and metadata pages are read.
    """
    for batch in paths:
        rows = []
        for path in batch["path"]:
            with _open(path) as handle:
                size = handle.size()
                reader = pd.read_sas(handle, format="sas7bdat", iterator=True)
                header = int(reader.header_length)
                page = int(getattr(reader, "_page_length", 0) or 0)
                page_type = getattr(reader, "_current_page_type", None)
                position = int(reader._path_or_buf.tell()) if page else 0
                compressed = bool(reader.compression)
                bit_offset = 32 if reader.U64 else 16
                order = reader.byte_order
                mixed_rows = min(int(reader.row_count), int(getattr(reader, "_mix_page_row_count", 0) or 0))
                leading = mixed_rows if page_type == MIXED_PAGE else 0
                if compressed:
                    handle.seek(max(position - page, 0))
                    leading = _packed_rows(handle.read(page), bit_offset, order)
                reader.close()
            known = BLOCK_PAGES if compressed else (DATA_PAGE, MIXED_PAGE)
            if not page or page_type not in known or split_bytes <= 0:
                rows.append((path, header, page, -1, -1, -1, bit_offset, order, 0, 0, compressed))
                continue
            mixed = page_type != DATA_PAGE
            first = (position - header) // page - (not mixed)
            total = (size - header) // page
            per_task = max(1, split_bytes // page)
            rows += [
                (path, header, page, first, a, min(a + per_task, total), bit_offset, order, mixed_rows, leading, compressed)
                for a in range(first, max(total, first + 1), per_task)
            ]
        names = [field.split()[0] for field in SPLIT_SCHEMA.split(", ")]
        yield pd.DataFrame(rows, columns=names)


def _packed_rows(block: bytes, bit_offset: int, order: str) -> int:
    """Rows on a page of a compressed file: its blocks that do not start with the mark of a metadata block."""
    from pandas.io.sas.sas_constants import subheader_signature_to_index as metadata_marks

    fmt, step, mark = (order + "QQBB", 24, 8) if bit_offset == 32 else (order + "IIBB", 12, 4)
    rows = 0
    for k in range(struct.unpack_from(order + "H", block, bit_offset + 4)[0]):
        start, length, packing, kind = struct.unpack_from(fmt, block, bit_offset + 8 + k * step)
        rows += length > 0 and packing in (0, 4) and kind == 1 and block[start : start + mark] not in metadata_marks
    return rows


def _data_pages(run: bytes, page: int, bit_offset: int, order: str, mixed_rows: int, compressed: bool) -> tuple[bytes, int]:
    """The run's pages that hold rows, and their row count."""
    fmt = order + "H"
    kept, rows = [], 0
    for i in range(0, len(run) - page + 1, page):
        block = run[i : i + page]
        page_type = struct.unpack_from(fmt, block, bit_offset)[0] & PAGE_TYPE_MASK
        if page_type == DATA_PAGE:
            kept.append(block)
            rows += struct.unpack_from(fmt, block, bit_offset + 2)[0]
        elif page_type == MIXED_PAGE:
            kept.append(block)
            rows += mixed_rows
        elif compressed and page_type in BLOCK_PAGES and (packed := _packed_rows(block, bit_offset, order)):
            kept.append(block)
            rows += packed
    return b"".join(kept), rows


def decode_splits(splits: Iterator[pd.DataFrame], schema: T.StructType, encoding: str, chunk_rows: int):
    """mapInPandas body: decode each run of pages (or whole file), chunk by chunk.

    A run is read with one ranged read (at most ``split_bytes``); the decoder
    sees the file's header and metadata pages followed by the run's data pages
    and is asked for exactly the run's rows.
    """
    for batch in splits:
        for r in batch.itertuples(index=False):
            with _open(r.path) as handle:
                if r.start < 0:
                    reader = _reader(handle, encoding, chunksize=chunk_rows)
                    for chunk in reader:
                        yield _conform(chunk, schema, reader.encoding or reader.default_encoding)
                    continue
                handle.seek(0)
                prefix = handle.read(r.header + r.first * r.page)
                handle.seek(r.header + r.start * r.page)
                run = handle.read((r.stop - r.start) * r.page)
            pages, left = _data_pages(run, r.page, r.bit_offset, r.order, r.mixed_rows, r.compressed)
            reader = _reader(io.BytesIO(prefix + pages), encoding, iterator=True)
            if r.start == r.first:
                left += r.leading_rows
            elif r.leading_rows:
                reader.read(nrows=r.leading_rows)
            while left > 0:
                chunk = reader.read(nrows=min(chunk_rows, left))
                if len(chunk) == 0:
                    break
                left -= len(chunk)
                yield _conform(chunk, schema, reader.encoding or reader.default_encoding)
            reader.close()


def list_sas_files(spark: SparkSession, location: str) -> DataFrame:
    """Paths and sizes of the ``*.sas7bdat`` files under ``location`` (recursively)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.sas7bdat")
        .option("recursiveFileLookup", "true")
        .load(location)
        .select("path", "length")
    )


def _tasks(items: int, total_bytes: int, split_bytes: int, cores: int) -> int:
    """Tasks for so many files or runs: small ones share a task, up to about ``split_bytes``, while all cores are busy."""
    return max(1, min(items, max(4 * cores, -(-total_bytes // max(split_bytes, 1)))))


def ingest_sas(
    spark: SparkSession,
    location: str,
    schema: T.StructType = ARRIVALS_RAW,
    encoding: str = "utf-8",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    split_bytes: int = DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """Rows of every SAS7BDAT file under ``location`` with the declared ``schema``.

    Columns are matched by name; a declared column missing from a file is
    null, and blank strings and missing numbers are null.  Large
    files are decoded in runs of about ``split_bytes`` by separate tasks.
    """
    files = list_sas_files(spark, location)
    n_files, total = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    cores = spark.sparkContext.defaultParallelism
    splits = files.select("path").repartition(_tasks(n_files, total, split_bytes, cores)).mapInPandas(
        lambda it: plan_splits(it, split_bytes), schema=SPLIT_SCHEMA
    )
    n_splits = splits.count()
    return splits.repartition(_tasks(n_splits, total, split_bytes, cores)).mapInPandas(
        lambda it: decode_splits(it, schema, encoding, chunk_rows), schema=schema
    )


def sas_schema(path: str, encoding: str = "utf-8") -> T.StructType:
    """The stored columns of one SAS7BDAT file: numbers as double, text as string.

    Reads only the file's header pages.
    """
    with _open(path if ":" in path else f"file:{path}") as handle:
        reader = pd.read_sas(handle, format="sas7bdat", encoding=encoding, iterator=True)
        fields = [
            T.StructField(c.name, T.DoubleType() if c.ctype == b"d" else T.StringType(), True)
            for c in reader.columns
        ]
        reader.close()
    return T.StructType(fields)

