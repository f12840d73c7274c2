"""A minimal SAS7BDAT writer for test fixtures.

Writes the 32-bit little-endian layout: a 1,024-byte header, one
metadata page (row size, column size, column text, column names, column
attributes and one format subheader per column), then data pages of fixed-width
rows: 8-byte doubles (NaN when missing) and space-padded UTF-8 strings.  In layout
``mixed`` the first rows share the metadata page; in layout ``interleaved`` a
metadata page follows every second data page.  In layout ``compressed`` every row is a
run-length packed block of its own, and the first rows share the metadata page.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd

HEADER_SIZE = 1024
PAGE_SIZE = 65536
PAGE_HEADER = 24  # 16 bytes of page bits, then type, block count, subheader count, padding
MAGIC = (
    b"\x00\x00\x00\x00\x00\x00\x00\x00"
    b"\x00\x00\x00\x00\xc2\xea\x81\x60"
    b"\xb3\x14\x11\xcf\xbd\x92\x08\x00"
    b"\x09\xc7\x31\x8c\x18\x1f\x10\x11"
)


def _packed(row: bytes) -> bytes:
    """Run-length packing: runs of blanks or zero bytes are shortened, all else is copied."""
    out, at = bytearray(), 0
    while at < len(row):
        run = 1
        while run < 17 and row[at : at + run + 1] == row[at : at + 1] * (run + 1):
            run += 1
        if run > 1 and row[at] in b" \0":
            out.append((0xE0 if row[at] == 32 else 0xF0) + run - 2)
        else:
            run = 1
            while run < 16 and at + run < len(row) and row[at + run] not in b" \0":
                run += 1
            out += bytes([0x80 + run - 1]) + row[at : at + run]
        at += run
    return bytes(out)


def _columns(df: pd.DataFrame):
    cols = []
    offset = 0
    for name in df.columns:
        series = df[name]
        if pd.api.types.is_numeric_dtype(series):
            cols.append((name, 1, offset, 8))
            offset += 8
        else:
            width = max([len(str(v).encode()) for v in series.unique() if v is not None and v == v] + [1])
            cols.append((name, 2, offset, width))
            offset += width
    return cols, offset


LAYOUTS = ("data", "mixed", "interleaved", "compressed")


def _block_page(blocks: list[tuple[bytes, int, int]]) -> tuple[bytearray, int]:
    """A page of as many (content, packing, kind) blocks as fit, and their number."""
    page, end = bytearray(PAGE_SIZE), PAGE_SIZE
    for i, (block, packing, kind) in enumerate(blocks):
        if end - len(block) < PAGE_HEADER + 12 * (i + 1):
            break
        end -= len(block)
        page[end : end + len(block)] = block
        struct.pack_into("<IIBB", page, PAGE_HEADER + 12 * i, end, len(block), packing, kind)
    else:
        i = len(blocks)
    struct.pack_into("<HHH", page, 16, 0, i, i)
    return page, i


def _metadata(cols, row_length: int, row_count: int, compressed: bool) -> list[bytes]:
    """The metadata blocks, in order."""
    n = len(cols)
    names = b"".join(c[0].encode() for c in cols)
    text = bytearray(28) + names
    struct.pack_into("<H", text, 0, len(text))
    if compressed:
        text[12:20] = b"SASYZCRL"
    subheaders = []
    row_size = bytearray(480)
    row_size[0:4] = b"\xf7\xf7\xf7\xf7"
    struct.pack_into("<I", row_size, 20, row_length)
    struct.pack_into("<I", row_size, 24, row_count)
    struct.pack_into("<I", row_size, 36, n)
    subheaders.append(bytes(row_size))
    subheaders.append(b"\xf6\xf6\xf6\xf6" + struct.pack("<I", n) + bytes(4))
    subheaders.append(b"\xfd\xff\xff\xff" + bytes(text))
    name_sub = bytearray(b"\xff\xff\xff\xff" + bytes(8))
    pos = 28
    for c in cols:
        length = len(c[0].encode())
        name_sub += struct.pack("<HHHH", 0, pos, length, 0)
        pos += length
    name_sub += bytes(8)
    subheaders.append(bytes(name_sub))
    attr_sub = bytearray(b"\xfc\xff\xff\xff" + bytes(8))
    for _, ctype, offset, width in cols:
        attr_sub += struct.pack("<IIHBB", offset, width, 0, ctype, 0)
    attr_sub += bytes(8)
    subheaders.append(bytes(attr_sub))
    for _ in cols:
        subheaders.append(b"\xfe\xfb\xff\xff" + bytes(48))
    return subheaders


def _meta_page(cols, row_length: int, row_count: int, mixed: bool) -> tuple[bytearray, int, int]:
    """The metadata page, where its rows start, and how many it takes."""
    subheaders = _metadata(cols, row_length, row_count, False)
    page = bytearray(PAGE_SIZE)
    count = len(subheaders)
    rows_at = -(-(PAGE_HEADER + 12 * count) // 8) * 8
    data_at = PAGE_SIZE - sum(map(len, subheaders))
    held = min(row_count, (data_at - rows_at) // row_length) if mixed else 0
    subheaders[0] = subheaders[0][:60] + struct.pack("<I", held) + subheaders[0][64:]
    struct.pack_into("<HHH", page, 16, 0x0200 if mixed else 0, count + held, count)
    for i, sub in enumerate(subheaders):
        struct.pack_into("<IIBB", page, PAGE_HEADER + 12 * i, data_at, len(sub), 0, 0)
        page[data_at : data_at + len(sub)] = sub
        data_at += len(sub)
    assert rows_at + held * row_length <= PAGE_SIZE - sum(map(len, subheaders))
    return page, rows_at, held


def _row_table(df: pd.DataFrame, cols, row_length: int) -> np.ndarray:
    """The bytes of all rows, one line a row; a text column's distinct values are encoded once."""
    out = np.empty((len(df), row_length), np.uint8)
    for k, (_, ctype, offset, width) in enumerate(cols):
        series = df.iloc[:, k]
        if ctype == 1:
            numbers = series.to_numpy(dtype="<f8", na_value=np.nan)
            out[:, offset : offset + width] = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8)
        else:
            # Missing values have the code -1: the blank line at the end.
            codes, values = pd.factorize(series)
            lines = b"".join([*(str(v).encode().ljust(width, b" ") for v in values), b" " * width])
            out[:, offset : offset + width] = np.frombuffer(lines, np.uint8).reshape(-1, width)[codes]
    return out


def write_sas7bdat(path, df: pd.DataFrame, layout: str = "data") -> None:
    """Write ``df`` (numeric and text columns) as a SAS7BDAT file.

    ``path`` is a file name or a writable binary file object.
    """
    cols, row_length = _columns(df)
    per_page = (PAGE_SIZE - PAGE_HEADER) // row_length
    rows = _row_table(df, cols, row_length)
    if layout == "compressed":
        blocks = [(block, 0, int(k in (2, 3, 4))) for k, block in enumerate(_metadata(cols, row_length, len(rows), True))]
        for row in map(bytes, rows):
            short = _packed(row)
            blocks.append((short, 4, 1) if len(short) < row_length else (row, 0, 1))
        pages = []
        while blocks:
            page, taken = _block_page(blocks)
            pages.append(bytes(page))
            blocks = blocks[taken:]
        _save(path, pages)
        return
    first, rows_at, held = _meta_page(cols, row_length, len(rows), layout == "mixed")
    first[rows_at : rows_at + held * row_length] = rows[:held].tobytes()
    pages = [bytes(first)]
    for start in range(held, len(rows), per_page):
        if layout == "interleaved" and len(pages) % 3 == 0:
            pages.append(bytes(PAGE_SIZE))
        chunk = rows[start : start + per_page]
        page = bytearray(PAGE_SIZE)
        struct.pack_into("<HHH", page, 16, 256, len(chunk), 0)
        page[PAGE_HEADER : PAGE_HEADER + len(chunk) * row_length] = chunk.tobytes()
        pages.append(bytes(page))
    _save(path, pages)


def _save(path, pages: list[bytes]) -> None:
    header = bytearray(HEADER_SIZE)
    header[0 : len(MAGIC)] = MAGIC
    header[37] = 1
    header[70] = 20
    struct.pack_into("<III", header, 196, HEADER_SIZE, PAGE_SIZE, len(pages))
    if hasattr(path, "write"):
        _write(path, header, pages)
    else:
        with open(path, "wb") as f:
            _write(f, header, pages)


def _write(f, header, pages) -> None:
    f.write(bytes(header))
    for page in pages:
        f.write(page)
