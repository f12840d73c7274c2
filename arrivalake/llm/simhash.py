"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42
#: Texts are read in runs of about this many bytes, so memory stays bounded for any length.
RUN_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def shingle_runs(data: bytes, width: int) -> Iterator[list[bytes]]:
    """Space-joined shingles of ``width`` words in order, repeats included, run by run.

    A text of fewer words is one shingle; a text without words has none.
    """
    start, words, any_found = 0, [], False
    while start < len(data):
        cut = _SPACE.search(data, min(start + RUN_BYTES, len(data)))
        end = cut.start() if cut else len(data)
        words += data[start:end].split()
        start = end
        if len(words) >= width:
            any_found = True
            yield list(map(b" ".join, zip(*[words[k:] for k in range(width)])))
            words = words[len(words) - width + 1 :]
    if words and not any_found:
        yield [b" ".join(words)]


def fingerprint(text: str | None, width: int) -> int:
    """A bit is set where over half of the shingles' hashes have it; A-Z count as a-z."""
    counts, total = np.zeros((8, 8), dtype=np.int64), 0
    for shingles in shingle_runs((text or "").encode("utf-8", "replace").lower(), width):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=len(shingles))
        total += len(shingles)
        for k, column in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            counts[k] += np.bincount(column, minlength=256) @ _BITS
    set_bits = (2 * counts.reshape(64) > total).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def simhash(text: Column, width: int) -> Column:
    """64-bit SimHash of a text as a signed long; zero for a text without words."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    return of(text)
