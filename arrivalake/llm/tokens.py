"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from arrivalake.llm.common import worker_memory

#: Pieces remembered per worker process; beyond it the memory is emptied and filled anew.
MEMORY_PIECES = 1_000_000
#: A longer piece is rarely seen twice and is not remembered.
MEMORY_CHARS = 40
#: Where a text holds one of these, a cut before a space could part what the vocabulary keeps together.
_UNCUT = r"\x00| [\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# A stop or comma after a letter or digit starts a piece of its own.
_STOPS = r"([\pL\pN])([.,])"

# A word of Latin letters, alone or after a space: the merges work on it as it stands.
_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# How byte-level vocabularies spell a byte: printable ones as themselves, others by the characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELT = {byte: 256 + k for k, byte in enumerate(byte for byte in range(256) if byte not in _PRINTABLE)}


class Encoder:
    """Encodes texts piece by piece, each distinct piece once.

    Prose repeats its words, so most of a text is looked up.  No token crosses white
    space where the vocabulary drops it; elsewhere none crosses the place before a
    single space.  Texts with other white space are encoded whole.  What was learnt stays
    with the worker process for its later tasks.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.kept = worker_memory(path)
        if not self.kept:
            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.kept.update(tokenizer=tokenizer, pieces={})
        self.tokenizer = self.kept["tokenizer"]
        #: Ids fit in two bytes for vocabularies of up to 65,536 entries.
        self.dtype = id_type(self.tokenizer.get_vocab_size())
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        self.drops_space = ids("a \n b") == ids("a") + ids("b")
        self.lower = ids("Aé") == ids("aé")

    def _encoded(self, pieces: list[str]) -> list[bytes]:
        merges, found, others = self.tokenizer.model, {}, []
        for piece in pieces:
            if _WORD.fullmatch(piece):
                spelt = (piece.lower() if self.lower else piece).encode().decode("latin-1").translate(_SPELT)
                found[piece] = [token.id for token in merges.tokenize(spelt)]
            else:
                others.append(piece)
        found |= zip(others, (one.ids for one in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))
        return [array(self.dtype.char, found[piece]).tobytes() for piece in pieces]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        memory = self.kept["pieces"]
        if len(memory) > MEMORY_PIECES:
            memory.clear()
        texts = pc.fill_null(texts, "")
        if self.drops_space:
            cut = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _STOPS, r"\1 \2"))
        else:
            marked = pc.replace_substring_regex(pc.replace_substring(texts, " ", "\0 "), _STOPS, "\\1\0\\2")
            marked = pc.if_else(pc.match_substring_regex(texts, _UNCUT), texts, marked)
            whole = pc.match_substring(texts, "\0")
            cut = pc.split_pattern(marked, "\0")
            if pc.any(whole).as_py():
                cut = pa.array([[t] if w else c for t, w, c in zip(texts.to_pylist(), whole.to_pylist(), cut.to_pylist())], pa.list_(pa.string()))
        pieces = cut.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        new = [piece for piece in distinct if piece not in memory]
        memory.update(zip(new, self._encoded(new)))
        found = [memory[piece] for piece in distinct]
        for piece in new:
            if len(piece) > MEMORY_CHARS:
                del memory[piece]

        known = np.frombuffer(b"".join(found), dtype=self.dtype)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // self.dtype.itemsize
        at = pieces.indices.to_numpy()
        lengths, firsts = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[np.repeat(firsts - ends[:-1], lengths) + np.arange(ends[-1])]
        edges = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(cut).to_numpy())])]
        return [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]


def id_type(vocabulary_size: int) -> np.dtype:
    return np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
