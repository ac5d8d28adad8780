"""Token ids of whole texts with a byte-level BPE vocabulary of the tokenizers library."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
#: The pieces into which byte-level BPE cuts a text; merges never cross them.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of common Latin letters and marks, where the standard library's faster
#: expressions agree on what is a letter or a number. They don't on others, such as "½".
COMMON = re.compile("[\t-\r -\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027]*")
COMMON_PIECES = re.compile(r" ?[^\W\d_]+|'(?:[stmd]|re|ve|ll)| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: An encoder remembers so many pieces at most, which take about 30 MB.
REMEMBERED = 200_000


def byte_letters() -> dict[int, int]:
    """Byte-level BPE writes each byte as a visible letter: visible Latin-1 characters
    stand for themselves, the other bytes take the code points from 256 on, in order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: 256 + i for i, b in enumerate(hidden)}


LETTERS = byte_letters()
SPACE = chr(LETTERS[ord(" ")])


def vocabulary_text(folder: str | None = None) -> str:
    """The vocabulary file's content, read once on the driver and sent with the task.
    `folder` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


class Pieces(dict):
    """The ids of pieces of text, each encoded when it is first looked up. Half of the places
    are for pieces used lately and half for those used before, so frequent ones stay."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.before = encode, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED // 2:
            self.before = dict(self)
            self.clear()
        ids = self.before.get(piece)
        self[piece] = ids = self.encode(piece) if ids is None else ids
        return ids


class Encoder:
    """Encodes texts piece by piece and remembers the ids of pieces. That gives the ids of
    `Tokenizer.encode(text, add_special_tokens=False)` in less time. Texts with special
    tokens, which may cut a piece, are encoded whole."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = Pieces(self._piece)

    def whole(self, text: str) -> bytes:
        """The text's ids, encoded at once by the library."""
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            letters = piece.replace(" ", SPACE)
        else:
            letters = piece.encode("utf-8").decode("latin-1").translate(LETTERS)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The text's ids as unsigned 32-bit integers in the machine's byte order."""
        text = text or ""
        if any(t in text for t in self.added):
            return self.whole(text)
        pieces = COMMON_PIECES if COMMON.fullmatch(text) else PIECES
        return b"".join(map(self.pieces.__getitem__, pieces.findall(text)))


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """This process's encoder, which later tasks find with the pieces it remembers."""
    return Encoder(vocabulary)


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every row; null text counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in batches:
            sizes = [len(encode(t)) // 4 for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64())],
                                             ["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")
