"""Secrets in texts, also where they are encoded: passwords and tokens that are assigned to a
name, cloud access keys, and long hexadecimal keys.

A text is the first entry of a worklist. Each entry is scanned, and whatever can be
unwrapped in it becomes a further entry: URL, Unicode and HTML escapes are replaced in
place, and base64 becomes the bytes it stands for, decompressed if they are compressed. This
goes on until nothing is left to unwrap. An entry equal to one that it came from is a cycle
and ends there. Every entry knows which characters of the original text each of its
characters came from, so a secret is always reported where it stands in the original.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logfold.llm.storage import read_table

#: Kinds of secrets in the order of reports, with the pattern and the least length of its last group.
KINDS = {
    "assign": (re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE), 8),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
ESCAPE = re.compile(
    r"%([0-9A-Fa-f]{2})|\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
#: Base64 of either alphabet, perhaps wrapped into lines of at least 60 letters. The shortest secret takes 19 characters.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/_-]{60})\r?\n[A-Za-z0-9+/_-]{2,})*")
PLAIN_BASE64 = str.maketrans({"-": "+", "_": "/", "\r": None, "\n": None})
#: Texts without any of this hold neither a secret nor anything to unwrap.
PROMISING = (r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}|%[0-9A-Fa-f]{2}|\\[uUx]|&#"
             r"|[A-Za-z0-9+/_-]{16}")
PROMISING_BYTES = re.compile(PROMISING.encode())
#: Layers that would grow beyond this many characters are counted as unopened.
LARGEST_LAYER = 2**24
SPANS = "array<struct<kind: string, start: int, end: int, layers: string>>"


class Layer(NamedTuple):
    """A text, where each of its characters starts and ends in the original, the names of
    the wrappings taken off so far, and the texts it was wrapped in."""
    text: str
    starts: np.ndarray
    ends: np.ndarray
    names: tuple[str, ...] = ()
    outer: tuple[str, ...] = ()


def matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of every secret that stands in the text as it is."""
    for kind, (pattern, least) in KINDS.items():
        for found in pattern.finditer(text):
            if found.end(1) - found.start(1) >= least:
                yield kind, found.start(), found.end()


def unescaped(layer: Layer) -> Layer | None:
    """The layer with its escapes replaced. Escaped bytes above 127 stay single characters,
    since no secret holds any."""
    parts, keep, at, shift = [], np.ones(len(layer.text), bool), 0, layer.ends.copy()
    for found in ESCAPE.finditer(layer.text):
        decimal = found.lastindex == 7
        code = int(found[found.lastindex], 10 if decimal else 16)
        parts += [layer.text[at:found.start()], chr(code) if code < 0x110000 else "�"]
        at = found.end()
        keep[found.start() + 1:at] = False
        shift[found.start()] = layer.ends[at - 1]
    if not parts:
        return None
    return Layer("".join(parts) + layer.text[at:], layer.starts[keep], shift[keep], layer.names + ("escape",))


def decompressed(data: bytes) -> tuple[str, bytes] | None:
    """The name of a known compression and what it holds, as far as it is intact. Raises
    OverflowError when that is larger than a layer may be."""
    openers = {b"\x1f\x8b": ("gzip", lambda: zlib.decompressobj(31)), b"BZh": ("bzip2", bz2.BZ2Decompressor),
               b"\xfd7zXZ": ("xz", lzma.LZMADecompressor), b"\x78": ("zlib", zlib.decompressobj)}
    for magic, (name, opener) in openers.items():
        if data.startswith(magic):
            try:
                content = opener().decompress(data, LARGEST_LAYER + 1)
            except (zlib.error, OSError, EOFError, ValueError, lzma.LZMAError):
                return None
            if len(content) > LARGEST_LAYER:
                raise OverflowError
            return name, content
    return None


def decoded(layer: Layer, stretch: re.Match) -> Iterator[Layer | None]:
    """What a stretch of base64 stands for, and None if that is too large to open. Letters
    right before the real start may belong to the stretch, so each of four starts is tried;
    a wrong one gives bytes without any pattern."""
    letters = stretch[0].translate(PLAIN_BASE64)
    for skipped in range(min(4, len(letters) - 15)):
        size = len(letters) - skipped
        size -= size % 4 == 1
        data = binascii.a2b_base64(letters[skipped:skipped + size] + "=" * (-size % 4))
        try:
            opened = decompressed(data)
        except OverflowError:
            yield None
            continue
        if opened is None and not PROMISING_BYTES.search(data):
            continue
        place = np.array([i for i in range(*stretch.span()) if layer.text[i] not in "\r\n"])
        bits = np.arange(len(data)) * 8
        starts, ends = layer.starts[place[skipped + bits // 6]], layer.ends[place[skipped + (bits + 7) // 6]]
        yield Layer(data.decode("latin-1"), starts, ends, layer.names + ("base64",))
        if opened:
            name, content = opened
            whole = np.broadcast_to(starts[0], len(content)), np.broadcast_to(ends[-1], len(content))
            yield Layer(content.decode("latin-1"), *whole, layer.names + ("base64", name))


def scan_text(text: str | None) -> tuple[list[tuple[str, int, int, str]], int]:
    """Every secret as (kind, start, end, layers), and the number of unopened layers.

    `layers` names the wrappings around a secret, outermost first, and is empty where the
    secret stands in the text itself. The same span and kind is reported once, with the
    fewest wrappings."""
    text = text or ""
    found: dict[tuple[str, int, int], str] = {}
    seen: set[tuple[int, int, str]] = set()
    unopened = 0
    place = np.arange(len(text))
    work = [Layer(text, place, place + 1)]
    while work:
        later: list[Layer] = []
        for layer in work:
            for kind, start, end in matches(layer.text):
                found.setdefault((kind, int(layer.starts[start]), int(layer.ends[end - 1])), "+".join(layer.names))
            inner = [plain] if (plain := unescaped(layer)) else []
            for stretch in BASE64.finditer(layer.text):
                source = int(layer.starts[stretch.start()]), int(layer.ends[stretch.end() - 1]), stretch[0]
                if source not in seen:
                    seen.add(source)
                    inner += decoded(layer, stretch)
            outer = layer.outer + (layer.text,)
            unopened += inner.count(None)
            later += [new._replace(outer=outer) for new in inner if new and new.text not in outer]
        work = later
    order = {kind: i for i, kind in enumerate(KINDS)}
    spans = sorted(found, key=lambda s: (s[1], order[s[0]], s[2]))
    return [(*span, found[span]) for span in spans], unopened


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: doc_id, spans, n_unopened.

    `spans` lists each secret's kind, its first and one past its last character in the text,
    and the wrappings around it. Null and empty texts have none; rows that repeat an id are
    each scanned. Other columns are not read."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("layers", pa.string())]))
        for batch in batches:
            texts = batch.column(1)
            wanted = pc.fill_null(pc.match_substring_regex(texts, PROMISING), False).to_pylist()
            results = [scan_text(texts[i].as_py()) if wanted[i] else ([], 0) for i in range(len(texts))]
            spans = [[dict(zip(("kind", "start", "end", "layers"), s)) for s in r[0]] for r in results]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, kind), pa.array([r[1] for r in results], pa.int32())],
                ["doc_id", "spans", "n_unopened"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id long, spans {SPANS}, n_unopened int")


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each kind stand in the text itself, a digest of
    where they are, and all secrets, encoded ones included."""
    found = find_secrets(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: s["layers"] == "")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), "n_unopened")
