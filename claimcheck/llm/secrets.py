"""Finds credentials in texts: by their look, and by decoding what they hold.

Three plain patterns catch assignments, access keys and long hexadecimal
runs.  Structural confirmation adds what a pattern alone can't tell from
noise: every long run of base64 or hexadecimal is decoded, over line breaks
too, and reported only if the bytes hold a key encoding whose nested lengths
add up or a PEM block with one, or a signed token whose header names its
algorithm.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.llm.arrays import limit_batches, slices

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"[0-9a-f]{24}")

PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[^-]|-(?!----))+)-----END \1-----")
PEM_CIPHER = re.compile(r"DEK-Info:\s*[A-Z0-9-]+,([0-9A-Fa-f]+)")
PEM_HEADER = re.compile(r"^[^\n:]+:.*$", re.MULTILINE)
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
OPENSSH = b"openssh-key-v1\0"

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "key", "jwt")
SPAN = "struct<kind:string,start:int,end:int>"


def _decode(text: str) -> bytes:
    """Bytes of base64 in either alphabet, padded or not; empty if it isn't any."""
    plain = re.sub(r"\\n|\s|=", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


class Encoding(NamedTuple):
    """How bytes are written as text: ``chars`` characters for ``size`` bytes."""

    run: re.Pattern
    further: re.Pattern
    end: re.Pattern
    sequence: re.Pattern
    chars: int
    size: int
    decode: Callable[[str], bytes]


def _encoding(letters: str, least: int, end: str, sequence: str, chars: int, size: int, decode) -> Encoding:
    return Encoding(re.compile(f"[{letters}]{{{least},}}"), re.compile(rf"(?:\s|\\[rn])+([{letters}]+)"),
                    re.compile(end), re.compile(sequence), chars, size, decode)


#: A DER sequence starts with the byte 0x30, so with M and one of A to P in base64.
ENCODINGS = [
    _encoding("A-Za-z0-9+/_-", 32, "={0,2}", "M(?=[A-P])", 4, 3, lambda t: _decode(t[:len(t) - (len(t) % 4 == 1)])),
    _encoding("0-9A-Fa-f", 32, "", "3(?=0)", 2, 1, lambda t: bytes.fromhex(t[:len(t) // 2 * 2])),
]


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the DER values that fill ``data`` exactly, else None."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size = int.from_bytes(data[at:at + width], "big")
            at += width
        if at + size > len(data):
            return None
        out.append((tag, data[at:at + size]))
        at += size
    return out


def is_private_key(data: bytes) -> bool:
    """Whether ``data`` encodes a private key.

    That is a DER sequence that begins with a version number and goes on as an
    RSA or DSA key (numbers only), an elliptic-curve key (an octet string), an
    algorithm with an octet string, or, without a version, an encrypted key
    (an algorithm and an octet string); or the binary format that starts with
    the name of its version.
    """
    if data.startswith(OPENSSH):
        return int.from_bytes(data[15:19], "big") <= len(data) - 19
    outer = _elements(data)
    inner = _elements(outer[0][1]) if outer and len(outer) == 1 and outer[0][0] == 0x30 else None
    if not inner:
        return False
    tags = [tag for tag, _ in inner]
    if tags[0] == 0x02 and len(inner[0][1]) == 1 and inner[0][1][0] <= 2:
        return (len(tags) >= 6 and set(tags) <= {0x02, 0x30} or tags[1:2] == [0x04]
                or tags[1:3] == [0x30, 0x04] and _elements(inner[1][1]) is not None)
    if tags == [0x30, 0x04]:
        algorithm = _elements(inner[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and len(inner[1][1]) % 8 == 0
    return False


def is_key_block(body: str) -> bool:
    """Whether the inside of a PEM block is a private key.

    One encrypted as a whole shows no structure: its header then gives the
    cipher's first block, and the body must fill blocks of that size.
    """
    cipher = PEM_CIPHER.search(body)
    if cipher:
        data, block = _decode(body[cipher.end():]), len(cipher[1]) // 2
        return len(data) > 0 and block in (8, 16) and len(data) % block == 0
    return is_private_key(_decode(PEM_HEADER.sub("", body) if ":" in body else body))


def _sequence_size(head: bytes) -> int:
    """Bytes of the DER sequence that begins with ``head``; 0 if no key begins so."""
    width = head[1] & 0x7F if head[1] & 0x80 else 0
    if head[0] != 0x30 or width > 4 or head[2 + width] not in (0x02, 0x30):
        return 0
    return 2 + width + (int.from_bytes(head[2:2 + width], "big") if width else head[1])


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH key that ``data`` begins with; 0 if its lengths lead beyond the data."""
    def after(at: int) -> int:
        return at + 4 + int.from_bytes(data[at:at + 4], "big")

    at = after(after(after(len(OPENSSH))))
    keys, at = int.from_bytes(data[at:at + 4], "big"), at + 4
    for _ in range(keys + 1):
        if at >= len(data):
            return 0
        at = after(at)
    return at if at <= len(data) else 0


def _inner_keys(data: bytes) -> Iterator[tuple[int, int]]:
    """(start, end) of the PEM blocks and OpenSSH keys anywhere in decoded bytes."""
    if b"PRIVATE KEY-----" in data:
        yield from (m.span() for m in PEM.finditer(data.decode("latin-1")) if is_key_block(m[2]))
    at = data.find(OPENSSH)
    while at >= 0:
        size = _openssh_size(data[at:])
        if size:
            yield at, at + size
        at = data.find(OPENSSH, at + 1)


def encoded_keys(text: str, code: Encoding) -> Iterator[tuple[int, int]]:
    """(start, end) of the private keys in the long runs of ``text``.

    A run goes on over white space, so words after a key may seem to belong to
    it; the key's own lengths tell where it ends.
    """
    at = 0
    while run := code.run.search(text, at):
        parts = [run.span()]
        while further := code.further.match(text, parts[-1][1]):
            parts.append(further.span(1))
        at = parts[-1][1]
        line = "".join(text[a:b] for a, b in parts)
        ends = list(accumulate(b - a for a, b in parts))
        found = []
        for head in code.sequence.finditer(line, 0, max(0, len(line) - 14)):
            a = head.start()
            size = _sequence_size(code.decode(line[a:a + 16]))
            b = a - -size * code.chars // code.size
            if size and b <= len(line):
                left = ends[bisect_left(ends, b)] - b
                if (left < code.chars // code.size or line[b] in "-_") and is_private_key(code.decode(line[a:b])):
                    found.append((a, b))
        for shift in range(code.chars):
            found += [(shift + a * code.chars // code.size, shift - -b * code.chars // code.size)
                      for a, b in _inner_keys(code.decode(line[shift:]))]
        for a, b in found:
            first, last = bisect_right(ends, a), bisect_left(ends, b)
            start, end = parts[first][1] - ends[first] + a, parts[last][1] - ends[last] + b
            if parts[last][1] - end < code.chars:
                end = code.end.match(text, parts[last][1]).end()
            yield start, end


def is_signed_token(text: str) -> bool:
    """Whether the first of the dotted parts is a JSON header with an algorithm,
    and the second is JSON too."""
    try:
        header, body = (json.loads(_decode(part)) for part in text.split(".")[:2])
    except (ValueError, RecursionError):  # no token nests deeper than the parser goes
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(body, dict)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if LONG_HEX.search(text):
        spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    if "PRIVATE KEY-----" in text:
        spans += [("key", m.start(), m.end()) for m in PEM.finditer(text) if is_key_block(m[2])]
    if "eyJ" in text:
        spans += [("jwt", m.start(), m.end()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    inside = [(a, b) for kind, a, b in spans if kind == "key"]
    loose = {span for code in ENCODINGS for span in encoded_keys(text, code)}
    spans += [("key", *span) for span in loose if not any(a <= span[0] < b for a, b in inside)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def with_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``secrets``: kind, start and end of every secret.

    Places count code points, the end is exclusive.  A null or empty text has
    none.  A column named ``secrets`` in ``docs`` is replaced.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(f"array<{SPAN}>")
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t.as_py() or "")]
                         for t in texts], kind)

    return limit_batches(docs).withColumn("secrets", scan("text"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by the name of its kind.

    Spans that overlap are replaced as one, under the kind that starts first.
    Texts without a secret, null and empty ones stay as they are.
    """
    def mask(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for kind, start, end in find_secrets(text):
            if start >= at:
                out += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(out) + text[at:] if out else text

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            texts = pa.array([mask(t.as_py()) for t in batch.column(at)], batch.schema.types[at])
            yield batch.set_column(at, batch.schema.field(at), texts)

    return limit_batches(docs).mapInArrow(masked, docs.schema)


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, places and a digest of the secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *[T.StructField(f"n_{k}", T.LongType()) for k in KINDS],
                           T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(t.as_py() or "") for t in batch.column("text")]
            counts = [pa.array([sum(s[0] == k for s in f) for f in found], pa.int64()) for k in KINDS]
            line = [",".join(f"{k}:{a}:{b}" for k, a, b in f) for f in found]
            base = [",".join(f"{k}:{a}:{b}" for k, a, b in f if k in KINDS[:3]) for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base]), pa.array(line)],
                schema.names)

    return limit_batches(docs).mapInArrow(report, schema)
