"""Secret scans: patterns find candidates, their structure confirms keys.

Plain patterns find assigned passwords, access-key ids and long runs of hex
digits.  On top, every base64 or hex candidate is decoded and reported only if
its bytes parse as a key: nested DER lengths, the length-prefixed fields of an
SSH key, or the JSON header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from roadweave.llm.rows import with_text_columns

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed_token", "der_key", "ssh_key")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)(?![A-Za-z0-9_-])")
#: Base64 in one piece or in lines, as in armoured key files.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}(?:[\r\\]*\n[A-Za-z0-9+/]+)*={0,2}")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
_HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")

#: One class for each of: lower-case hex, other base64 and token characters, the rest.
_CLASSES = bytes(
    104 if b in b"0123456789abcdef" else 98 if chr(b).isalnum() and b < 128 or b in b"+/_-" else 32 for b in range(256)
)
_ANY_32 = re.compile(rb"[hb]{32}")


def _der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """Length of the value whose length field starts at ``at``, and its start."""
    if at >= len(data):
        return None
    first = data[at]
    if first < 128:
        return first, at + 1
    size = first & 127
    if not 1 <= size <= 4 or at + 1 + size > len(data):
        return None
    return int.from_bytes(data[at + 1 : at + 1 + size], "big"), at + 1 + size


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one DER sequence filled exactly by its parts, with
    an integer, object identifier or inner sequence first."""
    if len(data) < 24 or data[0] != 0x30 or (outer := _der_length(data, 1)) is None:
        return False
    length, at = outer
    end, parts = at + length, 0
    if end != len(data) or data[at : at + 1] not in (b"\x02", b"\x06", b"\x30"):
        return False
    while at < end:
        inner = _der_length(data, at + 1)
        if inner is None or inner[1] + inner[0] > end:
            return False
        at, parts = inner[1] + inner[0], parts + 1
    return parts >= 2


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key or the length-prefixed fields
    of an SSH public key."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    at, fields = 0, []
    while at + 4 <= len(data):
        length = int.from_bytes(data[at : at + 4], "big")
        if at + 4 + length > len(data):
            return False
        fields.append(data[at + 4 : at + 4 + length])
        at += 4 + length
    return at == len(data) and len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-"))


def is_token_header(part: str) -> bool:
    """Whether a base64url part is the JSON header of a signed token."""
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _signed_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Spans of signed tokens.  A part that is no header may stand before one."""
    at = 0
    while m := _TOKEN.search(text, at):
        if is_token_header(m[1]):
            yield m.span()
            at = m.end()
        else:
            at = m.end(1) + 1


def _decoded(body: str) -> bytes:
    """Bytes of base64 without padding; a last character that is too many is left out."""
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _stated_sizes(body: str, start: int) -> list[int]:
    """Sizes in bytes that a key at a place of the base64 may have by its own length
    fields, the largest first."""
    head = _decoded(body[start : start + 32])
    if head[:1] == b"\x30":
        outer = _der_length(head, 1)
        return [sum(outer)] if outer else []
    private = head.startswith(b"openssh-key-v1\0")
    if not private and not head[4:].startswith((b"ssh-", b"ecdsa-", b"sk-")):
        return []
    body = body[start:]
    data, sizes = _decoded(body), []
    at, left = (15, 3) if private else (0, len(body))
    while left and at + 4 <= len(data):
        at, left = at + 4 + int.from_bytes(data[at : at + 4], "big"), left - 1
        if private and not left and not sizes:  # the number of keys, then each public key and the private part
            left, at = int.from_bytes(data[at : at + 4], "big") + 1, at + 4
            sizes = [0]
        elif at <= len(data) and not private:
            sizes.append(at)
    if private:  # one that is cut off is still a secret
        return [at if not left and at <= len(data) else len(data)]
    return sizes[::-1]


def _base64_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Keys that fill one or more whole lines of base64; what follows on the next
    line isn't part of them."""
    if "\\" in text:  # line breaks written as in JSON, with places kept
        text = text.replace("\\n", "\r\n").replace("\\r", "\r\r")
    for m in _BASE64.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, *m.span())]
        body = "".join(text[a:b] for a, b in lines)
        edges = [0, *accumulate(b - a for a, b in lines)]
        line_at, first = {edge: k for k, edge in enumerate(edges)}, 0
        while first < len(lines):
            start, after = edges[first], first + 1
            opens = edges[after] - start >= 32 and body.startswith(("M", "AAAA", "b3Blbn"), start)
            for size in _stated_sizes(body, start) if opens else ():
                last = line_at.get(start + (4 * size + 2) // 3)
                if last is None or last <= first:
                    continue
                data = _decoded(body[start : edges[last]])
                kind = "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None
                if kind:
                    yield kind, lines[first][0], m.end() if last == len(lines) else lines[last - 1][1]
                    after = last
                    break
            first = after


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in code points) of every secret, by start and kind."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    classes = text.encode("utf-8", "replace").translate(_CLASSES)
    if b"h" * 16 in classes:
        spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if text.count(".") > 1:
        spans += [("signed_token", *span) for span in _signed_tokens(text)]
    if _ANY_32.search(classes):
        spans += _base64_keys(text)
        spans += [("der_key", *m.span()) for m in _HEX_BYTES.finditer(text) if is_der_key(bytes.fromhex(m[0]))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) for every secret in the
    whole text, by start and then kind; ends are exclusive, in code points.

    A null or empty text has none.  Repeated rows are each scanned.  A column
    of the documents named ``secrets`` is replaced.
    """

    def scan(texts: pa.Array) -> list:
        return [[[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts.to_pylist()]]

    return with_text_columns(docs, text, "secrets array<struct<kind:string,start:int,end:int>>", scan, keep)
