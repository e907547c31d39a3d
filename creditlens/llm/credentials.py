"""Credentials in whole texts: single patterns, and parts that only count together.

Three patterns stand by themselves: a value assigned to a name such as `password`, an access key
id, and a long hexadecimal string. Weak candidates (a short key id, an assigned user name or other
identifier, a short assigned secret, a mixed token that could be a secret key, an endpoint address)
are reported only if a complementary part lies in the same scope: an identifier with a secret, and
an endpoint with both. Parts that overlap are one value and do not support each other, but the name
and password within an address count for the address. A word in prose, as in "password: see below",
is no secret. A scope reaches `SCOPE` characters from a part
to either side. Positions count characters, the end is exclusive.

Null and empty texts have no spans. Repeated rows each get the same result.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

SCOPE = 200

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key_id", "secret_key", "endpoint", "identifier", "secret")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEY_ID = re.compile(r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{8,}")
_SECRET_KEY = re.compile(r"(?<![A-Za-z0-9+/])(?=[^a-z]*[a-z])[A-Za-z0-9+/]{32,}={0,2}")
#: What follows a name up to and with its value.
_VALUE = r"""["']?\x20*[:=]\x20*(?:"[^"\n]+"|'[^'\n]+'|[^\s"'<>,;&]+)"""
_IDENTIFIER = re.compile(
    r"(?<![a-z])(?:user(?:[_-]?(?:name|id))?|uid|login|e-?mail|(?:client|app|tenant|access[_-]?key)[_-]?id|access[_-]?key|account(?:[_-]?(?:name|id))?)" + _VALUE,
    re.A | re.I,
)
_SECRET = re.compile(r"(?:password|passwd|passphrase|secret|token|api_?key|(?<![a-z])(?:pass|pwd))" + _VALUE, re.A | re.I)
_PROSE = re.compile(r":\x20+[a-z]+[.!?]?$")
_LOGIN = re.compile(r"://([^\s/:@\"'<>]+):([^\s/@\"'<>]+)@")
_ENDPOINT = re.compile(
    r"""https?://[^\s"'<>]+|(?<![a-z0-9+.-])(?:jdbc:)?[a-z][a-z0-9+.-]*://[^\s"'<>]+|(?<![a-z])(?:host(?:[_-]?name)?|server|endpoint|data\x20source)""" + _VALUE,
    re.A | re.I,
)

SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))

Span = tuple[int, int]


def _near(span: Span, others: list[Span]) -> bool:
    """Whether any of the spans, which are in order and do not overlap, begins or ends in scope."""
    return _count(span, others, SCOPE) > 0


def _beside(span: Span, others: list[Span]) -> bool:
    """Whether any of them does that has no character in common with the span."""
    return _count(span, others, SCOPE) > _count(span, others, 0)


def _count(span: Span, others: list[Span], reach: int) -> int:
    low = bisect_right(others, span[0] - reach, key=lambda other: other[1])
    return max(0, bisect_left(others, span[1] + reach, key=lambda other: other[0]) - low)


def _merged(spans: list[Span]) -> list[Span]:
    """The spans in order, with those that overlap made one."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _mixed(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isupper() for c in token) and any(c.islower() for c in token)


def find_credentials(text: str) -> list[tuple[str, int, int]]:
    """Spans of one text by start, then by kind."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if ":" in text or "=" in text:
        spans["assign"] = [m.span() for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        spans["access"] = [m.span() for m in _ACCESS.finditer(text)]
    spans["hex"] = [m.span() for m in _HEX.finditer(text)]
    ids = [m.span() for m in _KEY_ID.finditer(text)] if "IA" in text else []
    logins = list(_LOGIN.finditer(text)) if "://" in text else []
    named = [m.span() for m in _IDENTIFIER.finditer(text)] if ":" in text or "=" in text else []
    named += [m.span(1) for m in logins]
    if ids or named or spans["access"]:
        known = _merged([*ids, *named, *spans["access"]])
        secrets = [m.span() for m in _SECRET_KEY.finditer(text) if _mixed(m[0])]
        assigned = {start for start, _ in spans["assign"]}
        short = [m.span() for m in _SECRET.finditer(text) if m.start() not in assigned and not _PROSE.search(m[0])]
        short += [m.span(2) for m in logins]
        parts = _merged([*secrets, *short, *spans["assign"], *spans["hex"]])
        spans["key_id"] = [s for s in ids if s not in set(spans["access"]) and _beside(s, parts)]
        spans["identifier"] = [s for s in named if _beside(s, parts)]
        spans["secret_key"] = [s for s in secrets if _beside(s, known)]
        spans["secret"] = [s for s in short if _beside(s, known)]
        if parts:
            ends = [m.span() for m in _ENDPOINT.finditer(text)]
            spans["endpoint"] = [s for s in ends if _near(s, known) and _near(s, parts)]
    found = [(start, KINDS.index(kind), end) for kind, own in spans.items() for start, end in own]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


@F.arrow_udf(SPANS)
def credential_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    names = ("kind", "start", "end")
    found = (find_credentials(text.as_py() or "") for text in texts)
    return pa.array([[dict(zip(names, span, strict=True)) for span in spans] for spans in found], kind)


def add_credentials(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add `credentials`, the spans of each text; an existing column of that name is replaced."""
    return documents.withColumn("credentials", credential_spans(F.col(text)))


def masked(text: str, mask: str = "[SECRET]") -> str:
    """The text with each span, or group of overlapping spans, replaced by the mask."""
    done, end = [], 0
    for _, start, stop in find_credentials(text):
        if start >= end:
            done += [text[end:start], mask]
        end = max(end, stop)
    return "".join([*done, text[end:]])


@F.arrow_udf(StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Each text with its credentials masked; a null stays null."""
    return pa.array([None if text is None else masked(text) for text in texts.to_pylist()], pa.string())


def _digest(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(parts, ",")


def credential_report(documents: DataFrame) -> DataFrame:
    """Per document: spans of each single pattern, a digest of those, and all spans."""
    spans = F.col("credentials")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")

    single = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return add_credentials(documents).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_digest(single).cast("binary"), 256).alias("base_sha256"),
        _digest(spans).alias("spans"),
    )
