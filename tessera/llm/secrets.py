"""Finding credentials in texts, weak parts only where they complete each other.

Assignments of long values, access key ids and long hexadecimal runs are
credentials on their own. A short password, an account name or a service
address is not; but a credential in use consists of an identifier, a secret
and an endpoint. Such weak parts are therefore linked with the other parts of
the same scope, and reported only where a complementary part stands near.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Characters between two parts of one credential at most; a blank line also ends a scope.
REACH = 200

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
IDENTIFIER = re.compile(
    r"""\b(?:user(?:_?name)?|login|account(?:_?id)?|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""", re.ASCII | re.IGNORECASE
)
ENDPOINT = re.compile(
    r"""[A-Za-z][A-Za-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.-]{4,}""", re.ASCII
)
#: Lower-case text that lacks all of these has no assignment and no access key.
KEYWORDS = ["password", "passwd", "secret", "token", "apikey", "api_key", "akia"]

#: Order of spans that begin at one place.
KINDS = ["assign", "access", "hex", "weak_secret", "weak_access", "identifier", "endpoint"]
ROLE = {"assign": "secret", "hex": "secret", "weak_secret": "secret", "access": "id", "weak_access": "id", "identifier": "id", "endpoint": "endpoint"}
SPAN = "struct<kind:string,start:int,end:int>"


def _linked(weak: list[tuple], parts: list[tuple], breaks: list[int]) -> list[tuple]:
    """The ``weak`` spans with a span of another role in reach: an interval join by one sweep in each direction."""
    kept = set()
    for direction in (1, -1):
        near: dict[str, tuple] = {}
        for part in sorted(parts, key=lambda p: (p[1] * direction, p[2] * direction)):
            for role, other in near.items():
                low, high = sorted((part, other), key=lambda p: p[1])
                if role != ROLE[part[0]] and high[1] - low[2] <= REACH and bisect_left(breaks, low[2]) == bisect_left(breaks, high[1]):
                    kept.add(part)
            held = near.get(ROLE[part[0]])
            if held is None or direction < 0 or part[2] >= held[2]:
                near[ROLE[part[0]]] = part
    return [w for w in weak if w in kept]


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every credential part in ``text``, by place; offsets count code points."""
    found, weak = [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)], []
    lower = text.lower()
    if any(word in lower for word in KEYWORDS):
        for m in ASSIGNMENT.finditer(text):
            if len(m[2]) >= 12:
                found.append(("assign", *m.span()))
            elif len(m[2]) >= 4:
                weak.append(("weak_secret", *m.span()))
        for m in ACCESS_KEY.finditer(text):
            (found if len(m[0]) >= 18 else weak).append(("access" if len(m[0]) >= 18 else "weak_access", *m.span()))
    weak += [("identifier", *m.span()) for m in IDENTIFIER.finditer(text)]
    if found or weak:  # an endpoint counts only beside another part
        weak += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    if weak:
        found += _linked(weak, found + weak, [m.start() for m in re.finditer(r"\n[ \t\r]*\n", text)])
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) spans of a text column, by place.

    A null or empty text has none. Texts are read whole. One part can lie in
    spans of several kinds, for example a hexadecimal value that is assigned.
    """

    @F.arrow_udf(f"array<{SPAN}>")
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        rows = ([dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in texts)
        return pa.array(rows, pa.list_(kind))

    return spans.asNondeterministic()(text)


def redact(text: Column) -> Column:
    """``text`` with every credential part replaced by its kind in brackets; parts that overlap become one."""

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        def clean(value: str | None) -> str | None:
            out, at = [], 0
            for kind, start, end in find_spans(value or ""):
                if start >= at:
                    out += [value[at:start], f"[{kind}]"]
                at = max(at, end)
            return "".join(out) + value[at:] if out else value

        return pa.array((clean(t.as_py()) for t in texts), pa.string())

    return redacted(text)


def _label(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds, a digest of their places, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    strong = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    counts = [_count(F.col("found"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_label(strong), 256).alias("base_sha256"), _label(F.col("found")).alias("spans"))
