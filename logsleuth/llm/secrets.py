"""Secrets in texts: known forms, and strings that their surroundings do not explain.

Passwords in assignments, access key ids and long hexadecimal strings are found by their form.
All other long strings of letters and digits, wherever they stand, are judged by novelty: each
is compressed with zstandard primed with the text around it and with common identifiers, and its
marginal size shows how much of it is new.  Names and words that recur compress well; keys do not.
Words like "auth" or "private" before a string speak for a secret; without one, plain words and
numbers in the string, as in addresses of pages, do not count as new.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The forms, in the order in which spans with the same start are listed: pattern, group that holds the secret, its least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Every assignment has one of these, every access key id the other.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS_HINT = "AKIA"

SENSITIVE = re.compile(r"auth|bearer|credential|private|signature|passphrase|(?:access|client|encryption|signing)[ _-]?key|(?<![a-z0-9])pwd(?![a-z0-9])", re.I | re.A)
#: 16 characters or more; an equals sign ends a name before them, or pads them at their end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{16,}={0,2}|[A-Za-z0-9+/_-]{15}={1,2}|[A-Za-z0-9+/_-]{14}==)")
LETTER, DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
#: Parts of a candidate that a reader can read: words and numbers, not mixed with each other.
READABLE = re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?![A-Za-z0-9])")
#: Characters after a sensitive word in which it speaks for a candidate (the longest such word has 14), and characters around a candidate that prime the compressor.
REACH, LONGEST_WORD, AROUND = 60, 14, 2_000
#: Marginal compressed bytes per character from which a string counts as new.
NOVELTY = 0.7

#: Words that identifiers in code and configuration are made of.
IDENTIFIERS = (
    "access account address algorithm application authentication authorization backend bearer buffer cache certificate "
    "client cloud cluster column config configuration connection container content context controller credential database "
    "default description destination development directory document domain element encryption endpoint environment error "
    "example exception experimental factory feature filename function gateway generator handler header hostname identifier "
    "implementation index information instance integration interface internal iterator language library listener location "
    "logging management manager message metadata method middleware module namespace network notification number object "
    "operation option organization package parameter partition password permission pipeline platform policy position private "
    "process production profile project property protocol provider public query record reference region registry repository "
    "request resource response runtime schedule schema secret security sequence server service session settings signature "
    "source staging statement storage strategy string structure subscription system template temporary timeout timestamp "
    "token transaction transport unit update upload username utility validation value variable version virtual warehouse "
    "window workspace 0123456789 2020 2021 2022 2023 2024 2025 2026 v1 v2 v3 utf8 sha256 base64 x86_64 amd64 arm64"
).encode()

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()),
    T.StructField("value_start", T.IntegerType()),
]))


def novelty(text: str, start: int, end: int) -> float:
    """Marginal compressed bytes per character of ``text[start:end]``, given what stands around it.

    Its own repetitions there do not count: a key that is used twice is still a key.
    """
    own = text[start:end].rstrip("=")
    # Blanks of the same length, so that repetitions are found whole before the text is cut to its reach.
    before, after = (part.replace(own, " " * len(own)) for part in (text[max(0, start - AROUND - len(own)) : start], text[end : end + AROUND + len(own)]))
    around = (before[-AROUND:] + " " + after[:AROUND]).encode()
    primed = zstandard.ZstdCompressor(level=9, dict_data=zstandard.ZstdCompressionDict(IDENTIFIERS + b" " + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT), write_content_size=False)
    return (len(primed.compress(text[start:end].encode())) - len(primed.compress(b""))) / (end - start)


def _unexplained(text: str, start: int, end: int) -> bool:
    """Whether enough of ``text[start:end]`` is new, given the words before it."""
    before = SENSITIVE.finditer(text, max(0, start - REACH - LONGEST_WORD), start)
    if any(start - word.end() <= REACH for word in before):
        counted = 1.0
    else:
        counted = 1 - sum(len(part) for part in READABLE.findall(text[start:end])) / (end - start)
    return counted >= NOVELTY and counted * novelty(text, start, end) >= NOVELTY


def _apart(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def find_spans(text: str) -> list[tuple[str, int, int, int]]:
    """All spans (kind, start, end, start of the secret itself) in code points, by start."""
    lower = text.lower()
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        if kind == "assign" and not any(hint in lower for hint in ASSIGN_HINTS) or kind == "access" and ACCESS_HINT not in text:
            continue
        spans += [(kind, m.start(), m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = _apart(sorted((start, end) for _, start, end, _ in spans))
    ends = [end for _, end in known]
    for candidate in CANDIDATE.finditer(text):
        start, end = candidate.span()
        next_known = bisect_right(ends, start)
        if next_known < len(known) and known[next_known][0] < end:
            continue
        if DIGIT.search(text, start, end) and LETTER.search(text, start, end) and _unexplained(text, start, end):
            spans.append(("novel", start, end, start))
    order = [*FORMS, "novel"]
    return sorted(spans, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row with ``key`` and ``spans``; a null text counts as empty and has none."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["key"], T.StructField("spans", SPANS)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = SPANS.elementType.names
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32())]))
        for batch in batches:
            spans = [[dict(zip(names, span)) for span in find_spans(text.as_py())] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, kind)], ["key", "spans"])

    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, each secret in ``text`` replaced by ``mask``; null texts stay null."""
    at = docs.columns.index(text)

    def clean(whole: str | None) -> str | None:
        if not whole:
            return whole
        out, done = [], 0
        for _, _, end, value in find_spans(whole):
            if end > done:
                if value >= done:
                    out += [whole[done:value], mask]
                done = end
        return "".join([*out, whole[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            yield batch.set_column(at, batch.schema.field(at), pa.array([clean(t.as_py()) for t in column], column.type))

    return docs.mapInArrow(run, docs.schema)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
