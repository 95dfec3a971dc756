"""Decode audit records from JSON text into the 13 typed audit columns.

A record is valid when its text holds exactly one JSON object (surrounding white space
allowed) whose ``createdate`` is an instant and whose integer members fit their widths.
Every member is first read as raw text with a declared all-string schema (nothing is
inferred), then checked and converted with built-in expressions:

* integers: JSON integers or digit text, range-checked with ``try_cast``;
* strings: the decoded JSON text, escapes resolved, never trimmed;
* a missing member or JSON null gives NULL; unknown members are ignored.

Invalid records carry the first reason that applies, so a caller can either fail the job
or route them to a rejects output.  All of this stays on the JVM side: no Python UDF is
involved, so decoding is a narrow, codegen'd projection that scales with the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.functions.event_time import INTEGER_TEXT, parse_event_time
from logsleuth.session import checkpoint_root, spread
from logsleuth.schema import (
    AUDIT_COLUMNS,
    INT32_FIELDS,
    INT64_FIELDS,
    JSON_FIELDS,
    STRING_FIELDS,
    integer_width,
    wire_schema,
)

# Reasons a record is rejected, in the order they are tested.
NULL_VALUE = "null_value"
NOT_UTF8 = "not_utf8"
BLANK = "blank"
NOT_OBJECT = "not_object"
NO_EVENT_TIME = "no_event_time"
BAD_INTEGER = "bad_integer"

# One JSON object and nothing else but JSON white space around it.
_ONE_OBJECT = r"(?s)^[ \t\n\r]*\{.*\}[ \t\n\r]*$"
_BOM = "\ufeff"  # byte-order mark

WIRE = "_wire"
KEYS = "_keys"
REASON = "reason"


class DecodeError(RuntimeError):
    """Raised when a job that fails on bad input meets an invalid record."""


def _fits(raw: Column, width: int) -> Column:
    target = "int" if width == 32 else "bigint"
    return raw.isNull() | (raw.rlike(INTEGER_TEXT) & raw.try_cast(target).isNotNull())


def decode_json_column(
    df: DataFrame,
    text: Column,
    *,
    wide_moduletype: bool = False,
    pre_reason: Column | None = None,
    keep_wire: bool = False,
) -> DataFrame:
    """Add ``reason`` and the 13 typed audit columns to ``df``, decoding ``text``.

    ``pre_reason`` is a Column giving a reason decided before JSON parsing (NULL value,
    bad UTF-8, blank line); when it is not NULL the text is not parsed.  ``reason`` is
    NULL for valid records.  With ``keep_wire`` the raw member texts (``_wire``) and the
    object's member names (``_keys``) are kept for reports about the wire format.
    """
    pre = pre_reason if pre_reason is not None else F.lit(None).cast("string")
    staged = df.withColumn("_pre", pre).withColumn("_text", text)
    parsable = F.col("_pre").isNull()
    # Read as the only element of an array, so that anything after the object makes it invalid.
    one_object = F.from_json(
        F.concat(F.lit("["), F.col("_text"), F.lit("]")), T.ArrayType(wire_schema()), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    )
    only = F.transform(F.array(one_object), lambda objects: F.when(F.size(objects) == 1, objects[0]))[0]
    staged = staged.withColumn(WIRE, F.when(parsable & F.col("_text").rlike(_ONE_OBJECT), only))
    wire = F.col(WIRE)
    event_time = parse_event_time(wire["createdate"])
    staged = staged.withColumn("_createdate1", event_time)

    integers_ok = F.lit(True)
    for name in INT32_FIELDS + INT64_FIELDS:
        integers_ok = integers_ok & _fits(wire[name], integer_width(name, wide_moduletype))

    reason = (
        F.when(F.col("_pre").isNotNull(), F.col("_pre"))
        .when(wire.isNull(), F.lit(NOT_OBJECT))
        .when(F.col("_createdate1").isNull(), F.lit(NO_EVENT_TIME))
        .when(~integers_ok, F.lit(BAD_INTEGER))
    )
    typed: dict[str, Column] = {"createdate1": F.col("_createdate1")}
    for name in JSON_FIELDS[1:]:
        if name in STRING_FIELDS:
            typed[name] = wire[name]
        else:
            target = "int" if integer_width(name, wide_moduletype) == 32 else "bigint"
            typed[name] = wire[name].try_cast(target)
    out = staged.withColumn(REASON, reason)
    valid = F.col(REASON).isNull()
    out = out.select(
        *[c for c in df.columns],
        F.col(REASON),
        *[F.when(valid, typed[n]).alias(n) for n in AUDIT_COLUMNS],
        *([wire.alias(WIRE), F.when(wire.isNotNull(), F.json_object_keys("_text")).alias(KEYS)] if keep_wire else []),
    )
    return out


def message_pre_reason(value: Column) -> Column:
    """Reason decided on the raw bytes of a topic record: NULL value or bad UTF-8."""
    as_text = value.cast("string")
    return F.when(value.isNull(), F.lit(NULL_VALUE)).when(
        ~F.is_valid_utf8(as_text), F.lit(NOT_UTF8)
    )


def decode_messages(
    messages: DataFrame,
    *,
    wide_moduletype: bool = False,
    value_col: str = "value",
    keep_wire: bool = False,
) -> DataFrame:
    """Classify and decode topic records; ``reason`` is NULL for decoded rows."""
    value = F.col(value_col)
    if not messages.isStreaming:
        messages = spread(messages)
    return decode_json_column(
        messages,
        value.cast("string"),
        wide_moduletype=wide_moduletype,
        pre_reason=message_pre_reason(value),
        keep_wire=keep_wire,
    )


def strip_line(line: Column) -> Column:
    """A log line without a leading byte-order mark."""
    return F.regexp_replace(line, "^" + _BOM, "")


def decode_lines(lines: DataFrame, *, line_col: str = "line", wide_moduletype: bool = False) -> DataFrame:
    """Classify and decode log file lines; ``reason`` is NULL for decoded rows.

    A leading byte-order mark and surrounding white space are ignored; a line that is
    empty after that is ``blank``.
    """
    if not lines.isStreaming:
        lines = spread(lines)
    body = strip_line(F.col(line_col))
    blank = F.when(body.rlike(r"^\s*$"), F.lit(BLANK))
    return decode_json_column(lines, body, wide_moduletype=wide_moduletype, pre_reason=blank)


def select_rows(decoded: DataFrame, keep: Column) -> DataFrame:
    """Rows of ``decoded`` where ``keep`` holds, without re-running the decoder.

    A plain filter on ``reason`` would be pushed by the optimizer below the decoding
    projections, inlining the whole decoder into the filter and evaluating it twice (and,
    below a repartition, in fewer tasks).  Emitting each row as a zero- or one-element
    array through ``inline`` gives the same rows with the decoder evaluated once.
    """
    row = F.struct(*[F.col(c) for c in decoded.columns])
    return decoded.select(F.inline(F.when(keep, F.array(row))))


def valid_rows(decoded: DataFrame) -> DataFrame:
    return select_rows(decoded, F.col(REASON).isNull())


def rejected_rows(decoded: DataFrame) -> DataFrame:
    return select_rows(decoded, F.col(REASON).isNotNull())


def fail_on_rejects(decoded: DataFrame, describe: list[str]) -> None:
    """Raise :class:`DecodeError` when any record is invalid, naming the first one found."""
    bad = rejected_rows(decoded).select(*describe, REASON).limit(1).collect()
    if bad:
        raise DecodeError(f"invalid audit record: {bad[0].asDict()}")


FAIL = "fail"
REJECTS = "rejects"
DROP = "drop"


def keep_valid(
    decoded: DataFrame,
    describe: list[str],
    *,
    on_invalid: str = FAIL,
    rejects_path: str | None = None,
    reject_columns: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """The valid rows of ``decoded`` (only ``columns``, where given), after dealing with the invalid ones.

    ``on_invalid``: ``fail`` raises :class:`DecodeError` naming the first invalid record
    (``describe`` columns); ``rejects`` writes the invalid records (``reject_columns`` and
    the reason) to ``rejects_path``, which must not exist yet; ``drop`` ignores them.
    """
    if on_invalid == FAIL:
        fail_on_rejects(decoded, describe)
    elif on_invalid == REJECTS:
        if not rejects_path:
            raise ValueError("rejects_path is required when invalid records go to a rejects output")
        # Decode once: both outputs are read from the checkpointed result.  Valid rows need only
        # their own columns there, so the raw record is kept for invalid ones alone.
        checkpoint_root(decoded.sparkSession)
        columns = columns or decoded.columns
        rejected = F.when(F.col(REASON).isNotNull(), F.struct(*(reject_columns or describe), REASON)).alias("_rejected")
        split = decoded.select(*columns, rejected).checkpoint(eager=True)
        split.where(F.col("_rejected").isNotNull()).select("_rejected.*").write.mode("errorifexists").parquet(rejects_path)
        return split.where(F.col("_rejected").isNull()).select(*columns)
    elif on_invalid != DROP:
        raise ValueError(f"on_invalid must be {FAIL!r}, {REJECTS!r} or {DROP!r}, got {on_invalid!r}")
    valid = valid_rows(decoded)
    return valid.select(*columns) if columns else valid
