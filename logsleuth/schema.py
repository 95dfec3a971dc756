"""The audit record: field names, types and the action-name literals the jobs test.

An audit record is a flat JSON object with 13 members.  On the wire the event time is the
member ``createdate``; as a column it is called ``createdate1``.  Two variants of the typed
record exist: the registration side stores ``moduletype`` as a 32-bit integer, the sequence
side as a 64-bit integer.  Every column is nullable because any member may be missing.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Action names the jobs filter on, compared byte for byte (UTF-8).
REGISTRATION = "注册"  # account registration
DESKTOP_LOGIN = "PC登录"  # desktop login
RESUME_PROCESSING = "简历处理"  # résumé processing
LITERALS = (REGISTRATION, DESKTOP_LOGIN, RESUME_PROCESSING)

# JSON member names of an audit record, in their declared order.
JSON_FIELDS = (
    "createdate",
    "importid",
    "ip",
    "logid",
    "moduledesc",
    "moduleid",
    "modulename",
    "moduletype",
    "orgid",
    "url",
    "userid",
    "username",
    "usertype",
)

# Integer members and their widths; everything else except createdate is text.
INT32_FIELDS = ("importid", "moduleid", "moduletype", "usertype")
INT64_FIELDS = ("logid", "orgid", "userid")
STRING_FIELDS = ("ip", "moduledesc", "modulename", "url", "username")

# Typed column names: the JSON names with createdate renamed to createdate1.
AUDIT_COLUMNS = ("createdate1",) + JSON_FIELDS[1:]


def integer_width(field: str, wide_moduletype: bool = False) -> int:
    """Bit width an integer member must fit: 32 or 64."""
    if field in INT64_FIELDS:
        return 64
    if field == "moduletype" and wide_moduletype:
        return 64
    return 32


def audit_schema(wide_moduletype: bool = False) -> T.StructType:
    """Typed schema of the 13 audit columns.

    ``wide_moduletype`` selects the sequence-side variant where moduletype is a bigint.
    """
    fields = []
    for name in AUDIT_COLUMNS:
        if name == "createdate1":
            dtype: T.DataType = T.TimestampType()
        elif name in STRING_FIELDS:
            dtype = T.StringType()
        elif integer_width(name, wide_moduletype) == 64:
            dtype = T.LongType()
        else:
            dtype = T.IntegerType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def wire_schema() -> T.StructType:
    """Schema used to pull members out of the JSON text: every member as raw text.

    Reading every member as a string keeps the decision about what is a valid integer or
    instant in our own code: a bare number arrives as its digits, a quoted one without
    quotes, a JSON null as NULL.
    """
    return T.StructType([T.StructField(n, T.StringType(), True) for n in JSON_FIELDS])


# The registration sink table and its columns, filled by position.
REGISTER_TABLE = "ihr_register"
REGISTER_SINK_SCHEMA = T.StructType(
    [
        T.StructField("createdate", T.TimestampType(), True),
        T.StructField("importid", T.IntegerType(), True),
        T.StructField("ip", T.StringType(), True),
        T.StructField("logid", T.LongType(), True),
        T.StructField("moduledesc", T.StringType(), True),
        T.StructField("moduleid", T.IntegerType(), True),
        T.StructField("modulename", T.StringType(), True),
        T.StructField("moduletype", T.IntegerType(), True),
        T.StructField("orgid", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("userid", T.LongType(), True),
        T.StructField("staffname", T.StringType(), True),
        T.StructField("usertype", T.IntegerType(), True),
    ]
)

# The two-column price table the sequence job can also feed.
BOOK_TABLE = "book"
BOOK_SINK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("lastPrice", T.LongType(), True),
    ]
)

# Topics of the two jobs.
SEQUENCE_TOPIC = "order_sql"
REGISTRATION_TOPIC = "CepIhrTopic"
