"""Plain Python implementations of the decoding and matching rules, used as test oracles.

They process one record or one user at a time and are written straight from the rules,
independently of the Spark plans they check.
"""

import collections
import datetime as dt
import json
import re

LOGIN, RESUME = "PC登录", "简历处理"
FIELDS = ["createdate", "importid", "ip", "logid", "moduledesc", "moduleid", "modulename",
          "moduletype", "orgid", "url", "userid", "username", "usertype"]
INT32 = ["importid", "moduleid", "moduletype", "usertype"]
INT64 = ["logid", "orgid", "userid"]
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z")
UTC = dt.timezone.utc


def parse_time(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        s = str(v)
    elif isinstance(v, str):
        s = v
    else:
        return None
    if re.fullmatch(r"-?[0-9]+", s):
        try:
            return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=int(s))
        except OverflowError:
            return None
    m = ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = [int(m.group(i)) for i in range(1, 7)]
    frac = (m.group(7) or ".0")[1:7].ljust(6, "0")
    z = m.group(8)
    tz = UTC
    if z and z != "Z":
        sign = 1 if z[0] == "+" else -1
        tz = dt.timezone(sign * dt.timedelta(hours=int(z[1:3]), minutes=int(z[4:6])))
    try:
        return dt.datetime(y, mo, d, h, mi, se, int(frac), tzinfo=tz).astimezone(UTC)
    except (ValueError, OverflowError):
        return None


def _fits(v, width):
    if v is None:
        return True
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        x = v
    elif isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
        x = int(v)
    else:
        return False
    return -(2 ** (width - 1)) <= x < 2 ** (width - 1)


def decode_text(s, wide=False):
    try:
        j = json.loads(s)
    except Exception:
        return "not_object", None
    if not isinstance(j, dict):
        return "not_object", None
    t = parse_time(j.get("createdate"))
    if t is None:
        return "no_event_time", None
    for k in INT32 + INT64:
        w = 64 if (k in INT64 or (k == "moduletype" and wide)) else 32
        if not _fits(j.get(k), w):
            return "bad_integer", None
    row = {"createdate1": t}
    for k in FIELDS[1:]:
        v = j.get(k)
        if v is None:
            row[k] = None
        elif k in INT32 + INT64:
            row[k] = int(v)
        elif isinstance(v, str):
            row[k] = v
        else:
            row[k] = json.dumps(v)
    return None, row


def decode_value(b, wide=False):
    if b is None:
        return "null_value", None
    try:
        s = b.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    return decode_text(s, wide)


def _order(r):
    return (r["createdate1"], r["logid"] is not None, r["logid"] or 0,
            r["modulename"] is not None, r["modulename"] or "")


def match_sequences(rows, within_us):
    """Sequential scan per user. Returns (matches, candidates, pending).

    matches: (userid, start_logid, end_logid, resume_count)
    candidates: (userid, start_logid, end_logid, consumed)
    pending: (userid, start_logid, resume_count)
    """
    by = collections.defaultdict(list)
    for r in rows:
        if r["createdate1"] is not None:
            by[r["userid"]].append(r)
    out, cands, pend = [], [], []
    for user, rs in by.items():
        rs.sort(key=_order)
        n = len(rs)
        is_a = [r["modulename"] == LOGIN for r in rs]
        is_b = [r["modulename"] == RESUME for r in rs]
        is_c = [r["modulename"] is not None and r["modulename"] != RESUME for r in rs]
        cand = {}
        for i in range(n):
            if not is_a[i]:
                continue
            j = i + 1
            while j < n and is_b[j]:
                j += 1
            span = (rs[j]["createdate1"] - rs[i]["createdate1"]) if j < n else None
            if j < n and j >= i + 2 and is_c[j] and span.total_seconds() * 1e6 < within_us:
                cand[i] = j
        i, ends = 0, set()
        while i < n:
            if i in cand:
                j = cand[i]
                out.append((user, rs[i]["logid"], rs[j]["logid"], j - i - 1))
                ends.add(j)
                i = j + 1
            else:
                i += 1
        for i, j in cand.items():
            cands.append((user, rs[i]["logid"], rs[j]["logid"], i in ends))
        k = n - 1
        while k >= 0 and is_b[k]:
            k -= 1
        if k >= 0 and is_a[k] and k not in ends:
            pend.append((user, rs[k]["logid"], n - 1 - k))
    return out, cands, pend
