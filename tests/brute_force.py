"""Brute-force Python versions of the decoding rules and the analyses.

Written independently of the Spark code, straight from the rules, and used
only to cross-check it on small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

TOP = ("symbol", "timestamp", "priceData")
PRICE = ("close", "high", "open", "low", "volume")
TIME_RE = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")
NUMBER_TEXT = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _reject_constant(name):
    raise ValueError(name)


def parse_time(text):
    if not isinstance(text, str):
        return None
    m = TIME_RE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    frac = int((m.group(7) or "0").ljust(6, "0"))
    try:
        return dt.datetime(y, mo, d, h, mi, s, frac, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def _number(value):
    """(ok, float) for a JSON price."""
    if isinstance(value, bool) or value is None:
        return False, None
    if isinstance(value, (int, float)):
        x = float(value)
    elif isinstance(value, str):
        if not NUMBER_TEXT.match(value):
            return False, None
        x = float(value)
    else:
        return False, None
    return math.isfinite(x), x


def _text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (list, tuple)) and not isinstance(value, _Obj):
        return json.dumps(value, separators=(",", ":"))
    if isinstance(value, _Obj):
        return json.dumps(value.as_dict(), separators=(",", ":"))
    return json.dumps(value)


class _Obj(list):
    def as_dict(self):
        return {k: (v.as_dict() if isinstance(v, _Obj) else v) for k, v in self}

    def last(self):
        out = {}
        for k, v in self:
            out[k] = v
        return out


def decode(text, strict=True, event_clock=True):
    """(reason, fields) for one message text; fields is None when rejected."""
    if text is None:
        return "null_message", None
    trimmed = text.strip(" \t\n\r")
    if trimmed in ("", "null"):
        return "null_message", None
    decoder = json.JSONDecoder(object_pairs_hook=_Obj, parse_constant=_reject_constant)
    try:
        obj, _ = decoder.raw_decode(trimmed)
    except ValueError:
        return "malformed_json", None
    if not isinstance(obj, _Obj):
        return "malformed_json", None
    top = obj.last()
    price = top.get("priceData")
    price_is_obj = isinstance(price, _Obj)
    if strict:
        if any(k not in TOP for k, _ in obj):
            return "unknown_key", None
        if price_is_obj and any(k not in PRICE for k, _ in price):
            return "unknown_key", None
    if not price_is_obj:
        return "missing_price_data", None
    p = price.last()
    if any(p.get(k) is None for k in ("close", "open", "volume")):
        return "missing_field", None
    values = {}
    for k in PRICE:
        if p.get(k) is None:
            values[k] = None
            continue
        ok, x = _number(p[k])
        if not ok:
            return "bad_number", None
        values[k] = x
    ts = parse_time(top.get("timestamp"))
    if event_clock and ts is None:
        return "bad_timestamp", None
    fields = {"symbol": _text(top.get("symbol")), "timestamp": _text(top.get("timestamp")), "ts": ts}
    fields.update(values)
    return None, fields


def clean_line(text):
    return re.sub(r"\s+$", "", text.removeprefix("\ufeff"))


def as_utc(value):
    """A timestamp collected from Spark (naive, local time) as an aware UTC datetime."""
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc)


def micros(ts):
    return round((ts - EPOCH).total_seconds() * 1_000_000)


def window_starts(ts, length_min, slide_min, offset_min=0):
    """Starts (micros) of all windows [k*slide + offset, + length) holding ts."""
    t = micros(ts)
    slide, length, offset = slide_min * 60_000_000, length_min * 60_000_000, offset_min * 60_000_000
    k = (t - offset) // slide
    out = []
    while k * slide + offset + length > t:
        if k * slide + offset <= t:
            out.append(k * slide + offset)
        k -= 1
    return out


def sums_by_window(ticks, length_min, slide_min, value):
    groups = defaultdict(list)
    for t in ticks:
        for start in window_starts(t["ts"], length_min, slide_min):
            groups[(start, t["symbol"])].append(value(t))
    return groups


def round6(x):
    return float(Decimal(repr(x)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)) + 0.0


def leaders(per_symbol):
    """{window: (symbol, value)}: largest value, ties to the smallest symbol (None first)."""
    best = {}
    for (start, symbol), v in per_symbol.items():
        key = (-v, (symbol is not None, symbol or ""))
        if start not in best or key < best[start][0]:
            best[start] = (key, symbol, v)
    return {w: (s, v) for w, (_, s, v) in best.items()}


def java_double(v):
    if v is None:
        return "null"
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    t = Decimal(repr(v)).as_tuple()
    digits = "".join(map(str, t.digits))
    exp = len(digits) - 1 + t.exponent
    d = digits.rstrip("0") or "0"
    sign = "-" if t.sign else ""
    if -3 <= exp < 7:
        if exp >= 0:
            whole = d[: exp + 1].ljust(exp + 1, "0")
            return f"{sign}{whole}.{d[exp + 1:] or '0'}"
        return f"{sign}0.{'0' * (-exp - 1)}{d}"
    return f"{sign}{d[0]}.{d[1:] or '0'}E{exp}"
