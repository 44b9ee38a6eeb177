"""Typed values of the feed as Spark expressions.

Identifiers arrive as text: a market is ``0x`` plus 64 hex digits, an asset is
the decimal text of an unsigned 256-bit number.  The archive stores both as 32
bytes, so the conversions here are exact, built from Spark's higher-order
functions (no Python per row).  Decimal text is parsed strictly and truncated
toward zero, never rounded; source times are epoch milliseconds as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Identifier forms accepted by the archive.  ``\z`` anchors at the true end of
# the text (``$`` would also accept a trailing newline).
MARKET_PATTERN = r"^0[xX][0-9a-fA-F]{64}\z"
HASH_PATTERN = r"^0x[0-9a-fA-F]{64}\z"
ASSET_PATTERN = r"^(0|[1-9][0-9]{0,77})\z"
# 2^256 - 1, the largest asset ID.
MAX_ASSET_ID = "115792089237316195423570985008687907853269984665640564039457584007913129639935"

DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
NS_PER_HOUR = 3_600_000_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_market(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(MARKET_PATTERN), F.lit(False))


def valid_hash(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(HASH_PATTERN), F.lit(False))


def valid_asset(c) -> Column:
    """Decimal text, no leading zero (``0`` itself allowed), at most 2^256 - 1."""
    c = _col(c)
    fits = (F.length(c) < 78) | (c <= F.lit(MAX_ASSET_ID))
    return F.coalesce(c.rlike(ASSET_PATTERN) & fits, F.lit(False))


def hex_to_bytes(c) -> Column:
    """``0x``-prefixed hex text to bytes (null when absent)."""
    c = _col(c)
    return F.unhex(F.substring(c, 3, 1_000_000))


def hex_from_bytes(c) -> Column:
    """Bytes to lowercase ``0x`` hex text."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.lower(F.hex(c))))


def _asset_to_bytes_sql(x: str) -> str:
    # Nine 9-digit chunks (81 digits cover 2^256) are folded into eight 32-bit
    # limbs, most significant first: limbs = limbs * 10^9 + chunk, carrying from
    # the least significant limb upward.
    return f"""unhex(concat_ws('', transform(
      aggregate(
        transform(sequence(0, 8), i -> cast(substring(lpad({x}, 81, '0'), i * 9 + 1, 9) as bigint)),
        array_repeat(cast(0 as bigint), 8),
        (limbs, chunk) -> aggregate(
          sequence(7, 0, -1),
          named_struct('carry', chunk, 'out', limbs),
          (st, j) -> named_struct(
            'carry', (element_at(st.out, j + 1) * 1000000000L + st.carry) div 4294967296L,
            'out', transform(st.out, (v, k) -> if(k = j, (v * 1000000000L + st.carry) % 4294967296L, v))),
          st -> st.out)),
      l -> lpad(hex(l), 8, '0'))))"""


def _asset_from_bytes_sql(x: str) -> str:
    # Eight 32-bit limbs, divided by 10^9 nine times; each remainder is the next
    # 9-digit chunk from the right.  Leading zeros are removed at the end.
    return f"""regexp_replace(aggregate(
      sequence(1, 9),
      named_struct(
        'limbs', transform(sequence(0, 7), i -> cast(conv(substring(hex({x}), i * 8 + 1, 8), 16, 10) as bigint)),
        'txt', ''),
      (st, n) -> aggregate(
        st.limbs,
        named_struct('rem', cast(0 as bigint), 'q', cast(array() as array<bigint>), 'txt', st.txt),
        (d, l) -> named_struct(
          'rem', (d.rem * 4294967296L + l) % 1000000000L,
          'q', concat(d.q, array((d.rem * 4294967296L + l) div 1000000000L)),
          'txt', d.txt),
        d -> named_struct('limbs', d.q, 'txt', concat(lpad(cast(d.rem as string), 9, '0'), d.txt))),
      st -> st.txt), '^0+(?=[0-9])', '')"""


def asset_to_bytes(c) -> Column:
    """Decimal asset text to its 32-byte big-endian form; null unless valid."""
    if isinstance(c, str):
        name = f"`{c}`"
        col = F.col(c)
    else:
        raise TypeError("asset_to_bytes takes a column name; use asset_to_bytes_expr for expressions")
    return F.when(valid_asset(col), F.expr(_asset_to_bytes_sql(name)))


def asset_to_bytes_expr(sql: str) -> str:
    """SQL form of :func:`asset_to_bytes` for use inside lambdas (no validity check)."""
    return _asset_to_bytes_sql(sql)


def asset_from_bytes(c) -> Column:
    """32-byte big-endian asset to its decimal text."""
    if not isinstance(c, str):
        raise TypeError("asset_from_bytes takes a column name")
    col = F.col(c)
    return F.when(F.length(col) == 32, F.expr(_asset_from_bytes_sql(f"`{c}`")))


def asset_from_bytes_expr(sql: str) -> str:
    return _asset_from_bytes_sql(sql)


def parse_decimal(c, precision: int, scale: int) -> Column:
    """Strict decimal text: optional minus, digits, optional point and digits.

    Extra fraction digits are truncated toward zero; anything else, including
    a value outside ``decimal(precision, scale)``, gives null.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^(-?[0-9]+)", 1)
    frac = F.regexp_extract(c, r"\.([0-9]+)\z", 1)
    text = F.concat(whole, F.lit("."), F.substring(F.concat(frac, F.lit("0" * scale)), 1, scale))
    return F.when(c.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def source_time(c) -> Column:
    """Source epoch-millisecond text to a timestamp; the epoch when not digits."""
    c = _col(c)
    ms = F.when(c.rlike(r"^[0-9]{1,15}\z"), c.try_cast("bigint"))
    return F.timestamp_millis(F.coalesce(ms, F.lit(0).cast("bigint")))


def idiv(a, b) -> Column:
    """Integer division (SQL ``div``): exact on 64-bit values, unlike ``/``."""
    a = _col(a)
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a, b)


def hour_start_ns(ns) -> Column:
    """Epoch nanoseconds of the start of the UTC hour holding ``ns``."""
    ns = _col(ns)
    return ns - F.pmod(ns, F.lit(NS_PER_HOUR))


def hour_start(ns) -> Column:
    """UTC hour start, as a timestamp, of an epoch-nanosecond column."""
    return F.timestamp_micros(idiv(hour_start_ns(ns), 1000))


def ns_to_timestamp(ns) -> Column:
    """Epoch nanoseconds to a microsecond timestamp (truncated)."""
    return F.timestamp_micros(idiv(_col(ns), 1000))
