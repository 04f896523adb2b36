"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armazem.functions import constants as C

# A source time text is accepted only in this exact shape, with a space or T separator.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_time_text(col: Column | str) -> Column:
    """Strictly parse `YYYY-MM-DD HH:MM:SS` (or with `T`) to timestamp_ntz.

    Anything else, impossible calendar values included, becomes NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIME_TEXT_PATTERN),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))


def ntz(value) -> Column:
    """A timestamp_ntz literal of a naive datetime, independent of any time zone setting."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def is_bad_time_text(col: Column | str) -> Column:
    """True for a non-null time text that does not parse under `parse_time_text`."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & parse_time_text(c).isNull()


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (NULL if either is NULL)."""
    return F.timestamp_diff("SECOND", start, end)


def floor_days(seconds: Column) -> Column:
    """floor(seconds / 86400) as int, so 6 h early is -1 and 12 h late is 0."""
    return F.floor(seconds / F.lit(86400)).cast("int")


def round_hours(seconds: Column) -> Column:
    """Hours rounded half away from zero, in exact integer arithmetic."""
    return (F.signum(seconds) * F.floor((F.abs(seconds) + F.lit(1800)) / F.lit(3600))).cast("int")


def hours(seconds: Column) -> Column:
    return seconds / F.lit(3600.0)


def days(seconds: Column) -> Column:
    return seconds / F.lit(86400.0)


def to_decimal(col: Column, precision: int, scale: int) -> Column:
    """Round half up to `scale` places and cast; NULL when the value does not fit."""
    return F.round(col, scale).try_cast(f"decimal({precision},{scale})")


def ratio_pct(num: Column, den: Column, precision: int = 5) -> Column:
    """num / den x 100 of two counts, rounded half up to 2 places; NULL for a zero or NULL base.

    Whole numbers throughout, as a decimal quotient would be rounded once before.
    """
    base = F.nullif(den.cast("long"), F.lit(0).cast("long")) * 2
    doubled = num.cast("long") * 20000 + den.cast("long")
    hundredths = (doubled - doubled % base).cast("decimal(20,0)") / base.cast("decimal(20,0)")
    return to_decimal(hundredths / 100, precision, 2)


def mean_double(total: Column, count: Column) -> Column:
    """Mean as double from a decimal sum and a count."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def mean_of(col: Column) -> Column:
    """Aggregate mean as double(exact sum) / count of non-null values, NULL if none.

    Summing first in the column's exact type makes the mean independent of
    the order in which partitions are combined.
    """
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def rule_errors(rules: list[tuple[Column, str]]) -> Column:
    """Concatenate the messages of the rules that hold, in rule order ('' when none)."""
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)).otherwise(F.lit("")) for cond, msg in rules]
    return reduce(lambda a, b: F.concat(a, b), parts) if parts else F.lit("")


def region_of(state: Column) -> Column:
    """Macro-region of an exact state code, 'Unknown' otherwise (NULL included)."""
    pairs = [F.lit(x) for region, states in C.REGIONS.items() for s in states for x in (s, region)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), state), F.lit(C.UNKNOWN_REGION))


def is_valid_state(state: Column) -> Column:
    return F.coalesce(state.isin(C.VALID_STATES), F.lit(False))


def bin_label(value: Column, bins: list[tuple[int, str]], top: str) -> Column:
    """Label of a right-closed bin; zero, negative and NULL give NULL."""
    expr = None
    lower = 0
    for upper, label in bins:
        cond = (value > lower) & (value <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        lower = upper
    return expr.when(value > lower, top)


def installment_class(n: Column) -> Column:
    return (F.when(n == 1, C.INSTALLMENT_SINGLE)
            .when(n <= 6, C.INSTALLMENT_SHORT)
            .when(n <= 12, C.INSTALLMENT_MEDIUM)
            .otherwise(C.INSTALLMENT_LONG))


def season_of(month: Column) -> Column:
    pairs = [F.lit(x) for m, s in C.SEASONS.items() for x in (m, s)]
    return F.element_at(F.create_map(*pairs), month)


def packed_id(c: Column) -> Column:
    """An id as bytes, equal for equal ids only; one of lower-case hexadecimal digits takes half its length."""
    digits = F.unhex(c)
    return F.when(F.lower(F.hex(digits)) == c, F.concat(F.lit(bytearray(b"\1")), digits)).otherwise(
        F.concat(F.lit(bytearray(b"\0")), c.cast("binary")))


def unpacked_id(c: Column) -> Column:
    """The id that `packed_id` made bytes of."""
    rest = F.substring(c, 2, 2**31 - 1)
    return F.when(F.substring(c, 1, 1) == F.lit(bytearray(b"\1")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def with_packed_ids(df: DataFrame, ids: list[str]) -> DataFrame:
    """df with these ids in their short form, for the way through a shuffle."""
    return df.withColumns({c: packed_id(F.col(c)) for c in ids})


def with_unpacked_ids(df: DataFrame, ids: list[str]) -> DataFrame:
    return df.withColumns({c: unpacked_id(F.col(c)) for c in ids})


def id_columns(df: DataFrame) -> list[str]:
    return [c for c, kind in df.dtypes if c.endswith("_id") and kind == "string"]


def join_by_id(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """left.join(right, keys, how), which shuffles ids in their short form: they are most of what such a join moves."""
    ids = {*id_columns(left), *id_columns(right)}
    out = with_packed_ids(left, id_columns(left)).join(with_packed_ids(right, id_columns(right)), keys, how)
    return with_unpacked_ids(out, [c for c in out.columns if c in ids])


def title_words(col: Column) -> Column:
    """Upper-case the first letter of every maximal run of letters, lower-case the rest.

    Non-letters stay as they are, so `santa barbara d'oeste` becomes `Santa Barbara D'Oeste`.
    """
    runs = F.regexp_extract_all(col, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"),
                                               F.concat(F.upper(F.substring(r, 1, 1)),
                                                        F.lower(F.substring(r, 2, 1 << 30))))
                        .otherwise(r))
    return F.when(col.isNotNull(), F.array_join(cased, ""))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km, NULL if any coordinate is missing."""
    p1, p2 = F.radians(lat1.cast("double")), F.radians(lat2.cast("double"))
    dphi = p2 - p1
    dlmb = F.radians(lon2.cast("double")) - F.radians(lon1.cast("double"))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * C.EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def month_start(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")
