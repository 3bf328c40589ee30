"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF. Calendar results are computed from
epoch microseconds, which makes them independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000

# Display names of the node types that have one; other types keep their number.
NODE_TYPE_NAMES = {3: "message", 5: "code", 14: "conditional", 16: "skill", 18: "memory"}


def as_col(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def to_utc_datetime(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Interpret a date, naive datetime or ISO text as a UTC instant."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value.astimezone(dt.timezone.utc)
    return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)


def ts_lit(value: str | dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant; compares against scan columns
    so that the predicate is pushed into the Parquet reader."""
    return F.lit(to_utc_datetime(value))


def date_lit(value: str | dt.date | dt.datetime) -> Column:
    """A date literal (the UTC calendar date of the value)."""
    return F.lit(to_utc_datetime(value).date())


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def week_start(d: str | Column) -> Column:
    """Monday of the Monday-to-Sunday week holding date ``d``."""
    d = as_col(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def week_label(monday: str | Column) -> Column:
    """``'Nov 17 - Nov 23'``: Monday and Sunday of a week, English, no year.

    The label has no year, so it is for display only; group by the date.
    """
    monday = as_col(monday)
    return F.concat(F.date_format(monday, "MMM dd"), F.lit(" - "),
                    F.date_format(F.date_add(monday, 6), "MMM dd"))


def week_label_with_size(monday: str | Column, size: str | Column) -> Column:
    """``'Nov 17 - Nov 23 (n=12)'``: the week label with the cohort size."""
    return F.concat(week_label(monday), F.lit(" (n="), as_col(size).cast("string"), F.lit(")"))


def utc_timestamp_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of a timestamp in UTC, whatever the
    session time zone."""
    micros = F.unix_micros(as_col(ts))
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = (of_day / 3_600_000_000).cast("int")
    minutes = (F.pmod(of_day, F.lit(3_600_000_000)) / 60_000_000).cast("int")
    seconds = (F.pmod(of_day, F.lit(60_000_000)) / 1_000_000).cast("int")
    clock = F.format_string("%02d:%02d:%02d.%06d", hours, minutes, seconds, F.pmod(of_day, F.lit(1_000_000)))
    return F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit(" "), clock)


def calendar_days(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar days between two dates (may be negative)."""
    return F.datediff(as_col(later), as_col(earlier))


def elapsed_days(ts: str | Column, as_of: str | Column) -> Column:
    """Floor of the exact elapsed time from ``ts`` to ``as_of`` in days."""
    micros = F.unix_micros(as_col(as_of)) - F.unix_micros(as_col(ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Exact length of an interval in minutes."""
    return (F.unix_micros(as_col(end)) - F.unix_micros(as_col(start))) / F.lit(MICROS_PER_MINUTE)


def contains_ci(c: str | Column, text: str) -> Column:
    """Literal, case-insensitive containment; a null value never matches."""
    return F.coalesce(F.lower(as_col(c)).contains(text.lower()), F.lit(False))


def contains_any_ci(c: str | Column, texts: Iterable[str]) -> Column:
    """Whether the value contains any of ``texts``, ignoring case; null never matches."""
    cond = F.lit(False)
    for text in texts:
        cond = cond | contains_ci(c, text)
    return cond


# Unicode white space: ASCII controls \t \n \v \f \r, the separators
# \x1c-\x1f, next-line \x85 and every space, line and paragraph separator.
UNICODE_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"


def normalize_name(c: str | Column) -> Column:
    """Strip all leading and trailing Unicode white space, then lower-case."""
    edges = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"
    return F.lower(F.regexp_replace(as_col(c), edges, ""))


def percent(n: str | Column, d: str | Column) -> Column:
    """``n / d * 100`` as a double, 0 when ``d`` is 0 or null."""
    ratio = F.try_divide(as_col(n).cast("double"), as_col(d).cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


def ratio_or_null(n: str | Column, d: str | Column, scale: float = 100.0) -> Column:
    """``n / d * scale``, null when ``d`` is 0 or null."""
    ratio = F.try_divide(as_col(n).cast("double"), as_col(d).cast("double"))
    return ratio * F.lit(scale)


def percent_text(n: str | Column, d: str | Column, digits: int = 1) -> Column:
    """``percent`` rounded half to even and formatted as ``'12.5%'``."""
    return F.format_string(f"%.{digits}f%%", round_half_even(percent(n, d), digits))


def round_half_even(c: str | Column, digits: int = 1) -> Column:
    """Round half to even at ``digits`` places, the way NumPy and pandas do.

    Scaling first and rounding to an integer with ``rint`` matches NumPy's
    result on binary doubles, where ``bround`` rounds the decimal expansion.
    """
    scale = float(10 ** digits)
    return F.rint(as_col(c) * F.lit(scale)) / F.lit(scale)


def sorted_set(c: str | Column) -> Column:
    """Distinct non-null values of a group as a sorted array."""
    return F.array_sort(F.collect_set(as_col(c)))


def distinct_list(c: str | Column, sep: str = ",") -> Column:
    """Distinct non-null values of a group, sorted and joined with ``sep``."""
    return F.array_join(sorted_set(c), sep)


def array_has(c: str | Column, value: str, substring: bool = False) -> Column:
    """List membership, or any element containing ``value`` ignoring case."""
    if not substring:
        return F.coalesce(F.array_contains(as_col(c), value), F.lit(False))
    needle = value.lower()
    return F.coalesce(F.exists(as_col(c), lambda x: F.lower(x).contains(needle)), F.lit(False))


def category_label(c: str | Column, names: Mapping[int, str] = NODE_TYPE_NAMES) -> Column:
    """Display name of a node type, or its number as text."""
    mapping = F.create_map(*[v for k, name in sorted(names.items())
                             for v in (F.lit(k), F.lit(name))])
    c = as_col(c)
    return F.coalesce(F.try_element_at(mapping, c), c.cast("string"))


def coerce_number(c: str | Column) -> Column:
    """Text to a long; ``'12.0'`` is 12 and bad text is null."""
    return as_col(c).cast("string").try_cast("decimal(38,6)").try_cast("long")


def fill_defaults(df, defaults: Mapping[str, object]):
    """Replace nulls with defaults column by column, keeping column types."""
    return df.withColumns({name: F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType))
                           for name, value in defaults.items()})


def to_utc(text: str | Column) -> Column:
    """Parse ISO-8601 text into a timestamp: an offset or ``Z`` is honoured and
    text without one is taken as UTC, whatever the session time zone; bad
    text becomes null."""
    t = F.regexp_replace(F.trim(as_col(text)), " ", "T")
    t = F.regexp_replace(t, r"(:\d{2}(?:\.\d+)?[+-]\d{2})(\d{2})$", "$1:$2")
    has_zone = t.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.coalesce(*[F.try_to_timestamp(with_zone, F.lit(fmt)) for fmt in (
        "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX", "yyyy-MM-dd'T'HH:mm[:ss]XXX", "yyyy-MM-ddXXX")])


DATE_COLUMN_SUFFIXES = ("_at", "_date")
DATE_COLUMN_NAMES = ("first_subscription", "first_execution", "last_execution")


def parse_date_columns(df, suffixes=DATE_COLUMN_SUFFIXES, names=DATE_COLUMN_NAMES):
    """Parse every text column whose name ends with a date suffix or is a
    known date column into a UTC timestamp; bad text becomes null."""
    targets = [f.name for f in df.schema.fields
               if f.dataType.simpleString() == "string"
               and (f.name.endswith(tuple(suffixes)) or f.name in names)]
    return df.withColumns({name: to_utc(name) for name in targets})


def nested_field(path: str) -> Column:
    """A dotted document path such as ``data.company.id``."""
    return F.col(path)


def has_field(path: str) -> Column:
    """Whether a dotted document path holds a value (a null parent counts as
    missing)."""
    return F.col(path).isNotNull()


def sort_rows(df, keys):
    """Order final rows by ``(column, ascending)`` pairs with nulls last in
    both directions, then by every other column, so ties are deterministic."""
    order = [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in keys]
    named = {c for c, _ in keys}
    return df.orderBy(*order, *[F.col(c).asc_nulls_last() for c in df.columns if c not in named])
