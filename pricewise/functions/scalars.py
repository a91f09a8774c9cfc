"""Column-level rules shared by the jobs, all built from Spark SQL functions.

Every function takes and returns ``Column`` objects, so the rules stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven staple words that the catalogue stores as "<Word> (General)".
STAPLE_WORDS = ["Lentils", "Rice", "Wheat", "Sugar", "Milk", "Potatoes", "Onions", "Tomatoes", "Tea", "Salt",
                "Chickpeas"]

# Colours of the share chart, by 0-based rank; the last one also colours "Others".
SHARE_PALETTE = ["#001A0C", "#004723", "#007539", "#00A34F", "#00D165", "#00FF7B", "#1FFF8B", "#5CFFAB",
                 "#8AFFC2", "#B8FFDA"]

# Unicode white space as Python's str.strip() sees it: Java's Unicode \s plus
# the four information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

# A plain decimal number (optional sign, digits with an optional fraction, optional exponent),
# or the special values nan / inf / infinity in any case, which parse as non-finite numbers.
_NUMBER_RE = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"


def col_of(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(col_of(c), _STRIP_RE, "")


def canonical_item(c) -> Column:
    """Catalogue name of raw item text: stripped, staple words mapped to '<Word> (General)'."""
    stripped = strip_ws(c)
    lookup = F.create_map(*[x for w in STAPLE_WORDS for x in (F.lit(w.lower()), F.lit(f"{w} (General)"))])
    return F.coalesce(F.try_element_at(lookup, F.lower(stripped)), stripped)


def is_blank(c) -> Column:
    """True when null or only white space."""
    c = col_of(c)
    return c.isNull() | (strip_ws(c) == "")


def is_finite(c) -> Column:
    """True for a non-null, non-NaN, non-infinite number."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def parse_number(c) -> Column:
    """Text to double: surrounding white space ignored, anything but a plain decimal number gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(_NUMBER_RE), s.try_cast("double"))


def parse_day(c, fmt: str) -> Column:
    """Text date in ``fmt`` to midnight ``timestamp_ntz``; impossible or malformed dates give null."""
    return F.try_to_timestamp(col_of(c), F.lit(fmt)).cast("timestamp_ntz")


def utc_time(c) -> Column:
    """Text date and time to UTC wall time, whatever the session's zone; without an offset it is UTC already.

    Offsets are ``Z``, ``+hh``, ``+hhmm`` or ``+hh:mm``; other text gives null.
    """
    pattern = r"^\s*(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)\s*(?:Z|([+-])(\d\d):?([0-5]\d)?)?\s*$"
    part = [F.regexp_extract(col_of(c), pattern, i) for i in range(5)]
    minutes = F.coalesce(part[3].try_cast("int"), F.lit(0)) * 60 + F.coalesce(part[4].try_cast("int"), F.lit(0))
    ahead = F.when(part[2] == "-", -minutes).otherwise(minutes)
    return part[1].try_cast("timestamp_ntz") - F.make_dt_interval(F.lit(0), F.lit(0), ahead)


def price_range(price) -> Column:
    """'<int(0.95 p)> - <int(1.05 p)>' with truncation toward zero; null when the price is not finite."""
    p = col_of(price)
    lo = (p * F.lit(0.95)).cast("bigint").cast("string")
    hi = (p * F.lit(1.05)).cast("bigint").cast("string")
    return F.when(is_finite(p), F.concat(lo, F.lit(" - "), hi))


def locality(district, market) -> Column:
    """'<district> <market>', a missing part printed as 'None'."""
    return F.concat(F.coalesce(col_of(district), F.lit("None")), F.lit(" "),
                    F.coalesce(col_of(market), F.lit("None")))


def contains_ci(c, needle: str) -> Column:
    """Case-insensitive containment; '%' and '_' in the needle stay wildcards, a backslash is an ordinary character."""
    return col_of(c).ilike("%" + needle.replace("\\", "\\\\") + "%")


def slug(c) -> Column:
    """Letters and digits of any script, lower-cased; everything else removed."""
    return F.lower(F.regexp_replace(col_of(c), r"[^\p{L}\p{N}]", ""))


def steward_email(district) -> Column:
    """Steward account email of a district: admin_<slug>@example.org."""
    return F.concat(F.lit("admin_"), slug(district), F.lit("@example.org"))


def trend_label(slope) -> Column:
    """UP above 0.01 per day, DOWN below -0.01, else STABLE."""
    s = col_of(slope)
    return F.when(s > 0.01, "UP").when(s < -0.01, "DOWN").otherwise("STABLE")


def advice(first, last) -> Column:
    """'Buy Now' when the last predicted price is above the first, else 'Wait to buy'."""
    return F.when(col_of(last) > col_of(first), "Buy Now").otherwise("Wait to buy")


def day_label(d) -> Column:
    """English month abbreviation and two-digit day, e.g. 'Mar 05'."""
    return F.date_format(col_of(d), "MMM dd")


def share_colour(rank0) -> Column:
    """Palette colour of a 0-based rank (wrapping after ten)."""
    return F.element_at(F.array(*[F.lit(c) for c in SHARE_PALETTE]), (col_of(rank0) % 10 + 1).cast("int"))


def clamp(x, floor, cap) -> Column:
    """min(cap, max(floor, x)); null bounds leave the value unchanged."""
    x = col_of(x)
    lo = F.when(col_of(floor).isNull(), x).otherwise(F.greatest(x, col_of(floor)))
    return F.when(col_of(cap).isNull(), lo).otherwise(F.least(lo, col_of(cap)))


_SPLIT = 134217729.0  # 2**27 + 1, splits a double into two halves whose products are exact


def round_exact(c, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even.

    ``round()`` in Spark rounds the shortest decimal text of the value half-up, so
    554.935 (stored as 554.934999...) becomes 554.94.  Here y = x·10^d is rounded
    in floating point; only when y lands exactly on a half does the exact
    product decide, and its rounding error is recovered with a two-product split.
    The final division by 10^d is correctly rounded, giving the double nearest to
    the decimal result.
    """
    x = col_of(c)
    s = float(10 ** digits)
    y = x * F.lit(s)
    t = F.floor(y).cast("double")
    frac = y - t
    split = F.lit(_SPLIT) * x
    hi = split - (split - x)
    lo = x - hi
    err = (hi * F.lit(s) - y) + lo * F.lit(s)
    odd = (t.cast("bigint") % 2) != 0
    up = (F.when(frac > 0.5, 1.0).when(frac < 0.5, 0.0)
          .when(err > 0, 1.0).when(err < 0, 0.0).when(odd, 1.0).otherwise(0.0))
    return F.when(~is_finite(x) | (F.abs(y) >= F.lit(2.0 ** 52)), x).otherwise((t + up) / F.lit(s))


def round_exact_sql(expr: str, digits: int) -> str:
    """The same rounding as ``round_exact`` written as a DuckDB SQL expression over ``expr``."""
    s = f"{float(10 ** digits)!r}e0"
    x = f"({expr})"
    y = f"({x} * {s})"
    t = f"floor({y})"
    split = f"({_SPLIT!r}e0 * {x})"
    hi = f"({split} - ({split} - {x}))"
    err = f"(({hi} * {s} - {y}) + ({x} - {hi}) * {s})"
    up = (f"CASE WHEN {y} - {t} > 0.5 THEN 1 WHEN {y} - {t} < 0.5 THEN 0 WHEN {err} > 0 THEN 1 "
          f"WHEN {err} < 0 THEN 0 WHEN CAST({t} AS BIGINT) % 2 <> 0 THEN 1 ELSE 0 END")
    return (f"(CASE WHEN {x} IS NULL OR NOT isfinite({x}) OR abs({y}) >= 4503599627370496.0e0 THEN {x} "
            f"ELSE ({t} + {up}) / {s} END)")
