"""Body-measure and rating standardization as native column expressions.

Each function maps raw free-text columns to clean typed values.  They are
plain ``Column`` builders: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CM_PER_INCH = 2.54
KG_PER_POUND = 0.453592

_DIGITS = r"^[0-9]+$"
_OPT_DIGITS = r"^[0-9]*$"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


# Unicode white space as Python's str.isspace sees it, as a regex class body.
WHITESPACE = r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def strip_ws(col: Column) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, line breaks, NBSP)."""
    return F.regexp_replace(col, f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", "")


def height_cm(height: Column) -> Column:
    """Free-text height to centimetres.

    Remove every ``"`` and ``in`` (case-sensitive), split on ``'`` when present,
    else on ``ft``; exactly two parts must remain: digits (feet) and empty or
    digits (inches).  ``(12*feet + inches) * 2.54``; anything else is NULL.
    """
    cleaned = F.regexp_replace(F.regexp_replace(height, '"', ""), "in", "")
    parts = F.when(F.instr(cleaned, "'") > 0, F.split(cleaned, "'", -1)).otherwise(F.split(cleaned, "ft", -1))
    feet = strip_ws(F.get(parts, 0))
    inches = strip_ws(F.get(parts, 1))
    ok = (F.size(parts) == 2) & feet.rlike(_DIGITS) & inches.rlike(_OPT_DIGITS)
    value = (F.lit(12.0) * feet.cast("double") + F.coalesce(F.nullif(inches, F.lit("")).try_cast("double"), F.lit(0.0))) * CM_PER_INCH
    return F.when(ok, value)


def weight_kg(weight: Column) -> Column:
    """Free-text weight in pounds to kilograms; NULL unless a plain number remains."""
    rest = strip_ws(F.replace(F.lower(weight), F.lit("lbs"), F.lit("")))
    return F.when(rest.rlike(_DECIMAL), rest.cast("double") * KG_PER_POUND)


_BUST = r"^([0-9]+)([A-Za-z/\\+].*)$"


def bust_band(bust_size: Column) -> Column:
    """Band of a bust size such as ``34dd/e`` (``'34'``), else ``'unknown'``."""
    ok = F.coalesce(bust_size.rlike("(?s)" + _BUST), F.lit(False))
    return F.when(ok, F.regexp_extract(bust_size, "(?s)" + _BUST, 1)).otherwise(F.lit("unknown"))


def bust_cup(bust_size: Column) -> Column:
    """Cup of a bust size: the rest after the band, lower-cased, ``+`` removed, trimmed."""
    ok = F.coalesce(bust_size.rlike("(?s)" + _BUST), F.lit(False))
    rest = F.regexp_extract(bust_size, "(?s)" + _BUST, 2)
    return F.when(ok, strip_ws(F.replace(F.lower(rest), F.lit("+"), F.lit("")))).otherwise(F.lit("unknown"))


def band_text(bra_size: Column) -> Column:
    """Numeric band (``34.0``) as text (``'34'``), truncated; NULL becomes ``'unknown'``."""
    clean = F.when(~F.isnan(bra_size), bra_size)
    return F.coalesce(clean.try_cast("bigint").cast("string"), F.lit("unknown"))


def cup_text(cup_size: Column) -> Column:
    """Cup lower-cased with every ``+`` removed; NULL becomes ``'unknown'``."""
    return F.coalesce(F.replace(F.lower(cup_size), F.lit("+"), F.lit("")), F.lit("unknown"))


def size_numeric(size: Column) -> Column:
    """Leading run of ASCII digits and dots, when it is a decimal number."""
    run = F.regexp_extract(size, r"^[0-9.]+", 0)
    ok = run.rlike(r"^[0-9]*\.?[0-9]*$") & run.rlike("[0-9]")
    return F.when(ok, run.try_cast("double"))


def rescale_quality(quality: Column, factor: float = 2.0, lo: float = 0.0, hi: float = 10.0) -> Column:
    """Star quality to the 0-10 rating scale: ``quality * 2`` clipped; NULL stays NULL."""
    scaled = quality * F.lit(factor)
    return F.when(quality.isNotNull() & ~F.isnan(quality), F.least(F.greatest(scaled, F.lit(lo)), F.lit(hi)))


def fit_score(fit: Column) -> Column:
    """``fit`` -> 1, ``small``/``large`` -> -1, anything else (NULL included) -> 0."""
    return (F.when(fit == "fit", F.lit(1))
            .when(fit.isin("small", "large"), F.lit(-1))
            .otherwise(F.lit(0))).cast("int")
