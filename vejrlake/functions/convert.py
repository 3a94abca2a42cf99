"""Unit conversion, rounding and labelling as native column expressions.

None of these needs a UDF; each runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vejrlake.schemas import LOG_TIME_FORMAT, PRECIPITATION_LABELS, UNKNOWN_LABEL, WIRE_TIME_FORMAT

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Whole degrees Celsius: ``kelvin - 273.15`` in double precision, ties to even.

    ``rint`` rounds the binary double half to even, which is exactly how the
    forecast publisher rounds; out-of-range input gives null instead of failing.
    """
    return F.rint(_col(kelvin) - F.lit(273.15)).try_cast("int")


def round_wind(speed: Column | str) -> Column:
    """Round a double to one decimal by its exact binary value, exact ties to even.

    ``bround`` rounds the printed decimal text, so 0.15 (stored as
    0.1499999...) would become 0.2. Instead, with ``n = rint(20|x|)``, a tie can
    only occur when ``n`` is odd, at ``n / 20``. ``e = (16|x| - n) + 4|x|`` is
    ``20|x| - n`` computed without rounding error near such a tie (both
    subtractions are exact by Sterbenz's lemma), so its sign says on which side
    of the tie ``x`` lies and ``e = 0`` is an exact tie. All in double
    arithmetic, inside generated code.
    """
    x = _col(speed)
    a = F.abs(x)
    n = F.rint(a * F.lit(20.0))
    e = (a * F.lit(16.0) - n) + a * F.lit(4.0)
    down, up = (n - F.lit(1.0)) / F.lit(2.0), (n + F.lit(1.0)) / F.lit(2.0)
    even_of_two = F.when(F.pmod(down, F.lit(2.0)) == 0, down).otherwise(up)
    tenths = (F.when(F.pmod(n, F.lit(2.0)) == 0, n / F.lit(2.0))
              .when(e > 0, up)
              .when(e < 0, down)
              .otherwise(even_of_two))
    rounded = tenths / F.lit(10.0)
    return (F.when(x.isNull() | F.isnan(x), x)
            .otherwise(F.when(x < 0, -rounded).otherwise(rounded)))


def precipitation_label(code: Column | str) -> Column:
    """Label of a precipitation code, truncated toward zero; codes outside 0-7 are Unknown."""
    idx = _col(code).try_cast("int")
    labels = F.array(*[F.lit(label) for label in PRECIPITATION_LABELS])
    return (F.when(idx.between(0, len(PRECIPITATION_LABELS) - 1), F.element_at(labels, idx + 1))
            .otherwise(F.lit(UNKNOWN_LABEL)))


def format_wire_time(ts: Column | str) -> Column:
    """Reading time in the message layout ``dd/MM-yyyy-HH:mm``."""
    return F.date_format(_col(ts), WIRE_TIME_FORMAT)


def format_log_time(ts: Column | str) -> Column:
    """Time in the event-log layout ``dd/MM-yyyy-HH:mm:ss``."""
    return F.date_format(_col(ts), LOG_TIME_FORMAT)


def to_stored_decimal(value: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """Round half away from zero to the stored decimal type; null when it does not fit.

    The double is read by its shortest decimal text (2.675 gives 2.68).
    """
    return _col(value).try_cast(f"decimal({precision},{scale})")


def does_not_fit(value: Column | str, precision: int = 5, scale: int = 2) -> Column:
    """True when a non-null value overflows the stored decimal type."""
    v = _col(value)
    return v.isNotNull() & to_stored_decimal(v, precision, scale).isNull()


def decimal_text(value: Column | str) -> Column:
    """Shortest decimal text of a number without trailing zeros (-3.00 gives -3, 7.50 gives 7.5)."""
    s = _col(value).cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
