"""Taxpayer-number (INN) parsing as column expressions.

Three readings are in use:

* strict: an optional sign and 1..19 ASCII digits that fit 64 bits, nothing else;
  a report fails when it meets anything else;
* lenient: leading white space skipped, then the sign and the longest digit run;
  0 when there are no digits, NULL stays NULL (the database's integer cast);
* all-digit: values made only of ASCII digits, compared as integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the end of the text; $ would also match before a final line feed.
_STRICT = r"^[+-]?[0-9]{1,19}\z"
_DIGITS = r"^[0-9]+\z"
_LONG_MAX = 9223372036854775807


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_integer(col: Column | str) -> Column:
    """Signed integer text fitting 64 bits, as bigint; NULL for anything else."""
    col = _c(col)
    return F.when(col.rlike(_STRICT), col.try_cast("long"))


def signed_integer(col: Column | str) -> Column:
    """Optionally signed run of ASCII digits whose value fits 64 bits (leading zeros
    allowed in any number), as bigint; NULL for anything else."""
    col = _c(col)
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("long"))


def is_strict_integer(col: Column | str) -> Column:
    return strict_integer(col).isNotNull()


def require_integer(col: Column | str, what: str) -> Column:
    """``strict_integer`` that fails the job on a NULL or non-integer value."""
    col = _c(col)
    parsed = strict_integer(col)
    message = F.concat(F.lit(f"{what} is not an integer: "), F.coalesce(col, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message).cast("long")).otherwise(parsed)


def trim_spaces(col: Column | str) -> Column:
    """Strip surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def is_blank(col: Column | str) -> Column:
    """Empty or white space only (NULL counts as blank)."""
    col = _c(col)
    return col.isNull() | ~col.rlike(r"\S")


def lenient_integer(col: Column | str) -> Column:
    """Leading integer prefix after white space, else 0; NULL stays NULL.

    A prefix too long for 64 bits saturates at the bigint limits."""
    col = _c(col)
    prefix = F.regexp_extract(col, r"^\s*([+-]?[0-9]+)", 1)
    parsed = prefix.try_cast("long")
    saturated = F.when(prefix.startswith("-"), F.lit(-_LONG_MAX - 1)).otherwise(F.lit(_LONG_MAX))
    return (
        F.when(col.isNull(), F.lit(None).cast("long"))
        .when(prefix == "", F.lit(0).cast("long"))
        .when(parsed.isNull(), saturated.cast("long"))
        .otherwise(parsed)
    )


def is_all_digits(col: Column | str) -> Column:
    return _c(col).rlike(_DIGITS)


def digits_integer(col: Column | str) -> Column:
    """Integer of an all-digit value (leading zeros vanish); NULL for anything else."""
    col = _c(col)
    return F.when(is_all_digits(col), col.try_cast("long"))


_WEIGHTS_10 = (2, 4, 10, 3, 5, 9, 4, 6, 8)
_WEIGHTS_11 = (7, 2, 4, 10, 3, 5, 9, 4, 6, 8)
_WEIGHTS_12 = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)


def _check_digit(col: Column, weights: tuple[int, ...]) -> Column:
    total = None
    for pos, weight in enumerate(weights, start=1):
        term = F.substring(col, pos, 1).cast("int") * weight
        total = term if total is None else total + term
    return (total % 11) % 10


def inn_format_ok(col: Column | str) -> Column:
    """Exactly 10 or 12 ASCII digits, no trimming."""
    return F.coalesce(_c(col).rlike(r"^([0-9]{10}|[0-9]{12})\z"), F.lit(False))


def inn_checksum_ok(col: Column | str) -> Column:
    """Check digits of a well-formed 10- or 12-digit taxpayer number."""
    col = _c(col)
    def digit(pos: int) -> Column:
        return F.substring(col, pos, 1).cast("int")

    ten = _check_digit(col, _WEIGHTS_10) == digit(10)
    twelve = (_check_digit(col, _WEIGHTS_11) == digit(11)) & (_check_digit(col, _WEIGHTS_12) == digit(12))
    return F.when(F.length(col) == 10, ten).otherwise(twelve)


def guarded(value: Column, violations: Column, message: str) -> Column:
    """``value``, or a job failure when the scalar ``violations`` count is above zero.

    The count is a scalar subquery, computed once before the main job runs, so the
    check cannot be pruned with an unused column or pushed below a join onto rows
    it does not concern."""
    return F.when(violations > 0, F.raise_error(F.lit(message))).otherwise(value)
