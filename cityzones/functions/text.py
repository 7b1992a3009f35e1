"""Text forms of numbers and cut (not rounded) text prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_text(x: str | Column) -> Column:
    """A double as the shortest decimal text that reads back to it, never in E-notation.

    Spark's cast gives the shortest round-tripping digits but switches to
    scientific notation (``1.0E-4``) outside [1e-3, 1e7).  Such values are
    rewritten here as plain decimals with at least one digit after the point:
    ``1.0E-4`` -> ``0.0001``, ``1.23E8`` -> ``123000000.0``.
    """
    s = _col(x).cast("double").cast("string")
    sign = F.when(F.startswith(s, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(s, "^-", "")
    mant = F.substring_index(body, "E", 1)
    exp = F.substring_index(body, "E", -1).cast("int")
    int_part = F.substring_index(mant, ".", 1)
    frac = F.regexp_replace(F.substring_index(mant, ".", -1), "0+$", "")
    digits = F.concat(int_part, frac)
    # Position of the decimal point inside `digits` after shifting.
    point = F.length(int_part) + exp
    ndig = F.length(digits)
    neg_exp = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    pos_int = F.concat(digits, F.repeat(F.lit("0"), point - ndig), F.lit(".0"))
    frac_rest = F.substring(digits, point + 1, 1 << 20)
    pos_mid = F.concat(F.substring(digits, 1, point), F.lit("."), frac_rest)
    plain = (
        F.when(point <= 0, neg_exp)
        .when(point >= ndig, pos_int)
        .otherwise(pos_mid)
    )
    sci = F.concat(sign, plain)
    special = s.isin("NaN", "Infinity", "-Infinity")
    return F.when(F.contains(s, F.lit("E")) & ~special, sci).otherwise(s)


def cut_text(x: str | Column, width: int) -> Column:
    """The first ``width`` characters of a value's text; numbers use ``double_text``."""
    return F.substring(_col(x), 1, width)
