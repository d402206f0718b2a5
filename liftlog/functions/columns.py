"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; only title normalisation needs Python (Unicode NFKC has no
Spark SQL function) and it is applied to distinct titles, never per set.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Export time layout, e.g. "Jul 31, 2026, 6:52 PM". Single d and h accept an
# optional leading zero; month and AM/PM match in any case.
EXPORT_TIME_FORMAT = "MMM d, yyyy, h:mm a"

# Decimal text: optional sign, digits with an optional fraction, optional
# exponent, and spaces around it.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: str | Column, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the parts joined by ``sep``; NULL if any part is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL semantics: one missing part
    gives no key at all rather than a key over fewer parts.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(p))
    return F.md5(F.concat(*pieces))


def parse_wall_clock(c: str | Column, fmt: str = EXPORT_TIME_FORMAT) -> Column:
    """Parse wall-clock text into ``timestamp_ntz``; NULL when the text does not fit.

    ``try_to_timestamp`` goes through the session time zone (a DST gap moves
    02:30 to 03:30), so the text is read as a one-field CSV record whose
    field is a zone-free timestamp. Quoting is switched off so that quotes in
    the text make it fail instead of being stripped.
    """
    opts = {"timestampNTZFormat": fmt, "sep": "\u0001", "quote": "\u0000", "mode": "PERMISSIVE"}
    return F.from_csv(_col(c), "t timestamp_ntz", opts)["t"]


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; nothing is trimmed."""
    return F.nullif(_col(c), F.lit(""))


def whole_number(c: str | Column, scale: int = 0) -> Column:
    """Decimal text to a number with ``scale`` fraction digits, rounded half away from zero.

    Spaces around the text and an exponent are accepted; anything else
    (``n/a``, ``1,000``, ``-``) is NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast(T.DecimalType(38, scale)))


def decimal_double(c: str | Column) -> Column:
    """Decimal text to a double; NULL otherwise.

    Spark's string-to-double cast also accepts ``NaN``, ``inf`` and a ``d``
    suffix, which are not decimal text, so the text is checked first.
    """
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def week_start(c: str | Column) -> Column:
    """Midnight of the Monday on or before the date of ``c`` (a ``timestamp_ntz``)."""
    return F.trunc(_col(c).cast("date"), "week").cast("timestamp_ntz")


def month_start(c: str | Column) -> Column:
    """First day of the month of ``c``, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def set_volume(weight: str | Column = "weight_lbs", reps: str | Column = "reps") -> Column:
    """Weight times reps; NULL when either is NULL (a bodyweight set adds reps, no volume) or out of range."""
    return F.try_multiply(_col(weight), _col(reps))


def _normalize_text(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).split()).lower()


@F.pandas_udf(T.StringType())
def _normalize_series(s: pd.Series) -> pd.Series:
    return s.map(_normalize_text, na_action="ignore")


def normalize_title(c: str | Column) -> Column:
    """Unicode NFKC, trim, collapse inner white space to one space, lower-case.

    Apply it to distinct titles and join back: it runs in Python.
    """
    return _normalize_series(_col(c))
