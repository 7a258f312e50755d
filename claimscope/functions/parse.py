"""Strict parsers from raw text to typed values; anything unparseable is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.schemas import (DATE_COLUMNS, INT_COLUMNS, KEY_COLUMNS, MONEY_COLUMNS,
                                MONEY_TYPE, SCORE_TYPE, typed_raw_type)

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
INTEGER = r"^-?[0-9]+\z"
WHOLE_DECIMAL = r"^-?[0-9]+\.0*\z"
ANY_NUMBER = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """A date when the text is exactly ``yyyy-MM-dd`` and a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast(T.DateType()))


def parse_decimal(c, dtype: T.DecimalType = MONEY_TYPE) -> Column:
    """A decimal when the text is a plain number with at most two decimals."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(dtype))


def parse_int(c) -> Column:
    """An int when the text is an integer or a decimal with zero fraction ('12.0')."""
    c = _col(c)
    return (F.when(c.rlike(INTEGER), c.try_cast(T.IntegerType()))
            .when(c.rlike(WHOLE_DECIMAL), F.substring_index(c, ".", 1).try_cast(T.IntegerType())))


def parse_double(c) -> Column:
    c = _col(c)
    return F.when(c.rlike(ANY_NUMBER), c.try_cast(T.DoubleType()))


def parse_by_name(name: str, c=None) -> Column:
    """Type one raw column by its name; columns without a typed form stay text."""
    c = F.col(name) if c is None else _col(c)
    if name in DATE_COLUMNS:
        return parse_date(c)
    if name in MONEY_COLUMNS:
        return parse_decimal(c, MONEY_TYPE)
    if name == "fraud_risk_score":
        return parse_decimal(c, SCORE_TYPE)
    if name == "risk_rank_percentile":
        return parse_double(c)
    if name in KEY_COLUMNS or name in INT_COLUMNS:
        return parse_int(c)
    return c.cast(typed_raw_type(name))
