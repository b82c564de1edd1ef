"""Text expressions: ordered concatenation, money, file names, name folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitpay import schema as S

# Characters that may not appear in an archive member name.
UNSAFE_NAME_CHARS = r'[/\\:*?"<>|\x00-\x1f]'


def ordered_concat(value: str, order_by: list[str], sep: str = ", ") -> Column:
    """Join a group's ``value`` texts with ``sep`` in ``order_by`` order.

    Nulls become empty text so that parallel lists built with the same order
    stay aligned; duplicates are kept.  Built on ``listagg ... WITHIN GROUP``,
    which Spark aggregates partially on the map side.
    """
    order = ", ".join(f"`{c}`" for c in order_by)
    return F.expr(
        f"listagg(coalesce(`{value}`, ''), '{sep}') WITHIN GROUP (ORDER BY {order})")


def sorted_distinct_concat(value: str, sep: str = ", ") -> Column:
    """Distinct non-null texts of a group, sorted by code point, joined by ``sep``."""
    return F.array_join(F.array_sort(F.collect_set(F.col(value))), sep)


def money_text(amount: Column) -> Column:
    """An amount as plain text with two decimals: ``0.00``, ``1234.50``."""
    return amount.cast(S.AMOUNT_TYPE).cast("string")


def statement_name(doctor: Column, run_date: Column) -> tuple[Column, Column]:
    """``(file_name, changed)`` of a doctor's statement workbook.

    ``Honorario_medico_<doctor>_<yyyy-MM-dd>.xlsx`` with the name as written.
    Path separators, reserved and control characters become ``_``; a name
    that needed that gets an 8-hex-digit hash of the original name before the
    extension, so distinct doctors keep distinct file names.
    """
    changed = F.regexp_like(doctor, F.lit(UNSAFE_NAME_CHARS))
    safe = F.regexp_replace(doctor, UNSAFE_NAME_CHARS, "_")
    suffix = F.when(changed, F.concat(F.lit("_"), F.substring(F.sha2(doctor, 256), 1, 8))) \
        .otherwise(F.lit(""))
    name = F.concat(F.lit(S.STATEMENT_PREFIX), safe, F.lit("_"),
                    F.date_format(run_date, "yyyy-MM-dd"), suffix, F.lit(S.STATEMENT_SUFFIX))
    return name, changed


def email_line(doctor: Column, amount: Column) -> Column:
    """One doctor line of the cover e-mail."""
    return F.concat(F.lit(S.EMAIL_LINE_PREFIX), doctor, F.lit(S.EMAIL_LINE_MIDDLE),
                    money_text(amount), F.lit("\n"))


def one_edit_shorter(text: Column) -> Column:
    """Every text that is ``text`` without one of its characters, as an array."""
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.concat(F.substring(text, F.lit(1), at - 1),
                                                   F.substring(text, at + 1, F.length(text))))


def fold_text(name: str) -> str:
    """Trim, collapse inner white space, strip accents (NFD marks), lower-case."""
    collapsed = " ".join(name.split())
    decomposed = unicodedata.normalize("NFD", collapsed)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_text`; nulls stay null."""
    return names.map(lambda v: None if v is None or v != v else fold_text(v))
