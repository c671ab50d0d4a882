"""Text keys that make differently typed values compare equal.

Names, procedures, companies and titles arrive with varying case, padding,
doubled spaces and accent forms (precomposed or decomposed). A *name key* is
the text after Unicode NFC, trimming, collapsing white-space runs to one
space and lower-casing.

Spark SQL has no normalization function. Text below U+0300, which holds all
precomposed letters of Portuguese, is in NFC already and stays in the JVM; only
other values are sent to a vectorized function, as NULL otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Combining diacritical marks block.
COMBINING_MARKS = "[\\u0300-\\u036f]"
# Holds a character that NFC may change.
_MAY_COMPOSE = "[^\\x00-\\x{2FF}]"
# Latin letters considered for accent removal (Latin-1 Supplement and Latin Extended-A).
_LATIN_RANGE = range(0x00C0, 0x0180)


@F.pandas_udf(StringType())
def _nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and the base letters they strip to."""
    src, dst = [], []
    for cp in _LATIN_RANGE:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENT_SRC, _ACCENT_DST = _accent_table()


def nfc_lower(c: Column) -> Column:
    """Unicode NFC, then lower-case."""
    return F.lower(F.coalesce(_nfc(F.when(c.rlike(_MAY_COMPOSE), c)), c))


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse every white-space run to a single space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def name_key(c: Column) -> Column:
    """NFC, trim, collapse white space, lower-case. NULL stays NULL."""
    return collapse_spaces(nfc_lower(c))


def strip_accents(c: Column) -> Column:
    """Remove accents from precomposed and decomposed Latin letters."""
    return F.translate(F.regexp_replace(c, COMBINING_MARKS, ""), _ACCENT_SRC, _ACCENT_DST)


def plain_key(c: Column) -> Column:
    """Accents removed, trimmed, white space collapsed, lower-cased."""
    return collapse_spaces(F.lower(strip_accents(c)))


def blank_to_null(c: Column) -> Column:
    """NULL for values that are empty after trimming white space."""
    return F.when(F.trim(F.regexp_replace(c, r"\s+", " ")) == "", F.lit(None)).otherwise(c)


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def nfc_trim_lower(c: Column) -> Column:
    """NFC, trimmed and lower-cased, inner spacing kept."""
    return trim_ws(nfc_lower(c))
