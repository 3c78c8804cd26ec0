"""Text helpers: normalisation for matching, and word tokens.

Spark has no Unicode normalisation function, so :func:`normalize_text` is
an Arrow-batched pandas UDF; everything else here is a built-in expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A word token: a maximal run of letters, decimal digits and '_'.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]+"
# Deleted outright: ASCII apostrophes, marks (M*) and symbols (S*).
_DELETE = regex.compile(r"['\p{M}\p{S}]+")
# Anything that is not a letter or number becomes one space per run.
_TO_SPACE = regex.compile(r"[^\p{L}\p{N}]+")


def normalize_one(text: str | None) -> str | None:
    """NFKD; drop apostrophes, marks and symbols; keep letters and numbers;
    other runs become a single space; NFKC; trim; lower-case."""
    if text is None:
        return None
    t = unicodedata.normalize("NFKD", text)
    t = _DELETE.sub("", t)
    t = _TO_SPACE.sub(" ", t)
    t = unicodedata.normalize("NFKC", t)
    return t.strip(" ").lower()


@F.pandas_udf(StringType())
def normalize_text(s: pd.Series) -> pd.Series:
    return s.map(normalize_one, na_action="ignore")


def term_tokens(term: str) -> list[str]:
    """Tokens of a search or tracking term, as :func:`word_tokens` cuts a text."""
    return [t.lower() for t in regex.findall(TOKEN_PATTERN, term)]


def word_tokens(col: Column) -> Column:
    """Maximal runs of Unicode letters, digits and '_', lower-cased."""
    return F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0), F.lower)
