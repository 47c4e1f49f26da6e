"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(c: str | Column) -> Column:
    """Split at every single space (U+0020) only, keeping empty tokens, case and punctuation.

    ``split`` with limit -1 keeps trailing empty strings, so ``"a "`` gives
    ``["a", ""]`` and an empty text gives one empty token.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.split(c, " ", -1)
