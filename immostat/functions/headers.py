"""Header normalisation: trimmed, lower case, without accents, spaces as '_'."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus marks.

    Derived from the Unicode database rather than listed by hand: every code
    point that NFD splits into a single non-mark character followed only by
    combining marks maps to that character.
    """
    src, dst = [], []
    for cp in range(0x80, min(sys.maxunicode, 0x2FFFF) + 1):
        ch = chr(cp)
        if unicodedata.category(ch) in ("Cs", "Cn"):
            continue
        d = unicodedata.normalize("NFD", ch)
        if d == ch:
            continue
        base = "".join(c for c in d if unicodedata.category(c) != "Mn")
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def normalize_name_col(c: Column | str) -> Column:
    """'  Valeur foncière ' -> 'valeur_fonciere'. Other punctuation is kept."""
    src, dst = _accent_table()
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    lowered = F.lower(trimmed)
    # Decomposed input: drop combining marks; precomposed input: map to the base letter.
    stripped = F.translate(F.regexp_replace(lowered, r"\p{Mn}+", ""), src, dst)
    return F.regexp_replace(stripped, " ", "_")
