"""Text keys: accent folding, locality codes, slugs and display casing.

Spark has no Unicode normalisation function, so folding is done in two steps that
stay inside generated code: ``translate`` maps every precomposed Latin letter to
its base letter (the table is derived from ``unicodedata`` once, by rule), and a
regular expression drops combining marks left by decomposed spellings. Both the
composed and the decomposed spelling of a name therefore fold to the same key.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters (U+00C0..U+024F) and their unaccented base letters.

    A letter is mapped when its canonical decomposition is one ASCII letter
    followed only by combining marks; letters without such a decomposition
    (for example a slashed O) are left alone.
    """
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if len(parts) > 1 and base.isascii() and base.isalpha() and all(
            unicodedata.combining(m) for m in marks
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(col: Column) -> Column:
    """Remove accents from composed and decomposed letters."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(col, src, dst), r"\p{M}+", "")


def fold(col: Column | str) -> Column:
    """Folded key: trimmed, upper-cased, accents removed. Null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(strip_accents(F.upper(c)))


def fold_literal(text: str) -> str:
    """The same folding applied to a Python string (for parameters)."""
    decomposed = unicodedata.normalize("NFD", text.upper())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).strip()


def upper_unaccented_literal(text: str) -> str:
    """Upper-cased, accent-free Python string, surrounding spaces kept."""
    decomposed = unicodedata.normalize("NFD", text.upper())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def upper_trim(col: Column | str) -> Column:
    """Trimmed and upper-cased text (accents kept), as state codes are compared."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def cut_code(col: Column | str) -> Column:
    """A code cut at its first '.', so '5210010.0' becomes '5210010'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, ".", 1)


def code_key(col: Column | str, width: int = 7) -> Column:
    """Locality code cut at '.' and left-padded with zeros to ``width``.

    Longer codes are kept whole (``lpad`` alone would truncate them).
    """
    cut = cut_code(col)
    return F.when(F.length(cut) < width, F.lpad(cut, width, "0")).otherwise(cut)


def slug(col: Column | str) -> Column:
    """File-name slug of a folded key: spaces become '_' and '/' becomes '-'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, " /", "_-")


def title_case(col: Column | str) -> Column:
    """Each word's first letter upper-case and the rest lower-case, also after '-'."""
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    # initcap capitalises after spaces only; hyphenated parts are fixed by
    # splitting on '-' and re-joining the capitalised pieces.
    return F.array_join(F.transform(F.split(lowered, "-"), lambda p: F.initcap(p)), "-")
