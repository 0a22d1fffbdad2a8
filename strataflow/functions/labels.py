"""Label text: strip the leading code from a value label and title-case it.

Both are pure column expressions, evaluated once per codebook row rather than
once per person row: descriptions are built on the (small) merged codebook and
joined to the data afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that belong to a word for title casing: letters, digits and apostrophes
# (straight and typographic).
WORD_CHAR = "[\\p{L}\\p{N}'’]"


def strip_code_prefix(label: Column, code: Column) -> Column:
    """Remove the first occurrence of ``<code> `` (the code's digits and one blank),
    wherever it stands; later occurrences and other blanks stay. Case-sensitive."""
    needle = F.concat(code.cast("int").cast("string"), F.lit(" "))
    pos = F.instr(label, needle)
    rest = label.substr(pos + F.length(needle), F.lit(1 << 30))
    return F.when(pos > 0, F.concat(label.substr(F.lit(1), pos - 1), rest)).otherwise(label)


def title_case(s: Column) -> Column:
    """Upper-case the first character of each word (a maximal run of letters, digits
    or apostrophes) and lower-case the rest; every other character stays."""
    chars = F.split(F.lower(s), "")
    return F.array_join(
        F.transform(
            chars,
            lambda c, i: F.when(
                (i == 0) | ~F.element_at(chars, i).rlike(WORD_CHAR), F.upper(c)
            ).otherwise(c),
        ),
        "",
    )


def describe_label(label: Column, code: Column) -> Column:
    """Clean description of a value label: code prefix removed, then title case."""
    return title_case(strip_code_prefix(label, code))
