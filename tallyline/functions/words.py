"""Space-split words, following Java's ``String.split(" ")``.

Only U+0020 separates words: tabs, newlines and no-break spaces stay inside
a word. Runs of spaces and leading spaces make empty words, while trailing
spaces make none. Empty text is one empty word and text of only spaces has
no words at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions._cols import as_col


def space_tokens(col: Column | str) -> Column:
    """The word list of the text (null stays null)."""
    v = as_col(col)
    body = F.rtrim(v)
    return (F.when(v == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, " ", -1)))


def space_word_count(col: Column | str) -> Column:
    """How many words ``space_tokens`` gives, without building the list.

    Counts the spaces left after trailing spaces are removed, plus one.
    """
    v = as_col(col)
    body = F.rtrim(v)
    spaces = F.length(body) - F.length(F.replace(body, F.lit(" "), F.lit("")))
    return (F.when(v == "", F.lit(1))
            .when(body == "", F.lit(0))
            .otherwise(spaces + 1)).cast("int")
