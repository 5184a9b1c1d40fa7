"""Column expressions shared by batch and streaming jobs."""

from tallyline.functions._cols import as_col, floor_div
from tallyline.functions.feed import (fallback_name, feed_line, stored_name,
                                      utc_date_text)
from tallyline.functions.keyed import (has_separator, key_before_separator,
                                       value_after_separator)
from tallyline.functions.text import (delimited_field, has_visible_char,
                                      java_double, split_fields, strip_nul,
                                      trim_control)
from tallyline.functions.words import space_tokens, space_word_count

__all__ = [
    "as_col", "floor_div", "fallback_name", "feed_line", "stored_name", "utc_date_text",
    "has_separator", "key_before_separator", "value_after_separator",
    "delimited_field", "has_visible_char", "java_double", "split_fields",
    "strip_nul", "trim_control", "space_tokens", "space_word_count",
]
