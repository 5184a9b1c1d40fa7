"""Batch operators over registers and topic records."""

from tallyline.operators import console, enrich, names, register, words

__all__ = ["console", "enrich", "names", "register", "words"]
