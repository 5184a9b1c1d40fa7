"""Token ids for tokenizer files of the ``tokenizers`` library.

Byte-level pair encoders are run by token rank in ``tiktoken``, which gives the
same ids several times faster. Other tokenizer files are run by ``tokenizers``.
"""

from __future__ import annotations

import json
from functools import cached_property

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranked_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The same encoder by token rank, or None if the file is of another kind."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    usual = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    added = spec.get("added_tokens") or []
    if (model.get("type") != "BPE" or spec.get("normalizer")
            or any(split.get(key) != value for key, value in usual.items())
            or any(model.get(key) for key in ("dropout", "unk_token", "ignore_merges",
                                              "continuing_subword_prefix",
                                              "end_of_word_suffix"))
            or any(token[key] for token in added
                   for key in ("single_word", "lstrip", "rstrip", "normalized"))
            or any(character.isspace() for token in added for character in token["content"])):
        return None
    letters, vocabulary = _byte_letters(), model["vocab"]
    joined = ["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")
              for pair in model["merges"]]
    if [vocabulary.get(token) for token in joined] != list(range(256, 256 + len(joined))):
        return None
    special = {token["content"]: token["id"] for token in added}
    ranks = {bytes(letters[c] for c in token): rank
             for token, rank in vocabulary.items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


class TokenEncoder:
    """Token ids exactly as ``Tokenizer.encode`` gives them for a tokenizer file's content.

    No begin, end or padding tokens are added and nothing is truncated.
    Strings of special tokens inside a text become those tokens, which is the
    library's default.
    """

    def __init__(self, content: str) -> None:
        self._content = content
        self._ranked = _ranked_encoding(json.loads(content))

    @cached_property
    def _library(self) -> Tokenizer:
        library = Tokenizer.from_str(self._content)
        library.no_truncation()
        library.no_padding()
        return library

    def ids(self, text: str) -> np.ndarray:
        if self._ranked:
            try:
                return self._ranked.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern gives up on a million spaces in a row
                pass
        return np.array(self._library.encode(text, add_special_tokens=False).ids, np.uint32)
