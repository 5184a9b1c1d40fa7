"""Finding license notices in texts, also slightly changed ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyline.llm.words import WordHashes, mix, run_hashes, sliding_minimum, text_groups, utf8

#: What both BSD licenses begin with, without the numbers that some copies have.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")

#: Notices of common licenses, as they are published. The keys are their SPDX names.
NOTICES = {
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        BSD_CONDITIONS],
    "BSD-3-Clause": [
        BSD_CONDITIONS +
        " Neither the name of the copyright holder nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written "
        "permission."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
        "License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License 2.0"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License, or (at your option) any later version."],
    "LGPL-3.0": [
        "This library is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version."],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}

LOWER = bytes(range(256)).lower()
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
#: Words in a shingle; notices of five words still have three.
SHINGLE = 3
#: MinHash bands of one value each.
BANDS = 16


def collision_probability(similarity: float, bands: int = BANDS) -> float:
    """How likely two sets of that Jaccard similarity share a band."""
    return 1 - (1 - similarity) ** bands


def _words(text: bytes) -> list[bytes]:
    return text.translate(LOWER, PUNCTUATION).split()


def _shingles(words: list[bytes]) -> list[tuple[bytes, ...]]:
    return list(zip(*(words[i:] for i in range(SHINGLE))))


def _band_values(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each band, the shingles' hashes in another random order."""
    shingles = run_hashes(hashes, SHINGLE)
    for band in range(BANDS):
        yield mix(shingles, np.full(1, band + 1, np.uint64))


class Match(NamedTuple):
    """A notice found in a text: at which words, and how much of it."""

    name: str
    containment: float
    places: frozenset[int]

    def rank(self) -> tuple:
        """Better matches come first: those that explain more words, then the more complete."""
        return -len(self.places), -self.containment, min(self.places), self.name

    def same_place(self, other: Match) -> bool:
        """Whether the two share more than half of the smaller one's words."""
        return 2 * len(self.places & other.places) > min(len(self.places), len(other.places))


class Templates:
    """Notices by window width, with the bands that retrieve them."""

    def __init__(self, notices: Mapping[str, list[str]]) -> None:
        self.entries = [(name, _words(text.encode())) for name, texts in notices.items()
                        for text in texts]
        self.shingles = [set(_shingles(words)) for _, words in self.entries]
        #: For each number in a notice, such as its version, the shingles that show it.
        self.numbers = [[{shingle for shingle in shingles if word in shingle}
                         for word in set(words) if any(48 <= byte <= 57 for byte in word)]
                        for (_, words), shingles in zip(self.entries, self.shingles)]
        by_width: dict[int, list[int]] = defaultdict(list)
        for number, (_, words) in enumerate(self.entries):
            width = 8
            while len(words) > width - self.step(width) + 1:
                width *= 2
            by_width[width].append(number)
        #: For each width and band, the templates' values in order, and whose they are.
        self.bands: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for width, numbers in by_width.items():
            least = [[values.min() for values in _band_values(
                WordHashes().arrays([self.entries[number][1]])[0])] for number in numbers]
            self.bands[width] = [(np.sort(values), np.array(numbers)[np.argsort(values)])
                                 for values in np.array(least, np.uint64).T]

    @staticmethod
    def step(width: int) -> int:
        """How far apart windows start, so that each notice lies in one as a whole."""
        return max(1, width // 8)

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """(first word, width, template) of windows that share a band with a template.

        Windows reach into the next texts, which only adds candidates.
        """
        found: set[tuple[int, int, int]] = set()
        padded = np.r_[hashes, np.zeros(2 * max(self.bands, default=0), np.uint64)]
        values_of = list(_band_values(padded)) if self.bands else []
        for width, bands in self.bands.items():
            for (keys, templates), values in zip(bands, values_of):
                least = sliding_minimum(values, width - SHINGLE + 1)[::self.step(width)]
                first = np.searchsorted(keys, least, "left")
                hits = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == least)
                last = np.searchsorted(keys, least[hits], "right")
                for window, low, high in zip(hits.tolist(), first[hits].tolist(), last.tolist()):
                    found.update((window * self.step(width), width, int(number))
                                 for number in templates[low:high])
        return found

    def match(self, number: int, words: list[bytes], begin: int, end: int,
              containment: float) -> Match | None:
        """The notice in words ``begin`` to ``end``, if enough of it is there, with its numbers."""
        wanted = self.shingles[number]
        places = {begin + i: shingle for i, shingle in enumerate(_shingles(words[begin:end]))
                  if shingle in wanted}
        held = set(places.values())
        if not held or len(held) < containment * len(wanted) or \
                any(held.isdisjoint(shown) for shown in self.numbers[number]):
            return None
        return Match(self.entries[number][0], len(held) / len(wanted), frozenset(places))


def _best(matches: set[Match]) -> list[dict]:
    """The best match of each place, and of these the best of each license, by name."""
    kept: list[Match] = []
    for match in sorted(matches, key=Match.rank):
        if not any(match.same_place(better) for better in kept):
            kept.append(match)
    by_name: dict[str, Match] = {}
    for match in sorted(kept, key=lambda match: (-match.containment, min(match.places))):
        by_name.setdefault(match.name, match)
    return [{"name": name, "containment": match.containment, "first_word": min(match.places)}
            for name, match in sorted(by_name.items())]


def find_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES,
                  containment: float = 0.8) -> DataFrame:
    """The licenses whose notices each text of ``docs`` (doc_id, text) holds.

    Case and punctuation don't count. Overlapping windows, somewhat longer than a
    notice, retrieve notices by MinHash: with 16 bands, a window that holds 0.8 of
    a notice's shingles shares one with it in more than 99.5 of 100 cases, for several
    windows more often. The window's own words then decide: at least ``containment`` of
    the notice's 3-word shingles must be among them, and each of its numbers, such as a
    version. Where notices of several licenses match the same words, the one that
    explains most of them counts.

    Returns doc_id and licenses: name, containment and first_word (from 0, of the
    match with the best containment), by name; a row for each input row.
    Null, empty and notice-free texts have an empty list. Other columns are left out.
    """
    templates = Templates(notices)
    schema = ("doc_id long, licenses array<struct<name: string, containment: double, "
              "first_word: long>>")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes = WordHashes()
        kind = pa.list_(pa.struct([("name", pa.string()), ("containment", pa.float64()),
                                   ("first_word", pa.int64())]))
        for batch in batches:
            texts = utf8(batch.column("text"))
            for part in text_groups(texts):
                documents = [_words(text) for text in texts[part]]
                hashes, starts = word_hashes.arrays(documents)
                matches: list[set[Match]] = [set() for _ in documents]
                for at, width, number in templates.candidates(hashes):
                    first = int(np.searchsorted(starts, at, "right")) - 1
                    last = int(np.searchsorted(starts, at + width, "left"))
                    for document in range(first, min(last, len(documents))):
                        begin = at - int(starts[document])
                        match = templates.match(number, documents[document], max(begin, 0),
                                                begin + width, containment)
                        if match:
                            matches[document].add(match)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.start, len(documents)),
                     pa.array([_best(found) for found in matches], kind)], ["doc_id", "licenses"])

    return docs.selectExpr("cast(doc_id AS long) AS doc_id", "text").mapInArrow(scan, schema)
