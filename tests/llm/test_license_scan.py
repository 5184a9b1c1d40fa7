"""License notices told apart by their versions and clauses, and found like in a full scan."""

from __future__ import annotations

import random

import pytest

from tallyline.llm.license_scan import NOTICES, Templates, find_licenses


def _found(docs):
    return {row.doc_id: row.licenses for row in find_licenses(docs).collect()}


def test_each_notice_is_its_own_license(documents, prose):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    docs = documents([f"{prose(i, 30 + i)}\n{text}\n{prose(-i, 60)}" for i, (_, text) in enumerate(notices)])
    found = _found(docs)
    for i, (name, _) in enumerate(notices):
        assert [(x.name, x.containment, x.first_word) for x in found[i]] == [(name, 1.0, 30 + i)]


@pytest.mark.parametrize("name", ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause"])
def test_changed_notices_keep_their_version_and_clauses(documents, name):
    text = NOTICES[name][-1].replace("Redistributions", "* Redistributions").upper()
    others = [text.replace("LATER", "NEWER"), text.replace("PERMITTED", "ALLOWED") + " thanks"]
    assert {tuple(x.name for x in found) for found in _found(documents([text, *others])).values()} == {(name,)}


def test_other_versions_are_not_reported(documents):
    texts = [NOTICES["GPL-3.0"][1].replace("version 3", "version 7"),
             "Licensed under the Apache License, Version 1.1.", "Licensed under CC BY 3.0."]
    assert all(not found for found in _found(documents(texts)).values())


def test_bands_find_what_a_scan_of_all_windows_finds(documents, prose, monkeypatch):
    rng = random.Random(8)
    notices = [text for texts in NOTICES.values() for text in texts]
    texts = []
    for i in range(150):
        words = " ".join([prose(i, rng.randrange(50)), *rng.sample(notices, 2), prose(i, 9)]).split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    docs = documents(texts)
    banded = _found(docs)

    def all_windows(self, hashes):
        return {(at, width, number) for width, bands in self.bands.items()
                for at in range(0, len(hashes), self.step(width)) for number in bands[0][1].tolist()}

    monkeypatch.setattr(Templates, "candidates", all_windows)
    assert _found(docs) == banded and sum(map(len, banded.values())) > 200
