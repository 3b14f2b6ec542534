"""Licence notices: wordings, odd rows and texts that hold several notices."""

from __future__ import annotations

import pytest

from passerby.llm.license_scan import NoticeFinder, find_licenses
from passerby.llm.license_texts import TEXTS, known_licenses


@pytest.fixture(scope="module")
def finder():
    return NoticeFinder(known_licenses())


def test_every_known_wording_is_found_as_its_licence(finder):
    for name, texts in known_licenses().items():
        for text in texts:
            assert [hit[0] for hit in finder.find(f"Some words before. {text} And some after it.")] == [name], text


def test_notices_close_together_are_all_found(finder):
    text = "Released under the MIT License. Licensed under the Apache License, Version 2.0."
    assert [(name, text[start:end]) for name, start, end, _, _ in finder.find(text)] == [
        ("MIT", "Released under the MIT License"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0")]
    every = "\n".join(f"{texts[0]} And now for something else." for texts in known_licenses().values())
    assert [hit[0] for hit in finder.find(every + every)] == [*known_licenses()] * 2


def test_changed_words_are_named(finder):
    text = "This work is now licensed under the GNU General Public License, version 3."
    assert finder.find(text) == [("GPL-3.0", 0, len(text) - 1, [], ["now"])]
    assert [hit[0] for hit in finder.find("Released under the MIT licence.")] == ["MIT"]
    (name, _, _, missing, added), = finder.find(TEXTS["MIT"][0].replace("merge, ", "").replace("any person", "any kind person"))
    assert (name, missing, added) == ("MIT", ["merge"], ["kind"])


def test_related_licences_are_told_apart(finder):
    for text, name in [("the GNU Lesser General Public License, version 3", "LGPL-3.0"), ("GNU General Public License, version 2", "GPL-2.0"),
                       ("under CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"), (TEXTS["BSD-2-Clause"][0], "BSD-2-Clause")]:
        assert [hit[0] for hit in finder.find(text)] == [name]
    for text in ["A licence to print money.", "A licence to drive is not a notice.", "Permission denied.", "", None]:
        assert finder.find(text) == []


def test_tables_with_odd_rows(spark):
    notice = "Licensed under CC BY 4.0."
    texts = [notice, None, "", " ", "stone " * 100_000 + notice + " river" * 100_000, notice]
    docs = spark.createDataFrame([(t, i, "old") for i, t in enumerate(texts)], "text string, license int, licenses string")
    got = {r.license: [(n.license, n.start) for n in r.licenses] for r in find_licenses(docs).collect()}
    assert got == {0: [("CC-BY-4.0", 0)], 1: [], 2: [], 3: [], 4: [("CC-BY-4.0", 600_000)], 5: [("CC-BY-4.0", 0)]}
    assert find_licenses(docs.limit(0)).count() == 0
