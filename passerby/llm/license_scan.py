"""Finding licence notices: compression ranks the likely licences, exact wording confirms them.

The words next to each "licence", "copyright" and the like are compressed by
themselves and with every licence's wordings as a zstandard dictionary.
The smaller a licence makes them, the likelier it is there.  In that order,
wordings are compared with a wider block of text word by word, and reported
where hardly any words are missing or added; even the least likely is compared,
as a short notice may save no byte.  Where two overlap, the
one with more words in place is right, or else the likelier.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.functions import pandas_udf

from passerby.llm.license_texts import known_licenses

# Every notice has one of these.
CUE = re.compile(r"licen[cs]|copyright|permission|redistribut|free software|creative commons|\bcc0|\bcc[ -]by", re.IGNORECASE)
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
# Words that tell licences apart, as numbers do: a notice can't do without its own, nor have another's.
TELLING = frozenset("mit isc bsd apache mozilla gnu general lesser affero cc cc0 by by-sa by-nd by-nc by-nc-sa by-nc-nd zero attribution "
                    "attribution-sharealike attribution-noderivatives attribution-noncommercial "
                    "attribution-noncommercial-sharealike attribution-noncommercial-noderivatives".split())
NEXT_TO = 60  # characters on each side of such a word
PADDING = b" " * 13  # zstandard never matches the last bytes of a block
FOUND = "array<struct<license:string,start:int,end:int,missing:array<string>,added:array<string>>>"


def plain(word: str) -> str:
    """A word in lower case and American spelling."""
    return word.lower().replace("licence", "license")


class Wording:
    """One way to word a notice, compared with texts word by word."""

    def __init__(self, text: str, max_changed: float):
        self.words = [plain(w) for w in WORD.findall(text)]
        self.counted = Counter(self.words)
        tag = self.words[0].startswith("spdx")
        self.telling = {w for w in self.words if tag or w in TELLING or w[0].isdigit()}
        # One word in three of short wordings may differ, but no more than two; a fixed share of long ones.
        self.most = max(min(2, len(self.words) // 3), int(max_changed * len(self.words)))

    def could_fit(self, here: Counter) -> bool:
        """Whether enough of the words are there, in whatever order."""
        return all(w in here for w in self.telling) and sum(max(0, n - here[w]) for w, n in self.counted.items()) <= self.most

    def places(self, here: list[str]) -> Iterator[tuple]:
        """Everywhere the wording ends among the words: changes, first word, word after the last, missing and added words."""
        # By how many words of the wording are behind: changes, latest start (negative), missing and added words.
        ways: dict[int, tuple] = {}
        for at in range(len(here) + 1):
            word, new = here[at - 1] if at else None, {0: (0, -at, (), ())}

            def offer(i: int, way: tuple) -> None:
                if way[0] <= self.most and (i not in new or way < new[i]):
                    new[i] = way

            for i, (changes, start, missing, added) in ways.items():
                if i < len(self.words) and self.words[i] == word:
                    offer(i + 1, (changes, start, missing, added))
                if 0 < i < len(self.words) and word not in TELLING:
                    offer(i, (changes + 1, start, missing, (*added, word)))
            for i, known in enumerate(self.words):
                if i in new and known not in self.telling:
                    changes, start, missing, added = new[i]
                    offer(i + 1, (changes + 1, start, (*missing, known), added))
            ways = new
            if len(self.words) in ways and word == self.words[-1]:
                changes, start, missing, added = ways[len(self.words)]
                yield changes, -start, at, list(missing), list(added)


class NoticeFinder:
    """Looks for notices in single texts.  ``licenses`` has the wordings of each licence."""

    def __init__(self, licenses: dict[str, list[str]], max_changed: float = 0.1):
        self.wordings = {name: [Wording(t, max_changed) for t in texts] for name, texts in licenses.items()}
        self.reach = max((len(t) for texts in licenses.values() for t in texts), default=0)
        self.alone, self.packers = zstandard.ZstdCompressor(level=3), {}
        for name, texts in licenses.items():
            content = zstandard.ZstdCompressionDict(self.packed("\n".join(texts)), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=3)
            self.packers[name] = zstandard.ZstdCompressor(level=3, dict_data=content)

    @staticmethod
    def packed(text: str) -> bytes:
        return " ".join(plain(w) for w in WORD.findall(text)).encode() + PADDING

    def likely(self, block: str) -> list[str]:
        """All licences by how much smaller their wordings make the text next to a cue; ties by name."""
        saved = Counter()
        for data in {self.packed(block[max(0, cue.start() - NEXT_TO):cue.end() + NEXT_TO]) for cue in CUE.finditer(block)}:
            size = len(self.alone.compress(data))
            for name, packer in self.packers.items():
                saved[name] = max(saved[name], size - len(packer.compress(data)))
        return sorted(saved, key=lambda name: (-saved[name], name))

    def blocks(self, text: str) -> Iterator[tuple[int, int]]:
        """The surroundings of all cues; those that overlap are one block."""
        begin = end = None
        for cue in CUE.finditer(text):
            if end is not None and cue.start() - self.reach > end:
                yield begin, end
                begin = None
            begin = max(0, cue.start() - self.reach) if begin is None else begin
            end = cue.end() + self.reach
        if end is not None:
            yield begin, end

    def find(self, text: str | None) -> list[tuple]:
        """Licence, first character, character after the last, missing and added words of every notice, in order."""
        found, text = [], text or ""
        for begin, end in self.blocks(text):
            words = list(WORD.finditer(text, begin, end))
            here = [plain(w[0]) for w in words]
            counted, hits = Counter(here), []
            for rank, name in enumerate(self.likely(text[begin:end])):
                for wording in self.wordings[name]:
                    if wording.could_fit(counted):
                        hits += [(len(hit[4]) + len(hit[3]) - len(wording.words), rank, hit, name) for hit in wording.places(here)]
            taken = set()
            for _, _, (_, first, after, missing, added), name in sorted(hits):
                if taken.isdisjoint(range(first, after)):
                    taken.update(range(first, after))
                    found.append((name, words[first].start(), words[after - 1].end(), missing, added))
        return sorted(found, key=lambda x: x[1])


def find_licenses(docs: DataFrame, licenses: dict[str, list[str]] | None = None, found: str = "licenses") -> DataFrame:
    """``docs`` (needs ``text``) with an array of the notices found in each whole text.

    Each names the licence, the characters it spans, and the words it lacks or
    adds.  Null and empty texts have none.  ``licenses`` has a list of wordings
    for each licence; by default, those of common ones.  A column called
    ``found`` is replaced.
    """
    known = known_licenses() if licenses is None else licenses

    @pandas_udf(FOUND)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = NoticeFinder(known)
        for batch in texts:
            yield pd.Series([[dict(zip(("license", "start", "end", "missing", "added"), hit)) for hit in finder.find(t)]
                             for t in batch], dtype=object)

    return docs.withColumn(found, scan(F.col("text")))
