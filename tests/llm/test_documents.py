"""Document operators against plain Python on small odd tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from passerby.llm import line_dedup, mixing, ngram_join, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(documents):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: None)
    for (doc, _), g in zip(rows, group):
        least[g] = doc if least[g] is None else min(least[g], doc if doc is not None else least[g])
    expected = Counter((d, len(s), least[g] if s else d) for (d, _), s, g in zip(rows, sets, group))
    found = ngram_join.near_duplicates(documents)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected


def test_copies_of_one_text_do_not_pile_up_in_a_group(spark, monkeypatch):
    text = " ".join(f"word{i}" for i in range(100))
    docs = spark.range(4000, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    grouped = type(docs.groupBy("text"))
    apply = grouped.applyInArrow

    def apply_to_small_groups(self, func, schema):
        def checked(rows):
            assert rows.nbytes < 50_000
            return func(rows)
        return apply(self, checked, schema)

    monkeypatch.setattr(grouped, "applyInArrow", apply_to_small_groups)
    found = ngram_join.near_duplicates(docs).groupBy("component_id", "n_shingles").count().collect()
    assert [tuple(r) for r in found] == [(0, 96, 4000)]


def test_variants_of_one_text_do_not_meet_in_all_pairs(spark, monkeypatch):
    """Invented texts, each the same one with other words changed: most are near it, but not near each other."""
    rng = random.Random(6)
    words = [f"word{i}" for i in range(200)]
    rows = [(0, " ".join(words))]
    for doc in range(1, 301):
        changed = set(rng.sample(range(200), 5))
        rows.append((doc, " ".join(f"{w}x{doc}" if i in changed else w for i, w in enumerate(words))))
    compared = []

    def watched(members, plausible, verified):
        def counted(pairs):
            compared.append(pairs.count())
            return verified(pairs)
        return link_members(members, plausible, counted)

    link_members = ngram_join.link_members
    monkeypatch.setattr(ngram_join, "link_members", watched)
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = [shingles(text) for _, text in rows]
    alike = [100 * len(sets[0] & s) >= 75 * len(sets[0] | s) for s in sets]
    assert sum(alike) > 250 and all(r.component_id == 0 for r in found if alike[r.doc_id])
    assert sum(compared) < 5 * len(rows)


def test_sketches_tell_large_sets_apart_without_losing_similar_ones():
    rng = np.random.default_rng(4)
    for size in (1, 70, 3000, 9000):
        grams = rng.integers(0, 1 << 63, 2 * size, np.uint64)
        for shared in (0, size // 2, size - size // 7, size):
            sets = [grams[:size], grams[size - shared:2 * size - shared - size // 9]]
            x, y = ngram_join.sketches(np.concatenate(sets), np.array([len(s) for s in sets]))
            differing = len(np.setxor1d(*sets))
            bits = ngram_join.differing_bits(pd.Series([x, y]), pd.Series([y, x]))
            assert bits[0] == bits[1] <= differing
            if shared <= size // 2 and size >= 3000:
                assert bits[0] > (len(sets[0]) + len(sets[1])) / 7  # more than sets of 0.75 similarity may differ by


def test_quality_counts_match_plain_python(documents):
    text = " ".join(f"w{i % 9} x" for i in range(60)) + "\na b\n\na b\n# $ <x>"
    docs = documents.select("doc_id", "text").unionAll(documents.sparkSession.createDataFrame([(900, text)], "doc_id long, text string"))
    for r in quality_rules.judge_quality(docs).collect():
        words = WORD.findall(r.text or "")
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if WORD.search(x)]
        q = r.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_mix_meets_its_targets(documents):
    rows = mixing.mix_sources(documents, block_words=4, shard_words=500).select("doc_id", "source", "mix.*").collect()
    assert len(rows) == documents.count()
    taken, target = Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.target <= 3 * r.source_size
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6
    assert all(abs(taken[s] - t) <= 4 * 60 for s, t in target.items())
    again = mixing.mix_sources(documents.repartition(5), block_words=4, shard_words=500).select("doc_id", "source", "mix.*").collect()
    assert Counter(rows) == Counter(again)


def test_documents_are_mixed_without_moving_their_texts(spark, documents, monkeypatch):
    docs = documents.dropDuplicates(["doc_id", "text"])
    expected = Counter()
    for r in mixing.mix_sources(docs).collect():
        expected[r.doc_id, r.text] += int(r.mix.taken / max(r.mix.size, 1) + 0.5)
    carried = []

    def watched(*args, **kwargs):
        mixed = mixing.mix_sources(*args, **kwargs)
        carried.extend(mixed.columns)
        return mixed

    monkeypatch.setattr(corpus_pipeline, "mix_sources", watched)
    got = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert got.columns == docs.columns and Counter((r.doc_id, r.text) for r in got.collect()) == +expected
    assert carried and "text" not in carried


@pytest.mark.parametrize("edits", [1, 2])
def test_lines_within_edits_are_dropped(spark, edits):
    line = "A made-up line that is long enough to be compared with others."
    near = [line.replace("made", "mad"), line.replace("long", "lonng"), line.replace("others", "Others"), line[1:] + "!"]
    docs = spark.createDataFrame([(1, f"{line}\nshort\nshort"), (2, f"short\n{near[0]}\n{near[1]}"), (3, near[2]), (4, near[3]),
                                  (5, line + " But it goes on."), (6, None), (7, ""), (None, line)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, max_edits=edits).collect()}
    assert got[1] == f"{line}\nshort" and got[2] == "" and got[3] == "" and got[None] == ""
    assert got[4] == (near[3] if edits == 1 else "")
    assert got[5].endswith("on.") and got[6] is None and got[7] == ""


def test_short_lines_go_only_when_they_repeat_exactly(spark):
    docs = spark.createDataFrame([(1, "Read more\n\n \nPage 1\n\n "), (2, "Page 2\nRead more\n\n "), (3, "Read more"), (4, "Read More")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: ("Read more\n\n \nPage 1\n\n ", 0), 2: ("Page 2\n\n ", 1), 3: ("", 1), 4: ("Read More", 0)}


def test_longer_lines_may_have_more_edits(spark):
    rng = random.Random(5)
    rows = []
    for size, edits in [(50, 1), (62, 2), (100, 3), (119, 3), (150, 4), (600, 4)]:
        for changed in (edits, edits + 1):  # invented lines; digits stand only where a letter was changed or added
            line = "".join(rng.choice("abcdefghij klmnop") for _ in range(size - 1)) + "."
            places = sorted(rng.sample(range(size), changed), reverse=True)
            near = line
            for n, i in enumerate(places):
                near = near[:i] + str(n) + near[i + (n != 0):]
            rows += [(len(rows), line), (len(rows) + 1, near)]
    got = {r.doc_id: r.lines_dropped for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [i for i in got if got[i]] == [i for i in got if i % 4 == 1]


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_stay_unless_a_staying_line_is_near(spark):
    """Invented chains of lines, each a letter further from the first; more of them stay than one pass settles."""
    rng, rows = random.Random(8), []
    for _ in range(3):
        line = "".join(rng.choice("abcdefghij klmnop") for _ in range(65)) + "."
        for i in range(60):
            rows.append((len(rows), line))
            line = line[:i] + "#" + line[i + 1:]
    stay = []
    for i, line in rows:
        if all(edit_distance(line, rows[j][1]) > 2 for j in stay):
            stay.append(i)
    assert len(stay) == 60
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("lines_dropped = 0").collect()
    assert sorted(r.doc_id for r in got) == stay


def test_documents_without_an_own_id_lose_shared_lines(spark):
    shared = "An invented line that several documents have."
    docs = spark.createDataFrame([(i, f"{shared}\n{n}") for n, i in enumerate([None, None, None, 5, 5])], "doc_id long, text string")
    got = [r.text for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sum(shared in text for text in got) == 1 and {text[-1] for text in got} == set("01234")


def test_one_document_of_each_group_stays(documents):
    kept = [r.doc_id for r in ngram_join.one_of_each_group(documents).collect()]
    assert 100 in kept and not {101, 102, 103} & set(kept) and kept.count(0) == 1 and {200, 201, 202} <= set(kept)


def test_empty_tables(no_documents):
    assert ngram_join.near_duplicates(no_documents).count() == 0
    assert quality_rules.judge_quality(no_documents).count() == 0
    assert mixing.mix_sources(no_documents).count() == 0
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0


def test_clashing_columns_are_replaced(documents):
    extra = documents.limit(5).withColumns({"quality": F.lit("old"), "mix": F.lit(1), "size": F.lit(2), "doc": F.lit(3)})
    assert "kept" in quality_rules.judge_quality(extra).select("quality.*").columns
    assert "taken" in mixing.mix_sources(extra).select("mix.*").columns
