"""Search, tokens, URLs, licences and classifiers: exact where exact, held-out accuracy elsewhere."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from passerby.llm import bpe, nearest, quality_votes, toxicity, url_filter
from passerby.llm.queries import ranks_path


def test_tokens_equal_a_plain_encoder_and_decode_back(documents):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        ranks = bpe.read_ranks(f.readlines())
    plain = tiktoken.Encoding("plain", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = documents.select("text").unionAll(documents.sparkSession.createDataFrame(
        [("a\x1c b\x85c\xa0 d  \n e",), ("²½ x² naïve 🙂🙂",), ("z" * 3000,)], "text string"))
    for r in bpe.decode_texts(bpe.encode_texts(odd, ranks_path()), ranks_path()).collect():
        assert r.tokens == plain.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_a_large_batch_of_texts_is_encoded_a_few_at_a_time():
    with open(ranks_path()) as f:
        words = bpe.Vocabulary(bpe.read_ranks(f.readlines()))
    texts = [None, "", *[f"text {i} of many" for i in range(2_000)]]
    encoder = bpe.TextEncoder(words, remembered=100)
    parts = bpe.coded_parts(pa.array(texts), encoder, bpe.TextDecoder(words.ranks))
    first = next(parts)
    assert len(first) <= 256 and " 1999" not in encoder.known
    rows = [*first.to_pylist(), *(r for part in parts for r in part.to_pylist())]
    assert [r["bytes"].decode() for r in rows] == [t or "" for t in texts]
    assert len(encoder.known) + len(encoder.known.older) <= 100


def test_tokens_follow_each_other_where_merging_leaves_them_apart():
    with open(ranks_path()) as f:
        words = bpe.Vocabulary(bpe.read_ranks(f.readlines()))
    rng = random.Random(8)
    some = [t for t in rng.sample(sorted(words.bytes_of), 400) if len(words.bytes_of[t]) < 5] + list(range(97, 110))
    pairs = [(a, b) for a in some for b in some]
    assert {words.follows(*p) for p in pairs} == {True, False}
    assert all(words.follows(a, b) == (words.merged(words.bytes_of[a] + words.bytes_of[b]) == [a, b]) for a, b in pairs)


def test_edits_keep_the_encoding_right():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")) as f:
        words = bpe.Vocabulary(bpe.read_ranks(f.readlines()))
    rng, encoder = random.Random(5), bpe.PrefixEncoder(words, b"the other thing was there and then" * 4)
    for _ in range(100):
        start = rng.randrange(len(encoder.data) + 1)
        end = min(len(encoder.data), start + rng.randrange(4))
        encoder.replace(start, end, bytes(rng.choice(b"abthe r\xc3\xa9") for _ in range(rng.randrange(5))))
        assert encoder.tokens() == words.merged(encoder.data)


def test_nearest_vectors_find_most_true_neighbours(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(600, 16)).astype("float32")
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] + [1.0] * 15), (None, [1.0] * 16), (1060, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, lists=16, probes=12).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 600, 20))
    hits = 0
    for q, found in got.items():
        scores = x.astype(float) @ x[q].astype(float)
        true = [i for i in np.lexsort((np.arange(600), -scores.round(9))) if i != q][:20]
        hits += len(set(true) & {i for i, _ in found})
        assert len(found) == 20 and all(abs(s - scores[i]) < 1e-9 for i, s in found)
    assert hits >= 0.9 * 20 * len(got)


def test_nearest_of_vectors_that_differ_in_length(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6_000, 16)) * np.exp(rng.normal(size=(6_000, 1)) / 2)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, lists=64).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    scores = x[::20] @ x.T
    scores[np.arange(300), np.arange(0, 6_000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(got[20 * q] & set(near)) for q, near in enumerate(true)) >= 0.9 * 20 * 300
    assert nearest.nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_lists_return_only_vectors_that_can_be_among_the_nearest(spark, monkeypatch):
    x = np.random.default_rng(5).normal(size=(6_000, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    apply, returned = PandasCogroupedOps.applyInPandas, []

    def counted(self, func, schema):
        found = apply(self, func, schema)
        returned.append(found.count())
        return found

    monkeypatch.setattr(PandasCogroupedOps, "applyInPandas", counted)
    assert nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, lists=64, probes=40).count() == 20 * 300
    assert 20 * 300 <= returned[0] < 2 * 20 * 300


def test_url_rules_and_parts(spark):
    rules = {"org/": "allow", "example.org/en/1": "block"}
    urls = {"http://A.Example.org/en/12?x=1": ("a.example.org", "/en/12", "example.org/en/1", "block"),
            "https://x.org/": ("x.org", "/", "org/", "allow"), "https://x.org?q=/": ("x.org", "", None, None),
            "no scheme.org/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
            "ftp://notexample.org/en/1#/a": ("notexample.org", "/en/1", "org/", "allow")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    for r in url_filter.judge_urls(pages, rules).collect():
        host, path, rule, verdict = urls[r.url]
        assert (r.judged.host, r.judged.path, r.judged.rule) == (host, path, rule)
        assert r.judged.verdict == verdict if verdict else r.judged.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_classifiers_learn_from_small_samples():
    """The texts are made up; invented insults mark the toxic ones, and symbols the poor ones."""
    rng = random.Random(2)
    words = ["river", "stone", "light", "paper", "garden", "quiet", "road", "window", "letter", "summer"]

    def text(*extra):
        return " ".join(rng.choice(words + list(extra)) for _ in range(80))

    toxic = [(text("snorfblat", "grumblewort"), 1) for _ in range(60)] + [(text(), 0) for _ in range(60)]
    model = toxicity.fit_toxicity(toxic[10:-10])
    packers = model.compressors()
    scores = [model.score(model.features(t, packers)[None])[0] for t, _ in toxic]
    assert min(scores[:10]) > 0.5 > max(scores[-10:]) and 0 <= model.score(model.features(None, packers)[None])[0] < 0.3
    quality = [(text(), 1) for _ in range(60)] + [(text().replace(" ", "*** "), 0) for _ in range(60)]
    voters = quality_votes.fit_voters(quality[10:-10], dimensions=8)
    votes = voters.score(quality_votes.text_counts(pa.array([t for t, _ in quality] + [None, ""])))
    assert min(votes[:10]) > 0.7 and max(votes[110:120]) < 0.3 and votes[-1] == votes[-2]
    assert toxicity.fit_toxicity([]).score(np.ones((1, 17)))[0] == 0.5 and quality_votes.fit_voters([]).score(np.ones((1, 4097)))[0] == 0.5
