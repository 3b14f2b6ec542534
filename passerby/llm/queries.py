"""The operators applied to whole tables: each query takes a session and the folder of tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from passerby.llm import (bpe, decontamination, lexical_search, license_scan, line_dedup, mixing, nearest, ngram_join,
                          quality_rules, quality_votes, sampling, toxicity, url_filter, vector_codes)
from passerby.llm.stored import stored

# Hosts and path beginnings with a fixed verdict.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
LABELLED_PER_CLASS = 2_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ranks_path() -> str:
    """The rank file of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of distinct shingles and the group of near-duplicates it belongs to."""
    return ngram_join.near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth embedding."""
    return nearest.nearest_vectors(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0).select(
        "query_id", "rank", "vec_id", "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, the rule that fits and whether to allow or block it."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict", "judged.block_score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text's token count, and digests of its ids and of the bytes they decode to."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_texts(docs, ranks_path(), decoded="decoded").select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                          bpe.ids_digest(F.col("tokens")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix of sources takes from each document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in the documents, with its place and how its wording differs."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.find_licenses(docs).select("doc_id", F.explode("licenses").alias("notice")).select("doc_id", "notice.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its text without lines that an earlier document or line already has."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "lines_dropped", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    texts = sampling.labelled_texts(docs, table(spark, data_dir, "labels"), "quality", LABELLED_PER_CLASS)
    return quality_votes.score_quality(docs, quality_votes.fit_voters(texts), "score").select(
        "doc_id", sampling.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, whether it breaks a base rule, and whether it is kept."""
    judged = quality_rules.judge_quality(table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    texts = sampling.labelled_texts(docs, table(spark, data_dir, "labels"), "toxic", LABELLED_PER_CLASS)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(texts), "score").select(
        "doc_id", sampling.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words stand in passages of the benchmark, and of how many items."""
    leaks = decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    n_hit = F.size("leaked_words").cast("long")
    return leaks.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code, its error, the error of all vectors of its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(table(spark, data_dir, "embeddings"), keep=["vec_id", "label"])
    coded = stored(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(str(x) for x in codebooks.reshape(-1)).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item's words best."""
    items = table(spark, data_dir, "benchmark").withColumnRenamed("item_id", "query_id")
    return lexical_search.search_documents(table(spark, data_dir, "documents"), items).withColumnRenamed("query_id", "item_id")
