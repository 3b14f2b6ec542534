"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes what the one before kept.  ``run`` writes every stage's
result to the shared folder named by ``spark.checkpoint.dir``, so a lost
executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from passerby.llm.bpe import encode_texts
from passerby.llm.line_dedup import drop_repeated_lines
from passerby.llm.mixing import mix_sources
from passerby.llm.ngram_join import one_of_each_group, row_number_of
from passerby.llm.quality_rules import judge_quality
from passerby.llm.queries import ranks_path, table
from passerby.llm.stored import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs).where("quality.kept").select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated lines; those that consisted of nothing else go."""
    kept = drop_repeated_lines(docs).where((F.col("lines_dropped") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it, rounded to whole documents.

    The mix is worked out without carrying the texts along.  No two documents
    that come here agree in both id and text, so a hash of these finds them again.
    """
    mixed = mix_sources(docs.withColumn("mixed_row", row_number_of()), keep=["mixed_row"])
    copies = F.round(F.col("mix.taken") / F.greatest(F.col("mix.size"), F.lit(1))).cast("int")
    taken = mixed.select("mixed_row", copies.alias("copies")).where("copies > 0")
    return docs.withColumn("mixed_row", row_number_of()).join(taken, "mixed_row").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return encode_texts(docs, ranks_path()).withColumn("n_tokens", F.size("tokens")).drop("text")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_lines_seen_before),
    ("near_duplicates", keep_one_near_duplicate),
    ("source_mix", mix_to_weights),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
