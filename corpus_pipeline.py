"""A training corpus from raw documents, in five stages.

Each stage takes the session, the documents its predecessor kept, and the folder of the input tables.
All but the last return the columns of ``documents``.  ``run`` writes every stage's result to the shared
checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import unused
from quarry.llm.packing import pack_documents
from quarry.llm.quality import score_quality, train_quality
from quarry.llm.simhash import drop_near_duplicates
from quarry.llm.suffixes import remove_repeats
from quarry.llm.toxicity import score_toxicity, train_toxicity
from quarry.session import stored
from quarry.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity is below one half."""
    tables = Tables(spark, sf_dir)
    model = train_toxicity(tables.documents, tables.labels)
    score = unused(docs, "score")
    return score_toxicity(docs, model, score=score).where(F.col(score) < 0.5).drop(score)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality is at least 0.3."""
    tables = Tables(spark, sf_dir)
    model = train_quality(tables.documents, tables.labels)
    score = unused(docs, "score")
    return score_quality(docs, model, score=score).where(F.col(score) >= 0.3).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, whole characters only; documents of which nothing is
    left go."""
    cut = remove_repeats(docs, whole_characters=True).where((F.size("removed") == 0) | (F.octet_length("kept") > 0))
    left = F.when(F.size("removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    return cut.withColumn("text", left).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
