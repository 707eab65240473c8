"""Topics of texts, learnt by joins and sums: neither the vocabulary nor the table of topics leaves Spark's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import stored

DOC_PRIOR, WORD_PRIOR = 0.1, 0.01


def _slots(column: str, k: int) -> list[Column]:
    return [F.col(column)[i] for i in range(k)]


def fit_topics(counts: DataFrame, k: int, rounds: int = 15, doc_prior: float = DOC_PRIOR, word_prior: float = WORD_PRIOR,
               seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """(word, weights) and (doc, mixture) of ``k`` topics fitted to ``counts`` (doc, word, n).

    ``weights`` holds the word's probability in each topic, ``mixture`` the share of each topic in the document.
    Each round shares out every count among the topics in proportion to both, then sums the shares per document
    and per word; the priors are added to each sum.  Sums start on the map side, so a word found in all documents
    is no burden.  The counts stay in place by document: a round moves mixtures and sums to them, not the counts.
    The start is drawn from ``seed`` and the words, whatever their order or partition.
    """
    counts = stored(counts.select("doc", "word", "n"), "topic-counts")
    words = counts.select("word").distinct()
    n_words = words.count()
    luck = [F.pmod(F.xxhash64("word", F.lit(seed), F.lit(i)), F.lit(1 << 20)) / float(1 << 20) + 0.5 for i in range(k)]
    words = words.select("word", F.array(*[x / max(n_words, 1) for x in luck]).alias("weights"))
    docs = counts.select("doc").distinct().select("doc", F.array_repeat(F.lit(1.0 / k), k).alias("mixture"))
    held = _by_document(counts)
    for _ in range(rounds):
        docs = stored(_summed(held, words, docs, "doc", k, doc_prior).select(
            "doc", F.array(*[x / sum(_slots("sums", k)) for x in _slots("sums", k)]).alias("mixture")), "topic-mixtures")
        sums = stored(_summed(held, words, docs, "word", k, word_prior), "topic-words")
        totals = sums.agg(*[F.sum(x).alias(f"t{i}") for i, x in enumerate(_slots("sums", k))]).first()
        words = sums.select("word", F.array(*[x / F.lit(t or 1.0) for x, t in zip(_slots("sums", k), totals, strict=True)]).alias("weights"))
    held.unpersist()
    return words, docs


def _by_document(counts: DataFrame) -> DataFrame:
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    held = counts.repartition(parts, "doc").sortWithinPartitions("doc").persist()
    held.count()  # only a table that is already in place is joined without being moved
    return held


def _summed(counts: DataFrame, words: DataFrame, docs: DataFrame, key: str, k: int, prior: float) -> DataFrame:
    likely = [w * m for w, m in zip(_slots("weights", k), _slots("mixture", k), strict=True)]
    shares = counts.join(docs.hint("merge"), "doc").join(words, "word").select(key, "n", F.array(*likely).alias("likely"))
    scale = F.col("n") / sum(_slots("likely", k))
    return (shares.withColumn("scale", scale).groupBy(key)
            .agg(F.array(*[F.sum(x * F.col("scale")) + prior for x in _slots("likely", k)]).alias("sums")))


def log_perplexity(counts: DataFrame, words: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """One row (log_perplexity): the mean negative log likelihood of a token under the fitted topics."""
    likely = sum(w * m for w, m in zip(_slots("weights", k), _slots("mixture", k), strict=True))
    return counts.join(words, "word").join(docs, "doc").agg((-F.sum(F.col("n") * F.log(likely)) / F.sum("n")).alias("log_perplexity"))
