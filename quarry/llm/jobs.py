"""Jobs over the document, page and embedding tables: each applies one operator of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.alignment import align_tokens, count_links
from quarry.llm.bpe import decode_ids, encode_texts, train_lexicon
from quarry.llm.extraction import extract_text
from quarry.llm.lattice import link_embeddings
from quarry.llm.licenses import find_notices
from quarry.llm.packing import pack_documents
from quarry.llm.quality import score_quality, train_quality
from quarry.llm.ranking import rank_documents
from quarry.llm.samples import held_out
from quarry.llm.search import search_documents
from quarry.llm.secrets import PATTERNS, find_secrets
from quarry.llm.simhash import near_duplicate_groups
from quarry.llm.suffixes import remove_repeats
from quarry.llm.toxicity import score_toxicity, train_toxicity
from quarry.sources.tables import Tables


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity by a lexicon learned from the labels outside the held-out fifth."""
    t = Tables(spark, sf_dir)
    model = train_toxicity(t.documents, t.labels)
    scored = score_toxicity(t.documents.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality by rules learned from the labels outside the held-out fifth."""
    t = Tables(spark, sf_dir)
    model = train_quality(t.documents, t.labels)
    scored = score_quality(t.documents.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return pack_documents(Tables(spark, sf_dir).documents)


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of three-word shingles link at two bits or fewer."""
    groups = near_duplicate_groups(Tables(spark, sf_dir).documents)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents and decode them again; hashes stand for the ids and the decoded texts."""
    documents = Tables(spark, sf_dir).documents.select("doc_id", "text")
    ids = encode_texts(documents, train_lexicon(documents))
    numbers = F.concat_ws(",", F.col("ids").cast("array<string>"))
    hashed = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), "ids")
    return decode_ids(hashed).select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut from every document the 50-byte strings that an earlier one holds; a hash stands for the rest."""
    cut = remove_repeats(Tables(spark, sf_dir).documents.select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all embeddings of equal labels whose cosine is 0.93 or more."""
    linked = link_embeddings(Tables(spark, sf_dir).embeddings)
    return linked.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_text(Tables(spark, sf_dir).pages)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find licence notices in all documents."""
    return find_notices(Tables(spark, sf_dir).documents)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best matches among all documents for every document whose id is divisible by 50."""
    documents = Tables(spark, sf_dir).documents
    queries = documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text").dropDuplicates(["query_id"])
    return search_documents(documents, queries)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find secrets in all documents; ``base_sha256`` stands for those of the fixed patterns."""
    found = find_secrets(Tables(spark, sf_dir).documents.select("doc_id", "text"))
    fixed = F.filter("secrets", lambda s: s["kind"].isin(*PATTERNS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, PATTERNS), F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align the tokens of all documents in two vocabularies and count how often ids end together; a hash stands for the groups."""
    aligned = align_tokens(Tables(spark, sf_dir).documents.select("doc_id", "text"))
    size = F.size("links").cast("long")
    groups = F.when(size > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(aligned.select("doc_id", "n_a", "n_b", size.alias("n_groups"), groups.alias("groups_sha256"), "links"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all documents for every benchmark item and keep the fifty best of each."""
    t = Tables(spark, sf_dir)
    return rank_documents(t.documents, t.benchmark)
