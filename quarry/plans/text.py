"""Word counting and log parsing jobs over document texts and server logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import text as tx
from quarry.operators import aggregates as agg
from quarry.session import scratch_path, stored_by
from quarry.sources.files import stored_as_text
from quarry.sources.tables import Tables, spread


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased ASCII word over all document texts, written as text lines."""
    texts = spread(Tables(spark, data_dir).documents.select("text"))
    return stored_as_text(agg.token_counts(texts, tx.word_tokens("text")), "word-count")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(text), '[^A-Za-z0-9_]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent space-separated tokens, ties by token."""
    counts = agg.token_counts(spread(Tables(spark, data_dir).documents.select("text")), tx.space_tokens("text"))
    return agg.top_k(counts, "count", "word", 10).select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count
      FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents) WHERE word <> '' GROUP BY word)
ORDER BY count DESC, word LIMIT 10
"""


def numeric_token_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens routed to a 'num' or 'str' branch, counted per branch and token;
    each branch is written to its own folder."""
    tokens = spread(Tables(spark, data_dir).documents.select("text")).select(F.explode(tx.whitespace_tokens("text")).alias("token"))
    num = tx.is_digits("token")
    routed = tokens.select(F.when(num, "num").otherwise("str").alias("branch"), "token",
                           F.when(num, F.col("token").try_cast("bigint")).alias("value"))
    return stored_by(routed.groupBy("branch", "token", "value").agg(F.count(F.lit(1)).alias("count")), "branch", "routed-tokens")


NUMERIC_TOKEN_ROUTING_SQL = """
SELECT branch, token, value, count(*) AS count FROM (
  SELECT CASE WHEN regexp_full_match(token, '[0-9]*') THEN 'num' ELSE 'str' END AS branch, token,
         CASE WHEN regexp_full_match(token, '[0-9]*') THEN TRY_CAST(token AS BIGINT) END AS value
  FROM (SELECT unnest(regexp_split_to_array(text, '[ \\t\\n\\v\\f\\r]+')) AS token FROM documents)
  WHERE token <> '')
GROUP BY branch, token, value
"""


def access_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and bytes per (ip, user, request line) of raw combined-format log lines."""
    return agg.access_log_stats(spread(Tables(spark, data_dir).access_lines.select("line")), "line")


ACCESS_LOG_STATS_SQL = r"""
WITH p AS (
  SELECT regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([0-9\-]+) "([^"]+)" "([^"]+)".*') AS ok,
         regexp_extract(line, '^([0-9.]+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([0-9\-]+) "([^"]+)" "([^"]+)".*', ['ip', 'ident', 'usr', 'tm', 'req', 'st', 'bytes', 'ref', 'agent']) AS g
  FROM access_lines)
SELECT CASE WHEN ok AND g.usr NOT IN ('-', '"-"') THEN g.ip END AS ip,
       CASE WHEN ok AND g.usr NOT IN ('-', '"-"') THEN g.usr END AS "user",
       CASE WHEN ok AND g.usr NOT IN ('-', '"-"') THEN g.req END AS request,
       count(*) AS requests,
       CAST(sum(CASE WHEN ok THEN coalesce(TRY_CAST(g.bytes AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS bytes
FROM p GROUP BY 1, 2, 3
"""


def empty_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty (NULL or blank) field count per column of the visit records, whose complete rows are written.

    The counts are observed in a session of their own: an observed session can't be sent to tasks any more,
    which fitted models that refer to it need.
    """
    counts = write_complete_rows(Tables(spark.newSession(), data_dir).web_visits, scratch_path(spark, "complete-visits"))
    return spark.createDataFrame(counts, "column string, empty_count bigint")


def write_complete_rows(df: DataFrame, path: str) -> list[tuple[str, int]]:
    """Write the rows without an empty field to ``path`` and return each column's number of empty fields, counted in
    the same pass."""
    complete, seen, columns = agg.drop_incomplete(df)
    complete.write.parquet(path)
    return [(c, seen.get[c]) for c in columns]


EMPTY_FIELD_AUDIT_SQL = r"""
WITH v AS (SELECT * FROM web_visits)
SELECT 'ip' AS "column", count_if(ip IS NULL OR NOT regexp_matches(ip, '[^\x00-\x20]')) AS empty_count FROM v
UNION ALL SELECT 'url', count_if(url IS NULL OR NOT regexp_matches(url, '[^\x00-\x20]')) FROM v
UNION ALL SELECT 'visit_date', count_if(visit_date IS NULL OR NOT regexp_matches(visit_date, '[^\x00-\x20]')) FROM v
UNION ALL SELECT 'ad_revenue', count_if(ad_revenue IS NULL) FROM v
UNION ALL SELECT 'user_agent', count_if(user_agent IS NULL OR NOT regexp_matches(user_agent, '[^\x00-\x20]')) FROM v
UNION ALL SELECT 'country_code', count_if(country_code IS NULL OR NOT regexp_matches(country_code, '[^\x00-\x20]')) FROM v
UNION ALL SELECT 'language_code', count_if(language_code IS NULL OR NOT regexp_matches(language_code, '[^\x00-\x20]')) FROM v
UNION ALL SELECT 'search_word', count_if(search_word IS NULL OR NOT regexp_matches(search_word, '[^\x00-\x20]')) FROM v
UNION ALL SELECT 'duration', count_if(duration IS NULL) FROM v
"""


def distinct_visitors_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct ips, visits and revenue per url with at least 100 visits."""
    v = Tables(spark, data_dir).web_visits
    return (v.groupBy("url")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("ip").alias("ips"),
                 F.sum("ad_revenue").alias("revenue"))
            .where(F.col("visits") >= 100))


DISTINCT_VISITORS_PER_URL_SQL = """
SELECT url, count(*) AS visits, count(DISTINCT ip) AS ips, sum(ad_revenue) AS revenue
FROM web_visits GROUP BY url HAVING count(*) >= 100
"""


def json_post_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts over English JSON posts built from the documents, in post then position order."""
    from quarry.operators import windows as win

    docs = spread(Tables(spark, data_dir).documents.select("doc_id", "text", "lang"))
    posts = docs.select("doc_id", F.to_json(F.struct("text", F.struct("lang").alias("user"))).alias("post"))
    schema = "text string, user struct<lang string>"
    p = posts.select("doc_id", F.from_json("post", schema).alias("j")).where(
        (F.col("j.user.lang") == "en") & F.col("j.text").isNotNull())
    occ = p.select("doc_id", F.posexplode(tx.whitespace_tokens("j.text", lower=True)).alias("position", "word"))
    occ = occ.withColumn("position", F.col("position").cast("int"))
    r = win.running_count_split(occ, ["word"], ["doc_id", "position"], F.floor(F.col("doc_id") / 1024))
    return r.select("doc_id", "position", "word", "count")


JSON_POST_WORD_COUNT_SQL = """
SELECT doc_id, CAST(position AS INTEGER) AS position, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, position ROWS UNBOUNDED PRECEDING) AS count
FROM (SELECT doc_id, generate_subscripts(toks, 1) - 1 AS position, unnest(toks) AS word
      FROM (SELECT doc_id, list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\v\\f\\r]+'), lambda w: w <> '') AS toks
            FROM documents WHERE lang = 'en' AND text IS NOT NULL))
"""

# Words removed from the blocklisted word count.
BLOCKLIST = ["a", "b", "c"]


def blocklist_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of space-separated words without the blocked words (see ``blocked_word_total``)."""
    words = spread(Tables(spark, data_dir).documents.select("text")).select(F.explode(tx.space_tokens("text")).alias("word"))
    return words.where(~F.col("word").isin(*BLOCKLIST)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def blocked_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of dropped blocked-word occurrences."""
    words = Tables(spark, data_dir).documents.select(F.explode(tx.space_tokens("text")).alias("word"))
    return words.agg(F.count_if(F.col("word").isin(*BLOCKLIST)).alias("dropped"))


BLOCKLIST_WORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
WHERE word <> '' AND word NOT IN ('a', 'b', 'c') GROUP BY word
"""


def stream_grep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows containing 'the' per source over the union of document and conversation texts."""
    t = Tables(spark, data_dir)
    u = (t.documents.select(F.lit("documents").alias("source"), "text")
         .unionByName(t.conversations.select(F.lit("conversations").alias("source"), "text")))
    return grep_counts(u, "the", ["documents", "conversations"])


def grep_counts(texts: DataFrame, needle: str, sources: list[str]) -> DataFrame:
    """Per source, the rows whose text contains ``needle``; listed sources appear even with 0."""
    counts = texts.groupBy("source").agg(F.count_if(F.col("text").contains(needle)).alias("records"))
    names = texts.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    return names.join(counts, "source", "left").select("source", F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))


STREAM_GREP_SQL = """
SELECT s.source, coalesce(c.records, 0) AS records
FROM (VALUES ('documents'), ('conversations')) s(source) LEFT JOIN (
  SELECT 'documents' AS source, count_if(contains(text, 'the')) AS records FROM documents
  UNION ALL SELECT 'conversations', count_if(contains(text, 'the')) FROM conversations) c ON s.source = c.source
"""
