"""Queries that run the corpus operators with production settings on a directory of tables.

Each query takes a session and a directory containing ``documents``, ``labels``, ``benchmark``,
``pages`` or ``conversations`` as ``<name>.parquet``. Where a query can be expressed in DuckDB, the
reference SQL is defined next to the function and the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloop.llm import (
    decontamination,
    packing,
    quality,
    token_files,
    toxicity,
    url_filter,
)
from stockloop.llm.cluster import stored
from stockloop.llm.documents import in_fold
from stockloop.llm.jaccard.join import find_near_duplicates
from stockloop.llm.line_dedup import dedupe_lines
from stockloop.llm.search.bm25 import search
from stockloop.llm.url_filter import ALLOW, BLOCK, Rule
from stockloop.session import scratch_path
from stockloop.sources.tables import read_table, read_tables

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
# Hostname keywords that indicate advertising, adult, gambling, drug and spam sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
QUERY_SAMPLE_INTERVAL = 50
POSITIVE_SCORE = quality.PASS_SCORE


def tokenizer_file(directory: str | None = None) -> str:
    """Return the production tokenizer's path in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], TOKENIZER)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    pages = read_table(spark, sf_dir, "pages")
    pages_with_rules = stored(url_filter.apply_rules(pages, URL_RULES))
    seed_hosts = url_filter.select_seed_hosts(pages_with_rules, BLOCKED_HOST_WORDS)
    reputation = url_filter.compute_host_reputation(
        url_filter.extract_host_links(pages), seed_hosts
    )
    return url_filter.classify_pages(pages_with_rules, reputation)


FITTING_URL_RULES_SQL = """
WITH parsed AS (
    SELECT row_number() OVER () AS n, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(domain, folder) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || folder, length(domain || folder)) AS rule
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
GROUP BY n, page_id, host, path
"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    documents, benchmark = read_tables(spark, sf_dir, "documents", "benchmark")
    return decontamination.compute_benchmark_overlap(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark)),
places AS (
    SELECT n, item_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY n ORDER BY place
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS phrase
    FROM places),
matches AS (
    SELECT d.n, i.item_id, d.place, 13 AS width
    FROM ahead d JOIN ahead i USING (phrase)
    WHERE d.item_id IS NULL AND i.item_id IS NOT NULL AND len(i.phrase) = 13
    UNION ALL
    SELECT d.n, i.item_id, d.place, len(i.phrase)
    FROM ahead d JOIN ahead i USING (word)
    WHERE d.item_id IS NULL AND i.item_id IS NOT NULL AND i.place = 1 AND len(i.phrase) < 13
      AND d.phrase[:len(i.phrase)] = i.phrase),
hits AS (
    SELECT n, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT n, item_id, unnest(range(place, place + width)) AS place FROM matches)
    GROUP BY n)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (n)
WHERE item_id IS NULL
"""


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
places AS (
    SELECT n, len(words) AS length, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts),
shingles AS (
    SELECT DISTINCT n, string_agg(word, ' ') OVER (
               PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places
    QUALIFY place <= greatest(1, length - 4)),
sizes AS (SELECT n, count(*) AS size FROM shingles GROUP BY n),
links AS (
    SELECT a, b
    FROM (SELECT x.n AS a, y.n AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) WHERE x.n <> y.n GROUP BY ALL)
    JOIN sizes s ON s.n = a JOIN sizes t ON t.n = b
    WHERE 100 * shared >= 80 * (s.size + t.size - shared)),
reached(n, id) AS (
    SELECT n, doc_id FROM texts UNION SELECT b, id FROM reached JOIN links ON a = n)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(id) FROM reached WHERE reached.n = texts.n) AS component_id,
       (SELECT count(*) FROM links WHERE a = texts.n) AS n_links
FROM texts LEFT JOIN sizes USING (n)
"""


def most_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for each ``doc_id`` divisible by 50."""
    documents = read_table(spark, sf_dir, "documents")
    query_documents = documents.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0)
    return search(
        documents, query_documents.select(F.col("doc_id").alias("query_id"), "text")
    )


MOST_SIMILAR_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents WHERE doc_id IS NOT NULL),
counts AS (
    SELECT n, doc_id, length, word, count(*) AS tf
    FROM (SELECT n, doc_id, len(words) AS length, unnest(words) AS word FROM texts) GROUP BY ALL),
impacts AS (
    SELECT n, doc_id, word,
           ln(1 + ((SELECT count(*) FROM texts) - df + 0.5) / (df + 0.5)) * tf * 2.2
               / (tf + 1.2 * (0.25 + 0.75 * length / (SELECT avg(len(words)) FROM texts))) AS impact
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM counts)),
scores AS (
    SELECT q.n AS query, q.doc_id AS query_id, d.doc_id, round(sum(d.impact), 6) AS score
    FROM counts q JOIN impacts d USING (word)
    WHERE q.doc_id % 50 = 0
    GROUP BY q.n, q.doc_id, d.n, d.doc_id)
SELECT query_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
QUALIFY rank <= 10
"""


def lines_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus and return each text with its size before and after."""
    documents = read_table(spark, sf_dir, "documents")
    with_sizes = documents.select(
        "doc_id", "text", F.octet_length("text").alias("bytes_before")
    )
    return dedupe_lines(with_sizes).withColumn("bytes_after", F.octet_length("text"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    documents = read_table(spark, sf_dir, "documents")
    return packing.pack_documents(documents, tokenizer_file(), END_ID).select(
        "doc_id", "start", "length", _checksum(), "doc_tokens", "sequence_id", "offset"
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's position and checksum."""
    output_dir = scratch_path(spark, "tokens")
    documents = read_table(spark, sf_dir, "documents")
    token_files.write_token_files(documents, output_dir, tokenizer_file(), END_ID)
    tokenized = token_files.read_token_files(spark, output_dir)
    return tokenized.select("doc_id", "start", "n_tokens", _checksum())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels from training."""
    documents, labels = read_tables(spark, sf_dir, "documents", "labels")
    held_out = in_fold(4, 2)
    model = quality.fit_quality_filter(
        documents, _select_training_labels(labels, "quality", held_out)
    )
    return _select_predictions(model.scores(), held_out)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels from training."""
    documents, labels = read_tables(spark, sf_dir, "documents", "labels")
    held_out = in_fold(3, 1)
    model = toxicity.fit_toxicity(
        documents, _select_training_labels(labels, "toxic", held_out)
    )
    return _select_predictions(toxicity.score_toxicity(documents, model), held_out)


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")


def _select_training_labels(
    labels: DataFrame, label_col: str, held_out: Column
) -> DataFrame:
    return labels.filter(~held_out).select("doc_id", F.col(label_col).alias("label"))


def _select_predictions(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= POSITIVE_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
