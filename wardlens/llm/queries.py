"""Queries that apply the operators to the tables in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text) and ``pages``
(page_id, url). Queries that can be expressed in plain SQL are followed by their DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.decontamination import flag_contaminated
from wardlens.llm.jaccard import link_documents
from wardlens.llm.licenses import scan_licenses
from wardlens.llm.mixing import MixConfig, plan_mix
from wardlens.llm.quality import score_quality
from wardlens.llm.repeats import remove_repeats
from wardlens.llm.rows import read_corpus_table, text_or_empty
from wardlens.llm.sharding import write_shards
from wardlens.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, create_rules_df
from wardlens.sources.scratch import scratch_table_path

DEFAULT_MIX = MixConfig(weights=(5, 2, 1), budget_share=1.0, max_repeats=3)

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a weakly supervised model."""
    return score_quality(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with round-robin source weights of 5, 2 and 1."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), DEFAULT_MIX)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return link_documents(docs, shingle_words=4, threshold=0.85)


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 3, sign(len(words))) + 1)]) AS shingles
    FROM worded
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and summarize the result per document."""
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 16 MiB and read back their shard assignments."""
    path = output_dir or f"{scratch_table_path(spark)}/shards"
    sharded_df = write_shards(read_corpus_table(spark, data_dir, "documents"), path)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return sharded_df.select("doc_id", "shard", n_bytes.alias("n_bytes"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents sharing a word 13-gram with a benchmark item, with up to two substitutions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}
), parsed AS (
    SELECT
        page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.*, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the most restrictive one."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
