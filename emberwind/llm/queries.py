"""Queries that run each operator on its input table, called as `query(spark, data_dir)`."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberwind.llm import warc
from emberwind.llm.archive import ContentArchive, build_page_index
from emberwind.llm.chat import format_conversations
from emberwind.llm.context_mixing import ContextMixer, score_columns
from emberwind.llm.decontamination import find_leaks
from emberwind.llm.divergence import DivergenceAudit
from emberwind.llm.jaccard import JaccardJoin
from emberwind.llm.line_dedup import LineDedup
from emberwind.llm.main_text import extract_main_text
from emberwind.llm.packing import pack_pieces
from emberwind.llm.pseudonyms import Pseudonymizer
from emberwind.llm.quality import QualityRules
from emberwind.llm.repeats import RepeatRemoval
from emberwind.llm.resampling import ImportanceResampler
from emberwind.llm.texts import to_utf8_bytes
from emberwind.llm.tokens import default_tokenizer_file, tokenize_and_chunk
from emberwind.llm.unigram import compute_unigram_scores
from emberwind.storage.scratch import create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.emberwind.pseudonymSecret"
# For demos only: this secret is public, so anyone can reverse pseudonyms generated with it.
EXAMPLE_SECRET = "emberwind-example"

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS (
    SELECT row_id, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
    FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), frequent AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed
    WHERE length(line_key) >= 40
    GROUP BY line_key
    HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT keyed.*, coalesce(keeper != doc_id, false) AS dropped
    FROM keyed LEFT JOIN frequent USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY row_id, doc_id
"""

SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row_id, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), counts AS (
    SELECT lang, source, term, count(*) AS n, count(DISTINCT row_id) AS holders
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM docs)
    GROUP BY ALL
), kept AS (
    SELECT lang, term, sum(n) AS lang_n FROM counts GROUP BY ALL HAVING sum(holders) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (coalesce(n, 0) + 5)::HUGEINT // sum(coalesce(n, 0) + 5) OVER own AS p,
           1 + 1000000000 * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
         LEFT JOIN distances USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND row_number() OVER copies > 1 AS is_revisit,
           first(page_id) OVER copies AS response
    FROM payloads
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, response, NULL) AS refers_to
FROM judged
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<name>.parquet` from the input directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    docs_df = read_table(spark, data_dir)
    benchmark_df = read_table(spark, data_dir, "benchmark")
    max_overlap = F.array_max("leaks.overlap")
    closest_match = F.get(
        F.filter("leaks", lambda leak: leak["overlap"] == max_overlap), 0
    )
    return find_leaks(docs_df, benchmark_df).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        *(
            closest_match[name].alias(name)
            for name in ("item_id", "cosine", "overlap", "has_answer")
        ),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs_df = read_table(spark, data_dir).select("doc_id", "text")
    return pack_pieces(
        tokenize_and_chunk(docs_df, default_tokenizer_file(), with_ids=False)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a unigram model and a context-mixing model.

    Both models are trained on an 80% split of the documents, which includes rows with a null id.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    held_out = fold.eqNullSafe(1).alias("held_out")
    docs_df = read_table(spark, data_dir).select("doc_id", "text", held_out)
    train_df = docs_df.filter("NOT held_out")
    # Adding both models' scores as plain columns computes them in one pass and one Python process.
    bits_df = ContextMixer.fit(train_df).with_bits(docs_df)
    scored_df = compute_unigram_scores(
        bits_df.withColumn("n_bytes", F.octet_length("text")), train_df
    )
    return scored_df.withColumns(score_columns(F.col("bits"), F.col("n_bytes"))).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, filter result and outlier signals."""
    docs_df = read_table(spark, data_dir).select("doc_id", "text", "lang", "source")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    outliers = F.array_join("outliers", ",").alias("outliers")
    return (
        QualityRules()
        .assess(docs_df)
        .select("doc_id", *count_cols, "base_failed", "kept", outliers)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200 bytes or more; return per-document counts and a digest of the rest."""
    n_bytes = F.octet_length(to_utf8_bytes()).cast("long")
    return (
        RepeatRemoval()
        .apply(read_table(spark, data_dir))
        .select(
            "doc_id",
            n_bytes.alias("n_bytes"),
            (n_bytes - F.octet_length("kept")).alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines; return per-document line counts and a digest of the rest."""
    deduplicated_df = LineDedup().apply(read_table(spark, data_dir))
    digest = F.sha2(to_utf8_bytes(), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest id."""
    clustered_df = JaccardJoin().classify(read_table(spark, data_dir))
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as ChatML with valid roles, and report the repairs applied."""
    rendered_df = format_conversations(read_table(spark, data_dir, "conversations"))
    serialized_columns = {
        "roles": F.array_join("roles", ","),
        "assistant_spans": F.to_json("assistant_spans"),
    }
    return rendered_df.withColumns(serialized_columns)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text, using the secret configured in `SECRET_SETTING`."""
    pseudonymizer = Pseudonymizer(spark.conf.get(SECRET_SETTING, EXAMPLE_SECRET))
    if pseudonymizer.secret == EXAMPLE_SECRET:
        log.warning("anyone can reverse these pseudonyms; set %s", SECRET_SETTING)
    return pseudonymizer.apply(read_table(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("pseudonyms").cast("long").alias("n_replaced"),
        F.array_join("pseudonyms.kind", ",").alias("kinds"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise term-distribution distances and each source's most distinctive terms."""
    return DivergenceAudit().report(read_table(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pages to a content-addressed archive and read their records back from its WARC export."""
    export_dir = create_scratch_folder(spark).path
    with scratch_scope():
        archive = ContentArchive(spark, create_scratch_folder(spark).path)
        archive.add_pages(read_table(spark, data_dir, "pages"))
        archive.export(export_dir)
    return build_page_index(warc.read_warc_files(spark, export_dir))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled."""
    docs_df = read_table(spark, data_dir).select("doc_id", "text")
    target_df = read_table(spark, data_dir, "benchmark")
    weighted_df = ImportanceResampler().apply(docs_df, target_df, with_text=False)
    return weighted_df.select("doc_id", "n_features", "weight", "score", "rank")
