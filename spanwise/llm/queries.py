"""Queries that run the corpus operators on the ``documents``, ``labels`` and ``embeddings`` tables.

Training excludes the 25% holdout set selected by ``is_held_out``, so each result also shows how
well its model performs on unseen text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    regexp_count,
    sha2,
    size,
    transform,
)

from spanwise.llm.bpe import decode_tokens, encode_texts
from spanwise.llm.embedding_dedup import find_similar_vectors
from spanwise.llm.exact_dedup import find_exact_duplicates
from spanwise.llm.frames import is_held_out, text_or_empty
from spanwise.llm.language import fit_language_model, identify_language
from spanwise.llm.line_dedup import deduplicate_lines
from spanwise.llm.packing import pack_sequences
from spanwise.llm.quality import fit_quality_model, score_quality
from spanwise.llm.secrets import PATTERNS, RANDOM_KIND, fit_thresholds, scan_secrets
from spanwise.llm.simhash import find_near_duplicates
from spanwise.llm.toxicity import fit_lexicon, score_toxicity

MIN_QUALITY_SCORE = 0.7
MIN_TOXICITY_SCORE = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of pattern-matched spans."""
    docs = _read_table(spark, data_dir, "documents")

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return scan_secrets(docs, fit_thresholds(docs)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
        size(filter_by_kind(RANDOM_KIND)).cast("long").alias("n_random"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in packed training sequences of 512 to 8,192 words."""
    return pack_words(_read_table(spark, data_dir, "documents"))


def pack_words(docs: DataFrame) -> DataFrame:
    """Run ``pack_sequences`` with whitespace-separated words as tokens."""
    word_count = regexp_count(text_or_empty("text"), lit(r"\S+"))
    return pack_sequences(docs.select("doc_id", word_count.alias("n_tokens")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(_read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group."""
    return find_exact_duplicates(_read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_DOCUMENTS_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM digests WINDOW copies AS (PARTITION BY text_sha256)
"""


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of any earlier line from each document."""
    return deduplicate_lines(_read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets ``MIN_QUALITY_SCORE``."""
    docs = _read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, _read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(docs, model).select(_prediction_columns(MIN_QUALITY_SCORE))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98 and flag the one to keep per group."""
    return find_similar_vectors(_read_table(spark, data_dir, "embeddings"))


NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x != 0 FOR x IN embedding])),
links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    encoded = encode_texts(_read_table(spark, data_dir, "documents"), tokenizer_path)
    return decode_tokens(encoded, tokenizer_path).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and number of toxic clauses."""
    docs = _read_table(spark, data_dir, "documents")
    lexicon = fit_lexicon(
        docs, _read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_toxicity(docs, lexicon).select(
        *_prediction_columns(MIN_TOXICITY_SCORE), size("clauses").alias("n_clauses")
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return [col("doc_id"), is_held_out().alias("held_out"), col("score"), predicted]


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
