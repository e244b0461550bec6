"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the output of the previous one, with at least the columns ``doc_id``, ``text`` and
``lang``. All stages but the last preserve the input schema, including extra columns of any name.
Every stage accepts an empty table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from spanwise.llm.exact_dedup import drop_exact_duplicates
from spanwise.llm.frames import is_held_out, unique_column_name
from spanwise.llm.language import fit_language_model, identify_language
from spanwise.llm.queries import pack_words
from spanwise.llm.secrets import fit_thresholds, redact_secrets
from spanwise.llm.simhash import drop_near_duplicates
from spanwise.plans.scratch import scratch_scope, store, new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5
MIN_LANGUAGE_FIT = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently assigned to a language labeled in the corpus.

    A document is kept if one language is more likely than all others combined and its n-grams fit
    that language. This filters out other scripts, random letters, null texts and texts without
    letters. A null ``lang`` is filled with the prediction. If there are no ``lang`` labels to train
    on, only texts without letters are dropped. Long texts are not truncated, and duplicate rows are
    kept or dropped together.
    """
    model = fit_language_model(docs.filter(~is_held_out()))
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    temp_cols = pred_col, score_col, fit_col = [
        unique_column_name(docs, name) for name in ("pred", "score", "fit")
    ]
    scored_df = identify_language(docs, model, "text", *temp_cols)
    identified_df = scored_df.filter(
        (col(score_col) >= MIN_LANGUAGE_SCORE) & (col(fit_col) >= MIN_LANGUAGE_FIT)
    )
    predicted_lang = col(pred_col).cast(docs.schema["lang"].dataType)
    return identified_df.withColumn("lang", coalesce("lang", predicted_lang)).drop(
        *temp_cols
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the smallest id.

    Null texts are treated as empty, and null ids sort last. Duplicate rows are reduced to one, and
    long texts are compared in full.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts linked by a SimHash distance of at most 2 and keep each cluster's smallest id.

    Null and blank texts form one cluster, and null ids sort last. Duplicate rows are reduced to
    one. Long texts are hashed in full, using about 9 bytes of memory per character.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets, merging overlapping matches, and update ``n_chars``.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are
    scanned in full.
    """
    redacted_df = redact_secrets(docs, fit_thresholds(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bin-pack the documents into sequences of 512 to 8,192 words.

    Lengths are in whitespace-separated words, not model tokens (two or more per word). Long texts
    are split into chunks, and a null or blank text produces a row with no bin. Chunks of equal
    length are placed in id order, and duplicate rows are packed separately.
    """
    return pack_words(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing result.

    Each stage's output is written as Parquet to a new directory under ``spark.checkpoint.dir`` and
    read back by the next stage. A stage's intermediate data is deleted as soon as it finishes.
    """
    work_dir = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with scratch_scope():
            docs = store(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
