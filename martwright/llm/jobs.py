"""Corpus jobs. Each applies one operator to the `documents` table and returns a summary row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    equal_null,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from martwright.llm.additive_model import AdditiveModel
from martwright.llm.bottom_k import SimilarityConfig
from martwright.llm.decontamination import find_contamination
from martwright.llm.execution import join_to_keys, stored
from martwright.llm.labels import held_out, sample_labelled_texts
from martwright.llm.language_id import fit_dictionaries, identify_language
from martwright.llm.license_scan import build_license_index, scan_licenses
from martwright.llm.license_templates import FAMILY_NAMES
from martwright.llm.near_duplicates import group_near_duplicates
from martwright.llm.quality_classifier import fit_quality_model, score_quality
from martwright.llm.quality_rules import apply_quality_rules, fit_log_ratios
from martwright.llm.repeated_passages import remove_repeated_passages
from martwright.llm.token_attribution import attribute_tokens, line_sections
from martwright.llm.tokenization import encode_and_decode, load_vocabulary
from martwright.sources.scratch import release_materialized
from martwright.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents in `data_dir`, excluding the held-out set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(
        sample_labelled_texts(docs, labels.filter(~held_out()), "quality")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be labelled good. Use the `held_out` rows to evaluate generalisation."""
    scored_df = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        train_quality_model(spark, data_dir),
    )
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "weakest_term"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text alone, using dictionaries fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_dictionaries(docs.filter(~held_out())))
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "margin_bytes",
        "lang_accepted",
    )


def tokens_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens, in total and per line."""
    token_counts = attribute_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(spark),
        line_sections(),
    )
    return token_counts.select(
        "doc_id", "n_tokens", "n_crossing", "n_unattributed", "section_tokens"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results per document. The target corpus is all training text labelled good."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    trusted_ids = stored(
        labels.filter(~held_out() & (col("quality") == 1)).select("doc_id").distinct()
    )
    log_ratios = fit_log_ratios(join_to_keys(docs, trusted_ids, "doc_id"), docs)
    release_materialized(trusted_ids)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(docs, log_ratios).select(
        "doc_id", *metric_cols, "base_failed", "kept", "log_ratio"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each document's token ids and decoded text, for comparison with another encoder and the original text."""
    decoded_df = encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary(spark)
    )
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded_df.select("doc_id", "n_tokens", *digests)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words lie in repeated passages, and a digest of the others, joined by spaces."""
    cleaned_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = trim(
        regexp_replace(coalesce("clean_text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag those with the group's representative id.

    All rows with that id are marked `kept`. A null id is kept only if its group has no other ids.
    """
    groups = group_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )
    return groups.withColumn("kept", equal_null("doc_id", "component_id"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions. The base columns count only the four major license family names."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index = build_license_index(docs)
    family_template_ids = [index.templates.index(name) for name in FAMILY_NAMES]
    base_matches = F.filter(
        "license_matches", lambda match: match["template"].isin(family_template_ids)
    )
    return scan_licenses(docs, index).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _join_with_commas(sort_array(array_distinct(base_matches["label"]))).alias(
            "base_labels"
        ),
        _join_with_commas("license_labels").alias("labels"),
        "score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, with a digest of the matched item ids."""
    hits_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    item_columns = size("item_ids").cast("long").alias("n_items"), sha2(
        _join_with_commas("item_ids"), 256
    ).alias("items_sha256")
    return hits_df.select("doc_id", "n_words", "n_hit", *item_columns, "contaminated")


def _join_with_commas(values: Column | str) -> Column:
    return array_join(values, ",")
