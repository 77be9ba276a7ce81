"""Convert raw documents to training tokens in five stages, each processing the full output of the previous one.

Every stage takes a session, the input documents and the corpus directory. All but the last preserve the input
columns. Stages accept nulls in any column, empty or very long texts, and duplicate rows; empty input produces
empty output. Extra columns pass through unchanged, regardless of their names.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.execution import materialize_and_clean_up
from martwright.llm.jobs import train_quality_model, read_corpus_table
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.quality_classifier import score_quality
from martwright.llm.repeated_passages import remove_repeated_passages
from martwright.llm.stage_store import StageStore
from martwright.llm.tokenization import encode_texts, load_vocabulary
from martwright.session import build_session
from martwright.sources.scratch import release_materialized
from martwright.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Null text is scored as empty."""
    scored = score_quality(
        docs.select(struct("*").alias("row"), "text"),
        train_quality_model(spark, sf_dir),
    )
    return scored.filter("predicted = 1").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster.

    Documents are linked at 80% similarity of five-word shingles. Those with no words never match and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words and update `n_chars`.

    Documents with every word removed are dropped. Those with none removed are unchanged, even if null or empty.
    """
    cleaned = remove_repeated_passages(
        docs.select(
            "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
        )
    )
    row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        n_chars = length("clean_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("n_removed") > 0, n_chars).otherwise(col("row.n_chars"))
        )
    return (
        cleaned.filter("n_removed = 0 OR n_removed < n_words")
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `token_ids` and `n_tokens` columns. Null text produces no tokens.

    Each document is verified with a round trip: its token ids must decode to the original text.
    """
    return encode_texts(docs, load_vocabulary(spark), verify=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("decontamination", drop_benchmark_text),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, target: str
) -> dict[str, DataFrame]:
    """Like `run`, but checkpoint each stage by name under `target` and return all stage results.

    Stages already checkpointed by a previous run are not recomputed.
    """
    store = StageStore(
        spark,
        target,
        [table_path(sf_dir, name) for name in ("documents", "labels", "benchmark")],
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, stage in STAGES:
        docs = results[name] = store.result(name, partial(stage, spark, docs, sf_dir))
    return results


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into training tokens, and count what each stage keeps."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages' results; give it again to resume",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for name, docs in run_with_checkpoints(spark, args.data, args.output).items():
        print(f"{name:20}{docs.count():>16,} documents")


if __name__ == "__main__":
    main()
