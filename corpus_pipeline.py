"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every
stage except the last preserves its input columns, including any extra ones. Empty input produces
empty output at every stage.

    python corpus_pipeline.py /data/tables /data/corpus
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, when

from tidemark.functions.columns import only
from tidemark.llm import language_id, near_duplicates, packing, resuming, secret_scan
from tidemark.llm.frames import unique_column_name
from tidemark.llm.queries import BYTE_TOKENIZER, read_documents
from tidemark.llm.tokenizing import vocabulary_path
from tidemark.operators.unions import union_all
from tidemark.session import create_session
from tidemark.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, keep_share: float = 0.998
) -> DataFrame:
    """Train a language ID model on the corpus labels and drop texts mostly in no known language.

    The threshold is calibrated to retain `keep_share` of held-out labelled texts, excluding noise.
    Texts that are null, empty or contain no letters are dropped. A null or incorrect `lang`, or
    ambiguity between two languages, does not cause a row to be dropped. Duplicate rows are either
    all kept or all dropped.
    """
    model = language_id.train_language_model(docs, keep_share=keep_share)
    return docs.filter(language_id.is_known_language("text", model))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Documents are linked at a Jaccard similarity of at least 0.8 on five-word shingles. Rows that
    share an ID are deduplicated to one. Texts with no words and rows with a null ID are all kept.
    """
    return near_duplicates.keep_one_of_each(
        docs, near_duplicates.near_duplicate_components(docs)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for modified texts, if that column exists.

    No rows are dropped. Rows without secrets, including null or empty texts, are left unchanged.
    """
    redacted_col = unique_column_name(docs, "masked")
    df = docs.withColumn(
        redacted_col, secret_scan.redacted("text", secret_scan.fit_thresholds(docs))
    )
    for name in only(docs.columns, ["n_chars"]):
        new_length = when(col(redacted_col) != col("text"), length(redacted_col))
        df = df.withColumn(
            name, coalesce(new_length.cast(docs.schema[name].dataType), name)
        )
    return df.withColumn("text", col(redacted_col)).drop(redacted_col)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 1,024 tokens.

    Returns one row per document chunk, with its token IDs and its position in the sequence. Every
    input row is packed; a null or empty text is encoded as just the end-of-text token.
    """
    sequences = packing.pack_sequences(docs, vocabulary_path(BYTE_TOKENIZER), end_id=0)
    return packing.unpack_pieces(sequences)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> dict[str, DataFrame]:
    """Run all stages and return their outputs by name, each materialized as Parquet in `folder`.

    The `dropped` entry holds the `doc_id` of every dropped row and the `stage` that dropped it.
    Stages completed by a previous run in the same folder are skipped. Raises an error if the
    `documents` source files have changed since that run.
    """
    docs, results = read_documents(spark, sf_dir), {}
    resuming.record_or_verify_source(spark, folder, f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = results[name] = resuming.load_or_compute(
            spark, f"{folder}/{name}", compute
        )
    stage_inputs = [read_documents(spark, sf_dir), *results.values()][:-1]
    compute_dropped = partial(_get_dropped_rows, stage_inputs, list(results))
    return results | {
        "dropped": resuming.load_or_compute(spark, f"{folder}/dropped", compute_dropped)
    }


def _get_dropped_rows(kept: list[DataFrame], stages: list[str]) -> DataFrame:
    id_dfs = [df.select("doc_id") for df in kept]
    steps = zip(id_dfs, id_dfs[1:], stages)
    return union_all(
        [
            before.exceptAll(after).withColumn("stage", lit(stage))
            for before, after, stage in steps
        ]
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents` in a scratch directory and return the last stage's output."""
    last_stage, _ = STAGES[-1]
    return run_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))[last_stage]


def main(argv: Sequence[str] | None = None) -> None:
    """Call `run_pipeline` from the command line and print the row count of each output."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="where the stages' results go; name it again to resume"
    )
    args = parser.parse_args(argv)
    for name, df in run_pipeline(create_session(), args.tables, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
