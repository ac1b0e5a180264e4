"""Five-stage pipeline that cleans raw documents and encodes them as token IDs.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the
input columns. Null and blank texts pass every filter and produce no token IDs, and empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline import build_session
from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.jaccard_join import drop_near_duplicates
from tallyline.llm.queries import TOXIC_FROM, encoded_documents, toxicity_model
from tallyline.llm.secret_scan import redact_secrets
from tallyline.llm.tasks import get_unused_column_name
from tallyline.llm.toxicity import drop_toxic
from tallyline.sources.order_lines import read_table
from tallyline.storage.scratch import new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, docs, sf_dir), TOXIC_FROM)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    original_col = get_unused_column_name(docs)
    redacted = redact_secrets(docs.withColumn(original_col, F.col("text")))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col("text") != F.col(original_col), length).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and decode it as a round-trip check."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("secrets", without_secrets),
    ("sentencepiece", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new Parquet folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
