"""From raw documents to token ids, in five stages.

A corpus directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage takes
a SparkSession, the previous stage's output and that directory. All but the last preserve their input
columns, including any extra ones. Every stage accepts an empty DataFrame and processes full texts
without truncation.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally import session_builder
from wavetally.frames import unique_column_name
from wavetally.llm.batches import limit_arrow_batch_size
from wavetally.llm.columns import text_or_empty
from wavetally.llm.decontamination import drop_contaminated
from wavetally.llm.queries import (
    read_table,
    load_standard_tokenizer,
    read_training_labels,
)
from wavetally.llm.simhash import drop_near_duplicates
from wavetally.llm.storage import RollingCheckpoint, write_and_read
from wavetally.llm.suffixes import remove_repeats
from wavetally.llm.tokenizer import encode_and_decode
from wavetally.llm.toxicity import drop_toxic, fit_toxicity
from wavetally.sources.scratch import create_process_scratch_folder


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and drop those it flags as toxic.

    Rows with null text are kept. Duplicate rows and rows with a null id are each classified by their text.
    """
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first row of each cluster of exact or near duplicates.

    All texts with no words form one cluster. Null ids sort last within a cluster.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and recompute ``n_chars``.

    Documents whose text is entirely removed are dropped; texts that were already null or empty are kept.
    Rows with a null id are unchanged, and duplicate rows are not deduplicated against each other.
    """
    limit_arrow_batch_size(spark)
    deduplicated = remove_repeats(docs, min_bytes=50)
    if "n_chars" not in docs.columns:
        return deduplicated
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Rows with null text are kept. Duplicate rows and rows with a null id are each checked by their text.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``decodes_exactly`` (whether the text round-trips).

    Existing columns with these names are overwritten. Null text yields no tokens. All rows are kept,
    including duplicates.
    """
    limit_arrow_batch_size(spark)
    temp_col = unique_column_name("coded", docs)
    ids = F.col(temp_col).ids
    decoded = F.col(temp_col).decoded
    token_columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "decodes_exactly": decoded == text_or_empty(),
    }
    return (
        docs.withColumn(
            temp_col, encode_and_decode(F.col("text"), load_standard_tokenizer())
        )
        .withColumns(token_columns)
        .drop(temp_col)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final DataFrame.

    Each stage is checkpointed as Parquet in the shared directory, and its checkpoint is deleted once the
    next stage completes. The result is written to the new directory ``output_dir`` or, by default, to a
    scratch directory that is kept until the process exits.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, final_stage) = STAGES
    with RollingCheckpoint() as checkpoint:
        for _, stage in filters:
            docs = checkpoint.advance(stage(spark, docs, sf_dir))
        return write_and_read(
            final_stage(spark, docs, sf_dir),
            output_dir or f"{create_process_scratch_folder(spark)}/tokens",
        )


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(session_builder("corpus-pipeline").getOrCreate(), args.corpus, args.output)


if __name__ == "__main__":
    main()
