"""Predefined reports that run each operator with its standard settings on the full tables of a corpus folder.

Large outputs, such as token ids and deduplicated text, are summarised by size and SHA-256 digest so
that runs are easy to compare. ``sql/`` contains DuckDB versions of some of the reports.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.batches import limit_arrow_batch_size
from wavetally.llm.chat import ChatTemplate, expand_by_size
from wavetally.llm.columns import text_or_empty, with_struct_fields
from wavetally.llm.decontamination import mark_contamination
from wavetally.llm.digests import digest_id_lists
from wavetally.llm.html import extract_text
from wavetally.llm.jaccard import group_similar
from wavetally.llm.quality import apply_quality_rules, add_quality_metrics
from wavetally.llm.sharding import assign_shards
from wavetally.llm.simhash import group_near_duplicates
from wavetally.llm.suffixes import kept_bytes, mark_repeats
from wavetally.llm.tokenizer import PieceModel, encode_and_decode
from wavetally.llm.toxicity import fit_toxicity, score_toxicity
from wavetally.llm.trie import build_prefix_trie
from wavetally.llm.url_filters import (
    ALLOW,
    BLOCK,
    UNWANTED_PATTERNS,
    apply_url_rules,
    build_url_rules,
)
from wavetally.llm.whitening import (
    exact_deviation,
    fit_whitening,
    identity_error,
    whiten,
)
from wavetally.sources.scratch import pin

SQL_FOLDER = Path(__file__).parent / "sql"

TOKENIZER_FILE = "piece_bpe_32k.model"
N_SHARDS = 8
N_FOLDS = 5
N_COMPONENTS = 8
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_standard_tokenizer(folder: str | None = None) -> PieceModel:
    """Load the standard tokenizer from ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return PieceModel.load(Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)


def is_held_out() -> Column:
    """Return whether a document is in the held-out test fold (one of five)."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").where(~is_held_out())


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""

    def summarise_items(item_ids: Column) -> dict[str, Column]:
        ids_csv = F.array_join(F.sort_array(item_ids.cast("array<string>")), ",")
        return {
            "n_items": F.size(item_ids).cast("long"),
            "items_sha256": _sha256(ids_csv),
        }

    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    marked_df = mark_contamination(documents, benchmark, describe_items=summarise_items)
    return marked_df.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    limit_arrow_batch_size(spark)
    round_trip = encode_and_decode(F.col("text"), load_standard_tokenizer())
    documents = read_table(spark, folder, "documents").select(
        "doc_id", round_trip.alias("coded")
    )
    return documents.withColumn("listed", F.to_json("coded.ids").cast("binary")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _sha256(F.substring("listed", 2, F.length("listed") - 2)).alias("ids_sha256"),
        _sha256(F.col("coded.decoded")).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the ``held_out`` labels."""
    limit_arrow_batch_size(spark)
    documents = read_table(spark, folder, "documents")
    scored_df = score_toxicity(
        documents.select("doc_id", "text"),
        fit_toxicity(documents, read_training_labels(spark, folder)),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each page is allowed by the site rules, falling back to the blocklist patterns."""
    rules = build_url_rules(spark, SITE_RULES, dict.fromkeys(UNWANTED_PATTERNS, BLOCK))
    verdicts = apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash and its connected component at a maximum Hamming distance of 3."""
    limit_arrow_batch_size(spark)
    groups = group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that occur in an earlier document."""
    limit_arrow_batch_size(spark)
    marked_df = mark_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    spans = F.col("repeated_spans")
    return marked_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        _sha256(kept_bytes(F.col("text"), spans)).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's quality metrics, and whether it passes the base rules and its source is accepted."""
    limit_arrow_batch_size(spark)
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    return apply_quality_rules(
        pin(add_quality_metrics(documents).drop("text")), F.col("source")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host_failure_rate"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one.

    The ``law`` column names this balance guarantee. Assignment depends on shard loads as well as keys, so
    the key alone does not determine a row's shard after one more is added, and ``grown_shard`` is null.
    """
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(pin(sizes_df), N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    limit_arrow_batch_size(spark)
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def find_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's 3-word shingle count and its connected component at a Jaccard threshold of 0.9."""
    limit_arrow_batch_size(spark)
    return group_similar(read_table(spark, folder, "documents"))


def build_whitening_report(vectors: DataFrame) -> DataFrame:
    """Report the ``whitened`` value and fit statistics for each valid ``embedding`` and each of eight components.

    Other columns of ``vectors`` are repeated for every component.
    """
    limit_arrow_batch_size(vectors.sparkSession)
    model = fit_whitening(vectors, N_COMPONENTS)
    whitened_df = whiten(vectors, model)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")

    def build_component(value: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("component"),
            value.alias("whitened"),
            explained[index].alias("explained"),
        )

    fit_stats = {
        "n": F.lit(model.n).cast("long"),
        "identity_error": F.lit(identity_error(whitened_df)),
    }
    return (
        with_struct_fields(
            whitened_df, F.explode(F.transform("whitened", build_component))
        )
        .withColumns(fit_stats)
        .drop("embedding")
    )


def build_quantised_whitening_report(vectors: DataFrame) -> DataFrame:
    """The ``whitening_report`` on vectors of whole numbers (vec_id, embedding), with each one's exact deviation."""
    columns = (
        "vec_id",
        "component",
        "n",
        "deviation",
        "whitened",
        "explained",
        "identity_error",
    )
    return build_whitening_report(exact_deviation(vectors)).select(*columns)


def find_shared_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes with a digest of the conversation ids ending at each. Bytes count as tokens."""
    limit_arrow_batch_size(turns.sparkSession)
    trie = build_prefix_trie(turns, conv_ids)
    digests = digest_id_lists(trie.ends, ["conv_id", "depth"], "member_id")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("sha256", _sha256(F.lit(""))).alias("ends_sha256"),
    )


def run_chat_round_trip(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples, then parse each conversation's turns and trainable text back out."""
    template = ChatTemplate()
    grouped_df, distributed_df = expand_by_size(turns, template, keep_unanswered=True)
    return _decode_examples(grouped_df, template).unionByName(
        _decode_examples(distributed_df, template)
    )


def _decode_examples(examples: DataFrame, template: ChatTemplate) -> DataFrame:
    parsed_df = examples.withColumn(
        "turns", F.when(F.col("is_whole"), template.parse(F.col("text")))
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    decoded_df = parsed_df.select(
        "conv_id",
        F.array_size("turns").alias("n_read"),
        _sha256(F.array_join(lines, "")).alias("turns_sha256"),
        F.struct("n_turns", template.reply().alias("text")).alias("reply"),
        F.length("text").alias("n_chars"),
    )
    loss_text = F.array_join(F.array_sort(F.collect_list("reply"))["text"], "")
    return decoded_df.groupBy("conv_id").agg(
        F.max("n_read").cast("long").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        F.sum("n_chars").alias("formatted_chars"),
    )
