"""Turn raw documents into training batches: toxicity filtering, deduplication, PII redaction and sequence packing.

Each stage consumes the full output of the previous one, and all but the last preserve the input columns, including any
extra ones. Null text is treated as empty, documents are processed in full, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.exact_dedup import drop_exact_duplicates
from ledgerflow.llm.packing import tokenize_documents, build_padded_sequences
from ledgerflow.llm.pii import PiiDetector
from ledgerflow.llm.queries import read_table, train_toxicity_filter
from ledgerflow.llm.simhash import drop_near_duplicates
from ledgerflow.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scoring at or above their language's toxicity threshold, or the default if the language is null.

    The classifier is trained on the labelled documents in ``sf_dir``. Document ids do not affect predictions.
    """
    return train_toxicity_filter(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep a single row with the largest id, even if that row is repeated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and adjust ``n_chars`` by the change in text length. All rows are kept, and nulls stay null."""
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(
            F.length("text") - F.length("document.text"), F.lit(0)
        )
        document = document.withField(
            "n_chars", F.col("document.n_chars") + length_delta
        )
    return (
        PiiDetector.fit(nested_df)
        .redact(nested_df)
        .select(document.alias("document"))
        .select("document.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its bucket, batch and padded token ids.

    Every document produces at least one sequence, because it always has an end token.
    """
    return build_padded_sequences(tokenize_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
