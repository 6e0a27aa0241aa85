"""Predefined jobs that run the corpus operators on a data directory and return compact, auditable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.chunked_bpe import encode_documents
from ledgerflow.llm.credentials import find_secrets
from ledgerflow.llm.exact_dedup import find_exact_duplicates
from ledgerflow.llm.packing import tokenize_documents, build_padded_sequences
from ledgerflow.llm.pii import PiiDetector
from ledgerflow.llm.quality import evaluate_quality
from ledgerflow.llm.simhash import find_near_duplicates
from ledgerflow.llm.spans import format_spans
from ledgerflow.llm.token_files import read_token_files, write_token_files
from ledgerflow.llm.toxicity import ToxicityFilter
from ledgerflow.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ledgerflow.runtime import new_scratch_path, create_local_df
from ledgerflow.sources.tables import export_path

URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(export_path(data_dir, name))


def held_out() -> Column:
    """Flag the 20% of document ids that are excluded from training and reserved for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_filter(spark: SparkSession, data_dir: str) -> ToxicityFilter:
    """Train a toxicity filter on the documents in ``data_dir``, excluding held-out labels."""
    return ToxicityFilter.fit(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out()),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction at 0.5, and rejection flag at its language's threshold."""
    scored_df = train_toxicity_filter(spark, data_dir).score(
        read_table(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in URL_RULES, and whether it is allowed."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules_df)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of ``strong`` secrets, plus all spans, including linked weak matches."""
    findings_df = find_secrets(read_table(spark, data_dir))
    return _build_span_report(
        findings_df,
        F.filter("spans", lambda span: span.strong),
        ["assign", "access", "hex"],
    )


def packed_batches(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return every document's sequences with their length bucket, batch position and padded token ids."""
    return build_padded_sequences(
        tokenize_documents(read_table(spark, data_dir), tokenizer_path)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and reused byte count."""
    return encode_documents(
        read_table(spark, data_dir), tokenizer_path, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "shared_bytes",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and the size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir)).drop("locator")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity, and whether it passes the quality filters."""
    return evaluate_quality(read_table(spark, data_dir))


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's position, length and checksum."""
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir), output_dir, tokenizer_path)
    return read_token_files(spark, output_dir, with_ids=False)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of ``certain`` PII, plus all spans, including classifier detections."""
    docs = read_table(spark, data_dir)
    findings_df = PiiDetector.fit(docs).find(docs)
    return _build_span_report(
        findings_df,
        F.filter("spans", lambda span: span.certain),
        ["email", "ip", "card", "phone"],
    )


JOBS = (
    toxicity_scores,
    url_verdicts,
    secret_findings,
    packed_batches,
    near_duplicate_groups,
    bpe_round_trip,
    exact_duplicate_groups,
    quality_verdicts,
    token_file_round_trip,
    personal_data_findings,
)


def _build_span_report(
    findings_df: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return findings_df.select(
        "doc_id",
        *map(count_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
