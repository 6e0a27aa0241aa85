"""Streaming exact deduplication with state that never expires.

For each digest, Spark's RocksDB state store keeps the id and locator of the first document seen. Texts stay in the
source files. When a digest recurs, both texts are fetched by locator and compared in full, so a hash collision never
produces a false duplicate. The state is a streaming aggregation, so duplicates are partially aggregated in each task
before the shuffle.
"""

from math import ceil
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import (
    ROW_LOCATOR_TYPE,
    StoredRows,
    ascii_lower,
    broadcast_if_small,
    get_row_locator,
    salted_left_join,
    empty_if_null,
)
from ledgerflow.runtime import materialize, new_scratch_path, union_all
from ledgerflow.sources.folders import Folder
from ledgerflow.streaming.increments import start

# Approximate number of duplicates compared against the original text per salt bucket.
_COPIES_PER_SALT = 100


class StreamingDeduplicator:
    """Incrementally deduplicates the Parquet files under ``source``, persisting state and results in ``state_dir``.

    Texts of any length are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The
    source is a file or directory, optionally partitioned by columns other than ``doc_id`` and ``text``. Source files
    must not be moved or modified. Setting ``digest_bytes`` below the 32 bytes of SHA-256 shrinks the state without
    affecting results. Both ``digest_bytes`` and ``state_partitions`` are fixed by the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        id_type: str = "bigint",
        digest_bytes: int = 32,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.source = source
        self.folder = Folder(spark, state_dir)
        self.digest_bytes = digest_bytes
        self.state_partitions = state_partitions
        self._log = self.folder / "arrivals"
        self._documents = f"doc_id {id_type}, text string"
        self._arrivals = f"doc_id {id_type}, locator {ROW_LOCATOR_TYPE}, sha256 binary"
        self._sightings = (
            f"{self._arrivals}, first_id {id_type}, repeated boolean, variant string"
        )

    def catch_up(self, increments: int = 1) -> None:
        """Process new files in at most ``increments`` micro-batches, resuming from the last checkpoint."""
        self._log_arrivals()
        num_log_files = sum(name.startswith("part-") for name in self._log.names())
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", ceil(num_log_files / increments) or 1
        )
        arrivals_df = reader.schema(self._arrivals).parquet(self._log.path)
        stream_df = arrivals_df.withColumn(
            "digest", F.substring("sha256", 1, self.digest_bytes)
        )

        # Order by batch timestamp first, so that a later micro-batch never replaces a digest's first document.
        timestamped_df = stream_df.withColumn(
            "arrival", F.struct(F.current_timestamp().alias("at"), "doc_id", "locator")
        )
        state_df = timestamped_df.groupBy("digest").agg(
            F.min("arrival").alias("first"), F.count("*").alias("seen")
        )
        checkpoint_path = f"{self.folder.path}/checkpoints/state"
        combined_df = union_all([stream_df, state_df])
        query = start(
            combined_df,
            self._record,
            checkpoint_path,
            "update",
            None,
            self.state_partitions,
            close_stores=True,
        )
        query.awaitTermination()

    def sightings(self) -> DataFrame:
        """Return every processed document with its ``increment`` and whether it ``repeated`` the text of ``first_id``.

        ``first_id`` is the digest's stable identifier. On a hash collision, ``variant`` holds the normalized text.
        """
        return self.spark.read.schema(f"{self._sightings}, increment bigint").parquet(
            (self.folder / "sightings").path
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``locator`` per processed row.

        Exactly one row per duplicate group is kept: the largest id (nulls lowest), with ties going to the last locator.
        """
        variant = F.coalesce(F.concat(F.lit("+"), "variant"), F.lit("")).alias(
            "variant"
        )
        docs = self.sightings().select("doc_id", "locator", "sha256", variant)
        groups_df = docs.groupBy("sha256", "variant").agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"),
            F.count("*").alias("copies"),
        )
        joined_df = salted_left_join(
            docs, groups_df.filter("copies > 1"), ["sha256", "variant"]
        )
        return joined_df.select(
            "doc_id",
            F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
            F.coalesce("copies", F.lit(1)).alias("group_size"),
            (F.coalesce("keeper.locator", "locator") == F.col("locator")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
            "locator",
        )

    def _log_arrivals(self) -> None:
        """Read each new file once, and log its documents' digests and locators."""
        for folder in (self._log, self.folder / "sightings"):
            folder.create()
        source_df = self.spark.readStream.schema(self._documents).parquet(
            _to_stream_path(Folder(self.spark, self.source))
        )
        sha256 = F.unhex(F.sha2(ascii_lower(empty_if_null()), 256)).alias("sha256")
        digests_df = source_df.select(
            "doc_id", get_row_locator(source_df).alias("locator"), sha256
        )
        writer = digests_df.writeStream.option(
            "checkpointLocation", f"{self.folder.path}/checkpoints/digests"
        )
        writer.trigger(availableNow=True).start(
            self._log.path, "parquet"
        ).awaitTermination()

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the results for a micro-batch, which contains both new documents and their digests' updated state."""
        materialized_df = materialize(batch_df, "dedup-increment")
        target_dir = self.folder / f"sightings/increment={batch_id}"
        if target_dir.exists():
            return
        docs = materialized_df.filter("first IS NULL").select(
            "doc_id", "locator", "sha256", "digest"
        )
        duplicate_digests_df = materialized_df.filter("seen > 1").select(
            "digest", "first", "seen"
        )
        joined_df = materialize(
            salted_left_join(docs, duplicate_digests_df, ["digest"]), "dedup-matches"
        )
        is_candidate = F.coalesce(
            F.col("first.locator") != F.col("locator"), F.lit(False)
        )

        first_seen_df = joined_df.filter(~is_candidate)
        new_df = first_seen_df.selectExpr(
            "doc_id", "locator", "sha256", "doc_id AS first_id", "false AS repeated"
        )
        staging_dir = self.folder / f"sightings/_draft-{uuid4().hex}"
        union_all(
            [new_df, *self._compare(joined_df.filter(is_candidate))]
        ).write.parquet(staging_dir.path)
        staging_dir.move_to(target_dir)

    def _compare(self, candidates_df: DataFrame) -> list[DataFrame]:
        """Verify any candidate duplicates by comparing full texts. Only the files that contain those texts are read."""
        salted_df = candidates_df.withColumn(
            "salt",
            F.pmod(F.xxhash64("locator"), F.ceil(F.col("seen") / _COPIES_PER_SALT)),
        )
        original_locators_df = salted_df.select(
            "first.locator", "digest", "salt"
        ).distinct()
        candidate_locators_df = salted_df.selectExpr(
            "locator", "digest", "salt", "doc_id", "sha256", "first.doc_id AS first_id"
        )
        locators_df = materialize(
            union_all([candidate_locators_df, original_locators_df]), "dedup-locators"
        )
        file_paths = [
            unquote(row.file)
            for row in locators_df.select("locator.file").distinct().collect()
        ]
        if not file_paths:
            return []

        scan_df = candidates_df.sparkSession.read.schema(self._documents).parquet(
            *file_paths
        )
        located_df = scan_df.select(
            get_row_locator(scan_df).alias("locator"), empty_if_null().alias("text")
        )
        texts_df = materialize(
            located_df.join(broadcast_if_small(locators_df), "locator"), "dedup-texts"
        )
        originals_df = texts_df.filter("sha256 IS NULL").select(
            "digest", "salt", F.col("text").alias("original")
        )
        text, original = F.col("text"), F.col("original")
        is_duplicate = (text == original) | (ascii_lower(text) == ascii_lower(original))
        compared_df = (
            texts_df.filter("sha256 IS NOT NULL")
            .join(originals_df, ["digest", "salt"])
            .withColumn("repeated", is_duplicate)
        )
        variant = F.when(~F.col("repeated"), ascii_lower(text)).alias("variant")
        return [
            compared_df.select(
                "doc_id", "locator", "sha256", "first_id", "repeated", variant
            )
        ]


def find_exact_duplicates(docs: DataFrame, increments: int = 2) -> DataFrame:
    """Stream a table through a new StreamingDeduplicator and return its ``groups``.

    Identical rows count as duplicates. Empty input returns no rows, and other columns are ignored.
    """
    return _compute_duplicate_groups(StoredRows.of(docs), increments)


def drop_exact_duplicates(docs: DataFrame, increments: int = 2) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    stored_rows = StoredRows.of(docs)
    return stored_rows.without(
        _compute_duplicate_groups(stored_rows, increments).filter("NOT kept")
    )


def _to_stream_path(source: Folder) -> str:
    """Return a path for ``readStream``. It rejects single files, so append ``{}`` to form a glob matching only that file."""
    return source.path if source.is_folder() else source.path + "{}"


def _compute_duplicate_groups(stored_rows: StoredRows, increments: int) -> DataFrame:
    spark = stored_rows.rows.sparkSession
    id_type = dict(stored_rows.rows.dtypes)["doc_id"]
    deduplicator = StreamingDeduplicator(
        spark, stored_rows.path, new_scratch_path(spark, "dedup"), id_type
    )
    deduplicator.catch_up(increments)
    return deduplicator.groups()
