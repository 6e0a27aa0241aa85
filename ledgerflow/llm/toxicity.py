"""Toxicity filtering with a convolutional classifier and per-language thresholds.

The model is trained on a bounded sample of the labelled documents, with text as its only feature. Language only
selects the threshold, which is calibrated in Spark on all labelled documents held out from training.
"""

from dataclasses import dataclass
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.convnet import ConvNet, HashedTexts
from ledgerflow.llm.corpus import broadcast_if_small, empty_if_null
from ledgerflow.llm.text_blocks import TextBlock, map_text_blocks
from ledgerflow.runtime import materialize, create_local_df

# Training sample limits, split evenly between the two classes.
MAX_TRAINING_ROWS = 12_000
MAX_TRAINING_BYTES = 32_000_000
DEFAULT_THRESHOLD = 0.5

# Hold out one in N texts from training, so that even a small corpus has calibration data.
_CALIBRATION_SHARE = 10
_BINS = 100
# Reduction in misclassifications needed to move a language's threshold from the default to 0 or 1.
_THRESHOLD_SHIFT_PENALTY = 5


@dataclass(frozen=True)
class ToxicityFilter:
    """Trained model weights (at most 7 MB) and a lookup table of the calibrated ``threshold`` per ``lang``."""

    weights: Broadcast
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> "ToxicityFilter":
        """Fit the filter on documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels_df``.

        Training uses at most ``max_rows`` distinct, untruncated texts totalling at most ``max_bytes``, sampled by hash.
        Null ids and null labels are ignored, and conflicting labels for an id or text resolve to toxic. With no toxic
        examples, no text gets a high score.
        """
        valid_labels = labels_df.filter(
            "doc_id IS NOT NULL AND toxic IS NOT NULL"
        ).groupBy("doc_id")
        valid_labels = materialize(
            valid_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic")), "labels"
        )
        text = empty_if_null()
        metadata_cols = F.xxhash64(text).alias("digest"), F.octet_length(text).alias(
            "size"
        )
        texts_df = docs_df.select("doc_id", "lang", text.alias("text"), *metadata_cols)
        labelled_df = texts_df.join(broadcast_if_small(valid_labels), "doc_id")

        train_keys_df = F.broadcast(
            select_training_sample(labelled_df, max_rows, max_bytes)
        )
        train_df = (
            texts_df.select("digest", "text").join(train_keys_df, "digest").distinct()
        )
        weights = docs_df.sparkSession.sparkContext.broadcast(_train_weights(train_df))
        holdout_df = labelled_df.join(train_keys_df, "digest", "left_anti").select(
            "lang", "toxic", _build_score_column(weights).alias("score")
        )
        return cls(weights, materialize(calibrate_thresholds(holdout_df), "thresholds"))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ToxicityFilter":
        """Load a filter written by ``save``."""
        weights = bytes(spark.read.parquet(f"{model_dir}/weights").first().weights)
        return cls(
            spark.sparkContext.broadcast(weights),
            spark.read.parquet(f"{model_dir}/thresholds"),
        )

    def save(self, model_dir: str) -> None:
        """Save the filter so that later batches are scored consistently. Never overwrites an existing filter."""
        self.thresholds.write.parquet(f"{model_dir}/thresholds")
        weights_df = create_local_df(
            self.thresholds.sparkSession, [(self.weights.value,)], "weights binary"
        )
        weights_df.write.parquet(f"{model_dir}/weights")

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1), ``threshold`` and a ``rejected`` flag for each row.

        Texts are scored without truncation, and null text is treated as empty. Scores at or above the threshold are
        rejected. Null or uncalibrated languages use DEFAULT_THRESHOLD. Duplicate rows and null ids are preserved,
        empty input produces empty output, and extra columns are ignored.
        """
        scored_df, threshold = self._with_thresholds(
            docs_df.select(
                "doc_id", "lang", _build_score_column(self.weights).alias("score")
            )
        )
        is_rejected = (F.col("score") >= threshold).alias("rejected")
        return scored_df.select(
            "doc_id", "score", threshold.alias("threshold"), is_rejected
        )

    def drop_toxic(self, docs_df: DataFrame) -> DataFrame:
        """Filter out the rows that ``score`` rejects, keeping all input columns."""
        joined_df, threshold = self._with_thresholds(docs_df)
        return joined_df.filter(_build_score_column(self.weights) < threshold).select(
            docs_df["*"]
        )

    def _with_thresholds(self, df: DataFrame) -> tuple[DataFrame, Column]:
        thresholds_df = broadcast_if_small(self.thresholds)
        joined_df = df.join(thresholds_df, df["lang"] == thresholds_df["lang"], "left")
        return joined_df, F.coalesce(
            thresholds_df["threshold"], F.lit(DEFAULT_THRESHOLD)
        )


def calibrate_thresholds(scored_df: DataFrame) -> DataFrame:
    """For each ``lang``, find the ``threshold`` on ``score`` that minimizes errors against the ``toxic`` labels.

    Uses a score histogram of all rows. Deviating from the default incurs a small penalty, so languages with few
    labels stay close to it.
    """
    score_bin = F.least(F.floor(F.col("score") * _BINS), F.lit(_BINS - 1)).alias("cell")
    binned_df = scored_df.groupBy("lang", score_bin).agg(
        F.sum(1 - 2 * F.col("toxic")).alias("harm")
    )
    bin_grid = F.explode(F.sequence(F.lit(1), F.lit(_BINS - 1))).alias("cell")
    histogram_df = binned_df.groupBy("lang").agg(
        F.map_from_entries(F.collect_list(F.struct("cell", "harm"))).alias("harms")
    )
    error_delta = F.coalesce(
        F.try_element_at("harms", F.col("cell").cast("bigint")), F.lit(0)
    )

    # Rejecting a bin adds a false positive for each clean row and removes a false negative for each toxic row.
    net_errors = F.sum(error_delta).over(
        Window.partitionBy("lang").orderBy(F.desc("cell"))
    )
    threshold = F.col("cell") / _BINS
    cost = net_errors + 2 * _THRESHOLD_SHIFT_PENALTY * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    candidates_df = histogram_df.select("*", bin_grid).select(
        "lang", F.struct(cost, threshold.alias("threshold")).alias("option")
    )
    return candidates_df.groupBy("lang").agg(
        F.min("option")["threshold"].alias("threshold")
    )


def select_training_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Return the ``digest`` and ``toxic`` label of each training text. The input must also have a ``size`` column."""
    eligible_df = labelled_df.filter(F.col("digest") % _CALIBRATION_SHARE != 0)
    deduped_df = eligible_df.groupBy("digest", "size").agg(
        F.max("toxic").alias("toxic")
    )
    deduped_df = materialize(
        deduped_df.filter(F.col("size") <= max_bytes // 2), "labelled-texts"
    )
    sample_rows = []
    for label in (0, 1):
        candidates = (
            deduped_df.filter(F.col("toxic") == label)
            .orderBy("digest")
            .limit(max_rows // 2)
            .collect()
        )
        within_budget = takewhile(
            lambda total: total <= max_bytes // 2,
            accumulate(row.size for row in candidates),
        )
        sample_rows += [
            (row.digest, label)
            for row, _ in zip(candidates, within_budget, strict=False)
        ]
    return create_local_df(
        labelled_df.sparkSession, sample_rows, "digest bigint, toxic int"
    )


def _train_weights(train_df: DataFrame) -> bytes:
    """Train the model on an executor, so that only the weights are collected to the driver."""

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by("digest")
        model = ConvNet.train(
            TextBlock.of(table["text"].combine_chunks()), table["toxic"].to_numpy()
        )
        return pa.table({"weights": [model.to_bytes()]})

    weight_rows = train_df.groupBy().applyInArrow(train, "weights binary").collect()
    return (
        weight_rows[0].weights
        if weight_rows
        else ConvNet.train(TextBlock.of([]), np.zeros(0)).to_bytes()
    )


class _Scorer:
    """Scores text blocks, deserializing the weights once per task."""

    def __init__(self, weights: Broadcast):
        self._weights, self._net = weights, None

    def __call__(self, texts: TextBlock) -> pa.Array:
        self._net = self._net or ConvNet.from_bytes(self._weights.value)
        return pa.array(self._net.scores(HashedTexts.of(texts)))


def _build_score_column(weights: Broadcast) -> Column:
    return map_text_blocks(_Scorer(weights), "double")
