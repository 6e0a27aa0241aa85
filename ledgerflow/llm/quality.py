"""Quality filtering with heuristic text metrics and per-language perplexity bands.

Under a word-level model of the corpus, scrambled text has high perplexity and spam with its own vocabulary has low
perplexity, so outliers on both sides are rejected. The distribution is skewed, so each bound is estimated separately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import StoredRows, salted_left_join
from ledgerflow.llm.kneser_ney import KneserNeyModel
from ledgerflow.llm.packed_records import sort_with_indices, find_frequent_candidates
from ledgerflow.llm.text_blocks import TextBlock, map_text_blocks, iter_slices
from ledgerflow.llm.word_hashes import HASH_MULTIPLIER, HASH_CHUNK_BYTES, Words
from ledgerflow.runtime import materialize, small_batches

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEATED_PERCENT = 20
# Distance from a language's median log perplexity to each bound, in that side's standard deviations.
BAND_WIDTH = 3.5
# Minimum number of documents required to compute a language's perplexity band.
MIN_LANGUAGE_DOCS = 30

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_BINS_PER_BIT = 1000
# Floor on the deviation, since heavily duplicated text can make it unrealistically small.
_MIN_DEVIATION = 0.02
_MEDIAN_TO_QUARTILE = 0.6745
# A deviation estimated from one quartile of n documents has a relative standard error of 1.79 / sqrt(n). Use the upper
# end of its 95% confidence interval so that sampling noise doesn't cause over-filtering of low-resource languages.
_DEVIATION_MARGIN = 1.96 * 1.79


def evaluate_quality(
    docs: DataFrame, model: KneserNeyModel | None = None, band_width: float = BAND_WIDTH
) -> DataFrame:
    """Return ``doc_id``, METRIC_COLUMNS, ``base_failed``, ``kept``, ``perplexity`` and its bounds for each row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by n-grams that occur more than once in the text. ``base_failed`` marks
    documents with too few words or too many repeated words. Other documents are kept if their perplexity is within the
    band (inclusive) or their language has no band. By default the model is fitted on all input documents.

    Texts are evaluated in full; null or empty texts have no words and fail. A null ``lang`` is a separate language.
    Duplicate rows and null ids are preserved, empty input returns no rows, and other columns are ignored.
    """
    located_df = StoredRows.of(docs).located(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text"
    )
    model = model or KneserNeyModel.fit(located_df)
    metrics = map_text_blocks(
        _compute_metrics,
        f"struct<{', '.join(f'{name}:bigint' for name in METRIC_COLUMNS)}>",
    ).alias("measures")
    metrics_df = located_df.select("locator", "doc_id", "lang", metrics).select(
        "locator", "doc_id", "lang", "measures.*"
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    scored_df = metrics_df.withColumn("base_failed", base_failed).join(
        model.perplexities(located_df, "locator"), "locator"
    )
    with small_batches(docs.sparkSession):
        scored_df = materialize(scored_df.drop("locator"), "quality")

    joined_df = salted_left_join(
        scored_df, compute_language_bands(scored_df.filter("NOT base_failed")), ["lang"]
    )
    # Widen the band for short texts, whose log perplexity has higher sampling variance.
    adjusted_width = band_width * F.sqrt(
        F.greatest(F.col("usual_symbols") / F.col("symbols"), F.lit(1.0))
    )
    lower = F.pow(F.lit(2), F.col("median") - adjusted_width * F.col("deviation_below"))
    upper = F.pow(F.lit(2), F.col("median") + adjusted_width * F.col("deviation_above"))
    passes_filters = ~F.col("base_failed") & F.coalesce(
        F.col("perplexity").between(lower, upper), F.lit(True)
    )
    bounds = lower.alias("min_perplexity"), upper.alias("max_perplexity")
    return joined_df.select(
        "doc_id",
        *METRIC_COLUMNS,
        "base_failed",
        passes_filters.alias("kept"),
        "perplexity",
        *bounds,
    )


def compute_language_bands(scored_df: DataFrame) -> DataFrame:
    """Compute the ``median`` log2 ``perplexity``, its deviations and the typical length (``usual_symbols``) per ``lang``.

    ``deviation_below`` and ``deviation_above`` are estimated from the lower and upper quartile respectively. Quartiles
    come from a fine-grained histogram of all documents, so large languages are aggregated across many tasks.
    """
    perplexity_bin = (
        F.round(F.log2("perplexity") * _BINS_PER_BIT) / _BINS_PER_BIT
    ).alias("bits")
    histogram_df = scored_df.groupBy("lang", perplexity_bin).agg(
        F.count("*").alias("docs"), F.sum(F.log("symbols")).alias("log_symbols")
    )
    lang_window = Window.partitionBy("lang")
    cumulative_df = histogram_df.withColumn(
        "share",
        F.sum("docs").over(lang_window.orderBy("bits"))
        / F.sum("docs").over(lang_window),
    )
    q1, median, q3 = (
        F.min(F.when(F.col("share") >= quantile, F.col("bits")))
        for quantile in (0.25, 0.5, 0.75)
    )
    scale = F.exp(_DEVIATION_MARGIN / F.sqrt(F.sum("docs"))) / _MEDIAN_TO_QUARTILE
    bands_df = cumulative_df.groupBy("lang").agg(
        median.alias("median"),
        F.greatest((median - q1) * scale, F.lit(_MIN_DEVIATION)).alias(
            "deviation_below"
        ),
        F.greatest((q3 - median) * scale, F.lit(_MIN_DEVIATION)).alias(
            "deviation_above"
        ),
        F.round(F.exp(F.sum("log_symbols") / F.sum("docs"))).alias("usual_symbols"),
        F.sum("docs").alias("docs"),
    )
    return bands_df.filter(F.col("docs") >= MIN_LANGUAGE_DOCS)


def _compute_metrics(texts: TextBlock) -> pa.Array:
    chunk_metrics = [
        _compute_metric_counts(texts[chunk])
        for chunk in iter_slices(texts.bounds, HASH_CHUNK_BYTES)
    ]
    return pa.StructArray.from_arrays(
        list(np.concatenate(chunk_metrics, axis=1)), METRIC_COLUMNS
    )


def _compute_metric_counts(texts: TextBlock) -> np.ndarray:
    """Return an array with one row per metric in METRIC_COLUMNS and one column per text."""
    words, raw_texts = Words.of(texts), texts.values()
    lines_per_text = (
        list(filter(bytes.strip, text.split(b"\n"))) for text in raw_texts
    )
    metrics = (
        np.diff(words.bounds),
        [len(text.translate(None, _NON_WORD_BYTES)) for text in raw_texts],
        [len(text) - len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        np.diff(
            np.searchsorted(np.flatnonzero(_flag_repeated_windows(words)), words.bounds)
        ),
    )
    return np.stack(metrics)


def _flag_repeated_windows(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text.

    Hashes are only a prefilter. Candidates are then compared exactly, one word at a time, and dropped as soon as their
    prefix is unique within the text.
    """
    text_indices = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))

    def build_coverage_mask(starts: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(text_indices), bool)
        mask[starts + np.arange(REPEAT_WINDOW)[:, None]] = True
        return mask

    starts = _find_repeat_candidates(words.hashes(), text_indices)
    candidate_indices = np.flatnonzero(build_coverage_mask(starts))
    word_ids = np.zeros(len(text_indices), np.int32)
    word_ids[candidate_indices] = (
        words.take(candidate_indices).arrow().dictionary_encode().indices.to_numpy()
    )
    group_ids = text_indices[starts]
    for offset in range(REPEAT_WINDOW):
        prefix_keys = group_ids * len(word_ids) + word_ids[starts + offset]
        _, group_ids, group_sizes = np.unique(
            prefix_keys, return_inverse=True, return_counts=True
        )
        is_repeated = group_sizes[group_ids] > 1
        starts, group_ids = starts[is_repeated], group_ids[is_repeated]
    return build_coverage_mask(starts)


def _find_repeat_candidates(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the start offsets of windows whose hash (of their words and text index) matches another window's."""
    num_windows = max(len(hashes) - REPEAT_WINDOW + 1, 0)
    keys = text_indices[:num_windows].astype(np.uint64)
    for offset in range(REPEAT_WINDOW):
        keys += hashes[offset : offset + num_windows]
        keys *= HASH_MULTIPLIER
    starts = find_frequent_candidates(keys, 1)
    starts = starts.compress(
        text_indices.take(starts) == text_indices.take(starts + REPEAT_WINDOW - 1)
    )
    keys, order = sort_with_indices(keys.take(starts))
    equals_previous = np.zeros(len(keys) + 1, bool)
    equals_previous[1:-1] = keys[1:] == keys[:-1]
    return starts.take(order.compress(equals_previous[1:] | equals_previous[:-1]))
