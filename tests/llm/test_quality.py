import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest

from ledgerflow.llm import kneser_ney, quality
from ledgerflow.llm.kneser_ney import (
    BEGIN,
    END,
    FALLBACK_DISCOUNTS,
    LEFT_CONTEXT_WORDS,
    KneserNeyModel,
)
from ledgerflow.llm.quality import (
    METRIC_COLUMNS,
    evaluate_quality,
    compute_language_bands,
)
from ledgerflow.llm.queries import quality_verdicts
from ledgerflow.llm.text_blocks import TextBlock
from ledgerflow.llm.word_hashes import Words
from ledgerflow.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, expected_by_id, random_text
from tests.support.results import as_multiset, read_table


class ReferenceKneserNey:
    """Reference implementation of modified Kneser-Ney smoothing, fitted on deduplicated passages."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        passages = {
            passage
            for text in texts
            for passage in self.grams(text, LEFT_CONTEXT_WORDS)
        }
        counts = Counter(passage[LEFT_CONTEXT_WORDS:] for passage in passages)
        self.following = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n1, n2, n3, n4 = map(Counter(counts.values()).__getitem__, (1, 2, 3, 4))
            y = n1 * n2 * n3 * n4 and n1 / (n1 + 2 * n2)
            estimates = (
                (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
                if y
                else (0,)
            )
            self.discounts[n] = (
                0,
                *(estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS),
            )
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str, left_context: int = 0) -> list[tuple]:
        size = left_context + self.order
        padded = (*[BEGIN] * (size - 1), *text.encode().split(), END)
        return [padded[start : start + size] for start in range(len(padded) - size + 1)]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.following[()]) + 1)
        )
        if not (next_word_counts := self.following.get(ngram[:-1])):
            return lower_order_prob
        count = next_word_counts.get(ngram[-1], 0)
        discounts = self.discounts[len(ngram)]
        backoff_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def perplexity(self, text: str) -> float:
        ngrams = self.grams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def measures(text: str) -> tuple:
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


@pytest.mark.parametrize(("order", "shard_entries"), [(2, 10**6), (4, 3000), (4, 100)])
def test_perplexities_match_reference_regardless_of_sharding(
    spark, corpus, tmp_path, order, shard_entries
):
    training_texts = ["", *(random_text(n, 40) for n in range(40)), random_text(1, 50)]
    reference = ReferenceKneserNey(training_texts, order)
    context = reference.grams(training_texts[1])[5][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.following[()], b"unknown"]
    ) == pytest.approx(1)

    KneserNeyModel.fit(
        corpus(list(enumerate(training_texts))),
        order,
        shard_entries,
        f"{tmp_path}/model",
    )
    model = KneserNeyModel.load(spark, f"{tmp_path}/model")
    assert (model.shards > 1) == (order == 4)
    texts = ["", random_text(1, 40), random_text(99), "never seen 🎲\x00"]
    actual = model.perplexities(corpus(list(enumerate(texts))), "doc_id").select(
        "doc_id", "perplexity"
    )
    assert dict(actual.collect()) == pytest.approx(
        dict(enumerate(map(reference.perplexity, texts))), rel=1e-5
    )


def test_perplexities_match_reference_with_multiple_passes_frequent_bigrams_and_long_words(
    corpus, monkeypatch
):
    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 500)
    texts = [
        f"{random_text(n, 20)}of the {'w' * n}a {'w' * n}b {random_text(n + 100, 5)}of the"
        for n in range(60)
    ]
    texts += [texts[0]] * 20
    docs = corpus(list(enumerate(texts)))
    model = KneserNeyModel.fit(docs, shard_entries=1500)
    assert (
        model.shards > kneser_ney._PASS_SHARDS
        and len("".join(texts)) > 500 * kneser_ney._PASS_BLOCKS
    )
    actual = model.perplexities(docs, "doc_id").orderBy("doc_id").collect()
    expected = list(map(ReferenceKneserNey(texts, 2).perplexity, texts))
    assert [row.perplexity for row in actual] == pytest.approx(expected, rel=1e-5)


def test_fit_writes_compact_model_and_cleans_up_temp_files(spark, corpus, tmp_path):
    def total_bytes(files) -> int:
        return sum(file.stat().st_size for file in files)

    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*")
        }

    rng, n_words = Random(0), 200_000
    docs = corpus(
        [
            (n, " ".join(map(str, rng.choices(range(5000), k=1000))))
            for n in range(n_words // 1000)
        ]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = list_shuffle_files() | set(checkpoint_dir.glob("*"))
    KneserNeyModel.fit(docs, path=f"{tmp_path}/Jo's model")
    assert (
        4 * n_words
        < total_bytes((tmp_path / "Jo's model").rglob("*.parquet"))
        < 8 * n_words
    )
    assert total_bytes(list_shuffle_files() - existing_paths) < n_words // 10
    assert set(checkpoint_dir.glob("*")) <= existing_paths
    with pytest.raises(FileExistsError):
        KneserNeyModel.fit(docs, path=f"{tmp_path}/Jo's model")


def test_metrics_are_exact_and_perplexity_bands_are_per_language(corpus):
    rng = Random(0)
    noise = ["".join(rng.choices("qwxzyQWXZY1234567890  ", k=400)) for _ in range(61)]
    rows = [
        (n, "".join(rng.choices(["a ", "b ", "é\n", "#|", " \n", "\xa0"], k=n)), "xx")
        for n in range(100, 200)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *((1, random_text(n), "en") for n in range(60)),
        *((2, text, "noise") for text in noise[1:]),
    ]
    rows += [(3, noise[0], "en"), (4, random_text(77), "noise"), (5, noise[0], "rare")]
    result = evaluate_quality(corpus(rows)).toArrow()
    assert as_multiset(
        result.select(["doc_id", *METRIC_COLUMNS, "base_failed"])
    ) == expected_by_id(rows, measures)

    kept_counts = Counter(row["doc_id"] for row in result.to_pylist() if row["kept"])
    assert [kept_counts[doc_id] for doc_id in (1, 2, 3, 4, 5, 9001)] == [
        60,
        60,
        0,
        0,
        1,
        0,
    ]


@pytest.mark.parametrize("colliding", [False, True])
def test_metrics_are_exact_despite_hash_collisions(monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            Words, "hashes", lambda words: np.zeros(len(words.starts), np.uint64)
        )
    # The garbled texts are synthetic test data.
    rng = Random(0)
    fragments = [
        "a ",
        "a ",
        "b\t",
        "é\n",
        "<&",
        "\r\n",
        "\v\f",
        "\x00\x1c",
        "w" * 31,
        "🎲 ",
    ]
    texts = [
        "",
        *("".join(rng.choices(fragments, k=n)) for n in range(400)),
        "a b c",
        "d e",
        "a b c d e",
        " ",
        "",
    ]
    actual = quality._compute_metrics(TextBlock.of(texts)).to_pylist()
    assert [tuple(row.values()) for row in actual] == [
        measures(text)[:-1] for text in texts
    ]
    assert (
        quality._compute_metrics(TextBlock.of([None, " "])).to_pylist()
        == [dict.fromkeys(METRIC_COLUMNS, 0)] * 2
    )


def test_model_conditions_on_entire_previous_word(corpus):
    texts = [
        random_text(n, 3) + bigram
        for n in range(20)
        for bigram in ("baking bread", "making noise")
    ]
    model = KneserNeyModel.fit(corpus(list(enumerate(texts))))
    perplexities = model.perplexities(
        corpus([(1, "baking bread"), (2, "making bread")]), "doc_id"
    )
    seen, unseen = perplexities.orderBy("doc_id").collect()
    assert unseen.perplexity > 2 * seen.perplexity


def test_band_has_separate_lower_and_upper_deviations(spark):
    rows = [("en", 2.0**bits, 100) for bits in (4, 6, 8, 8.5, 9)] * 10
    [band] = compute_language_bands(
        create_local_df(spark, rows, "lang string, perplexity double, symbols int")
    ).collect()
    assert band.median == 8
    assert band.deviation_below == pytest.approx(4 * band.deviation_above)


def test_keeps_high_quality_and_drops_most_low_quality_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    rows = [
        row
        for row in quality_verdicts(spark, sample_dir).collect()
        if row.doc_id in labels and row.n_words >= 10
    ]
    confusion_matrix = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if not (row.base_failed and labels[row.doc_id])
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 2 * confusion_matrix[0, True]


def test_band_drops_most_low_quality_documents_that_pass_base_rule(
    spark, large_sample_dir
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table(large_sample_dir, "labels")
    }
    rows = quality_verdicts(spark, large_sample_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in rows)
    assert confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]


def test_empty_corpus(corpus):
    assert evaluate_quality(corpus([])).collect() == []
