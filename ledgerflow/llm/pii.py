"""Weakly supervised PII detection using built-in Spark functions.

Regex patterns generate candidate spans, which regex, gazetteer and context labelers vote on. Spark counts each vote
combination across the corpus, and expectation-maximisation estimates labeler accuracies from those counts. The resulting
probabilistic labels train a logistic span classifier, which is applied as a column expression without a shuffle.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.corpus import empty_if_null
from ledgerflow.llm.label_model import estimate_reliabilities, fit_logistic, logit
from ledgerflow.llm.pii_labelers import KINDS, TRAITS, PiiKind
from ledgerflow.llm.spans import let, mask_spans, find_matches

# Prior log odds for a candidate with no votes.
_PRIOR_BIAS = -1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies and logistic weights (intercept, votes, traits) for one PII kind."""

    reliabilities: dict[str, float]
    weights: list[float]


@dataclass(frozen=True)
class PiiDetector:
    """PII detector with one span classifier per kind.

    Texts are scanned in full; null or empty texts have no spans. Rows are processed independently, so ids may be null
    or duplicated. When fitted on an empty corpus, all labelers get equal weight.
    """

    classifiers: dict[str, SpanClassifier]
    threshold: float = 0.5

    @classmethod
    def fit(cls, docs: DataFrame, threshold: float = 0.5) -> "PiiDetector":
        """Train on all candidates in the corpus. At most a few thousand feature combinations reach the driver."""
        candidates = docs.select(F.inline(_build_candidates_column()))
        feature_counts = sorted(
            candidates.groupBy("kind", "certain", "features").count().collect()
        )
        classifiers = {
            kind.name: _train_span_classifier(
                kind, [row for row in feature_counts if row.kind == kind.name]
            )
            for kind in KINDS
        }
        return cls(classifiers, threshold)

    def spans(self) -> Column:
        """Return the PII spans in ``text``, ordered by kind and start offset.

        Each span has ``kind``, ``start``, ``end``, ``certain`` and ``probability`` fields. Spans not marked ``certain``
        require at least one positive vote and a probability above the threshold.
        """
        weights = F.create_map(
            *(
                F.lit(item)
                for name, classifier in self.classifiers.items()
                for item in (name, classifier.weights)
            )
        )

        def score_candidate(candidate: Column) -> Column:
            terms = F.zip_with(
                candidate.features,
                weights[candidate.kind],
                lambda value, weight: value * weight,
            )
            log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return candidate.withField(
                "probability", 1 / (1 + F.exp(-log_odds))
            ).dropFields("features", "supported")

        eligible = F.filter(
            _build_candidates_column(),
            lambda candidate: candidate.certain | candidate.supported,
        )
        scored = F.transform(eligible, score_candidate)
        return F.filter(
            scored, lambda span: span.certain | (span.probability > self.threshold)
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column of detected PII, replacing any existing column of that name."""
        return docs.withColumn("spans", self.spans())

    def redact(self, docs: DataFrame) -> DataFrame:
        """Mask each detected span in ``text``. Null texts and all other columns are unchanged."""
        return docs.withColumn(
            "text", mask_spans(F.col("text").cast("string"), self.spans())
        )


@cache
def _build_candidates_column() -> Column:
    """Build and cache the candidate spans expression for ``text``, with ``features`` as [1, votes..., traits...]."""
    text = empty_if_null()
    prefilters = list(dict.fromkeys(kind.needs for kind in KINDS))

    def find_candidates(kind: PiiKind, flags: Column) -> Column:
        def build_candidate(match: Column, votes: Column) -> Column:
            traits = F.array(*(trait(match).cast("int") for trait in TRAITS.values()))
            return F.struct(
                F.lit(kind.name).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                kind.certain(match).alias("certain"),
                F.array_contains(votes, 1).alias("supported"),
                F.concat(F.lit([1]), votes, traits).alias("features"),
            )

        def apply_labelers(match: Column) -> Column:
            votes = F.array(*(labeler(match) for labeler in kind.labelers.values()))
            return let(votes, lambda bound_votes: build_candidate(match, bound_votes))

        return F.transform(
            find_matches(text, kind.pattern, flags[prefilters.index(kind.needs)]),
            apply_labelers,
        )

    prefilter_flags = F.array(*(text.rlike(pattern) for pattern in prefilters))
    return let(
        prefilter_flags,
        lambda flags: F.concat(*(find_candidates(kind, flags) for kind in KINDS)),
    )


def _train_span_classifier(kind: PiiKind, feature_counts: list) -> SpanClassifier:
    """Train one kind's classifier, labeling ``certain`` candidates 1 and any others with no positive vote 0."""
    num_labelers = len(kind.labelers)
    features = np.array([row.features for row in feature_counts], float).reshape(
        -1, 1 + num_labelers + len(TRAITS)
    )
    counts = np.array([row["count"] for row in feature_counts], float)
    is_certain = np.array([row.certain for row in feature_counts], bool)
    votes = features[:, 1 : 1 + num_labelers]

    known_labels = np.select([is_certain, ~(votes > 0).any(axis=1)], [1.0, 0.0], np.nan)
    accuracies, soft_labels = estimate_reliabilities(votes, counts, known_labels)
    prior = np.concatenate([[_PRIOR_BIAS], logit(accuracies), np.zeros(len(TRAITS))])
    weights = fit_logistic(features, soft_labels, counts, prior)
    return SpanClassifier(
        dict(zip(kind.labelers, accuracies.tolist(), strict=True)), weights.tolist()
    )
