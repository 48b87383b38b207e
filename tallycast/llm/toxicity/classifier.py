"""A linear toxicity classifier trained on soft labels that a label model infers from many voters.

Fitting scans the corpus to count vote patterns across all documents and to draw two bounded
samples. Scoring takes one more pass. Only the sampled texts are shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallycast.core.workspace import releases_scratch
from tallycast.llm.common.arrays import distinct_per_segment, segment_sums
from tallycast.llm.common.fitting import log_loss, minimise, sigmoid
from tallycast.llm.common.sampling import SampleLimits, sample_labelled_texts
from tallycast.llm.common.tables import with_arrow_columns, slices, whole_text
from tallycast.llm.common.words import hash_texts
from tallycast.llm.toxicity.label_model import LabelModel
from tallycast.llm.toxicity.tally import VotePatternCounts
from tallycast.llm.toxicity.voters import (
    BUILT_IN_LEXICONS,
    PATTERNS,
    LowerWords,
    VoterEnsemble,
    mine_lexicons,
)

_WORD_BUCKETS = 1 << 16
# Prior odds that a regex match is toxic, used for patterns that match no training document.
_UNFLAGGED_ODDS = 4


@dataclass(frozen=True)
class _Features:
    """Voter evidence scores and an L2-normalised binary vector of hashed words for each text."""

    votes: np.ndarray
    evidence: np.ndarray
    buckets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ensemble: VoterEnsemble) -> "_Features":
        words = LowerWords.of(texts)
        votes, evidence = ensemble.examine(texts, words)
        buckets = (hash_texts(words.vocabulary) % _WORD_BUCKETS)[words.codes]
        with_bias = np.column_stack([evidence, np.ones(len(texts))])
        return cls(votes, with_bias, *distinct_per_segment(buckets, words.bounds))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        word_logits = segment_sums(weights[self.buckets], self.bounds) * self._scales()
        return word_logits + self.evidence @ weights[_WORD_BUCKETS:]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        per_word = np.repeat(errors * self._scales(), np.diff(self.bounds))
        return np.append(
            np.bincount(self.buckets, per_word, _WORD_BUCKETS), errors @ self.evidence
        )

    def _scales(self) -> np.ndarray:
        return np.maximum(np.diff(self.bounds), 1) ** -0.5


@dataclass(frozen=True)
class ToxicityModel:
    """The voter ensemble, its fitted label model, and the classifier weights."""

    panel: VoterEnsemble
    label_model: LabelModel
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        return [sigmoid(_Features.of(texts, self.panel).logits(self.weights))]


@releases_scratch
def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    ridge: float = 0.5,
) -> ToxicityModel:
    """Fit a model to ``docs``, with 0/1 ``labels(doc_id, toxic)`` for any subset of them.

    Lexicons mined from at most ``sample`` labelled documents extend the built-in English ones,
    and all labels anchor the label model. The classifier never sees the labels directly: it is
    trained on the label model's posteriors for a second ``sample`` drawn from all documents.
    Null labels are ignored, conflicting labels resolve to toxic, and with no labels only the
    built-in voters are used. A regex pattern that matches no document gets a prior weight, so
    it still contributes at scoring time.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") > 0).alias("label")
    )
    mined_lexicons = mine_lexicons(
        *sample_labelled_texts(docs, doc_labels, sample, balanced=True)
    )
    ensemble = VoterEnsemble((*BUILT_IN_LEXICONS, *mined_lexicons))
    pattern_counts = VotePatternCounts(docs, doc_labels, ensemble)
    label_model = LabelModel.fit_to_totals(pattern_counts.total)
    n_votes = pattern_counts.total(lambda votes, counts, _: counts @ votes)

    texts, _ = sample_labelled_texts(
        docs, docs.select("doc_id", lit(0).alias("label")), sample
    )
    texts = texts if len(texts) else pa.array([""])
    batches = [_Features.of(batch, ensemble) for (batch,) in slices(texts)]
    targets = [label_model.posterior(batch.votes) for batch in batches]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        losses, errors = zip(
            *(log_loss(b.logits(weights), t) for b, t in zip(batches, targets))
        )
        return sum(losses), sum(
            batch.gradient(error) for batch, error in zip(batches, errors)
        )

    n_features = _WORD_BUCKETS + batches[0].evidence.shape[1]
    weights = minimise(objective, n_features, ridge)
    unmatched_patterns = np.flatnonzero(
        np.isin(ensemble.names, list(PATTERNS)) & (n_votes == 0)
    )
    weights[_WORD_BUCKETS + unmatched_patterns] = np.log(_UNFLAGGED_ODDS) - weights[-1]
    return ToxicityModel(ensemble, label_model, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full ``text`` is toxic.

    Null or empty texts are scored as having no evidence. Duplicate rows get identical scores,
    and empty input gives empty output. An existing ``score`` column is replaced. Time and memory
    are linear in text length.
    """
    return with_arrow_columns(docs, model.predict, "score double", whole_text())
