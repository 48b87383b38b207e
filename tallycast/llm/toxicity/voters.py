"""Cheap, noisy labelling functions (voters) that either flag a text as toxic or abstain."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.common.arrays import (
    distinct_per_segment,
    get_segment_ids,
    segment_sums,
)
from tallycast.llm.common.words import NOT_PUNCTUATION, Words

# Common abusive English words, by category.
_WORD_LISTS = {
    "insults": "bastard clown coward creep cretin dumbass fool freak idiot idiots imbecile jerk "
    "liar loser losers moron morons scumbag",
    "contempt": "brainless disgusting dumb filth garbage hideous idiotic ignorant parasite "
    "pathetic scum stupid trash ugly useless vermin vile worthless",
    "profanity": "asshole bitch bullshit crap damn dickhead fuck fucked fucking piss shit",
    "violence": "behead choke exterminate lynch murder punch slaughter stab strangle",
}

# RE2 patterns for phrases typical of personal attacks.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a (?:total|piece of))\b",
    "threat": r"(?i)\bi(?:'ll| will|'m going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|kill yourself|drop dead|nobody likes you)\b",
    "masked_word": r"(?i)\b[a-z][*#$@]{2,}[a-z]+\b",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}

# Word prefix lengths for mined lexicons; None means whole words.
_STEM_LENGTHS = (4, 5, 6, 7, 8, None)
_TERMS_PER_TEXT = 3
_MIN_RATE_RATIO = 10
_MIN_LOG_LIKELIHOOD_RATIO = 6.0
_DENSITY_THRESHOLD = 0.006
# Three distinct lexicon words within this window count as a burst, regardless of text length.
_BURST_WINDOW_WORDS = 30


@dataclass(frozen=True)
class LowerWords:
    """Dictionary-encoded lowercase words for a batch of texts; ``bounds`` holds text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "LowerWords":
        words = Words.split(pc.utf8_lower(texts), NOT_PUNCTUATION)
        codes, vocabulary = words.encode()
        return cls(vocabulary, codes, words.bounds)

    def stems(self, length: int | None) -> pa.Array:
        return (
            pc.utf8_slice_codeunits(self.vocabulary, 0, length)
            if length
            else self.vocabulary
        )

    def hits(self, in_lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the lexicon matches, distinct matched words and bursts in each text."""
        indices = np.flatnonzero(in_lexicon[self.codes])
        bounds = np.searchsorted(indices, self.bounds)
        codes = self.codes[indices]
        text_ids = get_segment_ids(bounds)
        _, distinct_bounds = distinct_per_segment(codes, bounds)
        first = codes[:-2]
        second = codes[1:-1]
        third = codes[2:]
        all_distinct = (first != second) & (second != third) & (first != third)
        in_window = (indices[2:] - indices[:-2] < _BURST_WINDOW_WORDS) & (
            text_ids[2:] == text_ids[:-2]
        )
        bursts = np.bincount(
            text_ids[2:][all_distinct & in_window], minlength=len(bounds) - 1
        )
        return np.diff(bounds), np.diff(distinct_bounds), bursts


@dataclass(frozen=True)
class Lexicon:
    """A named list of whole words, or of word prefixes if ``stem_length`` is set."""

    name: str
    terms: list[str]
    stem_length: int | None = None

    def lists(self, words: LowerWords) -> np.ndarray:
        in_lexicon = pc.is_in(
            words.stems(self.stem_length), pa.array(self.terms, pa.string())
        )
        return in_lexicon.to_numpy(zero_copy_only=False)


BUILT_IN_LEXICONS = tuple(
    Lexicon(name, words.split()) for name, words in _WORD_LISTS.items()
)


@dataclass(frozen=True)
class VoterEnsemble:
    """Two voters per lexicon, two for the union of all lexicons, and one per regex pattern.

    The ``dense`` voter fires if a text has at least two lexicon matches and meets the density
    threshold; ``varied`` also requires two distinct words. A text with a burst counts as dense, so
    benign text cannot dilute an abusive passage. A pattern voter fires on any match.
    """

    lexicons: tuple[Lexicon, ...]

    @property
    def names(self) -> list[str]:
        lexicons = [*(lexicon.name for lexicon in self.lexicons), "pooled"]
        return [
            *(f"{rule}_{name}" for rule in ("dense", "varied") for name in lexicons),
            *PATTERNS,
        ]

    def examine(
        self, texts: pa.Array, words: LowerWords
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's votes and evidence features (the votes plus density scores)."""
        masks = [lexicon.lists(words) for lexicon in self.lexicons]
        hit_stats = [words.hits(mask) for mask in (*masks, np.any(masks, axis=0))]
        hits, n_distinct, bursts = (np.column_stack(stat) for stat in zip(*hit_stats))
        hit_rates = np.where(
            bursts, 1, hits / np.maximum(np.diff(words.bounds), 1)[:, None]
        )
        pattern_matches = np.column_stack(
            [pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()]
        )
        is_dense = (hits >= 2) & (hit_rates >= _DENSITY_THRESHOLD)
        votes = np.hstack([is_dense, is_dense & (n_distinct >= 2), pattern_matches])
        density = np.minimum(hit_rates / (2 * _DENSITY_THRESHOLD), 1)
        return votes, np.hstack([votes, density * np.minimum(n_distinct / 2, 1)])


def mine_lexicons(texts: pa.Array, is_toxic: np.ndarray) -> list[Lexicon]:
    """Mine lexicons of words and prefixes associated with toxic texts, in any language.

    Each toxic text contributes only its few most discriminative terms. This excludes rare words
    that a text merely shares with its near-duplicates.
    """
    words = LowerWords.of(texts)
    codes, bounds = distinct_per_segment(words.codes, words.bounds)
    in_toxic = np.repeat(is_toxic, np.diff(bounds))
    if in_toxic.all() or not in_toxic.any():
        return []
    toxic_share = in_toxic.mean()
    toxic_bounds = np.append(0, np.cumsum(np.diff(bounds)[is_toxic]))

    lexicons = []
    for length in _STEM_LENGTHS:
        stems = words.stems(length).dictionary_encode()
        terms = stems.indices.to_numpy()[codes]
        n_terms = len(stems.dictionary)
        n_toxic = np.bincount(terms[in_toxic], minlength=n_terms)
        n_clean = np.bincount(terms[~in_toxic], minlength=n_terms)
        term_ids, offsets = distinct_per_segment(terms[in_toxic], toxic_bounds)
        llr = _log_likelihood_ratio(n_toxic, n_clean, toxic_share)
        eligible = (
            (
                n_toxic / toxic_share
                >= _MIN_RATE_RATIO * (n_clean + 0.5) / (1 - toxic_share)
            )
            & (llr >= _MIN_LOG_LIKELIHOOD_RATIO)
            & (np.bincount(term_ids, minlength=n_terms) >= 2)
        )
        counts = segment_sums(eligible[term_ids], offsets, np.int64)
        text_ids = get_segment_ids(offsets)[eligible[term_ids]]
        term_ids = term_ids[eligible[term_ids]]
        rank = np.arange(len(term_ids)) - (np.cumsum(counts) - counts)[text_ids]
        top_ids = np.unique(
            term_ids[np.lexsort((-llr[term_ids], text_ids))][rank < _TERMS_PER_TEXT]
        )
        name = f"mined_stems_{length}" if length else "mined_words"
        lexicons.append(
            Lexicon(name, sorted(stems.dictionary.take(top_ids).to_pylist()), length)
        )
    return lexicons


def _log_likelihood_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Compute each term's log-likelihood ratio against equal class rates (Dunning, 1993)."""
    total = n_toxic + n_clean
    return sum(
        observed * np.log(np.maximum(observed, 1) / (total * share))
        for observed, share in ((n_toxic, toxic_share), (n_clean, 1 - toxic_share))
    )
