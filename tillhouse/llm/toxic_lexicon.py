"""Learns a lexicon of toxic words and stems, scored as log-odds under a Dirichlet prior.

The model assumes that nearly all terms follow the overall toxic/clean word distribution. For the
rest, the class proportions have a Dirichlet prior skewed toward toxic. Terms are scored by their
posterior log-odds, which discounts chance co-occurrence and lets rare words gain from shared stems.

Each word is counted once per document, and each near-duplicate group is weighted as one document,
so repetition cannot inflate a word's score.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions import aliased_columns
from tillhouse.functions.numbers import total
from tillhouse.llm.arrays import (
    binary_column,
    sizes_to_offsets,
    list_column,
    run_starts,
)
from tillhouse.llm.batches import Columns, map_batches
from tillhouse.llm.minhash import shingle_sets, compute_signatures
from tillhouse.llm.texts import WHITE_SPACE, Spans, Texts
from tillhouse.llm.workspace import Store
from tillhouse.operators.frames import with_expressions
from tillhouse.storage.scratch import checkpoint, observe

MAX_TERMS = 50_000

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_OUTER_PUNCTUATION = "«»‹›„“”‚‘’¡¿…–—"
_STEM_LENGTHS = (3, 4, 5, 6)
_STEM_MARKER = "-"
_MAX_TERM_LENGTH = 64

# Prior parameters: the fraction of toxic terms, their odds ratio, and the document pseudo-count.
_TOXIC_TERM_SHARE = 1e-3
_TOXIC_TERM_ODDS = 200.0
_PRIOR_DOCUMENTS = 12.0

_MIN_LOG_ODDS = 0.3
_MAX_BACKGROUND_SCORE = -0.005
_NUM_FINGERPRINTS = 7


@dataclass(frozen=True)
class Lexicon:
    """Terms associated with toxicity, with their counts in toxic and clean documents."""

    terms: pa.Array
    counts: np.ndarray
    toxic_share: float
    background: float

    def peaks(
        self, tokens: Spans, leave_out_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of toxic tokens and each one's max log-odds over its word and stems.

        ``leave_out_weights`` holds each text's own contribution to the toxic and clean counts.
        Subtracting it gives leave-one-out scores for training texts.
        """
        scores = np.zeros(len(tokens.starts))
        text_indices = tokens.owners
        words, codes = _dictionary_encode_words(tokens)
        stems = (
            pc.utf8_replace_slice(words, length, 2**30, _STEM_MARKER)
            for length in _STEM_LENGTHS
        )
        for terms in (words, *stems):
            term_ids = pc.index_in(terms, self.terms).fill_null(-1).to_numpy()[codes]
            matched = np.flatnonzero(term_ids >= 0)
            term_ids = term_ids[matched]
            matched_texts = text_indices[matched]
            _, pair_ids = np.unique(matched_texts << 32 | term_ids, return_inverse=True)
            _, first_indices = np.unique(
                matched_texts << 32 | codes[matched], return_index=True
            )
            own_counts = (
                leave_out_weights[matched_texts]
                * np.bincount(pair_ids[first_indices])[pair_ids, None]
            )
            toxic, clean = np.maximum(self.counts[term_ids] - own_counts, 0).T
            scores[matched] = np.maximum(
                scores[matched], _posterior_log_odds(toxic, clean, self.toxic_share)
            )
        return np.flatnonzero(scores), scores[scores > 0]


def tokenize(texts: Texts) -> Spans:
    """Split the texts on whitespace and ASCII punctuation."""
    return texts.words(_SEPARATORS)


def with_class_weights(examples: DataFrame) -> DataFrame:
    """Compute sample weights for a bounded set of rows with ``doc_id``, ``text`` and 0/1 ``label``.

    One of ``toxic`` and ``clean`` is 0. The other is the inverse size of the row's near-duplicate
    group, estimated as the median number of rows sharing each of its MinHash values.
    """
    schema = "doc_id bigint, fingerprints array<bigint>"
    weights = (
        map_batches(examples.select("doc_id", "text"), _fingerprint, schema)
        .selectExpr("doc_id", "posexplode(fingerprints) AS (bin, value)")
        .selectExpr("doc_id", "count(*) OVER (PARTITION BY bin, value) AS copies")
        .groupBy("doc_id")
        .agg(*aliased_columns(weight="1 / median(copies)"))
    )
    weighted = examples.join(broadcast(checkpoint(weights)), "doc_id")
    return weighted.selectExpr(
        "text", "weight * label AS toxic", "weight * (1 - label) AS clean"
    )


def learn_lexicon(
    examples: DataFrame, store: Store, max_terms: int = MAX_TERMS
) -> Lexicon:
    """Select up to ``max_terms`` of the most discriminative terms from weighted examples.

    All other tokens get the ``background`` score: the log-odds of not being one of these words.
    """
    sum_exprs = aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    batch_counts = map_batches(
        examples, _count_words, "term string, toxic double, clean double"
    )
    word_counts, totals = observe(
        batch_counts.groupBy("term").agg(*sum_exprs),
        toxic=total("toxic"),
        clean=total("clean"),
    )
    word_counts = store(word_counts)
    class_totals = 1 + np.array([totals.get["toxic"], totals.get["clean"]])
    base_rate = class_totals[0] / class_totals.sum()

    stems_sql = ", ".join(
        f"concat(left(term, {length}), '{_STEM_MARKER}')" for length in _STEM_LENGTHS
    )
    stem_counts = (
        with_expressions(word_counts, term=f"explode(array({stems_sql}))")
        .groupBy("term")
        .agg(*sum_exprs)
    )
    # Also keep terms that only skew toxic when leave-one-out scoring excludes a clean document.
    odds_ratio = (
        f"(toxic / {base_rate}D) / (greatest(clean - 1, 0.5) / {1 - base_rate}D)"
    )
    toxic_terms = word_counts.union(stem_counts).filter(
        f"toxic > 1 AND {odds_ratio} > 3"
    )
    candidates = toxic_terms.filter(f"length(term) <= {_MAX_TERM_LENGTH}")
    rows = (
        candidates.orderBy(expr(f"-toxic * ln({odds_ratio})"), "term")
        .limit(max_terms)
        .collect()
    )

    counts = np.array([row[1:] for row in rows]).reshape(-1, 2)
    is_word = np.array([not row.term.endswith(_STEM_MARKER) for row in rows], bool)
    background_rates = (
        1
        - counts[is_word & (_posterior_log_odds(*counts.T, base_rate) > 1)].sum(axis=0)
        / class_totals
    )
    background = min(
        math.log(background_rates[0] / background_rates[1]), _MAX_BACKGROUND_SCORE
    )
    return Lexicon(
        pa.array([row.term for row in rows], pa.string()), counts, base_rate, background
    )


def _posterior_log_odds(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return posterior log-odds relative to the base rate, or 0 where below ``_MIN_LOG_ODDS``."""
    base_log_odds = math.log(base_rate / (1 - base_rate))
    prior_clean = _PRIOR_DOCUMENTS / (1 + _TOXIC_TERM_ODDS * math.exp(base_log_odds))
    prior_toxic = _PRIOR_DOCUMENTS - prior_clean
    log_prob_toxic = _log_beta(toxic + prior_toxic, clean + prior_clean)
    log_prob_toxic += math.log(_TOXIC_TERM_SHARE) - _log_beta(prior_toxic, prior_clean)
    log_prob_neutral = toxic * math.log(base_rate) + clean * math.log(1 - base_rate)
    posterior_toxic = np.exp(
        log_prob_toxic - np.logaddexp(log_prob_toxic, log_prob_neutral)
    )
    smoothed_rate = (toxic + prior_toxic) / (toxic + clean + _PRIOR_DOCUMENTS)
    expected_rate = base_rate + posterior_toxic * (smoothed_rate - base_rate)
    log_odds = np.log(expected_rate / (1 - expected_rate)) - base_log_odds
    return np.where(log_odds >= _MIN_LOG_ODDS, log_odds, 0.0)


@np.vectorize(otypes=[float])
def _log_beta(first: float, second: float) -> float:
    return math.lgamma(first) + math.lgamma(second) - math.lgamma(first + second)


def _dictionary_encode_words(tokens: Spans) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct lowercase words and each token's index into them."""
    token_bytes = tokens.texts.data.translate(None, _SEPARATORS)
    raw_words = binary_column(
        token_bytes, sizes_to_offsets(tokens.ends - tokens.starts)
    ).dictionary_encode()
    lowercased = pc.utf8_lower(_decode_utf8(raw_words.dictionary))
    words = pc.utf8_trim(lowercased, _OUTER_PUNCTUATION).dictionary_encode()
    return words.dictionary, words.indices.to_numpy()[raw_words.indices.to_numpy()]


def _decode_utf8(words: pa.Array) -> pa.Array:
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [word.decode(errors="replace") for word in Texts.of(words)], pa.string()
        )


def _fingerprint(batch: pa.RecordBatch) -> Columns:
    signatures = compute_signatures(
        *shingle_sets(Texts.of(batch["text"])), _NUM_FINGERPRINTS
    ).view(np.int64)
    offsets = np.arange(len(batch) + 1) * _NUM_FINGERPRINTS
    return {
        "doc_id": batch["doc_id"],
        "fingerprints": list_column(signatures.ravel(), offsets),
    }


def _count_words(batch: pa.RecordBatch) -> Columns:
    tokens = tokenize(Texts.of(batch["text"]))
    words, codes = _dictionary_encode_words(tokens)
    text_word_keys = np.sort(tokens.owners << 32 | codes)
    text_indices, codes = np.divmod(text_word_keys[run_starts(text_word_keys)], 2**32)
    return {"term": words} | {
        name: np.bincount(codes, batch[name].to_numpy()[text_indices])
        for name in ("toxic", "clean")
    }
