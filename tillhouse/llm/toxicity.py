"""Detects toxic passages with a maximal-scoring segment search and uses them to score documents.

Each token is scored by its log-odds of appearing in toxic text, and one linear scan finds all
maximal-scoring passages. An extreme value distribution fitted on clean documents gives each passage
a length-adjusted surprisal, so long texts are not penalized and cannot dilute a toxic passage.
Logistic regression maps a document's total surprisal to a probability.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, xxhash64

from tillhouse.functions import aliased_columns
from tillhouse.llm.arrays import list_column
from tillhouse.llm.batches import Columns, batch_function, map_batches
from tillhouse.llm.corpus import read_corpus, unwrap_rows, wrap_rows
from tillhouse.llm.segments import ExtremeValueLaw, find_maximal_segments
from tillhouse.llm.texts import Texts
from tillhouse.llm.toxic_lexicon import (
    Lexicon,
    learn_lexicon,
    tokenize,
    with_class_weights,
)
from tillhouse.llm.workspace import workspace
from tillhouse.operators.guards import require_positive

MAX_TRAINING_ROWS = 100_000
THRESHOLD = 0.3
SIGNIFICANCE = 0.01

# Hold out a quarter of the labels from training so they can be used for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"

_PASSAGE_FIELDS = {
    "start": "bigint",
    "length": "bigint",
    "log_odds": "double",
    "p_value": "double",
}
_RIDGE_PENALTY = 0.05
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the passage score distribution in clean text, and logistic calibration weights."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on three quarters of the labels."""
    scored = score_toxicity(
        read_corpus(spark, source_dir), fit_corpus_model(spark, source_dir)
    )
    return scored.select(
        "doc_id",
        *aliased_columns(
            held_out=HOLDOUT_CONDITION,
            score="score",
            predicted=f"int(score >= {THRESHOLD}D)",
            n_passages="size(passages)",
        ),
    )


def fit_corpus_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Fit a model on the documents and labels in ``source_dir``, excluding the holdout set."""
    labels = read_corpus(spark, source_dir, "labels").filter(
        f"NOT ({HOLDOUT_CONDITION})"
    )
    return fit_toxicity(read_corpus(spark, source_dir), labels)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` labelled documents, sampled by ID hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with nulls are ignored. Conflicting
    labels resolve to toxic, and an ID with several texts uses ``min(text)``. With no discriminative
    terms, every document scores the toxic base rate; with no labels, it scores about 0.
    """
    require_positive(max_training_rows=max_training_rows)
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        *aliased_columns(label="max(int(toxic))")
    )
    sampled = broadcast(doc_labels.orderBy(xxhash64("doc_id")).limit(max_training_rows))
    labelled = (
        documents.select("doc_id", "text")
        .join(sampled, "doc_id")
        .groupBy("doc_id", "label")
    )
    with workspace(documents.sparkSession) as store:
        examples = with_class_weights(
            store(labelled.agg(*aliased_columns(text="min(text)")))
        )
        lexicon = learn_lexicon(examples, store)
        schema = "toxic double, clean double, n_tokens bigint, scores array<double>"
        scored = store(map_batches(examples, _search_left_out, schema, lexicon))
        metric_exprs = (
            "n_tokens",
            "size(scores)",
            "aggregate(scores, 0D, (a, b) -> a + b)",
        )
        sum_exprs = (f"coalesce(sum(clean * {expr}), 0)" for expr in metric_exprs)
        law = ExtremeValueLaw.fitted(*scored.selectExpr(*sum_exprs).first())
        schema = "evidence double, toxic double, clean double"
        samples = np.array(map_batches(scored, _weigh_evidence, schema, law).collect())
    return ToxicityModel(
        lexicon, law, *_fit_logistic_regression(*samples.reshape(-1, 3).T)
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the toxic ``passages``; both depend only on the text.

    Each passage has a ``start`` and ``length`` in UTF-8 bytes, its ``log_odds`` and a ``p_value``
    of at most ``significance``. Null or empty text gets no passages and the minimum score. Text is
    never truncated. Existing columns are preserved unless they share an output column's name.
    Duplicate rows get identical scores, and empty input returns no rows.
    """
    spark = documents.sparkSession
    passage_ddl = ", ".join(
        f"{name}: {data_type}" for name, data_type in _PASSAGE_FIELDS.items()
    )
    schema = f"score double, passages array<struct<{passage_ddl}>>"
    score_udf = batch_function(
        spark, _judge, schema, spark.sparkContext.broadcast(model), significance
    )
    scored = wrap_rows(documents).withColumn("verdict", score_udf("row.text"))
    return unwrap_rows(scored, score="verdict.score", passages="verdict.passages")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = score_toxicity(wrap_rows(documents, text="text"), model)
    return unwrap_rows(scored.filter(f"score < {threshold}D"))


class _Passages(NamedTuple):
    """A batch's passages as flat arrays, plus the token count of each text."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    scores: np.ndarray
    n_tokens: np.ndarray


def _find_passages(
    texts: Texts, lexicon: Lexicon, leave_out_weights: np.ndarray
) -> _Passages:
    tokens = tokenize(texts)
    positions, scores = lexicon.peaks(tokens, leave_out_weights)
    scored_tokens = list(zip(positions.tolist(), scores.tolist()))
    segments = []
    for start, end in pairwise(
        np.unique(positions.searchsorted(tokens.bounds)).tolist()
    ):
        segments += find_maximal_segments(scored_tokens[start:end], lexicon.background)
    first_tokens, last_tokens, segment_scores = np.array(segments).reshape(-1, 3).T
    starts = tokens.starts[first_tokens.astype(int)]
    ends = tokens.ends[last_tokens.astype(int)]
    return _Passages(
        texts.owners(starts), starts, ends, segment_scores, np.diff(tokens.bounds)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray
) -> list[float]:
    """Fit intercept and slope by Newton's method, adding a clean zero-evidence pseudo-example."""
    features = np.column_stack([np.ones(len(evidence) + 1), np.append(evidence, 0)])
    toxic, weights = np.append(toxic, 0), np.append(toxic + clean, 1)

    def loss(coef: np.ndarray) -> float:
        log_odds = features @ coef
        return (
            weights @ np.logaddexp(0, log_odds)
            - toxic @ log_odds
            + _RIDGE_PENALTY / 2 * coef @ coef
        )

    coef = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coef)
        gradient = features.T @ (toxic - weights * probs) - _RIDGE_PENALTY * coef
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef = min((coef + step / 4**backtracks for backtracks in range(5)), key=loss)
    return [float(coef[0]), max(float(coef[1]), 0.0)]


def _search_left_out(batch: pa.RecordBatch, lexicon: Lexicon) -> Columns:
    weights = {name: batch[name].to_numpy() for name in ("toxic", "clean")}
    passages = _find_passages(
        Texts.of(batch["text"]), lexicon, np.column_stack(list(weights.values()))
    )
    offsets = passages.owners.searchsorted(np.arange(len(batch) + 1))
    return weights | {
        "n_tokens": passages.n_tokens,
        "scores": list_column(passages.scores, offsets),
    }


def _weigh_evidence(batch: pa.RecordBatch, law: ExtremeValueLaw) -> Columns:
    text_indices = batch["scores"].value_parent_indices().to_numpy()
    scores = batch["scores"].flatten().to_numpy()
    lengths = batch["n_tokens"].to_numpy()[text_indices]
    evidence = np.bincount(text_indices, law.surprise(scores, lengths), len(batch))
    return {"evidence": evidence, "toxic": batch["toxic"], "clean": batch["clean"]}


def _judge(column: pa.Array, shared: Broadcast, significance: float) -> Columns:
    model, n_texts = shared.value, len(column)
    candidates = _find_passages(Texts.of(column), model.lexicon, np.zeros((n_texts, 2)))
    surprisals = model.law.surprise(
        candidates.scores, candidates.n_tokens[candidates.owners]
    )
    fields = (
        candidates.starts,
        candidates.ends - candidates.starts,
        candidates.scores,
        np.exp(-surprisals),
    )
    is_significant = fields[-1] <= significance
    passages = pa.StructArray.from_arrays(
        [field[is_significant] for field in fields], list(_PASSAGE_FIELDS)
    )
    offsets = candidates.owners[is_significant].searchsorted(np.arange(n_texts + 1))
    evidence = np.bincount(candidates.owners, surprisals, n_texts)
    return {
        "score": _sigmoid(model.intercept + model.slope * evidence),
        "passages": list_column(passages, offsets),
    }
