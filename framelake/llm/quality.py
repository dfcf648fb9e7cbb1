"""A quality classifier that learns from unlabelled documents by co-training.

Two logistic regression models use separate views of a document: its content and its page metadata.
In each round, each model's most confident predictions become pseudo-labels for the other (Blum and
Mitchell, 1998). The combined score multiplies their calibrated odds.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framelake.functions.arrow import binary_rows, get_binary_buffer, column_to_numpy
from framelake.llm.batches import as_struct, apply_batched_udf
from framelake.llm.words import TokenizedTexts, hash_skipgrams, tokenize
from framelake.operators.ordered import top_k_per_key
from framelake.storage.scratch import materialize

VIEWS = ("content", "metadata")

_WORD_BUCKETS = 96
_METADATA_BUCKETS = 192
_LONGEST_WORD = 14
_CALIBRATION_MODULUS = 4
_N_SALTS = 256
_NEWTON_STEPS, _SETTLED = 50, 1e-4

# Byte classes whose relative frequencies are used as features. Class 0 covers all other bytes.
_BYTE_GROUPS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
_BYTE_CLASSES = np.array(
    [
        sum(idx for idx, group in enumerate(_BYTE_GROUPS, 1) if chr(b) in group)
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class CoTraining:
    """Co-training hyperparameters.

    At most ``max_labelled`` labelled documents are sampled by hash, and a quarter of them are held
    out for calibration. Each round scores all remaining documents, and each view pseudo-labels up
    to ``per_round`` per class whose predicted probability is at least ``confidence``.
    """

    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 500
    confidence: float = 0.95
    ridge: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """The calibrated logistic regression weights for each view, and the prior log-odds."""

    weights: dict[str, np.ndarray]
    prior: float
    n_pseudo_labels: dict[str, int]


def page_metadata() -> list[Column]:
    """Return the default metadata features: source, language, and bucketed length and layout."""
    size = F.octet_length("text") + 1
    n_lines, n_words = (
        size - F.octet_length(F.replace("text", F.lit(c))) for c in "\n "
    )
    lengths = F.log2(F.greatest("n_chars", F.lit(1))), F.log2(n_lines)
    avg_lengths = 2 * F.log2(size / n_lines), 6 * F.log2(size / n_words)
    return [F.col("source"), F.col("lang"), *map(F.floor, lengths + avg_lengths)]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTraining = CoTraining(),
    metadata: Sequence[Column] | None = None,
) -> QualityModel:
    """Co-train a model on ``docs``, given ``quality`` labels (0 or 1) for some ``doc_id`` values.

    Labels that are null, conflict or match no document containing words are ignored. Duplicate
    documents count once. With no labels, the model scores every text 0.5.
    """
    features = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("key"),
        apply_batched_udf(_content_view, "binary", "text").alias("content"),
        _metadata_view(metadata).alias("metadata"),
    )
    features = materialize(features.filter("content IS NOT NULL"))
    valid = labels.selectExpr("doc_id", "int(quality) AS label").filter(
        "label IN (0, 1)"
    )
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    keys = (
        features.select("doc_id", "key")
        .distinct()
        .join(consistent, "doc_id")
        .drop("doc_id")
    )
    labelled = _collect_examples(
        features, keys.orderBy("key").limit(config.max_labelled)
    )

    is_holdout = np.arange(len(labelled)) % _CALIBRATION_MODULUS == 0
    calibration = labelled.filter(is_holdout)
    train_sets = dict.fromkeys(VIEWS, labelled.filter(~is_holdout))
    weights = {
        view: _fit_view(view, train_sets[view], calibration, config.ridge)
        for view in VIEWS
    }
    for _ in range(config.rounds):
        used = pa.concat_tables([calibration, *train_sets.values()]).select(["key"])
        pool = features.join(
            F.broadcast(docs.sparkSession.createDataFrame(used)), "key", "left_anti"
        )
        selected = _collect_examples(
            features, _select_pseudo_labels(pool, weights, config)
        )
        if not len(selected):
            break
        for view in VIEWS:
            new_rows = selected.filter(
                column_to_numpy(selected, "teacher") != view
            ).drop_columns("teacher")
            train_sets[view] = pa.concat_tables(
                [train_sets[view], new_rows.cast(labelled.schema)]
            )
            weights[view] = _fit_view(view, train_sets[view], calibration, config.ridge)

    base_rate = (
        _soft_targets(column_to_numpy(calibration, "label")).mean()
        if len(calibration)
        else 0.5
    )
    n_pseudo_labels = {
        view: len(rows) - int((~is_holdout).sum()) for view, rows in train_sets.items()
    }
    return QualityModel(
        weights, float(np.log(base_rate / (1 - base_rate))), n_pseudo_labels
    )


def quality_scores(
    model: QualityModel, metadata: Sequence[Column] | None = None
) -> Column:
    """Return a struct of ``content``, ``metadata`` and ``combined`` probabilities of high quality.

    Pass the same ``metadata`` used in training. Null metadata values form their own category. A
    ``text`` that is null or has no words scores 0 in every field. No shuffle is required.
    """
    schema = "struct<content: double, metadata: double, combined: double>"
    return apply_batched_udf(
        partial(_score_texts, model), schema, "text", _metadata_view(metadata)
    )


def _collect_examples(features: DataFrame, keys: DataFrame) -> pa.Table:
    """Collect the features for a bounded set of keys to the driver, in deterministic order."""
    examples = features.drop("doc_id").join(F.broadcast(keys), "key")
    examples = examples.groupBy(*keys.columns).agg(
        *(F.min(view).alias(view) for view in VIEWS)
    )
    return examples.toArrow().sort_by([(name, "ascending") for name in keys.columns])


def _select_pseudo_labels(
    pool: DataFrame, weights: dict, config: CoTraining
) -> DataFrame:
    schema = "struct<content: double, metadata: double>"
    logits = apply_batched_udf(
        lambda *views: as_struct(**_log_odds(weights, *views)), schema, *VIEWS
    )
    predictions = pool.select("key", logits.alias("odds")).select("key", "odds.*")
    predictions = predictions.unpivot("key", list(VIEWS), "teacher", "odds").selectExpr(
        "key",
        "double(odds > 0) AS label",
        "teacher",
        "round(abs(odds), 6) AS certainty",
    )
    threshold = float(np.log(config.confidence / (1 - config.confidence)))
    confident = predictions.filter(F.col("certainty") >= threshold)
    # There are only four groups, so take a salted partial top-k first to avoid skew.
    group_by = ["teacher", "label"]
    order_by = [F.desc("certainty"), "key"]
    candidates = top_k_per_key(
        confident,
        [*group_by, F.pmod("key", F.lit(_N_SALTS))],
        order_by,
        config.per_round,
    )
    return top_k_per_key(candidates, group_by, order_by, config.per_round).select(
        "key", "label", "teacher"
    )


def _metadata_view(metadata: Sequence[Column] | None) -> Column:
    fields = enumerate(page_metadata() if metadata is None else metadata)
    hashes = (F.xxhash64(F.lit(idx), value.cast("string")) for idx, value in fields)
    return F.array(*(F.pmod(h, F.lit(_METADATA_BUCKETS)).cast("short") for h in hashes))


def _content_view(texts: pa.Array) -> pa.Array:
    """Extract byte-class, word-length and hashed-word frequencies, plus n-gram repetition rates."""
    words = tokenize(texts)
    doc_indices = words.owners
    n_words = np.maximum(words.counts, 1)[:, None]

    def compute_frequencies(buckets: np.ndarray, n_buckets: int) -> np.ndarray:
        counts = np.bincount(
            doc_indices * n_buckets + buckets, minlength=len(texts) * n_buckets
        )
        return counts.reshape(len(texts), n_buckets) / n_words

    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(c, np.uint8), minlength=256) for c in contents]
    )
    class_counts = byte_counts @ np.eye(len(_BYTE_GROUPS) + 1)[_BYTE_CLASSES]
    features = [
        class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1),
        compute_frequencies(np.minimum(words.sizes, _LONGEST_WORD) - 1, _LONGEST_WORD),
        compute_frequencies(
            (words.hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        *(
            _count_repeated_ngrams(words, doc_indices, n)[:, None] / n_words
            for n in (1, 3)
        ),
    ]
    packed = binary_rows(np.sqrt(np.hstack(features)).astype(np.float16).view(np.uint8))
    return packed.take(pa.array(np.arange(len(texts)), mask=words.counts == 0))


def _count_repeated_ngrams(
    words: TokenizedTexts, doc_indices: np.ndarray, n: int
) -> np.ndarray:
    """Count, for each text, the word n-grams that repeat an earlier one."""
    in_bounds = np.arange(len(doc_indices)) + n <= words.bounds[doc_indices + 1]
    ngram_hashes = (hash_skipgrams(words.hashes, range(n)) >> 24).view(np.int64)
    keys = np.sort((doc_indices << 40 | ngram_hashes)[in_bounds])
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(words.counts)
    )


def _design_matrix(view: str, values: pa.Array) -> np.ndarray:
    """Build the feature matrix for a view, with a trailing intercept column of ones."""
    if view == "content":
        n_features = len(_BYTE_GROUPS) + 1 + _LONGEST_WORD + _WORD_BUCKETS + 2
        features = np.frombuffer(get_binary_buffer(values), np.float16).reshape(
            -1, n_features
        )
    else:
        features = np.zeros((len(values), _METADATA_BUCKETS), np.float16)
        rows = np.repeat(np.arange(len(values)), values.value_lengths())
        features[rows, values.flatten().to_numpy()] = 1
    return np.hstack([features, np.ones((len(values), 1))])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge / 2 * weights @ weights

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ weights)
        scaled = features * np.sqrt(probs * (1 - probs))[:, None]
        gradient = features.T @ (probs - targets) + ridge * weights
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        while gradient @ step > _SETTLED and loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if gradient @ step <= _SETTLED:
            return weights
    raise ArithmeticError("the logistic regression did not settle")


def _soft_targets(labels: np.ndarray) -> np.ndarray:
    """Return Platt's smoothed targets, which prevent overconfidence on small or separable data."""
    n_pos = labels.sum()
    return np.where(
        labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (len(labels) - n_pos + 2)
    )


def _fit_view(
    view: str, train_set: pa.Table, calibration: pa.Table, ridge: float
) -> np.ndarray:
    """Fit one view's model, then calibrate it by Platt scaling on held-out true labels."""
    x_train, x_holdout = (
        _design_matrix(view, rows[view].combine_chunks())
        for rows in (train_set, calibration)
    )
    weights = _fit_logistic(x_train, column_to_numpy(train_set, "label"), ridge)
    x_platt = np.column_stack([x_holdout @ weights, x_holdout[:, -1]])
    scale, shift = _fit_logistic(
        x_platt, _soft_targets(column_to_numpy(calibration, "label")), ridge
    )
    return np.append(weights[:-1] * scale, weights[-1] * scale + shift)


def _log_odds(
    weights: dict[str, np.ndarray], *views: pa.Array
) -> dict[str, np.ndarray]:
    return {
        view: _design_matrix(view, values) @ weights[view]
        for view, values in zip(VIEWS, views)
    }


def _score_texts(model: QualityModel, texts: pa.Array, metadata: pa.Array) -> pa.Array:
    content = _content_view(texts)
    has_words = content.is_valid()
    logits = _log_odds(
        model.weights, content.filter(has_words), metadata.filter(has_words)
    )
    logits["combined"] = sum(logits.values()) - model.prior
    scores = np.zeros((len(logits), len(texts)))
    scores[:, has_words.to_numpy(zero_copy_only=False)] = _sigmoid(
        np.array(list(logits.values()))
    )
    return as_struct(**dict(zip(logits, scores)))
