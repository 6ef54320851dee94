"""A chain of linear classifiers for text categories.

The labels table names the categories. They are predicted in a fixed order:
each model sees a text's features and the probabilities of the categories
before it, so that what is known of one category (junk is seldom an insult)
helps with the next. For training, those earlier probabilities come from
models that did not see the text (out-of-fold predictions), as they will when
new texts are classified.

Features are how often words start in some way, which holds up under
inflection, and three measures of the text as a whole. Each model picks the
word starts that differ most between its two classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from obsflow.llm.shingles import prefix_hashes
from obsflow.session import ship_library

TRAINING_ROWS = 8000  # labelled texts a chain is fitted on, about
FOLDS = 3
WORD_FEATURES = 128
PREFIXES = (4, 5)
THRESHOLD = 0.5
_SPACE = 1 << 20


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """The hashed starts of a text's words, how much of the text has each (1:
    one word in fifty or more), and three measures: the share of bytes outside
    words, the share of repeated words, and the log length."""
    starts, letters, size = prefix_hashes(text, PREFIXES)
    distinct, counts = np.unique(starts % _SPACE, return_counts=True)
    rates = np.minimum(1, 50 * counts / (len(starts) / len(PREFIXES) + 20))
    repeated = 1 - len(distinct) / len(starts) if len(starts) else 0.0
    return distinct.astype(np.int32), rates.astype(np.float32), [1 - letters / size if size else 0.0, repeated, np.log1p(size) / 10]


Words = tuple[np.ndarray, np.ndarray]  # hashed word starts in order, and their rates


@dataclass
class LinearModel:
    """Logistic regression over chosen word starts and dense columns."""

    chosen: np.ndarray
    weights: np.ndarray

    def design(self, words: list[Words], dense: np.ndarray) -> np.ndarray:
        x = np.zeros((len(words), len(self.chosen)))
        for row, (found, rates) in zip(x, words):
            _, here, there = np.intersect1d(self.chosen, found, assume_unique=True, return_indices=True)
            row[here] = rates[there]
        return np.hstack([x, dense, np.ones((len(words), 1))])

    def probability(self, words: list[Words], dense: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.design(words, dense) @ self.weights, -30, 30)))


def fit_linear(words: list[Words], dense: np.ndarray, y: np.ndarray) -> LinearModel:
    """Choose the word starts that tell most about ``y``, then fit by Newton's
    method with a small ridge penalty."""
    sums, squares = np.zeros((2, _SPACE)), np.zeros(_SPACE)
    for (found, rates), k in zip(words, y.astype(int)):
        sums[k, found] += rates
        squares[found] += rates * rates
    means = sums / np.maximum([[np.sum(y == 0)], [np.sum(y == 1)]], 1)
    spread = squares / len(y) - (sums.sum(axis=0) / len(y)) ** 2
    apart = (means[1] - means[0]) ** 2 / (np.maximum(spread, 0) + 1e-4)
    model = LinearModel(np.sort(np.argsort(-apart, kind="stable")[:WORD_FEATURES]).astype(np.int32), np.zeros(0))
    x = model.design(words, dense)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    model.weights = w
    return model


def fit_chain(words: list[Words], dense: np.ndarray, labels: np.ndarray, folds: int = FOLDS) -> list[LinearModel]:
    """One model per column of ``labels``, in order."""
    models, fold = [], np.arange(len(words)) % folds
    for y in labels.T:
        models.append(fit_linear(words, dense, y))
        outside = np.zeros(len(words))
        for k in range(folds if len(words) >= folds else 0):
            rest, held = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            model = fit_linear([words[i] for i in rest], dense[rest], y[rest])
            outside[held] = model.probability([words[i] for i in held], dense[held])
        dense = np.hstack([dense, outside[:, None]])
    return models


def chain_probabilities(models: list[LinearModel], words: list[Words], dense: np.ndarray) -> np.ndarray:
    for model in models:
        dense = np.hstack([dense, model.probability(words, dense)[:, None]])
    return dense[:, dense.shape[1] - len(models) :]


_PACKED = {"words": np.int32, "rates": np.float32, "dense": np.float64}  # how features travel to the driver


def _featurised(batches):
    for batch in batches:
        found = [text_features(text) for text in batch["text"]]
        packed = {name: [np.asarray(f[i], dtype=kind).tobytes() for f in found] for i, (name, kind) in enumerate(_PACKED.items())}
        yield batch.drop(columns="text").assign(**packed)


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], training_rows: int = TRAINING_ROWS) -> list[LinearModel]:
    """Fit the chain on about ``training_rows`` labelled documents, chosen by
    a hash of their id. Rows with a null id or label are left out; without any
    labelled document, every probability is one half."""
    ship_library(docs.sparkSession)
    usable = labels.select("doc_id", *(F.col(c).cast("double") for c in categories)).na.drop().dropDuplicates(["doc_id"])
    share = min(1.0, training_rows / max(usable.count(), 1))
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    schema = "doc_id bigint, " + "".join(f"{c} double, " for c in categories) + "words binary, rates binary, dense binary"
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").mapInPandas(_featurised, schema).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    if rows.empty:
        return [LinearModel(np.empty(0, np.int32), np.zeros(4 + k)) for k in range(len(categories))]
    words, rates, dense = ([np.frombuffer(x, dtype=kind) for x in rows[name]] for name, kind in _PACKED.items())
    return fit_chain(list(zip(words, rates)), np.stack(dense), rows[list(categories)].to_numpy())


def _classifier(models: list[LinearModel]):
    @F.pandas_udf(ArrayType(DoubleType()))
    def classify(texts: pd.Series) -> pd.Series:
        found = [text_features(text) for text in texts]
        if not found:
            return pd.Series([], dtype=object)
        return pd.Series(list(chain_probabilities(models, [f[:2] for f in found], np.array([f[2] for f in found]))))

    return classify


def _with_junk(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``toxic`` (1 where its probability is at least
    one half), ``p_junk`` and ``p_toxic``.

    A null or empty text has no words and is not toxic unless most labelled
    texts are. Repeated rows are scored each; other columns are ignored.
    """
    scores = _classifier(train_chain(docs, _with_junk(labels), ("junk", "toxic")))
    return docs.select("doc_id", scores("text").alias("p")).select(
        "doc_id",
        (F.col("p")[1] >= THRESHOLD).cast("int").alias("toxic"),
        F.col("p")[0].alias("p_junk"),
        F.col("p")[1].alias("p_toxic"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain does not find toxic, with all their columns."""
    scores = _classifier(train_chain(docs, _with_junk(labels), ("junk", "toxic")))
    return docs.filter(scores("text")[1] < THRESHOLD)
