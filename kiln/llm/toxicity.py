"""Score documents for toxicity by weak supervision.

Voters are single words (a lexicon) and word beginnings (patterns) that vote
"toxic" when a document holds them and abstain otherwise.  They are picked by
how much more often they occur in texts marked toxic.  A generative label
model then estimates how reliable each voter is and how much voters repeat
each other, which gives every training text a probability of being toxic.  A
linear classifier learns these probabilities and scores all documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.runtime import materialize

#: Common insults in English, German, French and Spanish: voters from the
#: start, unless the examples speak against them; those that no example holds
#: weigh as much as a usual voter.
INSULTS = (
    "arschloch", "bastard", "blöd", "clown", "connard", "crétin", "disgusting", "dumb", "dumm",
    "estúpido", "fool", "garbage", "idiot", "idiota", "imbécile", "imbécil", "jerk", "loser",
    "moron", "pathetic", "pendejo", "salaud", "scum", "stupid", "stupide", "trash", "trottel",
    "ugly", "useless", "vermin", "worthless",
)
_WORD = re.compile(r"[^\W\d_]{3,}")
#: Lengths of the word beginnings that serve as patterns.
_BEGINNINGS = (4, 5, 6)


def traits(text: str | None) -> set[str]:
    """What voters look for: words, and word beginnings with a ``*`` after them."""
    words = set(_WORD.findall((text or "").lower()))
    out = set(words)
    for n in _BEGINNINGS:
        out |= {w[:n] + "*" for w in words if len(w) >= n}
    return out


@dataclass(frozen=True)
class Model:
    """A linear classifier over voters."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        words = set(_WORD.findall((text or "").lower()))
        held = words & self.weights.keys()
        for n in _BEGINNINGS:
            held |= {w[:n] + "*" for w in words} & self.weights.keys()
        total = self.bias + sum(self.weights[v] for v in sorted(held))
        return float(1 / (1 + np.exp(-min(max(total, -30.0), 30.0))))


def label_model(votes: np.ndarray, toxic: np.ndarray, times: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of each text (row) of being toxic, from its votes (columns).

    A row stands for as many equal texts as ``times`` says.
    ``toxic`` only starts the estimate: the voters' accuracies and the share
    of toxic texts are then fitted to the votes by expectation maximisation.
    A voter that agrees with others beyond what the class explains counts for
    correspondingly less.  A voter that abstains says nothing, but that all
    abstain is a vote of its own.
    """
    votes = np.c_[votes, votes.sum(axis=1) == 0].astype(np.float64)
    belief = np.where(toxic > 0, 0.9, 0.1)
    for _ in range(rounds):
        classes = np.stack([1 - belief, belief]) * times
        size = classes.sum(axis=1, keepdims=True) + 1.0
        fires = (classes @ votes + 0.01) / (size + 0.02)
        # Correlation of the voters within each class, weighted by class size.
        shared = np.zeros((votes.shape[1], votes.shape[1]))
        for c in (0, 1):
            away = (votes - fires[c]) * np.sqrt(classes[c])[:, None]
            spread = np.sqrt((away ** 2).sum(axis=0)) + 1e-9
            shared += (away.T @ away) / np.outer(spread, spread) * (size[c] / size.sum())
        np.fill_diagonal(shared, 1.0)
        worth = 1 / np.maximum(1.0, np.where(shared > 0.1, shared, 0.0).sum(axis=1))
        odds = votes @ (worth * np.log(fires[1] / fires[0])) + np.log(size[1] / size[0])
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(updated - belief).max() < 1e-4:
            return updated
        belief = updated
    return belief


def fit_linear(votes: np.ndarray, target: np.ndarray, times: np.ndarray, ridge: float = 1.0,
               rounds: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by Newton's method, with ``times`` texts in each row."""
    x = np.c_[votes.astype(np.float64), np.ones(len(votes))]
    penalty = np.r_[np.full(votes.shape[1], ridge), 1e-3]
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (times * p * (1 - p))) @ x + np.diag(penalty),
                               x.T @ (times * (target - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(examples: DataFrame, max_examples: int = 20_000, max_voters: int = 2000,
          min_evidence: float = 8.0, min_accuracy: float = 0.95) -> Model:
    """Fit a model to ``examples``: ``id``, ``text`` and ``toxic`` (0 or 1).

    At most ``max_examples`` rows are used, taken in the order of a hash of the
    id and text; rows without a label are left out.  A voter is
    taken if ``min_accuracy`` of the texts that hold it are toxic, and if that
    would arise by accident with a chance of about exp(-``min_evidence``), so
    that rare words of clean texts are no voters.  Known insults need no such proof.
    Where more than ``max_voters`` qualify, those with the most evidence are taken.
    Without toxic examples every score is near 0.
    """
    labelled = examples.where(F.col("toxic").isNotNull())
    sample = materialize(
        labelled.select("text", "toxic").orderBy(F.xxhash64("id", "text")).limit(max_examples)
        .repartition(examples.sparkSession.sparkContext.defaultParallelism), "toxicity-sample")

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            toxic, clean = Counter(), Counter()
            for text, label in zip(frame["text"], frame["toxic"], strict=True):
                (toxic if label else clean).update(traits(text))
            names = list(toxic.keys() | clean.keys())
            yield pd.DataFrame({"voter": pd.Series(names, dtype=object), "toxic": [toxic[v] for v in names],
                                "clean": [clean[v] for v in names]})

    n_toxic, n = sample.agg(F.count_if(F.col("toxic") != 0), F.count(F.lit(1))).first()
    share = (n_toxic + 0.5) / (n + 1)
    counts = (sample.mapInPandas(count, "voter string, toxic long, clean long")
              .groupBy("voter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    evidence = (F.col("toxic") * F.log(part / share) + F.when(F.col("clean") > 0, F.col("clean")
                * F.log((1 - part) / (1 - share))).otherwise(0.0))
    listed, right = F.col("voter").isin(*INSULTS), (F.col("toxic") > 0) & (part >= min_accuracy)
    picked = (counts.select("voter", right.alias("right"), F.when(right, evidence).alias("evidence"))
              .where(listed | (F.col("evidence") >= min_evidence))
              .orderBy(F.desc_nulls_last("evidence"), "voter").limit(max_voters + len(INSULTS))).collect()
    voters = [r["voter"] for r in picked if r["right"]][:max_voters]
    if not voters:
        return Model({}, float(np.log((n_toxic + 0.01) / (n - n_toxic + 1))))

    place = {v: i for i, v in enumerate(voters)}

    @F.pandas_udf("array<int>")
    def cast(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(place[v] for v in traits(t) & place.keys()))

    # Texts with the same votes count as one row; most have none.
    rows = (sample.select(cast("text").alias("votes"), (F.col("toxic") != 0).alias("toxic"))
            .groupBy("votes", "toxic").agg(F.count(F.lit(1)).alias("times")).orderBy("votes", "toxic").collect())
    votes = np.zeros((len(rows), len(voters)), dtype=np.float32)
    for i, r in enumerate(rows):
        votes[i, r["votes"]] = 1
    times = np.array([r["times"] for r in rows], dtype=np.float64)
    belief = label_model(votes, np.array([r["toxic"] for r in rows]), times)
    weights, bias = fit_linear(votes, belief, times)
    unseen = set(INSULTS) - {r["voter"] for r in picked}
    return Model(dict.fromkeys(unseen, float(np.median(weights))) | dict(zip(voters, weights.tolist(), strict=True)), bias)


def held_out(id_col: Column) -> Column:
    """A fixed quarter of all ids, which training never sees."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def examples(documents: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Training rows for ``train``: labelled documents outside the held-out quarter.

    Labels without a value are left out.  The labels are cut to ``max_examples``
    rows (by a hash of the id) before they meet the documents.
    """
    known = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
             .select(F.col("doc_id").alias("id"), "toxic").orderBy(F.xxhash64("id"), "toxic")
             .limit(max_examples))
    return (documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("id"))
            .select("id", "text", "toxic"))


def score(documents: DataFrame, model: Model, text_col: str = "text") -> Column:
    """Column of scores from 0 to 1; null counts as an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score).astype("float64")

    return of(F.col(text_col))
