"""Single-node reference logistic regression on the features produced by the reference SQL."""

from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd

from sparklane.plans import clicks_sql as sql
from tests.support.compare import run_sql


@dataclass(frozen=True)
class Examples:
    """Joined `rows` sorted by `row_id`, with sparse features in `entries` as (row index, feature index, value)."""

    rows: pd.DataFrame
    features: list[tuple]
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    positives: np.ndarray
    negatives: np.ndarray

    def only(self, mask):
        return replace(
            self, positives=self.positives * mask, negatives=self.negatives * mask
        )

    def split(self):
        """Return the training set, the holdout set and the holdout row mask."""
        usable = self.rows.usable.to_numpy()
        holdout_mask = usable & (usable.cumsum() > usable.sum() - usable.sum() // 5)
        return self.only(~holdout_mask), self.only(holdout_mask), holdout_mask

    @property
    def count(self):
        return int((self.positives + self.negatives).sum())

    def scores(self, weights):
        row_idx, feature_idx, values = self.entries
        return 1 / (
            1
            + np.exp(
                -np.bincount(row_idx, weights[feature_idx] * values, len(self.rows))
            )
        )

    def gradient(self, weights):
        row_idx, feature_idx, values = self.entries
        errors = (
            self.scores(weights) * (self.positives + self.negatives) - self.positives
        )
        return np.bincount(
            feature_idx, errors[row_idx] * values, len(self.features)
        ) / max(self.count, 1)

    def descend(self, penalty, num_iterations=50):
        weights = np.zeros(len(self.features))
        for step_size in 1 / np.sqrt(np.arange(1, num_iterations + 1)):
            weights = self._step(weights, step_size, penalty)
        return weights

    def minimum(self, penalty):
        """Return the weights that minimise the regularised loss, using many small accelerated gradient steps."""
        weights = previous = np.zeros(len(self.features))
        for _ in range(2500):
            weights, previous = (
                self._step(weights + 0.97 * (weights - previous), 0.1, penalty),
                weights,
            )
        return weights

    def auc(self, scores):
        by_score = (
            pd.DataFrame({"pos": self.positives, "neg": self.negatives})
            .groupby(scores)
            .sum()
        )
        pair_count = by_score.pos.sum() * by_score.neg.sum()
        return (
            (by_score.pos * (by_score.neg.cumsum() - by_score.neg / 2)).sum()
            / pair_count
            if pair_count
            else None
        )

    def mae(self, scores):
        return (
            (self.positives * (1 - scores) + self.negatives * scores).sum() / self.count
            if self.count
            else None
        )

    def log_loss(self, scores):
        clipped = np.clip(scores, 1e-15, 1 - 1e-15)
        return -(
            self.positives * np.log(clipped) + self.negatives * np.log(1 - clipped)
        ).sum() / max(self.count, 1)

    def _step(self, weights, step_size, penalty):
        if penalty == "L2":
            return weights * (1 - 0.01 * step_size) - step_size * self.gradient(weights)
        updated = weights - step_size * self.gradient(weights)
        return np.sign(updated) * np.maximum(np.abs(updated) - 0.01 * step_size, 0)


@cache
def examples_in(data_dir):
    labels = "if(usable, click, 0) AS positives, if(usable, impression - click, 0) AS negatives"
    joined = f"({sql.MATCHED_LOG}) JOIN (SELECT row_id, query_id, slot FROM ({sql.CHECKED_LOG})) USING (row_id)"
    rows = run_sql(data_dir, f"SELECT *, {labels} FROM {joined} ORDER BY row_id").df()
    # Sort to fix the floating-point summation order, so identical rows get exactly equal scores.
    crossed = run_sql(data_dir, f"{sql.CROSSED_FEATURES} ORDER BY ALL").df()
    feature_idx, features = pd.factorize(
        pd.Series(list(zip(crossed.kind, crossed.term, crossed.ctx)), dtype=object)
    )
    entries = (
        rows.row_id.searchsorted(crossed.row_id),
        feature_idx,
        crossed.amount.to_numpy(),
    )
    return Examples(
        rows,
        list(features),
        entries,
        rows.positives.to_numpy("int64"),
        rows.negatives.to_numpy("int64"),
    )
