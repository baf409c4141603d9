"""Scoring of non-adjacent pairs, in Spark SQL and in NumPy for one tile of hub neighbours."""

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LEAST_INTIMACY = 0.001

FEATURES = (
    "ln(mutual_friends)",
    f"ln({_LEAST_INTIMACY} + intimacy)",
    "ln(least(friends, theirs))",
    "ln(greatest(friends, theirs))",
)
TARGET_COLUMNS = [
    "crowd",
    "wanted",
    "friends",
    "target",
    "size",
    "theirs",
    "mutual_friends",
]


class PairScore(NamedTuple):
    """Weights for ``FEATURES``. The first two must be non-negative.

    The defaults rank by mutual friend count alone.
    """

    mutual_friends: float = 1.0
    intimacy: float = 0.0
    smaller_degree: float = 0.0
    greater_degree: float = 0.0

    def sql(self) -> str:
        """Return SQL for the weighted sum, rounded so floating-point error cannot break ties.

        Zero-weight features are omitted so that Spark can prune their columns.
        """
        terms = (
            f"{weight}D * {feature}"
            for weight, feature in zip(self, FEATURES)
            if weight
        )
        return f"round({' + '.join(terms) or '0D'}, 9)"


def top_scoring_targets(
    sources: pa.Table, targets: pa.Table, score: PairScore, min_mutual: int
) -> pa.Table:
    """Return the top ``wanted`` target groups for each source group, scored on shared hubs.

    Both tables have ``crowd`` (the group ID), ``hubs`` and ``friends``. Ties are broken by the
    smaller target ID.
    """
    targets = targets.sort_by("crowd")
    ids = targets["crowd"].to_numpy()
    degrees = targets["friends"].to_numpy()
    sizes = targets["size"].to_numpy()
    log_degrees = np.log(degrees)
    rows_by_hub = defaultdict(list)
    for row, hubs in enumerate(targets["hubs"].to_pylist()):
        for hub in hubs:
            rows_by_hub[hub].append(row)
    rows_by_hub, empty = {
        hub: np.array(rows) for hub, rows in rows_by_hub.items()
    }, np.empty(0, int)

    results = [[empty] * len(TARGET_COLUMNS)]
    for source in sources.to_pylist():
        mutual_counts = np.bincount(
            np.concatenate([rows_by_hub.get(hub, empty) for hub in source["hubs"]])
        )
        rows, source_log_degree = np.flatnonzero(mutual_counts >= min_mutual), np.log(
            source["friends"]
        )
        scores = score.mutual_friends * np.log(mutual_counts[rows])
        scores += score.smaller_degree * np.minimum(
            source_log_degree, log_degrees[rows]
        )
        scores += score.greater_degree * np.maximum(
            source_log_degree, log_degrees[rows]
        )
        rows = rows[np.argsort(-scores.round(9), kind="stable")[: source["wanted"]]]
        source_columns = (
            np.full(len(rows), source[name]) for name in ("crowd", "wanted", "friends")
        )
        results.append(
            [
                *source_columns,
                ids[rows],
                sizes[rows],
                degrees[rows],
                mutual_counts[rows],
            ]
        )
    return pa.table(list(map(np.concatenate, zip(*results))), TARGET_COLUMNS)
