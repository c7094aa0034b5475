"""Compute cluster sizes with :func:`coterie.functions.parcels.shuffle_by_key`, given a label column per clustering."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from coterie.functions.parcels import run_starts

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_members(clusterings: pa.Table) -> np.ndarray:
    """Emit the label, column index and partial member count of each cluster in this chunk."""
    label_counts = (
        np.unique(column.to_numpy(), return_counts=True)
        for column in clusterings.columns
    )
    return np.hstack(
        [
            [labels, np.full(len(labels), index), n]
            for index, (labels, n) in enumerate(label_counts)
        ]
    )


def add_members(
    labels: np.ndarray, positions: np.ndarray, n_members: np.ndarray
) -> Sequence[np.ndarray]:
    """Sum the partial counts and return the column index, label and size of each cluster."""
    order = np.lexsort((labels, positions))
    starts = run_starts(labels[order], positions[order])
    return (
        positions[order[starts]].astype(np.int32),
        labels[order[starts]],
        np.add.reduceat(n_members[order], starts),
    )
