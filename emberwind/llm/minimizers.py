"""Content-defined chunking with minimizers: identical windows get the same anchor at any offset.

A window's anchor (minimizer) is its fixed-length substring with the smallest hash, the leftmost on
a tie (Schleimer, Wilkerson and Aiken, 2003). Adjacent windows usually share an anchor.
"""

from __future__ import annotations

import numpy as np

from emberwind.llm.arrays import run_starts
from emberwind.llm.texts import ByteSpans, TextBatch

_WINDOW_BATCH_SIZE = 1 << 15
_MULTIPLIER = np.uint32(0x9E3779B1)


def minimizer_runs(
    texts: TextBatch, window_size: int, anchor_size: int
) -> tuple[ByteSpans, np.ndarray]:
    """Return the runs of window start offsets that share an anchor, and each anchor's hash.

    Sizes are in bytes. Every window that lies within a single text starts in exactly one run. The
    texts must be concatenated without a separator.
    """
    n_windows = max(len(texts.data) - window_size + 1, 0)
    starts, anchors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        data = texts.data[
            batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1
        ]
        positions = _minimizer_positions(data, window_size, anchor_size)
        boundaries = run_starts(positions)
        starts.append(boundaries + batch_start)
        anchors.append(positions[boundaries].astype(np.int64) + batch_start)
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    boundaries = run_starts(anchors)
    starts, anchors = starts[boundaries], anchors[boundaries]

    text_indices = np.searchsorted(texts.offsets, anchors, side="right") - 1
    ends = np.minimum(
        np.append(starts, n_windows)[1:],
        texts.offsets[text_indices + 1] - window_size + 1,
    )
    starts = np.maximum(starts, texts.offsets[text_indices])
    starts, ends, text_indices, anchors = (
        a[starts < ends] for a in (starts, ends, text_indices, anchors)
    )
    return ByteSpans(starts, ends, text_indices), texts.hashes(
        ByteSpans(anchors, anchors + anchor_size, text_indices)
    )


def _minimizer_positions(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return each window's anchor offset, computing hashes and sliding minima by doubling."""
    hashes = data.astype(np.uint32)
    for step in doubling_steps(1, anchor_size):
        mixed = hashes[:-step] * _MULTIPLIER
        mixed ^= mixed >> 15
        hashes = np.add(mixed, hashes[step:], out=mixed)
    keys = (hashes * _MULTIPLIER).astype(np.uint64) << 32
    keys |= np.arange(len(keys), dtype=np.uint64)
    for step in doubling_steps(1, window_size - anchor_size + 1):
        keys = np.minimum(keys[:-step], keys[step:])
    return keys.astype(np.uint32)


def doubling_steps(length: int, target: int) -> list[int]:
    """Return the increments that grow `length` to `target` by doubling, capping the last one."""
    steps = []
    while length < target:
        steps.append(min(length, target - length))
        length += steps[-1]
    return steps
