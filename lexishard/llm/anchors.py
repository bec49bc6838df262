"""Minimizer anchors (Roberts et al., 2004) for byte windows. Identical windows share an anchor."""

from __future__ import annotations

import numpy as np

from lexishard.llm import flat

CHUNK_WINDOWS = 1 << 15


def compute_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Group the windows of all texts into runs of consecutive windows with the same anchor.

    A window's ``anchor`` is the minimum hash of its substrings of ``anchor_length`` bytes. Each run
    covers ``n_windows`` windows from offset ``start`` in the text at index ``text``. ``sightings``
    is the number of distinct positions at which the anchor occurs, which exceeds one in periodic
    text.
    """
    chunk_starts = range(0, len(data) - window_size + 1, CHUNK_WINDOWS)
    chunks = [
        _compute_chunk_runs(data, start, window_size, anchor_length)
        for start in chunk_starts
    ]
    run_starts, anchors, anchor_counts = np.concatenate(
        [np.zeros((3, 0), np.int64), *chunks], axis=1
    )

    ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, ends]))
    boundaries = boundaries[flat.run_start_mask(boundaries)]
    text_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < ends[text_ids]
    starts = boundaries[:-1][in_bounds]
    text_ids = text_ids[in_bounds]
    run_ids = np.searchsorted(run_starts, starts, "right") - 1
    return {
        "text": text_ids,
        "anchor": anchors[run_ids],
        "start": starts - offsets[text_ids],
        "n_windows": np.diff(boundaries)[in_bounds],
        "sightings": anchor_counts[run_ids],
    }


def _compute_chunk_runs(
    data: np.ndarray, start: int, window_size: int, anchor_length: int
) -> np.ndarray:
    """Return each run's first window, anchor and anchor count for one CPU-cache-sized chunk."""
    chunk = data[start : start + CHUNK_WINDOWS + window_size - 1]
    itemsize = 4 if anchor_length >= 4 else 1
    hashes = np.ndarray(
        len(chunk) - itemsize + 1, f"<u{itemsize}", chunk, strides=(1,)
    ).astype(np.uint64)
    for level, step in enumerate(_doubling_steps(itemsize, anchor_length)):
        hashes = (
            hashes[:-step] * pow(int(flat.GOLDEN_RATIO_64), 1 << level, 1 << 64)
            + hashes[step:]
        )
    hashes = flat.mix64(hashes)

    # Pack the position into the low bits, so one sliding minimum finds both hash and position.
    position_bits = (CHUNK_WINDOWS + window_size).bit_length()
    minimizers = hashes >> position_bits << position_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(1, window_size - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    changes = np.flatnonzero(flat.run_start_mask(minimizers))
    anchors = hashes[minimizers[changes] & ((1 << position_bits) - 1)].view(np.int64)
    run_starts = np.flatnonzero(flat.run_start_mask(anchors))
    return np.stack(
        [
            start + changes[run_starts],
            anchors[run_starts],
            np.diff(run_starts, append=len(changes)),
        ]
    )


def _doubling_steps(span: int, target_span: int) -> list[int]:
    """Return the shifts that widen each element's span to ``target_span`` by doubling.

    At each step, the caller combines the array with a shifted copy of itself.
    """
    steps = []
    while span < target_span:
        steps.append(min(span, target_span - span))
        span += steps[-1]
    return steps
