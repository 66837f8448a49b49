"""Smith-Waterman local alignment of word sequences."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    score: int
    start: int
    end: int


def _find_best_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the highest score and the exclusive end offsets in item and passage of the first cell with that score.

    Only one row of the scoring matrix is kept in memory. Because the gap penalty is linear, gaps along
    a row reduce to a running maximum, so each row takes only a few vectorized operations.
    """
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row, best = np.zeros_like(gap_costs), (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP
        )
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        if row[passage_end := row.argmax()] > best[0]:
            best = (int(row[passage_end]), item_end, int(passage_end))
    return best


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment and its span in the passage. A second, reversed pass finds the start."""
    score, item_end, passage_end = _find_best_cell(item, passage)
    return Alignment(
        score,
        passage_end
        - _find_best_cell(item[:item_end][::-1], passage[:passage_end][::-1])[2],
        passage_end,
    )
