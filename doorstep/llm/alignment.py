"""Local alignment of two word sequences (Smith and Waterman, 1981)."""

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def find_alignment_end(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its end offsets in the query and passage.

    Ties go to the alignment that ends earliest in the query. The scoring matrix is filled row by
    row. The gap penalty is linear, so a cumulative maximum handles all gaps within a row.
    """
    gap_costs = -GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for query_end, word in enumerate(query, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] + GAP), 0)
        row = np.maximum.accumulate(row + gap_costs) - gap_costs
        passage_end = int(row.argmax())
        if row[passage_end] > best[0]:
            best = (int(row[passage_end]), query_end, passage_end)
    return best


def find_best_alignment(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage."""
    score, query_end, passage_end = find_alignment_end(query, passage)
    _, _, length = find_alignment_end(
        query[:query_end][::-1], passage[:passage_end][::-1]
    )
    return score, passage_end - length, passage_end
