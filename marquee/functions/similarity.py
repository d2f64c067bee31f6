"""String scores used by title matching, and their Arrow-batched UDFs.

* ``token_set_score``: the 0-100 token-set score between two titles. Both are
  lower-cased and split on white space into token sets (punctuation stays).
  With I the sorted shared tokens and A, B the sorted remainders: an empty
  title scores 0; a non-empty I with A or B empty scores 100; otherwise the
  best of r(I, I+A), r(I, I+B) and r(I+A, I+B) on space-joined text, where
  r = 200 * LCS / (len1 + len2) and LCS is the longest common subsequence.
* ``similar_forms``: the pairs of two lists that reach a least token-set score.
* ``gestalt_ratio``: Ratcliff-Obershelp similarity 2M/T of the standard
  library's sequence matcher.

Only the groups of titles and pairs produced by Spark reach these functions.
"""

from __future__ import annotations

import difflib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length, bit-parallel over the first string."""
    if not a or not b:
        return 0
    masks = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _ratio(a: str, b: str) -> float:
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


def token_set_score(x, y) -> float:
    if x is None or y is None:
        return 0.0
    sx = set(x.lower().split())
    sy = set(y.lower().split())
    if not sx or not sy:
        return 0.0
    inter = sorted(sx & sy)
    rest_x = sorted(sx - sy)
    rest_y = sorted(sy - sx)
    if inter and (not rest_x or not rest_y):
        return 100.0
    i_txt = " ".join(inter)
    ix = " ".join(inter + rest_x)
    iy = " ".join(inter + rest_y)
    return max(_ratio(i_txt, ix), _ratio(i_txt, iy), _ratio(ix, iy))


def _shared_weight(left: list[set], right: list[set], weight: Callable[..., int]) -> np.ndarray:
    """Total weight of the items that each pair of two lists of sets has in common, as one matrix product."""
    column = {item: n for n, item in enumerate(set().union(*left) & set().union(*right))}

    def matrix(sets: list[set], value: Callable[..., int]) -> np.ndarray:
        cells = [(row, column[item], value(item)) for row, items in enumerate(sets) for item in items if item in column]
        out = np.zeros((len(sets), len(column)), np.float32)  # exact for whole numbers of this size
        if cells:
            rows, columns, values = zip(*cells)
            out[rows, columns] = values
        return out

    return matrix(left, weight) @ matrix(right, lambda item: 1).T


def _characters(text: str) -> set[tuple[str, int]]:
    """Each character with its turn, so that common items count repeated characters too."""
    return {(char, turn) for char, count in Counter(text).items() for turn in range(count)}


def _joined_ratio(x: str, y: str) -> float:
    """r(I+A, I+B) of two texts of distinct tokens. Both start with I, so only A and B need comparing."""
    shared = set(x.split()) & set(y.split())
    a, b = (" ".join(t for t in text.split() if t not in shared) for text in (x, y))
    return 200.0 * (sum(len(t) + 1 for t in shared) + lcs_length(a, b)) / (len(x) + len(y))


def similar_forms(left: list[str], right: list[str], least: float, block: int = 1000) -> Iterator[tuple[str, str, float]]:
    """Pairs that reach the token-set score ``least`` (above 0), with their score.

    The texts must be lower-cased distinct tokens, sorted and joined by spaces.
    Then the shared tokens I start both I+A and I+B, so their ratios follow from
    lengths alone. The ratio of I+A and I+B is only worked out for pairs whose
    shared characters, in any order, are enough for it.
    """
    def prepared(texts: list[str]) -> list[tuple]:
        parts = (texts[at:at + block] for at in range(0, len(texts), block))
        return [(part, np.array([len(t) for t in part], np.float32), [set(t.split()) for t in part],
                 [_characters(t) for t in part]) for part in parts]

    near = least * (1 - 1e-5)  # single precision finds candidates, double precision decides
    others = prepared(right)
    for x, n, x_words, x_chars in prepared(left):
        for y, m, y_words, y_chars in others:
            shared = np.maximum(_shared_weight(x_words, y_words, lambda word: len(word) + 1) - 1, 0)
            chars = _shared_weight(x_chars, y_chars, lambda item: 1)
            i, j = np.nonzero(((200 - near) * shared >= near * np.minimum.outer(n, m)) | (200 * chars >= near * np.add.outer(n, m)))
            size_x, size_y = n[i].astype(float), m[j].astype(float)
            score = 200.0 * shared[i, j] / (shared[i, j] + np.minimum(size_x, size_y))
            bound = 200.0 * chars[i, j] / (size_x + size_y)
            for at in np.nonzero((bound >= least) & (bound > score))[0]:
                score[at] = max(score[at], _joined_ratio(x[i[at]], y[j[at]]))
            for at in np.nonzero(score >= least)[0]:
                yield x[i[at]], y[j[at]], float(score[at])


def gestalt_ratio(a, b) -> float:
    """2M/T with M from longest-block-first matching of ``a`` against ``b``."""
    if a is None or b is None:
        return 0.0
    return difflib.SequenceMatcher(None, a, b, autojunk=False).ratio()


@pandas_udf(DoubleType())
def token_set_score_udf(x: pd.Series, y: pd.Series) -> pd.Series:
    return pd.Series([token_set_score(a, b) for a, b in zip(x, y)], dtype="float64")


@pandas_udf(DoubleType())
def gestalt_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([gestalt_ratio(p, q) for p, q in zip(a, b)], dtype="float64")
