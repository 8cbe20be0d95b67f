"""Find repeated substrings in a token stream using a suffix array."""

import numpy as np


def find_repeated_suffixes(
    tokens: np.ndarray, prefix_length: int, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and ranks of suffixes whose prefix occurs at least ``min_count`` times.

    Builds the suffix array of ``tokens``, which must be non-negative, by prefix doubling up to
    ``prefix_length``. Suffixes with equal ranks share a prefix of that length; they are adjacent
    and sorted by position. Suffixes with infrequent prefixes are pruned in each round, so most
    are sorted only once.
    """
    suffixes = np.argsort(tokens, kind="stable")
    keys, width = tokens[suffixes].astype(np.int64), 1
    while True:
        classes = np.cumsum(np.diff(keys, prepend=-1) != 0)
        is_frequent = np.bincount(classes)[classes] >= min_count
        suffixes = suffixes[is_frequent]
        classes = classes[is_frequent]
        if width == prefix_length:
            return suffixes, classes
        step = min(width, prefix_length - width)
        ranks = np.zeros(len(tokens) + step, np.int64)
        ranks[suffixes] = classes
        suffixes = suffixes[ranks[suffixes + step] > 0]
        keys = ranks[suffixes] << 32 | ranks[suffixes + step]
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        keys = keys[order]
        width = width + step
