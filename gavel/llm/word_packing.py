"""Simple-8b coding of token ids: as many ids in each 64-bit word as their size allows.

The top four bits of a word select how many ids of which width fill the other 60.
Ids are coded in blocks of ``BLOCK`` that start on a word of their own, so a reader
finds every block from the word counts and decodes all blocks with array operations.
Ids too wide for the widest slot that packs at all leave an escape code (all ones)
in their slot and stand in a list of escapes, in order.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
# (ids per word, bits per id), densest first.
SELECTORS = ((60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20))
ESCAPE = (1 << 20) - 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code unsigned 32-bit ids. Returns the words, the number of words of each block, and the escapes."""
    n_blocks = -(-len(ids) // BLOCK)
    grid = np.zeros(n_blocks * BLOCK, dtype=np.uint32)
    grid[: len(ids)] = ids
    escapes = grid[grid >= ESCAPE]
    grid = np.minimum(grid, ESCAPE).reshape(n_blocks, BLOCK)

    # The densest selector that can start at each id; behind a block's end everything fits.
    choice = np.full(grid.shape, len(SELECTORS) - 1, dtype=np.int8)
    for s in range(len(SELECTORS) - 2, -1, -1):
        count, width = SELECTORS[s]
        fits = grid < (1 << width) - 1
        run = 1
        while run < count:  # from runs of this length to up to twice as long ones
            step = min(run, count - run)
            fits[:, :-step] &= fits[:, step:]
            run += step
        choice[fits] = s

    counts = np.array([c for c, _ in SELECTORS])
    chosen = np.full(grid.shape, -1, dtype=np.int8)
    rows, at = np.arange(n_blocks), np.zeros(n_blocks, dtype=np.int64)
    while len(rows):
        picked = choice[rows, at]
        chosen[rows, at] = picked
        at = at + counts[picked]
        inside = at < BLOCK
        rows, at = rows[inside], at[inside]

    starts = np.flatnonzero(chosen.ravel() >= 0)
    selected = chosen.ravel()[starts]
    words = selected.astype(np.uint64) << np.uint64(60)
    slack = np.zeros((n_blocks, BLOCK + 60), dtype=np.uint64)
    slack[:, :BLOCK] = grid
    slack = slack.ravel()
    first = starts // BLOCK * (BLOCK + 60) + starts % BLOCK
    for s, (count, width) in enumerate(SELECTORS):
        mine = np.flatnonzero(selected == s)
        for k in range(count if len(mine) else 0):
            words[mine] |= slack[first[mine] + k] << np.uint64(k * width)
    return words, (chosen >= 0).sum(axis=1).astype(np.int32), escapes


def unpack(words: np.ndarray, block_words: np.ndarray, escapes: np.ndarray, n_ids: int) -> np.ndarray:
    """The ``n_ids`` ids that ``pack`` coded."""
    selected = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([c for c, _ in SELECTORS])[selected]
    ends = np.cumsum(counts)
    before = ends - counts
    block = np.repeat(np.arange(len(block_words)), block_words)
    first_word = np.cumsum(block_words) - block_words
    at = before - before[first_word][block] + block * (BLOCK + 60)
    out = np.zeros(len(block_words) * (BLOCK + 60), dtype=np.uint32)
    for s, (count, width) in enumerate(SELECTORS):
        mine = np.flatnonzero(selected == s)
        mask = np.uint64((1 << width) - 1)
        for k in range(count if len(mine) else 0):
            out[at[mine] + k] = (words[mine] >> np.uint64(k * width)) & mask
    ids = out.reshape(-1, BLOCK + 60)[:, :BLOCK].ravel()[:n_ids].copy()
    ids[ids == ESCAPE] = escapes
    return ids
