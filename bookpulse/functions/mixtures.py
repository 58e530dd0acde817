"""Topic mixtures of documents given as term counts, worked out for many documents at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Largest mean change of a document's topic weights at which they count as settled.
SETTLED = 1e-3
# Rounds with extrapolation; the plain ones after them always settle.
FAST_ROUNDS = 1000
# Places for terms in a block of documents, which bounds its memory.
PLACES = 1 << 15


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for x > 0, by the asymptotic series at x + 6."""
    pairs = x * (x + 5)  # x(x+5), (x+1)(x+4) and (x+2)(x+3) differ by constants
    below = (2 * x + 5) * ((pairs + 4) * (pairs + 6) + pairs * (2 * pairs + 10)) / (pairs * (pairs + 4) * (pairs + 6))
    y = x + 6
    s = 1 / (y * y)
    return y * np.exp(-0.5 / y - s * (1 / 12 - s * (1 / 120 - s / 252)) - below)


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    s = 1 / (y * y)
    return sum(1 / (x + i) ** 2 for i in range(6)) + 1 / y + s / 2 + s / y * (1 / 6 - s * (1 / 30 - s / 42))


def blocks(starts: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Documents of similar length together: their numbers, and their terms and counts with one column each.

    Document i has the terms from ``starts[i]`` to ``starts[i + 1]``; free
    places have count 0. Documents without terms are left out.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes)]
    while len(order):
        width = sizes[order[0]]
        docs, order = np.split(order, [max(1, PLACES // width)])
        row = np.arange(width)[:, None]
        used = row < sizes[docs]
        place = np.where(used, starts[docs] + row, 0)
        yield docs, terms[place], np.where(used, counts[place], 0.0)


def settle(terms: np.ndarray, counts: np.ndarray, likely: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Variational topic weights (topics by documents) of one block.

    ``likely`` holds exp(E[log probability]) by topic and term. Two plain steps
    show where the weights are heading, and the next one starts further that
    way. Only a plain step decides that a document has settled.
    """
    prior = prior[:, None]
    now = prior + counts.sum(axis=0) / len(prior)
    weights, moving, near = now.copy(), np.arange(terms.shape[1]), likely[:, terms]
    rounds, before = 0, None
    while len(moving):
        theta = exp_digamma(now)
        share = counts / (np.einsum("knd,kd->nd", near, theta) + 1e-100)
        new = prior + theta * np.einsum("nd,knd->kd", share, near)
        step, now, rounds = new - now, new, rounds + 1
        left = np.abs(step).mean(axis=0) > SETTLED
        if 4 * np.count_nonzero(left) <= 3 * len(left):
            weights[:, moving] = now
            moving, near, counts = moving[left], near[:, :, left], counts[:, left]
            now, step, before = now[:, left], step[:, left], None if before is None else before[:, left]
        if before is None or rounds > FAST_ROUNDS:
            before = step
            continue
        bend = step - before
        far = np.sqrt((before * before).sum(axis=0) / ((bend * bend).sum(axis=0) + 1e-100)).clip(1, 100)
        now = np.maximum(now - before - step + 2 * far * before + far * far * bend, prior)
        before = None
    return weights


def term_shares(terms: np.ndarray, counts: np.ndarray, likely: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each term (columns) was used for each topic, up to the factor ``likely``."""
    theta = exp_digamma(weights)
    share = counts / (np.einsum("knd,kd->nd", likely[:, terms], theta) + 1e-100)
    return np.array([np.bincount(terms.ravel(), (share * topic).ravel(), likely.shape[1]) for topic in theta])
