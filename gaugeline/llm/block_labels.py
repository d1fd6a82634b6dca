"""A bidirectional LSTM that tells a page's article blocks from the rest, in numpy.

Each block is a vector: the hashed tags and class words of its path, its
hashed words, and a few lengths.  One network reads the blocks of the page
forwards, one backwards, and both states together decide each block, so every
decision sees the whole page.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from .html_blocks import Block, page_blocks
from .page_templates import labelled_page
from .word_hashes import words

PATH, WORDS, LENGTHS, HIDDEN = 384, 64, 6, 16
INPUT = PATH + WORDS + LENGTHS
TRAINING_PAGES, STEPS, BATCH, RATE = 1500, 320, 32, 0.01

Weights = dict[str, np.ndarray]


@lru_cache(maxsize=100_000)
def path_cells(path: tuple[str, ...]) -> np.ndarray:
    return np.unique([zlib.crc32(x.encode()) % PATH for x in path]) if path else np.zeros(0, np.int64)


def block_vectors(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUT), np.float32)
    if not blocks:
        return out
    hashes, offsets, _, _ = words(pa.array([b.text for b in blocks], pa.large_string()))
    counts = np.diff(offsets)
    cell = np.repeat(np.arange(len(blocks)), counts) * WORDS + (hashes % np.uint64(WORDS)).astype(np.int64)
    bag = np.bincount(cell, minlength=len(blocks) * WORDS).reshape(-1, WORDS)
    out[:, PATH:PATH + WORDS] = bag / np.sqrt(np.maximum((bag**2).sum(axis=1, keepdims=True), 1))
    for i, b in enumerate(blocks):
        out[i, path_cells(b.path)] = 1
    share = np.array([b.link_share for b in blocks])
    out[:, PATH + WORDS:] = np.stack([np.log1p(counts) / 5, counts < 4, counts > 25, share, share > 0.5, np.ones(len(blocks))], axis=1)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def run_lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, list]:
    """States (time, page, HIDDEN) for inputs (time, page, INPUT); ``keep`` is 0 where a page has ended."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    into, states, trace = x @ w, np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        z = into[t] + h @ u
        gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        before, c = (h, c), (f * c + i * new) * keep[t]
        flat = np.tanh(c)
        h = o * flat * keep[t]
        states[t] = h
        trace.append((before, i, f, o, new, flat))
    return states, trace


def backward(x: np.ndarray, u: np.ndarray, keep: np.ndarray, trace: list, dstates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input weights and of the recurrent weights."""
    dz = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
    du, dh, dc = np.zeros_like(u), np.zeros_like(dstates[0]), np.zeros_like(dstates[0])
    for t in range(len(x) - 1, -1, -1):
        (h0, c0), i, f, o, new, flat = trace[t]
        dh = (dh + dstates[t]) * keep[t]
        dc = (dc + dh * o * (1 - flat**2)) * keep[t]
        dz[t] = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * flat * o * (1 - o), dc * i * (1 - new**2)], axis=1)
        du += h0.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * f
    return x.reshape(-1, INPUT).T @ dz.reshape(-1, 4 * HIDDEN), du


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side as (time, page, INPUT), and which places are filled."""
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    keep = np.zeros((*x.shape[:2], 1), np.float32)
    for i, p in enumerate(pages):
        x[:len(p), i], keep[:len(p), i] = p, 1
    return x, keep


def article_scores(w: Weights, x: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, tuple]:
    ahead, trace = run_lstm(x, w["w1"], w["u1"], keep)
    back, trace_back = run_lstm(x[::-1], w["w2"], w["u2"], keep[::-1])
    both = np.concatenate([ahead, back[::-1], x @ w["direct"]], axis=2)
    return sigmoid(both @ w["out"]), (both, trace, trace_back)


@lru_cache(maxsize=2)
def trained_labeller(seed: int = 7) -> Weights:
    """Fit the network to pages made from templates, whose labels are known."""
    rng = np.random.default_rng(seed)
    pages = []
    for _ in range(TRAINING_PAGES):
        page, labels = labelled_page(rng)
        blocks = page_blocks(page)
        if len(blocks) != len(labels):
            raise AssertionError("a template's labels must match its blocks")
        pages.append((block_vectors(blocks), np.array(labels, np.float32)))
    shapes = {"w1": (INPUT, 4 * HIDDEN), "u1": (HIDDEN, 4 * HIDDEN), "w2": (INPUT, 4 * HIDDEN), "u2": (HIDDEN, 4 * HIDDEN), "direct": (INPUT, 4), "out": (2 * HIDDEN + 4, 1)}
    w = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        some = [pages[i] for i in rng.integers(len(pages), size=BATCH)]
        x, keep = padded([p for p, _ in some])
        wanted = np.zeros_like(keep)
        for i, (_, labels) in enumerate(some):
            wanted[:len(labels), i, 0] = labels
        found, (both, trace, trace_back) = article_scores(w, x, keep)
        dscore = (found - wanted) * keep / keep.sum()
        dboth = dscore @ w["out"].T
        g = {"out": np.einsum("tbh,tbo->ho", both, dscore), "direct": x.reshape(-1, INPUT).T @ dboth[:, :, 2 * HIDDEN:].reshape(-1, 4)}
        g["w1"], g["u1"] = backward(x, w["u1"], keep, trace, dboth[:, :, :HIDDEN])
        g["w2"], g["u2"] = backward(x[::-1], w["u2"], keep[::-1], trace_back, dboth[::-1, :, HIDDEN:2 * HIDDEN])
        rate = RATE * min(1, 2 * (1 - step / (STEPS + 1)))
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            square[k] = 0.99 * square[k] + 0.01 * g[k]**2
            w[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return w


def label_pages(w: Weights, pages: list[list[Block]], most: int = 20_000) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article.  Pages of like length run together, ``most`` blocks at a time."""
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
    while order:
        count = max(1, min(len(order), 128))
        while count > 1 and len(pages[order[count - 1]]) * count > most:
            count //= 2
        some, order = order[:count], order[count:]
        x, keep = padded([block_vectors(pages[i]) for i in some])
        found, _ = article_scores(w, x, keep)
        for j, i in enumerate(some):
            out[i] = found[:len(pages[i]), j, 0] > 0.5
    return out
