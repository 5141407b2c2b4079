"""Forward and backward recursions of a hidden Markov model over many sequences at once.

Sequences are sorted by length, so those that still run at a step are a prefix of all, and a step is one
small matrix product. Long sequences are worked off in windows of bounded size: the forward pass keeps its
state at window borders only, and the backward pass repeats a window from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW_SYMBOLS = 1 << 19


@dataclass
class Model:
    """Start probabilities (K), transitions (K x K, from row to column) and emissions (symbols x K)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @property
    def states(self) -> int:
        return len(self.start)


@dataclass
class Expected:
    """Expected counts of starts, moves and emissions, and the log-likelihood they come from."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    log_likelihood: float = 0.0

    @staticmethod
    def none(model: Model) -> Expected:
        return Expected(np.zeros(model.states), np.zeros((model.states, model.states)), np.zeros(model.emit.shape))

    def add(self, other: Expected) -> None:
        self.start += other.start
        self.move += other.move
        self.emit += other.emit
        self.log_likelihood += other.log_likelihood


class _Window:
    """Steps ``first`` … of a group of sequences; ``begins[s]`` is where step ``first + s`` lies in ``symbols``."""

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: int, steps: int):
        running = np.searchsorted(-lengths, -np.arange(first, first + steps), side="left")
        self.begins = np.concatenate([[0], np.cumsum(running)])
        step = np.repeat(np.arange(steps), running)
        self.sequence = np.arange(self.begins[-1]) - self.begins[step]
        self.symbols = symbols[starts[self.sequence] + first + step]
        self.first, self.steps, self.running = first, steps, running


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Sequences in groups of similar length, longest first, each of about ``WINDOW_SYMBOLS`` symbols."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.cumsum(lengths[order])
    at = 0
    while at < len(order):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + WINDOW_SYMBOLS, side="right")))
        yield order[at:stop]
        at = stop


def _windows(symbols, starts, lengths) -> Iterator[_Window]:
    """The steps of one group in windows of about ``WINDOW_SYMBOLS`` symbols."""
    steps = max(1, WINDOW_SYMBOLS // len(lengths)) if lengths.sum() > WINDOW_SYMBOLS else int(lengths[0])
    for first in range(0, int(lengths[0]), steps):
        yield _Window(symbols, starts, lengths, first, min(steps, int(lengths[0]) - first))


def _forward(model: Model, window: _Window, state: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Scaled forward probabilities and scales of a window, from the state before it (None at the start)."""
    alpha = model.emit[window.symbols]
    scale = np.empty(len(alpha), alpha.dtype)
    ones = np.ones(model.states, alpha.dtype)
    for s in range(window.steps):
        a, b = window.begins[s], window.begins[s + 1]
        now = alpha[a:b]
        now *= model.start if state is None else state[:b - a] @ model.move
        total = now @ ones
        now /= total[:, None]
        scale[a:b] = total
        state = now
    return alpha, scale


def log_likelihoods(model: Model, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each sequence ``symbols[starts[r]:starts[r + 1]]``; 0 for an empty one."""
    lengths = np.diff(starts)
    result = np.zeros(len(lengths))
    for group in _groups(lengths):
        group = group[lengths[group] > 0]
        state = None
        for window in _windows(symbols, starts[group], lengths[group]) if len(group) else ():
            alpha, scale = _forward(model, window, state)
            result[group] += np.bincount(window.sequence, np.log(scale), minlength=len(group))
            state = alpha[window.begins[-2]:]
    return result


def expected_counts(model: Model, symbols: np.ndarray, starts: np.ndarray) -> Expected:
    """What Baum-Welch counts on these sequences under ``model``."""
    found = Expected.none(model)
    lengths = np.diff(starts)
    for group in _groups(lengths):
        group = group[lengths[group] > 0]
        if not len(group):
            continue
        windows, borders, state = list(_windows(symbols, starts[group], lengths[group])), [], None
        last = None
        for window in windows:
            borders.append(state)
            last = _forward(model, window, state)
            found.log_likelihood += float(np.log(last[1]).sum())
            state = last[0][window.begins[-2]:]
        after = np.zeros((0, model.states), model.emit.dtype)
        for number in reversed(range(len(windows))):
            window = windows[number]
            alpha, scale = last if number == len(windows) - 1 else _forward(model, window, borders[number])
            after = _backward(model, window, alpha, scale, borders[number], after, found)
    return found


def _backward(model: Model, window: _Window, alpha, scale, border, after, found: Expected) -> np.ndarray:
    """Adds a window's counts to ``found``; returns what the window before it needs.

    ``after`` holds, for sequences that run on past the window, emission times backward probability over
    scale at the next step.
    """
    reach = model.emit[window.symbols]
    reach /= scale[:, None]
    seen = alpha
    back = model.move.T
    for s in reversed(range(window.steps)):
        a, b = window.begins[s], window.begins[s + 1]
        going_on = len(after)
        beta = after @ back
        after = reach[a:b]
        after[:going_on] *= beta
        if s:
            # moves into this step, while the forward probabilities before it are still whole
            before = window.begins[s - 1]
            found.move += model.move * (alpha[before:before + b - a].T @ after)
        elif border is not None:
            found.move += model.move * (border[:b - a].T @ after)
        seen[a:a + going_on] *= beta
    if border is None:
        found.start += seen[:window.begins[1]].sum(axis=0)
    for k in range(model.states):
        found.emit[:, k] += np.bincount(window.symbols, seen[:, k], minlength=len(model.emit))
    return after


def refit(expected: Expected, prior: np.ndarray, strength: float) -> Model:
    """The model that the counts suggest; emissions lean on ``prior`` as if seen ``strength`` times in each state."""
    start = expected.start + 1
    move = expected.move + 1
    emit = expected.emit + strength * prior[:, None]
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))
