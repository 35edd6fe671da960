"""A small gated recurrent network that predicts the next code of a text, in numpy.

Codes below ``len(model.word_class)`` are frequent words, each in a class of words about
as frequent; higher codes are kinds of rare words, each a class without members.  The
output is factored: the network gives a probability to the class first, and then to the
word among its class.

Texts run side by side in lanes, window by window.  Gradients reach back to the start of
a window; the state itself is carried on to the next one, and cleared after each text.
Arrays are kept with one column for each lane.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapreplace

import numpy as np

END = 0  # the code that ends each text

HIDDEN = 16
CLASSES = 16
LANES = 512
WINDOW = 16
RATE = 0.01

F4 = np.float32


def start_parameters(counts: np.ndarray, edges: np.ndarray, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    """Parameters that give each code its share of ``counts``, whatever came before it.

    ``edges`` are those of the classes of frequent words; later codes stand for rare ones.
    """
    random = np.random.default_rng(1)
    words = edges[-1]
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(hidden)).astype(F4)
    by_class = np.concatenate([np.add.reduceat(counts[:words], edges[:-1]), counts[words:]]) + 0.1
    update = np.zeros((3 * hidden, 1))
    update[:hidden] = -1  # begin by keeping most of the state
    return {
        "input": (0.1 * draw(3 * hidden, len(counts)) + update).astype(F4),
        "gates": draw(2 * hidden, hidden),
        "state": draw(hidden, hidden),
        "class": np.zeros((len(by_class), hidden), F4),
        "class_bias": np.log(by_class / by_class.sum()).astype(F4),
        "word": np.zeros((words, hidden), F4),
        "word_bias": np.log(counts[:words] + 0.1).astype(F4),
    }


def class_edges(counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Where classes of about equal weight begin, rare words in larger ones; the end code is alone."""
    weight = np.cumsum(np.sqrt(counts[1:] + 0.1))
    edges = 1 + np.searchsorted(weight, weight[-1:] * np.arange(1, classes - 1) / (classes - 1)) if len(weight) else []
    return np.unique([0, *([1] if len(weight) else []), *edges, len(counts)])


def even_lanes(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of equal parts of a stream of ``n`` codes; short streams get fewer, for as many steps."""
    lanes = min(LANES, max(LANES // 16, n // (64 * WINDOW)), max(n, 1))
    edges = n * np.arange(lanes + 1) // lanes
    return edges[:-1], edges[1:]


def whole_lanes(lengths: np.ndarray, lanes: int = LANES) -> tuple[np.ndarray, np.ndarray]:
    """An order of texts, and how many codes each lane takes of it, longest lane first."""
    heap = [(0, k) for k in range(min(lanes, len(lengths)))]
    members: list[list[int]] = [[] for _ in heap]
    for text in np.argsort(-lengths, kind="stable").tolist():
        size, lane = heap[0]
        members[lane].append(text)
        heapreplace(heap, (size + int(lengths[text]), lane))
    sizes = np.zeros(len(heap), np.int64)
    for size, lane in heap:
        sizes[lane] = size
    order = np.argsort(-sizes, kind="stable")
    return np.array([t for lane in order for t in members[lane]], np.int64), sizes[order]


class Model:
    def __init__(self, parameters: dict[str, np.ndarray], edges: np.ndarray):
        """``edges`` are those of the classes of frequent words."""
        self.p = {k: v.copy() for k, v in parameters.items()}
        self.edges = edges
        self.hidden = self.p["state"].shape[0]
        kinds = self.p["input"].shape[1] - edges[-1]
        self.class_of = np.concatenate([np.repeat(np.arange(len(edges) - 1), np.diff(edges)), len(edges) - 1 + np.arange(kinds)])
        self.steps = 0
        self.mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        self.square = {k: np.zeros_like(v) for k, v in self.p.items()}

    def _windows(self, codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``codes`` of each window (-1 after a lane's end); lanes don't get longer."""
        for at in range(0, int((ends - begins).max(initial=0)), WINDOW):
            lanes = int(np.searchsorted(begins - ends, -at))  # those longer than ``at``
            places = begins[:lanes] + at + np.arange(min(WINDOW, int(ends[0] - begins[0]) - at))[:, None]
            yield np.where(places < ends[:lanes], places, -1)

    def learn(self, codes: np.ndarray) -> None:
        """One pass over a stream of texts, each with its end code."""
        begins, ends = even_lanes(len(codes))
        order = np.argsort(begins - ends, kind="stable")
        begins, ends = begins[order], ends[order]
        state, before = np.zeros((self.hidden, len(begins)), F4), np.full(len(begins), END)
        for places in self._windows(codes, begins, ends):
            _, state, before = self._window(codes, places, state, before, True)

    def log_probabilities(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each of several whole texts."""
        order, sizes = whole_lanes(lengths)
        firsts = np.cumsum(lengths) - lengths
        own = lengths[order]
        places = np.repeat(firsts[order] - np.cumsum(own) + own, own) + np.arange(own.sum())
        stream, owner = codes[places], np.repeat(order, own)
        ends = np.cumsum(sizes)
        state, before = np.zeros((self.hidden, len(sizes)), F4), np.full(len(sizes), END)
        out = np.zeros(len(lengths))
        for at in self._windows(stream, ends - sizes, ends):
            found, state, before = self._window(stream, at, state, before, False)
            out += np.bincount(owner[at[at >= 0]], found, len(lengths))
        return out

    def _window(self, codes: np.ndarray, places: np.ndarray, state: np.ndarray, before: np.ndarray, learn: bool) -> tuple[np.ndarray, ...]:
        """Log-probabilities of the codes of one window, and the state and codes after it."""
        p, size, (steps, lanes) = self.p, self.hidden, places.shape
        valid = places >= 0
        target = np.where(valid, codes[places], END)
        given = np.vstack([before[None, :lanes], target[:-1]])
        keep = (given != END).astype(F4)
        state = state[:, :lanes]
        states = np.empty((size, steps, lanes), F4)
        saved = []
        for t in range(steps):
            state = state * keep[t]
            drive = np.take(p["input"], given[t], axis=1)
            gates = p["gates"] @ state
            gates += drive[: 2 * size]
            slope = 1 / (1 + np.abs(gates))
            gates *= slope
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:size], gates[size:]
            held = reset * state
            fresh = p["state"] @ held
            fresh += drive[2 * size :]
            bend = 1 / (1 + np.abs(fresh))
            fresh *= bend
            if learn:
                saved.append((state, gates, slope, held, fresh, bend))
            state = np.add(state, update * (fresh - state), out=states[:, t])
        flat = states.reshape(size, -1)
        chosen = None if valid.all() else np.flatnonzero(valid)
        wanted = target.ravel()
        if chosen is not None:
            flat, wanted = flat[:, chosen], wanted[chosen]
        found, slopes, pull = self._output(flat, wanted, learn)
        if learn:
            if chosen is not None:
                whole = np.zeros((size, steps * lanes), F4)
                whole[:, chosen] = pull
                pull = whole
            slopes |= self._backward(pull.reshape(size, steps, lanes), given, keep, saved)
            self._step(slopes, LANES * WINDOW)
        return found, state, target[-1]

    def _output(self, flat: np.ndarray, wanted: np.ndarray, learn: bool) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray | None]:
        """Log-probabilities of codes given states, and the slopes of their sum's negative."""
        p, slopes, pull = self.p, {}, None
        group, column = self.class_of[wanted], np.arange(len(wanted))
        scores = p["class"] @ flat
        scores += p["class_bias"][:, None]
        found = scores[group, column].astype(float)
        np.exp(scores, out=scores)
        total = scores.sum(axis=0)
        found -= np.log(total)
        if learn:
            scores /= total
            scores[group, column] -= 1
            slopes = {"class": scores @ flat.T, "class_bias": scores.sum(axis=1), "word": np.zeros_like(p["word"]), "word_bias": np.zeros_like(p["word_bias"])}
            pull = p["class"].T @ scores
        order = np.argsort(group.astype(np.uint8 if len(p["class"]) < 256 else np.int64), kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(self.edges)))
        for a, b, i, j in zip(self.edges[:-1], self.edges[1:], cuts[:-1], cuts[1:]):
            if i == j or b == a + 1:
                continue
            at = order[i:j]
            own = flat[:, at]
            scores = p["word"][a:b] @ own
            scores += p["word_bias"][a:b, None]
            word, column = wanted[at] - a, np.arange(j - i)
            found[at] += scores[word, column]
            np.exp(scores, out=scores)
            total = scores.sum(axis=0)
            found[at] -= np.log(total)
            if learn:
                scores /= total
                scores[word, column] -= 1
                slopes["word"][a:b] = scores @ own.T
                slopes["word_bias"][a:b] = scores.sum(axis=1)
                pull[:, at] += p["word"][a:b].T @ scores
        return found, slopes, pull

    def _backward(self, pull: np.ndarray, given: np.ndarray, keep: np.ndarray, saved: list[tuple]) -> dict[str, np.ndarray]:
        p, (size, steps, lanes) = self.p, pull.shape
        drive = np.empty((3 * size, steps, lanes), F4)
        gates, state = np.zeros_like(p["gates"]), np.zeros_like(p["state"])
        after = np.zeros((size, lanes), F4)
        for t in range(steps - 1, -1, -1):
            before, gate, slope, held, fresh, bend = saved[t]
            update, reset = gate[:size], gate[size:]
            after += pull[:, t]
            own = drive[:, t]
            inner = np.multiply(after * update, bend * bend, out=own[2 * size :])
            back = p["state"].T @ inner
            outer = np.concatenate([after * (fresh - before), back * before])
            outer *= slope
            outer *= slope
            outer *= 0.5
            own[: 2 * size] = outer
            gates += outer @ before.T
            state += inner @ held.T
            after = (after * (1 - update) + back * reset + p["gates"].T @ outer) * keep[t]
        codes = given.ravel()
        order = np.argsort(codes.astype(np.uint16) if p["input"].shape[1] < 1 << 16 else codes, kind="stable")
        firsts = np.flatnonzero(np.diff(codes[order], prepend=-1))
        table = np.zeros_like(p["input"])
        table[:, codes[order][firsts]] = np.add.reduceat(drive.reshape(3 * size, -1)[:, order], firsts, axis=1)
        return {"input": table, "gates": gates, "state": state}

    def _step(self, slopes: dict[str, np.ndarray], size: int) -> None:
        """Moves all parameters against their slopes, each at a pace of its own (Adam)."""
        self.steps += 1
        rate = RATE * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for name, slope in slopes.items():
            slope /= size
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            self.p[name] -= (rate * mean / (np.sqrt(square) + 1e-5)).astype(F4)
