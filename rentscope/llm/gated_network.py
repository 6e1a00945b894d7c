"""A small gated recurrent network that predicts the class of the next word."""

from __future__ import annotations

import numpy as np

HIDDEN = 20

# Steps between two updates when training, and between two output steps when
# scoring. The state is carried from one window to the next.
WINDOW = 32

# Rows of class scores held at once: half a MB, so that they stay in the cache.
OUTPUT_ROWS = 1 << 10

# Pieces of a text stream that are learned side by side.
STREAMS = 256


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class GatedNetwork:
    """Gated recurrent units over word classes, with a softmax over classes.

    Class 0 ends a text and, as an input, starts one.
    """

    def __init__(self, classes: int, seed: int = 0):
        random = np.random.default_rng(seed)
        self.weights = {
            "input": random.normal(0, 0.3, (classes, 3 * HIDDEN)).astype(np.float32),
            "gates": random.normal(0, 0.2, (HIDDEN, 2 * HIDDEN)).astype(np.float32),
            "new": random.normal(0, 0.2, (HIDDEN, HIDDEN)).astype(np.float32),
            "output": np.zeros((HIDDEN + 1, classes), dtype=np.float32),
        }

    def step(self, classes: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """New state after reading one class for each row, and the gates that made it."""
        driven = self.weights["input"][classes]
        gates = _sigmoid(driven[:, : 2 * HIDDEN] + state @ self.weights["gates"])
        keep, recall = gates[:, :HIDDEN], gates[:, HIDDEN:]
        inner = state @ self.weights["new"]
        new = np.tanh(driven[:, 2 * HIDDEN :] + recall * inner)
        return new + keep * (state - new), keep, recall, inner, new

    def log_chances(self, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural log of each row's chance for its class."""
        out = np.empty(len(classes), dtype=np.float32)
        for first in range(0, len(classes), OUTPUT_ROWS):
            part = slice(first, first + OUTPUT_ROWS)
            scores = states[part] @ self.weights["output"][:-1] + self.weights["output"][-1]
            chosen = scores[np.arange(len(scores)), classes[part]]
            np.exp(scores, out=scores)
            out[part] = chosen - np.log(scores.sum(axis=1))
        return out

    def score(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log chance of each text's classes, ``classes[bounds[i]:bounds[i + 1]]``, from first to last."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = bounds[:-1][order], lengths[order]
        totals = np.zeros(len(order))
        state = np.zeros((len(order), HIDDEN), dtype=np.float32)
        previous = np.zeros(len(order), dtype=np.int64)
        for first in range(0, int(lengths[0]) if len(order) else 0, WINDOW):
            states, targets, rows = [], [], []
            for at in range(first, min(first + WINDOW, int(lengths[0]))):
                active = int(np.searchsorted(-lengths, -at, side="left"))
                state = self.step(previous[:active], state[:active])[0]
                previous = classes[starts[:active] + at].astype(np.int64)
                states.append(state)
                targets.append(previous)
                rows.append(active)
            found = self.log_chances(np.concatenate(states), np.concatenate(targets))
            ends = np.cumsum(rows)
            for last, active in zip(ends, rows):
                totals[:active] += found[last - active : last]
        out = np.zeros(len(order))
        out[order] = totals
        return out

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients over one window ``[step, stream]``, and the state after it. A class 0 input starts afresh."""
        steps, streams = inputs.shape
        trace, states = [], []
        for at in range(steps):
            before = np.where(inputs[at][:, None] == 0, np.float32(0), state)
            state, *gates = self.step(inputs[at], before)
            trace.append((before, *gates))
            states.append(state)
        found = {name: np.zeros_like(values) for name, values in self.weights.items()}
        flat, wanted, read = np.concatenate(states), targets.ravel(), inputs.ravel()
        from_output = np.empty_like(flat)
        for first in range(0, len(flat), OUTPUT_ROWS):
            part = slice(first, first + OUTPUT_ROWS)
            error = flat[part] @ self.weights["output"][:-1]
            error += self.weights["output"][-1]
            np.exp(error, out=error)
            error *= 1 / (len(flat) * error.sum(axis=1, keepdims=True))
            error[np.arange(len(error)), wanted[part]] -= np.float32(1 / len(flat))
            found["output"][:-1] += flat[part].T @ error
            found["output"][-1] += error.sum(axis=0)
            from_output[part] = error @ self.weights["output"][:-1].T
        from_output = from_output.reshape(steps, streams, HIDDEN)
        before, keep, recall, inner, new = (np.stack(values) for values in zip(*trace))
        by_new = (1 - keep) * (1 - new * new)
        by_keep = (before - new) * keep * (1 - keep)
        by_recall = inner * recall * (1 - recall)
        goes_on = (inputs != 0).astype(np.float32)[:, :, None]
        to_input = np.empty((steps, streams, 3 * HIDDEN), dtype=np.float32)
        to_inner = np.empty_like(before)
        gates, candidate = self.weights["gates"].T.copy(), self.weights["new"].T.copy()
        to_state = np.zeros((streams, HIDDEN), dtype=np.float32)
        for at in range(steps - 1, -1, -1):
            to_state += from_output[at]
            to_new = to_state * by_new[at]
            to_input[at, :, :HIDDEN] = to_state * by_keep[at]
            to_input[at, :, HIDDEN : 2 * HIDDEN] = to_new * by_recall[at]
            to_input[at, :, 2 * HIDDEN :] = to_new
            to_inner[at] = to_new * recall[at]
            to_state *= keep[at]
            to_state += to_input[at, :, : 2 * HIDDEN] @ gates
            to_state += to_inner[at] @ candidate
            to_state *= goes_on[at]
        before, to_input = before.reshape(-1, HIDDEN), to_input.reshape(-1, 3 * HIDDEN)
        found["gates"] = before.T @ to_input[:, : 2 * HIDDEN]
        found["new"] = before.T @ to_inner.reshape(-1, HIDDEN)
        for first in range(0, len(read), OUTPUT_ROWS):
            part = read[first : first + OUTPUT_ROWS]
            chosen = np.zeros((len(part), len(self.weights["input"])), dtype=np.float32)
            chosen[np.arange(len(part)), part] = 1
            found["input"] += chosen.T @ to_input[first : first + OUTPUT_ROWS]
        return found, state


def train(network: GatedNetwork, stream: np.ndarray, least_updates: int, rates: tuple[float, float]) -> None:
    """Improve ``network`` on texts joined end to end, each closed by class 0.

    The whole stream is read in windows of ``WINDOW`` steps, again and again
    until there were ``least_updates``. The learning rate goes from the first
    to the second of ``rates``.
    """
    streams = max(min(STREAMS, len(stream) // (WINDOW + 1)), 1)
    rows = np.pad(stream, (0, -len(stream) % streams)).reshape(streams, -1).T.astype(np.int64)
    # Every piece is preceded by the end of a text, so that its first class is learned too.
    rows = np.vstack([np.zeros((1, streams), dtype=np.int64), rows])
    length = len(rows) - 1
    if not length:
        return
    updates = max(-(-length // WINDOW), least_updates)
    moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in network.weights.items()}
    at = 0
    for turn in range(1, updates + 1):
        if at == 0:
            state = np.zeros((streams, HIDDEN), dtype=np.float32)
        last = min(at + WINDOW, length)
        found, state = network.gradients(rows[at:last], rows[at + 1 : last + 1], state)
        at = last if last < length else 0
        rate = rates[0] + (rates[1] - rates[0]) * turn / updates
        for name, slope in found.items():
            first_moment, second_moment = moments[name]
            first_moment += 0.1 * (slope - first_moment)
            second_moment += 0.01 * (slope**2 - second_moment)
            change = first_moment / (1 - 0.9**turn)
            network.weights[name] -= rate * change / (np.sqrt(second_moment / (1 - 0.99**turn)) + 1e-7)
