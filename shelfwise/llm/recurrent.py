"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _tanh(x: np.ndarray) -> np.ndarray:
    """As np.tanh, but numpy computes exp with vector instructions."""
    return 2 * sigmoid(2 * x) - 1


class RecurrentClassifier:
    """Logits for windows of input vectors: ``inputs`` [windows, steps, size], ``mask`` 1 where a step exists.

    Inside, the windows are the last axis, so that every operation runs over long rows.
    """

    def __init__(self, inputs: int, hidden: int = 6, seed: int = 7):
        rng, self.hidden = np.random.default_rng(seed), hidden

        def draw(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {
            "input": draw(2, 3 * hidden, inputs, scale=inputs ** -0.5), "state": draw(2, 3 * hidden, hidden, scale=hidden ** -0.5),
            "bias": np.zeros((2, 3 * hidden, 1), np.float32), "attention": draw(2 * hidden, scale=0.1),
            "output": draw(2 * hidden, scale=0.3), "offset": np.zeros(1, np.float32),
        }

    def _run(self, inputs: np.ndarray, mask: np.ndarray, keep: bool) -> tuple:
        w, size = self.weights, self.hidden
        windows, steps, _ = inputs.shape
        forward = np.ascontiguousarray(inputs.transpose(1, 2, 0))  # step, input, window
        both = np.stack([forward, forward[::-1]], axis=1)
        there = np.stack([mask.T, mask.T[::-1]], axis=1)[:, :, None]
        states = np.zeros((steps + 1, 2, size, windows), np.float32)
        trace = []
        for t in range(steps):
            h = states[t]
            x, a = w["input"] @ both[t] + w["bias"], w["state"] @ h
            gates = sigmoid(x[:, :2 * size] + a[:, :2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = _tanh(x[:, 2 * size:] + reset * a[:, 2 * size:])
            states[t + 1] = h + there[t] * (1 - update) * (new - h)
            if keep:
                trace.append((update, reset, new, a[:, 2 * size:]))
        seen = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)  # step, both directions, window
        scores = np.where(mask.T > 0, w["attention"] @ seen, -1e9)
        share = np.exp(scores - scores.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,thb->hb", share, seen)
        return w["output"] @ pooled + w["offset"], (both, there, states, trace, seen, share, pooled)

    def logits(self, inputs: np.ndarray, mask: np.ndarray, batch: int = 1024) -> np.ndarray:
        parts = [self._run(inputs[i:i + batch], mask[i:i + batch], keep=False)[0] for i in range(0, len(inputs), batch)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss over the windows and its gradient by weight."""
        w, size = self.weights, self.hidden
        logits, (both, there, states, trace, seen, share, pooled) = self._run(inputs, mask, keep=True)
        loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
        slope = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["output"], out["offset"] = pooled @ slope, slope.sum(keepdims=True)
        to_pooled = w["output"][:, None] * slope
        by_share = np.einsum("thb,hb->tb", seen, to_pooled)
        by_score = share * (by_share - (share * by_share).sum(0))
        out["attention"] = np.einsum("tb,thb->h", by_score, seen)
        by_seen = share[:, None] * to_pooled + by_score[:, None] * w["attention"][:, None]
        by_state = np.stack([by_seen[:, :size], by_seen[::-1, size:]], axis=1)
        carried = np.zeros_like(states[0])
        turned = w["state"].transpose(0, 2, 1)
        for t in range(len(both) - 1, -1, -1):
            update, reset, new, inner = trace[t]
            h, carried = states[t], carried + by_state[t]
            change = carried * there[t]
            by_new = change * (1 - update) * (1 - new * new)
            by_update = change * (h - new) * update * (1 - update)
            by_reset = by_new * inner * reset * (1 - reset)
            by_x = np.concatenate([by_update, by_reset, by_new], axis=1)
            by_a = np.concatenate([by_update, by_reset, by_new * reset], axis=1)
            out["input"] += by_x @ both[t].transpose(0, 2, 1)
            out["bias"] += by_x.sum(2, keepdims=True)
            out["state"] += by_a @ h.transpose(0, 2, 1)
            carried = carried - change * (1 - update) + turned @ by_a
        return loss, out

    def fit(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 256,
            rate: float = 0.02, seed: int = 7) -> None:
        """Adam over random batches, with a rate that falls to zero."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(labels), batch)
            _, slopes = self.gradients(inputs[chosen], mask[chosen], labels[chosen])
            for k, g in slopes.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                pace = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step) * np.sqrt(1 - 0.99 ** step)
                self.weights[k] -= (pace * first[k] / (np.sqrt(second[k]) + 1e-6)).astype(np.float32)
