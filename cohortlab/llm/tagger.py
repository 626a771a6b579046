"""A character-level bidirectional LSTM with a CRF on top, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """`w` holds the weights: symbol and recurrent weights of both directions, tag weights, and CRF transitions.

    Symbols and tags are small numbers; texts are given as (steps, texts) arrays.
    """

    w: dict[str, np.ndarray]

    @classmethod
    def new(cls, symbols: int, tags: int, hidden: int, seed: int) -> Tagger:
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        w = {f"{part}{way}": small(rows, 4 * hidden) for way in "fb" for part, rows in (("in", symbols), ("re", hidden))}
        for way in "fb":
            w["in" + way][:, hidden: 2 * hidden] += 1  # start by remembering
        return cls(w | {"tag": small(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)})

    def _run(self, x: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, and what training needs of every step."""
        size = self.w["re" + way].shape[0]
        h = c = np.zeros((x.shape[1], size), np.float32)
        states, steps = np.empty((*x.shape, size), np.float32), []
        for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
            z = self.w["in" + way][x[t]] + h @ self.w["re" + way]
            gates = _sigmoid(z)
            i, f, o, g = gates[:, :size], gates[:, size: 2 * size], gates[:, 2 * size: 3 * size], np.tanh(z[:, 3 * size:])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = states[t] = o * squashed
            if keep:
                steps.append((t, i, f, o, g, before, last, squashed))
        return states, steps

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Score of each tag at each step."""
        both = np.concatenate([self._run(x, way, False)[0] for way in "fb"], axis=2)
        return both @ self.w["tag"] + self.w["bias"]

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The tags of the best path of every text."""
        score = self.scores(x)
        best, back = score[0], np.zeros(score.shape, np.int8)
        for t in range(1, len(x)):
            ways = best[:, :, None] + self.w["next"]
            back[t] = ways.argmax(1)
            best = ways.max(1) + score[t]
        tags = np.empty(x.shape, np.int8)
        tags[-1] = best.argmax(1)
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = np.take_along_axis(back[t], tags[t][:, None].astype(np.int64), 1)[:, 0]
        return tags

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss (negative log likelihood of the tag paths `y`, by step) and its slope for every weight."""
        runs = {way: self._run(x, way, True) for way in "fb"}
        both = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        score, trans = both @ self.w["tag"] + self.w["bias"], self.w["next"]
        steps, texts, tags = score.shape
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + trans, 1) + score[t]
        for t in range(steps - 2, -1, -1):
            behind[t] = _log_sum(trans[None] + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        truth = np.eye(tags, dtype=np.float32)[y]
        pairs = np.exp(ahead[:-1, :, :, None] + trans + (score[1:] + behind[1:])[:, :, None, :] - total[None, :, None, None])
        own = (score * truth).sum() + trans[y[:-1], y[1:]].sum()
        scale = np.float32(1 / (steps * texts))
        up = (np.exp(ahead + behind - total[None, :, None]) - truth) * scale
        out = {"next": (pairs.sum((0, 1)) - np.einsum("tbi,tbj->ij", truth[:-1], truth[1:])) * scale,
               "tag": np.einsum("tbh,tbk->hk", both, up), "bias": up.sum((0, 1))}
        into = up @ self.w["tag"].T
        size = both.shape[2] // 2
        for way, part in (("f", into[:, :, :size]), ("b", into[:, :, size:])):
            recurrent = self.w["re" + way]
            d_in, d_re = np.zeros_like(self.w["in" + way]), np.zeros_like(recurrent)
            dh = dc = np.zeros((texts, size), np.float32)
            for t, i, f, o, g, before, last, squashed in reversed(runs[way][1]):
                dh = dh + part[t]
                dc = dc + dh * o * (1 - squashed ** 2)
                dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                np.add.at(d_in, x[t], dz)
                d_re += last.T @ dz
                dh, dc = dz @ recurrent.T, dc * f
            out |= {"in" + way: d_in, "re" + way: d_re}
        return float((total.sum() - own) * scale), out

    def train(self, x: np.ndarray, y: np.ndarray, steps: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Tagger:
        """Fit to labelled texts with Adam; the learning rate falls to zero."""
        rng = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            own = rng.integers(0, x.shape[1], batch)
            _, slopes = self.gradients(x[:, own], y[:, own])
            for k, slope in slopes.items():
                slope = np.clip(slope, -0.1, 0.1)
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope ** 2 - square[k])
                now = rate * (1 - step / steps) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                self.w[k] -= (now * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
        return self
