"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Two small LSTMs read a window of characters from either end; their states score the tags of each
character, and a table of tag transitions ties neighbours together. Training maximizes the
likelihood of labelled tags. Long texts are read in overlapping windows: the scores of a character
are averaged over the windows that hold it, and one Viterbi pass over the whole text decides.
"""

from __future__ import annotations

import numpy as np

WINDOW, STRIDE, HIDDEN = 64, 32, 16
ALPHABET = {c: i + 8 for i, c in enumerate("@.+-_%():,=\"'/#&")}
N_CODES = 8 + len(ALPHABET)


def character_codes(points: np.ndarray) -> np.ndarray:
    """Class of each code point: padding 0, white space, digit, letters, marks on their own, the rest."""
    table = np.full(128, 6, np.int8)
    table[[9, 10, 11, 12, 13, 32]] = 1
    table[48:58], table[97:123], table[65:91] = 2, 3, 4
    for c, i in ALPHABET.items():
        table[ord(c)] = i
    return np.where(points < 128, table[np.minimum(points, 127)], 5)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


class SpanTagger:
    """Weights of the two LSTMs, the tag scores and the transitions."""

    def __init__(self, n_tags: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.w = {"out": draw.normal(0, 0.2, (2 * HIDDEN, n_tags)), "bias": np.zeros(n_tags), "next": np.zeros((n_tags, n_tags))}
        for side in "fb":
            self.w["x" + side] = draw.normal(0, 0.3, (N_CODES, 4 * HIDDEN))
            self.w["h" + side] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def _read(self, codes: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """States after each character, in reading order, and what the way back needs."""
        n, length = codes.shape
        h, c = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN))
        states, kept = np.empty((length, n, HIDDEN)), []
        for t in range(length):
            gates = self.w["x" + side][codes[:, t]] + h @ self.w["h" + side]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN:])
            before, c = (h, c), f * c + i * g
            h = o * np.tanh(c)
            states[t] = h
            kept.append((i, f, o, g, c, *before))
        return states, kept

    def _learn(self, codes: np.ndarray, side: str, kept: list, by_state: np.ndarray, up: dict) -> None:
        """Add the gradient of one LSTM to ``up``, from the gradient of its states."""
        dh, dc = np.zeros_like(by_state[0]), np.zeros_like(by_state[0])
        wx, wh = np.zeros_like(self.w["x" + side]), np.zeros_like(self.w["h" + side])
        for t in range(len(kept) - 1, -1, -1):
            i, f, o, g, c, h0, c0 = kept[t]
            dh = dh + by_state[t]
            tanh = np.tanh(c)
            dc = dc + dh * o * (1 - tanh ** 2)
            gates = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
            np.add.at(wx, codes[:, t], gates)
            wh += h0.T @ gates
            dh, dc = gates @ self.w["h" + side].T, dc * f
        up["x" + side], up["h" + side] = wx, wh

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Score of each tag for each character of equally long windows."""
        ahead, back = self._read(codes, "f")[0], self._read(codes[:, ::-1], "b")[0][::-1]
        return (np.concatenate([ahead, back], axis=2) @ self.w["out"] + self.w["bias"]).transpose(1, 0, 2)

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean log-likelihood of the tags per window and its gradient."""
        n, length = codes.shape
        ahead, kept_f = self._read(codes, "f")
        back, kept_b = self._read(codes[:, ::-1], "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        score, move = states @ self.w["out"] + self.w["bias"], self.w["next"]
        alpha, beta = np.empty_like(score), np.zeros_like(score)
        alpha[0] = score[0]
        for t in range(1, length):
            alpha[t] = score[t] + _logsum(alpha[t - 1][:, :, None] + move, 1)
        for t in range(length - 2, -1, -1):
            beta[t] = _logsum(move + (score[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _logsum(alpha[-1], 1)
        which = tags.T
        up = {"next": np.zeros_like(move)}
        truth = np.take_along_axis(score, which[:, :, None], 2).sum() + move[which[:-1], which[1:]].sum()
        np.add.at(up["next"], (which[:-1], which[1:]), 1.0)
        pairs = alpha[:-1][:, :, :, None] + move + (score[1:] + beta[1:])[:, :, None, :] - total[None, :, None, None]
        up["next"] -= np.exp(pairs).sum(axis=(0, 1))
        by_score = -np.exp(alpha + beta - total[None, :, None])
        np.put_along_axis(by_score, which[:, :, None], np.take_along_axis(by_score, which[:, :, None], 2) + 1, 2)
        up["out"], up["bias"] = np.einsum("tnh,tnk->hk", states, by_score), by_score.sum(axis=(0, 1))
        by_state = by_score @ self.w["out"].T
        self._learn(codes, "f", kept_f, by_state[:, :, :HIDDEN], up)
        self._learn(codes[:, ::-1], "b", kept_b, by_state[::-1, :, HIDDEN:], up)
        return (truth - total.sum()) / n, {k: v / n for k, v in up.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 250, batch: int = 64, rate: float = 0.02) -> SpanTagger:
        """Adam on random batches of windows ``codes`` with their ``tags``."""
        draw = np.random.default_rng(1)
        m, v = ({k: np.zeros_like(x) for k, x in self.w.items()} for _ in range(2))
        for t in range(1, steps + 1):
            rows = draw.integers(0, len(codes), min(batch, len(codes)))
            for k, g in self.gradient(codes[rows], tags[rows])[1].items():
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                self.w[k] = self.w[k] + rate * (1 - t / (steps + 1)) * (m[k] / (1 - 0.9 ** t)) / (np.sqrt(v[k] / (1 - 0.99 ** t)) + 1e-8)
        return self

    def tag(self, texts: list[np.ndarray], together: int = 4096) -> list[np.ndarray]:
        """Best tags of each text, given as character codes of any length."""
        starts = [np.arange(0, max(len(x) - WINDOW + STRIDE, 1), STRIDE) for x in texts]
        size = [len(x) for x in texts]
        summed = [np.zeros((n, len(self.w["bias"]))) for n in size]
        held = [np.zeros((n, 1)) for n in size]
        windows = [(i, s) for i, begin in enumerate(starts) for s in begin]
        for at in range(0, len(windows), together):
            part = windows[at:at + together]
            codes = np.zeros((len(part), WINDOW), np.int64)
            for row, (i, s) in zip(codes, part):
                row[:len(texts[i][s:s + WINDOW])] = texts[i][s:s + WINDOW]
            for score, (i, s) in zip(self.scores(codes), part):
                n = min(WINDOW, size[i] - s)
                summed[i][s:s + n] += score[:n]
                held[i][s:s + n] += 1
        return self._best_paths([a / b for a, b in zip(summed, held)])

    def _best_paths(self, scores: list[np.ndarray]) -> list[np.ndarray]:
        """Viterbi over all texts at once, longest first, so that finished ones drop out."""
        order = sorted(range(len(scores)), key=lambda i: -len(scores[i]))
        out = [np.zeros(len(s), np.int64) for s in scores]
        lengths = np.array([len(scores[i]) for i in order])
        if not len(order) or not lengths[0]:
            return out
        live = int((lengths > 0).sum())
        best, came = np.stack([scores[i][0] for i in order[:live]]), []
        ends = {}
        for t in range(1, lengths[0] + 1):
            now = int((lengths > t).sum())
            for k in range(now, live):
                ends[k] = int(best[k].argmax())
            if not now:
                break
            step = best[:now, :, None] + self.w["next"]
            came.append(step.argmax(axis=1).astype(np.int8))
            best, live = step.max(axis=1) + np.stack([scores[i][t] for i in order[:now]]), now
        for k, i in enumerate(order):
            if k in ends:
                tag = ends[k]
                out[i][-1] = tag
                for t in range(lengths[k] - 2, -1, -1):
                    tag = out[i][t] = came[t][k][tag]
        return out
