"""A small causal self-attention model over subword ids, in numpy.

Every place attends over the ids before it, the nearest more or less by a
learned weight of distance, and predicts the next id in three steps: its group,
its member of the group (a class), and, where rare ids share a class, its share
of the class by counts. So a prediction costs two short softmaxes, not one over
all classes, and the probabilities of all ids still add up to one.

Texts are cut into windows that overlap: each reads some ids before its own,
and scores its own ids only.
"""

from __future__ import annotations

import numpy as np

#: Places scored by a window, and places before them that it only looks at.
SCORED, SEEN = 32, 16
GROUPS, MEMBERS = 16, 32
CLASSES = GROUPS * MEMBERS
#: Classes that rare ids share; every other class is one id.
SHARED = 64
#: The class read where a text has not begun.
START = CLASSES
WIDTH, HIDDEN = 16, 32
#: Windows worked on at a time.
_BATCH = 128
_BACK = np.arange(SEEN, SEEN + SCORED)[:, None] - np.arange(SEEN + SCORED)


def _sums(rows: np.ndarray, which: np.ndarray, size: int) -> np.ndarray:
    """Rows added up by the class they belong to."""
    order = np.argsort(which, kind="stable")
    found, begins = np.unique(which[order], return_index=True)
    sums = np.zeros((size, rows.shape[1]), np.float32)
    sums[found] = np.add.reduceat(rows[order], begins, axis=0)
    return sums


def _softmax(logits: np.ndarray, axis: int = 0) -> np.ndarray:
    """In place. Over the first axis, whole rows are added at a time, which is fastest where there are few."""
    logits -= logits.max(axis=axis, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=axis, keepdims=True)
    return logits


class AttentionModel:
    """One attention head and one hidden layer; ``counts`` of all ids set its classes and first guesses."""

    def __init__(self, counts: np.ndarray, seed: int = 1) -> None:
        rng, order = np.random.default_rng(seed), np.argsort(-counts, kind="stable")
        single, rest = order[: CLASSES - SHARED], order[CLASSES - SHARED :]
        self.kind = np.zeros(len(counts), np.int16)
        self.kind[single] = np.arange(len(single))
        mass = np.cumsum(counts[rest] + 0.5)
        self.kind[rest] = CLASSES - SHARED + (mass / (mass[-1] + 1) * SHARED).astype(np.int16) if len(rest) else 0
        total = np.bincount(self.kind, weights=counts + 0.5, minlength=CLASSES)
        self.within = np.log((counts + 0.5) / total[self.kind])
        shapes = {"query": (CLASSES + 1, WIDTH), "key": (CLASSES + 1, WIDTH), "value": (CLASSES + 1, HIDDEN), "own": (CLASSES + 1, HIDDEN), "group": (GROUPS, HIDDEN), "member": (GROUPS, MEMBERS, HIDDEN)}
        self.w = {k: (rng.normal(size=s) * (0.5 if s[0] > CLASSES else HIDDEN**-0.5)).astype(np.float32) for k, s in shapes.items()}
        total = total.reshape(GROUPS, MEMBERS) + 1e-3
        self.w |= {"distance": np.zeros(SEEN + SCORED, np.float32), "group_bias": np.log(total.sum(axis=1, keepdims=True) / total.sum()).astype(np.float32), "member_bias": np.log(total / total.sum(axis=1, keepdims=True)).astype(np.float32)[..., None]}

    def windows(self, ids: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes that each window reads, and classes it must predict (-1: none), for texts joined in ``ids``."""
        sizes = np.diff(begins, append=len(ids))
        ends = np.cumsum(-(-sizes // SCORED))
        first, place = ends - -(-sizes // SCORED), np.arange(len(ids)) - np.repeat(begins, sizes)
        wanted = np.full((ends[-1] if len(ends) else 0, SCORED), -1, np.int16)
        at = np.repeat(first * SCORED, sizes) + place
        wanted.reshape(-1)[at] = self.kind[ids]
        read = np.full((len(wanted), SEEN + SCORED), START, np.int16)
        read[:, SEEN + 1 :] = wanted[:, :-1]
        follows = np.ones(len(wanted), bool)
        follows[first[sizes > 0]] = False
        follows = np.flatnonzero(follows)
        read[follows, : SEEN + 1] = wanted[follows - 1, -SEEN - 1 :]
        read[read < 0] = START  # after the last id; nothing is predicted from there
        return read, wanted

    def _attend(self, read: np.ndarray) -> dict[str, np.ndarray]:
        w, last = self.w, read[:, SEEN:]
        s = {"q": w["query"].take(last, axis=0), "k": w["key"].take(read, axis=0), "v": w["value"].take(read, axis=0)}
        s["a"] = s["q"] @ s["k"].transpose(0, 2, 1)
        s["a"] += np.where(_BACK >= 0, w["distance"][np.maximum(_BACK, 0)], np.float32(-1e9))
        _softmax(s["a"], axis=2)
        s["h"] = np.maximum(w["own"].take(last, axis=0) + s["a"] @ s["v"], 0)
        return s

    def _by_group(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
        """Places ordered by the group of what they must predict, their members, and each group's stretch."""
        groups = (wanted // MEMBERS).astype(np.uint8)
        ends = np.cumsum(np.bincount(groups, minlength=GROUPS))
        order = np.argsort(groups, kind="stable")
        return order, wanted[order] % MEMBERS, [(g, a, b) for g, (a, b) in enumerate(zip([0, *ends], ends)) if b > a]

    def gradient(self, read: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over all places that predict something."""
        w, s = self.w, self._attend(read)
        real = np.flatnonzero(wanted.reshape(-1) >= 0)
        target, h = wanted.reshape(-1)[real], s["h"].reshape(-1, HIDDEN)[real]
        d = _softmax(w["group"] @ h.T + w["group_bias"])
        d[target // MEMBERS, np.arange(len(h))] -= 1
        g = {"group": d @ h, "group_bias": d.sum(axis=1, keepdims=True), "member": np.zeros_like(w["member"]), "member_bias": np.zeros_like(w["member_bias"])}
        dh = d.T @ w["group"]
        order, member, stretches = self._by_group(target)
        for i, a, b in stretches:
            own = h.take(order[a:b], axis=0)
            d = _softmax(w["member"][i] @ own.T + w["member_bias"][i])
            d[member[a:b], np.arange(b - a)] -= 1
            g["member"][i], g["member_bias"][i] = d @ own, d.sum(axis=1, keepdims=True)
            dh[order[a:b]] += d.T @ w["member"][i]
        dz = np.zeros_like(s["h"])
        dz.reshape(-1, HIDDEN)[real] = dh * (h > 0)
        ds = dz @ s["v"].transpose(0, 2, 1)
        ds -= (ds * s["a"]).sum(axis=2, keepdims=True)
        ds *= s["a"]
        g["distance"] = np.bincount(np.maximum(_BACK, 0).ravel(), weights=ds.sum(axis=0).ravel(), minlength=SEEN + SCORED)
        back, last = ds.transpose(0, 2, 1), read[:, SEEN:].ravel()
        asked = _sums(np.concatenate([ds @ s["k"], dz], axis=2).reshape(-1, WIDTH + HIDDEN), last, CLASSES + 1)
        told = _sums(np.concatenate([back @ s["q"], s["a"].transpose(0, 2, 1) @ dz], axis=2).reshape(-1, WIDTH + HIDDEN), read.ravel(), CLASSES + 1)
        g |= {"query": asked[:, :WIDTH], "own": asked[:, WIDTH:], "key": told[:, :WIDTH], "value": told[:, WIDTH:]}
        return {k: x / max(1, len(real)) for k, x in g.items()}

    def weights(self) -> np.ndarray:
        """All fitted values in one row."""
        return np.concatenate([v.ravel() for v in self.w.values()])

    def set_weights(self, row: np.ndarray) -> None:
        ends = np.cumsum([v.size for v in self.w.values()])
        self.w = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.w.items(), np.split(row, ends[:-1]))}

    def fit(self, read: np.ndarray, wanted: np.ndarray, passes: int = 1, batch: int = _BATCH, rate: float = 0.006, seed: int = 2) -> None:
        """Adam over all windows, in random order, with a rate that falls to nothing."""
        rng, t, steps = np.random.default_rng(seed), 0, passes * -(-len(read) // batch)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for _ in range(passes):
            order = rng.permutation(len(read))
            for i in range(0, len(order), batch):
                own, t = order[i : i + batch], t + 1
                step = rate * (1 - t / (steps + 1)) * np.sqrt(1 - 0.99**t) / (1 - 0.9**t)
                for k, g in self.gradient(read[own], wanted[own]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    self.w[k] -= (step * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)

    def log_p(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Natural log probability of every id, given those before it in its text."""
        w, found = self.w, []
        read, wanted = self.windows(ids, begins)
        for i in range(0, len(read), _BATCH):
            target = wanted[i : i + _BATCH].reshape(-1)
            real = target >= 0
            target, h = target[real], self._attend(read[i : i + _BATCH])["h"].reshape(-1, HIDDEN)[real]
            p = _softmax(w["group"] @ h.T + w["group_bias"])[target // MEMBERS, np.arange(len(h))]
            order, member, stretches = self._by_group(target)
            for g, a, b in stretches:
                p[order[a:b]] *= _softmax(w["member"][g] @ h.take(order[a:b], axis=0).T + w["member_bias"][g])[member[a:b], np.arange(b - a)]
            found.append(np.log(np.maximum(p, np.float32(1e-37)), dtype=np.float64))
        return self.within[ids] + np.concatenate([np.zeros(0), *found])
