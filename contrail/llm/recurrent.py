"""A gated recurrent network over word classes, in numpy.

The network reads one symbol per word and predicts the next word in two steps:
its class, then, for frequent words, the member of the class. Both are softmax
outputs over the recurrent state. Other words belong to classes whose members are
told apart by corpus counts, outside the network.

Texts are dealt to lanes of about equal length that run side by side, so a step is
a few matrix products over all lanes. Only the state goes from step to step; what
is predicted from it is worked out for many steps at once. The state is carried
through to a text's end, and each text begins afresh.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

MEMBERS = 16
LANES = 512


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis, in place."""
    x -= x.max(0)
    x -= np.log(np.exp(x).sum(0))
    return x


class Network:
    """``symbols`` are numbered class by class: the members of the first
    ``member_classes`` classes, then one symbol for each further class."""

    def __init__(self, counts: np.ndarray, member_classes: int, classes: int, hidden: int = 16, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.member_classes, self.hidden = member_classes, hidden
        self.begin = symbols = member_classes * MEMBERS + classes - member_classes
        members = counts[: member_classes * MEMBERS].reshape(member_classes, MEMBERS) + 0.1
        by_class = np.append(members.sum(1), counts[member_classes * MEMBERS:] + 1.0)
        self.weights = {
            "input": draw.normal(0, 0.3, (symbols + 1, 3 * hidden)),  # the last row begins a text
            "state": draw.normal(0, hidden**-0.5, (hidden, 3 * hidden)),
            "class": draw.normal(0, 0.05, (hidden, classes)), "class_bias": np.log(by_class / by_class.sum()),
            "member": np.zeros((member_classes, MEMBERS, hidden)),
            "member_bias": np.log(members / members.sum(1, keepdims=True)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def classes_of(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each symbol's class, and its place there or -1 without members."""
        inner = symbols < self.member_classes * MEMBERS
        return (np.where(inner, symbols // MEMBERS, symbols - self.member_classes * (MEMBERS - 1)),
                np.where(inner, symbols % MEMBERS, -1))

    def _windows(self, symbols: np.ndarray, offsets: np.ndarray, window: int = 16) -> Iterator[tuple]:
        """All texts, ``window`` steps of every lane at a time: where each step's
        symbols begin in the window, what is read before each, and their positions."""
        sizes = np.diff(offsets)
        lanes = [(0, i, []) for i in range(min(max(len(sizes) // 8, 32), LANES))]
        for text in np.argsort(-sizes, kind="stable").tolist():  # the next one goes to the shortest lane
            length, i, texts = lanes[0]
            texts.append(text)
            heapq.heapreplace(lanes, (length + int(sizes[text]), i, texts))
        lanes.sort(key=lambda lane: -lane[0])
        texts = np.array([t for lane in lanes for t in lane[2]], np.int64)
        path = np.arange(len(symbols)) + np.repeat(offsets[texts] - (np.cumsum(sizes[texts]) - sizes[texts]), sizes[texts])
        before = np.append(0, symbols)[:-1]
        before[offsets[:-1][sizes > 0]] = self.begin
        left = -np.array([lane[0] for lane in lanes])
        starts = np.cumsum(-left) + left
        for begin in range(0, -left[0], window):
            steps = np.arange(begin, min(begin + window, -left[0]))
            active = np.searchsorted(left, -steps, "left")
            at = path[np.concatenate([starts[:n] + t for n, t in zip(active, steps)])]
            yield np.append(0, np.cumsum(active)), before[at], at

    def _states(self, state: np.ndarray, cuts: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state before and after every symbol, the gates with the proposed
        state, and what the old state adds to the latter; a column per symbol."""
        h, turn = self.hidden, np.ascontiguousarray(self.weights["state"].T)
        gates = np.ascontiguousarray(self.weights["input"][read].T)
        goes_on = (read != self.begin).astype(np.float32)
        before, after, turned = (np.empty((h, len(read)), np.float32) for _ in range(3))
        for a, b in zip(cuts[:-1], cuts[1:]):
            state = before[:, a:b] = state[:, : b - a] * goes_on[a:b]
            s, both, new = turn @ state, gates[: 2 * h, a:b], gates[2 * h:, a:b]
            both += s[: 2 * h]
            both *= 0.5  # the logistic function, by way of tanh
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            turned[:, a:b] = s[2 * h:]
            new += both[h:] * s[2 * h:]
            np.tanh(new, out=new)
            state = after[:, a:b] = state + both[:h] * (new - state)
        return before, after, gates, turned

    def _members(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """For symbols that are members, class by class: their columns, the states
        there, their places, where each class begins, and the members' log chances."""
        cls, place = self.classes_of(symbols)
        order = np.argsort(np.where(place < 0, self.member_classes, cls).astype(np.int16), kind="stable")
        cuts = np.searchsorted(cls[order[: int((place >= 0).sum())]], np.arange(self.member_classes + 1))
        order = order[: cuts[-1]]
        own, logits = states[:, order], np.empty((MEMBERS, len(order)), np.float32)
        for c in np.flatnonzero(np.diff(cuts)):
            a, b = cuts[c], cuts[c + 1]
            logits[:, a:b] = self.weights["member"][c] @ own[:, a:b] + self.weights["member_bias"][c][:, None]
        return order, own, place[order], cuts, _log_softmax(logits)

    def _classes(self, states: np.ndarray) -> np.ndarray:
        return _log_softmax(self.weights["class"].T @ states + self.weights["class_bias"][:, None])

    def score(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Natural-log probability of every text's symbols."""
        chances = np.empty(len(symbols), np.float32)
        state = np.zeros((self.hidden, LANES), np.float32)
        for cuts, read, at in self._windows(symbols, offsets):
            after = self._states(state, cuts, read)[1]
            state = after[:, cuts[-2]:]
            own = self._classes(after)[self.classes_of(symbols[at])[0], np.arange(len(at))]
            inner, _, place, _, members = self._members(after, symbols[at])
            own[inner] += members[place, np.arange(len(inner))]
            chances[at] = own
        return np.bincount(np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), chances, len(offsets) - 1)

    def learn(self, symbols: np.ndarray, offsets: np.ndarray, rate: float = 0.01) -> None:
        """One pass over the texts. Gradients reach back to the start of a window
        at most; the state goes on from window to window."""
        state = np.zeros((self.hidden, LANES), np.float32)
        for cuts, read, at in self._windows(symbols, offsets):
            kept = self._states(state, cuts, read)
            state = kept[1][:, cuts[-2]:]
            self._descend(self._gradients(cuts, read, symbols[at], *kept), rate, len(at))

    def _gradients(self, cuts: np.ndarray, read: np.ndarray, said: np.ndarray, before: np.ndarray,
                   after: np.ndarray, gates: np.ndarray, turned: np.ndarray) -> dict[str, np.ndarray]:
        w, h = self.weights, self.hidden
        grads = {k: np.zeros_like(w[k]) for k in ("member", "member_bias")}
        d_outer = np.exp(self._classes(after))
        d_outer[self.classes_of(said)[0], np.arange(len(said))] -= 1
        grads["class"], grads["class_bias"] = after @ d_outer.T, d_outer.sum(1)
        d_after = w["class"] @ d_outer
        at, own, place, bounds, members = self._members(after, said)
        d_members = np.exp(members)
        d_members[place, np.arange(len(at))] -= 1
        d_own = np.empty_like(own)
        for c in np.flatnonzero(np.diff(bounds)):
            a, b = bounds[c], bounds[c + 1]
            grads["member"][c] = d_members[:, a:b] @ own[:, a:b].T
            grads["member_bias"][c] = d_members[:, a:b].sum(1)
            d_own[:, a:b] = w["member"][c].T @ d_members[:, a:b]
        d_after[:, at] += d_own

        update, reset, new = gates[:h], gates[h: 2 * h], gates[2 * h:]
        # What a change of the state after a step means for the step's parts.
        to_new, to_update = update * (1 - new**2), (new - before) * update * (1 - update)
        to_reset, stays = turned * reset * (1 - reset), 1 - update
        d_read, d_turned = np.empty_like(gates), np.empty_like(gates)
        goes_on = (read != self.begin).astype(np.float32)
        later = np.zeros((h, 0), np.float32)
        for a, b in zip(cuts[-2::-1], cuts[:0:-1]):
            d_state = d_after[:, a:b]
            d_state[:, : later.shape[1]] += later
            d_new = d_state * to_new[:, a:b]
            d_turned[:h, a:b] = d_state * to_update[:, a:b]
            d_turned[h: 2 * h, a:b] = d_new * to_reset[:, a:b]
            d_turned[2 * h:, a:b] = d_new * reset[:, a:b]
            d_read[2 * h:, a:b] = d_new
            later = (d_state * stays[:, a:b] + w["state"] @ d_turned[:, a:b]) * goes_on[a:b]
        d_read[: 2 * h] = d_turned[: 2 * h]
        grads["state"] = before @ d_turned.T
        grads["input"] = np.stack([np.bincount(read, x, len(w["input"])) for x in d_read], 1).astype(np.float32)
        return grads

    def _descend(self, grads: dict[str, np.ndarray], rate: float, words: int) -> None:
        """Adam, on the mean gradient of the window's words."""
        if not hasattr(self, "moments"):
            self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
            self.updates = 0
        self.updates += 1
        scale = rate * (1 - 0.999**self.updates) ** 0.5 / (1 - 0.9**self.updates)
        for k, g in grads.items():
            g = g / max(words, 1)
            first, second = self.moments[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g * g - second)
            self.weights[k] -= scale * first / (np.sqrt(second) + 1e-8)
