"""A gated recurrent network over token ids with a class-factored output, in numpy.

The network predicts a token's class, then the token within its class, so a
step costs the number of classes plus one class's size instead of the whole
vocabulary. It is trained by truncated backpropagation: gradients stop at the
border of a window, the state does not.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Positions of all lanes whose outputs are computed at once.
_WINDOW = 64
#: Texts that are read side by side.
LANES = 512


@dataclass
class Moments:
    """Running means of the gradients and of their squares (Adam)."""

    first: list[np.ndarray]
    second: list[np.ndarray]
    steps: int = 0

    @classmethod
    def of(cls, parameters: list[np.ndarray]) -> Moments:
        return cls([np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters])

    def update(self, parameters: list[np.ndarray], slopes: list[np.ndarray], rate: float) -> None:
        """Move ``parameters`` against their ``slopes``, which are overwritten."""
        self.steps += 1
        norm = np.sqrt(sum(float(np.vdot(s, s)) for s in slopes))
        scale = np.float32(np.sqrt(1 - 0.99**self.steps))
        for p, s, m, v in zip(parameters, slopes, self.first, self.second):
            s *= np.float32(1 / max(1.0, norm))
            m *= np.float32(0.9)
            m += np.float32(0.1) * s
            s *= s
            v *= np.float32(0.99)
            v += np.float32(0.01) * s
            np.sqrt(v, out=s)
            s += np.float32(1e-6) * scale
            np.divide(m, s, out=s)
            s *= np.float32(rate / (1 - 0.9**self.steps)) * scale
            p -= s


@dataclass
class GatedNetwork:
    """Ids are put into classes of ``size`` in their order; places after the last id are never predicted.

    ``into`` has a row for each id and one more for the start of a text. The
    last rows of ``classes`` and of each of ``members`` are biases.
    """

    into: np.ndarray  # (ids + 1, 3 * hidden): update, reset, candidate
    across: np.ndarray  # (hidden, 3 * hidden)
    classes: np.ndarray  # (hidden + 1, classes)
    members: np.ndarray  # (classes, hidden + 1, size)

    @classmethod
    def start(cls, counts: np.ndarray, size: int, hidden: int = 32) -> GatedNetwork:
        """A network that predicts every id by its share of ``counts``."""
        rng = np.random.default_rng(4)

        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        own = np.zeros((-(-len(counts) // size), size))
        own.flat[: len(counts)] = counts + 0.5
        by_class = own.sum(axis=1)
        classes, members = small(hidden + 1, len(own)) * 0.1, small(len(own), hidden + 1, size) * 0.1
        classes[-1] = np.log(by_class / by_class.sum())
        members[:, -1] = np.where(own > 0, np.log(np.maximum(own, 0.5) / by_class[:, None]), -1e9)
        across = np.concatenate([np.linalg.qr(rng.normal(size=(hidden, hidden)))[0] for _ in range(3)], axis=1)
        return cls(small(len(counts) + 1, 3 * hidden), (across * 0.7).astype(np.float32), classes, members)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.into, self.across, self.classes, self.members]

    @property
    def hidden(self) -> int:
        return len(self.across)

    def step(self, state: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading ``ids``, and what the backward pass needs of the step."""
        n = self.hidden
        x = self.into[ids]
        h = state @ self.across
        gates, candidate = x[:, : 2 * n] + h[:, : 2 * n], h[:, 2 * n :]
        gates *= 0.5  # the logistic function by way of tanh
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:, :n], gates[:, n:]
        new = reset * candidate
        new += x[:, 2 * n :]
        np.tanh(new, out=new)
        return state + update * (new - state), update, reset, new, candidate

    def outputs(self, states: np.ndarray, wanted: np.ndarray, slopes: bool = False):
        """Natural log-probability of each wanted id after each state.

        With ``slopes``, also the gradients of the mean negative log-probability
        for the states, ``classes`` and ``members``.
        """
        size, n = self.members.shape[-1], len(wanted)
        group = (wanted // size).astype(np.int16)
        order = np.argsort(group, kind="stable")  # so that a class's rows are neighbours
        group, place, rows = group[order], wanted[order] % size, np.arange(n)
        cuts = np.searchsorted(group, np.arange(len(self.members) + 1))
        used = [(c, slice(cuts[c], cuts[c + 1])) for c in np.flatnonzero(np.diff(cuts))]
        inside = np.ones((n, self.hidden + 1), dtype=states.dtype)
        inside[:, :-1] = states[order]

        def chances(scores: np.ndarray, picked: np.ndarray) -> np.ndarray:
            """Log-probabilities of the picked columns; ``scores`` become the slopes for them."""
            scores -= scores.max(axis=1, keepdims=True)
            logs = scores[rows, picked]
            np.exp(scores, out=scores)
            total = scores.sum(axis=1)
            if slopes:
                scores *= (1 / (total * n))[:, None]
                scores[rows, picked] -= 1 / n
            return logs - np.log(total)

        by_class = inside @ self.classes
        by_member = np.empty((n, size), dtype=states.dtype)
        for c, part in used:
            np.matmul(inside[part], self.members[c], out=by_member[part])
        logs = np.empty(n, dtype=states.dtype)
        logs[order] = chances(by_class, group) + chances(by_member, place)
        if not slopes:
            return logs
        to_members = np.zeros_like(self.members)
        ahead = by_class @ self.classes[:-1].T
        for c, part in used:
            ahead[part] += by_member[part] @ self.members[c, :-1].T
            np.matmul(inside[part].T, by_member[part], out=to_members[c])
        back = np.empty_like(ahead)
        back[order] = ahead
        return logs, back, inside.T @ by_class, to_members

    def gradients(self, state: np.ndarray, read: np.ndarray, wanted: np.ndarray, fresh: np.ndarray):
        """Loss, end state and gradients over one window of ``(time, lane)`` ids.

        ``fresh`` marks positions where a new text begins and the state is empty.
        """
        n, steps = self.hidden, len(read)
        before, states, update, reset, candidate, h = np.empty((6, *read.shape, n), dtype=state.dtype)
        begins = fresh.any(axis=1)
        for t in range(steps):
            before[t] = state * ~fresh[t][:, None] if begins[t] else state
            state, update[t], reset[t], candidate[t], h[t] = self.step(before[t], read[t])
            states[t] = state
        logs, back, to_classes, to_members = self.outputs(states.reshape(-1, n), wanted.ravel(), slopes=True)
        back = back.reshape(states.shape)
        # Slopes of a step's parts for each unit of the new state's slope, for all steps at once.
        stays = 1 - update
        of_update = (candidate - before) * update * stays
        of_candidate = update * (1 - candidate * candidate)
        of_reset = h * reset * (1 - reset)
        inputs = np.empty((*read.shape, 3 * n), dtype=state.dtype)
        inner = np.empty_like(inputs)
        carried = np.zeros_like(state)
        backwards = np.ascontiguousarray(self.across.T)
        for t in reversed(range(steps)):
            d = back[t] + carried
            d_candidate = d * of_candidate[t]
            np.multiply(d, of_update[t], out=inner[t, :, :n])
            np.multiply(d_candidate, of_reset[t], out=inner[t, :, n : 2 * n])
            np.multiply(d_candidate, reset[t], out=inner[t, :, 2 * n :])
            inputs[t, :, 2 * n :] = d_candidate
            d *= stays[t]
            carried = inner[t] @ backwards
            carried += d
            if begins[t]:
                carried *= ~fresh[t][:, None]
        inputs[..., : 2 * n] = inner[..., : 2 * n]
        to_across = before.reshape(-1, n).T @ inner.reshape(-1, 3 * n)
        to_into = np.zeros_like(self.into)
        order = np.argsort(read.astype(np.int32), axis=None, kind="stable")
        seen, first = np.unique(read.ravel()[order], return_index=True)
        to_into[seen] = np.add.reduceat(inputs.reshape(-1, 3 * n)[order], first, axis=0)
        return -float(logs.mean()), state, [to_into, to_across, to_classes, to_members]

    def train(
        self, texts: list[np.ndarray], lanes: int = 64, window: int = 24, rate: float = 0.004, falls: bool = True,
        moments: Moments | None = None, least_steps: int = 200,
    ) -> list[float]:
        """One pass over ``texts`` (ids of whole texts), in up to ``lanes`` streams; returns the losses.

        Fewer tokens are read in fewer streams, so that the pass still has ``least_steps``.
        The rate ``falls`` over the second half. ``moments`` carries the optimizer from one call to the next.
        """
        if not texts:
            return []
        ids = np.concatenate(texts)
        begins = np.zeros(len(ids), dtype=bool)
        begins[np.cumsum([0, *map(len, texts[:-1])])] = True
        read = np.concatenate(([0], ids[:-1]))
        read[begins] = len(self.into) - 1
        lanes = max(1, min(lanes, len(ids) // (window * least_steps)))
        length = -(-len(ids) // lanes)
        place = (np.arange(lanes * length) % len(ids)).reshape(lanes, length).T  # the last stream is filled up from the start
        read, wanted, fresh = read[place], ids[place], begins[place]
        state = np.zeros((lanes, self.hidden), dtype=np.float32)
        moments = moments or Moments.of(self.parameters)
        losses = []
        rounds = range(0, length, window)
        for number, at in enumerate(rounds):
            part = slice(at, at + window)
            loss, state, slopes = self.gradients(state, read[part], wanted[part], fresh[part])
            moments.update(self.parameters, slopes, rate * min(1.0, 2 * (1 - number / len(rounds))) if falls else rate)
            losses.append(loss)
        return losses

    def log_likelihoods(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Natural log-probability of each text: ``ids`` from one of ``begins`` to the next.

        Texts (none of them empty) are dealt to lanes, longest first; each lane
        reads its texts one after another, carrying the state through windows
        and emptying it where a text begins.
        """
        ends = np.append(begins[1:], len(ids))
        result = np.zeros(len(begins))
        if not len(begins):
            return result
        sizes = ends - begins
        order = np.argsort(-sizes, kind="stable")
        lanes = min(LANES, len(begins))
        # Deal to and fro, so that the lanes come out alike.
        turn = np.arange(len(order)) % (2 * lanes)
        lane = np.where(turn < lanes, turn, 2 * lanes - 1 - turn)
        filled = np.bincount(lane, sizes[order], minlength=lanes).astype(np.int64)
        by_length = np.argsort(-filled, kind="stable")
        texts = [order[lane == k] for k in by_length]
        filled = filled[by_length]
        state = np.zeros((lanes, self.hidden), dtype=np.float32)
        # Where each lane's text order starts in one array of positions.
        own = np.concatenate(texts)
        length = sizes[own]
        text_at = np.repeat(own, length)
        place = np.repeat(begins[own] - np.concatenate(([0], np.cumsum(length)[:-1])), length) + np.arange(len(ids))
        first = np.concatenate(([0], np.cumsum(filled)[:-1]))
        start = len(self.into) - 1
        for at in range(0, int(filled[0]), _WINDOW):
            states, spots = [], []
            for t in range(at, min(at + _WINDOW, int(filled[0]))):
                active = int(np.searchsorted(-filled, -t))  # lanes longer than t
                spot = first[:active] + t
                position = place[spot]
                fresh = position == begins[text_at[spot]]
                before = state[:active]
                if fresh.any():
                    before = before * ~fresh[:, None]
                state = self.step(before, np.where(fresh, start, ids[position - 1]))[0]
                states.append(state)
                spots.append(spot)
            spot = np.concatenate(spots)
            logs = self.outputs(np.concatenate(states), ids[place[spot]])
            result += np.bincount(text_at[spot], logs, minlength=len(result))
        return result
