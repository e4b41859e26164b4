"""A small gated recurrent language model in numpy.

The hidden state follows every document from its first token to its last. The
next token's probability is its class's times its own within the class, so a
prediction costs about twice the square root of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

HIDDEN = 16
EMBEDDED = 16
#: The vocabulary has so many classes of so many tokens.
CLASSES = 32
VOCABULARY = CLASSES * CLASSES

SHAPES = {
    "embedding": (VOCABULARY, EMBEDDED), "inputs": (EMBEDDED, 3 * HIDDEN), "bias": (3 * HIDDEN,),
    "gates": (HIDDEN, 2 * HIDDEN), "candidate": (HIDDEN, HIDDEN),
    "classes": (HIDDEN, CLASSES), "class_bias": (CLASSES,),
    "members": (CLASSES, HIDDEN, CLASSES), "member_bias": (CLASSES, CLASSES),
}

Params = dict[str, np.ndarray]


def new_model(counts: np.ndarray, seed: int = 3) -> Params:
    """A model that predicts each token by its count alone, ready to learn from there."""
    rng = np.random.default_rng(seed)
    model = {k: np.zeros(s, np.float32) if "bias" in k or k in ("classes", "members")
             else rng.normal(0, 1 / np.sqrt(s[0] if k != "embedding" else 4), s).astype(np.float32)
             for k, s in SHAPES.items()}
    weights = np.maximum(counts, 1e-3).reshape(CLASSES, CLASSES)
    model["class_bias"] = np.log(weights.sum(axis=1) / weights.sum()).astype(np.float32)
    model["member_bias"] = np.log(weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
    return model


def flattened(model: Params) -> np.ndarray:
    """All parameters in one array, so that models can be averaged."""
    return np.concatenate([model[k].ravel() for k in SHAPES])


def restored(flat: np.ndarray) -> Params:
    """The model that ``flattened`` made ``flat`` of."""
    model, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        model[name] = flat[at:at + size].reshape(shape).astype(np.float32)
        at += size
    return model


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place, by the hyperbolic tangent, which neither overflows nor divides."""
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def _softmax(hidden: np.ndarray, weights: np.ndarray, bias: np.ndarray,
             picked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log probability of the picked column in each row, and the exponentials and sums behind it."""
    x = hidden @ weights
    x += bias
    chosen = x[np.arange(len(x)), picked]
    top = x.max(initial=0)  # one shift for all rows: far smaller logits don't underflow together
    if top > 60:
        top = x.max(axis=1)
        x -= top[:, None]
    else:
        top = 0
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], np.float32)
    return chosen - top - np.log(sums), x, sums


def _predict(model: Params, hidden: np.ndarray, targets: np.ndarray,
             slopes: Params | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log probability of each target; with ``slopes``, also fill those of the loss and return the hidden state's."""
    order = np.argsort(targets.astype(np.uint16), kind="stable")  # of so short numbers, a radix sort
    group, member, hidden = targets[order] // CLASSES, targets[order] % CLASSES, hidden[order]
    sorted_found, x, sums = _softmax(hidden, model["classes"], model["class_bias"], group)
    back = None
    if slopes is not None:
        x /= sums[:, None]
        x[np.arange(len(x)), group] -= 1
        slopes["classes"], slopes["class_bias"] = hidden.T @ x, x.sum(axis=0)
        slopes["members"], slopes["member_bias"] = np.zeros_like(model["members"]), np.zeros_like(model["member_bias"])
        sorted_back = x @ model["classes"].T
    edges = np.searchsorted(group, np.arange(CLASSES + 1))
    for k in np.flatnonzero(np.diff(edges)):
        own = slice(edges[k], edges[k + 1])
        logs, x, sums = _softmax(hidden[own], model["members"][k], model["member_bias"][k], member[own])
        sorted_found[own] += logs
        if slopes is not None:
            x /= sums[:, None]
            x[np.arange(len(x)), member[own]] -= 1
            slopes["members"][k], slopes["member_bias"][k] = hidden[own].T @ x, x.sum(axis=0)
            sorted_back[own] += x @ model["members"][k].T
    found = np.empty_like(sorted_found)
    found[order] = sorted_found
    if slopes is not None:
        back = np.empty_like(sorted_back)
        back[order] = sorted_back
    return found, back


def windows(lengths: Sequence[int], lanes: int, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Lay documents end to end in lanes and cut these into windows.

    Yields, as matrices of steps by lanes, the token's position in the joined
    documents, whether a document starts there, and the lanes' numbers. Longest
    documents are laid first, each in the shortest lane. Lanes that end drop out.
    """
    lengths = np.asarray(lengths, np.int64)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    # Snaking through the lanes keeps them about equally long.
    lane = np.arange(len(order)) % (2 * lanes)
    lane = np.minimum(lane, 2 * lanes - 1 - lane)
    by_lane = order[np.argsort(lane, kind="stable")]
    sizes = np.bincount(np.sort(lane), lengths[by_lane], lanes).astype(np.int64)
    laid = np.cumsum(sizes) - sizes
    ends = np.cumsum(lengths[by_lane])
    for at in range(0, int(sizes.max(initial=0)), steps):
        live = np.flatnonzero(sizes > at)
        # Positions along the joined lanes, then the document and token there.
        t = np.minimum(at + np.arange(steps)[:, None], sizes[live] - 1) + laid[live]
        doc = np.searchsorted(ends, t, side="right")
        offset = t - (ends[doc] - lengths[by_lane[doc]])
        position = starts[by_lane[doc]] + offset
        position[at + np.arange(steps)[:, None] >= sizes[live]] = -1
        yield position, offset == 0, live


def token_log_probabilities(model: Params, tokens: np.ndarray, lengths: Sequence[int], end: int,
                            lanes: int = 384, steps: int = 128) -> np.ndarray:
    """Natural log probability of every token of whole documents, which lie end to end in ``tokens``.

    Each document starts from a zero state as if after an ``end`` token.
    """
    found = np.zeros(len(tokens), np.float32)
    before = np.concatenate(([end], tokens[:-1]))
    # Half of what drives a gate, as its sigmoid is a hyperbolic tangent of that; each gate is one block of memory.
    half = np.array([0.5, 0.5, 1], np.float32)
    table = (model["embedding"] @ model["inputs"] + model["bias"]).reshape(-1, 3, HIDDEN).swapaxes(0, 1) * half[:, None, None]
    table = np.ascontiguousarray(table)
    gates_in = np.ascontiguousarray(model["gates"].reshape(HIDDEN, 2, HIDDEN).swapaxes(0, 1)) * half[0]
    state = np.zeros((lanes, HIDDEN), np.float32)
    for position, first, live in windows(lengths, lanes, steps):
        h, hidden = state[live], np.empty((*position.shape, HIDDEN), np.float32)
        inputs, starting = np.where(first, end, before[position]), first.any(axis=1)
        for t in range(len(position)):
            if starting[t]:
                h = h * ~first[t][:, None]
            drive = table[:, inputs[t]]
            gates = h @ gates_in
            gates += drive[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= half[0]
            new = (gates[1] * h) @ model["candidate"]
            new += drive[2]
            np.tanh(new, out=new)
            new -= h
            new *= gates[0]
            h = np.add(h, new, out=hidden[t])
        state[live] = h
        real = position >= 0
        found[position[real]] = _predict(model, hidden[real], tokens[position[real]])[0]
    return found


def train(model: Params, tokens: np.ndarray, lengths: Sequence[int], end: int, rate: float = 0.015,
          lanes: int = 128, steps: int = 20) -> Params:
    """One pass over whole documents with truncated backpropagation through time.

    Each window starts from the state the one before it ended in, but slopes
    stop at the window's start.
    """
    before = np.concatenate(([end], tokens[:-1]))
    state = np.zeros((lanes, HIDDEN), np.float32)
    first_moment = {k: np.zeros_like(v) for k, v in model.items()}
    second_moment = {k: np.zeros_like(v) for k, v in model.items()}
    for step, (position, first, live) in enumerate(windows(lengths, lanes, steps), 1):
        slopes: Params = {}
        inputs = np.where(first, end, before[position])
        x = model["embedding"][inputs]
        # Both gates and the candidate come first among the dimensions, so that each is one block of memory.
        gates_in = np.ascontiguousarray(model["gates"].reshape(HIDDEN, 2, HIDDEN).swapaxes(0, 1))
        gates_back, candidate_back = gates_in.swapaxes(1, 2).copy(), model["candidate"].T.copy()
        drive = (x @ model["inputs"] + model["bias"]).reshape(*position.shape, 3, HIDDEN).swapaxes(1, 2).copy()
        keep = np.repeat(~first[:, :, None], HIDDEN, axis=2).astype(np.float32)
        before_reset = first.any(axis=1)
        h = state[live]
        old, gate, new = (np.empty((len(position), *shape), np.float32) for shape in (h.shape, (2, *h.shape), h.shape))
        hidden = np.empty_like(old)
        for t in range(len(position)):
            old[t] = h * keep[t] if before_reset[t] else h
            h = old[t]
            gate[t] = _sigmoid(drive[t, :2] + h @ gates_in)
            new[t] = np.tanh(drive[t, 2] + (gate[t, 1] * h) @ model["candidate"])
            h = hidden[t] = h + gate[t, 0] * (new[t] - h)
        state[live] = h
        real = position >= 0
        _, back = _predict(model, hidden[real], tokens[position[real]], slopes)
        outer = np.zeros_like(hidden)
        outer[real] = back
        # What doesn't depend on later steps is worked out for all steps at once.
        update, reset = gate[:, 0], gate[:, 1]
        to_new, to_update, stay = update * (1 - new * new), (new - old) * update * (1 - update), 1 - update
        to_reset = old * reset * (1 - reset)
        driven, carried = np.empty_like(drive), np.zeros_like(h)
        for t in reversed(range(len(position))):
            error = outer[t] + carried
            d = driven[t]
            d[2] = error * to_new[t]
            d_reset = d[2] @ candidate_back
            d[0], d[1] = error * to_update[t], d_reset * to_reset[t]
            carried = error * stay[t] + d_reset * reset[t] + d[0] @ gates_back[0] + d[1] @ gates_back[1]
            if before_reset[t]:
                carried *= keep[t]
        flat = driven.swapaxes(1, 2).reshape(-1, 3 * HIDDEN)
        slopes["candidate"] = (reset * old).reshape(-1, HIDDEN).T @ flat[:, 2 * HIDDEN:]
        slopes["gates"] = old.reshape(-1, HIDDEN).T @ flat[:, :2 * HIDDEN]
        slopes["inputs"], slopes["bias"] = x.reshape(-1, EMBEDDED).T @ flat, flat.sum(axis=0)
        slopes["embedding"] = np.zeros_like(model["embedding"])
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        used = inputs.ravel()[order]
        firsts = np.flatnonzero(np.diff(used, prepend=-1))
        slopes["embedding"][used[firsts]] = np.add.reduceat(flat[order], firsts) @ model["inputs"].T
        scale = 1 / max(1, int(real.sum()))
        for k, slope in slopes.items():
            slope = slope * np.float32(scale)
            first_moment[k] += 0.1 * (slope - first_moment[k])
            second_moment[k] += 0.01 * (slope * slope - second_moment[k])
            model[k] -= (rate / (1 - 0.9 ** step)) * first_moment[k] / (
                np.sqrt(second_moment[k] / (1 - 0.99 ** step)) + 1e-6)
    return model
