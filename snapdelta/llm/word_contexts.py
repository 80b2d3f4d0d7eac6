"""Predicting each word of a text from the words before it, by context mixing.

A word is a path through a binary tree in which frequent words lie near the root, so it takes
a few decisions of one bit each. For every decision, the words before it are hashed at
several lengths, together with the place in the tree, to look up how often the bit was 0 and 1
there. A small network mixes these predictions with that of the words' shares. Its
weights are gated by how much each context has seen and are learnt online, as texts pass; a
table of past outcomes refines its answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Numbers of words before a word that are its contexts.
ORDERS = (1, 2)
#: How often a context must have been seen for each further gate.
GATES = (1, 3, 16)
#: Words that are predicted at a time.
STEP = 16_384
LEARNING_RATE = 0.2
#: Log odds are told apart by quarters in contexts and by eighths in the table of outcomes, both from -8 to 8.
QUARTERS, EIGHTHS = 64, 129


class WordTree:
    """A Huffman tree over words, numbered from 0, with their ``shares`` as weights.

    The last leaf stands for all words with its number or a higher one. They are told apart as
    contexts, but predicted together.

    ``paths[k]`` has each word's k-th node, counted from the word up to the root, as
    2 * node + bit. ``depths`` are the lengths of the paths, and ``odds`` the log odds of a 1
    at each node by the shares alone.
    """

    def __init__(self, shares: np.ndarray):
        leaves = len(shares)
        order = np.argsort(shares, kind="stable")
        weights, parents, bits = np.append(shares, np.zeros(leaves - 1)), np.full(2 * leaves - 1, -1), np.zeros(2 * leaves - 1, np.int64)
        values, queue, leaf, inner = weights.tolist(), order.tolist(), 0, leaves
        for node in range(leaves, 2 * leaves - 1):
            for bit in (0, 1):
                if inner >= node or (leaf < leaves and values[queue[leaf]] <= values[inner]):
                    child, leaf = queue[leaf], leaf + 1
                else:
                    child, inner = inner, inner + 1
                parents[child], bits[child] = node, bit
                values[node] += values[child]
        weights = np.array(values)
        ones = np.zeros(leaves - 1)
        right = np.flatnonzero(bits)
        ones[parents[right] - leaves] = weights[right]
        self.odds = np.clip(np.log(ones / (weights[leaves:] - ones)), -20, 20).astype(np.float32)
        self.paths, self.depths, at = [], np.zeros(leaves, np.uint8), np.arange(leaves)
        while (inside := parents[at] >= 0).any():
            self.paths.append(np.where(inside, 2 * (parents[at] - leaves) + bits[at], 0))
            self.depths += inside
            at = np.where(inside, parents[at], at)


def hashed_contexts(words: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """For each order, a hash of the words before each word; texts begin at ``starts`` and don't see each other."""
    before, hashed, found = words.astype(np.uint32) + np.uint32(1), np.zeros(len(words), np.uint32), []
    for order in range(1, max(ORDERS) + 1):
        before = np.concatenate((np.zeros(1, np.uint32), before[:-1]))
        before[starts] = 0
        hashed = (hashed + before + np.uint32(order)) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
        if order in ORDERS:
            found.append(hashed)
    return found


def decisions(tree: WordTree, slot_bits: int, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, list[tuple[np.ndarray, list[np.ndarray]]]]]:
    """For some words at a time their places, and for each level of the tree the steps (2 * node + bit) and contexts' slots of the first of them."""
    contexts, leaves = hashed_contexts(words, starts), np.minimum(words, len(tree.depths) - 1).astype(np.int64)
    for start in range(0, len(words), STEP):
        depths = tree.depths[leaves[start : start + STEP]]
        deepest_first = np.argsort(255 - depths, kind="stable")
        own = leaves[start : start + STEP][deepest_first]
        hashed = [x[start : start + STEP][deepest_first] for x in contexts]
        longer = len(own) - np.cumsum(np.bincount(depths, minlength=len(tree.paths)))
        levels = []
        for path, n in zip(tree.paths, longer.tolist()):
            steps = path[own[:n]]
            spread = (steps >> 1).astype(np.uint32) * np.uint32(0x85EBCA6B)
            levels.append((steps, [(((x[:n] ^ spread) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - slot_bits)).astype(np.int64) for x in hashed]))
        yield start + deepest_first, levels


def count_bits(tables: np.ndarray, tree: WordTree, words: np.ndarray, starts: np.ndarray) -> None:
    """Add the texts' bits to ``tables``: order x (2 * slot + bit)."""
    for _, levels in decisions(tree, tables.shape[1].bit_length() - 2, words, starts):
        for steps, slots in levels:
            for table, slot in zip(tables, slots):
                np.add.at(table, 2 * slot + (steps & 1), np.float32(1))


def _predictions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What a context predicts that has seen these numbers of bits, in a byte: its gate and the log odds in quarters."""
    odds = np.log((ones + np.float32(0.4)) / (zeros + np.float32(0.4)))
    quarters = np.clip(np.rint(4 * odds) + QUARTERS // 2, 0, QUARTERS - 1)
    return (quarters + QUARTERS * np.digitize(zeros + ones, GATES)).astype(np.uint8)


class TextMixer:
    """Mixes what the contexts of a word predict; ``tables`` are those of :func:`count_bits`.

    ``seen`` counts outcomes by the gate and the mixed prediction.
    """

    def __init__(self, tree: WordTree, tables: np.ndarray):
        self.tree, self.slot_bits = tree, tables.shape[1].bit_length() - 2
        zeros, ones = tables[:, ::2], tables[:, 1::2]
        self.predictions = _predictions(zeros, ones)
        #: The same with one occurrence of the bit left out, for learning from texts that were counted.
        self.without_own = np.stack([_predictions(np.maximum(zeros - 1, 0), ones), _predictions(zeros, np.maximum(ones - 1, 0))], axis=2).reshape(len(ORDERS), -1)
        # Both contexts' predictions together are a number of two bytes, by which gates and inputs are looked up.
        first, second = np.divmod(np.arange(1 << 16), 256)
        self.gates = (len(GATES) + 1) * (first // QUARTERS) + second // QUARTERS
        self.inputs = [((x % QUARTERS - QUARTERS // 2) / 4).astype(np.float32) for x in (first, second)]
        self.weights = np.tile([0.7, 0.3, 0.3], ((len(GATES) + 1) ** 2, 1))
        self.seen = np.zeros((2, len(self.weights) * EIGHTHS))

    def _weighed(self) -> tuple[np.ndarray, np.ndarray]:
        """By both predictions: the weight of the shares' log odds, and the sum of the other inputs."""
        own = self.weights[self.gates].astype(np.float32)
        return own[:, 0].copy(), own[:, 1] * self.inputs[0] + own[:, 2] * self.inputs[1]

    def _place(self, odds: np.ndarray, both: np.ndarray, first_place: np.ndarray) -> np.ndarray:
        """Where the table of outcomes has these log odds."""
        return np.rint(np.minimum(np.maximum(8 * odds, -(EIGHTHS // 2)), EIGHTHS // 2)).astype(np.int64) + first_place[both]

    def learn(self, words: np.ndarray, starts: np.ndarray) -> None:
        """Adapt to texts that were counted."""
        size, first_place = self.seen.shape[1], self.gates * EIGHTHS + EIGHTHS // 2
        for _, levels in decisions(self.tree, self.slot_bits, words, starts):
            share_weight, others = self._weighed()
            found = []
            for steps, slots in levels:
                bit = steps & 1
                one, two = (own[2 * slot + bit] for own, slot in zip(self.without_own, slots))
                both = one.astype(np.int64) * 256 + two
                shares = self.tree.odds[steps >> 1]
                odds = others[both] + share_weight[both] * shares
                missed = bit.astype(np.float32) - 1 / (1 + np.exp(-odds))
                found.append((both, missed, missed * shares, 2 * self._place(odds, both, first_place) + bit))
            if found:
                both, missed, missed_shares, places = map(np.concatenate, zip(*found))
                self.seen += np.bincount(places, minlength=2 * size).reshape(size, 2).T
                missed, missed_shares, times = (np.bincount(both, x, minlength=1 << 16) for x in (missed, missed_shares, None))
                slopes = [np.bincount(self.gates, x) for x in (missed_shares, *(missed * x for x in self.inputs))]
                self.weights += LEARNING_RATE * np.stack(slopes, axis=1) / np.maximum(np.bincount(self.gates, times), 64)[:, None]

    def log10_probabilities(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability after those before it."""
        share_weight, others = self._weighed()
        first_place = self.gates * EIGHTHS + EIGHTHS // 2
        mixed = np.tile(1 / (1 + np.exp(-(np.arange(EIGHTHS) - EIGHTHS // 2) / 8)), len(self.weights))
        one = (mixed + (self.seen[1] + 8 * mixed) / (self.seen.sum(axis=0) + 8)) / 2
        log10_p = np.log10(np.stack([1 - one, one], axis=1)).ravel()
        total = np.zeros(len(words))
        for places, levels in decisions(self.tree, self.slot_bits, words, starts):
            own = np.zeros(len(places))
            for steps, slots in levels:
                one, two = (predicted[slot] for predicted, slot in zip(self.predictions, slots))
                both = one.astype(np.int64) * 256 + two
                odds = others[both] + share_weight[both] * self.tree.odds[steps >> 1]
                own[: len(steps)] += log10_p[2 * self._place(odds, both, first_place) + (steps & 1)]
            total[places] = own
        return total
