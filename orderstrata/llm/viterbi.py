"""Viterbi decoding: find the minimum-cost path through each lattice in a batch under a character 4-gram model."""

import itertools
from dataclasses import dataclass

import numpy as np

from orderstrata.llm import text_arrays as arrays

# The model's alphabet: the word boundary, a to z, and 13 hash buckets for all other letters.
NUM_SYMBOLS = 40
BOUNDARY_SYMBOL = 0
HISTORY_LENGTH = 3
# Marks an arc that consumes its input characters without emitting a symbol.
EPSILON_SYMBOL = -1

# Vectorizing a step only pays off when many lattices share it, so the rare longer ones are decoded individually.
MAX_SHARED_STEPS = 64
LATTICE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Lattices:
    """A batch of lattices stored as flat arrays.

    Each lattice has an initial n-gram context in ``histories`` and a range of steps, and each step has a range of arcs
    (candidate readings). ``steps`` and ``readings`` hold the offsets of those ranges. Each arc has a symbol and a
    channel cost.
    """

    histories: np.ndarray
    steps: np.ndarray
    readings: np.ndarray
    symbols: np.ndarray
    channel_costs: np.ndarray

    def best_readings(self, ngram_costs: np.ndarray) -> np.ndarray:
        """Return the index of the arc on the best path for each step. Ties go to the first path found."""
        best_arcs = np.empty(self.steps[-1], np.int64)
        lengths = np.diff(self.steps)
        short_ids, long_ids = np.split(
            np.argsort(lengths), [np.count_nonzero(lengths <= MAX_SHARED_STEPS)]
        )
        for start in range(0, len(short_ids), LATTICE_BATCH_SIZE):
            self._walk_together(
                short_ids[start : start + LATTICE_BATCH_SIZE], ngram_costs, best_arcs
            )
        for lattice_id in long_ids:
            self._walk_alone(lattice_id, memoryview(ngram_costs), best_arcs)
        return best_arcs

    def _walk_together(
        self, lattice_ids: np.ndarray, ngram_costs: np.ndarray, best_arcs: np.ndarray
    ) -> None:
        """Decode lattices in one vectorized pass. Shorter ones start later, so that all end on the same iteration."""
        ends = self.steps[lattice_ids + 1]
        lengths = ends - self.steps[lattice_ids]
        backpointers = []
        batch_idx = np.zeros(0, np.int64)
        history = np.zeros(0, np.int32)
        cost = np.zeros(0)
        for remaining in range(lengths.max(), 0, -1):
            new_idx = np.flatnonzero(lengths == remaining)
            batch_idx = np.append(batch_idx, new_idx)
            history = np.append(history, self.histories[lattice_ids[new_idx]])
            cost = np.append(cost, np.zeros(len(new_idx)))
            step = ends[batch_idx] - remaining

            counts = self.readings[step + 1] - self.readings[step]
            parent = np.repeat(np.arange(len(step)), counts)
            arc = arrays.concat_ranges(self.readings[step], counts)
            batch_idx = batch_idx[parent]
            history = history[parent]
            symbol = self.symbols[arc]
            ngram = (history * NUM_SYMBOLS + symbol) * (symbol != EPSILON_SYMBOL)
            cost = (
                cost[parent]
                + self.channel_costs[arc]
                + ngram_costs.take(ngram) * (ngram > 0)
            )
            history = np.where(
                symbol == EPSILON_SYMBOL,
                history,
                ngram % NUM_SYMBOLS**HISTORY_LENGTH * (symbol != BOUNDARY_SYMBOL),
            )

            best = _argmin_by_key(
                batch_idx * NUM_SYMBOLS**HISTORY_LENGTH + history, cost
            )
            batch_idx = batch_idx[best]
            history = history[best]
            cost = cost[best]
            backpointers.append((step, parent[best], arc[best]))

        path = _argmin_by_key(batch_idx, cost)
        for step, parent, arc in reversed(backpointers):
            path = path[path < len(parent)]
            best_arcs[step[parent[path]]] = arc[path]
            path = parent[path]

    def _walk_alone(
        self, lattice_id: int, ngram_costs: memoryview, best_arcs: np.ndarray
    ) -> None:
        start, end = self.steps[lattice_id : lattice_id + 2]
        symbols = memoryview(self.symbols)
        channel_costs = memoryview(self.channel_costs)
        # Map each history to the cost and arcs of its best path. The arcs form a linked list in reverse order.
        states = {int(self.histories[lattice_id]): (0.0, None)}
        for arcs in itertools.starmap(
            range, itertools.pairwise(memoryview(self.readings[start : end + 1]))
        ):
            next_states = {}
            for history, (cost, path) in states.items():
                for arc in arcs:
                    symbol = symbols[arc]
                    total_cost = cost + channel_costs[arc]
                    next_history = history
                    if symbol != EPSILON_SYMBOL and (
                        ngram := history * NUM_SYMBOLS + symbol
                    ):
                        total_cost += ngram_costs[ngram]
                        next_history = (
                            ngram % NUM_SYMBOLS**HISTORY_LENGTH
                            if symbol
                            else BOUNDARY_SYMBOL
                        )
                    if (
                        next_history not in next_states
                        or total_cost < next_states[next_history][0]
                    ):
                        next_states[next_history] = total_cost, (arc, path)
            states = next_states
        _, path = min(states.values(), key=lambda state: state[0])
        for step in reversed(range(start, end)):
            best_arcs[step], path = path


def _argmin_by_key(keys: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of each key's first minimum-cost entry, ordered by the key's first occurrence."""
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(arrays.differs_from_previous(keys[order]))
    costs = costs[order]
    min_costs = np.repeat(
        np.minimum.reduceat(costs, group_starts),
        np.diff(group_starts, append=len(order)),
    )
    min_indices = np.minimum.reduceat(
        np.where(costs == min_costs, order, len(order)), group_starts
    )
    return min_indices[np.argsort(order[group_starts], kind="stable")]
