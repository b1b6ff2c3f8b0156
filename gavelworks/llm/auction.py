"""Auction algorithm for shortest paths through a layered lattice with integer costs.

Every node has a price, a lower bound on its cost to the goal. A path is extended from its origin
along *tight* arcs, whose cost equals the drop in price. If the terminal node has no tight arc, its
price is raised until it has one and the path is contracted (Bertsekas, "An auction algorithm for
shortest paths", 1991). Once the path reaches the goal, every shortest path uses only tight arcs.
Ties always go to the first tight arc, so following the first tight arc from each node gives the
lexicographically smallest shortest path.
"""

from collections.abc import Iterable, Sequence
from math import inf

# A layer is an adjacency list: each state's arcs into the next layer, in lexicographic order. The
# first two fields of an arc are its target state and its cost.
Layer = Sequence[Sequence[tuple]]

# A price increase propagates all the way back to the origin. Bidding on segments of this many
# layers, from last to first, keeps the running time linear.
_STRETCH = 16


class Auction:
    """Converged node prices for one or more layers whose paths must end in the state `goal`."""

    def __init__(self, layers: Sequence[Layer], origins: Iterable[int], goal: int):
        states = range(len(layers[0]))
        end_prices = [0 if state == goal else inf for state in states]
        self._stretches = []
        for start in reversed(range(0, len(layers), _STRETCH)):
            segment = layers[start : start + _STRETCH]
            prices = [*([0] * len(states) for _ in segment), end_prices]
            for origin in states if start else origins:
                _run_bidding(segment, prices, origin)
            self._stretches.append((segment, prices))
            end_prices = [
                price - min(prices[0]) if price < inf else inf for price in prices[0]
            ]

    def trace(self, origin: int) -> list[tuple[int, tuple]] | None:
        """Return the lexicographically smallest shortest path as (rank, arc) pairs, or None if unreachable."""
        path, state = [], origin
        for layers, prices in reversed(self._stretches):
            if prices[0][state] == inf:
                return None
            for layer, layer_prices, next_prices in zip(layers, prices, prices[1:]):
                rank = [arc[1] + next_prices[arc[0]] for arc in layer[state]].index(
                    layer_prices[state]
                )
                path.append((rank, layer[state][rank]))
                state = layer[state][rank][0]
        return path


def merge_layers(layers: Sequence[Layer]) -> Layer:
    """Merge layers into one whose arcs are their lexicographically smallest shortest paths, in order."""
    states = range(len(layers[0]))
    auctions = [Auction(layers, states, goal) for goal in states]

    def build_arcs(origin: int) -> list[tuple[int, int]]:
        paths = sorted(filter(None, (auction.trace(origin) for auction in auctions)))
        return [(path[-1][1][0], sum(arc[1] for _, arc in path)) for path in paths]

    return [build_arcs(origin) for origin in states]


def _run_bidding(
    layers: Sequence[Layer], prices: list[list[float]], origin: int
) -> None:
    """Extend and contract a path from `origin` until the end is reached or proven unreachable."""
    path = [origin]
    while len(path) <= len(layers) and prices[0][origin] < inf:
        depth, state = len(path) - 1, path[-1]
        next_prices = prices[depth + 1]
        best_cost = inf
        best_state = None
        for arc in layers[depth][state]:
            if (cost := arc[1] + next_prices[arc[0]]) < best_cost:
                best_cost, best_state = cost, arc[0]
        if prices[depth][state] == best_cost:
            path.append(best_state)
            continue
        prices[depth][state] = best_cost
        if depth:
            path.pop()
