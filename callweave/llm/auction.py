"""Shortest paths through a layered lattice using the auction algorithm.

Every node has a price, which never exceeds the cost of any outgoing arc plus the price of its target.
A single path starts at the origin. If its last node is priced below its best offer, the price rises to
that offer and the path contracts; otherwise the path extends along the arc of that offer (Bertsekas,
"An Auction Algorithm for Shortest Paths", 1991). Once the path reaches the goal the prices are optimal
duals, and the shortest paths are those whose arcs are all *tight*: their cost equals the price difference.

A node's arcs are listed in priority order, and the path always takes the first arc with the best offer.
Prices only rise, so a skipped arc never becomes tight, and following the first tight arc of each
node gives the lexicographically smallest shortest path.
"""

from collections.abc import Sequence
from functools import lru_cache
from math import inf
from typing import NamedTuple

# Each price increase restarts the path, so a single auction over a long lattice would take quadratic
# time. Run it on small batches of layers, backwards from the goal, using the prices computed so far.
_LAYERS_PER_AUCTION = 6


class Arc(NamedTuple):
    """A transition with non-negative integer ``cost`` to state ``target`` in the next level."""

    cost: int
    target: int
    label: str = ""


# The outgoing arcs of each state in one level, in priority order.
Layer = tuple[tuple[Arc, ...], ...]
Prices = list[tuple[float, ...]]


def compute_prices(layers: Sequence[Layer], goal: int) -> Prices:
    """Compute all state prices. First-level prices are distances to ``goal``, or infinity if unreachable."""
    prices = [tuple(0 if state == goal else inf for state in range(len(layers[0])))]
    for end in range(len(layers), 0, -_LAYERS_PER_AUCTION):
        min_price = min((price for price in prices[-1] if price < inf), default=0)
        batch = tuple(layers[max(end - _LAYERS_PER_AUCTION, 0) : end])
        batch_prices = _run_auction(
            batch, tuple(price - min_price for price in prices[-1])
        )
        prices += [
            tuple(price + min_price for price in level)
            for level in reversed(batch_prices)
        ]
    return prices[::-1]


def trace_shortest_path(
    layers: Sequence[Layer], prices: Prices, state: int
) -> list[tuple[int, Arc]]:
    """Follow the first tight arcs from a ``state`` with a finite price and return ``(rank, arc)`` pairs."""
    path = []
    for layer, current_prices, next_prices in zip(layers, prices, prices[1:]):
        slack = [
            arc.cost + next_prices[arc.target] - current_prices[state]
            for arc in layer[state]
        ]
        rank = slack.index(0)
        path.append((rank, layer[state][rank]))
        state = layer[state][rank].target
    return path


def condense_layers(layers: Sequence[Layer]) -> Layer:
    """Collapse the layers into one, with an arc for the shortest path between each connected pair of states."""
    paths = [[] for _ in layers[0]]
    for goal in range(len(paths)):
        prices = compute_prices(layers, goal)
        for state, distance in enumerate(prices[0]):
            if distance < inf:
                paths[state].append(
                    (trace_shortest_path(layers, prices, state), Arc(distance, goal))
                )
    return tuple(tuple(arc for _, arc in sorted(outgoing)) for outgoing in paths)


@lru_cache(maxsize=1 << 14)
def _run_auction(layers: tuple[Layer, ...], goal_prices: tuple[float, ...]) -> Prices:
    """Run the auction from each first-level state, sharing prices across origins."""
    prices = [*([0] * len(goal_prices) for _ in layers), goal_prices]
    for origin in range(len(goal_prices)):
        path = [origin]
        while len(path) <= len(layers) and prices[0][origin] < inf:
            level, state = len(path) - 1, path[-1]
            arcs = layers[level][state]
            offers = [arc.cost + prices[level + 1][arc.target] for arc in arcs]
            best_offer = min(offers, default=inf)
            if prices[level][state] == best_offer:
                path.append(arcs[offers.index(best_offer)].target)
                continue
            prices[level][state] = best_offer
            if level:
                path.pop()
    return list(map(tuple, prices[:-1]))
