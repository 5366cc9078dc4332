"""Plan byte transfers between shards by solving a minimum-cost flow problem over the shard sizes."""

from collections import defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

SOURCE, SINK = "source", "sink"


class Transfer(NamedTuple):
    old_shard: int
    new_shard: int
    n_bytes: int


@dataclass(eq=False)
class _Arc:
    head: Hashable
    capacity: int
    cost: int
    flow: int = 0
    back: "_Arc" = field(init=False, repr=False)


class FlowNetwork:
    """Min-cost max-flow solver using successive shortest paths from ``SOURCE`` to ``SINK``.

    Each phase saturates all augmenting paths of the same cost and length.
    """

    def __init__(self):
        self._arcs: dict[Hashable, list[_Arc]] = defaultdict(list)

    def connect(
        self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0
    ) -> None:
        forward = _Arc(head, capacity, cost)
        reverse = _Arc(tail, 0, -cost)
        forward.back, reverse.back = reverse, forward
        self._arcs[tail].append(forward)
        self._arcs[head].append(reverse)

    def _shortest_arcs(self) -> dict[Hashable, deque[_Arc]]:
        """Return each reachable node's outgoing arcs on minimum-cost paths, breaking ties by hop count."""
        distances = {SOURCE: (0, 0)}
        queue = deque([SOURCE])

        def distance_via(node: Hashable, arc: _Arc) -> tuple[int, int]:
            return distances[node][0] + arc.cost, distances[node][1] + 1

        while queue:
            node = queue.popleft()
            for arc in self._arcs[node]:
                if arc.flow < arc.capacity and (
                    arc.head not in distances
                    or distance_via(node, arc) < distances[arc.head]
                ):
                    distances[arc.head] = distance_via(node, arc)
                    queue.append(arc.head)
        return {
            node: deque(
                arc
                for arc in self._arcs[node]
                if distances.get(arc.head) == distance_via(node, arc)
            )
            for node in distances
        }

    @staticmethod
    def _paths(
        arcs: dict[Hashable, deque[_Arc]], residual: Callable[[_Arc], int]
    ) -> Iterator[tuple[list[_Arc], int]]:
        """Yield source-to-sink paths, each with its bottleneck ``residual`` capacity.

        The caller must consume that capacity before requesting the next path.
        """
        path = []
        while path or arcs[SOURCE]:
            node = path[-1].head if path else SOURCE
            if node == SINK:
                yield path, min(map(residual, path))
                path = []
            elif not arcs[node]:
                arcs[path.pop().back.head].popleft()
            elif residual(arcs[node][0]) > 0:
                path.append(arcs[node][0])
            else:
                arcs[node].popleft()

    def solve(self) -> list[tuple[list[Hashable], int]]:
        """Return the min-cost max flow decomposed into ``(nodes, amount)`` paths, omitting the source node."""
        while SINK in (arcs := self._shortest_arcs()):
            for path, amount in self._paths(arcs, lambda arc: arc.capacity - arc.flow):
                for arc in path:
                    arc.flow += amount
                    arc.back.flow -= amount
        remaining_flow = {arc: arc.flow for arcs in self._arcs.values() for arc in arcs}
        flow_paths = []
        for path, amount in self._paths(
            {node: deque(arcs) for node, arcs in self._arcs.items()}, remaining_flow.get
        ):
            for arc in path:
                remaining_flow[arc] -= amount
            flow_paths.append(([arc.head for arc in path], amount))
        return flow_paths


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, str] | None = None,
    zone_cost: int = 2,
) -> list[Transfer]:
    """Assign each old shard's bytes to new shards, minimizing data movement.

    The plan includes bytes that stay in the shard with the same number, which cost nothing. Moving a byte costs 1,
    or ``zone_cost`` across zones if ``zones`` maps shards to zones. Transfers are routed through per-zone hub nodes,
    so the network grows linearly rather than quadratically with the number of shards.
    """
    total_bytes = sum(sizes.values())
    get_zone = (zones or {}).get
    if sum(capacities) < total_bytes:
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but there are {total_bytes}"
        )
    network = FlowNetwork()
    for shard, size in sorted(sizes.items()):
        network.connect(SOURCE, ("old", shard), size)
        network.connect(("old", shard), ("new", shard), size)
        network.connect(("old", shard), ("leaving", get_zone(shard)), size)
    for source_zone in dict.fromkeys(map(get_zone, sorted(sizes))):
        for target_zone in dict.fromkeys(map(get_zone, range(len(capacities)))):
            network.connect(
                ("leaving", source_zone),
                ("arriving", target_zone),
                total_bytes,
                1 if source_zone == target_zone else zone_cost,
            )
    for shard, capacity in enumerate(capacities):
        network.connect(("arriving", get_zone(shard)), ("new", shard), capacity)
        network.connect(("new", shard), SINK, capacity)
    return [
        Transfer(old, new, amount)
        for ((_, old), *_, (_, new), _), amount in network.solve()
    ]
