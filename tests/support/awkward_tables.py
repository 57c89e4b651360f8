"""Generate a small but complete synthetic dataset covering the input tables' edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from linkcast.sources.tables import STREAM_SCHEMAS
from tests.support.graphs import generate_hub_graph
from tests.support.tables import write_table

_START_TIME = datetime(2025, 3, 1)
_RAW_COUNT_VALUES = [
    "1",
    "2",
    "40",
    "007",
    "0",
    "0",
    None,
    "n/a",
    "2.5",
    "-1",
    " 3",
    "4\n",
    "1234567890",
]
_RELATIONSHIPS = ["follows", "follows", "friend", "colleague", "family", "Friend", None]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    edges = generate_hub_graph(seed) + [("2", "hub")] * 150
    graph_ids = sorted(
        {vertex for edge in edges for vertex in edge if vertex is not None}
    )
    id_pool = [
        *graph_ids,
        *["hub"] * 60,
        *["2"] * 20,
        "5000",
        "stranger",
        "newcomer",
        None,
    ]

    def write(name: str, schema: str, rows) -> None:
        write_table(data_dir / f"{name}.parquet", rows, schema)

    def sample_pairs(count: int) -> list[tuple]:
        return [tuple(rng.choices(id_pool, k=2)) for _ in range(count)]

    def sample_attributes() -> tuple:
        return rng.choice(["Kim", " Lee", "", None]), rng.choice(
            [None, -1, 20, 45, 999]
        )

    vertex_ids = [
        *rng.sample(graph_ids, len(graph_ids) - 15),
        *["hub"] * 60,
        "1",
        "2",
        "alone",
        None,
    ]
    candidates = [
        *sample_pairs(300),
        *edges[:20],
        ("hub", "hub"),
        ("3", "3"),
        *[("2", "4")] * 150,
    ]
    labeled_pairs = [pair for pair in sample_pairs(300) if None not in pair]
    watchlist_ids = [
        "1",
        "1",
        "hub",
        "3",
        "chain5",
        "isle1",
        "loop",
        "alone",
        "stranger",
        None,
    ]

    edge_rows = [(*edge, rng.choice(_RAW_COUNT_VALUES)) for edge in edges]
    write("graph_edges", STREAM_SCHEMAS["graph_edges"], edge_rows)
    write(
        "graph_vertices",
        "id string, name string, age int",
        [(v, *sample_attributes()) for v in vertex_ids],
    )
    write(
        "watchlist",
        "id string, added_at timestamp_ntz",
        [(v, _START_TIME) for v in watchlist_ids],
    )
    write(
        "candidate_pairs",
        "src string, dst string, batch_id bigint",
        [(*pair, rng.choice([7, 7, 8, 9])) for pair in candidates],
    )
    write(
        "labeled_pairs",
        "pair_id bigint, src string, dst string, label int, fold int",
        [
            (n, *pair, rng.choice([0, 0, 1, None]), n % 5)
            for n, pair in enumerate(labeled_pairs)
        ],
    )
    write(
        "link_events",
        STREAM_SCHEMAS["link_events"],
        _events(rng, [*sample_pairs(200), *edges[::5]]),
    )
    write(
        "link_requests",
        STREAM_SCHEMAS["link_requests"],
        _generate_requests(rng, id_pool),
    )
    network_vertices, network_edges = _generate_networks(rng)
    write("network_vertices", "network_id bigint, id string", network_vertices)
    write(
        "network_edges",
        "network_id bigint, src string, dst string, relationship string",
        network_edges,
    )
    line_items = _generate_order_lines(rng)
    customer_ids = [None, *range(1, 60)]
    orders = [
        (order, rng.choice(customer_ids))
        for order in sorted({order for order, _ in line_items})[1:]
    ]
    write("lineitem", "l_orderkey bigint, l_partkey bigint", line_items)
    write("orders", "o_orderkey bigint, o_custkey bigint", orders)


def _generate_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid so that many fall exactly on day or week boundaries."""
    hours = 12 * rng.randrange(110)
    return _START_TIME + timedelta(hours=hours, microseconds=rng.choice([0, 0, 1]))


def _events(rng: random.Random, pairs: list[tuple]) -> list[tuple]:
    events = []
    for event_id, pair in enumerate(rng.choices([*pairs, *[("2", "hub")] * 40], k=600)):
        kind = rng.choice(["add"] * 8 + ["remove"] * 4 + ["ADD", "mute", None])
        timestamp = _generate_timestamp(rng)
        logged_at = timestamp + timedelta(hours=rng.choice([-1, 0, 1, 1, 2, 240]))
        endpoints = pair if rng.random() < 0.6 else pair[::-1]
        event_time = timestamp if rng.random() < 0.95 else None
        events.append(
            (
                event_id,
                *endpoints,
                rng.choice(_RELATIONSHIPS),
                kind,
                event_time,
                logged_at,
            )
        )
    return events + rng.sample(events, 60) + [events[0]] * 100


def _generate_requests(rng: random.Random, id_pool: list) -> list[tuple]:
    measures = ["cn", "jc", "ra", "aa"] * 3 + ["CN", None]
    limits = [1, 3, 3, 10, 50, 0, -1, None]
    return [
        (
            n,
            rng.choice(id_pool),
            rng.choice(measures),
            rng.choice(limits),
            _generate_timestamp(rng),
        )
        for n in range(200)
    ]


def _generate_networks(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    hub_edges = generate_hub_graph(2, size=40)
    vertices = [(0, src) for src, _ in hub_edges] + [(8, "a"), (8, "b"), (9, None)]
    edges = [(0, *edge) for edge in hub_edges] + [(10, "a", "b"), (11, "a", "a")]
    for network in range(1, 8):
        vertex_ids = [*map(str, range(2 * network)), None]
        vertices += [
            (network, vertex) for vertex in rng.choices(vertex_ids, k=3 * network)
        ]
        edges += [(network, *rng.choices(vertex_ids, k=2)) for _ in range(4 * network)]
    return vertices, [(*edge, rng.choice(_RELATIONSHIPS)) for edge in edges]


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    products = [*range(400), None]
    lines = [
        (order, item) for order in range(200) for item in rng.choices(products, k=3)
    ]
    large_order_lines = [
        (order, item) for order in (900, 901, 902) for item in rng.sample(products, 90)
    ]
    return (
        lines
        + large_order_lines
        + [(order, 7) for order in range(0, 200, 3)]
        + lines[:30]
    )
