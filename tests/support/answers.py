"""Reference implementations that compute each job's expected output in Python, without SQL."""

import math
import re
from collections import Counter, defaultdict, namedtuple
from datetime import timedelta
from itertools import combinations, count, permutations, product
from statistics import fmean
from unicodedata import normalize

import numpy as np

from tests.support.graphs import ReferenceGraph
from tests.support.tables import read_rows

Event = namedtuple("Event", "id src dst relationship kind time logged_at")
POOLED_SCORE_NAMES = ("cn", "jc", "ra", "adamic_adar_score")
ALL_SCORE_NAMES = (*POOLED_SCORE_NAMES, "jaccard", "resource_allocation", "adamic_adar")


def whole(rows):
    return [tuple(row) for row in rows if None not in row]


def unordered(pairs):
    return {tuple(sorted(pair)) for pair in whole(pairs) if pair[0] != pair[1]}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def ratio(numerator, denominator):
    return numerator / denominator if denominator else None


def rank_rows(rows, key):
    return [(*row, rank) for rank, row in enumerate(sorted(rows, key=key), start=1)]


class InMemoryTables:
    """Input tables from a data directory, loaded into Python collections."""

    def __init__(self, folder):
        self.folder = folder
        self.edges = whole(self.rows("graph_edges", "src", "dst"))
        self.graph, self.simple = ReferenceGraph(self.edges), ReferenceGraph(
            unordered(self.edges)
        )
        self.pairs = self.rows("candidate_pairs", "src", "dst")
        self.distinct_pairs = set(whole(self.pairs))
        self.declared = Counter(vertex for vertex, in self.rows("graph_vertices", "id"))
        self.watched = {vertex for vertex, in self.rows("watchlist", "id")}
        self.focuses = self.watched & self.graph.neighbors.keys()
        self.events = {Event(*row) for row in self.rows("link_events")}
        valid_events = [e for e in self.events if None not in (e.src, e.dst, e.time)]
        self.changes = [e for e in valid_events if e.kind in ("add", "remove")]
        self.changes.sort(key=lambda e: (e.time, e.id))
        self.additions = [e for e in self.changes if e.kind == "add" and e.src != e.dst]
        self.added = unordered((e.src, e.dst) for e in self.events if e.kind == "add")
        network_edges = self.rows("network_edges", "network_id", "src", "dst")
        self.networks = group_by_key(
            (network, endpoints) for network, *endpoints in network_edges
        )

    def rows(self, table, *columns):
        return read_rows(self.folder, table, *columns)

    def shared(self, u, v):
        return self.graph.of(u) & self.graph.of(v)

    def spread(self, weights):
        """Propagate weights one hop, summing the weights each vertex receives from its neighbors."""
        next_weights = Counter()
        for vertex, weight in weights.items():
            next_weights.update(dict.fromkeys(self.graph.of(vertex), weight))
        return next_weights


class ExpectedResults(InMemoryTables):
    """Expected output rows, with one method per job, named after that job."""

    def score_degree_indices(self):
        for pair in self.pairs:
            deg_u, deg_v, cn = *(len(self.graph.of(vertex)) for vertex in pair), len(
                self.shared(*pair)
            )
            divisors = (
                math.sqrt(deg_u * deg_v),
                (deg_u + deg_v) / 2,
                min(deg_u, deg_v),
                max(deg_u, deg_v),
                deg_u * deg_v,
            )
            yield *pair, deg_u * deg_v, *(ratio(cn, divisor) for divisor in divisors)

    def score_weighted(self):
        weights = Counter()
        for src, dst, raw_count in self.rows("graph_edges", "src", "dst", "count"):
            weight = (
                int(raw_count) if re.fullmatch("[0-9]{1,9}", raw_count or "") else 1
            )
            weights.update(dict.fromkeys([(src, dst), (dst, src)], weight))
        strength = {
            z: sum(weights[z, n] for n in neighbors)
            for z, neighbors in self.graph.neighbors.items()
        }
        for src, dst in self.distinct_pairs:
            terms = {
                z: weights[src, z] + weights[dst, z] for z in self.shared(src, dst)
            }
            normalized_terms = (
                term / strength[z] for z, term in terms.items() if strength[z]
            )
            yield src, dst, sum(terms.values()), math.fsum(normalized_terms)

    def score_directed(self):
        out_adj = group_by_key(self.edges)
        in_adj = group_by_key(edge[::-1] for edge in self.edges)
        for src, dst in self.distinct_pairs:
            directions = (
                (out_adj, in_adj),
                (in_adj, out_adj),
                (out_adj, out_adj),
                (in_adj, in_adj),
            )
            yield src, dst, *(
                len({*src_adj[src]} & {*dst_adj[dst]})
                for src_adj, dst_adj in directions
            )

    def score_local_path(self):
        for src, dst in self.distinct_pairs:
            two_hop_walks = len(self.shared(src, dst))
            three_hop_walks = sum(
                len(self.shared(neighbor, dst)) for neighbor in self.graph.of(src)
            )
            yield src, dst, two_hop_walks, three_hop_walks, two_hop_walks + 0.001 * three_hop_walks

    def score_by_relationship(self):
        rows = self.rows("network_edges", "network_id", "relationship", "src", "dst")
        for (network, relationship), edges in group_by_key(
            (row[:2], row[2:]) for row in whole(rows)
        ).items():
            layer, existing_links = ReferenceGraph(edges), unordered(
                self.networks[network]
            )
            for pair in unordered(
                (u, v) for u in layer.neighbors for v in layer.candidates(u)
            ):
                yield network, relationship, *pair, layer.scores(*pair)[
                    "cn"
                ], pair in existing_links

    def score_existing_links(self):
        for link in unordered(self.edges):
            src_adj, dst_adj = (self.simple.of(vertex) - {*link} for vertex in link)
            cn = len(src_adj & dst_adj)
            yield *link, cn, ratio(cn, len(src_adj | dst_adj)), bool(
                src_adj and dst_adj and not cn
            )

    def community_link_scores(self):
        labels = {vertex: vertex for vertex in self.graph.neighbors}
        for _ in range(5):
            votes = {
                v: Counter(labels[n] for n in self.graph.of(v) | {v}) for v in labels
            }
            labels = {v: max(sorted(votes[v]), key=votes[v].get) for v in labels}
        for pair in self.distinct_pairs:
            pair_labels, common = [labels.get(vertex) for vertex in pair], self.shared(
                *pair
            )
            yield *pair, *pair_labels, len(common), sum(
                pair_labels == [labels[z]] * 2 for z in common
            )

    def rank_possible_links(self):
        members = group_by_key(
            set(whole(self.rows("network_vertices", "network_id", "id")))
        )
        for network, vertices in members.items():
            edges, graph = set(whole(self.networks[network])), ReferenceGraph(
                self.networks[network]
            )
            rows = [
                (network, u, v, *map(graph.scores(u, v).get, POOLED_SCORE_NAMES))
                for u, v in permutations(vertices, 2)
                if (u, v) not in edges and (u < v or (v, u) in edges)
            ]
            yield from rank_rows(rows, lambda row: (-(row[-1] or 0), row[1:3]))

    def rank_missing_reciprocals(self):
        for src, targets in group_by_key(
            {edge[::-1] for edge in self.edges} - {*self.edges}
        ).items():
            rows = [
                (
                    src,
                    dst,
                    *map(self.graph.scores(src, dst).get, POOLED_SCORE_NAMES[:2]),
                )
                for dst in targets
            ]
            yield from rank_rows(rows, lambda row: (-row[3], row[1]))

    def answer_link_requests(self):
        measures = dict(zip(("cn", "jc", "ra", "aa"), POOLED_SCORE_NAMES))
        for request_id, vertex, measure, limit, _ in self.rows("link_requests"):
            if measure in measures and (limit or 0) > 0:
                for _, candidate, score, rank in self.graph.best(
                    vertex, measures[measure], limit
                ):
                    yield request_id, candidate, float(score), rank

    def recommend_links(self):
        vertices = self.declared.keys() - {None}
        measures = ("cn", *ALL_SCORE_NAMES[4:])
        for source in self.watched & vertices:
            candidates = vertices - self.graph.of(source) - {source}
            rows = [
                (source, v, *map(self.graph.scores(source, v).get, measures))
                for v in candidates
            ]
            yield from rank_rows(rows, lambda row: (-round(row[-1], 9), row[1]))[:100]

    def top_links_per_vertex(self):
        return [
            row for v in self.graph.neighbors for row in self.graph.best(v, "cn", 10)
        ]

    def explain_watchlist_links(self):
        for source in self.focuses:
            for row in self.graph.best(source, "cn", 20):
                common = sorted(
                    self.shared(*row[:2]), key=lambda z: (len(self.graph.of(z)), z)
                )
                yield *row, common[:5]

    def graph_audit(self):
        row_count = len(self.rows("graph_edges"))
        vertices = self.declared.keys() - {None}
        distinct_edges = set(self.edges)
        yield (
            row_count,
            row_count - len(self.edges),
            sum(src == dst for src, dst in self.edges),
            len(self.edges) - len(distinct_edges),
            sum(
                src < dst and (dst, src) in distinct_edges
                for src, dst in distinct_edges
            ),
            sum(not vertices >= {*edge} for edge in self.edges),
            len(vertices),
            self.declared[None],
            sum(self.declared[vertex] > 1 for vertex in vertices),
            len(vertices - self.graph.neighbors.keys()),
        )

    def degree_distribution(self):
        degrees = [len(neighbors) for neighbors in self.graph.neighbors.values()]
        for k, vertex_count in Counter(degrees).items():
            yield k, vertex_count, fmean(
                degree >= k for degree in degrees
            ), vertex_count * math.comb(k, 2)

    def possible_link_counts(self):
        vertices = self.declared.keys() - {None}
        out_adj = group_by_key(self.edges)
        for vertex in vertices:
            others = vertices - {vertex}
            neighbors = self.graph.of(vertex)
            yield vertex, len(others - neighbors), len(
                others & neighbors - {*out_adj[vertex]}
            )

    def clustering_coefficients(self):
        for vertex, neighbors in self.simple.neighbors.items():
            triangles = sum(
                v in self.simple.of(u) for u, v in combinations(neighbors, 2)
            )
            yield vertex, len(neighbors), triangles, ratio(
                triangles, math.comb(len(neighbors), 2)
            )

    def twin_vertices(self):
        groups = group_by_key(
            (frozenset(neighbors), vertex)
            for vertex, neighbors in self.graph.neighbors.items()
        )
        for neighbors, twins in groups.items():
            yield from (
                (twin, min(twins), len(twins), len(neighbors))
                for twin in twins
                if twins[1:]
            )

    def core_numbers(self):
        cores, remaining = {}, set(self.graph.neighbors)
        for k in range(len(remaining)):
            while peeled := {
                v for v in remaining if len(self.simple.of(v) & remaining) <= k
            }:
                cores.update(dict.fromkeys(peeled, k))
                remaining -= peeled
        return [
            (v, k, sum(cores[n] >= k for n in self.simple.of(v)))
            for v, k in cores.items()
        ]

    def merge_vertex_aliases(self):
        def normalize_id(vertex):
            text = normalize("NFD", normalize("NFD", vertex.strip(" ")).casefold())
            return int(text) if re.fullmatch("[0-9]+", text) else text

        aliases = group_by_key(
            (normalize_id(vertex), vertex) for vertex in sorted(self.graph.degree)
        )
        canonical_ids = {
            v: max(aliases[normalize_id(v)], key=self.graph.degree.get)
            for v in self.graph.degree
        }
        for edge, raw_edges in group_by_key(
            (tuple(map(canonical_ids.get, e)), e) for e in self.edges
        ).items():
            yield *edge, len(raw_edges), sum(raw_edge != edge for raw_edge in raw_edges)

    def evaluate_measures(self):
        labeled_pairs = self.rows("labeled_pairs", "label", "src", "dst")
        scores = group_by_key(
            (label, self.graph.scores(*pair)) for label, *pair in labeled_pairs
        )
        for measure in ALL_SCORE_NAMES:
            positives, negatives = (
                [round(s[measure] or 0, 9) for s in scores[label]] for label in (1, 0)
            )
            auc = fmean(
                (pos > neg) + (pos == neg) / 2
                for pos, neg in product(positives, negatives)
            )
            yield measure, len(positives), len(negatives), auc

    def evaluate_top_links(self):
        new_links = self.added - unordered(self.edges)
        relevant = ReferenceGraph(
            link for link in new_links if all(map(self.graph.of, link))
        ).neighbors
        predictions = [
            row for vertex in relevant for row in self.graph.best(vertex, "cn", 10)
        ]
        relevant_count = sum(map(len, relevant.values()))
        for cutoff in (1, 5, 10):
            hits = [
                candidate in relevant[vertex]
                for vertex, candidate, _, rank in predictions
                if rank <= cutoff
            ]
            yield cutoff, len(hits), relevant_count, sum(hits), fmean(hits), sum(
                hits
            ) / relevant_count

    def evaluate_hidden_links(self):
        for network, edges in self.networks.items():
            graph, ranks = ReferenceGraph(unordered(edges)), []
            for u, u_adj in graph.neighbors.items():
                cn = {v: len(u_adj & v_adj) for v, v_adj in graph.neighbors.items()}
                negative_scores = [cn[v] for v in cn.keys() - u_adj - {u}]
                ranks += [
                    1 + sum((s > cn[v]) + (s == cn[v]) / 2 for s in negative_scores)
                    for v in u_adj
                ]
            if ranks:
                yield network, len(ranks), fmean(1 / r for r in ranks), fmean(
                    r <= 3 for r in ranks
                )

    def measure_agreement(self):
        scores = [
            self.graph.scores(*pair)
            for pair in unordered(self.pairs)
            if self.shared(*pair)
        ]
        ranks = {}
        for measure in ("cn", "jc", "ra", "resource_allocation", "adamic_adar"):
            values = np.round([pair_scores[measure] for pair_scores in scores], 9)
            ranks[measure] = [
                (values < v).sum() + (values == v).sum() / 2 for v in values
            ]
        for left, right in combinations(ranks, 2):
            yield left, right, len(scores), float(
                np.corrcoef(ranks[left], ranks[right])[0, 1]
            )

    def link_rate_by_cn(self):
        unlinked = unordered(self.pairs) - unordered(self.edges)
        for cn, added_flags in group_by_key(
            (len(self.shared(*p)), p in self.added) for p in unlinked
        ).items():
            yield cn, len(added_flags), sum(added_flags), fmean(added_flags)

    def cn_at_link_time(self):
        existing_links = unordered(self.edges)
        first_added_at = {
            tuple(sorted(e[1:3])): e.time for e in reversed(self.additions)
        }
        for link in first_added_at.keys() - existing_links:
            earlier = ReferenceGraph(
                pair
                for pair in first_added_at
                if first_added_at[pair] < first_added_at[link]
            )
            src_adj, dst_adj = (
                self.simple.of(vertex) | earlier.of(vertex) for vertex in link
            )
            yield *link, first_added_at[link], self.simple.scores(*link)["cn"], len(
                src_adj & dst_adj
            )

    def hop_distances(self):
        for source in self.focuses:
            visited, frontier, hops = set(), {source}, count()
            while frontier:
                yield from product([source], frontier, [next(hops)])
                visited |= frontier
                frontier = set().union(*map(self.graph.of, frontier)) - visited

    def katz_links(self):
        for source in self.focuses:
            walk_counts, katz = {source: 1}, Counter()
            for length in range(1, 6):
                walk_counts = self.spread(walk_counts)
                katz.update(
                    {vertex: 0.005**length * n for vertex, n in walk_counts.items()}
                )
            yield from (
                (source, v, katz[v])
                for v in katz.keys() - self.graph.of(source) - {source}
            )

    def rooted_pagerank_links(self):
        for source in self.focuses:
            scores = {source: 1.0}
            for _ in range(10):
                scores = self.spread(
                    {v: 0.85 * p / len(self.graph.of(v)) for v, p in scores.items()}
                )
                scores[source] += 0.15
            yield from (
                (source, v, scores[v])
                for v in scores.keys() - self.graph.of(source) - {source}
            )

    def simrank_links(self):
        for network, edges in self.networks.items():
            graph = ReferenceGraph(edges)
            if vertices := sorted(graph.neighbors):
                transition = np.array(
                    [[v in graph.of(u) for v in vertices] for u in vertices]
                )
                transition = transition / transition.sum(axis=1, keepdims=True)
                similarity = np.eye(len(vertices))
                for _ in range(5):
                    similarity = 0.8 * transition @ similarity @ transition.T
                    np.fill_diagonal(similarity, 1)
                for u, v in np.argwhere(np.triu(similarity, 1) * (transition == 0)):
                    yield network, vertices[u], vertices[v], float(similarity[u, v])

    def stream_common_neighbors(self):
        latest_kinds = dict.fromkeys(self.edges, "add") | {
            (e.src, e.dst): e.kind for e in self.changes
        }
        graph = ReferenceGraph(
            edge for edge, kind in latest_kinds.items() if kind == "add"
        )
        return [
            (u, v, graph.scores(u, v)["cn"])
            for u in self.watched
            for v in graph.candidates(u)
        ]

    def stream_degrees(self):
        out_degree, in_degree = map(Counter, zip(*self.edges))
        return [
            (v, out_degree[v], in_degree[v], len(neighbors))
            for v, neighbors in self.graph.neighbors.items()
        ]

    def stream_ingest_link_events(self):
        for e in self.events:
            statuses = {
                "no_end": None in (e.src, e.dst),
                "no_time": e.time is None,
                "bad_kind": e.kind not in ("add", "remove"),
                "accepted": True,
            }
            is_late = e.time is not None and e.logged_at - e.time > timedelta(hours=1)
            yield e.id, e.src, e.dst, e.time, next(
                filter(statuses.get, statuses)
            ), is_late

    def link_churn_report(self):
        groups = defaultdict(list)
        for e, grouping_id in product(self.events, range(8)):
            dimensions = zip(
                (4, 2, 1), (e.time and e.time.date(), e.relationship, e.kind)
            )
            if None not in (e.src, e.dst):
                groups[
                    grouping_id,
                    *(None if grouping_id & bit else v for bit, v in dimensions),
                ].append(e)
        for key, events in groups.items():
            edges = {(e.src, e.dst) for e in events}
            yield *key, len(events), len(edges), len(set().union(*edges))

    def stream_link_bursts(self):
        for vertex, additions in group_by_key(
            (e.src, e) for e in self.additions
        ).items():
            sessions = []
            for e in additions:
                if not sessions or e.time - sessions[-1][-1].time > timedelta(hours=24):
                    sessions.append([])
                sessions[-1].append(e)
            for session in sessions:
                if (target_count := len({e.dst for e in session})) >= 2:
                    yield vertex, session[0].time, session[-1].time, len(
                        session
                    ), target_count

    def stream_link_expiry(self):
        sentinel = self.changes[-1]._replace(kind="end")
        for edge, changes in group_by_key(
            ((e.src, e.dst), e) for e in self.changes
        ).items():
            adds = []
            for e in [*changes, sentinel]:
                if (
                    adds
                    and (expires_at := adds[-1].time + timedelta(hours=336)) <= e.time
                ):
                    yield adds[0].id, *edge, adds[0].time, expires_at, "expired", len(
                        adds
                    )
                    adds = []
                if e.kind == "add":
                    adds.append(e)
                elif adds:
                    end_state = (
                        (e.time, "removed") if e.kind == "remove" else (None, "open")
                    )
                    yield adds[0].id, *edge, adds[0].time, *end_state, len(adds)
                    adds = []

    def stream_link_state(self):
        for edge, changes in group_by_key(
            ((e.src, e.dst), e) for e in self.changes
        ).items():
            add_flags = [change.kind == "add" for change in changes]
            yield *edge, sum(add_flags), add_flags.count(False), add_flags[-1], changes[
                -1
            ].time

    def stream_prediction_hits(self):
        for day, additions in group_by_key(
            (e.time.date(), e) for e in self.additions
        ).items():
            new_links = [e for e in additions if e.dst not in self.graph.of(e.src)]
            hit_scores = [
                cn for e in new_links if (cn := len(self.shared(e.src, e.dst)))
            ]
            counts = (
                len(additions) - len(new_links),
                len(hit_scores),
                len(new_links) - len(hit_scores),
            )
            yield day, len(additions), *counts, ratio(sum(hit_scores), len(hit_scores))

    def stream_reciprocated_links(self):
        for first, second in combinations(self.additions, 2):
            delay = second.time - first.time
            if (first.src, first.dst) == (
                second.dst,
                second.src,
            ) and delay <= timedelta(days=7):
                yield first.id, second.id, first.src, first.dst, delay // timedelta(
                    microseconds=1
                )

    def stream_request_outcomes(self):
        additions = group_by_key((e.src, e) for e in self.additions)
        for request_id, vertex, requested_at in self.rows(
            "link_requests", "request_id", "id", "requested_at"
        ):
            in_window = [
                e
                for e in additions[vertex]
                if requested_at <= e.time < requested_at + timedelta(days=1)
            ]
            yield request_id, len({e.dst for e in in_window}), min(
                (e.time for e in in_window), default=None
            )
