"""Link prediction on large graphs, as Spark DataFrame jobs."""

from linkcast.functions.measures import MEASURES, Measure
from linkcast.operators.aliases import find_aliases, rewire
from linkcast.operators.attributes import pack_attributes, unpack_attributes
from linkcast.operators.candidates import (
    directed_non_edges,
    incident_pairs,
    missing_reciprocals,
    mutual_non_edges,
    ordered_pairs,
    possible_links,
    potential_links,
)
from linkcast.operators.focus import (
    explain_links,
    rank_potential_links,
    recommend_links,
)
from linkcast.operators.graph import PropertyGraph, build_graph, endpoint_vertices
from linkcast.operators.holdout import split_links
from linkcast.operators.indexing import (
    encode_edges,
    indexed_graph,
    vertex_dictionary,
    vertex_index,
)
from linkcast.operators.multisets import Reconciliation
from linkcast.operators.neighborhoods import (
    Neighborhoods,
    canonical_pairs,
    degrees,
    neighbors,
)
from linkcast.operators.scoring import (
    common_neighbors,
    fill_null_scores,
    rank_pairs,
    score_pairs,
)
from linkcast.operators.table_functions import register_table_functions
from linkcast.sources.edge_csv import read_edge_csv
from linkcast.sources.edge_json import read_edge_json, write_edge_json
from linkcast.stores.stored_graph import StoredGraph
from linkcast.streaming.live_graph import LiveGraph

__all__ = [
    "MEASURES",
    "LiveGraph",
    "Measure",
    "Neighborhoods",
    "PropertyGraph",
    "Reconciliation",
    "StoredGraph",
    "build_graph",
    "canonical_pairs",
    "common_neighbors",
    "degrees",
    "directed_non_edges",
    "encode_edges",
    "endpoint_vertices",
    "explain_links",
    "fill_null_scores",
    "find_aliases",
    "incident_pairs",
    "indexed_graph",
    "missing_reciprocals",
    "mutual_non_edges",
    "neighbors",
    "ordered_pairs",
    "pack_attributes",
    "possible_links",
    "potential_links",
    "rank_pairs",
    "rank_potential_links",
    "read_edge_csv",
    "read_edge_json",
    "recommend_links",
    "register_table_functions",
    "rewire",
    "score_pairs",
    "split_links",
    "unpack_attributes",
    "vertex_dictionary",
    "vertex_index",
    "write_edge_json",
]
