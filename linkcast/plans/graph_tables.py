"""Jobs that build graph tables from the raw vertex and edge lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from linkcast.operators import aliases, graph, indexing, neighborhoods
from linkcast.plans.inputs import load_declared_graph
from linkcast.plans.sql_parts import DECLARED_VERTICES_CTE, GRAPH_CTE
from linkcast.sources.folders import publish_missing
from linkcast.sources.scratch import materialize, scratch_path
from linkcast.sources.tables import fingerprint, read_table

_ENCODED_CTE = f"""{DECLARED_VERTICES_CTE},
numbers AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS vid FROM declared),
encoded AS (
    SELECT a.vid AS srcvid, src, dst, count, b.vid AS dstvid
    FROM graph_edges JOIN numbers a ON a.id = src JOIN numbers b ON b.id = dst
)"""


def endpoint_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each vertex ID in the raw edge list."""
    endpoints = graph.endpoint_vertices(
        read_table(spark, data_dir, "graph_edges"), distinct=False
    )
    return endpoints.groupBy("id").agg(count("*").alias("occurrences"))


ENDPOINT_VERTICES_SQL = """
SELECT id, count(*) AS occurrences
FROM (SELECT unnest([src, dst]) AS id FROM graph_edges) WHERE id IS NOT NULL GROUP BY id"""


def build_graph(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the edges between declared vertices, joined with the attributes of both endpoints.

    The full graph, including isolated vertices, is saved to ``folder`` for downstream jobs. A
    rerun on the same input writes only the missing table.
    """
    vertices, edges = load_declared_graph(spark, data_dir)
    property_graph = graph.build_graph(edges, vertices)
    return _save_graph(property_graph, "graph", data_dir, folder).triplets()


BUILD_GRAPH_SQL = """
WITH people AS (
    SELECT * FROM graph_vertices
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY name DESC NULLS LAST, age DESC NULLS LAST) = 1
)
SELECT src, dst, count, a.name AS src_name, a.age AS src_age, b.name AS dst_name, b.age AS dst_age
FROM graph_edges JOIN people a ON a.id = src JOIN people b ON b.id = dst"""


def vertex_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense, deterministic integer ID to each declared vertex."""
    return indexing.vertex_index(read_table(spark, data_dir, "graph_vertices"))


VERTEX_INDEX_SQL = f"WITH {_ENCODED_CTE} SELECT * FROM numbers"


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between declared vertices, with the integer IDs of both endpoints."""
    index = materialize(vertex_index(spark, data_dir))
    return indexing.encode_edges(read_table(spark, data_dir, "graph_edges"), index)


ENCODE_EDGES_SQL = f"WITH {_ENCODED_CTE} SELECT * FROM encoded"


def indexed_graph(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the edges keyed by integer vertex IDs, with the original IDs of both endpoints.

    The indexed graph is saved to ``folder`` for downstream jobs. A rerun on the same input writes
    only the missing table.
    """
    index = materialize(vertex_index(spark, data_dir))
    encoded_graph = indexing.indexed_graph(
        read_table(spark, data_dir, "graph_edges"), index
    )
    return _save_graph(encoded_graph, "indexed", data_dir, folder).triplets()


INDEXED_GRAPH_SQL = f"""
WITH {_ENCODED_CTE}
SELECT e.srcvid AS src, e.dstvid AS dst, count, e.src AS src_node, e.dst AS dst_node
FROM encoded e"""


def vertex_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the lookup table between original and integer vertex IDs from the encoded edges."""
    return indexing.vertex_dictionary(encode_edges(spark, data_dir))


VERTEX_DICTIONARY_SQL = f"""
WITH {_ENCODED_CTE} SELECT src, srcvid FROM encoded UNION SELECT dst, dstvid FROM encoded"""


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the edge list into undirected links."""
    return neighborhoods.canonical_pairs(read_table(spark, data_dir, "graph_edges"))


CANONICAL_PAIRS_SQL = (
    f"WITH {GRAPH_CTE} SELECT id AS src, nbr AS dst FROM adjacency WHERE id <= nbr"
)


def neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's neighbors, ignoring edge direction."""
    return neighborhoods.neighbors(read_table(spark, data_dir, "graph_edges"))


NEIGHBORS_SQL = f"WITH {GRAPH_CTE} SELECT * FROM adjacency"


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree and distinct neighbor count, which can differ in a multigraph."""
    return neighborhoods.degrees(read_table(spark, data_dir, "graph_edges"))


DEGREES_SQL = f"WITH {GRAPH_CTE} SELECT id, degree, k AS neighbor_count FROM sizes"


def merge_vertex_aliases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge variant spellings of vertex IDs and return the distinct edges with their row counts.

    The ``aliases`` table and the remapped ``edges`` table are saved to ``folder``.
    """
    folder = folder or scratch_path(spark, "merged")
    edges = read_table(spark, data_dir, "graph_edges")
    source_id = f"merged-{fingerprint(spark, data_dir, 'graph_edges')}"
    publish_missing(folder, source_id, aliases=aliases.find_aliases(edges))
    remapped_edges = aliases.rewire(edges, spark.read.parquet(f"{folder}/aliases"))
    publish_missing(folder, source_id, edges=remapped_edges)
    count_exprs = count("*").alias("edge_rows"), count_if("rewired").alias(
        "rewired_rows"
    )
    return spark.read.parquet(f"{folder}/edges").groupBy("src", "dst").agg(*count_exprs)


def _save_graph(
    property_graph: graph.PropertyGraph,
    output_name: str,
    data_dir: str,
    folder: str | None,
) -> graph.PropertyGraph:
    spark = property_graph.edges.sparkSession
    if folder is None:
        return property_graph.save(scratch_path(spark, output_name))
    input_fingerprint = fingerprint(spark, data_dir, "graph_vertices", "graph_edges")
    return property_graph.save(folder, f"{output_name}-{input_fingerprint}")
