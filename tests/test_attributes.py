"""Tests that attribute types are preserved through stored tables and JSON files."""

import json
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col, to_json

import linkcast as lc
from linkcast import cli
from linkcast.operators.attributes import (
    count_attribute_types,
    variant_type_name,
    infer_variant,
)
from tests.support.tables import assert_same_rows, create_df, collect_rows

# Synthetic test data, including deliberately malformed lines.
JSON_LINES = [
    '{"src": "a", "dst": 12345678901234567890123, "weight": 2, "seen": {"by": ["x", 1]}}',
    '{"dst": " 007", "src": "", "weight": 2.5, "a.b": true, "note": null}',
    '{"src": "a", "dst": "é\\n", "weight": "2"}',
    '{"src": "a", "dst": {"id": 1}}',
    '{"src": "a", "dst": 1.5}',
    '{"src": "a"',
    "[1, 2]",
]


def test_storage_round_trip_preserves_column_types(spark, tmp_path):
    columns = {
        "small": ("int", -3),
        "large": ("bigint", (1 << 62) + 1),
        "ratio": ("double", 0.1 + 0.2),
        "price": ("decimal(25,2)", Decimal("12345678901234567890123.45")),
        "flag": ("boolean", False),
        "day": ("date", date(2025, 3, 9)),
        "at": ("timestamp_ntz", datetime(2025, 3, 9, 2, 30, 0, 1)),
        "dotted.name": ("string", "007"),
        "tags": ("array<string>", ["x", None]),
        "counts": ("map<string,int>", {"x": 1}),
    }
    types = {name: dtype for name, (dtype, _) in columns.items()}
    schema = ", ".join(
        ["src string, dst string", *(f"`{n}` {dtype}" for n, dtype in types.items())]
    )
    rows = [
        ("a", "b", *(value for _, value in columns.values())),
        ("b", "c", *[None] * len(columns)),
    ]
    edges = spark.createDataFrame(rows, schema)
    stored = lc.build_graph(lc.pack_attributes(edges)).save(str(tmp_path)).edges
    restored = lc.unpack_attributes(stored, types).drop("attributes")
    assert (
        stored.dtypes[-1] == ("attributes", "variant")
        and restored.dtypes == edges.dtypes
    )
    assert sorted(collect_rows(restored)) == rows
    actual_types = dict(collect_rows(count_attribute_types(stored).drop("edges")))
    expected_types = (
        "BIGINT BIGINT DOUBLE DECIMAL BOOLEAN DATE TIMESTAMP_NTZ STRING ARRAY OBJECT"
    )
    assert [actual_types[name] for name in types] == expected_types.split()


def test_infer_variant_converts_strings_only_when_lossless(spark):
    cases = {
        "BIGINT": ["0", "12", "-1"],
        "DECIMAL": ["2.5", "1" * 21],
        "BOOLEAN": ["true"],
        "STRING": [
            "007",
            "2.50",
            "1.0",
            "-0",
            " 3",
            "4\n",
            "1e3",
            "1,200",
            "null",
            "",
            "9" * 50,
        ],
        None: [None],
    }
    df = create_df(
        spark, [(text,) for texts in cases.values() for text in texts], "text string"
    )
    variant = infer_variant(col("text"))
    expected = [(dtype, text) for dtype, texts in cases.items() for text in texts]
    assert_same_rows(
        df.select(variant_type_name(variant), variant.cast("string")), expected
    )


def test_json_lines_round_trip_preserves_types(spark, tmp_path):
    (tmp_path / "edges.jsonl").write_text("\n \n".join(JSON_LINES))
    cli.main(
        [
            "graph",
            "--json",
            "--edges",
            f"{tmp_path}/edges.jsonl",
            "--output",
            f"{tmp_path}/g",
        ]
    )
    graph = lc.PropertyGraph.load(spark, f"{tmp_path}/g")
    lc.write_edge_json(graph.edges, f"{tmp_path}/again")
    expected = [
        ("a", "12345678901234567890123", {"seen": {"by": ["x", 1]}, "weight": 2}),
        ("", " 007", {"a.b": True, "weight": 2.5}),
        ("a", "é\n", {"weight": "2"}),
    ]
    for edges in (graph.edges, lc.read_edge_json(spark, f"{tmp_path}/again")):
        actual = collect_rows(edges.select("src", "dst", to_json("attributes")))
        assert_same_rows(
            [(*endpoints, json.loads(text)) for *endpoints, text in actual], expected
        )
    weight_types = (
        count_attribute_types(graph.edges).filter("attribute = 'weight'").select("type")
    )
    assert_same_rows(weight_types, zip(["BIGINT", "DECIMAL", "STRING"]))
    assert_same_rows(
        graph.vertices, {(vertex,) for row in expected for vertex in row[:2]}
    )
    rejected = spark.read.parquet(f"{tmp_path}/g/rejected")
    assert_same_rows(rejected, [("edges.jsonl", line) for line in JSON_LINES[3:]])
