"""Read edge lists from CSV files.

Every file starts with a header, and each remaining line is a record unless it is empty or all
spaces. Values are raw strings, or null if empty or missing. Fields are matched in one of two ways:

- By position: the first three are ``src``, ``dst`` and ``count``, and the rest are ignored. Every
  header must start with ``src,dst``.
- By name: these three are looked up case-insensitively in each file's header, and all other named
  fields are kept as attributes.

A file too large for a single writer may be supplied as a ``file_name=<name>`` folder of part
files, each with the header. The folder is treated as one logical file.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_csv,
    get,
    lit,
    lower,
    map_keys,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring_index,
    trim,
    url_decode,
    when,
    xxhash64,
)

from linkcast.operators.skew import Split, fits_broadcast, salted_join
from linkcast.sources.scratch import materialize
from linkcast.sources.text_files import TextFiles

EDGE_COLUMNS = ("src", "dst", "count")
MAX_ATTRIBUTE_COLUMNS = 1000

_CSV_OPTIONS = {"quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
_MAX_FILES_IN_ERROR = 5
_BYTES_PER_RECORD = 32


class EdgeFiles:
    """Reader for a CSV edge file or a folder of such files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = TextFiles(spark, path)
        self._headers = materialize(self._files.headers())

    def records(self) -> DataFrame:
        """``src, dst, count, file_name`` by position, repeats and null ends included."""
        names = from_csv(lower("header"), _schema(2), _CSV_OPTIONS)
        first = trim(names["field0"])
        second = trim(names["field1"])
        is_valid = first.eqNullSafe("src") & second.eqNullSafe("dst")
        reason = "unless fields are matched with by_name=True, the header must start with src,dst"
        _raise_on_invalid_files(self._headers.filter(~is_valid), reason)
        fields = (col("fields")[i].alias(name) for i, name in enumerate(EDGE_COLUMNS))
        return self._fields(len(EDGE_COLUMNS)).select(*fields, _file_name())

    def named_records(self) -> DataFrame:
        """``src, dst, count, file_name, attributes`` by name, from all but :meth:`unusable` files.

        ``attributes`` maps the names of a record's other non-null fields to their values. Fields
        without a name are dropped, and of fields with the same name the first counts.
        """
        num_fields, layouts = self._layouts
        layouts = layouts.filter("src > 0 AND dst > 0")
        df = self._fields(num_fields)
        join_keys = ["file_path", "file_size"]
        if fits_broadcast(layouts):
            df = df.join(broadcast(layouts), join_keys)
        else:
            estimated_rows = col("file_size") / _BYTES_PER_RECORD
            df = salted_join(
                df,
                layouts,
                join_keys,
                Split.sized(self._spark, estimated_rows, by="fields"),
            )
        values_expr = "transform_values(attributes, (name, at) -> fields[at - 1])"
        return df.select(
            *(get("fields", col(name) - 1).alias(name) for name in EDGE_COLUMNS),
            _file_name(),
            expr(
                f"map_filter({values_expr}, (name, value) -> value IS NOT NULL) AS attributes"
            ),
        )

    def unusable(self) -> DataFrame:
        """Return ``file_name, file_path, header`` for files missing a ``src`` or ``dst`` column."""
        invalid_files = self._layouts[1].filter("src = 0 OR dst = 0")
        return invalid_files.select(_file_name(), "file_path", "header")

    def attribute_names(self) -> list[str]:
        """Return the sorted attribute names, raising if there are too many to use as columns."""
        names_df = self._layouts[1].select(explode(map_keys("attributes"))).distinct()
        name_rows = names_df.take(MAX_ATTRIBUTE_COLUMNS + 1)
        if len(name_rows) > MAX_ATTRIBUTE_COLUMNS:
            raise ValueError(
                "too many attributes for columns; read them as a map instead"
            )
        return sorted(name for name, in name_rows)

    def names(self) -> DataFrame:
        """Return the distinct ``file_name`` values, including those of header-only files."""
        return self._headers.select(_file_name()).distinct()

    def fingerprint(self) -> str:
        """Return a short hash that changes when a file is added, removed or rewritten."""
        file_hash = xxhash64("file_path", "file_size", "file_modification_time")
        return self._headers.select(
            F.hex(coalesce(bit_xor(file_hash), lit(0)))
        ).first()[0]

    @cached_property
    def _layouts(self) -> tuple[int, DataFrame]:
        """An upper bound on the header field count, and each file's 1-based field positions."""
        num_fields = (
            self._headers.select(F.max(size(split("header", ",")))).first()[0] or 1
        )
        parsed = self._headers.withColumn(
            "names", from_csv("header", _schema(num_fields), _CSV_OPTIONS)
        )
        position_exprs = (
            f"int(array_position(transform(names, name -> lower(name)), '{name}')) AS {name}"
            for name in EDGE_COLUMNS
        )
        attr_names_expr = (
            f"filter(array_distinct(names), name -> lower(name) NOT IN {EDGE_COLUMNS})"
        )
        entries_expr = f"transform({attr_names_expr}, name -> (name, int(array_position(names, name))))"
        attrs_expr = f"map_from_entries({entries_expr}) AS attributes"
        headers = parsed.withColumn("names", array("names.*"))
        return num_fields, headers.selectExpr(
            "file_path", "file_size", "header", *position_exprs, attrs_expr
        )

    def _fields(self, num_fields: int) -> DataFrame:
        """Return ``fields, file_path, file_size`` with each record's first ``num_fields`` fields."""
        # Wrap from_csv in explode so each line is parsed once, not again for each field filter.
        parsed = explode(array(from_csv("line", _schema(num_fields), _CSV_OPTIONS)))
        df = self._files.bodies().withColumn("parsed", parsed)
        return df.select(array("parsed.*").alias("fields"), "file_path", "file_size")


def read_edge_csv(spark: SparkSession, path: str, by_name: bool = False) -> DataFrame:
    """``src, dst, count`` for every record of a CSV file or folder.

    With ``by_name``, every other name in a header becomes a column too.
    """
    return read_records(EdgeFiles(spark, path), by_name).select("edge.*")


def read_records(files: EdgeFiles, by_name: bool) -> DataFrame:
    """Return ``file_name`` and an ``edge`` struct holding the :func:`read_edge_csv` columns."""
    if not by_name:
        return files.records().select("file_name", struct(*EDGE_COLUMNS).alias("edge"))
    _raise_on_invalid_files(files.unusable(), "the header must name src and dst")
    # Column names are case-insensitive, so attributes that differ only in case share a column.
    case_variants: dict[str, list[str]] = {}
    for name in files.attribute_names():
        case_variants.setdefault(name.lower(), []).append(name)
    attributes = (
        coalesce(*(col("attributes")[name] for name in names)).alias(names[0])
        for names in case_variants.values()
    )
    edge = struct(*EDGE_COLUMNS, *attributes).alias("edge")
    return files.named_records().select("file_name", edge)


def _raise_on_invalid_files(invalid_files: DataFrame, reason: str) -> None:
    if sample_rows := invalid_files.select("file_path").take(_MAX_FILES_IN_ERROR):
        raise ValueError(
            f"{reason} in: {', '.join(row.file_path for row in sample_rows)}"
        )


def _schema(num_fields: int) -> str:
    return ", ".join(f"field{i} string" for i in range(num_fields))


def _file_name() -> Column:
    folder = _unescape(regexp_extract("file_path", "/file_name=([^/]+)/[^/]+$", 1))
    name = when(folder != "", folder).otherwise(substring_index("file_path", "/", -1))
    return _unescape(name).alias("file_name")


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
