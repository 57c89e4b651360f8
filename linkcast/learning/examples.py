"""Feature vectors and training examples for MLlib."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, expr, lit

from linkcast.functions.measures import round_to_nine_decimals
from linkcast.operators.frames import build_report_spine


def feature_vector(formulas: Iterable[str]) -> Column:
    """Build the ``features`` vector, rounded so that summation order cannot affect a model."""
    values = [
        round_to_nine_decimals(expr(f"double({formula})")) for formula in formulas
    ]
    return array_to_vector(array(*values)).alias("features")


def add_smoothing_examples(
    examples: DataFrame, num_classes: int, num_features: int
) -> DataFrame:
    """Return ``label, features`` plus one all-zero example per class, as in Laplace smoothing.

    This lets a model be fitted with finite coefficients even if a class never occurs. An existing
    ``weight`` column is preserved, and the added examples get a weight of 1.
    """
    labels = build_report_spine(examples.sparkSession, "label", range(num_classes))
    zero_examples = labels.withColumn(
        "features", array_to_vector(array_repeat(lit(0.0), num_features))
    )
    if "weight" in examples.columns:
        zero_examples = zero_examples.withColumn("weight", lit(1.0))
    return examples.select(*zero_examples.columns).unionByName(zero_examples)
