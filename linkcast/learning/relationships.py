"""Classify the relationship type of a new link from features of its endpoints."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit

from linkcast.functions.measures import Measure
from linkcast.functions.pairs import ENDPOINT_COLUMNS
from linkcast.learning.examples import feature_vector, add_smoothing_examples
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.scoring import score_pairs
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize

RELATIONSHIPS = ["follows", "friend", "colleague", "family"]

_PLAUSIBLE_AGE_RANGE = (1, 110)
_AGE_GAP_THRESHOLDS = (2, 4, 6, 9, 12, 16, 20, 28, 36)
_AGE_THRESHOLDS = (18, 22, 26, 30, 40, 55, 65)

_GRAPH_FEATURES = (
    Measure("log_cn", "log1p(cn)"),
    Measure("shares_two", "int(cn >= 2)"),
    Measure("root_allocation", "sqrt(resource_allocation)"),
    Measure("log_src_size", "log1p(src_k)"),
    Measure("log_dst_size", "log1p(dst_k)"),
    Measure("dst_far_larger", "int(dst_k > 3 * src_k)"),
)
_FEATURES = (
    *(feature.name for feature in _GRAPH_FEATURES),
    "src_age IS NULL OR dst_age IS NULL",
    *(f"(abs(src_age - dst_age) > {years}) IS TRUE" for years in _AGE_GAP_THRESHOLDS),
    *(f"(least(src_age, dst_age) >= {years}) IS TRUE" for years in _AGE_THRESHOLDS),
    *(f"(greatest(src_age, dst_age) >= {years}) IS TRUE" for years in _AGE_THRESHOLDS),
)


def build_link_features(
    graph: Neighborhoods, vertices: DataFrame, links: DataFrame
) -> DataFrame:
    """Add endpoint ages and neighbourhood scores to the links, materialized for reuse.

    Implausible ages are treated as missing. If a vertex has several ages, the maximum is used.
    """
    ages = (
        vertices.filter(col("age").between(*_PLAUSIBLE_AGE_RANGE))
        .groupBy("id")
        .agg(F.max("age"))
    )
    hot_keys = HotKeys.of(links, *ENDPOINT_COLUMNS)
    features_df = score_pairs(graph, links, _GRAPH_FEATURES, hot=hot_keys)
    for endpoint in ENDPOINT_COLUMNS:
        features_df = hot_keys.lookup(
            features_df, ages.toDF(endpoint, f"{endpoint}_age"), endpoint, how="left"
        )
    return materialize(features_df)


def train_relationship_model(features_df: DataFrame) -> LogisticRegressionModel:
    """Train on the links whose ``relationship`` is one of :data:`RELATIONSHIPS`."""
    label = array_position(lit(RELATIONSHIPS), col("relationship")) - 1
    examples = features_df.filter(label >= 0).select(
        label.alias("label"), feature_vector(_FEATURES)
    )
    estimator = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=25)
    return estimator.fit(
        add_smoothing_examples(examples, len(RELATIONSHIPS), len(_FEATURES))
    )


def predict_relationships(
    features_df: DataFrame, model: LogisticRegressionModel
) -> DataFrame:
    """Add a ``predicted`` column with the most likely relationship for each link."""
    predictions = model.transform(features_df.select("*", feature_vector(_FEATURES)))
    relationship = get(lit(RELATIONSHIPS), col("prediction").cast("int"))
    return predictions.select(*features_df.columns, relationship.alias("predicted"))
