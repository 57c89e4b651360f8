"""Logistic regression models for link prediction, trained on labelled pairs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from linkcast.functions.measures import Measure
from linkcast.learning.examples import feature_vector, add_smoothing_examples
from linkcast.operators.frames import build_report_spine
from linkcast.operators.neighborhoods import Neighborhoods
from linkcast.operators.scoring import score_pairs
from linkcast.sources.scratch import materialize

# All of these features are symmetric in src and dst.
PAIR_FEATURES = (
    Measure("shares_any", "int(cn > 0)"),
    Measure("log_cn", "log1p(cn)"),
    Measure("root_allocation", "sqrt(resource_allocation)"),
    Measure("log_adamic_adar", "log1p(adamic_adar)"),
    Measure("overlap", "coalesce(try_divide(cn, src_k + dst_k - cn), 0)"),
    Measure("log_smaller", "log1p(least(src_k, dst_k))"),
    Measure("log_larger", "log1p(greatest(src_k, dst_k))"),
)

BLEND_FEATURES = (
    Measure("log_cn", "log1p(cn)"),
    Measure("resource_allocation", "resource_allocation"),
    Measure("log_attachment", "log1p(double(src_k) * dst_k)"),
)


def build_pair_features(graph: Neighborhoods, pairs: DataFrame) -> DataFrame:
    """Add the classifier's features to the pairs, materialized for training and prediction."""
    return materialize(score_pairs(graph, pairs, PAIR_FEATURES))


def train_link_classifier(features_df: DataFrame, model_path: str) -> None:
    """Train on the pairs whose ``label`` is 0 or 1, and save the model to a new path."""
    examples = features_df.filter("label IN (0, 1)").select(
        "label", _assemble_features(PAIR_FEATURES)
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=25)
    estimator.fit(add_smoothing_examples(examples, 2, len(PAIR_FEATURES))).save(
        model_path
    )


def predict_links(features_df: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add its predicted link ``probability`` to each pair."""
    model = LogisticRegressionModel.load(model_path)
    predictions = model.transform(
        features_df.select("*", _assemble_features(PAIR_FEATURES))
    )
    probability = vector_to_array(col("probability"))[1]
    return predictions.select(*features_df.columns, probability.alias("probability"))


def fit_measure_weights(
    graph: Neighborhoods, pairs: DataFrame, l2_penalty: float = 0.005
) -> DataFrame:
    """Return ``feature, weight``: log-odds weights for :data:`BLEND_FEATURES` and the intercept.

    The fit minimises mean log loss plus ``l2_penalty`` times the sum of squared feature weights, on
    unscaled features. The result is empty unless both labels occur.
    """
    scored = materialize(
        score_pairs(graph, pairs.filter("label IN (0, 1)"), BLEND_FEATURES)
    )
    feature_names = [*(feature.name for feature in BLEND_FEATURES), "intercept"]
    spine = build_report_spine(graph.spark, "feature", feature_names)
    if scored.select("label").distinct().count() < 2:
        return spine.withColumn("weight", lit(0.0)).limit(0)
    estimator = LogisticRegression(
        regParam=2 * l2_penalty, standardization=False, tol=1e-13, maxIter=500
    )
    model = estimator.fit(scored.select("label", _assemble_features(BLEND_FEATURES)))
    weights = [*model.coefficients.toArray().tolist(), model.intercept]
    weight_by_feature = map_from_arrays(lit(feature_names), lit(weights))
    return spine.withColumn("weight", weight_by_feature[col("feature")])


def _assemble_features(features: tuple[Measure, ...]) -> Column:
    return feature_vector(feature.name for feature in features)
