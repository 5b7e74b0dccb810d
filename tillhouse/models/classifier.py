"""Logistic regression on pre-aggregated examples, so iteration cost does not grow with the training set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tillhouse.operators.frames import cached
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import materialize

# Target encoding smoothing: this many pseudo-examples at the base rate keep rare values close to that rate.
_PRIOR_EXAMPLES = 10


def fit_predict_proba(
    test_df: DataFrame, train_df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Train on ``train_df`` to predict the boolean ``label_col``, and add a ``probability`` column to ``test_df``.

    Features should have low cardinality: identical examples are aggregated into one weighted row, so the table is
    scanned once and the solver runs on the aggregate. String features are categorical, with null as its own
    category. They are target encoded with smoothing, whatever their cardinality, and unseen values get the base
    rate. If the training data lacks either class, every row gets the smoothed base rate.
    """
    with cached(
        train_df.groupBy(*features, expr(f"double({label_col}) AS label")).count()
    ) as weighted_df:
        num_positive, num_examples = weighted_df.selectExpr(
            "ifnull(sum(label * `count`), 0)", "ifnull(sum(`count`), 0)"
        ).first()
        if num_positive in (0, num_examples):
            return test_df.withColumn(
                "probability", lit((num_positive + 1) / (num_examples + 2))
            )
        categorical_cols = [
            feature
            for feature in features
            if dict(weighted_df.dtypes)[feature] == "string"
        ]
        encodings = {
            name: materialize(
                _encode_log_odds(weighted_df, name, num_positive / num_examples)
            )
            for name in categorical_cols
        }

        def encode_features(df: DataFrame) -> DataFrame:
            for name, encoding_df in encodings.items():
                df = join_aggregate(df, encoding_df, [name], "left")
            feature_exprs = (
                f"ifnull(_odds_{name}, 0D)" if name in encodings else f"double({name})"
                for name in features
            )
            return df.selectExpr("*", f"array({', '.join(feature_exprs)}) AS _terms")

        # Without standardization, the L2 penalty is equivalent to a standard normal prior on each weight.
        estimator = LogisticRegression(
            weightCol="count",
            regParam=1 / num_examples,
            standardization=False,
            tol=1e-4,
        )
        model = estimator.fit(
            encode_features(weighted_df).withColumn(
                "features", array_to_vector("_terms")
            )
        )
    # Score with a SQL expression to stay in whole-stage codegen and avoid shipping the model to the executors.
    weighted_terms = [
        f"{weight}D * _terms[{i}]"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    probability_expr = (
        f"1 / (1 + exp(-({model.intercept}D + {' + '.join(weighted_terms)})))"
    )
    return encode_features(test_df).selectExpr(
        *test_df.columns, f"{probability_expr} AS probability"
    )


def _encode_log_odds(
    weighted_df: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Target encode each value of a categorical column as its smoothed log-odds ratio against the base rate."""
    positive_expr = f"(sum(label * `count`) / {base_rate!r}D + {_PRIOR_EXAMPLES})"
    negative_expr = (
        f"(sum((1 - label) * `count`) / {1 - base_rate!r}D + {_PRIOR_EXAMPLES})"
    )
    return weighted_df.groupBy(column).agg(
        expr(f"ln({positive_expr} / {negative_expr}) AS _odds_{column}")
    )
