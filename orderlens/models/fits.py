"""Regression fits on MLlib with coefficient tables.

Training rows stay distributed: MLlib's iteratively reweighted least squares
and normal-equation solvers reduce each pass to a small moment matrix.  Only
coefficients, their errors and fit statistics reach the driver, and they come
back as small DataFrames.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.stats import f_upper_p, normal_two_sided_p, t_two_sided_p

INTERCEPT = "(Intercept)"

COEF_SCHEMA_Z = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("z_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("n_rows", T.LongType()),
])

COEF_SCHEMA_T = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("n_rows", T.LongType()),
])


@dataclass
class Fit:
    """A fitted model: its MLlib model, term names and fit statistics."""

    kind: str
    terms: list[str]
    estimates: list[float]
    std_errors: list[float]
    stats: list[float]
    p_values: list[float]
    n_rows: int
    model: object = None
    metrics: dict = field(default_factory=dict)

    def coefficients(self) -> dict[str, float]:
        return dict(zip(self.terms, self.estimates))

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        schema = COEF_SCHEMA_Z if self.kind == "logit" else COEF_SCHEMA_T
        rows = [(t, _f(e), _f(s), _f(z), _f(p), int(self.n_rows))
                for t, e, s, z, p in zip(self.terms, self.estimates, self.std_errors, self.stats, self.p_values)]
        return spark.createDataFrame(rows, schema)


def _f(v) -> float | None:
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


def complete_rows(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows with no null in ``cols`` (model inputs), with the inputs cast to double."""
    out = df.dropna(subset=list(cols))
    return out.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])


def _intercept_first(values: list) -> list:
    """MLlib lists the intercept's statistic last; tables list it first."""
    return [values[-1]] + list(values[:-1])


def _assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(df)


def fit_logit(df: DataFrame, label: str, features: Sequence[str], names: Sequence[str] | None = None,
              weight: str | None = None, max_iter: int = 50) -> Fit:
    """Unpenalised binomial logit with an intercept; errors from the inverse Fisher information.

    A row stands for ``weight`` equal ones where that column is given.  The
    solver's starting point depends on the weights and lies too far out if they
    are large, so it gets them as shares of the largest, and errors and
    deviances are scaled back.  A fit that has not converged after ``max_iter``
    steps is an error.
    """
    names = list(names or features)
    n, largest = None, 1.0
    if weight:
        n, largest = df.agg(F.sum(weight), F.max(weight).cast("double")).first()
        df = df.withColumn(weight, F.col(weight) / largest)
    data = _assemble(df.withColumn(label, F.col(label).cast("double")), features)
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol=label, featuresCol="features",
                                      fitIntercept=True, regParam=0.0, maxIter=max_iter, tol=1e-8)
    if weight:
        glm = glm.setWeightCol(weight)
    model = glm.fit(data)
    s = model.summary
    if s.numIterations >= max_iter:
        raise RuntimeError(f"logit of {label} did not converge in {max_iter} steps")
    k = len(features)
    est = [model.intercept] + list(model.coefficients)
    se = [e / math.sqrt(largest) for e in s.coefficientStandardErrors]
    zs = [z * math.sqrt(largest) for z in s.tValues]
    ps = [normal_two_sided_p(z) for z in zs]
    n = int(n if weight else s.numInstances)
    metrics = {"null_deviance": float(s.nullDeviance) * largest, "residual_deviance": float(s.deviance) * largest,
               "n_params": k + 1}
    metrics["aic"] = metrics["residual_deviance"] + 2 * metrics["n_params"]
    return Fit("logit", [INTERCEPT] + names, est, _intercept_first(se), _intercept_first(zs),
               _intercept_first(ps), n, model, metrics)


def fit_ols(df: DataFrame, label: str, features: Sequence[str], names: Sequence[str] | None = None) -> Fit:
    """Ordinary least squares with an intercept, no penalty and no standardisation."""
    names = list(names or features)
    data = _assemble(df.withColumn(label, F.col(label).cast("double")), features)
    lr = LinearRegression(labelCol=label, featuresCol="features", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(data)
    s = model.summary
    k = len(features)
    est = [model.intercept] + list(model.coefficients)
    n = int(s.numInstances)
    p = k + 1
    r2 = float(s.r2)
    sse = float(s.meanSquaredError) * n
    f_stat = (r2 / (p - 1)) / ((1 - r2) / (n - p)) if n > p and r2 < 1 else None
    metrics = {"n_params": p, "r_squared": r2,
               "adj_r_squared": 1 - (1 - r2) * (n - 1) / (n - p) if n > p else None,
               "f_statistic": f_stat,
               "f_p_value": f_upper_p(f_stat, p - 1, n - p) if f_stat is not None else None,
               "sigma": math.sqrt(sse / (n - p)) if n > p else None}
    ts = list(s.tValues)
    ps = [t_two_sided_p(t, n - p) for t in ts]
    return Fit("ols", [INTERCEPT] + names, est, _intercept_first(list(s.coefficientStandardErrors)),
               _intercept_first(ts), _intercept_first(ps), n, model, metrics)


def sigmoid_column(fit: Fit, values: dict[str, object]) -> F.Column:
    """Predicted probability of a logit fit as a column expression of the given terms."""
    coef = fit.coefficients()
    eta = F.lit(coef[INTERCEPT])
    for term, col in values.items():
        eta = eta + F.lit(coef[term]) * col
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
