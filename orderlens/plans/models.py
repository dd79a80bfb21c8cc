"""Model jobs: line, order and pair regressions, bases, curves and forests.

Each job builds its modelling table from the operational tables, writes it
under the shared checkpoint folder (model fits pass over their input many
times, and a written table survives lost executors), then fits on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.models import basis as B
from orderlens.models import fits as M
from orderlens.models import forest as RF
from orderlens.models import smooth as SM
from orderlens.operators import features as FE
from orderlens.plans.common import materialize, open_tables
from orderlens.plans.features import ORDER_FEATURES_CTE, line_feature_frame, pair_feature_frame, settled_pair_frame

ORDER_TERMS = ["total_stockouts", "avg_quantity_on_hand", "avg_backlog"]


def _order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(FE.order_features(line_feature_frame(open_tables(spark, tables_dir))), "order-features")


def _pair_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(pair_feature_frame(open_tables(spark, tables_dir)), "pair-features")


def line_logit_fit(pairs: DataFrame) -> M.Fit:
    """Fit on counts of lines per pair and label, which gives the estimates and errors of a fit on lines."""
    rows = M.complete_rows(pairs, ["fulfilled_binary", *FE.SEVEN_FEATURES], keep=["n_lines"])
    return M.fit_logit(rows, "fulfilled_binary", FE.SEVEN_FEATURES, weight="n_lines")


def line_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit of the line label on the four levers and the three stock features."""
    return line_logit_fit(settled_pair_frame(open_tables(spark, tables_dir))).coefficient_table(spark)


def interaction_fit(pairs: DataFrame) -> M.Fit:
    rows = M.complete_rows(pairs, ["fulfilled_binary", "item_failure_rate", "avg_backlog"], keep=["n_lines"])
    rows = rows.withColumn("_fxb", F.col("item_failure_rate") * F.col("avg_backlog"))
    return M.fit_logit(rows, "fulfilled_binary", ["item_failure_rate", "avg_backlog", "_fxb"],
                       ["item_failure_rate", "avg_backlog", "item_failure_rate:avg_backlog"], weight="n_lines")


def interaction_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit of the line label on item failure rate, mean backlog and their product."""
    return interaction_fit(settled_pair_frame(open_tables(spark, tables_dir))).coefficient_table(spark)


def effect_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probability of the interaction model over backlog 80..900 and three failure rates."""
    fit = interaction_fit(settled_pair_frame(open_tables(spark, tables_dir)))
    grid = (spark.range(80, 901).select(F.col("id").cast("double").alias("avg_backlog"))
            .select(F.explode(F.array(*[F.lit(r) for r in (0.0, 0.25, 0.5)])).alias("item_failure_rate"),
                    "avg_backlog"))
    f, g = F.col("item_failure_rate"), F.col("avg_backlog")
    prob = M.sigmoid_column(fit, {"item_failure_rate": f, "avg_backlog": g, "item_failure_rate:avg_backlog": f * g})
    return grid.select("item_failure_rate", "avg_backlog", prob.alias("predicted_prob"))


def order_logit_fit(orders: DataFrame) -> M.Fit:
    rows = M.complete_rows(orders, ["order_fulfilled", *ORDER_TERMS])
    return M.fit_logit(rows, "order_fulfilled", ORDER_TERMS)


def order_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logit of whether a whole order shipped on total stockouts, mean stock and mean backlog."""
    return order_logit_fit(_order_table(spark, tables_dir)).coefficient_table(spark)


def poly_basis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orthonormal linear and quadratic terms of mean order stock."""
    orders = _order_table(spark, tables_dir).filter(F.col("avg_quantity_on_hand").isNotNull())
    basis = B.fit_poly_basis(orders, "avg_quantity_on_hand")
    x = F.col("avg_quantity_on_hand")
    return orders.select("order_id", x.alias("x"), basis.linear(x).alias("poly1"), basis.quadratic(x).alias("poly2"))


POLY_BASIS_SQL = f"""
WITH {ORDER_FEATURES_CTE},
r AS (SELECT order_id, avg_quantity_on_hand AS x FROM ofe WHERE avg_quantity_on_hand IS NOT NULL),
m AS (SELECT count(*) AS n, avg(x) AS mu FROM r),
mo AS (SELECT avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3, avg(power(x - mu, 4)) AS m4 FROM r, m)
SELECT order_id, x, (x - mu) / sqrt(n * m2) AS poly1,
       (power(x - mu, 2) - (x - mu) * m3 / m2 - m2) / sqrt(n * (m4 - m3 * m3 / m2 - m2 * m2)) AS poly2
FROM r, m, mo
"""


def quadratic_fit(orders: DataFrame) -> M.Fit:
    rows = M.complete_rows(orders, ["order_fulfilled", *ORDER_TERMS])
    basis = B.fit_poly_basis(rows, "avg_quantity_on_hand")
    x = F.col("avg_quantity_on_hand")
    rows = rows.withColumn("poly1", basis.linear(x)).withColumn("poly2", basis.quadratic(x))
    return M.fit_logit(rows, "order_fulfilled", ["poly1", "poly2", "total_stockouts", "avg_backlog"])


def quadratic_order_logit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order logit with mean stock as orthonormal linear and quadratic terms."""
    return quadratic_fit(_order_table(spark, tables_dir)).coefficient_table(spark)


def spline_fit(orders: DataFrame) -> tuple[M.Fit, B.SplineBasis]:
    rows = M.complete_rows(orders, ["order_fulfilled", *ORDER_TERMS])
    basis = B.SplineBasis(B.spline_knots(rows, "avg_quantity_on_hand"))
    rows = rows.select("*", *basis.columns(F.col("avg_quantity_on_hand"), "ns"))
    fit = M.fit_logit(rows, "order_fulfilled", [*basis.names("ns"), "total_stockouts", "avg_backlog"])
    return fit, basis


KNOT_SCHEMA = "knot_no int, knot double, is_boundary boolean"


def spline_knots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five knots of the natural spline in mean order stock over the model rows."""
    rows = M.complete_rows(_order_table(spark, tables_dir), ["order_fulfilled", *ORDER_TERMS])
    knots = B.spline_knots(rows, "avg_quantity_on_hand")
    return spark.createDataFrame([(i + 1, k, i in (0, 4)) for i, k in enumerate(knots)], KNOT_SCHEMA)


SPLINE_KNOTS_SQL = f"""
WITH {ORDER_FEATURES_CTE},
r AS (SELECT avg_quantity_on_hand AS x FROM ofe WHERE order_fulfilled IS NOT NULL AND total_stockouts IS NOT NULL
      AND avg_quantity_on_hand IS NOT NULL AND avg_backlog IS NOT NULL)
SELECT 1 AS knot_no, min(x) AS knot, true AS is_boundary FROM r
UNION ALL SELECT 2, quantile_cont(x, 0.25), false FROM r
UNION ALL SELECT 3, quantile_cont(x, 0.5), false FROM r
UNION ALL SELECT 4, quantile_cont(x, 0.75), false FROM r
UNION ALL SELECT 5, max(x), true FROM r
"""


def spline_response_curve(spark: SparkSession, tables_dir: str, n_points: int = 200) -> DataFrame:
    """Fulfilled probability along evenly spaced stock values from the natural-spline order logit."""
    orders = _order_table(spark, tables_dir)
    fit, basis = spline_fit(orders)
    stats = orders.agg(F.min("avg_quantity_on_hand").alias("lo"), F.max("avg_quantity_on_hand").alias("hi"),
                       F.avg("total_stockouts").alias("ts"), F.avg("avg_backlog").alias("bl")).first()
    lo, hi = float(stats["lo"]), float(stats["hi"])
    grid = spark.range(n_points).select(
        (F.col("id") + 1).cast("int").alias("point_no"),
        (F.lit(lo) + (F.lit(hi) - F.lit(lo)) * F.col("id") / F.lit(n_points - 1)).alias("avg_quantity_on_hand"))
    cols = basis.columns(F.col("avg_quantity_on_hand"), "ns")
    terms = {name: col for name, col in zip(basis.names("ns"), cols)}
    terms["total_stockouts"] = F.lit(float(stats["ts"]))
    terms["avg_backlog"] = F.lit(float(stats["bl"]))
    return grid.select("point_no", "avg_quantity_on_hand", M.sigmoid_column(fit, terms).alias("predicted_prob"))


def stock_linear_fit(pairs: DataFrame) -> M.Fit:
    rows = M.complete_rows(pairs, ["avg_quantity_on_hand", *FE.SIX_DRIVERS])
    return M.fit_ols(rows, "avg_quantity_on_hand", FE.SIX_DRIVERS)


def stock_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of mean pair stock on the six drivers."""
    return stock_linear_fit(_pair_table(spark, tables_dir)).coefficient_table(spark)


def stock_quadratic_fit(pairs: DataFrame) -> M.Fit:
    rows = M.complete_rows(pairs, ["avg_quantity_on_hand", *FE.SIX_DRIVERS])
    names = []
    for lever in FE.LEVERS:
        basis = B.fit_poly_basis(rows, lever)
        rows = (rows.withColumn(f"{lever}_1", basis.linear(F.col(lever)))
                .withColumn(f"{lever}_2", basis.quadratic(F.col(lever))))
        names += [f"{lever}_1", f"{lever}_2"]
    names += ["avg_backlog", "stockouts"]
    return M.fit_ols(rows, "avg_quantity_on_hand", names)


def stock_quadratic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of mean pair stock with each lever as orthonormal linear and quadratic terms."""
    return stock_quadratic_fit(_pair_table(spark, tables_dir)).coefficient_table(spark)


def rate_on_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple regression of a pair's fulfilled rate on its mean stock."""
    return SM.simple_regression(_pair_table(spark, tables_dir), "avg_quantity_on_hand", "avg_fulfilled_rate")


COMPARISON_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_params", T.IntegerType()), T.StructField("null_deviance", T.DoubleType()),
    T.StructField("residual_deviance", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("r_squared", T.DoubleType()), T.StructField("adj_r_squared", T.DoubleType()),
    T.StructField("f_statistic", T.DoubleType()), T.StructField("sigma", T.DoubleType()),
])


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit quality of the three order logits and the two stock regressions."""
    orders = _order_table(spark, tables_dir)
    pairs = _pair_table(spark, tables_dir)
    fits = [("order_logit", order_logit_fit(orders)), ("quadratic_order_logit", quadratic_fit(orders)),
            ("spline_order_logit", spline_fit(orders)[0]), ("stock_linear", stock_linear_fit(pairs)),
            ("stock_quadratic", stock_quadratic_fit(pairs))]
    rows = []
    for name, fit in fits:
        m = fit.metrics
        rows.append((name, fit.n_rows, int(m["n_params"]), m.get("null_deviance"), m.get("residual_deviance"),
                     m.get("aic"), m.get("r_squared"), m.get("adj_r_squared"), m.get("f_statistic"),
                     m.get("sigma")))
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def loess_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local quadratic smooth of whether an order shipped against its mean stock, at 80 points."""
    return SM.loess_curve(_order_table(spark, tables_dir), "avg_quantity_on_hand", "order_fulfilled")


def line_forest_importance(spark: SparkSession, tables_dir: str, seed: int = 42, num_trees: int = 500,
                           max_depth: int = 30) -> DataFrame:
    """Random-forest classifier of the line label on the seven features, with importances.

    All features are those of the line's pair, so it is fitted on each pair's lines by label.
    """
    lines = M.complete_rows(settled_pair_frame(open_tables(spark, tables_dir)), ["fulfilled_binary", *FE.SEVEN_FEATURES],
                            keep=["item_id", "supplier_id", "n_lines"])
    pairs = lines.groupBy(F.xxhash64("item_id", "supplier_id").alias("_pair_key"), *FE.SEVEN_FEATURES).agg(
        *[F.sum(F.when(F.col("fulfilled_binary") == label, F.col("n_lines")).otherwise(0)).alias(name)
          for label, name in enumerate(("short", "fulfilled"))])
    return RF.forest_importance(materialize(pairs, "pair-labels"), ("short", "fulfilled"), FE.SEVEN_FEATURES, "_pair_key",
                                "classifier", seed=seed, num_trees=num_trees, max_depth=max_depth)


def stock_forest_importance(spark: SparkSession, tables_dir: str, seed: int = 42, num_trees: int = 500,
                            max_depth: int = 30) -> DataFrame:
    """Random-forest regression of mean pair stock on the six drivers, with importances."""
    pairs = _pair_table(spark, tables_dir)
    rows = M.complete_rows(pairs, ["avg_quantity_on_hand", *FE.SIX_DRIVERS], keep=["supplier_id", "item_id"])
    rows = rows.withColumn("_pair_key", F.xxhash64("supplier_id", "item_id"))
    return RF.forest_importance(rows, "avg_quantity_on_hand", FE.SIX_DRIVERS, "_pair_key", "regressor",
                                seed=seed, num_trees=num_trees, max_depth=max_depth)
