"""Model jobs against small NumPy fits on the same rows, and closed-form checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowcheck import assert_rows_match, duck_for, rows_of_duck, rows_of_spark
from orderlens.functions.stats import normal_two_sided_p, t_two_sided_p
from orderlens.models import basis as B
from orderlens.models import fits as M
from orderlens.models import forest as RF
from orderlens.models import smooth as SM
from orderlens.operators import features as FE
from orderlens.plans import models as PM
from orderlens.plans.features import line_feature_frame, pair_feature_frame, settled_pair_frame
from orderlens.tables import Tables


def _numpy_logit(x: np.ndarray, y: np.ndarray):
    xm = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(xm.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-xm @ beta))
        w = p * (1 - p)
        h = xm.T @ (xm * w[:, None])
        step = np.linalg.solve(h, xm.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-xm @ beta))
    h = xm.T @ (xm * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(h)))


def test_line_logit_matches_numpy(spark, small_dir):
    lines = line_feature_frame(Tables(spark, small_dir))
    fit = PM.line_logit_fit(settled_pair_frame(Tables(spark, small_dir)))
    pdf = M.complete_rows(lines, ["fulfilled_binary", *FE.SEVEN_FEATURES]).toPandas()
    beta, se = _numpy_logit(pdf[FE.SEVEN_FEATURES].to_numpy(float), pdf["fulfilled_binary"].to_numpy(float))
    assert fit.terms == ["(Intercept)", *FE.SEVEN_FEATURES]
    assert fit.n_rows == len(pdf)
    np.testing.assert_allclose(fit.estimates, beta, rtol=1e-4, atol=1e-6)
    np.testing.assert_allclose(fit.std_errors, se, rtol=1e-3, atol=1e-6)
    for z, p in zip(fit.stats, fit.p_values):
        assert math.isclose(p, normal_two_sided_p(z), rel_tol=1e-9)


def test_stock_linear_matches_numpy(spark, small_dir):
    pairs = pair_feature_frame(Tables(spark, small_dir))
    fit = PM.stock_linear_fit(pairs)
    pdf = M.complete_rows(pairs, ["avg_quantity_on_hand", *FE.SIX_DRIVERS]).toPandas()
    x = np.column_stack([np.ones(len(pdf)), pdf[FE.SIX_DRIVERS].to_numpy(float)])
    y = pdf["avg_quantity_on_hand"].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, p = x.shape
    sigma2 = resid @ resid / (n - p)
    se = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sigma2)
    np.testing.assert_allclose(fit.estimates, beta, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(fit.std_errors, se, rtol=1e-5)
    assert math.isclose(fit.metrics["sigma"], math.sqrt(sigma2), rel_tol=1e-6)
    r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
    assert math.isclose(fit.metrics["r_squared"], r2, rel_tol=1e-6)


def test_poly_basis_is_orthonormal(spark, small_dir):
    rows = PM.poly_basis(spark, small_dir).toPandas()
    p1, p2 = rows["poly1"].to_numpy(), rows["poly2"].to_numpy()
    assert abs(p1.sum()) < 1e-9 and abs(p2.sum()) < 1e-9
    assert math.isclose((p1 ** 2).sum(), 1, rel_tol=1e-9) and math.isclose((p2 ** 2).sum(), 1, rel_tol=1e-9)
    assert abs((p1 * p2).sum()) < 1e-9


def test_poly_basis_rejects_two_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (1.0,)], "x double")
    with pytest.raises(ValueError):
        B.fit_poly_basis(df, "x")


@pytest.mark.parametrize("name", ["poly_basis", "spline_knots"])
def test_sql_statements(spark, small_dir, name):
    job = getattr(PM, name)
    sql = getattr(PM, f"{name.upper()}_SQL")
    assert_rows_match(rows_of_spark(job(spark, small_dir)), rows_of_duck(duck_for(small_dir), sql), rel=1e-8)


def test_spline_predictions_do_not_depend_on_parametrisation(spark, small_dir):
    orders = FE.order_features(line_feature_frame(Tables(spark, small_dir)))
    fit, basis = PM.spline_fit(orders)
    rows = M.complete_rows(orders, ["order_fulfilled", *PM.ORDER_TERMS]).toPandas()
    x = rows["avg_quantity_on_hand"].to_numpy(float)
    k = basis.knots
    # Truncated-power natural-spline basis (a different parametrisation of the same space).
    def d(j):
        return (np.maximum(x - k[j], 0) ** 3 - np.maximum(x - k[4], 0) ** 3) / (k[4] - k[j])
    cols = [x] + [d(j) - d(3) for j in range(3)]
    design = np.column_stack(cols + [rows["total_stockouts"], rows["avg_backlog"]])
    beta, _ = _numpy_logit(design, rows["order_fulfilled"].to_numpy(float))
    ours = spark.createDataFrame(rows).select(*basis.columns(F.col("avg_quantity_on_hand"), "ns"),
                                              "total_stockouts", "avg_backlog")
    coef = fit.coefficients()
    pdf = ours.toPandas()
    eta = coef["(Intercept)"] + sum(coef[c] * pdf[c] for c in [*basis.names("ns"), "total_stockouts", "avg_backlog"])
    eta_np = np.column_stack([np.ones(len(design)), design]) @ beta
    np.testing.assert_allclose(eta.to_numpy(), eta_np, rtol=1e-5, atol=1e-6)
    assert math.isclose(fit.metrics["aic"], fit.metrics["residual_deviance"] + 2 * 7)


def _exact_loess(x, y, x0, span):
    n = len(x)
    q = int(math.floor(span * n))
    d = np.abs(x - x0)
    h = np.sort(d)[q - 1]
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    mean = np.average(x, weights=w)
    scale = np.sqrt(np.average((x - mean) ** 2, weights=w))
    u, u0 = (x - mean) / scale, (x0 - mean) / scale  # far from the points, powers of the distance are too alike
    a = np.column_stack([np.ones(n), u, u * u])
    beta = np.linalg.lstsq(a * np.sqrt(w)[:, None], y * np.sqrt(w), rcond=None)[0]
    return beta @ [1, u0, u0 * u0]


def test_loess_close_to_exact_local_fit(spark, small_dir):
    orders = FE.order_features(line_feature_frame(Tables(spark, small_dir)))
    got = SM.loess_curve(orders, "avg_quantity_on_hand", "order_fulfilled").collect()
    pdf = orders.select("avg_quantity_on_hand", "order_fulfilled").dropna().toPandas()
    x, y = pdf["avg_quantity_on_hand"].to_numpy(float), pdf["order_fulfilled"].to_numpy(float)
    assert len(got) == 80
    for r in got:
        assert abs(r.fitted - _exact_loess(x, y, r.x, 0.75)) <= 0.01


@pytest.mark.parametrize("far", [1e6, 41.0])
def test_loess_with_one_far_value(spark, far):
    rng = np.random.default_rng(11)  # made-up points
    x = np.append(rng.uniform(0, 40, 2000), far)
    y = np.append((rng.uniform(size=2000) < 0.3 + x[:-1] / 80).astype(float), 1.0)
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist(), strict=True)), "a double, b double")
    for r in SM.loess_curve(rows, "a", "b").collect():
        if r.x <= 41:  # no data determine the curve in the gap
            assert abs(r.fitted - _exact_loess(x, y, r.x, 0.75)) <= 0.001
        assert r.fitted is not None


def test_loess_of_equal_values_is_null(spark):
    rows = spark.createDataFrame([(1.0, 1.0)] * 9 + [(2.0, 0.0)], "a double, b double")
    got = SM.loess_curve(rows, "a", "b", n_points=3).collect()
    assert got[0].fitted is None and got[2].fitted is not None
    assert SM.loess_curve(rows.limit(0), "a", "b").count() == 0


def test_rate_on_stock_matches_numpy(spark, small_dir):
    got = PM.rate_on_stock(spark, small_dir).first()
    pdf = (pair_feature_frame(Tables(spark, small_dir))
           .select("avg_quantity_on_hand", "avg_fulfilled_rate").dropna().toPandas())
    x, y = pdf["avg_quantity_on_hand"].to_numpy(float), pdf["avg_fulfilled_rate"].to_numpy(float)
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    se = math.sqrt(resid @ resid / (len(x) - 2) / np.sum((x - x.mean()) ** 2))
    assert got.n_rows == len(x)
    assert math.isclose(got.slope, slope, rel_tol=1e-6, abs_tol=1e-12)
    assert math.isclose(got.intercept, intercept, rel_tol=1e-6)
    assert math.isclose(got.slope_std_error, se, rel_tol=1e-6)
    assert math.isclose(got.slope_p_value, t_two_sided_p(slope / se, len(x) - 2), rel_tol=1e-6)


def test_rate_on_stock_nulls_for_tiny_input(spark):
    df = spark.createDataFrame([(1.0, 0.5), (2.0, 0.7)], "avg_quantity_on_hand double, avg_fulfilled_rate double")
    r = SM.simple_regression(df, "avg_quantity_on_hand", "avg_fulfilled_rate").first()
    assert r.n_rows == 2 and r.slope is None and r.slope_p_value is None


def test_t_distribution_values():
    # Known two-sided tail areas of Student t.
    assert math.isclose(t_two_sided_p(2.228138851986, 10), 0.05, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(1.959963984540, 1e7), 0.05, rel_tol=1e-4)


def _planted(spark):
    """Made-up keys whose label depends on feature a only, with 1 to 3 cases each."""
    rng = np.random.default_rng(3)
    a, b, c = rng.uniform(size=(3, 1500))
    cases = rng.integers(1, 4, 1500)
    rows = [(k, float(a[k]), float(b[k]), float(c[k]), int(cases[k] * (a[k] <= 0.5)), int(cases[k] * (a[k] > 0.5)), 30 * float(a[k]))
            for k in range(1500)]
    return spark.createDataFrame(rows, "k long, a double, b double, c double, zeros long, ones long, y double")


@pytest.mark.parametrize("shard_rows", [50_000, 300])
def test_forests_recover_planted_signal(spark, shard_rows):
    def ranked(kind, target, change):
        rows = RF.forest_importance(_planted(spark), target, ["a", "b", "c"], "k", kind, seed=1, num_trees=12, max_depth=8,
                                    shard_rows=shard_rows).collect()
        out = {r.feature: r for r in rows}
        assert out["a"].rank == 1 and out["a"][change] > 5 * abs(out["b"][change])
        assert math.isclose(sum(r.impurity_importance for r in rows), 1)
        return out

    first = ranked("classifier", ("zeros", "ones"), "permutation_loss")
    assert first["a"].holdout_accuracy > 0.9
    assert ranked("classifier", ("zeros", "ones"), "permutation_loss") == first
    assert ranked("regressor", "y", "permutation_increase")["a"].holdout_r_squared > 0.9


def test_forest_needs_no_more_jobs_for_deeper_trees(spark):
    def jobs(depth):
        spark.sparkContext.setJobGroup(f"depth-{depth}", "forest")
        RF.forest_importance(_planted(spark), ("zeros", "ones"), ["b", "c"], "k", "classifier", num_trees=5, max_depth=depth).collect()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth-{depth}"))

    assert jobs(15) == jobs(1)


def test_deep_regression_tree_returns_every_label():
    rng = np.random.default_rng(5)
    x, y = rng.integers(0, 50, (40, 2)).astype(float), rng.normal(size=40)
    x[:, 0] = rng.permutation(40)
    cuts, bins = zip(*[RF._binned(x[:, i]) for i in range(2)])
    feature, at, left, decrease = RF.grow_tree(np.column_stack(bins), cuts, y, np.ones(40), rng, max_depth=40, features_per_split=2)
    np.testing.assert_allclose(RF.predict_tree(feature, at, left, x), y, atol=1e-9)
    assert math.isclose(decrease.sum(), 40 * y.var(), rel_tol=1e-6)


def test_permutation_keeps_values(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") * 3).cast("double").alias("v"))
    perm = RF.permute(df, "v", "k", seed=5)
    before = sorted(r.v for r in df.collect())
    after = perm.collect()
    assert sorted(r.v for r in after) == before
    assert sum(1 for r in after if r.v != r.k * 3) > 400


def _design(rows, names):
    return rows[names].to_numpy(float)


@pytest.mark.parametrize("which", ["interaction", "order", "quadratic"])
def test_other_logits_match_numpy(spark, small_dir, which):
    lines = line_feature_frame(Tables(spark, small_dir))
    if which == "interaction":
        fit = PM.interaction_fit(settled_pair_frame(Tables(spark, small_dir)))
        pdf = M.complete_rows(lines, ["fulfilled_binary", "item_failure_rate", "avg_backlog"]).toPandas()
        x = np.column_stack([pdf["item_failure_rate"], pdf["avg_backlog"], pdf["item_failure_rate"] * pdf["avg_backlog"]])
        y = pdf["fulfilled_binary"].to_numpy(float)
        assert fit.terms[-1] == "item_failure_rate:avg_backlog"
    else:
        orders = FE.order_features(lines)
        pdf = M.complete_rows(orders, ["order_fulfilled", *PM.ORDER_TERMS]).toPandas()
        y = pdf["order_fulfilled"].to_numpy(float)
        if which == "order":
            fit = PM.order_logit_fit(orders)
            x = _design(pdf, PM.ORDER_TERMS)
        else:
            fit = PM.quadratic_fit(orders)
            s = pdf["avg_quantity_on_hand"].to_numpy(float)
            z = s - s.mean()
            m2, m3, m4 = (z ** 2).mean(), (z ** 3).mean(), (z ** 4).mean()
            p1 = z / math.sqrt(len(s) * m2)
            p2 = (z * z - z * m3 / m2 - m2) / math.sqrt(len(s) * (m4 - m3 ** 2 / m2 - m2 ** 2))
            x = np.column_stack([p1, p2, pdf["total_stockouts"], pdf["avg_backlog"]])
    beta, se = _numpy_logit(x, y)
    np.testing.assert_allclose(fit.estimates, beta, rtol=1e-4, atol=1e-6)
    np.testing.assert_allclose(fit.std_errors, se, rtol=1e-3, atol=1e-6)


def test_effect_grid_follows_the_fit(spark, small_dir):
    grid = PM.effect_grid(spark, small_dir).toPandas()
    assert len(grid) == 2463
    fit = PM.interaction_fit(settled_pair_frame(Tables(spark, small_dir)))
    c = fit.coefficients()
    f, g = grid["item_failure_rate"], grid["avg_backlog"]
    eta = c["(Intercept)"] + c["item_failure_rate"] * f + c["avg_backlog"] * g + c["item_failure_rate:avg_backlog"] * f * g
    np.testing.assert_allclose(grid["predicted_prob"], 1 / (1 + np.exp(-eta)), rtol=1e-9)
    for _, part in grid.groupby("item_failure_rate"):
        d = np.diff(part.sort_values("avg_backlog")["predicted_prob"].to_numpy())
        assert (d >= -1e-15).all() or (d <= 1e-15).all()


def test_stock_quadratic_matches_numpy(spark, small_dir):
    pairs = pair_feature_frame(Tables(spark, small_dir))
    fit = PM.stock_quadratic_fit(pairs)
    pdf = M.complete_rows(pairs, ["avg_quantity_on_hand", *FE.SIX_DRIVERS]).toPandas()
    cols = []
    for lever in FE.LEVERS:
        s = pdf[lever].to_numpy(float)
        z = s - s.mean()
        m2, m3, m4 = (z ** 2).mean(), (z ** 3).mean(), (z ** 4).mean()
        cols += [z / math.sqrt(len(s) * m2), (z * z - z * m3 / m2 - m2) / math.sqrt(len(s) * (m4 - m3 ** 2 / m2 - m2 ** 2))]
    x = np.column_stack([np.ones(len(pdf)), *cols, pdf["avg_backlog"], pdf["stockouts"]])
    beta, *_ = np.linalg.lstsq(x, pdf["avg_quantity_on_hand"].to_numpy(float), rcond=None)
    assert len(fit.terms) == 11
    np.testing.assert_allclose(fit.estimates, beta, rtol=1e-6, atol=1e-8)


def test_model_comparison_is_consistent(spark, small_dir):
    rows = {r.model: r for r in PM.model_comparison(spark, small_dir).collect()}
    assert list(rows) == ["order_logit", "quadratic_order_logit", "spline_order_logit", "stock_linear",
                          "stock_quadratic"]
    for name in ("order_logit", "quadratic_order_logit", "spline_order_logit"):
        r = rows[name]
        assert math.isclose(r.aic, r.residual_deviance + 2 * r.n_params)
        assert r.residual_deviance <= r.null_deviance and r.r_squared is None
    assert rows["spline_order_logit"].n_params == 7 and rows["quadratic_order_logit"].n_params == 5
    lin = PM.stock_linear_fit(pair_feature_frame(Tables(spark, small_dir)))
    assert math.isclose(rows["stock_linear"].r_squared, lin.metrics["r_squared"], rel_tol=1e-9)
    r = rows["stock_linear"]
    assert math.isclose(r.adj_r_squared, 1 - (1 - r.r_squared) * (r.n_rows - 1) / (r.n_rows - r.n_params))


def test_approx_profile_ranks_within_tolerance(spark, small_dir):
    from orderlens.plans import features as PF
    got = {r.feature: r for r in PF.approx_feature_profile(spark, small_dir).collect()}
    exact = {r.feature: r for r in PF.feature_profile(spark, small_dir).collect()}
    pdf = line_feature_frame(Tables(spark, small_dir)).toPandas()
    for f in FE.SEVEN_FEATURES:
        g, e = got[f], exact[f]
        assert (g.n_rows, g.n_null, g.min, g.max) == (e.n_rows, e.n_null, e.min, e.max)
        assert math.isclose(g.mean, e.mean, rel_tol=1e-12)
        vals = np.sort(pdf[f].dropna().to_numpy(float))
        n = len(vals)
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = getattr(g, name)
            assert v in set(vals)
            lo, hi = np.searchsorted(vals, v, "left") + 1, np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
        assert g.min <= g.q1 <= g.median <= g.q3 <= g.max


def test_heavy_weights_change_only_the_errors(spark):
    rows = spark.range(400).select(
        (F.col("id") % 20).cast("double").alias("x"), F.when(F.col("id") % 7 < F.col("id") % 5, 1).otherwise(0).alias("y"),
        F.lit(1).alias("one"), F.lit(10_000).alias("many"))
    plain, heavy = M.fit_logit(rows, "y", ["x"], weight="one"), M.fit_logit(rows, "y", ["x"], weight="many")
    beta, se = _numpy_logit(*[rows.toPandas()[c].to_numpy(float) for c in ("x", "y")])
    np.testing.assert_allclose(plain.estimates, beta, rtol=1e-6)
    np.testing.assert_allclose(heavy.estimates, beta, rtol=1e-6)
    np.testing.assert_allclose(np.array(heavy.std_errors) * 100, se, rtol=1e-5)
    assert (plain.n_rows, heavy.n_rows) == (400, 4_000_000)
