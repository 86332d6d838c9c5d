"""Least squares, descent, persistence and the holdout split."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from sparkfold.models.descent import LinearDescentModel, LinearDescentRegressor
from sparkfold.operators.least_squares import fit_least_squares
from sparkfold.operators.regression import UNROLLED, dot, mean_gradient
from sparkfold.plans import housing as H
from sparkfold.plans import samples as S
from tests.oracle import assert_matches

CASES = [
    (S.sample_mean_gradient, S.SAMPLE_MEAN_GRADIENT_SQL),
    (S.sample_linear_predict, S.SAMPLE_LINEAR_PREDICT_SQL),
    (H.housing_holdout_split, H.HOUSING_HOLDOUT_SPLIT_SQL),
    (H.linear_model_mse, H.LINEAR_MODEL_MSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches(job(spark, data_dir), data_dir, sql)


def _planted(spark, n=2000, width=3, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.random((n, width))
    w = np.linspace(1.5, -0.7, width)
    y = x @ w - 1.0
    return spark.createDataFrame([(i, x[i].tolist(), float(y[i])) for i in range(n)],
                                 "sample_id long, features array<double>, label double"), w


def test_prediction_formula(spark):
    df = spark.createDataFrame([([2.5, 1.0, -3.0],), ([0.0, -4.0, 2.0],)], "features array<double>")
    got = [r[0] for r in df.select(dot(F.col("features"), [0.5, -1.5, 2.0], 0.25)).collect()]
    assert got == pytest.approx([-6.0, 10.25])


def test_sample_fits_recover_planted_model(spark, small_dir):
    for job in (S.sample_gd_fit, S.sample_ols_fit, S.sample_gd_saved_recipe_training):
        row = job(spark, small_dir).first()
        assert np.allclose(row["weights"], S.PLANTED_WEIGHTS, atol=1e-3), job.__name__
        assert abs(row["bias"] - S.PLANTED_BIAS) < 1e-3


@pytest.mark.parametrize("width", [1, 3, 8])
def test_descent_approaches_least_squares(spark, width):
    df, _ = _planted(spark, width=width)
    model = LinearDescentRegressor(stepSize=0.5, maxIter=3000).fit(df)
    coefficients, intercept = fit_least_squares(df, "features", "label")
    assert np.allclose(model.getWeights(), coefficients, atol=1e-3)
    assert abs(model.getBias() - intercept) < 1e-3


def test_one_iteration_keeps_start(spark):
    df, _ = _planted(spark, n=50)
    model = LinearDescentRegressor(stepSize=0.8, maxIter=1).fit(df)
    assert model.getWeights() == [0.0, 0.0, 0.0] and model.getBias() == 0.0


def test_moments_equal_gradient_steps(spark):
    df, _ = _planted(spark, n=300)
    gram = LinearDescentRegressor(stepSize=0.8, maxIter=15).fit(df)
    direct = LinearDescentRegressor(stepSize=0.8, maxIter=15, solver="gradient").fit(df)
    assert np.allclose(gram.getWeights(), direct.getWeights(), atol=1e-12)


def test_divergence_raises(spark):
    df, _ = _planted(spark, n=100)
    with pytest.raises(ArithmeticError):
        LinearDescentRegressor(stepSize=1e6, maxIter=500).fit(df)


def test_schema_is_checked(spark):
    bad = spark.createDataFrame([("a", 1.0)], "features string, label double")
    with pytest.raises(TypeError):
        LinearDescentRegressor().fit(bad)
    bad_label = spark.createDataFrame([([1.0], "x")], "features array<double>, label string")
    with pytest.raises(TypeError):
        LinearDescentRegressor().fit(bad_label)


def test_label_survives_scoring_and_copy_applies(spark, tmp_path):
    df, _ = _planted(spark, n=100)
    model = LinearDescentRegressor(stepSize=0.8, maxIter=50).fit(df)
    scored = model.transform(df)
    assert {"label", "prediction"} <= set(scored.columns)
    assert scored.where(F.col("label").isNull()).count() == 0
    recipe = LinearDescentRegressor(stepSize=0.8, maxIter=50)
    assert recipe.copy({recipe.stepSize: 0.1}).getStepSize() == 0.1
    path = str(tmp_path / "m")
    Pipeline(stages=[recipe]).fit(df).write().overwrite().save(path)
    loaded = PipelineModel.load(path).stages[0]
    assert isinstance(loaded, LinearDescentModel)
    assert loaded.getWeights() == model.getWeights() and loaded.getBias() == model.getBias()


def test_saved_model_scoring_matches_unsaved(spark, tiny_dir):
    scored = {r["sample_id"]: r["prediction"] for r in
              S.sample_gd_saved_model_scoring(spark, tiny_dir).collect()}
    model = S.descent().fit(S.samples(spark, tiny_dir))
    direct = {r["sample_id"]: r["prediction"] for r in
              model.transform(S.samples(spark, tiny_dir)).collect()}
    assert scored == direct


def test_holdout_split_rules(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "row_no long")
    split = {r["row_no"]: r["split"] for r in H.holdout_split(df).collect()}
    assert [split[i] for i in range(10)] == ["fit"] * 9 + ["validation"]
    many = {r["row_no"]: (r["position"], r["split"]) for r in
            H.holdout_split(spark.createDataFrame([(i * 2,) for i in range(1000)], "row_no long"),
                            rows_per_range=70).collect()}
    assert sorted(p for p, _ in many.values()) == list(range(1000))
    assert sum(1 for _, s in many.values() if s == "fit") == 801


def test_housing_laws(spark, small_dir):
    coefficients = {r["term"]: r["coefficient"] for r in H.housing_ols_fit(spark, small_dir).collect()}
    rows = H.housing_rows(spark, small_dir, "housing_train")
    scored = rows.withColumn("r", F.col(H.LABEL) - dot(H.feature_array(),
                             [coefficients[f] for f in H.FEATURES], coefficients["intercept"]))
    sums = scored.agg(F.sum("r"), *[F.sum(F.col("r") * F.col(f)) for f in H.FEATURES]).first()
    assert abs(sums[0]) < 1e-6
    result = {r["split"]: r for r in H.housing_ols_holdout(spark, small_dir).collect()}
    assert set(result) == {"validation", "test"}
    assert result["test"]["rows"] > 0 and math.isfinite(result["test"]["mse"])
    preds = H.housing_test_predictions(spark, small_dir)
    assert preds.count() == result["test"]["rows"]
    gd = {r["term"]: r["coefficient"] for r in H.housing_gd_fit(spark, small_dir).collect()}
    assert set(gd) == set(coefficients)
    errors = [scored.agg(F.avg((F.col(H.LABEL) - dot(H.feature_array(), [m[f] for f in H.FEATURES], m["intercept"])) ** 2))
              .first()[0] for m in (coefficients, gd)]
    assert errors[0] <= errors[1] <= 1.01 * errors[0]


def test_duplicated_feature_and_width_mismatch(spark):
    rows = [(float(i), float(i), 2.0 * i + 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double, y double")
    coefficients, intercept = fit_least_squares(df, ["a", "b"], "y")
    assert all(math.isfinite(c) for c in coefficients) and math.isfinite(intercept)
    assert coefficients[0] + coefficients[1] == pytest.approx(2.0, abs=1e-6)
    wrong = spark.createDataFrame([([1.0, 2.0],)], "features array<double>")
    with pytest.raises(Exception):
        wrong.select(dot(F.col("features"), [1.0, 2.0, 3.0], 0.0)).collect()


def test_intercept_and_row_ids(spark):
    from sparkfold.operators.ids import with_row_id
    from sparkfold.operators.regression import with_intercept
    df = spark.createDataFrame([([2.0, 3.0],)], "f array<double>")
    row = df.select(with_intercept(F.col("f")).alias("a"),
                    with_intercept(F.col("f"), first=True).alias("b")).first()
    assert row["a"] == [2.0, 3.0, 1.0] and row["b"] == [1.0, 2.0, 3.0]
    ids = with_row_id(spark.range(100).repartition(4))
    first = sorted(r["row_id"] for r in ids.collect())
    assert len(set(first)) == 100
    assert first == sorted(r["row_id"] for r in ids.collect())


def _housing_arrays(spark, data_dir, table):
    rows = H.housing_rows(spark, data_dir, table).orderBy("row_no").collect()
    x = np.array([[r[c] for c in H.FEATURES] for r in rows])
    y = np.array([r[H.LABEL] for r in rows])
    return np.array([r["row_no"] for r in rows]), x, y


def _lstsq(x, y):
    design = np.hstack([np.ones((len(x), 1)), x])
    solution, *_ = np.linalg.lstsq(design, y, rcond=None)
    return solution[0], solution[1:]


def test_housing_against_numpy(spark, small_dir):
    _, x, y = _housing_arrays(spark, small_dir, "housing_train")
    intercept, coefficients = _lstsq(x, y)
    fitted = {r["term"]: r["coefficient"] for r in H.housing_ols_fit(spark, small_dir).collect()}
    assert fitted["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-8)
    for name, value in zip(H.FEATURES, coefficients):
        assert fitted[name] == pytest.approx(value, rel=1e-6, abs=1e-8)
    # Holdout: fit on positions 0..floor(0.8 n), validate on the rest, test on the test table.
    last_fit = (4 * len(y)) // 5
    h_intercept, h_coefficients = _lstsq(x[: last_fit + 1], y[: last_fit + 1])
    validation = np.mean((y[last_fit + 1:] - (x[last_fit + 1:] @ h_coefficients + h_intercept)) ** 2)
    test_ids, tx, ty = _housing_arrays(spark, small_dir, "housing_test")
    predictions = tx @ h_coefficients + h_intercept
    result = {r["split"]: r for r in H.housing_ols_holdout(spark, small_dir).collect()}
    assert result["validation"]["rows"] == len(y) - last_fit - 1
    assert result["validation"]["mse"] == pytest.approx(validation, rel=1e-6)
    assert result["test"]["rows"] == len(ty)
    assert result["test"]["mse"] == pytest.approx(np.mean((ty - predictions) ** 2), rel=1e-6)
    got = {r["row_no"]: r["prediction"] for r in H.housing_test_predictions(spark, small_dir).collect()}
    for row_no, value in zip(test_ids, predictions):
        assert got[int(row_no)] == pytest.approx(value, rel=1e-6, abs=1e-8)


def test_descent_against_numpy(spark, small_dir):
    rows = S.samples(spark, small_dir).where("label is not null").collect()
    x = np.hstack([np.array([r["features"] for r in rows]), np.ones((len(rows), 1))])
    y = np.array([r["label"] for r in rows])
    w = np.zeros(4)
    for _ in range(199):
        w = w - 0.8 * (x.T @ (x @ w - y)) / len(y)
    got = S.sample_gd_fit(spark, small_dir).first()
    assert np.allclose(got["weights"], w[:3], atol=1e-10)
    assert got["bias"] == pytest.approx(w[3], abs=1e-10)


def test_wide_vectors(spark):
    rng = np.random.default_rng(4)
    width = 5000
    planted = rng.normal(size=width)
    x = rng.normal(size=(60, width)) / np.sqrt(width)
    y = x @ planted + 2.0
    rows = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, label double").repartition(3).cache()
    weights = rng.normal(size=width)
    residual = x @ weights + 0.5 - y
    gradient = mean_gradient(rows, F.col("features"), F.col("label"), weights.tolist(), 0.5)
    assert np.allclose(gradient.first()[0], [*(residual @ x / len(x)), residual.mean()])
    assert mean_gradient(rows.limit(0), F.col("features"), F.col("label"), weights.tolist(), 0.5).first()[0] is None
    model = LinearDescentRegressor(stepSize=0.8, maxIter=8).fit(rows)
    expected, ones = np.zeros(width + 1), np.column_stack([x, np.ones(len(x))])
    for _ in range(7):
        expected -= 0.8 * ones.T @ (ones @ expected - y) / len(x)
    assert np.allclose([*model.getWeights(), model.getBias()], expected)
    scored = model.transform(rows)
    assert np.allclose(sorted(r.prediction for r in scored.collect()), sorted(ones @ expected))
    # The plan has one literal for all weights.
    assert scored._jdf.queryExecution().analyzed().toString().count("element_at") == 0 < UNROLLED < width


def test_holdout_share(spark):
    rows = spark.range(10).withColumnRenamed("id", "row_no")
    assert H.holdout_split(rows, share=(1, 2)).where("split = 'fit'").count() == 6


def test_learning_curve(spark, small_dir):
    rows = {r.percent: r for r in H.housing_learning_curve(spark, small_dir).collect()}
    table = H.housing_rows(spark, small_dir, "housing_train").orderBy("row_no").toPandas()
    x = np.column_stack([np.ones(len(table)), table[H.FEATURES]])
    y, n = table[H.LABEL].to_numpy(), len(table)
    assert sorted(rows) == list(range(10, 90, 10))
    for percent, r in rows.items():
        last = n * percent // 100 + 1
        error = (y - x @ np.linalg.lstsq(x[:last], y[:last], rcond=None)[0]) ** 2
        assert r.fit_rows == last
        assert (r.fit_mse, r.validation_mse) == (pytest.approx(error[:last].mean(), rel=1e-6), pytest.approx(error[4 * n // 5 + 1:].mean(), rel=1e-6))
