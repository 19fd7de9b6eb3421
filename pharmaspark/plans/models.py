"""Per-compound regressors on standardised component scores, scored on held-out lines.

The linear family is closed-form: on the train side the score columns are
centred with mean square 1 and mutually orthogonal, so with
c_k = mean(z_k · label) every coefficient is a function of c_k alone. These
fits are one aggregate and one join, entirely in Spark SQL. Other models are
fitted per compound in grouped pandas functions (`fit_predict_by_drug`), all
compounds in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from pharmaspark.operators import estimators as est
from pharmaspark.operators.level_trees import grow_trees, predict_trees
from pharmaspark.operators.line_blocks import fit_huber, fit_stacked, line_blocks, nearest_lines
from pharmaspark.plans.training import fit_drug_pca
from pharmaspark.session import spread

PREDICTION_SCHEMA = StructType([
    StructField("drug", StringType()), StructField("cell_line", StringType()),
    StructField("actual", DoubleType()), StructField("predicted", DoubleType()),
])

LINEAR_MODELS = ("LinearRegression", "Ridge", "Lasso", "ElasticNet")


def training_scores(spark: SparkSession, tables: str) -> DataFrame:
    """drug, cell_line, side, label, component, z for every labelled line of every fitted compound."""
    return fit_drug_pca(spark, tables).scores.select("drug", "cell_line", "side", "label", "component", "z")


def moments(scores: DataFrame, target: str = "label") -> tuple[DataFrame, DataFrame]:
    """Per drug: n, mean (b0) and variance of the train target; per drug and component: c = mean(z · target)."""
    train = scores.where(F.col("side") == "train")
    per_comp = train.groupBy("drug", "component").agg(F.avg(F.col("z") * F.col(target)).alias("c"))
    per_drug = train.groupBy("drug", "cell_line").agg(F.first(target).alias("_t")).groupBy("drug").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_t").alias("b0"), F.var_pop("_t").alias("variance"))
    return per_drug, per_comp


def linear_coefficients(per_drug: DataFrame, per_comp: DataFrame, kind: str, alpha: float = 1.0,
                        l1_ratio: float = 0.5) -> DataFrame:
    """Per drug and component the coefficient b of the named linear fit."""
    c = F.col("c")
    j = per_comp.join(per_drug, "drug")
    if kind == "ols":
        b = c
    elif kind == "ridge":
        b = F.col("n") * c / (F.col("n") + F.lit(alpha))
    elif kind == "elastic_net":
        t = alpha * l1_ratio
        b = F.signum(c) * F.greatest(F.abs(c) - F.lit(t), F.lit(0.0)) / F.lit(1.0 + alpha * (1.0 - l1_ratio))
    else:
        raise ValueError(f"unknown linear fit {kind!r}")
    return j.select("drug", "component", b.alias("b"))


#: Steps of the search for the precisions, and the change in the kept parts of the slopes at which it ends.
PRECISION_STEPS = 20_000
PRECISION_SETTLED = 1e-9


def bayesian_coefficients(per_drug: DataFrame, per_comp: DataFrame, per_component: bool = False) -> DataFrame:
    """(drug, component, b) of Bayesian linear regression, whose penalties come from the training scores themselves.

    The precision of the noise and that of the slopes are re-estimated from each other until they
    settle. The slopes share one precision, or have one each with `per_component` (automatic relevance
    determination), which then follows directly from that of the noise, because the score columns are
    orthogonal: a component that the noise could explain gets no slope. A compound whose
    precisions do not settle is an error.
    """
    n, variance = F.col("n"), F.col("variance")
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)

    def shrink(noise: Column, slopes: Column) -> Callable[[Column], Column]:
        """How much of a slope c is kept."""
        if per_component:
            return lambda c: F.greatest(F.lit(0.0), 1 - F.coalesce(F.try_divide(F.lit(1.0), noise * n * c * c), F.lit(1.0)))
        return lambda c: noise * n / (slopes + noise * n)

    def again(state: Column, _: Column) -> Column:
        keep = shrink(state["noise"], state["slopes"])
        used = total(F.transform("c", keep))
        left = n * (variance - total(F.transform("c", lambda c: c * c * keep(c) * (2 - keep(c)))))
        size = total(F.transform("c", lambda c: F.pow(c * keep(c), 2)))
        # No noise at all is taken as a ten-billionth of the variance.
        noise = (n - used) / F.greatest(left, 1e-10 * n * variance)
        # Without any signal the precision of the slopes grows for ever, and what is kept of them goes to 0.
        slopes = F.least(used / F.greatest(size, F.lit(1e-300)), 1e15 * noise * n)
        then = shrink(noise, slopes)
        settled = F.forall("c", lambda c: F.abs(then(c) - keep(c)) <= PRECISION_SETTLED)
        return F.when(state["settled"], state).otherwise(F.struct(noise.alias("noise"), slopes.alias("slopes"), settled.alias("settled")))

    listed = per_comp.groupBy("drug").agg(F.array_sort(F.collect_list(F.struct("component", "c"))).alias("_c")).join(per_drug, "drug")
    start = F.struct(F.try_divide(F.lit(1.0), "variance").alias("noise"), F.lit(1.0).alias("slopes"), (variance <= 0).alias("settled"))
    found = listed.withColumn("c", F.col("_c.c")).withColumn(
        "state", F.aggregate(F.sequence(F.lit(1), F.lit(PRECISION_STEPS)), start, again))
    checked = F.when(~F.col("state.settled"), F.raise_error(F.concat(F.lit("precisions have not settled: "), "drug")).cast("double"))
    keep = shrink(F.col("state.noise"), F.col("state.slopes"))
    return found.select("drug", "n", "variance", "state", F.explode("_c").alias("at")).select(
        "drug", "at.component", F.coalesce(checked, F.when(variance > 0, F.col("at.c") * keep(F.col("at.c"))).otherwise(F.lit(0.0))).alias("b"))


def apply_linear(rows: DataFrame, per_drug: DataFrame, coefs: DataFrame, keys: list[str]) -> DataFrame:
    """predicted = b0 + Σ b_k z_k for each row group `keys` (rows carry drug, component, z)."""
    contrib = rows.join(coefs, ["drug", "component"], "left").groupBy(*keys).agg(
        F.sum(F.coalesce(F.col("b"), F.lit(0.0)) * F.col("z")).alias("_s"),
        F.max(F.col("z").isNull().cast("int")).alias("_null"),
    )
    return contrib.join(per_drug, "drug").withColumn(
        "predicted", F.when(F.col("_null") == 1, F.lit(None).cast("double")).otherwise(F.col("b0") + F.col("_s")))


def _test_predictions(scores: DataFrame, per_drug: DataFrame, coefs: DataFrame) -> DataFrame:
    test = scores.where(F.col("side") == "test")
    pred = apply_linear(test, per_drug, coefs, ["drug", "cell_line"])
    labels = test.groupBy("drug", "cell_line").agg(F.first("label").alias("actual"))
    return labels.join(pred, ["drug", "cell_line"]).select("drug", "cell_line", "actual", "predicted")


def linear_fit(scores: DataFrame, kind: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    per_drug, per_comp = moments(scores)
    return _test_predictions(scores, per_drug, linear_coefficients(per_drug, per_comp, kind, alpha, l1_ratio))


def fit_ols_by_drug(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound, least squares on its training scores, applied to its held-out lines."""
    return linear_fit(training_scores(spark, tables), "ols")


def fit_ridge_by_drug(spark: SparkSession, tables: str, alpha: float = 1.0) -> DataFrame:
    """Per compound, ridge regression (penalty alpha on the slopes) on its training scores."""
    return linear_fit(training_scores(spark, tables), "ridge", alpha)


def fit_elastic_net_by_drug(spark: SparkSession, tables: str, alpha: float = 1.0, l1_ratio: float = 0.5) -> DataFrame:
    """Per compound, elastic net (lasso at l1_ratio 1) on its training scores."""
    return linear_fit(training_scores(spark, tables), "elastic_net", alpha, l1_ratio)


def fit_omp_by_drug(spark: SparkSession, tables: str, n_nonzero: int | None = None) -> DataFrame:
    """Per compound, orthogonal matching pursuit: the components with the largest |c| keep their c."""
    scores = training_scores(spark, tables)
    per_drug, per_comp = moments(scores)
    counts = per_comp.groupBy("drug").agg(F.count(F.lit(1)).alias("_k"))
    m = F.lit(n_nonzero) if n_nonzero is not None else F.greatest(F.lit(1), F.floor(F.col("_k") * 0.1))
    order = Window.partitionBy("drug").orderBy(F.desc(F.abs("c")), "component")
    coefs = per_comp.join(counts, "drug").withColumn("_r", F.row_number().over(order)).where(
        F.col("_r") <= F.least(m, F.col("_k"))).select("drug", "component", F.col("c").alias("b"))
    return _test_predictions(scores, per_drug, coefs)


def fit_transformed_target_by_drug(spark: SparkSession, tables: str, alpha: float = 1.0) -> DataFrame:
    """Per compound, ridge on ln(1 + label), predictions mapped back with exp(t) - 1."""
    scores = training_scores(spark, tables)
    bad = scores.where((F.col("side") == "train") & (F.col("label") <= -1)).select("drug").distinct()
    ok = scores.join(bad, "drug", "left_anti").withColumn("t", F.log1p("label"))
    per_drug, per_comp = moments(ok, "t")
    coefs = linear_coefficients(per_drug, per_comp, "ridge", alpha)
    test = ok.where(F.col("side") == "test")
    pred = apply_linear(test, per_drug, coefs, ["drug", "cell_line"])
    labels = test.groupBy("drug", "cell_line").agg(F.first("label").alias("actual"))
    return labels.join(pred, ["drug", "cell_line"]).select(
        "drug", "cell_line", "actual", F.expm1("predicted").alias("predicted"))


# ------------------------------------------------------------------ per-group estimators


def _matrices(pdf: pd.DataFrame):
    wide = pdf.pivot_table(index=["side", "cell_line"], columns="component", values="z", aggfunc="first")
    wide = wide.sort_index(axis=1)
    labels = pdf.groupby(["side", "cell_line"])["label"].first()
    train = wide.loc["train"].sort_index() if "train" in wide.index.get_level_values(0) else wide.iloc[:0]
    test = wide.loc["test"].sort_index() if "test" in wide.index.get_level_values(0) else wide.iloc[:0]
    ytr = labels.loc["train"].reindex(train.index).to_numpy() if len(train) else np.zeros(0)
    yte = labels.loc["test"].reindex(test.index).to_numpy() if len(test) else np.zeros(0)
    return train.fillna(0.0).to_numpy(), ytr, test, yte


def fit_predict_by_drug(scores: DataFrame, make: Callable[[], object]) -> DataFrame:
    """Train `make()` on each compound's train lines and predict its test lines, all compounds in parallel.

    `make` returns a fresh estimator with fit(x, y) / predict(x) on NumPy
    arrays: the route for any model without a closed form here.
    """
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        xtr, ytr, test, yte = _matrices(pdf)
        if len(test) == 0 or len(ytr) == 0:
            return pd.DataFrame({"drug": pd.Series([], dtype="object"), "cell_line": pd.Series([], dtype="object"),
                                 "actual": pd.Series([], dtype="float64"),
                                 "predicted": pd.Series([], dtype="float64")})
        model = make().fit(xtr, ytr)
        pred = model.predict(test.fillna(0.0).to_numpy())
        return pd.DataFrame({"drug": pdf["drug"].iloc[0], "cell_line": test.index.to_numpy(),
                             "actual": yte, "predicted": np.asarray(pred, float)})
    return spread(scores, "drug").groupBy("drug").applyInPandas(fn, PREDICTION_SCHEMA)


def predict_from_nearest(near: DataFrame, weights: str) -> DataFrame:
    """Mean label of the nearest lines; with weights 'distance', each counts by 1 / distance, or those at distance 0 alone."""
    if weights not in ("uniform", "distance"):
        raise ValueError("weights must be 'uniform' or 'distance'")
    rows = near.select("drug", "cell_line", "actual", F.inline(F.transform("near", lambda n: F.struct(n["distance"], n["label"]))))
    mean, same = F.avg("label"), F.avg(F.when(F.col("distance") == 0, F.col("label")))
    share = F.try_divide(F.lit(1.0), "distance")
    predicted = mean if weights == "uniform" else F.coalesce(same, F.sum(share * F.col("label")) / F.sum(share))
    return rows.groupBy("drug", "cell_line").agg(F.max("actual").alias("actual"), predicted.alias("predicted"))


def fit_knn_by_drug(spark: SparkSession, tables: str, k: int = 5, weights: str = "uniform") -> DataFrame:
    """Per compound, mean label of the k nearest training lines in score space."""
    return predict_from_nearest(nearest_lines(line_blocks(training_scores(spark, tables)), k), weights)


def fit_decision_tree_by_drug(spark: SparkSession, tables: str, max_depth: int = 5, min_leaf: int = 1) -> DataFrame:
    """Per compound, a squared-error regression tree, as deep as cross-validation on its train lines supports."""
    blocks = line_blocks(training_scores(spark, tables)).cache()
    return predict_trees(blocks, grow_trees(blocks, max_depth, min_leaf))


def fit_random_forest_by_drug(spark: SparkSession, tables: str, n_estimators: int = 100,
                              max_depth: int | None = None, seed: int = 42) -> DataFrame:
    """Per compound, an average of bootstrap trees with feature subsampling."""
    return fit_predict_by_drug(training_scores(spark, tables),
                               lambda: est.RandomForest(n_estimators, max_depth, seed))


def fit_boosted_trees_by_drug(spark: SparkSession, tables: str, n_estimators: int = 100, learning_rate: float = 0.1,
                              max_depth: int = 3, subsample: float = 1.0, seed: int = 42) -> DataFrame:
    """Per compound, gradient-boosted regression trees from the mean label."""
    return fit_predict_by_drug(training_scores(spark, tables),
                               lambda: est.GradientBoosting(n_estimators, learning_rate, max_depth, subsample, seed))


def _block_predictions(scores: DataFrame, fitted: DataFrame) -> DataFrame:
    """Predictions of the held-out lines from (drug, b0, b) with slopes in component order."""
    slopes = fitted.select("drug", F.posexplode("b").alias("component", "b")).withColumn("component", F.col("component") + 1)
    return _test_predictions(scores, fitted.select("drug", "b0"), slopes)


def fit_huber_by_drug(spark: SparkSession, tables: str, epsilon: float = 1.35, alpha: float = 1e-4) -> DataFrame:
    """Per compound, robust Huber regression with a jointly estimated scale."""
    scores = training_scores(spark, tables)
    return _block_predictions(scores, fit_huber(line_blocks(scores), epsilon, alpha))


def fit_bayesian_ridge_by_drug(spark: SparkSession, tables: str, per_component: bool = False) -> DataFrame:
    """Per compound, Bayesian ridge, or automatic relevance determination with `per_component`."""
    scores = training_scores(spark, tables)
    per_drug, per_comp = moments(scores)
    return _test_predictions(scores, per_drug, bayesian_coefficients(per_drug, per_comp, per_component))


def fit_stacking_by_drug(spark: SparkSession, tables: str) -> DataFrame:
    """Per compound, a ridge over out-of-fold predictions of ridge models with different penalties and numbers of components."""
    scores = training_scores(spark, tables)
    return _block_predictions(scores, fit_stacked(line_blocks(scores)))


def fit_custom_estimator_by_drug(spark: SparkSession, tables: str,
                                 make: Callable[[], object] | None = None) -> DataFrame:
    """Per compound, a caller-supplied estimator (by default RBF kernel ridge) trained and applied in parallel."""
    return fit_predict_by_drug(training_scores(spark, tables), make or (lambda: est.KernelRidge()))
