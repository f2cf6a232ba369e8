"""Predict values the lab could not measure: sample bulk density and site soil order.

Every fifth site is held out for testing. Splitting by site avoids data leakage, since layers from
the same site are highly correlated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.sphere import is_valid_coordinate
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns, drop_missing, fill_missing
from loamlab.operators.covariance import linear_discriminant
from loamlab.operators.joins import inner_join, left_join
from loamlab.operators.nearest import find_nearest_other_site
from loamlab.plans.moisture import measured_density
from loamlab.session import materialize
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL, Lab

DONOR_RANGE_KM = 50
_TRAIN_TEST_SPLIT_EXPR = "IF(pedon_id % 5 = 0, 'test', 'train')"
# Plausible range in g/cm3, from the lightest peat to solid quartz. Values outside it are data entry errors.
_DENSITY_RANGE = (0.02, 2.65)


def nearest_site_density(lab: Lab, max_km: float = DONOR_RANGE_KM) -> DataFrame:
    """Match each sample missing a density to the nearest same-horizon sample that has one, if within `max_km`."""
    sites = lab.as_written("sites").select("pedon_id", "latitude", "longitude")
    valid_sites = sites.where(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    samples = _join_tables(
        lab.as_written("samples"), SAMPLE_ID, measured_density(lab.as_written("cores"))
    )
    samples = materialize(
        _join_tables(samples, ["pedon_id"], valid_sites).selectExpr(
            "unique_id",
            "horizon AS kind",
            "pedon_id AS site",
            "latitude",
            "longitude",
            "measured_db",
        )
    )
    unmeasured = samples.where("measured_db IS NULL").drop("measured_db")
    donors = drop_missing(samples).withColumnRenamed("unique_id", "donor_id")
    nearest_donors = find_nearest_other_site(drop_missing(unmeasured), donors, max_km)
    donor_densities = _join_tables(
        nearest_donors, ["donor_id"], donors.select("donor_id", "measured_db")
    )
    return _join_tables(unmeasured, ["kind", "site"], donor_densities).selectExpr(
        "unique_id",
        "donor_id AS donor_unique_id",
        "distance_km",
        "measured_db AS donor_db",
    )


def bulk_density_model(lab: Lab) -> DataFrame:
    """Return measured and predicted bulk density for every sample with a carbon result.

    The model is a ridge regression of log density on carbon, pH, texture and horizon. It is fitted
    in a single pass and uses core data only for the training labels.
    """
    features = {
        "log_carbon": "ln(1 + soc)",
        "root_carbon": "sqrt(soc)",
        "carbon": "soc",
        "acidity": "ph",
        "sandiness": "sand",
        "clayiness": "clay",
        **{
            f"is_{horizon}": f"double(horizon <=> '{horizon}')"
            for horizon in ("a", "c", "o")
        },
    }
    carbon = summarise(
        drop_missing(lab.as_written("bulk_cn"), ["percent_c"]),
        SAMPLE_ID,
        percent_c=_mean_in_range("percent_c", 0, 60),
    )
    ph_carbonate = summarise(
        lab.as_written("ph_carbonate"),
        SAMPLE_ID,
        ph=_mean_in_range("ph", 0, 14),
        ic=_mean_in_range("mg_ic_g_soil", 0, 120),
    )
    texture = summarise(
        lab.as_written("particles"),
        SAMPLE_LABEL,
        sand=_mean_in_range("sand", 0, 100),
        clay=_mean_in_range("clay", 0, 100),
    )
    samples = _join_tables(lab.as_written("samples"), SAMPLE_LABEL, texture)
    samples = inner_join(samples, carbon, SAMPLE_ID, match_nulls=False)
    samples = derive_columns(
        _join_tables(
            samples, SAMPLE_ID, ph_carbonate, measured_density(lab.as_written("cores"))
        ),
        data_split=f"IF(measured_db IS NULL, 'unmeasured', {_TRAIN_TEST_SPLIT_EXPR})",
        soc="percent_c - least(percent_c, coalesce(ic, 0) / 10)",
        label=f"ln({_clip('measured_db', *_DENSITY_RANGE)})",
        **features,
    )
    passthrough_cols = ["unique_id", "data_split", "measured_db"]
    examples = materialize(samples.select(*passthrough_cols, "label", *features))
    imputed = _impute_features(examples, list(features))
    if imputed is None:
        return examples.selectExpr(*passthrough_cols, "double(NULL) AS predicted_db")
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(imputed)
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        assembled.where("data_split = 'train'")
    )
    prediction_expr = _clip("exp(prediction)", *_DENSITY_RANGE)
    return model.transform(assembled).selectExpr(
        *passthrough_cols, f"{prediction_expr} AS predicted_db"
    )


def density_errors(predictions: DataFrame) -> DataFrame:
    """Compute mean absolute error per split for the model and a baseline that predicts the training mean."""
    train_mean = (
        predictions.where("data_split = 'train'").select(F.avg("measured_db")).scalar()
    )
    return summarise(
        drop_missing(predictions, ["measured_db"]).withColumn(
            "_train_mean", train_mean
        ),
        ["data_split"],
        n_samples="count(*)",
        mean_absolute_error="avg(abs(predicted_db - measured_db))",
        baseline_error="avg(abs(_train_mean - measured_db))",
    )


def soil_order_classifier(lab: Lab) -> DataFrame:
    """Predict each site's soil order from climate and lab results using linear discriminant analysis."""
    climate = {
        "temperature": _null_outside_range("mat_c", -40, 40),
        "log_rain": f"ln({_null_outside_range('map_mm', 1, 15_000)})",
        "log_aridity": f"ln({_null_outside_range('aridity_index', 0.001, 20)})",
        "elevation": _null_outside_range("elevation_m", -500, 9_000),
    }
    aggs_by_table = {
        "ph_carbonate": {
            "ph": _mean_in_range("ph", 0, 14),
            "carbonate": _mean_log("mg_ic_g_soil"),
        },
        "bulk_cn": {
            "topsoil_carbon": _mean_log("IF(horizon = 'a', percent_c, NULL)"),
            "subsoil_carbon": _mean_log("IF(horizon = 'c', percent_c, NULL)"),
        },
        "hh_raw": {"iron": _mean_log("fe_ppm"), "aluminium": _mean_log("al_ppm")},
        "side_sheets": {
            "clay": _mean_in_range("clay", 0, 100),
            "sand": _mean_in_range("sand", 0, 100),
            "cations": _mean_log("cation_sum"),
        },
    }
    passthrough_cols = ["pedon_id", "soil_order", "data_split"]
    split = f"IF(soil_order != 'unknown', {_TRAIN_TEST_SPLIT_EXPR}, 'unlabelled')"
    sites = derive_columns(lab.as_written("sites"), data_split=split, **climate).select(
        *passthrough_cols, *climate
    )
    site_features = [
        summarise(lab.as_written(table), ["pedon_id"], **aggs)
        for table, aggs in aggs_by_table.items()
    ]
    examples = materialize(_join_tables(sites, ["pedon_id"], *site_features))
    features = examples.columns[len(passthrough_cols) :]
    imputed = _impute_features(examples, features)
    if imputed is None:
        return examples.selectExpr(
            *passthrough_cols,
            "string(NULL) AS predicted_order",
            "double(NULL) AS confidence",
        )
    predictions = linear_discriminant(
        imputed.where("data_split = 'train'"), imputed, "soil_order", features
    )
    return predictions.selectExpr(
        *passthrough_cols, "predicted AS predicted_order", "probability AS confidence"
    )


def order_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per split for the classifier and a baseline that predicts the most frequent training class."""
    train_mode = (
        predictions.where("data_split = 'train'")
        .select(F.mode("soil_order", True))
        .scalar()
    )
    return summarise(
        predictions.where("data_split != 'unlabelled'").withColumn(
            "_commonest", train_mode
        ),
        ["data_split"],
        n_sites="count(*)",
        accuracy="avg(double(predicted_order = soil_order))",
        baseline_accuracy="avg(double(_commonest = soil_order))",
    )


def _impute_features(examples: DataFrame, features: Sequence[str]) -> DataFrame | None:
    """Impute missing features with their training means. Return None if there are no training rows."""
    mean_exprs = [f"coalesce(avg({name}), 0)" for name in features]
    n_train, *train_means = (
        examples.where("data_split = 'train'")
        .selectExpr("count(*)", *mean_exprs)
        .first()
    )
    return (
        fill_missing(examples, dict(zip(features, train_means, strict=True)))
        if n_train
        else None
    )


def _join_tables(
    df: DataFrame, join_keys: Sequence[str], *tables: DataFrame
) -> DataFrame:
    for table in tables:
        df = left_join(df, table, join_keys, match_nulls=False)
    return df


def _null_outside_range(expr: str, low: float, high: float) -> str:
    return f"IF({expr} BETWEEN {low} AND {high}, {expr}, NULL)"


def _clip(expr: str, low: float, high: float) -> str:
    return f"least(greatest({expr}, {low}), {high})"


def _mean_in_range(expr: str, low: float, high: float) -> str:
    return f"avg({_null_outside_range(expr, low, high)})"


def _mean_log(expr: str) -> str:
    return f"avg(ln(1 + IF({expr} < 0, 0, {expr})))"
