"""Test the statistical properties of jobs that use model fitting, sampling or approximate aggregation."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loamlab.jobs import audits, exploration, incubation, models, summaries
from loamlab.jobs.assays_sql import ORGANIC_CARBON
from loamlab.jobs.exploration_sql import RELATION_POINTS, REPORT_TABLES
from loamlab.jobs.incubation_sql import INCUBATION_SUMMARY
from loamlab.jobs.master_sql import SAMPLE_MASTER, SITE_ANALYSIS_TABLE
from loamlab.sources.schemas import TABLES
from loamlab.sources.tables import scan_table
from tests import brute_force
from tests.helpers import assert_matches_sql, assert_same_rows, run_sql, write_lab


def run_sql_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def copy_with_modified_table(data_dir, output_dir, target_table, transform_row):
    output_dir.mkdir()
    for table in TABLES:
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        if table == target_table:
            rows = pa.Table.from_pylist(
                [transform_row(row) for row in rows.to_pylist()], rows.schema
            )
        pq.write_table(rows, output_dir / f"{table}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def curves(data_dir):
    points = run_sql_to_pandas(
        f"SELECT * FROM ({INCUBATION_SUMMARY}) WHERE unique_id IS NOT NULL AND days > 0",
        data_dir,
    )
    grouped = points.sort_values("days").groupby(["batch_id", "unique_id"])
    curves_by_key = {
        key: (curve["days"].to_numpy(), curve["min"].to_numpy())
        for key, curve in grouped
    }
    return {
        key: (days, values)
        for key, (days, values) in curves_by_key.items()
        if values[-1] > 0
    }


@pytest.fixture(scope="module")
def standardised(data_dir):
    means = (
        run_sql_to_pandas(SAMPLE_MASTER, data_dir)
        .groupby("unique_id")[list(models.KEY_PROPERTIES)]
        .mean()
        .dropna()
    )
    return (means - means.mean()) / means.std()


def test_report_tables_match_sql(spark, small_data_dir, tmp_path):
    exploration.exploration_report(spark, small_data_dir, tmp_path)
    assert {path.name for path in tmp_path.iterdir()} == set(REPORT_TABLES)
    for name, sql in REPORT_TABLES.items():
        assert_matches_sql(scan_table(spark, tmp_path / name), sql, small_data_dir)


def test_first_order_decay_fit(spark, data_dir, curves):
    fits = {
        row[:2]: row
        for row in incubation.first_order_decay_fit(spark, data_dir).collect()
    }
    assert set(fits) == {key for key, (days, _) in curves.items() if len(days) >= 4}
    for key, fit in fits.items():
        assert (fit.n_points, fit.half_life_days) == (
            len(curves[key][0]),
            pytest.approx(np.log(2) / fit.k),
        )
        brute_force.assert_best_single_pool(*curves[key], fit.c0, fit.k, fit.sse)


def test_two_pool_decay_fit(spark, data_dir, curves):
    fits = {
        row[:2]: row for row in incubation.two_pool_decay_fit(spark, data_dir).collect()
    }
    assert set(fits) == {key for key, (days, _) in curves.items() if len(days) >= 6}
    for key, fit in fits.items():
        days, values = curves[key]
        assert (fit.c_fast == 0) == (fit.k_fast is None) == (fit.fast_share is None)
        k_fast = fit.k_fast or fit.k_slow
        fitted = -fit.c_fast * np.expm1(-k_fast * days) - fit.c_slow * np.expm1(
            -fit.k_slow * days
        )
        assert (
            fit.converged
            and fit.c_fast >= 0
            and fit.c_slow > 0
            and 0.001 <= fit.k_slow <= k_fast <= 2
        )
        assert fit.at_bound == (fit.k_slow < 0.001 + 1e-12 or k_fast > 2 - 1e-12)
        assert fit.sse == pytest.approx(((values - fitted) ** 2).sum(), abs=1e-12)
        min_sse = min(fit.sse_one_pool, brute_force.best_two_pool_error(days, values))
        assert fit.sse <= min_sse + 1e-6 * (values @ values)
    assert 0 < sum(fit.prefers_two_pools for fit in fits.values()) < len(fits)


def test_robust_horizon_fits(spark, data_dir):
    fits = {
        row[:2]: row
        for row in exploration.robust_horizon_fits(spark, data_dir).collect()
    }
    assert len(fits) == 6
    for key, points in run_sql_to_pandas(RELATION_POINTS, data_dir).groupby(
        ["fit", "horizon"]
    ):
        brute_force.assert_least_huber_loss(
            points.x.to_numpy(), points.y.to_numpy(), fits[key]
        )


def test_carbon_climate_regression(spark, data_dir):
    predictors = list(models.CARBON_PREDICTORS)
    sites_pdf = run_sql_to_pandas(
        f"SELECT * FROM ({SITE_ANALYSIS_TABLE}) WHERE soc > 0", data_dir
    ).dropna(subset=predictors)
    expected = []
    for horizon, group in sites_pdf.groupby("horizon"):
        terms = brute_force.least_squares(
            group[predictors].to_numpy(), np.log(group.soc.to_numpy())
        )
        named_terms = zip(["intercept", *predictors], terms, strict=True)
        expected += [(horizon, name, len(group), *term) for name, term in named_terms]
    assert_same_rows(models.carbon_climate_regression(spark, data_dir), expected)


def test_soil_property_components(spark, data_dir, standardised):
    _, singular_values, components = np.linalg.svd(
        standardised.to_numpy(), full_matrices=False
    )
    variances = singular_values**2 / (len(standardised) - 1)
    expected = [
        (
            i + 1,
            name,
            loading * np.sign(max(components[i], key=abs)),
            variances[i],
            variances[i] / 7,
        )
        for i in range(3)
        for name, loading in zip(standardised.columns, components[i], strict=True)
    ]
    assert_same_rows(models.soil_property_components(spark, data_dir), expected)


def test_soil_property_clusters(spark, data_dir, standardised):
    result_pdf = (
        models.soil_property_clusters(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("unique_id")
        .sort_index()
    )
    assert list(result_pdf.index) == list(standardised.index)
    assert list(result_pdf.cluster_no.unique()) == [1, 2, 3, 4, 5, 6]

    points = standardised.to_numpy()
    labels = result_pdf.cluster_no.to_numpy() - 1
    distances = np.linalg.norm(
        points[:, None] - standardised.groupby(labels).mean().to_numpy(), axis=2
    )
    assert result_pdf.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert (result_pdf.distance**2).sum() <= 1.03 * brute_force.best_k_means_cost(
        points, 6
    )


def test_bootstrap_carbon_intervals(spark, data_dir):
    site_values_sql = f"""
        SELECT soil_order, horizon, list(soc) FROM sites JOIN (
            SELECT pedon_id, horizon, avg(soc) AS soc FROM ({ORGANIC_CARBON})
            WHERE horizon IN ('a', 'c') AND soc IS NOT NULL GROUP BY ALL
        ) USING (pedon_id) GROUP BY ALL
    """
    groups = {
        row[:2]: row[2]
        for row in run_sql_to_pandas(site_values_sql, data_dir).itertuples(index=False)
    }
    intervals = {
        row[:2]: row[2:]
        for row in summaries.bootstrap_carbon_intervals(spark, data_dir).collect()
    }
    assert set(intervals) == set(groups)
    for key, values in groups.items():
        brute_force.assert_bootstrap_interval(values, *intervals[key])


def test_approx_reading_box_stats(spark, data_dir, tiny_blocks):
    sql = "SELECT protocol, horizon, list(co2_ml) FROM co2_readings JOIN jars USING (jar_id)"
    groups = run_sql_to_pandas(f"{sql} WHERE isfinite(co2_ml) GROUP BY ALL", data_dir)
    box_stats = {
        row[:2]: row
        for row in audits.approx_reading_box_stats(spark, data_dir).collect()
    }
    assert len(box_stats) == len(groups)
    for *key, values in groups.itertuples(index=False):
        stats, n = box_stats[tuple(key)], len(values)
        for p, quartile in ((0.25, stats.q1), (0.5, stats.median), (0.75, stats.q3)):
            assert (values < quartile).sum() <= (p + 0.001) * n + 1
            assert (values <= quartile).sum() >= (p - 0.001) * n - 1
        margin = 1.5 * (stats.q3 - stats.q1) + 1e-9
        inliers = values[(values >= stats.q1 - margin) & (values <= stats.q3 + margin)]
        assert (stats.n, stats.n_outliers) == (n, n - len(inliers))
        assert (stats.whisker_low, stats.whisker_high) == (
            min(stats.q1, *inliers),
            max(stats.q3, *inliers),
        )


def test_approx_active_jars(spark, data_dir):
    exact_counts_sql = """
        SELECT period, count(*), count(DISTINCT jar_id), count(DISTINCT unique_id), count(DISTINCT pedon_id)
        FROM (
            SELECT *, unnest([strftime(measured_at, '%Y-%m'), strftime(measured_at, '%Y'), 'all']) AS period
            FROM co2_readings JOIN jars USING (jar_id) WHERE measured_at IS NOT NULL
        ) GROUP BY ALL
    """
    assert {
        row[:2]: row[2:] for row in audits.approx_active_jars(spark, data_dir).collect()
    } == {
        row[:2]: pytest.approx(row[2:], rel=0.03, abs=1)
        for row in run_sql_to_pandas(exact_counts_sql, data_dir).itertuples(index=False)
    }


def test_density_model_beats_mean_baseline_on_held_out_sites(spark, data_dir, tmp_path):
    result_df = models.bulk_density_model(spark, data_dir, tmp_path)
    result_pdf = result_df.toArrow().to_pandas()
    eligible_sql = "SELECT * FROM samples WHERE unique_id IN (SELECT unique_id FROM bulk_cn WHERE isfinite(percent_c))"
    assert sorted(result_pdf.unique_id) == sorted(
        run_sql_to_pandas(eligible_sql, data_dir).unique_id
    )
    assert result_pdf.predicted_db.between(0.01, 3).all()

    test = result_pdf[result_pdf.data_split == "test"]
    train = result_pdf[result_pdf.data_split == "train"]
    mae = (test.predicted_db - test.measured_db).abs().mean()
    baseline = (train.measured_db.mean() - test.measured_db).abs().mean()
    assert mae < 0.5 * baseline
    report_df = scan_table(spark, tmp_path / "bulk_density_errors").where(
        "data_split = 'test'"
    )
    assert_same_rows(report_df, [("test", len(test), mae, baseline)])

    def perturb_test_core(core):
        return (
            core | {"tin_ovendry_weight": 190.0}
            if core["unique_id"] in set(test.unique_id)
            else core
        )

    perturbed_df = models.bulk_density_model(
        spark,
        copy_with_modified_table(
            data_dir, tmp_path / "lab", "cores", perturb_test_core
        ),
    )
    assert_same_rows(
        perturbed_df.select("unique_id", "predicted_db"),
        result_df.select("unique_id", "predicted_db"),
    )


def test_soil_order_classifier_beats_majority_baseline_on_held_out_sites(
    spark, data_dir, tmp_path
):
    result_df = models.soil_order_classifier(spark, data_dir, tmp_path)
    result_pdf = result_df.toArrow().to_pandas()
    test = result_pdf[result_pdf.data_split == "test"]
    train = result_pdf[result_pdf.data_split == "train"]
    assert (
        set(result_pdf.predicted_order) <= set(train.soil_order)
        and result_pdf.confidence.between(0, 1).all()
    )
    assert set(result_pdf[result_pdf.data_split == "unlabelled"].soil_order) <= {
        None,
        "unknown",
    }

    accuracy = (test.predicted_order == test.soil_order).mean()
    baseline = (train.soil_order.mode()[0] == test.soil_order).mean()
    assert accuracy > baseline + 0.4
    report_df = scan_table(spark, tmp_path / "soil_order_accuracy").where(
        "data_split = 'test'"
    )
    assert_same_rows(report_df, [("test", len(test), accuracy, baseline)])

    def relabel_test_site(site):
        return site | {"soil_order": "made up"} if site["pedon_id"] % 5 == 0 else site

    perturbed_df = models.soil_order_classifier(
        spark,
        copy_with_modified_table(
            data_dir, tmp_path / "lab", "sites", relabel_test_site
        ),
    )
    assert_same_rows(
        perturbed_df.drop("soil_order", "data_split"),
        result_df.drop("soil_order", "data_split"),
    )


@pytest.mark.parametrize(
    ("first_site", "order", "density"), [(1, "alfisol", 1.0), (10, None, None)]
)
def test_models_with_zero_or_one_training_site(
    spark, tmp_path, first_site, order, density
):
    samples = [
        {"unique_id": site_id, "pedon_id": site_id} for site_id in (first_site, 5)
    ]
    lab_dir = write_lab(
        tmp_path,
        sites=[
            {"pedon_id": first_site, "soil_order": "alfisol"},
            {"pedon_id": 5, "soil_order": "gelisol"},
        ],
        samples=samples,
        bulk_cn=[row | {"percent_c": 1e9} for row in samples],
        cores=[samples[0] | {"tin_weight": 0, "tin_ovendry_weight": 79.52156404}],
    )
    assert_same_rows(
        models.soil_order_classifier(spark, lab_dir).select("predicted_order"),
        [(order,)] * 2,
    )
    assert_same_rows(
        models.bulk_density_model(spark, lab_dir).select("predicted_db"),
        [(density,)] * 2,
    )
