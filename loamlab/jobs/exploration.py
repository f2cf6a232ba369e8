"""Jobs that compute the data for the exploratory figures, individually or as a single report."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loamlab.operators.columns import union_with_label
from loamlab.operators.lines import huber_fit, linear_fit, linear_fit_band
from loamlab.plans import figures, master
from loamlab.plans.tidy import tidy_table, build_tidy_tables
from loamlab.session import materialize, run_concurrently
from loamlab.sources.lab import Lab
from loamlab.sources.tables import OutputFolder

# Tidy tables to materialize, because they require a shuffle and are reused by several figures.
_SHARED_TABLES = (
    "moisture_summary",
    "organic_carbon",
    "microbial_biomass_gross",
    "cec_table",
)


def exploration_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the analysis table and the data for every figure, and return each table's row count."""
    lab = Lab(spark, input_dir)
    output = OutputFolder(spark, output_dir)
    tidy_tables = build_tidy_tables(lab, master.SITE_TABLES)
    tidy_tables |= run_concurrently(
        spark,
        {name: partial(materialize, tidy_tables[name]) for name in _SHARED_TABLES},
    )
    assays_df = materialize(master.site_assays(lab.checked("sites"), tidy_tables))
    analysis_df = master.site_analysis_table(assays_df)
    box_values_df = figures.box_values(
        tidy_tables["organic_carbon"], analysis_df, tidy_tables["cec_table"]
    )
    points_df = figures.relation_points(analysis_df)

    builders = {
        "site_analysis_table": lambda: analysis_df,
        "assay_scatter_points": lambda: figures.assay_scatter_points(tidy_tables),
        "assay_box_stats": lambda: figures.assay_box_stats(box_values_df),
        "assay_box_outliers": lambda: figures.assay_box_outliers(box_values_df),
        "horizon_linear_fits": lambda: linear_fit(
            points_df, figures.RELATION_KEY, "x", "y"
        ),
        "horizon_fit_bands": lambda: linear_fit_band(
            points_df, figures.RELATION_KEY, "x", "y"
        ),
        "extractable_carbon_share": lambda: figures.extractable_carbon_share(assays_df),
    }

    def save_and_count(name: str) -> DataFrame:
        return output.save(name, builders[name]()).selectExpr("count(*) AS row_count")

    return union_with_label(
        run_concurrently(
            spark, {name: partial(save_and_count, name) for name in builders}
        ),
        "table_name",
    )


def assay_scatter_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the points and axis ranges for the six scatter plots that check each assay's internal consistency."""
    return figures.assay_scatter_points(
        build_tidy_tables(Lab(spark, input_dir), figures.SCATTER_TABLES)
    )


def assay_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact box plot stats: nitrogen by horizon, calcium by horizon and extractant, carbon by soil order."""
    lab = Lab(spark, input_dir)
    carbon_df = tidy_table(lab, "organic_carbon")
    cations_df = tidy_table(lab, "cec_table")
    return figures.assay_box_stats(
        figures.box_values(carbon_df, master.build_site_analysis(lab), cations_df)
    )


def assay_box_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the individual box plot points, flagging those outside the fences as outliers."""
    lab = Lab(spark, input_dir)
    box_values_df = figures.box_values(
        tidy_table(lab, "organic_carbon"), master.build_site_analysis(lab)
    )
    return figures.assay_box_outliers(box_values_df)


def horizon_linear_fits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit linear regressions per horizon: fine fraction on texture, exchange capacity on clay, nitrogen on biomass."""
    return linear_fit(
        _build_relation_points(spark, input_dir), figures.RELATION_KEY, "x", "y"
    )


def horizon_fit_bands(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate the regression lines and their 95% confidence bands in 80 steps."""
    return linear_fit_band(
        _build_relation_points(spark, input_dir), figures.RELATION_KEY, "x", "y"
    )


def robust_horizon_fits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the per-horizon regressions with Huber loss, so data entry errors and outliers need no manual removal."""
    return huber_fit(
        materialize(_build_relation_points(spark, input_dir)),
        figures.RELATION_KEY,
        "x",
        "y",
    )


def extractable_carbon_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return extractable carbon as a percentage of organic carbon, for plotting against pH."""
    lab = Lab(spark, input_dir)
    assays_df = master.site_assays(
        lab.checked("sites"), build_tidy_tables(lab, master.SITE_TABLES)
    )
    return figures.extractable_carbon_share(assays_df)


def _build_relation_points(spark: SparkSession, input_dir: str) -> DataFrame:
    return figures.relation_points(master.build_site_analysis(Lab(spark, input_dir)))
