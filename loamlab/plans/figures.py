"""Plot data for the exploratory figures, built from the tidy tables and the site analysis table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from loamlab import study
from loamlab.operators.columns import drop_missing, filter_values, union_with_label
from loamlab.operators.plot_data import flag_box_outliers, box_stats, facet_points
from loamlab.session import materialize

# Assay quality-control scatter plots: figure name -> (tidy table, x column, y column).
SCATTER_FIGURES = {
    "moisture": ("moisture_summary", "mean_db", "mean_gwc"),
    "carbonate": ("carbonate_percent", "percent_carbonate", "ph"),
    "fractions": (
        "size_fractions",
        "relative_coarse_fraction",
        "relative_fine_fraction",
    ),
    "extraction": ("hh_extraction", "fe_plus_al", "hh_doc_mg_g"),
    "carbon": ("organic_carbon", "percent_c", "soc"),
    "biomass": ("microbial_biomass_gross", "mean_mbc_wet", "mean_mbn_wet"),
}
SCATTER_TABLES = [table for table, _, _ in SCATTER_FIGURES.values()]

BOX_KEY = ["figure", "category", "subcategory"]
RELATION_KEY = ["fit", "horizon"]
# Carbonates dissolve during cation extraction and inflate CEC, so the CEC fit only uses soils below this threshold.
_CARBONATE_FREE_PERCENT = 0.01
_AXIS_RANGES = ["x_min", "x_max", "y_min", "y_max"]


def assay_scatter_points(tidy_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the points and axis ranges for the six quality-control scatter plots."""
    extraction = tidy_tables["hh_extraction"]
    tables = {
        **tidy_tables,
        "hh_extraction": drop_missing(
            extraction, [c for c in extraction.columns if c != "horizon"]
        ),
    }
    figures = {
        figure: tables[table].selectExpr(
            "unique_id", "horizon", f"{x} AS x", f"{y} AS y"
        )
        for figure, (table, x, y) in SCATTER_FIGURES.items()
    }
    return facet_points(
        materialize(union_with_label(figures, "figure")), "x", "y", "figure"
    )


def box_values(
    organic_carbon: DataFrame, analysis: DataFrame, cations: DataFrame | None = None
) -> DataFrame:
    """Return the `y` values for each box plot group. The calcium plot is omitted if `cations` is None."""

    def select_values(
        df: DataFrame, y: str, category: str, subcategory: str = "string(NULL)"
    ) -> DataFrame:
        columns = [
            f"{category} AS category",
            f"{subcategory} AS subcategory",
            "unique_id",
            "horizon",
            f"{y} AS y",
        ]
        return drop_missing(df, [y]).selectExpr(*columns)

    figures = {
        "nitrogen": select_values(organic_carbon, "tn", "horizon"),
        "extractable_carbon": select_values(analysis, "hh_doc_c", "soil_order"),
    }
    if cations is not None:
        figures["calcium"] = select_values(cations, "ca", "horizon", "extractant")
    return materialize(union_with_label(figures, "figure"))


def assay_box_stats(values: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for each box."""
    return box_stats(values, BOX_KEY, "y")


def assay_box_outliers(values: DataFrame) -> DataFrame:
    """Return the points overlaid on the box plots, with outliers flagged. The calcium plot has no overlay."""
    points = flag_box_outliers(
        values.where("figure != 'calcium'"), ["figure", "category"], "y"
    )
    return points.select(
        "figure", "category", "unique_id", "horizon", "y", "q1", "q3", "is_outlier"
    )


def relation_points(analysis: DataFrame) -> DataFrame:
    """Return the non-null `x` and `y` pairs for the three relationships that the study fits per horizon."""
    stack_expr = f"""stack(3,
        'fine_fraction', silt_clay, relative_fine_fraction,
        'cec', clay, IF(ic < {_CARBONATE_FREE_PERCENT}, cec, NULL),
        'nitrogen', mbc, tn
    ) AS (fit, x, y)"""
    return drop_missing(analysis.selectExpr("horizon", stack_expr), ["x", "y"])


def extractable_carbon_share(
    assays: DataFrame, excluded_ids: Collection[int] = study.EXCLUDED_FROM_CARBON_SHARE
) -> DataFrame:
    """Return plot points for extracted carbon, as a percentage of organic carbon, against pH, faceted by horizon.

    Both carbon values were measured on air-dry soil, so `assays` must not be moisture-corrected.
    """
    shares = filter_values(assays, "unique_id", exclude=excluded_ids).selectExpr(
        "unique_id", "horizon", "ph", "try_divide(hh_doc_mg_g, soc) * 10 AS hh_soc"
    )
    complete_rows = materialize(drop_missing(shares, ["ph", "hh_soc"]))
    points = facet_points(
        complete_rows, "ph", "hh_soc", "horizon", study.HORIZON_TITLES
    )
    return points.select(
        "unique_id", "horizon", "facet_label", "ph", "hh_soc", *_AXIS_RANGES
    )
