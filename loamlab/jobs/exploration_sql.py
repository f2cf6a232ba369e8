"""DuckDB SQL equivalents of the `exploration` jobs."""

from loamlab.jobs import assays_sql as tidy
from loamlab.jobs.master_sql import SITE_ANALYSIS_TABLE, SITE_ASSAYS

ASSAY_SCATTER_POINTS = f"""
SELECT *, min(x) OVER panel AS x_min, max(x) OVER panel AS x_max,
       min(y) OVER panel AS y_min, max(y) OVER panel AS y_max
FROM (
    SELECT 'moisture' AS figure, unique_id, horizon, mean_db AS x, mean_gwc AS y
    FROM ({tidy.MOISTURE_SUMMARY})
    UNION ALL SELECT 'carbonate', unique_id, horizon, percent_carbonate, ph FROM ({tidy.CARBONATE_PERCENT})
    UNION ALL SELECT 'fractions', unique_id, horizon, relative_coarse_fraction, relative_fine_fraction
              FROM ({tidy.SIZE_FRACTIONS})
    UNION ALL SELECT 'extraction', unique_id, horizon, fe_plus_al, hh_doc_mg_g
              FROM ({tidy.HH_EXTRACTION}) WHERE COLUMNS(* EXCLUDE (horizon)) IS NOT NULL
    UNION ALL SELECT 'carbon', unique_id, horizon, percent_c, soc FROM ({tidy.ORGANIC_CARBON})
    UNION ALL SELECT 'biomass', unique_id, horizon, mean_mbc_wet, mean_mbn_wet
              FROM ({tidy.MICROBIAL_BIOMASS_GROSS})
) WHERE x IS NOT NULL AND y IS NOT NULL WINDOW panel AS (PARTITION BY figure)
"""

_BOX_POINTS = f"""
SELECT *, quantile_cont(y, 0.25) OVER box AS q1, quantile_cont(y, 0.75) OVER box AS q3,
       y NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS is_outlier
FROM (
    SELECT 'nitrogen' AS figure, horizon AS category, NULL AS subcategory, unique_id, horizon, tn AS y
    FROM ({tidy.ORGANIC_CARBON})
    UNION ALL SELECT 'calcium', horizon, extractant, unique_id, horizon, ca FROM ({tidy.CEC_TABLE})
    UNION ALL SELECT 'extractable_carbon', soil_order, NULL, unique_id, horizon, hh_doc_c
              FROM ({SITE_ANALYSIS_TABLE})
) WHERE y IS NOT NULL WINDOW box AS (PARTITION BY figure, category, subcategory)
"""

ASSAY_BOX_STATS = f"""
SELECT figure, category, subcategory, count(*) AS n,
       least(q1, min(y) FILTER (NOT is_outlier)) AS whisker_low, q1, median(y) AS median, q3,
       greatest(q3, max(y) FILTER (NOT is_outlier)) AS whisker_high,
       count(*) FILTER (is_outlier) AS n_outliers
FROM ({_BOX_POINTS}) GROUP BY figure, category, subcategory, q1, q3
"""

ASSAY_BOX_OUTLIERS = (
    f"SELECT * EXCLUDE (subcategory) FROM ({_BOX_POINTS}) WHERE figure <> 'calcium'"
)

RELATION_POINTS = f"""
WITH analysis AS MATERIALIZED ({SITE_ANALYSIS_TABLE})
SELECT * FROM (
    SELECT 'fine_fraction' AS fit, horizon, silt_clay AS x, relative_fine_fraction AS y FROM analysis
    UNION ALL SELECT 'cec', horizon, clay, cec FROM analysis WHERE ic < 0.01
    UNION ALL SELECT 'nitrogen', horizon, mbc, tn FROM analysis
) WHERE x IS NOT NULL AND y IS NOT NULL
"""

HORIZON_LINEAR_FITS = f"""
SELECT fit, horizon, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r2
FROM ({RELATION_POINTS}) GROUP BY ALL
"""

# Compute the Student's t critical value with Newton's method, integrating the density with Simpson's rule.
HORIZON_FIT_BANDS = f"""
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT fit, horizon, count(*) AS n, min(x) AS low, max(x) AS high, avg(x) AS centre,
           regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_sxx(y, x) AS sxx,
           greatest(0, regr_syy(y, x) - pow(regr_sxy(y, x), 2) / regr_sxx(y, x)) AS sse
    FROM ({RELATION_POINTS}) GROUP BY ALL HAVING low < high
), student(v, iteration, t) AS (
    SELECT DISTINCT n - 2, 0, 1.9::DOUBLE FROM lines WHERE n > 2
    UNION ALL
    SELECT v, iteration + 1, t + (
        0.475 * sqrt(v * pi()) * exp(lgamma(v / 2) - lgamma((v + 1) / 2))
        - t / 6000 * list_sum([
            if(i IN (0, 2000), 1, 2 + 2 * (i % 2)) * pow(1 + pow(i * t / 2000, 2) / v, -(v + 1) / 2)
            FOR i IN range(2001)
        ])
    ) / pow(1 + t * t / v, -(v + 1) / 2)
    FROM student WHERE iteration < 12
)
SELECT fit, horizon, step::INTEGER AS step, low + (high - low) * step / 79 AS x,
       intercept + slope * x AS y_fit,
       sqrt(sse / nullif(n - 2, 0)) * sqrt(1 / n + pow(x - centre, 2) / sxx) AS se,
       y_fit - t * se AS ymin, y_fit + t * se AS ymax
FROM (SELECT *, unnest(range(80)) AS step FROM lines) LEFT JOIN student ON v = n - 2 AND iteration = 12
"""

EXTRACTABLE_CARBON_SHARE = f"""
SELECT *, min(ph) OVER panel AS x_min, max(ph) OVER panel AS x_max,
       min(hh_soc) OVER panel AS y_min, max(hh_soc) OVER panel AS y_max
FROM (
    SELECT unique_id, horizon, upper(horizon) || ' horizon' AS facet_label, ph,
           hh_doc_mg_g / nullif(soc, 0) * 10 AS hh_soc
    FROM ({SITE_ASSAYS}) WHERE unique_id NOT IN (127, 98)
) WHERE ph IS NOT NULL AND hh_soc IS NOT NULL WINDOW panel AS (PARTITION BY horizon)
"""

REPORT_TABLES = {
    "site_analysis_table": SITE_ANALYSIS_TABLE,
    "assay_scatter_points": ASSAY_SCATTER_POINTS,
    "assay_box_stats": ASSAY_BOX_STATS,
    "assay_box_outliers": ASSAY_BOX_OUTLIERS,
    "horizon_linear_fits": HORIZON_LINEAR_FITS,
    "horizon_fit_bands": HORIZON_FIT_BANDS,
    "extractable_carbon_share": EXTRACTABLE_CARBON_SHARE,
}

EXPLORATION_REPORT = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({query})"
    for name, query in REPORT_TABLES.items()
)
