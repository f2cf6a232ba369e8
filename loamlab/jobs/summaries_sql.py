"""DuckDB SQL equivalents of the `summaries` jobs."""

from loamlab.jobs.master_sql import MASTER_LONG_FORM, SAMPLE_MASTER

_PROPERTIES = "cec, clay, doc, fe_al, hh_doc, mbc, mean_db, ph, soc, tn"

PROPERTY_CORRELATIONS = f"""
WITH cells AS MATERIALIZED (
    SELECT row_no, horizon, property, v
    FROM (SELECT row_number() OVER () AS row_no, * FROM ({SAMPLE_MASTER}))
    UNPIVOT (v FOR property IN ({_PROPERTIES}))
), pairs AS (
    SELECT a.horizon, a.property AS property_x, b.property AS property_y, a.v AS x, b.v AS y
    FROM cells a JOIN cells b ON a.row_no = b.row_no AND a.property < b.property
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs WINDOW by_x AS (PARTITION BY horizon, property_x, property_y ORDER BY round(x, 9)),
                      by_y AS (PARTITION BY horizon, property_x, property_y ORDER BY round(y, 9))
), names AS (
    SELECT unnest(string_split('{_PROPERTIES}', ', ')) AS property
), wanted AS (
    SELECT unnest(['a', 'c']) AS horizon, a.property AS property_x, b.property AS property_y
    FROM names a JOIN names b ON a.property < b.property
)
SELECT horizon, property_x, property_y, count(x) AS n,
       CASE WHEN n >= 3 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN n >= 3 AND isfinite(corr(x_rank, y_rank)) THEN corr(x_rank, y_rank) END AS spearman
FROM wanted LEFT JOIN ranked USING (horizon, property_x, property_y) GROUP BY horizon, property_x, property_y
"""

REGIONAL_CARBON_SUMMARY = f"""
SELECT horizon, (3 - bit_count(grouping(region_name, biome, soil_order)))::INTEGER AS detail,
       region_name, biome, soil_order, count(*) AS n_samples, count(DISTINCT pedon_id) AS n_sites,
       avg(soc) AS mean_soc, stddev_samp(soc) AS sd_soc, median(soc) AS median_soc
FROM (
    SELECT unique_id, pedon_id, horizon, avg(soc) AS soc
    FROM ({SAMPLE_MASTER}) WHERE soc IS NOT NULL GROUP BY ALL
) JOIN sites USING (pedon_id)
GROUP BY horizon, ROLLUP (region_name, biome, soil_order)
"""

PROFILE_CARBON_STOCKS = f"""
WITH layers AS (
    SELECT unique_id, pedon_id, horizon_top_inches * 2.54 AS top, horizon_bottom_inches * 2.54 AS bottom,
           avg(soc) AS soc, avg(mean_db) AS density
    FROM ({SAMPLE_MASTER}) GROUP BY ALL
)
SELECT pedon_id, count(*) AS n_samples, count(*) FILTER (usable) AS n_usable,
       sum(bottom - top) FILTER (usable) AS covered_cm,
       sum(soc * density * (bottom - top)) FILTER (usable) AS stock_total,
       sum(soc * density * (least(bottom, 30) - least(top, 30))) FILTER (usable) AS stock_30cm
FROM (SELECT *, soc >= 0 AND density > 0 AND top >= 0 AND bottom > top AS usable FROM layers) GROUP BY ALL
"""

TOPSOIL_SUBSOIL_CONTRAST = f"""
SELECT soil_order, property, count(*) AS n_pairs, avg(a) AS mean_a, avg(c) AS mean_c,
       avg(a - c) AS mean_difference, stddev_samp(a - c) / sqrt(count(*)) AS se_difference
FROM (
    SELECT pedon_id, property, avg(property_value) FILTER (horizon = 'a') AS a,
           avg(property_value) FILTER (horizon = 'c') AS c
    FROM ({MASTER_LONG_FORM}) WHERE property IN ('ph', 'soc', 'tn', 'fe_al', 'mbc_c', 'hh_doc_c') GROUP BY ALL
) JOIN sites USING (pedon_id) WHERE a IS NOT NULL AND c IS NOT NULL GROUP BY ALL
"""
