"""DuckDB SQL reference queries for the `assays` jobs."""

from loamlab.sources.lab_sql import raw

CORE_MOISTURE = f"""
SELECT unique_id, pedon_id, horizon, location_name, rep,
       bag_wet_soil - bag_weight AS wet_weight,
       tin_ovendry_weight - tin_weight AS ovendry_weight,
       (wet_weight - ovendry_weight) / nullif(ovendry_weight, 0) AS gwc,
       ovendry_weight / 79.52156404 AS db,
       gwc * db AS vwc,
       (tin_airdry_weight - tin_ovendry_weight) / nullif(ovendry_weight, 0) AS hwc
FROM {raw("cores", "a b c e o")}
"""

MOISTURE_SUMMARY = f"""
SELECT unique_id, pedon_id, horizon, location_name,
       avg(gwc) AS mean_gwc, avg(hwc) AS mean_hwc, avg(vwc) AS mean_vwc, avg(db) AS mean_db
FROM ({CORE_MOISTURE}) GROUP BY ALL
"""

SUPPLEMENTARY_MOISTURE = f"""
SELECT pedon_id, horizon, location_name,
       avg((soil_weight_wet - soil_ovendry_weight) / nullif(soil_ovendry_weight, 0)) AS mean_gwc,
       avg((soil_airdry_weight - soil_ovendry_weight) / nullif(soil_ovendry_weight, 0)) AS mean_hwc
FROM {raw("supplementary", "a b c e o")} GROUP BY ALL
"""

BEAKER_MOISTURE = f"""
SELECT entry_id, unique_id, beaker_airdry_g - beaker_oven_dry_g AS hygroscopic_moisture_g,
       round(hygroscopic_moisture_g / nullif(beaker_oven_dry_g - beaker_weight_g, 0), 4) AS mean_hwc
FROM {raw("beaker")}
"""

MOISTURE_BACKFILL = f"""
SELECT m.* REPLACE (coalesce(m.mean_gwc, s.mean_gwc) AS mean_gwc,
                    coalesce(m.mean_hwc, b.mean_hwc, s.mean_hwc) AS mean_hwc)
FROM ({MOISTURE_SUMMARY}) m
LEFT JOIN ({BEAKER_MOISTURE}) b ON b.unique_id = m.unique_id
LEFT JOIN ({SUPPLEMENTARY_MOISTURE}) s ON s.pedon_id = m.pedon_id AND s.horizon IS NOT DISTINCT FROM m.horizon
"""

MISSING_MOISTURE_WORKLIST = f"""
SELECT unique_id, pedon_id, horizon, location_name, count(*) AS n_cores,
       count(*) FILTER (gwc IS NULL) AS n_without_gwc, count(*) FILTER (hwc IS NULL) AS n_without_hwc,
       bool_and(gwc IS NULL) AS needs_gwc, bool_and(hwc IS NULL) AS needs_hwc
FROM ({CORE_MOISTURE}) GROUP BY ALL HAVING needs_gwc OR needs_hwc
"""

CARBONATE_PERCENT = f"""
SELECT unique_id, pedon_id, horizon, mg_ic_g_soil,
       CASE WHEN mg_ic_g_soil < 0 THEN 0 ELSE mg_ic_g_soil END AS mg_ic_g_soil_zero, ph, rep,
       mg_ic_g_soil_zero / 1000 * (100.0869::DOUBLE / 12.0107) * 100 AS percent_carbonate
FROM {raw("ph_carbonate", "a c o")}
"""

ORGANIC_CARBON = f"""
SELECT t.unique_id, t.pedon_id, t.horizon, t.rep,
       delta13c_vs_vpdb AS delta13c_bulk, delta15n_vs_at_air_air AS delta15n_bulk, percent_c,
       coalesce(i.mg_ic_g_soil, 0) AS mg_ic_g_soil, coalesce(i.mg_ic_g_soil_zero, 0) AS mg_ic_g_soil_zero,
       ph, percent_carbonate, percent_c - coalesce(i.mg_ic_g_soil_zero, 0) * 0.1 AS soc, percent_n AS tn
FROM {raw("bulk_cn", "a c e")} t
LEFT JOIN ({CARBONATE_PERCENT}) i
  ON i.unique_id = t.unique_id AND i.pedon_id = t.pedon_id
 AND i.horizon IS NOT DISTINCT FROM t.horizon AND i.rep IS NOT DISTINCT FROM t.rep
"""

SIZE_FRACTIONS = f"""
SELECT unique_id, pedon_id, horizon, rep, soil_weight_g,
       pan_sc1_weight_g + coalesce(pan_sc2_weight_g, 0) AS total_sc_pan_g,
       pan_and_sc1_weight_g + coalesce(pan_and_sc2_weight_g, 0) AS total_sc_and_pan_g,
       sand_and_pom_and_pan_weight_g - sand_pom_pan_weight_g AS coarse_fraction_g,
       total_sc_and_pan_g - total_sc_pan_g AS fine_fraction_g,
       (coarse_fraction_g + fine_fraction_g) / nullif(soil_weight_g, 0) * 100 AS recovery_percent,
       coarse_fraction_g / nullif(soil_weight_g, 0) AS relative_coarse_fraction,
       fine_fraction_g / nullif(soil_weight_g, 0) AS relative_fine_fraction,
       relative_fine_fraction / nullif(relative_coarse_fraction, 0) AS fine_coarse_ratio
FROM {raw("fraction_weights", "a c e")}
"""

FRACTION_ELEMENTS = f"""
WITH latest AS (
    SELECT * REPLACE (CASE WHEN c < 0 THEN 0 ELSE c END AS c), fraction = 'sand_pom' AS coarse
    FROM {raw("elements", "a c")} WHERE fraction IN ('sand_pom', 'silt_clay')
    QUALIFY row_number() OVER (PARTITION BY pedon_id, horizon, fraction ORDER BY entry_id DESC) = 1
)
SELECT pedon_id, horizon,
       max(c) FILTER (coarse) AS c_sand_pom, max(c) FILTER (NOT coarse) AS c_silt_clay,
       max(n) FILTER (coarse) AS n_sand_pom, max(n) FILTER (NOT coarse) AS n_silt_clay,
       max(delta15n) FILTER (coarse) AS delta15n_sand_pom,
       max(delta15n) FILTER (NOT coarse) AS delta15n_silt_clay,
       max(delta13c) FILTER (coarse) AS delta13c_sand_pom,
       max(delta13c) FILTER (NOT coarse) AS delta13c_silt_clay
FROM latest GROUP BY ALL
"""

HH_EXTRACTION = f"""
SELECT * EXCLUDE (entered_at), npoc_ppm * toc_dilution AS hh_doc_ppm,
       hh_doc_ppm * 0.01 / nullif(soil_weight_g, 0) AS hh_doc_mg_g,
       fe_ppm * 10 * 0.01 / nullif(soil_weight_g, 0) AS fe_mg_g,
       al_ppm * 10 * 0.01 / nullif(soil_weight_g, 0) AS al_mg_g,
       fe_mg_g + al_mg_g AS fe_plus_al
FROM {raw("hh_raw")}
"""

EXTRACT_CONTENTS = f"""
SELECT unique_id, pedon_id, horizon, measured_at,
       npoc * 0.05 / nullif(unfum_weight, 0) AS doc, tn * 0.05 / nullif(unfum_weight, 0) AS dn,
       fum_npoc * 0.05 / nullif(fum_weight, 0) AS fumc, fum_tn * 0.05 / nullif(fum_weight, 0) AS fumn
FROM {raw("toc", "a b c e o")}
"""

COUNTED_MICROBIAL_BIOMASS = f"""
SELECT pedon_id, horizon, count(*) AS n_rows, avg(doc) AS mean_doc_wet, avg(dn) AS mean_dn_wet,
       avg(fumc) AS mean_fumc_wet, avg(fumn) AS mean_fumn_wet,
       avg(fumc) - avg(doc) AS mean_mbc_mg_g_wet, avg(fumn) - avg(dn) AS mean_mbn_mg_g_wet
FROM ({EXTRACT_CONTENTS}) GROUP BY ALL
"""

MICROBIAL_BIOMASS = f"SELECT * EXCLUDE (n_rows) FROM ({COUNTED_MICROBIAL_BIOMASS})"

MICROBIAL_BIOMASS_GROSS = f"""
SELECT unique_id, pedon_id, horizon,
       CASE WHEN bool_and(doc IS NOT NULL) THEN avg(doc) END AS mean_doc_wet,
       CASE WHEN bool_and(dn IS NOT NULL) THEN avg(dn) END AS mean_dn_wet,
       CASE WHEN bool_and(fumc IS NOT NULL) THEN avg(fumc) END AS mean_mbc_wet,
       CASE WHEN bool_and(fumn IS NOT NULL) THEN avg(fumn) END AS mean_mbn_wet
FROM ({EXTRACT_CONTENTS}) GROUP BY ALL
"""

EXTRACT_REPLICATE_ERRORS = f"""
SELECT unique_id, measure, count(*) AS n_rows, count(v) AS n_values, avg(v) AS mean_value,
       stddev_samp(v) AS sd, stddev_samp(v) / sqrt(count(v)) AS se,
       CASE WHEN count(v) = count(*) THEN stddev_samp(v) END AS sd_strict
FROM ({EXTRACT_CONTENTS}) UNPIVOT INCLUDE NULLS (v FOR measure IN (doc, dn, fumc, fumn)) GROUP BY ALL
"""

_CORE_KEYS = (
    f"(SELECT DISTINCT unique_id, pedon_id, horizon FROM {raw('cores', 'a b c e o')})"
)

CEC_TABLE = f"""
SELECT ids.unique_id, s.pedon_id, s.horizon, extractant, ca, mg, na, k, cation_sum AS cec
FROM {raw("cec", "a b c e o")} s
LEFT JOIN {_CORE_KEYS} ids ON ids.pedon_id = s.pedon_id AND ids.horizon IS NOT DISTINCT FROM s.horizon
"""

TEXTURE_TABLE = f"""
SELECT ids.unique_id, s.pedon_id, s.horizon, texture_class, sand, silt, clay, silt_clay
FROM {raw("particles", "a c")} s
LEFT JOIN {_CORE_KEYS} ids ON ids.pedon_id = s.pedon_id AND ids.horizon IS NOT DISTINCT FROM s.horizon
"""
