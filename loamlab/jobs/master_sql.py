"""DuckDB SQL equivalents of the `master` jobs."""

from loamlab.jobs import assays_sql as tidy
from loamlab.sources.lab_sql import raw


def label_join_condition(left: str, right: str) -> str:
    """Return the join condition on site and horizon, using null-safe equality for horizon."""
    return f"{left}.pedon_id = {right}.pedon_id AND {left}.horizon IS NOT DISTINCT FROM {right}.horizon"


def _normalise_assays_sql(
    assays_query: str, mbc: str = "mean_mbc_mg_g_wet", mbn: str = "mean_mbn_mg_g_wet"
) -> str:
    return f"""
SELECT *, mbc / nullif(soc / 100, 0) AS mbc_c, mbn / nullif(tn / 100, 0) AS mbn_n,
       doc / nullif(soc / 100, 0) AS doc_c, dn / nullif(tn / 100, 0) AS dn_n,
       hh_doc / nullif(soc / 100, 0) AS hh_doc_c
FROM (
    SELECT * REPLACE (soc * (mean_hwc + 1) AS soc, tn * (mean_hwc + 1) AS tn),
           mean_doc_wet * (mean_gwc + 1) AS doc, mean_dn_wet * (mean_gwc + 1) AS dn,
           {mbc} * (mean_gwc + 1) AS mbc, {mbn} * (mean_gwc + 1) AS mbn,
           percent_carbonate * (mean_hwc + 1) AS ic, hh_doc_mg_g * (mean_hwc + 1) AS hh_doc,
           fe_mg_g * (mean_hwc + 1) AS fe, al_mg_g * (mean_hwc + 1) AS al,
           fe_plus_al * (mean_hwc + 1) AS fe_al
    FROM ({assays_query})
)
"""


JOINED_ASSAYS = f"""
SELECT s.*, mean_gwc, mean_hwc, mean_vwc, mean_db, p.ph, p.percent_carbonate,
       delta13c_bulk, delta15n_bulk, soc, tn, hh_doc_mg_g, fe_mg_g, al_mg_g, fe_plus_al,
       relative_coarse_fraction, relative_fine_fraction, fine_coarse_ratio, e.* EXCLUDE (pedon_id, horizon),
       x.* EXCLUDE (unique_id, pedon_id, horizon), b.* EXCLUDE (pedon_id, horizon), w.saturated_water AS whc,
       t.* EXCLUDE (unique_id, pedon_id, horizon)
FROM {raw("samples", "a b c e o litter")} s
LEFT JOIN ({tidy.MOISTURE_BACKFILL}) m ON m.unique_id = s.unique_id
LEFT JOIN ({tidy.CARBONATE_PERCENT}) p ON p.unique_id = s.unique_id
LEFT JOIN ({tidy.ORGANIC_CARBON}) o ON o.unique_id = s.unique_id
LEFT JOIN ({tidy.HH_EXTRACTION}) h ON h.unique_id = s.unique_id
LEFT JOIN ({tidy.SIZE_FRACTIONS}) f ON f.unique_id = s.unique_id
LEFT JOIN ({tidy.FRACTION_ELEMENTS}) e ON {label_join_condition("e", "s")}
LEFT JOIN ({tidy.CEC_TABLE}) x ON x.unique_id = s.unique_id
LEFT JOIN ({tidy.MICROBIAL_BIOMASS}) b ON {label_join_condition("b", "s")}
LEFT JOIN {raw("saturation")} w ON {label_join_condition("w", "s")}
LEFT JOIN ({tidy.TEXTURE_TABLE}) t ON t.unique_id = s.unique_id
"""

SAMPLE_MASTER = f"""
SELECT * EXCLUDE (mean_doc_wet, mean_dn_wet, mean_mbc_mg_g_wet, mean_mbn_mg_g_wet, percent_carbonate,
                  hh_doc_mg_g, fe_mg_g, al_mg_g, fe_plus_al)
FROM ({_normalise_assays_sql(JOINED_ASSAYS)}) WHERE location_name <> 'Quillmere Gap' OR horizon <> 'c'
"""

HORIZON_MASTER = _normalise_assays_sql(f"""
WITH cored AS (
    SELECT pedon_id, horizon, avg(gwc) AS gwc, avg(hwc) AS hwc, avg(vwc) AS mean_vwc, avg(db) AS mean_db
    FROM ({tidy.CORE_MOISTURE}) GROUP BY pedon_id, horizon, location_name
), moisture AS (
    SELECT c.pedon_id, c.horizon, coalesce(gwc, l.mean_gwc) AS mean_gwc,
           coalesce(hwc, l.mean_hwc) AS mean_hwc, mean_vwc, mean_db
    FROM cored c LEFT JOIN ({tidy.SUPPLEMENTARY_MOISTURE}) l ON {label_join_condition("l", "c")}
), carbon AS (
    SELECT t.*, percent_c - coalesce(mg_ic_g_soil_zero, 0) * 0.1 AS soc, percent_n AS tn
    FROM {raw("bulk_cn", "a c e")} t
    LEFT JOIN ({tidy.CARBONATE_PERCENT}) i ON {label_join_condition("i", "t")} AND i.rep IS NOT DISTINCT FROM t.rep
)
SELECT s.pedon_id, s.horizon, s.* EXCLUDE (pedon_id, horizon), mean_gwc, mean_hwc, mean_vwc, mean_db,
       ph, percent_carbonate, delta13c_vs_vpdb, delta15n_vs_at_air_air, soc, tn,
       hh_doc_ppm, hh_doc_mg_g, fe_mg_g, al_mg_g, fe_plus_al,
       relative_coarse_fraction, relative_fine_fraction, fine_coarse_ratio,
       x.extractant, x.ca, x.mg, x.na, x.k, x.cation_sum AS cec, b.* EXCLUDE (pedon_id, horizon),
       w.saturated_water AS whc, t.texture_class, t.sand, t.silt, t.clay, t.silt_clay, cover_percent
FROM {raw("samples")} s
LEFT JOIN moisture m ON {label_join_condition("m", "s")}
LEFT JOIN ({tidy.CARBONATE_PERCENT}) p ON {label_join_condition("p", "s")}
LEFT JOIN carbon o ON {label_join_condition("o", "s")}
LEFT JOIN (
    SELECT * REPLACE (CASE WHEN horizon IN ('a', 'c', 'e') THEN horizon END AS horizon)
    FROM ({tidy.HH_EXTRACTION})
) h ON {label_join_condition("h", "s")}
LEFT JOIN ({tidy.SIZE_FRACTIONS}) f ON {label_join_condition("f", "s")}
LEFT JOIN {raw("cec", "a b c e o")} x ON {label_join_condition("x", "s")}
LEFT JOIN ({tidy.MICROBIAL_BIOMASS}) b ON {label_join_condition("b", "s")}
LEFT JOIN {raw("saturation")} w ON {label_join_condition("w", "s")}
LEFT JOIN {raw("particles", "a c")} t ON {label_join_condition("t", "s")}
LEFT JOIN {raw("sites")} site ON site.pedon_id = s.pedon_id
""")

SITE_ASSAYS = f"""
SELECT m.unique_id, m.pedon_id, m.horizon, s.* EXCLUDE (pedon_id, cover_percent),
       mean_gwc, mean_hwc, mean_vwc, mean_db, p.ph, p.percent_carbonate,
       delta13c_bulk AS delta13c_vs_vpdb, delta15n_bulk AS delta15n_vs_at_air_air, soc, tn,
       hh_doc_mg_g, fe_mg_g, al_mg_g, fe_plus_al,
       relative_coarse_fraction, relative_fine_fraction, fine_coarse_ratio, ca, mg, na, k, cec,
       b.* EXCLUDE (unique_id, pedon_id, horizon), t.* EXCLUDE (unique_id, pedon_id, horizon)
FROM {raw("sites")} s
JOIN ({tidy.MOISTURE_SUMMARY}) m ON m.pedon_id = s.pedon_id AND m.horizon IN ('a', 'c')
LEFT JOIN ({tidy.CARBONATE_PERCENT}) p ON p.unique_id = m.unique_id
LEFT JOIN ({tidy.ORGANIC_CARBON}) o ON o.unique_id = m.unique_id
LEFT JOIN ({tidy.HH_EXTRACTION}) h ON h.unique_id = m.unique_id
LEFT JOIN ({tidy.SIZE_FRACTIONS}) f ON f.unique_id = m.unique_id
LEFT JOIN ({tidy.CEC_TABLE}) x ON x.unique_id = m.unique_id
LEFT JOIN ({tidy.MICROBIAL_BIOMASS_GROSS}) b ON b.unique_id = m.unique_id AND {label_join_condition("b", "m")}
LEFT JOIN ({tidy.TEXTURE_TABLE}) t ON t.unique_id = m.unique_id
"""

SITE_ANALYSIS_TABLE = _normalise_assays_sql(
    SITE_ASSAYS, mbc="mean_mbc_wet", mbn="mean_mbn_wet"
)

MASTER_LONG_FORM = f"""
SELECT unique_id, pedon_id, horizon, property, property_value
FROM ({SAMPLE_MASTER}) UNPIVOT INCLUDE NULLS (property_value FOR property IN (COLUMNS(* EXCLUDE (
    unique_id, pedon_id, horizon, location_name, horizon_old, date_sampled, soil_family, common_vegetation,
    extractant, texture_class
))))
"""

MASTER_COLUMN_PROFILE = f"""
SELECT horizon, property, count(*) AS n_rows, count(*) FILTER (property_value IS NULL) AS n_missing,
       min(property_value) AS min_value, max(property_value) AS max_value,
       avg(property_value) AS mean_value, stddev_samp(property_value) AS sd
FROM ({MASTER_LONG_FORM}) GROUP BY ALL
"""

FRACTION_CARBON_BUDGET = f"""
SELECT unique_id, pedon_id, horizon,
       c_sand_pom * relative_coarse_fraction * 10 AS coarse_c_mg_g,
       c_silt_clay * relative_fine_fraction * 10 AS fine_c_mg_g,
       fine_c_mg_g / nullif(coarse_c_mg_g + fine_c_mg_g, 0) AS fine_c_share,
       (coarse_c_mg_g + fine_c_mg_g) / nullif(soc * 10, 0) * 100 AS c_recovery_percent
FROM ({JOINED_ASSAYS}) WHERE coarse_c_mg_g IS NOT NULL AND fine_c_mg_g IS NOT NULL
"""

FRACTION_ISOTOPE_BALANCE = f"""
SELECT unique_id, pedon_id, horizon, isotope, bulk, fine - coarse AS fine_enrichment,
       coarse + fine_enrichment * in_fine / nullif(in_coarse + in_fine, 0) AS mixed, mixed - bulk AS imbalance
FROM (
    SELECT unique_id, pedon_id, horizon, unnest(['delta13c', 'delta15n']) AS isotope,
           unnest([delta13c_bulk, delta15n_bulk]) AS bulk,
           unnest([delta13c_sand_pom, delta15n_sand_pom]) AS coarse,
           unnest([delta13c_silt_clay, delta15n_silt_clay]) AS fine,
           unnest([c_sand_pom, n_sand_pom]) * relative_coarse_fraction AS in_coarse,
           unnest([c_silt_clay, n_silt_clay]) * relative_fine_fraction AS in_fine
    FROM (
        SELECT unique_id, pedon_id, horizon, avg(COLUMNS('^(delta|relative_|[cn]_s)'))
        FROM ({JOINED_ASSAYS}) GROUP BY ALL
    )
) WHERE fine_enrichment IS NOT NULL
"""

# After the final load, the incrementally refreshed table matches a full rebuild of the master table.
SAMPLE_MASTER_REFRESH = SAMPLE_MASTER
