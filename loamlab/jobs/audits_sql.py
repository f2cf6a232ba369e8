"""DuckDB SQL reference queries for the `audits` jobs."""

from loamlab.jobs import assays_sql as tidy
from loamlab.jobs.incubation_sql import VALID_READINGS
from loamlab.jobs.master_sql import HORIZON_MASTER, SAMPLE_MASTER, label_join_condition
from loamlab.jobs.omics_sql import SEQUENCING_RUNS
from loamlab.sources.lab_sql import raw

_ASSAYS = ("cores", "toc", "ph_carbonate", "bulk_cn", "fraction_weights", "hh_raw")
_ASSAY_KEYS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_name, unique_id, pedon_id, horizon FROM {name}"
    for name in _ASSAYS
)

HORIZON_LEVEL_AUDIT = f"""
WITH levels(sources, allowed) AS (VALUES
    (['samples'], ['a', 'b', 'c', 'e', 'o', 'litter']),
    (['cores', 'toc', 'cec', 'beaker', 'supplementary'], ['a', 'b', 'c', 'e', 'o']),
    (['ph_carbonate'], ['a', 'c', 'o']),
    (['bulk_cn', 'fraction_weights'], ['a', 'c', 'e']),
    (['dna', 'elements', 'particles'], ['a', 'c'])
), counted AS (
    SELECT source_name, horizon, count(*) AS n_rows FROM (
        SELECT source_name, horizon FROM ({_ASSAY_KEYS})
        UNION ALL SELECT 'samples', horizon FROM samples
        UNION ALL SELECT sheet, horizon FROM side_sheets
    ) GROUP BY ALL
)
SELECT source_name, horizon,
       CASE WHEN horizon IS NULL THEN 'missing' WHEN horizon IN allowed THEN 'valid' ELSE 'rejected' END
       AS status, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY source_name) AS row_share
FROM counted JOIN levels ON list_contains(sources, source_name)
"""

SAMPLE_KEY_CONFLICTS = f"""
SELECT *, count(*) AS n_rows FROM (
    SELECT r.*, CASE WHEN s.unique_id IS NULL THEN 'unregistered' WHEN r.pedon_id <> s.pedon_id THEN 'pedon'
                     WHEN r.horizon IS DISTINCT FROM s.horizon THEN 'horizon' END AS problem,
           s.pedon_id AS registered_pedon_id, s.horizon AS registered_horizon,
           coalesce(problem = 'horizon' AND r.horizon = s.horizon_old, false) AS uses_old_label
    FROM ({_ASSAY_KEYS}) r LEFT JOIN samples s ON s.unique_id = r.unique_id
) WHERE problem IS NOT NULL GROUP BY ALL
"""

SAMPLE_IDENTITY_GROUPS = f"""
WITH RECURSIVE pool AS MATERIALIZED (
    SELECT unique_id, pedon_id, horizon FROM ({_ASSAY_KEYS})
    UNION SELECT unique_id, pedon_id, horizon FROM samples
), links AS MATERIALIZED (
    SELECT DISTINCT a.unique_id AS here, b.unique_id AS there
    FROM pool a JOIN pool b USING (pedon_id, horizon)
), reach(unique_id, reached) AS (
    SELECT unique_id, unique_id FROM pool
    UNION SELECT unique_id, there FROM reach JOIN links ON here = reached
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT unique_id, min(reached) AS group_id FROM reach GROUP BY ALL)
"""


def _key_audit_sql(
    source_name: str, source_sql: str, join_key: str = "unique_id"
) -> str:
    return f"""
SELECT '{source_name}' AS source_name, coalesce(sum(r.n), 0)::BIGINT AS n_rows, count(r.n) AS n_keys,
       count(*) FILTER (r.n > 1) AS n_repeated_keys, count(*) FILTER (s.n IS NULL) AS n_orphan_keys,
       coalesce(max(r.n) FILTER (s.n > 0), 0) AS max_rows_per_key,
       coalesce(sum(s.n) FILTER (r.n IS NULL), 0)::BIGINT AS n_unmatched_samples,
       coalesce(sum(s.n) FILTER (r.n > 1), 0)::BIGINT AS n_multiplied_samples
FROM (SELECT {join_key} AS join_key, count(*) AS n FROM ({source_sql}) GROUP BY ALL) r
FULL JOIN (SELECT {join_key} AS join_key, count(*) AS n FROM {raw("samples", "a b c e o litter")} GROUP BY ALL) s
  ON r.join_key IS NOT DISTINCT FROM s.join_key
"""


JOIN_KEY_AUDIT = "UNION ALL".join(
    [
        _key_audit_sql("moisture_backfill", tidy.MOISTURE_BACKFILL),
        _key_audit_sql("carbonate_percent", tidy.CARBONATE_PERCENT),
        _key_audit_sql("organic_carbon", tidy.ORGANIC_CARBON),
        _key_audit_sql("hh_extraction", tidy.HH_EXTRACTION),
        _key_audit_sql("size_fractions", tidy.SIZE_FRACTIONS),
        _key_audit_sql("cec_table", tidy.CEC_TABLE),
        _key_audit_sql("texture_table", tidy.TEXTURE_TABLE),
        _key_audit_sql(
            "fraction_elements", tidy.FRACTION_ELEMENTS, "(pedon_id, horizon)"
        ),
        _key_audit_sql(
            "microbial_biomass", tidy.MICROBIAL_BIOMASS, "(pedon_id, horizon)"
        ),
        _key_audit_sql("saturation", raw("saturation"), "(pedon_id, horizon)"),
    ]
)

ASSAY_COVERAGE = f"""
WITH done AS (
    SELECT unique_id, source_name AS assay FROM ({_ASSAY_KEYS})
    UNION SELECT unique_id, 'jars' FROM jars
    UNION SELECT s.unique_id, sheet FROM samples s JOIN side_sheets USING (pedon_id, horizon)
          WHERE sheet IN ('cec', 'elements', 'particles', 'saturation')
), wanted AS (
    SELECT unique_id, pedon_id, horizon,
           unnest({[*_ASSAYS, "jars", "cec", "elements", "particles", "saturation"]}) AS assay
    FROM samples
)
SELECT w.unique_id, pedon_id, horizon, count(d.assay)::INTEGER AS n_assays,
       coalesce(string_agg(w.assay, ',' ORDER BY w.assay) FILTER (d.assay IS NULL), '') AS missing_assays
FROM wanted w LEFT JOIN done d ON d.unique_id = w.unique_id AND d.assay = w.assay GROUP BY ALL
"""

# DuckDB computes Levenshtein distance on bytes, so first map each pair's characters to single bytes.
LOCATION_SPELLING_VARIANTS = """
WITH variants AS (
    SELECT pedon_id, p.location_name AS spelling, s.location_name AS site_name, count(*) AS n_rows
    FROM (
        SELECT pedon_id, location_name FROM samples UNION ALL SELECT pedon_id, location_name FROM cores
        UNION ALL SELECT pedon_id, location_name FROM side_sheets
    ) p JOIN sites s USING (pedon_id) WHERE p.location_name <> s.location_name GROUP BY ALL
), coded AS (
    SELECT *, array_to_string(list_distinct(string_split(spelling || site_name, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM variants
)
SELECT pedon_id, spelling, site_name, n_rows,
       levenshtein(translate(spelling, alphabet, bytes), translate(site_name, alphabet, bytes))::INTEGER
       AS edit_distance,
       replace(lower(spelling), ' ', '') = replace(lower(site_name), ' ', '') AS only_case_or_spaces
FROM coded
"""


def _property_means_sql(master_sql: str, output_col: str) -> str:
    return f"""
SELECT unique_id, property, avg(v) AS {output_col} FROM ({master_sql}) UNPIVOT INCLUDE NULLS (
    v FOR property IN (mean_gwc, mean_hwc, ph, soc, hh_doc, relative_fine_fraction, cec, clay)
) GROUP BY ALL
"""


MASTER_VARIANT_DIFF = f"""
SELECT * FROM ({_property_means_sql(SAMPLE_MASTER, "id_keyed_value")})
JOIN ({_property_means_sql(HORIZON_MASTER, "horizon_keyed_value")}) USING (unique_id, property)
WHERE (id_keyed_value IS NULL) <> (horizon_keyed_value IS NULL)
   OR abs(id_keyed_value - horizon_keyed_value) > 1e-9
"""

UNLINKED_SEQUENCING_RUNS = f"""
SELECT entry_id, seq_id, pedon_text, horizon,
       if(pedon_id IS NULL, 'unreadable site', if(horizon IS NULL, 'unknown horizon', 'no such sample')) AS reason
FROM ({SEQUENCING_RUNS}) d ANTI JOIN ({SAMPLE_MASTER}) m ON {label_join_condition("d", "m")} WHERE seq_id <> 'NA'
"""

LAB_BALANCE_CHECKS = f"""
SELECT * EXCLUDE (allowance) FROM (
    SELECT 'recovery' AS check_name, unique_id, NULL AS entry_id, pedon_id, horizon,
           (sand_and_pom_and_pan_weight_g - sand_pom_pan_weight_g + pan_and_sc1_weight_g - pan_sc1_weight_g
            + coalesce(pan_and_sc2_weight_g, 0) - coalesce(pan_sc2_weight_g, 0))
           / nullif(soil_weight_g, 0) * 100 AS observed, 100 AS expected, 5 AS allowance
    FROM {raw("fraction_weights")}
    UNION ALL SELECT 'cation_sum', NULL, entry_id, pedon_id, horizon, cation_sum, ca + mg + na + k, 0.2
              FROM {raw("cec")}
    UNION ALL SELECT 'texture_sum', NULL, entry_id, pedon_id, horizon, sand + silt + clay, 100, 0.5
              FROM {raw("particles")}
    UNION ALL SELECT 'silt_clay', NULL, entry_id, pedon_id, horizon, silt_clay, silt + clay, 0.1
              FROM {raw("particles")}
) WHERE abs(observed - expected) > allowance + 1e-9
"""

CORE_REPLICATE_OUTLIERS = f"""
SELECT unique_id, rep, gwc, median(gwc) OVER replicates AS median_gwc, count(*) OVER replicates AS n_values
FROM ({tidy.CORE_MOISTURE}) WHERE gwc IS NOT NULL WINDOW replicates AS (PARTITION BY unique_id)
QUALIFY n_values >= 3 AND abs(gwc - median_gwc) > 0.05 AND abs(gwc - median_gwc) > abs(median_gwc) / 2
"""

CONTROL_SOIL_DRIFT = f"""
SELECT *, avg(day_mean) OVER baseline AS baseline_mean, stddev_samp(day_mean) OVER baseline AS baseline_sd,
       CASE WHEN baseline_sd >= 1e-12 THEN (day_mean - baseline_mean) / baseline_sd END AS z,
       coalesce(abs(z) > 3, false) AS out_of_control
FROM (
    SELECT unique_id, measured_at::DATE AS measured_on, count(*) AS n_values, avg(doc) AS day_mean
    FROM ({tidy.EXTRACT_CONTENTS}) WHERE measured_at IS NOT NULL AND doc IS NOT NULL GROUP BY ALL
)
WINDOW baseline AS (PARTITION BY unique_id ORDER BY measured_on ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 20
"""

INCUBATION_BATCH_AUDIT = f"""
WITH cells AS (
    SELECT jar_id, days, first(co2_ml ORDER BY reading_id DESC) AS v, count(DISTINCT reading_id) AS entries
    FROM ({VALID_READINGS}) GROUP BY ALL
)
SELECT batch_id, count(DISTINCT jar_id) AS n_jars,
       count(DISTINCT jar_id) FILTER (unique_id IS NULL) AS n_blank_jars,
       count(DISTINCT unique_id) AS n_samples,
       count(DISTINCT unique_id) FILTER (replicates <> 3) AS n_not_triplicate, count(days) AS n_cells,
       count(days) FILTER (v IS NULL) AS n_missing_cells, count(*) FILTER (v < 0) AS n_negative_cells,
       count(*) FILTER (entries > 1) AS n_corrected_cells, count(*) FILTER (days IS NULL) AS n_unread_jars
FROM (SELECT *, count(*) OVER (PARTITION BY batch_id, unique_id) AS replicates FROM jars)
LEFT JOIN cells USING (jar_id) GROUP BY ALL
"""
