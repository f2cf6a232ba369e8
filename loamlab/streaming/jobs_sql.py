"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from loamlab.jobs.assays_sql import COUNTED_MICROBIAL_BIOMASS
from loamlab.jobs.incubation_sql import ALL_JAR_RATES
from loamlab.sources.lab_sql import raw

STREAM_CUMULATIVE_EMISSION = f"""
SELECT jar_id, count(*) AS n_days, max(days) AS last_days, sum(coalesce(emission, 0)) AS cumu_emission,
       sum(coalesce(mineralization, 0)) AS cumu_mineralization,
       sum(coalesce(mineralizability, 0)) AS cumu_mineralizability
FROM ({ALL_JAR_RATES}) GROUP BY ALL
"""

STREAM_DAILY_READINGS = f"""
SELECT batch_id, measured_at::DATE AS measured_on, count(*) AS n_readings,
       count(*) FILTER (co2_ml IS NULL) AS n_missing, count(*) FILTER (co2_ml < 0) AS n_negative,
       count(*) FILTER (entered_at > measured_at + INTERVAL 48 HOUR) AS n_late,
       avg(CASE WHEN co2_ml < 0 THEN 0 ELSE co2_ml END) AS mean_co2_ml
FROM (SELECT DISTINCT ON (reading_id) * FROM {raw("co2_readings")}) WHERE measured_at IS NOT NULL GROUP BY ALL
"""

STREAM_MICROBIAL_BIOMASS = COUNTED_MICROBIAL_BIOMASS

STREAM_ORGANIC_CARBON = f"""
SELECT t.unique_id, t.pedon_id, t.horizon, t.rep, i.unique_id IS NOT NULL AS has_carbonate, ph,
       percent_c - 0.1 * greatest(mg_ic_g_soil, 0) AS soc, percent_n AS tn
FROM {raw("bulk_cn", "a c e")} t
LEFT JOIN {raw("ph_carbonate", "a c o")} i
  ON i.unique_id = t.unique_id AND i.pedon_id = t.pedon_id
 AND i.horizon IS NOT DISTINCT FROM t.horizon AND i.rep IS NOT DISTINCT FROM t.rep
"""
