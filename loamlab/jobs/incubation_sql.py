"""DuckDB SQL equivalents of the `incubation` jobs."""

from loamlab.sources.lab_sql import raw

VALID_READINGS = f"""
SELECT *, CASE try_cast(day_header AS DOUBLE) WHEN 16.9 THEN 16.89
               ELSE try_cast(day_header AS DOUBLE) END AS days
FROM {raw("co2_readings")}
WHERE jar_id IS NOT NULL AND regexp_full_match(trim(day_header, ' '), '[0-9]+([.][0-9]+)?')
"""

READING_STORE_MERGE = f"""
SELECT jar_id, days, reading_id, batch_id, co2_ml FROM ({VALID_READINGS})
QUALIFY row_number() OVER (PARTITION BY jar_id, days ORDER BY reading_id DESC) = 1
"""

ALL_JAR_RATES = f"""
SELECT j.jar_id, days, j.batch_id, unique_id, protocol, r.co2_ml,
       r.co2_ml / (295.15::DOUBLE * 0.08205) * 12.01 AS emission,
       emission / nullif(soil_g, 0) AS mineralization,
       mineralization / nullif(soil_c / nullif(soil_g, 0), 0) AS mineralizability
FROM (SELECT * REPLACE (CASE WHEN co2_ml < 0 THEN 0 ELSE co2_ml END AS co2_ml) FROM ({READING_STORE_MERGE})) r
JOIN {raw("jars")} j ON j.jar_id = r.jar_id
"""

MINERALIZATION_RATES = f"""
SELECT * EXCLUDE (protocol) FROM ({ALL_JAR_RATES})
QUALIFY protocol <> 'g4b' OR bool_or(days = 1.5 AND co2_ml IS NOT NULL) OVER (PARTITION BY jar_id)
"""

CUMULATIVE_MINERALIZATION = f"""
SELECT jar_id, days, batch_id, unique_id, sum(coalesce(emission, 0)) OVER so_far AS cumu_emission,
       sum(coalesce(mineralization, 0)) OVER so_far AS cumu_mineralization,
       sum(coalesce(mineralizability, 0)) OVER so_far AS cumu_mineralizability
FROM ({MINERALIZATION_RATES}) WINDOW so_far AS (PARTITION BY jar_id ORDER BY days)
"""


def _sd_se_sql(measure: str, se_alias: str) -> str:
    stddev = f"stddev_samp(cumu_{measure})"
    thresholded_stddev = f"CASE WHEN {stddev} < 1e-12 THEN 0 ELSE {stddev} END"
    return f"{thresholded_stddev} AS sd_cumu_{measure}, {thresholded_stddev} / sqrt(3) AS {se_alias}"


INCUBATION_SUMMARY = f"""
WITH means AS (
    SELECT batch_id, unique_id, days, avg(cumu_emission) AS emission, avg(cumu_mineralization) AS "min",
           avg(cumu_mineralizability) AS min_c, {_sd_se_sql("emission", "se_emission")},
           {_sd_se_sql("mineralization", "se_min")}, {_sd_se_sql("mineralizability", "se_min_c")}
    FROM ({CUMULATIVE_MINERALIZATION}) GROUP BY ALL
), first_jars AS (
    SELECT * FROM {raw("jars")} QUALIFY jar_id = min(jar_id) OVER (PARTITION BY batch_id, unique_id)
)
SELECT m.batch_id, m.unique_id, pedon_id, horizon, soil_c, m.* EXCLUDE (batch_id, unique_id)
FROM means m
LEFT JOIN (SELECT * FROM first_jars WHERE horizon IS NOT NULL OR protocol NOT IN ('g4a', 'g4b')) j
  ON j.batch_id = m.batch_id AND j.unique_id IS NOT DISTINCT FROM m.unique_id
"""

INCUBATION_ERROR_BARS = f"""
SELECT batch_id, unique_id, measure, days,
       row_number() OVER (PARTITION BY batch_id, unique_id, measure ORDER BY days) AS point_no,
       y, CASE WHEN abs(y - se) < 1e-12 THEN 0 ELSE y - se END AS ymin, y + se AS ymax
FROM (
    SELECT batch_id, unique_id, days, unnest(['min', 'min_c']) AS measure,
           unnest(["min", min_c]) AS y, unnest([se_min, se_min_c]) AS se
    FROM ({INCUBATION_SUMMARY})
)
"""

_COMMON_DAY_INTERPOLATIONS = ", ".join(
    f"""max(before_{measure} + ("{measure}" - before_{measure}) * ({day} - since) / (days - since))
        FILTER (since < {day} AND {day} <= days) AS {measure}_day_{day}"""
    for measure in ("min", "min_c")
    for day in (3, 7, 14, 28)
)

INCUBATION_COMMON_DAYS = f"""
SELECT batch_id, unique_id, count(*) AS n_points, max(days) AS last_days, {_COMMON_DAY_INTERPOLATIONS}
FROM (
    SELECT *, lag(days, 1, 0) OVER curve AS since, lag("min", 1, 0) OVER curve AS before_min,
           lag(min_c, 1, 0) OVER curve AS before_min_c
    FROM ({INCUBATION_SUMMARY}) WHERE unique_id IS NOT NULL
    WINDOW curve AS (PARTITION BY batch_id, unique_id ORDER BY days)
) GROUP BY ALL
"""

RESPIRATION_PEAK_RATES = f"""
WITH rates AS (
    SELECT jar_id, days, mineralization / (days - lag(days, 1, 0) OVER series) AS rate,
           sum(coalesce(emission, 0)) OVER series AS released
    FROM ({MINERALIZATION_RATES}) WHERE days > 0 WINDOW series AS (PARTITION BY jar_id ORDER BY days)
), ends AS (
    SELECT jar_id, count(rate) AS n_rates, max(rate) AS peak_rate, max(released) AS total_emission
    FROM rates GROUP BY ALL HAVING n_rates > 0
)
SELECT jar_id, n_rates, peak_rate, min(days) FILTER (peak_rate - rate <= 1e-12) AS peak_days, total_emission,
       min(days) FILTER (total_emission > 0 AND released >= total_emission / 2 - 1e-9) AS half_days
FROM rates JOIN ends USING (jar_id) GROUP BY ALL
"""
