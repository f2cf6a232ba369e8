"""DuckDB SQL equivalents of the `models` jobs that can be expressed in SQL."""

from loamlab.jobs.assays_sql import CORE_MOISTURE
from loamlab.sources.lab_sql import raw

NEAREST_SITE_DENSITY = f"""
WITH placed AS MATERIALIZED (
    SELECT unique_id, s.pedon_id, horizon, db, radians(latitude) AS lat, radians(longitude) AS lon
    FROM samples s
    LEFT JOIN (
        SELECT unique_id, avg(db) AS db FROM ({CORE_MOISTURE}) WHERE db > 0 GROUP BY ALL
    ) USING (unique_id)
    LEFT JOIN {raw("sites")} p ON p.pedon_id = s.pedon_id AND abs(latitude) <= 90 AND abs(longitude) <= 180
), offers AS (
    SELECT s.unique_id, d.unique_id AS donor_unique_id, d.db AS donor_db, 2 * 6371 * asin(sqrt(least(1,
        pow(sin((d.lat - s.lat) / 2), 2) + cos(s.lat) * cos(d.lat) * pow(sin((d.lon - s.lon) / 2), 2)
    ))) AS distance_km
    FROM placed s JOIN placed d ON d.horizon = s.horizon AND d.pedon_id <> s.pedon_id
    WHERE s.db IS NULL AND d.db IS NOT NULL AND s.lat IS NOT NULL AND d.lat IS NOT NULL AND distance_km <= 50
    QUALIFY row_number() OVER (PARTITION BY s.unique_id ORDER BY distance_km, d.unique_id) = 1
)
SELECT unique_id, donor_unique_id, distance_km, donor_db
FROM placed LEFT JOIN offers USING (unique_id) WHERE db IS NULL
"""
