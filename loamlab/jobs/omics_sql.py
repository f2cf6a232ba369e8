"""DuckDB SQL equivalents of the `omics` jobs."""

from loamlab.jobs.incubation_sql import INCUBATION_SUMMARY
from loamlab.jobs.master_sql import HORIZON_MASTER, SAMPLE_MASTER, label_join_condition
from loamlab.sources.lab_sql import raw

SEQUENCING_RUNS = f"""
SELECT entry_id, seq_id, pedon_text, horizon, try_cast(trim(pedon_text, ' ') AS DECIMAL(38, 15)) AS number,
       CASE WHEN regexp_full_match(pedon_text, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
             AND number = trunc(number) THEN number END AS pedon_id
FROM {raw("dna", "a c")}
"""

OMICS_LINK = f"""
SELECT seq_id, m.* FROM ({SAMPLE_MASTER}) m LEFT JOIN ({SEQUENCING_RUNS}) d ON {label_join_condition("d", "m")}
"""

HORIZON_OMICS_EXPORT = f"""
SELECT seq_id, m.* FROM ({HORIZON_MASTER}) m LEFT JOIN ({SEQUENCING_RUNS}) d ON {label_join_condition("d", "m")}
"""

OMICS_SUBSET = f"SELECT * FROM ({OMICS_LINK}) WHERE seq_id <> 'NA'"

_MEASUREMENTS = """
horizon_top_inches horizon_bottom_inches mean_gwc mean_hwc mean_vwc mean_db ph delta13c_bulk delta15n_bulk
soc tn relative_coarse_fraction relative_fine_fraction fine_coarse_ratio c_sand_pom c_silt_clay n_sand_pom
n_silt_clay delta15n_sand_pom delta15n_silt_clay delta13c_sand_pom delta13c_silt_clay ca mg na k cec
mean_fumc_wet mean_fumn_wet whc sand silt clay silt_clay doc dn mbc mbn ic hh_doc fe al fe_al mbc_c mbn_n
doc_c dn_n hh_doc_c
""".split()
_MASKED_COLUMNS = ", ".join(
    f"if(list_contains(marks, '{name}'), NULL, {name}) AS {name}"
    for name in _MEASUREMENTS
)

OMICS_MASKED_EXPORT = f"""
SELECT s.* REPLACE ({_MASKED_COLUMNS}) FROM ({OMICS_SUBSET}) s
LEFT JOIN (SELECT seq_id, flatten(list(missing_columns)) AS marks FROM {raw("mask")} GROUP BY ALL) mask
  ON mask.seq_id = s.seq_id
"""

INCUBATION_OMICS_LINK = f"""
SELECT seq_id, s.unique_id, s.pedon_id, s.horizon, ph, soc, mbc, batch_id, days, "min", se_min, min_c,
       se_min_c, "min" / nullif(days, 0) / nullif(mbc, 0) AS respiration_per_biomass
FROM ({OMICS_SUBSET}) s
LEFT JOIN (
    SELECT * FROM ({INCUBATION_SUMMARY})
    QUALIFY row_number() OVER (PARTITION BY unique_id ORDER BY batch_id DESC, days DESC) = 1
) i ON i.unique_id = s.unique_id
"""

_CLEANED_TEXT_COLUMNS = ", ".join(
    f"nullif(nullif(trim({name}, ' '), ''), 'NA') AS {name}"
    for name in (
        "horizon",
        "location_name",
        "horizon_old",
        "soil_family",
        "common_vegetation",
    )
)

SAMPLE_CSV_ROUND_TRIP = (
    f"SELECT * REPLACE ({_CLEANED_TEXT_COLUMNS}) FROM {raw('samples')}"
)
