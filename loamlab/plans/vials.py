"""Match carbon analyzer vial results to registered samples and aggregate them per sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import zero_if_negligible
from loamlab.operators.aggregates import summarise
from loamlab.operators.columns import derive_columns
from loamlab.operators.joins import anti_join, inner_join, left_join
from loamlab.session import materialize, run_concurrently
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL

_MEASURES = ("npoc", "tn")


def match_vials_to_samples(
    vials: DataFrame, files: DataFrame, samples: DataFrame
) -> DataFrame:
    """Parse `unique_id` from each vial's label and set `reason` for vials excluded from sample results.

    If several exports share a path, only the latest one containing vials is used. `vials` is scanned three times.
    """
    labelled = derive_columns(
        vials,
        unique_id=r"try_cast(regexp_substr(trim(sample_label), r'\A[0-9]+\z') AS bigint)",
    )

    def find_superseded_files() -> DataFrame:
        non_empty = inner_join(
            vials.select("file_id").distinct(), files, ["file_id"], match_nulls=False
        )
        latest = summarise(non_empty, ["file_path"], file_id="max(file_id)")
        return materialize(
            anti_join(non_empty, latest, ["file_id"]).selectExpr(
                "file_id", "true AS _is_replaced"
            )
        )

    def find_unregistered_ids() -> DataFrame:
        unregistered = anti_join(
            labelled.select(SAMPLE_ID).distinct(), samples, SAMPLE_ID, match_nulls=False
        )
        return materialize(unregistered.withColumn("_is_stray", F.lit(True)))

    # Both lookups are usually small enough to broadcast, which avoids shuffling the vials.
    lookups = run_concurrently(
        vials.sparkSession,
        {"file_id": find_superseded_files, "unique_id": find_unregistered_ids},
    )
    for join_key, lookup in lookups.items():
        labelled = left_join(labelled, lookup, [join_key], match_nulls=False)
    reason = """CASE WHEN _is_replaced THEN 'export was sent again'
                     WHEN run_type IS DISTINCT FROM 'Unknown' THEN 'no sample run'
                     WHEN unique_id IS NULL THEN 'label is no sample id'
                     WHEN _is_stray THEN 'unregistered sample' END"""
    return derive_columns(labelled, reason=reason).drop("_is_replaced", "_is_stray")


def sample_results(vials: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the count, mean and standard error of carbon and nitrogen per sample, with its registered label."""
    aggregates = {"n_vials": "count(*)", "n_files": "count(DISTINCT file_id)"}
    for name in _MEASURES:
        std_error = f"try_divide(stddev_samp({name}), sqrt(count({name})))"
        aggregates |= {
            f"n_{name}": f"count({name})",
            f"mean_{name}": f"avg({name})",
            f"se_{name}": std_error,
        }
    aggregates["last_measured_at"] = "max(measured_at)"
    results = summarise(vials.where("reason IS NULL"), SAMPLE_ID, **aggregates)
    results = results.withColumns(
        {f"se_{name}": zero_if_negligible(f"se_{name}") for name in _MEASURES}
    )
    return inner_join(
        samples.select(*SAMPLE_ID, *SAMPLE_LABEL), results, SAMPLE_ID, match_nulls=False
    )
