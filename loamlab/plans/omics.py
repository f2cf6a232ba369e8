"""Link soil properties to sequencing runs for the sequencing collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loamlab.functions.cleaning import quoted
from loamlab.operators.aggregates import last_per_key, summarise
from loamlab.operators.columns import (
    get_double_columns,
    drop_missing,
    filter_values,
    move_to_front,
    cast_to_numeric,
)
from loamlab.operators.joins import (
    anti_join,
    join_skewed_right,
    left_join,
    natural_left_join,
)
from loamlab.sources.lab import SAMPLE_ID, SAMPLE_LABEL


def omics_link(master: DataFrame, dna: DataFrame) -> DataFrame:
    """Join `seq_id` onto the master table as its first column. The sequencing sheet stores site ids as strings."""
    runs = drop_missing(_with_site_ids(dna), ["pedon_id"]).select(
        "seq_id", *SAMPLE_LABEL
    )
    return move_to_front(join_skewed_right(master, runs, SAMPLE_LABEL), "seq_id")


def omics_subset(linked: DataFrame) -> DataFrame:
    """Filter to sequenced samples. For unsequenced samples, `seq_id` is missing or the string `NA`."""
    return filter_values(linked, "seq_id", exclude=["NA"])


def unlinked_sequencing_runs(samples: DataFrame, dna: DataFrame) -> DataFrame:
    """Return sequencing runs with no match in `samples`, each with a `reason`. `omics_link` drops these runs."""
    runs = _with_site_ids(omics_subset(dna))
    unmatched_runs = anti_join(
        runs, samples.select(SAMPLE_LABEL).distinct(), SAMPLE_LABEL
    )
    reason = """CASE WHEN pedon_id IS NULL THEN 'unreadable site'
                     WHEN horizon IS NULL THEN 'unknown horizon'
                     ELSE 'no such sample' END"""
    return unmatched_runs.selectExpr(
        "entry_id", "seq_id", "pedon_text", "horizon", f"{reason} AS reason"
    )


def apply_missing_mask(subset: DataFrame, mask: DataFrame) -> DataFrame:
    """Set measurements to null where any mask row with the same `seq_id` lists them in `missing_columns`.

    Names that are not measurement columns are ignored, and derived columns are not recomputed.
    """
    value_cols = get_double_columns(subset)
    to_mask = filter_values(
        mask.select("seq_id", F.explode("missing_columns").alias("name")),
        "name",
        value_cols,
    )
    joined = left_join(
        subset,
        summarise(to_mask, ["seq_id"], _blank="collect_set(name)"),
        ["seq_id"],
        match_nulls=False,
    )
    masked_cols = {
        name: F.expr(f"IF(array_contains(_blank, '{name}'), NULL, {quoted(name)})")
        for name in value_cols
    }
    return joined.withColumns(masked_cols).drop("_blank")


def incubation_omics_link(subset: DataFrame, curves: DataFrame) -> DataFrame:
    """Join each sequenced sample's main properties to the final point of its latest incubation."""
    points = curves.select(
        *SAMPLE_ID, "batch_id", "days", "min", "se_min", "min_c", "se_min_c"
    )
    final_points = last_per_key(
        drop_missing(points, SAMPLE_ID), [*SAMPLE_ID, "batch_id"], ["days"]
    )
    properties = subset.select("seq_id", *SAMPLE_ID, *SAMPLE_LABEL, "ph", "soc", "mbc")
    linked = natural_left_join(
        properties, last_per_key(final_points, SAMPLE_ID, ["batch_id"])
    )
    return linked.withColumn(
        "respiration_per_biomass", F.expr("try_divide(try_divide(min, days), mbc)")
    )


def _with_site_ids(dna: DataFrame) -> DataFrame:
    return cast_to_numeric(
        dna.withColumn("pedon_id", F.col("pedon_text")), ["pedon_id"], whole=True
    )
