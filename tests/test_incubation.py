import itertools

import pytest

from loamlab.jobs import incubation as jobs
from loamlab.jobs.incubation_sql import READING_STORE_MERGE
from loamlab.plans.incubation import Incubation, incubation_summary
from loamlab.sources.lab import Lab
from loamlab.sources.tables import SavedTable, partition_by_id_range, scan_table
from tests.helpers import (
    MG_PER_ML,
    assert_matches_sql,
    assert_same_rows,
    stop_at_commit,
    table,
    write_lab,
)

READINGS_BY_DAY = {
    "1.5": [1.0, 2.0, 3.0],
    "10": [3.0, 4.0, 5.0],
    "3": [2.0, -1.0, None],
}
# (day, mean cumulative CO2 across jars in mL, standard error of the mean)
EXPECTED_CURVE = [(1.5, 2, 3**-0.5), (3.0, 8 / 3, 1 / 3), (10.0, 20 / 3, 2 / 3)]


def jar(jar_id, **overrides):
    defaults = {
        "unique_id": 1,
        "pedon_id": 4,
        "horizon": "a",
        "soil_g": 10,
        "soil_c": 0.2,
    }
    return {"jar_id": jar_id, "batch_id": 1, "protocol": "g1", **defaults, **overrides}


TRIPLICATE_JARS = [jar(1), jar(2), jar(3)]


def make_readings(*entries):
    return [
        {
            "reading_id": reading_id,
            "jar_id": jar_id,
            "day_header": day,
            "co2_ml": ml,
            "batch_id": (*batch, 1)[0],
        }
        for reading_id, (jar_id, day, ml, *batch) in enumerate(entries)
    ]


def assert_matches_expected_curve(curves_df):
    expected = [
        (day, *[MG_PER_ML * value for value in (ml, se, ml / 10, ml / 0.2)])
        for day, ml, se in EXPECTED_CURVE
    ]
    assert_same_rows(
        curves_df.select("days", "emission", "se_emission", "min", "min_c"), expected
    )


def test_curve_matches_hand_calculated_values(spark, tmp_path):
    superseded = [(3, "3.0", 50.0)]
    readings = [
        (jar_id, day, ml)
        for day, volumes in READINGS_BY_DAY.items()
        for jar_id, ml in enumerate(volumes, 1)
    ]
    invalid = [(1, "recheck", 1.0), (None, "3", 1.0), (77, "3", 1.0), (77, None, 1.0)]
    lab_dir = write_lab(
        tmp_path / "lab",
        jars=TRIPLICATE_JARS,
        co2_readings=make_readings(*superseded, *readings, *invalid),
    )
    assert_matches_expected_curve(jobs.incubation_summary(spark, lab_dir, tmp_path))
    assert_same_rows(
        scan_table(spark, tmp_path / "unusable_readings").select("jar_id", "reason"),
        [
            (1, "no numeric day"),
            (None, "no jar"),
            (77, "unregistered jar"),
            (77, "no numeric day"),
        ],
    )


def test_curve_from_wide_format_sheet(spark, tmp_path):
    jars_df = Lab(spark, write_lab(tmp_path, jars=TRIPLICATE_JARS)).checked("jars")
    rows = zip((1, 2, 3), *READINGS_BY_DAY.values(), strict=True)
    wide_df = table(
        spark, "jar_id bigint, `1.5` double, `10` double, `3` double", *rows
    )
    assert_matches_expected_curve(
        incubation_summary(Incubation.from_wide_sheet(jars_df, wide_df))
    )


def test_protocol_rules(spark, tmp_path):
    jars = [
        jar(1, protocol="g4b", soil_c=0.5),
        jar(2, protocol="g4b"),
        jar(3, protocol="g4a", unique_id=2, horizon=None),
        jar(4, unique_id=3, horizon=None),
    ]
    readings = make_readings(
        (1, "1.5", 9),
        (1, "1.50", None),
        (2, "1.5", -1),
        (3, "16.899999999999999", 0),
        (4, "2", 0),
    )
    curves_df = jobs.incubation_summary(
        spark, write_lab(tmp_path, jars=jars, co2_readings=readings)
    )
    assert_same_rows(
        curves_df.select("unique_id", "pedon_id", "soil_c", "days", "se_min"),
        [(1, 4, 0.5, 1.5, None), (2, None, None, 16.89, None), (3, 4, 0.2, 2.0, None)],
    )


def test_rerunning_one_batch_replaces_only_its_rows(spark, tmp_path):
    jars = [jar(1), jar(2, batch_id=2)]
    initial_dir = write_lab(
        tmp_path / "a",
        jars=jars,
        co2_readings=make_readings((1, "1", 1.0), (2, "1", 1.0), (2, "2", 1.0)),
    )
    updated_dir = write_lab(
        tmp_path / "b",
        jars=jars,
        co2_readings=make_readings((1, "1", 5.0), (2, "1", 7.0)),
    )
    jobs.incubation_summary(spark, initial_dir, tmp_path)
    for _ in range(2):
        curves_df = jobs.incubation_summary(spark, updated_dir, tmp_path, batch_id=2)
        assert_same_rows(
            curves_df.select("batch_id", "emission"),
            [(1, MG_PER_ML), (2, 7 * MG_PER_ML)],
        )


@pytest.mark.parametrize(
    "order", list(itertools.permutations(["reading_id < 2", "reading_id >= 2"]))
)
def test_merge_readings_is_order_independent_and_idempotent(spark, tmp_path, order):
    cross_partition_updates = [
        (1, "3.0", None, batch_id) for batch_id in range(1000, 5000, 1000)
    ]
    lab_dir = write_lab(
        tmp_path / "lab",
        co2_readings=make_readings(
            (1, "3", 1.0), (2, "3", -2.0), *cross_partition_updates
        ),
    )
    readings_df = Lab(spark, lab_dir).checked("co2_readings")
    store = SavedTable(
        spark, tmp_path / "store", partition_by_id_range(readings_df, "batch_id")
    )
    for predicate in (*order, order[0]):
        jobs.merge_readings(store, readings_df.where(predicate))
    assert_same_rows(store.read(), [(1, 3.0, 5, 4000, None), (2, 3.0, 1, 1, -2.0)])


def test_interrupted_merge_recovers_on_next_run(spark, small_data_dir, tmp_path):
    with stop_at_commit("reading_store", 2):
        jobs.reading_store_merge(spark, small_data_dir, tmp_path)
    assert_matches_sql(
        jobs.reading_store_merge(spark, small_data_dir, tmp_path),
        READING_STORE_MERGE,
        small_data_dir,
    )
