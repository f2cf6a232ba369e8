import csv
import gzip
from datetime import date

import pytest

from loamlab.jobs import assays_sql, master, master_sql, omics
from loamlab.sources.csv_tables import scan_csv, write_csv
from loamlab.sources.lab import Lab
from loamlab.sources.schemas import TABLES
from loamlab.sources.tables import scan_table
from tests.helpers import (
    CORE,
    SAMPLE,
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    write_lab,
)
from tests.workbook_builder import build_workbook


def sample(number, **columns):
    return {"unique_id": number, "pedon_id": number, "horizon": "a", **columns}


def read_export(export_dir):
    rows = []
    for path in max(export_dir.glob("export-*")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_properties_are_corrected_exactly_once(spark, tmp_path):
    lab_dir = write_lab(
        tmp_path / "lab",
        samples=[SAMPLE],
        cores=[CORE],
        bulk_cn=[SAMPLE | {"percent_c": 2, "percent_n": 0}],
        toc=[
            SAMPLE
            | {
                "unfum_weight": 10,
                "fum_weight": 10,
                "npoc": 15,
                "fum_npoc": 50,
                "tn": 1,
                "fum_tn": 2,
            }
        ],
    )
    for _ in range(2):
        master_df = master.sample_master(spark, lab_dir, tmp_path)
        assert_same_rows(
            master_df.select("soc", "mbc", "mbc_c", "mbn_n"),
            [(2.04, 0.21, 0.21 / 0.0204, None)],
        )


def test_tidy_tables_are_written_alongside_master(spark, small_data_dir, tmp_path):
    master.sample_master(spark, small_data_dir, tmp_path)
    tidy_paths = [path for path in tmp_path.iterdir() if path.name != "sample_master"]
    assert len(tidy_paths) == 9
    for path in tidy_paths:
        assert_matches_sql(
            scan_table(spark, path),
            getattr(assays_sql, path.name.upper()),
            small_data_dir,
        )


def test_drops_samples_when_exclusion_predicate_is_true_or_null(spark, tmp_path):
    labels = [
        ("Fen", "b"),
        (None, "b"),
        ("Fen", None),
        ("Fen", "b1"),
        ("Fen", "a"),
        ("Tor", None),
        (None, "c"),
    ]
    samples = [
        sample(i, location_name=location, horizon=horizon)
        for i, (location, horizon) in enumerate(labels)
    ]
    df = master.sample_master(
        spark,
        write_lab(tmp_path, samples=samples),
        excluded_place="Fen",
        excluded_horizon="b",
    )
    assert_same_rows(df.select("unique_id"), [(4,), (5,), (6,)])


def test_salted_join_preserves_all_rows_for_skewed_keys(spark, tmp_path, tiny_crowds):
    lab_dir = write_lab(
        tmp_path,
        samples=[sample(number) for number in range(1, 5)],
        bulk_cn=[sample(1, percent_c=run) for run in range(30)]
        + [sample(2, percent_c=1)],
        side_sheets=[
            sample(3, sheet="saturation", saturated_water=run) for run in range(20)
        ],
    )
    joined_df = master.joined_assays(spark, lab_dir)
    assert (
        "_salt" in get_query_plan(joined_df)
        and get_query_plan(joined_df).count("samples.parquet") == 1
    )
    assert_matches_sql(joined_df, master_sql.JOINED_ASSAYS, lab_dir)


def test_masked_export(spark, tmp_path):
    runs = [("S1", " 001 "), ("S2", "1.0"), ("NA", "2"), ("na", "3"), ("S4", "4.5")]
    masks = [
        ("S1", ["ph", None]),
        ("S1", ["ph", "horizon"]),
        ("S2", ["PH"]),
        ("na", None),
        (None, ["ph"]),
    ]
    lab_dir = write_lab(
        tmp_path / "lab",
        samples=[sample(number) for number in range(1, 5)],
        ph_carbonate=[sample(number, ph=7) for number in range(1, 5)],
        side_sheets=[
            {"sheet": "dna", "seq_id": seq_id, "pedon_text": text, "horizon": "a"}
            for seq_id, text in runs
        ]
        + [
            {"sheet": "mask", "seq_id": seq_id, "missing_columns": columns}
            for seq_id, columns in masks
        ],
    )
    omics.omics_subset(spark, lab_dir, tmp_path)
    assert [
        scan_table(spark, tmp_path / name).count()
        for name in ("sample_master", "omics_link")
    ] == [4, 5]
    masked_df = omics.omics_masked_export(spark, lab_dir, tmp_path).select(
        "seq_id", "horizon", "ph"
    )
    assert_same_rows(masked_df, [("S1", "a", None), ("S2", "a", 7.0), ("na", "a", 7.0)])
    assert (
        sorted(row["ph"] for row in read_export(tmp_path / "omics_subset_csv"))
        == ["7.0"] * 3
    )
    assert sorted(row["ph"] for row in read_export(tmp_path / "omics_masked_csv")) == [
        "7.0",
        "7.0",
        "NA",
    ]


def test_free_text_round_trips_through_csv(spark, tmp_path):
    # Synthetic edge cases for the CSV parser.
    preserved = [
        "a\r\nb",
        "a\nb",
        "\r",
        "\tq\t",
        '"',
        '""',
        '\\"',
        "a\\",
        ",",
        "#",
        "é😀",
        '\0"',
        "NaN",
        "x" * 30_000,
    ]
    expected_by_input = {text: text for text in preserved} | {
        " pad ": "pad",
        "": None,
        " NA": None,
        None: None,
    }
    columns = {
        "horizon_top_inches": 0.1 + 0.2,
        "horizon_bottom_inches": float("inf"),
        "date_sampled": date(2021, 2, 3),
    }
    samples = [
        sample(2**62 + i, common_vegetation=text, **columns)
        for i, text in enumerate(expected_by_input)
    ]
    round_trip_df = omics.sample_csv_round_trip(
        spark, write_lab(tmp_path, samples=samples)
    )
    assert sorted(
        collect_rows(round_trip_df.select("unique_id", "common_vegetation", *columns))
    ) == [
        (2**62 + i, text, 0.1 + 0.2, None, date(2021, 2, 3))
        for i, text in enumerate(expected_by_input.values())
    ]


@pytest.mark.parametrize("name", ["toc", "side_sheets"])
def test_all_data_types_round_trip_through_csv(spark, small_data_dir, tmp_path, name):
    source_df = Lab(spark, small_data_dir).as_written(name)
    non_string_cols = [
        column for column, data_type in TABLES[name].items() if data_type != "string"
    ]
    round_trip_df = scan_csv(spark, write_csv(source_df, tmp_path), TABLES[name])
    assert round_trip_df.dtypes == source_df.dtypes
    assert_same_rows(
        round_trip_df.select(non_string_cols),
        source_df.select(non_string_cols),
        tolerance=0,
    )


def test_csv_types_are_inferred_and_levels_validated(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        ',weight ,horizon,note\r\n1,1.2E+00, a ,"x, y"\r\n2,NaN,b1,3\r\n3,NA,,\r\n'
    )
    df = scan_csv(spark, str(tmp_path / "t.csv"), levels={"horizon": ["a"]})
    assert df.dtypes[1:] == [
        ("weight", "double"),
        ("horizon", "string"),
        ("note", "string"),
    ]
    assert_same_rows(
        df, [(1.0, 1.2, "a", "x, y"), (2.0, None, None, "3"), (3.0, None, None, None)]
    )


def test_each_csv_in_a_directory_is_parsed_with_its_own_header(spark, tmp_path):
    results = [sample(number, ph=6.2, mg_ic_g_soil=0.3) for number in range(1, 6)]
    tables = {
        "samples": [sample(number) for number in range(1, 6)],
        "ph_carbonate": results,
    }
    expected_df = master.joined_assays(spark, write_lab(tmp_path / "parquet", **tables))

    csv_files = {
        "a.csv": ",unique_ID,pedon_ID,horizon,pH,mg_IC_g_soil\n0,1,1,a,6.2,0.3\n",
        "b [copy] 100%.csv": "\n,unique_ID,pedon_ID,horizon,mg_IC_g_soil,pH\n0,2,2,a,0.3,6.2\n",
        "c.csv": '"two\nlines",ph,MG_IC_G_SOIL,unique_id\nx,6.2,0.3,3\n',
        "d.csv": '"two\nlines",MG_IC_G_SOIL,ph,unique_id\nx,0.3,6.2,4\n',
        "empty.csv": "",
    }
    (csv_dir := tmp_path / "ph_carbonate.csv").mkdir()
    for name, text in csv_files.items():
        (csv_dir / name).write_text(text)
    (csv_dir / "e.csv.gz").write_bytes(
        gzip.compress(b"mg_IC_g_soil,unique_ID,pH\n0.3,5,6.2\n")
    )
    lab_dir = write_lab(tmp_path, samples=tables["samples"], ph_carbonate=None)
    assert_same_rows(master.joined_assays(spark, lab_dir), expected_df)


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "id,note\n" + "".join(f"{number},{'x' * 200}\n" for number in range(80_000))
    )
    df = scan_csv(spark, str(tmp_path / "t.csv"), {"id": "bigint"}, line_breaks=False)
    assert df.rdd.getNumPartitions() > 1
    assert_same_rows(
        df.selectExpr("count(*)", "count(DISTINCT id)"), [(80_000, 80_000)]
    )


def test_builds_master_from_csv_and_xlsx_sources(spark, tmp_path):
    csv_files = {
        "samples": "unique_ID,pedon_ID,horizon,location\n1,7,a,Fen\n",
        "cores": "unique_ID,pedon_ID,horizon,tin_weight,tin_airdry_weight,tin_ovendry_weight\n1,7,a,5,107,105\n",
        "bulk_cn": "percent_C,unique_ID,pedon_ID,horizon\n2,1.0,7,a\n",
        "cec": "sample_num,pedon_ID,horizon,extract,Sum\n4,7,a,acetate,12.5\n",
        "elements": "soil,horizon,fraction,C\n7,a,sand_pom,1\n7,a,sand_pom,3\n",
        **dict.fromkeys(
            ["toc", "ph_carbonate", "fraction_weights", "hh_raw"], "unique_ID\n"
        ),
    }
    for name, text in csv_files.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8-sig")
    saturation = [
        ["pedon_ID", "horizon", "Average_saturated_water_g_per_g_soil"],
        [7, "a", 0.4],
    ]
    (tmp_path / "saturation.xlsx").write_bytes(
        build_workbook({"raw": [], "mean_values": saturation})
    )
    master_df = master.sample_master(spark, str(tmp_path))
    actual_df = master_df.select(
        "location_name", "soc", "extractant", "cec", "c_sand_pom", "whc"
    )
    assert_same_rows(actual_df, [("Fen", 2.04, "acetate", 12.5, 3.0, 0.4)])


def test_reads_samples_from_xlsx_and_rejects_invalid_workbook(spark, tmp_path):
    rows = [
        ["unique_ID", "location", "date_sampled"],
        [1, 66, 44230],
        ["2", "NA", "2021-02-04"],
    ]
    (tmp_path / "samples.xlsx").write_bytes(build_workbook({"register": rows}))
    samples_df = (
        Lab(spark, tmp_path)
        .as_written("samples")
        .select("unique_id", "location_name", "date_sampled")
    )
    assert_same_rows(
        samples_df, [(1, "66", date(2021, 2, 3)), (2, None, date(2021, 2, 4))]
    )

    (tmp_path / "sites.xlsx").write_bytes(b"made up, and no workbook")
    with pytest.raises(ValueError, match="sites.xlsx"):
        Lab(spark, tmp_path).as_written("sites")
