"""The persisted master table. All jobs write it through this module to keep its contents consistent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from loamlab.plans import master, refresh
from loamlab.plans.tidy import build_tidy_tables
from loamlab.session import materialize, run_concurrently
from loamlab.sources.lab import Lab
from loamlab.sources.tables import OutputFolder, partition_by_id_range
from loamlab.study import LabConstants

MASTER_TABLE = "sample_master"
CHECKSUM_TABLE = "sample_master_checksums"
_PARTIAL_LOAD_PREFIX = "entered before "
_FULL_LOAD = "everything"


class SavedMaster:
    """Manages the master table in `output`, built from the raw tables in `input_dir`.

    The excluded sample and lab constants are stored with the table. Omitted settings default to their stored values.
    """

    def __init__(
        self,
        output: OutputFolder,
        input_dir: str,
        excluded_place: str | None = None,
        excluded_horizon: str | None = None,
        constants: LabConstants | None = None,
    ):
        self._output = output
        self._table = output.table(MASTER_TABLE)
        saved = self._table.settings()
        overrides = {"place": excluded_place, "horizon": excluded_horizon}
        exclusion = saved.get("excluded", {}) | {
            name: value for name, value in overrides.items() if value is not None
        }
        self._excluded = master.Exclusion(**exclusion)
        self.lab = Lab(
            output.spark,
            input_dir,
            constants or LabConstants(**saved.get("constants", {})),
        )
        self._settings: Mapping = {
            "excluded": self._excluded._asdict(),
            "constants": asdict(self.lab.constants),
        }

    def fresh_rows(self) -> DataFrame:
        """Build the master DataFrame from the current raw tables without saving it."""
        return master.build_master(self.lab, self._excluded)

    def read_or_build(self) -> DataFrame:
        """Read the saved table, building it first if it does not exist."""
        return self._table.read() if self._table.exists() else self.rebuild()

    def rebuild(self) -> DataFrame:
        """Rebuild and overwrite the entire table."""
        return self._table.overwrite(self.fresh_rows(), _FULL_LOAD, self._settings)

    def rebuild_with_tidy_tables(self) -> DataFrame:
        """Overwrite the nine tidy assay tables, then rebuild the master table from them."""
        tidy_tables = build_tidy_tables(self.lab, master.MASTER_SOURCES)
        # Saturation is used as entered and has no tidy table.
        tidy_tables |= self._output.save_all(
            {name: df for name, df in tidy_tables.items() if name != "saturation"}
        )
        master_df = master.sample_master(
            self.lab.checked("samples"), tidy_tables, self._excluded
        )
        return self._table.overwrite(master_df, _FULL_LOAD, self._settings)

    def refresh(self, load_cutoffs: Sequence[datetime]) -> DataFrame:
        """Apply incremental loads with cutoffs after the table's high-water mark, then load all remaining data.

        Each load commits to the master table first, then to the checksum table, which records the master version it
        describes. If that version is stale, e.g. after an interrupted run or a rebuild, the first load is a full build.
        """
        by_sample = partition_by_id_range(self.lab.as_written("samples"), "unique_id")
        by_number = partition_by_id_range(
            self.lab.as_written("samples").selectExpr("unique_id AS number"), "number"
        )
        table = self._output.table(MASTER_TABLE, by_sample)
        checksums = self._output.table(CHECKSUM_TABLE, by_number)
        is_in_sync = (
            checksums.last_load() == f"version {table.version()}"
            and table.settings() == self._settings
        )
        cutoffs = sorted(
            {
                refresh.END_OF_TIME,
                *(cutoff for cutoff in load_cutoffs if cutoff > self._reached()),
            }
        )
        changed_keys = refresh.find_changed_keys(
            self.lab, checksums.read() if is_in_sync else None, cutoffs
        )
        loads = {
            _load_name(cutoff): (cutoff, keys)
            for cutoff, keys in zip(cutoffs, changed_keys, strict=True)
        }

        def prepare(
            load: str, cutoff: datetime, keys: DataFrame
        ) -> tuple[DataFrame, DataFrame] | None:
            snapshot = refresh.filter_entered_before(self.lab, cutoff)
            if is_in_sync or cutoff > cutoffs[0]:
                return None if keys.isEmpty() else self._revised_samples(snapshot, keys)
            table.overwrite(
                master.build_master(snapshot, self._excluded), load, self._settings
            )
            checksums.overwrite(keys, f"version {table.version()}")
            return None

        # Each load's changes depend only on the raw tables, so loads are prepared concurrently and merged in order.
        prepared = run_concurrently(
            self.lab.spark,
            {load: partial(prepare, load, *loads[load]) for load in loads},
        )
        for load, (_, keys) in loads.items():
            if prepared[load]:
                table.replace_keys(*prepared[load], load)
                checksums.replace_keys(
                    keys.select(refresh.CHANGE_KEY), keys, f"version {table.version()}"
                )
        return table.read()

    def _revised_samples(
        self, snapshot: Lab, changed_keys: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        affected = materialize(refresh.find_affected_samples(snapshot, changed_keys))
        return affected, materialize(
            master.build_master(
                refresh.filter_to_samples(snapshot, affected), self._excluded
            )
        )

    def _reached(self) -> datetime:
        if not self._table.exists():
            return datetime.min
        _, is_partial, cutoff = (self._table.last_load() or _FULL_LOAD).partition(
            _PARTIAL_LOAD_PREFIX
        )
        return datetime.fromisoformat(cutoff) if is_partial else refresh.END_OF_TIME


def _load_name(cutoff: datetime) -> str:
    return (
        _FULL_LOAD
        if cutoff == refresh.END_OF_TIME
        else f"{_PARTIAL_LOAD_PREFIX}{cutoff.isoformat()}"
    )
