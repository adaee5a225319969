"""Refresh run metadata under `<lake>/runs/<number>/`: the parameters and a marker file per completed step."""

import json
import uuid
from dataclasses import dataclass
from datetime import date, datetime

from carelake.sources import files
from carelake.sources.lake import Lake

_PARAMETERS_FILE = "parameters.json"


def _list_run_numbers(lake: Lake) -> list[int]:
    return [
        int(path.split("/")[-2])
        for path in files.find(lake.spark, lake.path("runs", "*", _PARAMETERS_FILE))
    ]


def _run_file_path(lake: Lake, run_number: int, filename: str) -> str:
    return lake.path("runs", f"{run_number:06d}", filename)


@dataclass(frozen=True)
class Run:
    """A single refresh run of a lake. A `run_date` of `None` means all dates."""

    lake: Lake
    number: int
    run_date: date | None
    clock: datetime
    as_of: date
    load_id: str
    incremental: bool

    @classmethod
    def begin(
        cls,
        lake: Lake,
        run_date: date | None,
        run_ts: datetime,
        as_of: date,
        incremental: bool = False,
    ) -> "Run":
        """Start a new run and persist its parameters."""
        run_number = max(_list_run_numbers(lake), default=0) + 1
        load_id = str(uuid.uuid4())
        parameters = dict(
            run_date=run_date,
            clock=run_ts,
            as_of=as_of,
            load_id=load_id,
            incremental=incremental,
        )
        files.create(
            lake.spark,
            _run_file_path(lake, run_number, _PARAMETERS_FILE),
            json.dumps(parameters, default=str),
        )
        return cls(lake, run_number, **parameters)

    @classmethod
    def latest(cls, lake: Lake) -> "Run":
        """Load the most recently started run, whether or not it completed."""
        run_numbers = _list_run_numbers(lake)
        if not run_numbers:
            raise FileNotFoundError(f"No refresh has been started in {lake.root}")
        parameters = json.loads(
            lake.spark.read.text(
                _run_file_path(lake, max(run_numbers), _PARAMETERS_FILE)
            )
            .first()
            .value
        )
        return cls(
            lake,
            max(run_numbers),
            (
                date.fromisoformat(parameters["run_date"])
                if parameters["run_date"]
                else None
            ),
            datetime.fromisoformat(parameters["clock"]),
            date.fromisoformat(parameters["as_of"]),
            parameters["load_id"],
            parameters["incremental"],
        )

    @classmethod
    def is_unfinished(cls, lake: Lake) -> bool:
        """Return whether the lake's latest run stopped before completing the gold step."""
        return (
            bool(_list_run_numbers(lake))
            and "gold" not in cls.latest(lake).finished_steps()
        )

    def finished_steps(self) -> set[str]:
        """Return the names of the completed steps."""
        marker_paths = files.find(
            self.lake.spark, _run_file_path(self.lake, self.number, "*.done")
        )
        return {path.rpartition("/")[2].removesuffix(".done") for path in marker_paths}

    def record(self, step: str) -> None:
        """Mark a step as completed."""
        marker_path = _run_file_path(self.lake, self.number, f"{step}.done")
        if not files.exists(self.lake.spark, marker_path):
            files.create(self.lake.spark, marker_path)
