"""Directory layout of the jobs' output folder."""

from rivalgauge.functions.names import CSV_EXTENSION
from rivalgauge.periods import RunCalendar
from rivalgauge.sources.folders import Folder
from rivalgauge.sources.snapshots import Snapshot

# Parts of a monthly snapshot: either workspace CSV files or exported datasets, plus their extracts.
CSV_FILES = "csv"
EXPORTS = "exports"
EXTRACTS = "extracts"


def dataset_file_name(dataset_key: str, calendar: RunCalendar) -> str:
    """`<stamp>_<key>.csv`: a dataset's file name for the run month."""
    return f"{calendar.stamp}_{dataset_key}{CSV_EXTENSION}"


def dataset_folder(
    output: Folder, project: str, dataset_key: str, calendar: RunCalendar
) -> Folder:
    """`<project>/<stamp>_<key>.csv`: an exported CSV dataset."""
    return output.verbatim(project, dataset_file_name(dataset_key, calendar))


def ledger_table(output: Folder, calendar: RunCalendar) -> Folder:
    """`ledgers/<stamp>`: the status of each export."""
    return output / "ledgers" / calendar.stamp


def error_table(output: Folder, name: str) -> Folder:
    """`errors/<name>`: input rejected by a job."""
    return output / "errors" / name


def month_snapshot(output: Folder, calendar: RunCalendar) -> Snapshot:
    """`snapshots/<yyyy-MM>`: the files and extracts published in the run month."""
    return Snapshot(output / "snapshots" / calendar.period)


def extract_table(folder: Folder, project: str, dataset: str) -> Folder:
    """`extracts/<project>/<dataset>`: a typed extract."""
    return folder / "extracts" / project / dataset


def columns_table(folder: Folder) -> Folder:
    """`extract_columns`: the extracts' column metadata, with a message for each date conversion."""
    return folder / "extract_columns"


def workbook_table(output: Folder, name: str) -> Folder:
    """`workbooks/<name>`: workbooks updated by a job. The input is never modified in place."""
    return output / "workbooks" / name


def comparison_table(output: Folder) -> Folder:
    """`catalog_comparison`: the missing and extra datasets of each workspace and project."""
    return output / "catalog_comparison"


def actions_table(output: Folder) -> Folder:
    """`catalog_actions`: the actions needed to sync the current catalog with the template."""
    return output / "catalog_actions"


def inventory_table(output: Folder, name: str) -> Folder:
    """`files/<name>`: every loose file and archive member ingested by a job, with its raw bytes."""
    return output / "files" / name


def progress(output: Folder, calendar: RunCalendar, run: str) -> Folder:
    """`progress/<stamp>_<run>`: a run's completed steps."""
    return output / "progress" / f"{calendar.stamp}_{run}"
