"""DuckDB statements of what the jobs return, used to test them.

Each ``sql/<job>.sql`` file holds the body of one job's statement; it runs
after the shared warehouse prefix (``sql/warehouse_star.sql``), which builds
the typed lines, dimensions, fact and star from the raw tables
``survey_raw``, ``survey_export`` and ``catalogue_raw``.  Jobs whose output
carries a load timestamp or an estimate have no statement.
"""

from __future__ import annotations

from importlib import resources

PREFIX = "warehouse_star"
REPLAY = "replay_tables"
PERIOD = "period_cut"
# Jobs whose survey lines are the July 2019 cut of the raw export.
PERIOD_JOBS = {"extract_period", "refresh_from_export_period"}
# Jobs stated over the batch-by-batch load, with each line's batch label.
WEEKLY_BATCH = r"regexp_extract(src_file, '_([0-9]{8})\.csv$', 1)"
HALF_YEAR_BATCH = r"CASE WHEN regexp_extract(src_file, '_([0-9]{8})\.csv$', 1) < '20190701' THEN '1' ELSE '2' END"
REPLAY_JOBS = {
    "replay_deliveries_incremental": WEEKLY_BATCH,
    "incremental_neighbourhood_dimension": WEEKLY_BATCH,
    "incremental_store_dimension": WEEKLY_BATCH,
    "resume_interrupted_load": WEEKLY_BATCH,
    "dimension_growth_by_batch": WEEKLY_BATCH,
    "two_batch_fact_load": HALF_YEAR_BATCH,
}


def _read(name: str) -> str:
    return resources.files("shelfstar.jobs").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def job_names() -> list[str]:
    folder = resources.files("shelfstar.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in (PREFIX, REPLAY, PERIOD))


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one job."""
    prefix = _strip_comments(_read(PREFIX))
    if name in PERIOD_JOBS:
        cut = _strip_comments(_read(PERIOD))
        prefix = prefix.replace("WITH typed AS (", f"WITH period_cut AS (\n{cut}\n),\ntyped AS (", 1) \
            .replace("FROM survey_raw", "FROM period_cut")
    if name in REPLAY_JOBS:
        prefix += "\n" + _strip_comments(_read(REPLAY)).replace("{batch_label}", REPLAY_JOBS[name])
    return f"{prefix}\n{_read(name)}"


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in job_names()}
