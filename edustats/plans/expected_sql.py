"""DuckDB SQL that states what the jobs return, used by the tests as an independent check.

Each domain module keeps its statements beside its jobs as ``<JOB>_SQL``
constants; this module gathers them by job name. The statements run over
the stored tables registered as DuckDB views under their own names.
"""

from edustats.plans import catalog, engagement, exams, keywords, learners, logs, progress, subtitles, views

EXPECTED_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for module in (engagement, learners, catalog, views, logs, exams, keywords, subtitles, progress)
    for name, value in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str)
}
