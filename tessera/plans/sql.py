"""Reference SQL by report name: independent DuckDB statements of what each report returns.

Reports whose result depends on a fitted model or an iterative optimiser
(clusterings, classifiers, regression, PageRank) have no entry; they are
tested against brute-force versions and planted signals instead.
"""

from __future__ import annotations

from tessera.plans import lyrics_sql, quiz_sql, ratings_sql, regional_sql, survey_sql, topics_sql, wages_sql, weather_sql


def reference_sql() -> dict[str, str]:
    """Map of report name to DuckDB SQL over the input tables registered as views."""
    out: dict[str, str] = {}
    for mod in (weather_sql, regional_sql, quiz_sql, ratings_sql, topics_sql, survey_sql, lyrics_sql, wages_sql):
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                out[name[: -len("_SQL")].lower()] = getattr(mod, name)
    return out
