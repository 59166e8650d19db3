"""Reference SQL for the models, used by the tests as an independent oracle.

Each ``.sql`` file beside the code it checks states one model in plain SQL (DuckDB dialect)
over the stored tables or over the models it depends on.  ``reference_sql(name)``
inlines those dependencies as CTEs, so the result runs against nothing but the
stored tables registered as views under their own names.
"""

from __future__ import annotations

import os

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# model name -> (sql file relative to the package, relations it reads that are models)
MODELS = {
    "stg_weather": ("plans/staging.sql", []),
    "latest_observations": ("plans/latest_by_key.sql", []),
    "mart_daily_weather_summary": ("plans/daily_summary.sql", ["stg_weather"]),
    "daily_severity": ("plans/severity.sql", ["mart_daily_weather_summary"]),
    "weekly_trends": ("plans/weekly_trends.sql", ["mart_daily_weather_summary"]),
    "city_profile": ("plans/city_profile.sql", ["mart_daily_weather_summary"]),
    "extreme_events": ("plans/extreme_events.sql", ["daily_severity"]),
    "severity_all_days": ("plans/severity_all_days.sql", ["daily_severity"]),
    "severity_null_as_false": ("plans/severity_null_as_false.sql", ["daily_severity"]),
    "condition_counts": ("plans/condition_counts.sql", ["stg_weather"]),
    "latest_days": ("plans/latest_days.sql", ["mart_daily_weather_summary"]),
    "code_label_counts": ("plans/code_label_counts.sql", ["stg_weather"]),
    "check_freshness": ("plans/check_freshness.sql", []),
    "version_stats": ("plans/version_stats.sql", []),
    "incomplete_days": ("plans/incomplete_days.sql", ["mart_daily_weather_summary"]),
    "city_identity_conflicts": ("plans/city_identity_conflicts.sql", []),
    "severity_level_counts": ("plans/severity_level_counts.sql", ["extreme_events"]),
    "repeated_responses": ("plans/repeated_responses.sql", []),
    "layer_validation": ("plans/layer_validation.sql", ["mart_daily_weather_summary"]),
    "store_divergence": ("plans/store_divergence.sql", ["latest_observations"]),
    "store_gaps": ("plans/store_gaps.sql", []),
    "extreme_spells": ("plans/extreme_spells.sql", ["daily_severity"]),
    "forecast_accuracy": ("plans/forecast_accuracy.sql", ["latest_observations"]),
    "rename_places": ("plans/rename_places.sql", []),
    "unusual_days": ("plans/unusual_days.sql", ["mart_daily_weather_summary"]),
    "restored_observations": ("operators/restore_analytic_from_audit.sql", []),
    "features_as_known": ("plans/features_as_known.sql", ["mart_daily_weather_summary", "restored_observations"]),
    "payload_coverage": ("plans/payload_coverage.sql", ["audit_checked"]),
    "location_list": ("sources/location_list.sql", []),
    "plan_requests": ("sources/plan_requests.sql", []),
    "backfill_requests": ("sources/backfill_requests.sql", []),
    "restore_analytic_from_audit": ("operators/restore_analytic_from_audit.sql", []),
    "compaction": ("operators/compaction.sql", ["latest_observations"]),
    "city_freshness": ("streaming/city_freshness.sql", []),
    "classified_payloads": ("sources/classified_payloads.sql", []),
    "rejected_payloads": ("sources/rejected_payloads.sql", ["classified_payloads"]),
    "parse_payloads": ("sources/parse_payloads.sql", ["classified_payloads"]),
    "parsed_rows": ("sources/parse_payloads.sql", ["classified_payloads"]),
    "audit_checked": ("operators/audit_checked.sql", ["parsed_rows"]),
    "conform_audit": ("operators/conform_audit.sql", ["audit_checked"]),
    "audit_rejects": ("operators/audit_rejects.sql", ["audit_checked"]),
    "append_observations": ("operators/append_observations.sql", ["parsed_rows"]),
    "check_suite": ("plans/check_suite.sql", ["stg_weather", "mart_daily_weather_summary", "city_profile", "extreme_events", "weekly_trends"]),
    "transform_run": ("plans/transform_run.sql", ["stg_weather", "mart_daily_weather_summary", "city_profile", "extreme_events", "weekly_trends"]),
}

# Public names of the queries that have reference SQL, mapped to the model above.
QUERIES = {
    "latest_by_key": "latest_observations",
    "staging": "stg_weather",
    "daily_summary": "mart_daily_weather_summary",
    "weekly_trends": "weekly_trends",
    "city_profile": "city_profile",
    "extreme_events": "extreme_events",
    "severity_all_days": "severity_all_days",
    "severity_null_as_false": "severity_null_as_false",
    "condition_counts": "condition_counts",
    "latest_days": "latest_days",
    "code_label_counts": "code_label_counts",
    "check_freshness": "check_freshness",
    "version_stats": "version_stats",
    "incomplete_days": "incomplete_days",
    "city_identity_conflicts": "city_identity_conflicts",
    "severity_level_counts": "severity_level_counts",
    "repeated_responses": "repeated_responses",
    "layer_validation": "layer_validation",
    "store_divergence": "store_divergence",
    "store_gaps": "store_gaps",
    "extreme_spells": "extreme_spells",
    "forecast_accuracy": "forecast_accuracy",
    "payload_coverage": "payload_coverage",
    "unusual_days": "unusual_days",
    "rename_places": "rename_places",
    "features_as_known": "features_as_known",
    "location_list": "location_list",
    "plan_requests": "plan_requests",
    "backfill_requests": "backfill_requests",
    "check_suite": "check_suite",
    "transform_run": "transform_run",
    "restore_analytic_from_audit": "restore_analytic_from_audit",
    "rejected_payloads": "rejected_payloads",
    "parse_payloads": "parse_payloads",
    "conform_audit": "conform_audit",
    "audit_rejects": "audit_rejects",
    "append_observations": "append_observations",
    "compaction": "compaction",
    # A stream's final result equals the batch result over the whole table.
    "stream_latest_observations": "latest_observations",
    "stream_daily_summary": "mart_daily_weather_summary",
    "stream_extreme_alerts": "extreme_events",
    "stream_city_freshness": "city_freshness",
}


def _text(model: str) -> str:
    with open(os.path.join(_PACKAGE, MODELS[model][0]), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _closure(model: str, seen: list[str]) -> list[str]:
    for dep in MODELS[model][1]:
        _closure(dep, seen)
    if model not in seen:
        seen.append(model)
    return seen


def reference_sql(query: str) -> str:
    """Self-contained SQL for ``query`` (a public query name or a model name)."""
    model = QUERIES.get(query, query)
    order = _closure(model, [])
    deps, final = order[:-1], order[-1]
    if not deps:
        return _text(final)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(final)}\n) AS final_rows"
