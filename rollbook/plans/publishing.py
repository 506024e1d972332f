"""Registry of report plans, keyed by name, that can be published as tables in the store."""

from rollbook.plans import enrichment, forecasts, persons, quality, replicas, reports
from rollbook.sources import Source
from rollbook.store import Snapshot, Store
from rollbook.students.rules import EnrichmentSettings

_REPORTS_WITH_SETTINGS = (
    reports.attendance_rates,
    reports.school_headcounts,
    reports.daily_membership_counts,
    reports.monthly_absence_by_membership,
    enrichment.enrichment_gaps,
    enrichment.flag_members_over_daily_runs,
    enrichment.home_school_conflicts,
    forecasts.predict_no_show,
    forecasts.predict_student_absences,
)
_REPORTS_WITHOUT_SETTINGS = (
    reports.attendance_as_of_enrollment,
    reports.attendance_corrections,
    reports.consecutive_absence_runs,
    reports.contact_households,
    reports.enrollment_spells,
    reports.overlapping_memberships,
    reports.student_contact_lists,
    persons.display_name_matches,
    persons.duplicate_person_clusters,
    persons.duplicate_proposal_accuracy,
    persons.match_similar_persons,
    persons.person_refresh_diff,
    persons.resolve_merged_persons,
    quality.approx_column_cardinality,
    quality.approx_entry_lag,
    quality.balanced_key_ranges,
    quality.dictionary_drift,
    quality.frequent_join_values,
    quality.key_integrity,
    quality.orphan_references,
    quality.profile_text_columns,
    quality.silent_attendance_changes,
    quality.spelling_variants,
    replicas.typed_custom_fields,
)
REPORTS = {
    plan.__name__: plan for plan in _REPORTS_WITH_SETTINGS + _REPORTS_WITHOUT_SETTINGS
}


def publish_report(
    name: str, source: Source, store: Store, settings: EnrichmentSettings
) -> Snapshot:
    """Run the named plan from `REPORTS` on `source` and write it to a table of the same name."""
    plan = REPORTS[name]
    extra_args = [settings] if plan in _REPORTS_WITH_SETTINGS else []
    return store.write_table(name, plan(store.spark, source, *extra_args))
