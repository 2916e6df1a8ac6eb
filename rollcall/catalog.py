"""Every named query of the library, for the command line.

Each value takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import attendance, jobs, nightly, records, repair, students
from rollcall.streaming import lateness, presence

QUERIES = (
    attendance.approximate_daily_headcount,
    attendance.approximate_identity_match,
    attendance.centroid_gallery,
    attendance.confirmed_checkins,
    attendance.course_routing,
    attendance.course_session_rates,
    attendance.daily_campus_span,
    attendance.daily_sheet,
    attendance.identity_match,
    attendance.lookalike_groups,
    attendance.match_tolerance_calibration,
    attendance.nearest_identity_match,
    attendance.off_roster_checkins,
    attendance.register_shortfall_summary,
    attendance.scheduled_classes,
    attendance.session_absentees,
    attendance.slot_assignment,
    attendance.student_course_attendance,
    attendance.template_quality_audit,
    attendance.unknown_people,
    attendance.unknown_sightings_by_slot,
    attendance.weekly_course_presence,
    jobs.attendance_day_close,
    jobs.chart_data_export,
    jobs.course_enrolment_seed,
    jobs.daily_sheet_export,
    jobs.gallery_enrolment,
    jobs.records_ingest,
    jobs.records_reports_run,
    jobs.register_upsert,
    jobs.register_wide_export,
    jobs.report_csv_export,
    lateness.presence_stream_lateness,
    nightly.attendance_last_warnings,
    nightly.misattributed_attendance,
    nightly.register_nightly_close,
    presence.presence_stream,
    presence.slot_headcount_stream,
    presence.unknown_sightings_stream,
    records.admission_choice_match,
    records.admission_trend,
    records.admission_trend_by_date,
    records.admissions_collapse,
    records.approved_reason_share,
    records.attendance_long,
    records.attendance_risk_by_department,
    records.attendance_shortfall,
    records.attendance_shortfall_summary,
    records.average_attendance,
    records.best_pass_reason,
    records.clean_dates,
    records.clean_keys,
    records.cohort_semester_averages,
    records.column_rule_violations,
    records.department_scorecard,
    records.department_semester_toppers,
    records.fair_paper_means,
    records.foreign_key_violations,
    records.low_performers_by_department,
    records.marks_fact,
    records.medical_pass_outcomes,
    records.most_wanted_departments,
    records.most_wanted_departments_split,
    records.paper_resit_rates,
    records.papers_dimension,
    records.pass_approval_rate_by_reason,
    records.pass_reason_distribution,
    records.primary_key_violations,
    records.repeat_disciplinary_students,
    records.semester_percentage_quantiles,
    records.semester_toppers,
    records.senior_faculty,
    records.smallest_departments,
    records.strip_carriage_returns,
    records.student_semester_results,
    records.substance_incidents_by_department,
    records.suspended_pass_requests,
    repair.records_repair,
    students.daily_students_away,
    students.semester_result_forecast,
    students.student_record_card,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name -> function of (spark, tables_dir), sorted by name."""
    return dict(sorted((query.__name__, query) for query in QUERIES))
