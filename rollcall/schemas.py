"""Declared schemas of the raw records inputs, the attendance inputs and stored tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols: tuple) -> StructType:
    return StructType([StructField(c[0], c[1], c[2] if len(c) > 2 else True) for c in cols])


S, I, L, D = StringType(), IntegerType(), LongType(), DateType()
VEC = ArrayType(FloatType())

RAW_SCHEMAS: dict[str, StructType] = {
    "departments": _schema(("department_id", S), ("department_name", S), ("doe", S)),
    "paper_totals": _schema(("paper_id", S), ("total_classes", I), ("class_id", S)),
    "timetable": _schema(("day", S), ("slot1", S), ("slot2", S), ("slot3", S)),
    "staff": _schema(("employee_id", S), ("dob", S), ("doj", S), ("department_id", S)),
    "admission_requests": _schema(
        ("student_id", S), ("doa", S), ("dob", S), ("department_choice", S), ("department_admission", S)
    ),
    "exam_results": _schema(
        ("student_id", S), ("semester_name", S), ("paper_id", S), ("paper_name", S), ("marks", I)
    ),
    "gate_passes": _schema(
        ("student_id", S), ("pass_type", S), ("reason", S), ("paf_date", D), ("pat_date", D),
        ("paf_time", S), ("pat_time", S), ("approval_status", S), ("use_status", S),
        ("out_time", S), ("in_time", S),
    ),
    "disciplinary_cases": _schema(("student_id", S), ("ssd", D), ("sed", D), ("reason", S)),
    "attendance_counts": _schema(("student_id", S), *[(c, I) for c in "ABCDEFG"]),
    "roll_list": _schema(("student_id", S), ("student_name", S)),
    "face_templates": _schema(("student_id", S), ("enrol_order", L), ("face_index", I), ("embedding", VEC)),
    "sightings": _schema(
        ("sighting_id", L), ("ts", TimestampNTZType()), ("embedding", VEC), ("confirmed", BooleanType())
    ),
    "sighting_deliveries": _schema(("delivery_id", L), ("sighting_id", L), ("received_at", TimestampNTZType())),
    "course_enrolments": _schema(("course_id", S), ("student_id", S)),
}

# The attendance matrix has one count column per lettered paper.
ATTENDANCE_LETTERS = ("A", "B", "C", "D", "E", "F", "G")

REGISTER_SCHEMA = _schema(
    ("course_id", S), ("student_id", S), ("session_date", D), ("slot", I), ("present", I)
)
REGISTER_KEY = ("course_id", "student_id", "session_date", "slot")

GALLERY_SCHEMA = _schema(("student_id", S), ("enrol_order", L), ("embedding", VEC))

# Maximum text lengths (in characters) the records store declares per column.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "staff": {"employee_id": 50, "dob": 20, "doj": 50, "department_id": 50},
    "departments": {"department_id": 50, "department_name": 200, "doe": 50},
    "exam_results": {"student_id": 50, "semester_name": 50, "paper_id": 50, "paper_name": 50},
    "admission_requests": {
        "student_id": 50, "doa": 50, "dob": 50, "department_choice": 50, "department_admission": 50,
    },
}

# Columns the records store declares NOT NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {"exam_results": ("student_id", "marks")}

# Text columns that must hold an ISO date.
DATE_TEXT: dict[str, tuple[str, ...]] = {
    "staff": ("dob", "doj"),
    "departments": ("doe",),
    "admission_requests": ("doa", "dob"),
}
