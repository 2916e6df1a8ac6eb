"""Column-expression helpers shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and needs no
Python at execution time.
"""

from rollcall.functions.dates import iso_date, weekday_name
from rollcall.functions.numeric import ratio_half_up, share_of_total
from rollcall.functions.slots import CLASS_SLOTS, slot_of, micros_of_day, slot_start
from rollcall.functions.text import cut_width, strip_cr
from rollcall.functions.vectors import euclidean_distance, valid_embedding

__all__ = [
    "CLASS_SLOTS",
    "cut_width",
    "euclidean_distance",
    "iso_date",
    "micros_of_day",
    "ratio_half_up",
    "share_of_total",
    "slot_of",
    "slot_start",
    "strip_cr",
    "valid_embedding",
    "weekday_name",
]
