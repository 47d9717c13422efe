"""Readers for the three comma-separated exports: orders, feedback and doctors.

Each export arrives as a line table ``(line_no bigint, line string)``.  A line
is split on every comma with no quoting, trailing empty pieces are dropped
before the count (Java ``String.split`` semantics, so a blank line has one
empty field), and only lines with exactly the export's field count are kept.
Fields are picked by position into an explicit schema; the literal ``NULL``
becomes SQL null and every other value stays verbatim.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medmatch.functions.columns import null_if_sentinel, split_keep_inner


@dataclass(frozen=True)
class ExportLayout:
    """Field count of a good line and the positions of the fields we read."""

    name: str
    n_fields: int
    columns: tuple[tuple[str, int], ...]

    def schema(self) -> T.StructType:
        fields = [T.StructField("line_no", T.LongType(), True)]
        fields += [T.StructField(col, T.StringType(), True) for col, _ in self.columns]
        return T.StructType(fields)


# Consultation orders: 36 fields per line.
ORDER_LAYOUT = ExportLayout(
    "orders",
    36,
    (
        ("order_id", 0),
        ("user_id", 2),
        ("purpose", 11),
        ("hospital_id", 12),
        ("status", 25),
        ("diagnosis", 30),
        ("direction", 31),
        ("expert_id", 35),
    ),
)

# Feedback on orders: 18 fields per line.
FEEDBACK_LAYOUT = ExportLayout(
    "feedback",
    18,
    (
        ("user_id", 1),
        ("role", 2),
        ("comment", 7),
        ("order_id", 8),
        ("target", 9),
        ("grade", 10),
    ),
)

# Doctor profiles: 43 fields per line.
DOCTOR_LAYOUT = ExportLayout(
    "doctors",
    43,
    (
        ("doctor_id", 0),
        ("specialty", 11),
        ("department", 19),
        ("std_department", 20),
        ("bio", 23),
        ("sub_direction", 27),
        ("diseases", 28),
        ("expert_code", 31),
        ("status", 33),
    ),
)

# When orders were created and last changed, and when feedback was written.
ORDER_TIMES_LAYOUT = ExportLayout("orders", 36, (("order_id", 0), ("created", 4)))
ORDER_VERSIONS_LAYOUT = ExportLayout("orders", 36, (*ORDER_LAYOUT.columns, ("update_time", 5)))
FEEDBACK_TIMES_LAYOUT = ExportLayout("feedback", 18, (("order_id", 8), ("written", 3)))

LAYOUTS = {layout.name: layout for layout in (ORDER_LAYOUT, FEEDBACK_LAYOUT, DOCTOR_LAYOUT)}


def export_fields(line_col="line"):
    """The fields of an export line as an array of strings."""
    return split_keep_inner(F.col(line_col) if isinstance(line_col, str) else line_col, ",")


def field_count(line_col="line"):
    """Number of fields of an export line under the splitting rule."""
    return F.size(export_fields(line_col))


def parse_export(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Every line with its named fields and ``_well_formed`` (exact field count)."""
    parsed = lines.select("line_no", export_fields("line").alias("_fields"))
    cols = [
        null_if_sentinel(F.get(F.col("_fields"), pos)).alias(name)
        for name, pos in layout.columns
    ]
    return parsed.select(
        F.col("line_no").cast("long").alias("line_no"),
        *cols,
        (F.size("_fields") == layout.n_fields).alias("_well_formed"),
    )


def read_export(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Keep lines with exactly ``layout.n_fields`` fields and name the fields we use."""
    kept = parse_export(lines, layout).where(F.col("_well_formed")).drop("_well_formed")
    return kept.to(layout.schema())


def read_order_export(lines: DataFrame) -> DataFrame:
    """Orders with exactly 36 fields."""
    return read_export(lines, ORDER_LAYOUT)


def read_feedback_export(lines: DataFrame) -> DataFrame:
    """Feedback with exactly 18 fields."""
    return read_export(lines, FEEDBACK_LAYOUT)


def read_doctor_export(lines: DataFrame) -> DataFrame:
    """Doctors with exactly 43 fields."""
    return read_export(lines, DOCTOR_LAYOUT)


def malformed_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Lines whose field count differs from the layout's, with that count."""
    counted = lines.select(
        F.lit(layout.name).alias("export"),
        F.col("line_no").cast("long").alias("line_no"),
        field_count("line").cast("int").alias("field_count"),
        "line",
    )
    return counted.where(F.col("field_count") != layout.n_fields)
