"""The vehicle roster: one vehicle ID per text line.

Lines are stripped of Unicode white space; blank lines are dropped. IDs are
names, not numbers, so they stay strings ('0176' is not '176'), and a repeated
ID gives a repeated row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import ustrip


def scan_roster(roster: DataFrame) -> DataFrame:
    """``line_no, vehicle_id`` for every non-blank roster line, in file order."""
    stripped = roster.select("line_no", ustrip(F.col("line")).alias("vehicle_id"))
    return stripped.where(F.col("vehicle_id") != "")

