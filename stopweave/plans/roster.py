"""Roster queries."""

from pyspark.sql import DataFrame, SparkSession

from ..sources.roster import scan_roster
from ..sources.tables import roster


# Roster IDs in DuckDB SQL: strip Unicode white space (RE2 spells the class out), drop blanks.
ROSTER_SCAN_SQL = r"""
SELECT line_no, vehicle_id FROM (
  SELECT line_no, regexp_replace(line, '^[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS vehicle_id
  FROM vehicle_roster
) WHERE vehicle_id <> ''
"""


def roster_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle IDs of the roster: stripped, blanks dropped, duplicates and order kept."""
    return scan_roster(roster(spark, tables_dir))
