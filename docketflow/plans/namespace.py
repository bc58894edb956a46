"""SQL access under the case system's names.

``register`` creates a database (``dbo`` by default) with the eight court
tables under their case-system names (tblCase, tblCaseEvent, ...) and the
lookup function ``fnGetLookupDescription(code, type)``, then makes that
database current so unqualified names resolve as the production SQL expects.
Spark resolves identifiers case-insensitively, so any letter case works.

The function's body is a scalar subquery; Catalyst decorrelates it into a
single-match left join against the lookup table instead of a per-row call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from docketflow.functions.timeutil import as_date
from docketflow.schemas import CASE_SYSTEM_NAMES, COURT_TABLES
from docketflow.session import fresh_dir
from docketflow.sources.tables import table_path

LOOKUP_FUNCTION = "fnGetLookupDescription"

# The reminder list in the case system's names, with the run date as a literal.
REMINDER_SQL = """
WITH due AS (
    SELECT CaseID, CaseStartDateTime AS EventDateTime, CaseEventTypeID AS EventTypeID,
           dbo.fnGetLookupDescription(CourtRoomCode, 'CourtRoom') AS CourtRoom
    FROM tblCaseEvent JOIN tblEvent USING (EventID)
    WHERE to_date(CaseStartDateTime) = date_add(DATE '{as_of}', 7)
), defendants AS (
    SELECT CaseID, CaseNumber, PartyID, CasePartyID FROM tblCaseParty JOIN tblCase USING (CaseID) WHERE PartyID = FirstDefendantID
)
SELECT DISTINCT CaseID, CasePartyID, CaseNumber, EventTypeDescription, EventDateTime, CourtRoom, PhoneType, PhoneNumber
FROM due JOIN tblEventType USING (EventTypeID) JOIN defendants USING (CaseID) JOIN tblPartyPhone USING (PartyID)
WHERE PhoneType = 'CELL' OR PhoneType = 'MOBILE'
ORDER BY EventDateTime, CaseNumber
"""


def _ddl(name: str) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in COURT_TABLES[name].schema.fields)


def register(spark: SparkSession, locations: dict[str, str], database: str = "dbo", database_dir: str | None = None) -> None:
    """Register the court tables stored at ``locations`` (table name -> path) and the lookup function."""
    db_dir = database_dir or fresh_dir(spark, f"{database}-db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{db_dir}'")
    for name, alias in CASE_SYSTEM_NAMES.items():
        spark.sql(f"DROP TABLE IF EXISTS {database}.{alias}")
        spark.sql(f"CREATE TABLE {database}.{alias} ({_ddl(name)}) USING parquet LOCATION '{locations[name]}'")
    spark.sql(
        f"CREATE OR REPLACE FUNCTION {database}.{LOOKUP_FUNCTION}(p_code STRING, p_type STRING) RETURNS STRING "
        f"RETURN SELECT min(LookupDescription) FROM {database}.tblLookup "
        "WHERE LookupCode = p_code AND LookupType = p_type"
    )
    spark.catalog.setCurrentDatabase(database)


def register_folder(spark: SparkSession, path: str, database: str = "dbo") -> None:
    """Register the tables of a folder of ``<table>.parquet`` extracts."""
    register(spark, {name: table_path(path, name) for name in CASE_SYSTEM_NAMES}, database)


def reminder_sql(spark: SparkSession, as_of: dt.date | str | None = None) -> DataFrame:
    """Run the reminder list's SQL against the registered names."""
    return spark.sql(REMINDER_SQL.format(as_of=as_of_text(as_of)))


def as_of_text(as_of: dt.date | str | None) -> str:
    return as_date(as_of).isoformat()


def run_court_sql_namespace(spark: SparkSession, path: str, as_of: dt.date | str | None = None) -> DataFrame:
    register_folder(spark, path)
    return reminder_sql(spark, as_of)
