"""Declared schemas and constraints of the court and messaging tables.

Every reader uses these schemas; nothing is inferred. The constraint lists
(required columns, keys, foreign keys, defaults) drive the loaders, the
audit jobs and the key-numbering helpers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    """One table: its schema and the constraints the case database declares."""

    name: str
    schema: T.StructType
    optional: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    defaults: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.optional]

    @property
    def key_column(self) -> str:
        return self.columns[0]


# The eight court tables, in load order (parents before children).
COURT_TABLES: dict[str, TableSpec] = {
    "lookup_codes": TableSpec(
        "lookup_codes",
        _schema(("LookupType", S), ("LookupCode", S), ("LookupDescription", S)),
        keys=(("LookupType", "LookupCode"),),
    ),
    "hearing_types": TableSpec(
        "hearing_types",
        _schema(("EventTypeID", L), ("EventTypeCode", S), ("EventTypeDescription", S)),
        keys=(("EventTypeID",), ("EventTypeCode",)),
    ),
    "parties": TableSpec(
        "parties",
        _schema(("PartyID", L), ("FirstName", S), ("LastName", S)),
        keys=(("PartyID",),),
    ),
    "cases": TableSpec(
        "cases",
        _schema(
            ("CaseID", L),
            ("CaseNumber", S),
            ("FirstDefendantID", L),
            ("CaseType", S),
            ("FiledDate", T.DateType()),
        ),
        optional=("FiledDate",),
        keys=(("CaseID",), ("CaseNumber",)),
        foreign_keys=(("FirstDefendantID", "parties", "PartyID"),),
        defaults={"CaseType": "CRIMINAL"},
    ),
    "case_parties": TableSpec(
        "case_parties",
        _schema(("CasePartyID", L), ("CaseID", L), ("PartyID", L), ("ConnectionType", S)),
        keys=(("CasePartyID",), ("CaseID", "PartyID")),
        foreign_keys=(("CaseID", "cases", "CaseID"), ("PartyID", "parties", "PartyID")),
        defaults={"ConnectionType": "DEFENDANT"},
    ),
    "party_phones": TableSpec(
        "party_phones",
        _schema(("PartyPhoneID", L), ("PartyID", L), ("PhoneType", S), ("PhoneNumber", S)),
        keys=(("PartyPhoneID",),),
        foreign_keys=(("PartyID", "parties", "PartyID"),),
    ),
    "court_sessions": TableSpec(
        "court_sessions",
        _schema(("EventID", L), ("CourtRoomCode", S), ("JudgeName", S)),
        optional=("JudgeName",),
        keys=(("EventID",),),
    ),
    "case_hearings": TableSpec(
        "case_hearings",
        _schema(
            ("CaseEventID", L),
            ("CaseID", L),
            ("EventID", L),
            ("CaseEventTypeID", L),
            ("CaseStartDateTime", T.TimestampNTZType()),
        ),
        keys=(("CaseEventID",),),
        foreign_keys=(
            ("CaseID", "cases", "CaseID"),
            ("EventID", "court_sessions", "EventID"),
            ("CaseEventTypeID", "hearing_types", "EventTypeID"),
        ),
    ),
}

# Names the case system uses for the court tables, for SQL registration.
CASE_SYSTEM_NAMES: dict[str, str] = {
    "lookup_codes": "tblLookup",
    "hearing_types": "tblEventType",
    "parties": "tblParty",
    "cases": "tblCase",
    "case_parties": "tblCaseParty",
    "party_phones": "tblPartyPhone",
    "court_sessions": "tblEvent",
    "case_hearings": "tblCaseEvent",
}

TS = T.TimestampType()

MESSAGING_TABLES: dict[str, TableSpec] = {
    "sent_messages": TableSpec(
        "sent_messages",
        _schema(("MessageID", L), ("CaseEventID", L), ("ToNumber", S), ("SentAt", TS), ("Language", S)),
        optional=("Language",),
    ),
    "status_callbacks": TableSpec(
        "status_callbacks",
        _schema(
            ("CallbackID", L),
            ("MessageID", L),
            ("Status", S),
            ("StatusTime", TS),
            ("ReceivedAt", TS),
            ("ErrorCode", T.IntegerType()),
        ),
        optional=("ErrorCode",),
    ),
    "inbound_replies": TableSpec(
        "inbound_replies",
        _schema(("ReplyID", L), ("FromNumber", S), ("ReceivedAt", TS), ("Body", S), ("IntentLabel", S)),
        optional=("IntentLabel",),
    ),
    "webhook_requests": TableSpec(
        "webhook_requests",
        _schema(("RequestID", L), ("Handler", S), ("ReceivedAt", TS), ("Payload", S)),
        optional=("Payload",),
    ),
}

# What came of each hearing, in order of entry. RecordedAt is court-local wall-clock time.
OUTCOME_TABLES: dict[str, TableSpec] = {
    "hearing_outcomes": TableSpec(
        "hearing_outcomes",
        _schema(("OutcomeID", L), ("CaseEventID", L), ("Outcome", S), ("RecordedAt", T.TimestampNTZType())),
    ),
}

ALL_TABLES: dict[str, TableSpec] = {**COURT_TABLES, **MESSAGING_TABLES, **OUTCOME_TABLES}

# Columns of the reminder list, in output order.
REMINDER_COLUMNS = [
    "CaseID",
    "CasePartyID",
    "CaseNumber",
    "EventTypeDescription",
    "EventDateTime",
    "CourtRoom",
    "PhoneType",
    "PhoneNumber",
]

REMINDER_SCHEMA = _schema(
    ("CaseID", L),
    ("CasePartyID", L),
    ("CaseNumber", S),
    ("EventTypeDescription", S),
    ("EventDateTime", T.TimestampNTZType()),
    ("CourtRoom", S),
    ("PhoneType", S),
    ("PhoneNumber", S),
)

CLEAN_REMINDER_COLUMNS = REMINDER_COLUMNS[:6] + ["PhoneE164"]

# The time zone court times are written in.
COURT_ZONE = "America/New_York"
