"""Input table schemas, and constraints for the three store tables."""

from __future__ import annotations

from dataclasses import dataclass

MONEY_TYPE = "decimal(18,2)"

# Allowed values for the store's categorical columns. Outcome labels are in reporting order.
GENDERS = ("M", "F")
VISIT_TYPES = ("OPD", "ER", "ICU")
RISK_LABELS = ("Low", "Medium", "High")
CLAIM_LABELS = ("Paid", "Pending", "Rejected")


@dataclass(frozen=True)
class Field:
    """A column definition and its value constraints. Range bounds are inclusive."""

    name: str
    data_type: str
    optional: bool = False
    minimum: int | None = None
    maximum: int | None = None
    labels: tuple[str, ...] = ()
    not_above: str | None = None


@dataclass(frozen=True)
class StoreTable:
    """A store table definition.

    The first field is the primary key. The foreign key has the same name as the parent's key.
    """

    name: str
    fields: tuple[Field, ...]
    parent: StoreTable | None = None
    one_per_parent: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def unique_keys(self) -> list[str]:
        return [self.key, self.parent.key] if self.one_per_parent else [self.key]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_name(self) -> str:
        """Name of the staging table that holds the raw string values."""
        return f"raw_{self.name}"

    @property
    def source_file(self) -> str:
        return f"{self.name}.csv"


PATIENTS = StoreTable(
    "patients",
    (
        Field("patient_id", "bigint"),
        Field("age", "int", minimum=0, maximum=120),
        Field("gender", "string", labels=GENDERS),
        Field("city", "string"),
        Field("insurance_provider", "string", optional=True),
        Field("chronic_flag", "int", minimum=0, maximum=1),
        Field("registration_date", "date"),
    ),
)

VISITS = StoreTable(
    "visits",
    (
        Field("visit_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("visit_date", "date"),
        Field("department", "string"),
        Field("visit_type", "string", labels=VISIT_TYPES),
        Field("length_of_stay_hours", "double", minimum=0),
        Field("risk_score", "string", labels=RISK_LABELS),
        Field("doctor_id", "bigint"),
    ),
    parent=PATIENTS,
)

BILLING = StoreTable(
    "billing",
    (
        Field("bill_id", "bigint"),
        Field("visit_id", "bigint"),
        Field("billed_amount", MONEY_TYPE, minimum=0),
        Field(
            "approved_amount",
            MONEY_TYPE,
            optional=True,
            minimum=0,
            not_above="billed_amount",
        ),
        Field("claim_status", "string", labels=CLAIM_LABELS),
        Field("payment_days", "int", optional=True, minimum=0),
        Field("billing_date", "date"),
    ),
    parent=VISITS,
    one_per_parent=True,
)

# Listed in load order: parent tables before their children.
STORE_TABLES = (PATIENTS, VISITS, BILLING)

# Corrupt record column: holds the raw text of a CSV row with the wrong number of fields.
MALFORMED_ROW = "malformed_row"

COLUMN_TYPES: dict[str, dict[str, str]] = {
    **{
        table.name: {f.name: f.data_type for f in table.fields}
        for table in STORE_TABLES
    },
    **{
        table.raw_name: dict.fromkeys(table.columns, "string") for table in STORE_TABLES
    },
    "scoring_requests": {
        "call_id": "bigint",
        "received_at": "timestamp_ntz",
        "endpoint": "string",
        "body": "string",
    },
    "allowed_values": {"field_name": "string", "allowed_value": "string"},
    "audit_log": {"line_id": "bigint", "line_text": "string"},
    "past_predictions": {
        "prediction_id": "bigint",
        "visit_id": "bigint",
        "model_name": "string",
        "algorithm": "string",
        "prediction": "string",
        "scored_at": "timestamp_ntz",
    },
    "model_releases": {
        "release_id": "bigint",
        "model_version": "string",
        "model_name": "string",
        "algorithm": "string",
        "selected_at": "timestamp_ntz",
        "baseline_recall": "double",
    },
    "prediction_releases": {"prediction_id": "bigint", "release_id": "bigint"},
    "promotion_signoffs": {
        "signoff_id": "bigint",
        "release_id": "bigint",
        "subject": "string",
        "approved": "boolean",
        "signed_at": "timestamp_ntz",
    },
}


def get_schema_ddl(table_name: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in COLUMN_TYPES[table_name].items()
    )
