"""Schemas for all input datasets and the four clean tables.

An HCP is a prescriber, a rep's panel is the HCPs assigned to them, a call is a contact, and TRx
and NRx are total and new prescriptions.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()

# A raw row's line number in its source file; lower values are earlier rows.
LINE_NO = "line_no"

# Maps each channel defined in the CRM to the identifier used in column names.
CHANNELS = {"in-person": "in_person", "virtual": "virtual", "email": "email"}

# The valid range of an HCP's potential score.
MIN_SCORE, MAX_SCORE = 1, 99


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


@dataclass(frozen=True)
class Export:
    """Definition of one of the four CRM exports and the clean table derived from it."""

    name: str
    key: str
    fields: StructType
    date_column: str | None = None

    @property
    def source(self) -> str:
        """The export's dataset name in a directory of deliveries."""
        return f"{self.name}_export"

    @property
    def raw_schema(self) -> StructType:
        """The input schema: the line number followed by the source fields."""
        return build_schema(build_schema(line_no=BIGINT), self.fields)

    @property
    def clean_schema(self) -> StructType:
        """The schema after cleaning, with the date column as DATE and doubles as BIGINT."""
        dtypes = {field.name: field.dataType for field in self.fields}
        dtypes.update(
            {name: BIGINT for name, dtype in dtypes.items() if dtype == DOUBLE}
        )
        if self.date_column:
            dtypes[self.date_column] = DATE
        return build_schema(**dtypes)


REPS = Export(
    name="reps",
    key="rep_id",
    fields=build_schema(
        rep_id=BIGINT, rep_name=STRING, region=STRING, quarterly_quota=DOUBLE
    ),
)
HCPS = Export(
    name="hcps",
    key="hcp_id",
    fields=build_schema(
        hcp_id=BIGINT,
        specialty=STRING,
        region=STRING,
        potential_score=DOUBLE,
        assigned_rep_id=BIGINT,
    ),
)
CALLS = Export(
    name="calls",
    key="call_id",
    fields=build_schema(
        call_id=BIGINT, rep_id=BIGINT, hcp_id=BIGINT, call_date=STRING, channel=STRING
    ),
    date_column="call_date",
)
RX = Export(
    name="rx",
    key="rx_id",
    fields=build_schema(
        rx_id=BIGINT,
        hcp_id=BIGINT,
        product=STRING,
        month=STRING,
        trx=DOUBLE,
        nrx=DOUBLE,
    ),
    date_column="month",
)
EXPORTS = (REPS, HCPS, CALLS, RX)

# Foreign key constraints, as {table: {column: referenced table}}.
FOREIGN_KEYS = {
    "hcps": {"assigned_rep_id": REPS},
    "calls": {"rep_id": REPS, "hcp_id": HCPS},
    "rx": {"hcp_id": HCPS},
}

# The schema of each delivery type, keyed by its dataset name in a directory of deliveries.
DELIVERIES = {
    **{export.source: export.raw_schema for export in EXPORTS},
    "rx_corrections": RX.raw_schema,
    "calls_manual": CALLS.raw_schema,
    "calls_feed": build_schema(
        build_schema(msg_id=BIGINT, received_at=TIMESTAMP), CALLS.fields
    ),
    "hcp_changes": build_schema(
        build_schema(change_id=BIGINT, changed_at=TIMESTAMP, is_deleted=BOOLEAN),
        HCPS.fields,
    ),
    "export_lines": build_schema(line_no=BIGINT, file_name=STRING, line_text=STRING),
}
