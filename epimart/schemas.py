"""Schemas for the source, staging and published tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "bigint": LongType(),
    "binary": BinaryType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "string": StringType(),
}


def columns(**types: str) -> StructType:
    """Build a schema of nullable columns from ``name="type"`` pairs, without a Spark session."""
    return StructType(
        [StructField(name, _TYPES[dtype]) for name, dtype in types.items()]
    )


def extend_schema(schema: StructType, **types: str) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**types).fields)


def _prepend_snapshot_date(schema: StructType) -> StructType:
    return StructType(columns(snapshot_date="date").fields + schema.fields)


# Case record fields, using the publisher's column names and order.
STAGING_CASES = columns(
    idbundesland="int",
    bundesland="string",
    landkreis="string",
    altersgruppe="string",
    geschlecht="string",
    anzahlfall="int",
    anzahltodesfall="int",
    objectid="bigint",
    meldedatum="string",
    idlandkreis="string",
    datenstand="string",
    neuerfall="int",
    neuertodesfall="int",
    refdatum="string",
    neugenesen="int",
    anzahlgenesen="int",
    isterkrankungsbeginn="int",
    altersgruppe2="string",
    meldedatumiso="string",
    datenstandiso="string",
    refdatumiso="string",
)

# Vaccination record fields, in the column order of the source files.
STAGING_VACCINATIONS = columns(
    impfdatum="string",
    landkreisid_impfort="string",
    altergruppe="string",
    impfschutz="int",
    anzahl="int",
)

DISTRICT_SHEET = columns(
    sheet_no="bigint",
    row_no="bigint",
    district_id="string",
    district_type="string",
    district_name="string",
    nuts3="string",
    area_square_km="string",
    population="string",
    pop_male="string",
    pop_female="string",
    population_per_square_km="string",
)

CASE_HISTORY = _prepend_snapshot_date(STAGING_CASES)
VACCINATION_HISTORY = _prepend_snapshot_date(STAGING_VACCINATIONS)
SNAPSHOT_LINES = _prepend_snapshot_date(
    columns(file_no="bigint", line_no="bigint", line_text="string")
)
LINE_POSITION = ("snapshot_date", "file_no", "line_no")
INDEX_PAGES = columns(page_id="bigint", url="string", html="string")
CASE_ARCHIVES = columns(url="string", payload="binary")

DISTRICTS = columns(
    district_id="int",
    type="string",
    name="string",
    state="string",
    area_square_km="double",
    population="int",
    population_per_square_km="int",
)

CASES = columns(
    date="date", district_id="int", num_cases="bigint", new_cases_last_7_days="bigint"
)

VACCINATIONS = columns(
    vaccination_date="date",
    district_id="int",
    incomplete_vaccination_count="bigint",
    complete_vaccination_count="bigint",
    booster_vaccination_count="bigint",
)
