"""Write-time validation specs for the tables in the star schema."""

from epimart import schemas
from epimart.jobs.outcome import TableSpec
from epimart.operators.facts import TOTAL_DOSES_EXPR
from epimart.operators.records import ROW_REJECT_REASONS
from epimart.sources.case_lines import CASE_LINE_REJECT_REASONS
from epimart.sources.district_sheet import DISTRICT_REJECT_REASONS
from epimart.sources.vaccination_lines import VACCINATION_LINE_REJECT_REASONS

DISTRICTS = TableSpec(
    "districts", schemas.DISTRICTS.names, DISTRICT_REJECT_REASONS, total="population"
)
STAGING_CASES = TableSpec(
    "staging_cases", schemas.STAGING_CASES.names, CASE_LINE_REJECT_REASONS
)
STAGING_VACCINATIONS = TableSpec(
    "staging_vaccinations",
    schemas.STAGING_VACCINATIONS.names,
    VACCINATION_LINE_REJECT_REASONS,
)
CASES = TableSpec(
    "cases",
    schemas.CASES.names,
    ROW_REJECT_REASONS,
    total="num_cases",
    weight="n_records",
)
VACCINATIONS = TableSpec(
    "vaccinations",
    schemas.VACCINATIONS.names,
    ROW_REJECT_REASONS,
    total=TOTAL_DOSES_EXPR,
    weight="n_records",
)
