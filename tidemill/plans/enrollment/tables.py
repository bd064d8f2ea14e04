"""Schemas of the twelve warehouse tables, with the names, types and lengths that downstream consumers rely on."""

from __future__ import annotations

from dataclasses import dataclass

from tidemill.operators.constraints import Field, TableSpec

# Monthly enrollment per plan and county. This table has no primary key.
FACT = TableSpec(
    "TrendsCwWithPredictions",
    (
        Field("contract_id", "Contract_ID", length=50),
        Field("county", "County", length=50),
        Field("eghp", "EGHP", length=50),
        Field("fips_state_county_code", "FIPS_State_County_Code", length=50),
        Field("report_month", "Month", length=50),
        Field("offers_part_d", "Offers_Part_D", length=50),
        Field(
            "other_dual_full_medicaid_benefit",
            "Other Dual Full Medicaid Benefit",
            "double",
        ),
        Field("parent_organization", "Parent_Organization", length=500),
        Field("plan_id", "Plan_ID", length=50),
        Field("plan_name", "Plan_Name", length=500),
        Field("plan_type", "Plan_Type", length=50),
        Field("qdwi", "QDWI", "double"),
        Field("qi", "QI", "double"),
        Field("qmb_only", "QMB only", "double"),
        Field(
            "qmb_plus_full_medicaid_benefits",
            "QMB plus Full Medicaid Benefits",
            "double",
        ),
        Field("slmb_only", "SLMB only", "double"),
        Field(
            "slmb_plus_full_medicaid_benefits",
            "SLMB plus Full Medicaid Benefits",
            "double",
        ),
        Field("snp_eligibles", "SNP_Eligibles", "double"),
        Field("snp_plan", "SNP_Plan", length=50),
        Field("ssa_state_county_code", "SSA_State_County_Code", length=50),
        Field("special_needs_plan_type", "Special_Needs_Plan_Type", length=50),
        Field("state_name", "State", length=50),
        Field("plan_year", "Year", "int"),
        Field("enrollments", "enrollments", "double"),
        Field("key_cp_id", "Key_Cp_Id", length=50),
        Field("ma_eligibles", "ma_eligibles", length=50),
        Field("stability_index", "Stability_Index", "double"),
        Field("prediction", "Prediction", length=50),
        Field("plan_status", "Status", length=500),
        Field("is_terminated", "IsTerminated", "int"),
        Field("is_out_of_area", "IsOutofArea", "int"),
        Field("is_star_enr", "IsStarEnr", "int"),
    ),
)

CLIENTS = TableSpec(
    "ClientOrgDetails",
    (
        Field("client_id", "ClientID", "bigint", required=True),
        Field("client_name", "ClientName", length=50),
        Field("is_predicted", "IsPredicted", "boolean"),
    ),
    primary_key="client_id",
    identity=True,
)

USERS = TableSpec(
    "UserDetails",
    (
        Field("user_id", "UserId", length=100, required=True),
        Field("user_name", "UserName", length=50),
        Field("first_name", "FirstName", length=50),
        Field("last_name", "LastName", length=50),
        Field("client_id", "ClientID", "bigint"),
    ),
    primary_key="user_id",
    parent=CLIENTS,
)

TERMINATED_PLANS = TableSpec(
    "EnrollmentTrendsTerminatedPlans",
    (
        Field("bid_id", "BidId", length=30, required=True),
        Field("is_terminated", "IsTerminated", "int"),
    ),
    primary_key="bid_id",
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the feed columns that supply its member names and codes."""

    name: str
    spec: TableSpec
    name_source: str
    code_source: str | None = None


def _dimension_spec(
    table_name: str, key_column: str, *member_fields: Field
) -> TableSpec:
    """Build a dimension table spec with an identity column as its surrogate key."""
    fields = (Field("member_id", key_column, "bigint", required=True), *member_fields)
    return TableSpec(table_name, fields, primary_key="member_id", identity=True)


def _name_field(declared_name: str, length: int, required: bool = False) -> Field:
    return Field("member_name", declared_name, length=length, required=required)


def _code_field(declared_name: str, length: int) -> Field:
    return Field("member_code", declared_name, length=length)


STATE = Dimension(
    "state",
    _dimension_spec(
        "EnrollmentTrendsState",
        "StateID",
        _name_field("StateName", 50),
        _code_field("StateCode", 20),
    ),
    name_source="state_name",
)
SALES_REGION = Dimension(
    "sales_region",
    _dimension_spec(
        "EnrollmentTrendsSalesRegion",
        "SalesRegionID",
        _name_field("SalesRegionName", 50, required=True),
    ),
    name_source="r_name",
)
COUNTY = Dimension(
    "county",
    _dimension_spec(
        "EnrollmentTrendsCounty",
        "CountyID",
        _name_field("County", 50),
        _code_field("CountyCode", 10),
    ),
    name_source="county",
    code_source="fips_state_county_code",
)
IND_GROUP_PLANS = Dimension(
    "ind_group_plans",
    _dimension_spec(
        "EnrollmentTrendsIndGroupPlans",
        "IndGroupPlansID",
        _name_field("IndGroupPlans", 50),
    ),
    name_source="eghp",
)
MAPDP = Dimension(
    "mapdp",
    _dimension_spec("EnrollmentTrendsMAPDP", "MAPDPID", _name_field("MAPDP", 50)),
    name_source="offers_part_d",
)
ORGANIZATION = Dimension(
    "organization",
    _dimension_spec(
        "EnrollmentTrendsOrganization",
        "OrganizationID",
        _name_field("OrganizationName", 100),
    ),
    name_source="parent_organization",
)
PLAN_TYPE = Dimension(
    "plan_type",
    _dimension_spec(
        "EnrollmentTrendsPlanType", "PlanTypeID", _name_field("PlanType", 50)
    ),
    name_source="plan_type",
)
SNP = Dimension(
    "snp",
    _dimension_spec("EnrollmentTrendsSNP", "SNPID", _name_field("SNP", 50)),
    name_source="special_needs_plan_type",
)

# Dimensions populated from the enrollment feed. Sales regions come from a separate feed.
FEED_DIMENSIONS = (STATE, COUNTY, IND_GROUP_PLANS, MAPDP, ORGANIZATION, PLAN_TYPE, SNP)

ALL_TABLES = (
    FACT,
    CLIENTS,
    USERS,
    *(dim.spec for dim in (SALES_REGION, *FEED_DIMENSIONS)),
    TERMINATED_PLANS,
)
