"""Source extracts: declared schemas and readers.

Every source table is read with a declared schema, so a scan never infers
or merges schemas across files and only the projected columns are read.
Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanwright.sources.literal import empty_frame

SOURCE_SCHEMAS: dict[str, str] = {
    "member_version": (
        "member_history_fact_key bigint, member_hcc_id string, member_last_name string, "
        "member_first_name string, member_middle_name string, member_name_prefix string, "
        "member_name_suffix string, member_gender_code string, marital_status_code string, "
        "is_native_american_alaskan string, member_status string, hcp_number string, "
        "employment_status_code string, member_birth_date timestamp_ntz, "
        "member_death_date timestamp_ntz, member_effective_date timestamp_ntz, "
        "member_termination_date timestamp_ntz, version_eff_date timestamp_ntz, "
        "version_exp_date timestamp_ntz, deleted_flag string"),
    "plan_selection": (
        "member_plan_sel_hist_fact_key bigint, member_hcc_id string, "
        "benefit_plan_hcc_id string, is_fullscope string, is_soc string, "
        "member_terminate_reason_name string, disenroll_reason string, "
        "member_plan_start_date timestamp_ntz, member_plan_end_date timestamp_ntz, "
        "deleted_flag string"),
    "member_address": (
        "address_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "member_address_type_name string, address_type string, rec_type string, "
        "address_line string, address_line_2 string, address_line_3 string, "
        "city_name string, state_code string, zip_code string, zip_4_code string, "
        "county_code string, country_code string, eff_date timestamp_ntz, "
        "end_date timestamp_ntz, priority int, supplier_loc_hist_fact_key bigint, "
        "deleted_flag string"),
    "member_language": (
        "language_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "spoken_lang string, written_lang string, language_domain_code string, "
        "lang_source string, priority int, deleted_flag string"),
    "language_xwalk": (
        "lang_hrp_code string, lang_description string, lang_x12_code string, "
        "end_date timestamp_ntz"),
    "member_other_id": (
        "member_other_id_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "id_type_code string, id_type_name string, identification_number string, "
        "state_code string, country_code string, effective_start_date timestamp_ntz, "
        "effective_end_date timestamp_ntz, deleted_flag string"),
    "member_provider": (
        "member_provider_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "member_provider_relationship string, supplier_location_hcc_id string, "
        "supplier_hcc_id string, supplier_network_hcc_id string, auto_assigned string, "
        "provider_selection_reason_name string, member_provider_current_flag string, "
        "member_provider_effective_date timestamp_ntz, "
        "member_provider_expiration_date timestamp_ntz, deleted_flag string"),
    "provider_supplier": (
        "supplier_hcc_id string, supplier_name string, supplier_npi string, "
        "supplier_contact_name string, telephone_number string, telephone_extension string, "
        "version_exp_date timestamp_ntz, deleted_flag string"),
    "member_udt": (
        "udt_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "udt_name string, udt_attr_name string, udt_attr_value string, deleted_flag string"),
    "member_compliance": (
        "compliance_program_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "program_name string, priority string, compliance_code string, "
        "compl_prog_status string, member_compl_prog_current_flag string, "
        "member_compl_prog_eff_date timestamp_ntz, member_compl_prog_term_date timestamp_ntz, "
        "deleted_flag string"),
    "member_other_insurance": (
        "member_other_insurance_oid bigint, member_hcc_id string, "
        "other_insurance_company_name string, cob_policy_id_alias string, plan_id string, "
        "plan_name string, benefit_plan_type_code string, other_ins_priority_code string, "
        "is_primary string, is_secondary string, subscriber_name string, "
        "subscriber_gender_code string, effective_date timestamp_ntz, "
        "termination_date timestamp_ntz, subscriber_dob timestamp_ntz, "
        "version_eff_date timestamp_ntz, version_exp_date timestamp_ntz, "
        "cob_policy_key bigint, deleted_flag string"),
    "county_xwalk": (
        "state_hcp_num string, county_name string, county_code string, county_no string, "
        "program string"),
    # Optional member satellites; absent extracts read as empty tables.
    "member_ethnicity": (
        "ethnicity_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "ethnicity_code string, ethnicity_name string, priority int, deleted_flag string"),
    "member_contact": (
        "contact_info_oid bigint, member_hcc_id string, member_history_fact_key bigint, "
        "phone_type_name string, phone_country_cd string, phone_area_cd string, "
        "phone_nbr string, phone_ext_nbr string, contact_info_email_addr_txt string, "
        "deleted_flag string"),
    "supplier_location": (
        "supplier_location_hcc_id string, supplier_loc_hist_fact_key bigint, "
        "version_exp_date timestamp_ntz, deleted_flag string"),
    # Settings of each feed; absent where a warehouse keeps its own.
    "publication_feed": (
        "feed_code string, active_flag string, span_policy string, eligibility_date_source string, "
        "eligibility_timeframe_count int, eligibility_timeframe_qualifier string, "
        "member_status_filter string, county_filter string, benefit_plan_filter string, "
        "capitation_network_scope string, capitation_supplier_scope string, "
        "include_direct_members_flag string, exclude_deceased_flag string, "
        "exclude_newborn_flag string, exclude_non_full_scope_flag string, "
        "exclude_unmet_soc_flag string, exclude_wellrec_only_flag string, "
        "wellrec_county_exception string, exclude_duplicate_flag string, exclude_hcp_list string, "
        "require_cin_extended_flag string, exclude_benefit_plan_list string, file_type string"),
}

# Tables whose rows carry a deletion flag.
FLAGGED_SOURCES = (
    "member_version", "plan_selection", "member_address", "member_language",
    "member_other_id", "member_provider", "provider_supplier", "member_udt",
    "member_compliance", "member_other_insurance",
)

OPTIONAL_SOURCES = ("member_ethnicity", "member_contact", "supplier_location", "publication_feed")


def source_schema(table: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[table])


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Scan one source extract from ``location`` with its declared schema."""
    schema = source_schema(table)
    path = table_path(location, table)
    if table in OPTIONAL_SOURCES and not _exists(spark, path):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class Sources:
    """Lazy access to the source extracts in one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in SOURCE_SCHEMAS:
            raise AttributeError(table)
        frames = self.__dict__["_frames"]
        if table not in frames:
            frames[table] = read_source(self.spark, self.location, table)
        return frames[table]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(SOURCE_SCHEMAS)
