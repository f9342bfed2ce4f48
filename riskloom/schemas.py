"""Input table schemas, as mappings from column name to SQL type in column order."""

from collections.abc import Iterable

Columns = dict[str, str]

CLIENT_ID = "sk_id_curr"
TARGET = "target"
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

# Columns that hold ingestion metadata rather than business data.
INGESTION_COLUMNS = ("row_no", "dt", "run_date", "file_id", "line_no", "deliveries")


def parse_ddl(ddl: str) -> Columns:
    """Parse a DDL string such as ``"name string, size bigint"`` into a column mapping."""
    return dict(entry.split() for entry in ddl.split(","))


def _make_typed_columns(sql_type: str, names: Iterable[str]) -> Columns:
    return dict.fromkeys(names, sql_type)


def to_ddl(columns: Columns) -> str:
    """Format a column mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())


# Measures of the applicant's building; each has an average, a mode and a median column.
_BUILDING_MEASURES = """
    apartments basementarea years_beginexpluatation years_build commonarea elevators entrances
    floorsmax floorsmin landarea livingapartments livingarea nonlivingapartments nonlivingarea
""".split()

_BUILDING_COLUMNS = {
    **_make_typed_columns(
        "double",
        (
            f"{measure}_{stat}"
            for stat in ("avg", "mode", "medi")
            for measure in _BUILDING_MEASURES
        ),
    ),
    **parse_ddl("""
        fondkapremont_mode string, housetype_mode string, totalarea_mode double,
        wallsmaterial_mode string, emergencystate_mode string
    """),
}
_DOCUMENT_COLUMNS = _make_typed_columns(
    "bigint", (f"flag_document_{number}" for number in range(2, 22))
)
_ENQUIRY_PERIODS = ("hour", "day", "week", "mon", "qrt", "year")

APPLICATION_SCHEMA = {
    **parse_ddl("""
        sk_id_curr bigint, target bigint, name_contract_type string, code_gender string,
        flag_own_car string, flag_own_realty string, cnt_children bigint, amt_income_total double,
        amt_credit double, amt_annuity double, amt_goods_price double, name_type_suite string,
        name_income_type string, name_education_type string, name_family_status string,
        name_housing_type string, region_population_relative double, days_birth bigint,
        days_employed double, days_registration double, days_id_publish bigint, own_car_age double,
        flag_mobil bigint, flag_emp_phone bigint, flag_work_phone bigint, flag_cont_mobile bigint,
        flag_phone bigint, flag_email bigint, occupation_type string, cnt_fam_members double,
        region_rating_client bigint, region_rating_client_w_city bigint,
        weekday_appr_process_start string, hour_appr_process_start bigint,
        reg_region_not_live_region bigint, reg_region_not_work_region bigint,
        live_region_not_work_region bigint, reg_city_not_live_city bigint,
        reg_city_not_work_city bigint, live_city_not_work_city bigint, organization_type string,
        ext_source_1 double, ext_source_2 double, ext_source_3 double
    """),
    **_BUILDING_COLUMNS,
    **parse_ddl("""
        obs_30_cnt_social_circle double, def_30_cnt_social_circle double,
        obs_60_cnt_social_circle double, def_60_cnt_social_circle double,
        days_last_phone_change double
    """),
    **_DOCUMENT_COLUMNS,
    **_make_typed_columns(
        "double", (f"amt_req_credit_bureau_{period}" for period in _ENQUIRY_PERIODS)
    ),
}

BUREAU_CREDIT_SCHEMA = parse_ddl("""
    sk_id_curr bigint, sk_id_bureau bigint, credit_active string, credit_currency string,
    days_credit bigint, credit_day_overdue bigint, days_credit_enddate double,
    days_enddate_fact double, amt_credit_max_overdue double, cnt_credit_prolong bigint,
    amt_credit_sum double, amt_credit_sum_debt double, amt_credit_sum_limit double,
    amt_credit_sum_overdue double, credit_type string, days_credit_update bigint, amt_annuity double
""")

PREVIOUS_APPLICATION_SCHEMA = parse_ddl("""
    sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
    amt_application double, amt_credit double, amt_down_payment double, amt_goods_price double,
    weekday_appr_process_start string, hour_appr_process_start bigint,
    flag_last_appl_per_contract string, nflag_last_appl_in_day bigint, rate_down_payment double,
    rate_interest_primary double, rate_interest_privileged double, name_cash_loan_purpose string,
    name_contract_status string, days_decision bigint, name_payment_type string,
    code_reject_reason string, name_type_suite string, name_client_type string,
    name_goods_category string, name_portfolio string, name_product_type string,
    channel_type string, sellerplace_area bigint, name_seller_industry string, cnt_payment double,
    name_yield_group string, product_combination string, days_first_drawing double,
    days_first_due double, days_last_due_1st_version double, days_last_due double,
    days_termination double, nflag_insured_on_approval double
""")

# Schemas and primary keys of the three source feeds.
FEED_SCHEMAS = {
    "applications": APPLICATION_SCHEMA,
    "bureau_credits": BUREAU_CREDIT_SCHEMA,
    "previous_applications": PREVIOUS_APPLICATION_SCHEMA,
}
PRIMARY_KEYS = {
    "applications": CLIENT_ID,
    "bureau_credits": "sk_id_bureau",
    "previous_applications": "sk_id_prev",
}
HISTORY_FEEDS = ("bureau_credits", "previous_applications")

_NON_SUBMISSION_COLUMNS = {TARGET, *_BUILDING_COLUMNS, *_DOCUMENT_COLUMNS}

TABLE_SCHEMAS = {
    **{
        feed: {"row_no": "bigint", "dt": "string", **columns}
        for feed, columns in FEED_SCHEMAS.items()
    },
    "landing_lines": parse_ddl(
        "file_id bigint, line_no bigint, run_date date, feed string, line_text string"
    ),
    "new_applications": {
        "submission_id": "bigint",
        "received_at": "timestamp_ntz",
        **{
            name: sql_type
            for name, sql_type in APPLICATION_SCHEMA.items()
            if name not in _NON_SUBMISSION_COLUMNS
        },
        "desk_note": "string",
    },
    "loan_outcomes": parse_ddl(
        "report_no bigint, submission_id bigint, reported_on date, target bigint"
    ),
    "api_requests": parse_ddl("""
        request_id bigint, received_at timestamp_ntz, endpoint string, threshold double,
        top_n bigint, body string
    """),
    "model_features": parse_ddl("""
        release_dt string, feature_no int, feature string, is_text boolean, fill_number double,
        fill_text string, categories array<string>, caption string
    """),
    "model_nodes": parse_ddl("""
        release_dt string, tree_no int, node_no int, is_leaf boolean, feature string, cut double,
        leaf_value double, cover bigint
    """),
    "column_notes": parse_ddl(
        "line_no bigint, file_name string, column_name string, description binary"
    ),
}
