"""Column expressions and constants of the tariff review."""

from tarifflow.functions.columns import (
    REPORT_COLLATION, all_of, b1_profile, financial_profile, general_profile,
    in_profile, is_draft, is_ordinary_event, network_conditions, normal_text,
    recode, recode_uc, residential_b1_applied, resolution_label, sets_latest,
    sreag_reported, text_equals, texts_equal,
)
