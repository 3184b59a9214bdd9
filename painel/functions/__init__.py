"""Column -> Column expressions: decoding, labels, numbers and calendars."""

from painel.functions.codes import (
    age_band,
    decode_sex,
    education_from_rais,
    education_from_sidra,
    education_rank,
    industry_division,
    industry_section,
    leading_int,
    month_abbrev_pt,
    season,
    state_label,
)
from painel.functions.dates import (
    date_key,
    english_month_name,
    expand_period_spec,
    month_key,
    month_start,
    period_label,
)
from painel.functions.numbers import (
    gap_pct,
    growth_pct,
    parse_survey_value,
    ratio_pct,
    round_half_even,
)
from painel.functions.text import fold_accents, table_id_from_file_name, tax_label

__all__ = [
    "age_band", "decode_sex", "education_from_rais", "education_from_sidra",
    "education_rank", "industry_division", "industry_section", "leading_int",
    "month_abbrev_pt", "season", "state_label", "date_key", "english_month_name",
    "expand_period_spec", "month_key", "month_start", "period_label", "gap_pct",
    "growth_pct", "parse_survey_value", "ratio_pct", "round_half_even",
    "fold_accents", "table_id_from_file_name", "tax_label",
]
