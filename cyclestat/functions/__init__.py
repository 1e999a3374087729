"""Column-level building blocks: text parsing, roll-up arithmetic, cell text."""

from cyclestat.functions.cells import cell_or_missing, csv_field, csv_line, double_text, report_title
from cyclestat.functions.numeric import (
    age_from_year, all_clear, clear_from_means, int_divide, is_one, majority_flag, month_name,
    round_half_up, ternary, total_from_mean, weighted_mean,
)
from cyclestat.functions.text import (
    all_present, date_part_texts, date_text, digit_runs_shape, lenient_int, present, regex_capture,
)

__all__ = [
    "age_from_year", "all_clear", "all_present", "cell_or_missing", "clear_from_means", "csv_field",
    "csv_line", "date_part_texts", "date_text", "digit_runs_shape", "double_text", "int_divide",
    "is_one", "lenient_int", "majority_flag", "month_name", "present", "regex_capture",
    "report_title", "round_half_up", "ternary", "total_from_mean", "weighted_mean",
]
