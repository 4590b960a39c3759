"""Column expressions shared by every job; all are built-in Spark SQL functions."""

from parlance.functions.dates import (
    ISO_TIMESTAMP_PATTERN,
    iso_record_date,
    iso_utc_epoch_seconds,
    local_wall_clock,
    utc_date,
    whole_seconds,
)
from parlance.functions.numbers import (
    half_up_div,
    hundredths_to_double,
    percent_label,
)
from parlance.functions.text import MARKUP_PATTERN, normalise_request, strip_markup, trim_white_space
