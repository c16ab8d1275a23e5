"""Default values shared by jobs. No metric depends on the wall clock, so reruns are deterministic."""

from datetime import date

# The last date covered by the source extract. Jobs that need "today" take it as a parameter.
EXTRACT_DATE = date(2019, 4, 15)

# The fiscal year starts this many months after 1 January.
FISCAL_MONTH_OFFSET = 1
