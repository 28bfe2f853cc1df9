"""Fixed values and defaults shared by every profile."""

from __future__ import annotations

# Fixed currency dictionary of the strict report: code, Russian label and
# roubles per unit.  These values are part of the report definition.
FIXED_CURRENCIES: tuple[tuple[str, str, float], ...] = (
    ("AZN", "Манаты", 35.68),
    ("BYR", "Белорусские рубли", 23.91),
    ("EUR", "Евро", 59.90),
    ("GEL", "Грузинский лари", 21.74),
    ("KGS", "Киргизский сом", 0.76),
    ("KZT", "Тенге", 0.13),
    ("RUR", "Рубли", 1.0),
    ("UAH", "Гривны", 1.64),
    ("USD", "Доллары", 60.66),
    ("UZS", "Узбекский сум", 0.0055),
)

# The home currency: worth one rouble in every month, never looked up.
BASE_CURRENCY = "RUR"

# Currencies of the stored wide monthly rate table, in column order.
REPORT_CODES: tuple[str, ...] = ("USD", "EUR", "KZT", "UAH", "BYR")

# Default profession term (substring / suffix rules) and pattern (regex rule).
DEFAULT_TERM = "Программист"
DEFAULT_PATTERN = "Программист|IT|Senior|Middle|Junior|Аналитик"

# Default region of the regional year sheet.
DEFAULT_REGION = "Москва"

# Label of the remainder slice of the city share pie chart ("others").
OTHERS_LABEL = "Другие"

# Year spine of the database report, both ends included.
FIRST_YEAR = 2003
LAST_YEAR = 2022

# Month span of the stored rate table: first month included, last excluded.
RATES_FIRST_MONTH = "2003-01"
RATES_END_MONTH = "2022-07"

# A foreign currency needs monthly rates when more postings than this use it.
FREQUENT_CURRENCY_THRESHOLD = 5000

# Length of the city rankings.
TOP_K = 10

# Tokens read as missing in inferred and typed CSV scans.
NA_TOKENS: tuple[str, ...] = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A")

# Largest lookup table (rows) that may be broadcast to every executor.  A
# (month, currency, rate) row takes about 50 bytes, so this is about 12 MB;
# the real table (months x reported codes) is a few thousand rows.
BROADCAST_MAX_ROWS = 250_000
