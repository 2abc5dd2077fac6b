"""Column-level helpers: all return Spark Column expressions (JVM-side)."""

from lineledger.functions.names import clean_column_name, normalize_names
from lineledger.functions.text import canonical_country_key, canonical_key, standardize
from lineledger.functions.times import date_key, parse_timestamp
from lineledger.functions.keys import surrogate_key
from lineledger.functions.bands import DISCOUNT_BANDS, discount_band
from lineledger.functions.arith import safe_div, nullif_zero

__all__ = [
    "clean_column_name", "normalize_names", "standardize", "canonical_key",
    "canonical_country_key", "parse_timestamp", "date_key", "surrogate_key",
    "DISCOUNT_BANDS", "discount_band", "safe_div", "nullif_zero",
]
