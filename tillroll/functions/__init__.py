"""Column expressions shared by the operators."""

from tillroll.functions.parsing import (
    has_ascii_digit,
    parse_customer_id,
    parse_invoice_date,
    parse_price,
    strip_space,
)
from tillroll.functions.tiles import tile_from_position

__all__ = [
    "has_ascii_digit",
    "parse_customer_id",
    "parse_invoice_date",
    "parse_price",
    "strip_space",
    "tile_from_position",
]
