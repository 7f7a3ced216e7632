"""Exact token prices in decimal.

Spark shortens the scale of a decimal product or quotient whose precision would pass 38
digits, down to 6 places, so the precisions here are chosen to stay under that limit: a
token count has at most 20 digits, a price per 1,000 tokens at most 10 decimals, and the
price of one token is that price divided by 1,000, exactly. A count times a per-token
price is then exact, and a sum of two such costs keeps 12 decimal places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A token count.
TOKENS = "decimal(20,0)"
#: A price per 1,000 tokens, to 10 decimal places.
PRICE_PER_1K = "decimal(14,10)"
#: The price of one token: a price per 1,000 tokens divided by 1,000.
PRICE_PER_TOKEN = "decimal(17,13)"


def per_token(price_per_1k: Column) -> Column:
    """Price of one token, exactly the price per 1,000 tokens divided by 1,000."""
    return (price_per_1k.cast(PRICE_PER_1K) * F.lit(Decimal("0.001"))).cast(PRICE_PER_TOKEN)


def tokens_cost(tokens: Column, price_per_1k: Column) -> Column:
    """``tokens / 1000 * price_per_1k`` in decimal(38,13), without rounding."""
    return tokens.cast(TOKENS) * per_token(price_per_1k)
