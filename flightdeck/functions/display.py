"""Formatting of report figures for display: thousands separators and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(value: Column) -> Column:
    """A count with thousands separators, such as ``12,345``."""
    return F.format_number(value, 0)


def percent(share: Column, decimals: int = 1) -> Column:
    """A share in [0, 1] as a percentage, such as ``42.5%``; null stays null."""
    return F.when(share.isNotNull(), F.format_string(f"%.{decimals}f%%", share * 100))


def capitalised(text: Column) -> Column:
    """Words with an upper-case first letter, such as a status shown as ``Landed``."""
    return F.initcap(text)
