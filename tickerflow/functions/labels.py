"""Display labels for metrics on the lookup page."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def metric_label_value(file_name: str) -> str:
    """Label of one metric: underscores as spaces, each run of letters capitalised.

    ``50-Day_Moving_Average`` gives ``50-Day Moving Average`` and
    ``PE_Ratio_Trailing`` gives ``Pe Ratio Trailing``.
    """
    spaced = file_name.replace("_", " ")
    return re.sub(r"[A-Za-z]+", lambda m: m.group(0)[:1].upper() + m.group(0)[1:].lower(), spaced)


def display_or_dash(value: Column) -> Column:
    """Formatted value, or ``--`` when it is missing."""
    return F.coalesce(value, F.lit("--"))
