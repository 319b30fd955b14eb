"""Parcel valuation summary.

Valuation extracts list a parcel once per assessment record, sometimes under
several land-use descriptions. The summary keeps one row per parcel and land
use with the independent maxima of each value column (so the five maxima may
come from different records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.functions import text as T

VALUE_COLUMNS = {
    "market_value": "total_mkt",
    "assessed_value": "total_assd",
    "exempt_value": "total_xmpt",
    "taxable_value": "taxable",
    "taxes": "taxes",
}


def parcel_valuation(parcels: DataFrame, parcel_col: str = "prclid", land_use_col: str = "dordesc") -> DataFrame:
    """``parcels`` has the parcel id, land use and the source value columns
    total_mkt, total_assd, total_xmpt, taxable, taxes. Land uses that differ
    only in case or trailing spaces are one, shown in its smallest spelling."""
    return parcels.groupBy(F.col(parcel_col).alias("parcel_id"), T.fold(land_use_col).alias("_use")).agg(
        F.min(land_use_col).alias("land_use"), *[F.max(src).alias(out) for out, src in VALUE_COLUMNS.items()]
    ).drop("_use")
