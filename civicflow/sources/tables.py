"""Declared schemas of the operational tables and their readers.

Every table is read with an explicit schema (no inference), so a job fails
fast on a changed input, and Parquet column pruning and filter pushdown apply
from the first scan. Timestamps are zone-less (TIMESTAMP_NTZ): the records are
local civil times and must not shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # code enforcement
    "caseinfo": (
        "apcasekey bigint, apno string, apcasedefnkey bigint, apdesc string, "
        "addrkey bigint, adddttm timestamp_ntz, casedttm timestamp_ntz, src string, "
        "centlat double, centlon double, dordesc string"
    ),
    "caseinsp": "apcasekey bigint, compdttm timestamp_ntz",
    "casehearing": "casekey bigint, name string, result string",
    "caselog": "apcasekey bigint, logtype string, comments string",
    "casefailed": "casekey bigint, failedcode string, codesection string, comments_search string",
    "caseoutcome": "casekey bigint, closedttm timestamp_ntz, closereason string, hearingdttm timestamp_ntz",
    "intakenote": "apcasekey bigint, takendttm timestamp_ntz, comments string",
    # building permits
    "bldgappl": (
        "apbldgkey bigint, apno string, apname string, worktype string, "
        "bldgapplstatus string, appl_milestone string, addrkey bigint, prclid string, "
        "apdttm timestamp_ntz, issdttm timestamp_ntz, plansubmittal string, "
        "planrevtypecd string, iss_permit_express string, iss_private_provider string, "
        "proc_permit_express string, proc_private_provider string"
    ),
    "bldgstatuslog": "apbldgkey bigint, code string, statusdttm timestamp_ntz",
    "bldgreview": (
        "apbldgkey bigint, apbldgreviewtypekey bigint, dept string, descript string, "
        "assignto string, relevantreview string, suspdt timestamp_ntz, compdttm timestamp_ntz"
    ),
    "reviewtask": (
        "reviewtaskkey bigint, apbldgkey bigint, dept string, assignto string, "
        "assigndttm timestamp_ntz, suspdt timestamp_ntz, compdttm timestamp_ntz"
    ),
    "bldgcond": (
        "apbldgkey bigint, condtype string, aprvby string, aprvdttm timestamp_ntz, aprved string"
    ),
    "parcelroll": (
        "prclid string, dordesc string, total_mkt double, total_assd double, total_xmpt double, "
        "taxable double, taxes double, geo_id string"
    ),
    # licensing and staff
    "tlattach": (
        "apkey bigint, licenseno string, attchmtkey bigint, attchmtid bigint, "
        "addby string, adddttm timestamp_ntz"
    ),
    "staff": "empid string, fullname string, expdate timestamp_ntz",
    # landed census API responses
    "census_payloads": "payload_id string, status_code int, body string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table.

    ``tables_dir`` is either a folder laid out as ``<tables_dir>/<name>.parquet``
    or ``"catalog:<database>"`` for tables registered in the session catalog
    (for example the bucketed copies written by ``layout.write_bucketed``)."""
    if tables_dir.startswith(CATALOG_PREFIX):
        database = tables_dir[len(CATALOG_PREFIX):]
        return spark.table(f"{database}.{name}").select(*schema_of(name).fieldNames())
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).caseinfo``.

    Each attribute access builds a fresh scan, which is what Catalyst wants:
    each use gets its own pruned column set and pushed filters.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
