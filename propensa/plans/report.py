"""Build the campaign dashboard for a delivered period from the TLV table or a TLV export."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from propensa.operators import dashboard
from propensa.plans.workspace import Workspace
from propensa.runtime import union_all
from propensa.schema import GROUP
from propensa.sources.sinks import list_stored_periods
from propensa.sources.tlv_files import list_tlv, read_tlv


class Report(NamedTuple):
    """The dashboard's three summary tables."""

    headline: DataFrame
    groups: DataFrame
    top_rows: DataFrame


def build_period_report(
    spark: SparkSession, workspace: Workspace, period: int | None = None
) -> Report:
    """Build the report for ``period`` or the dashboard's default period, reading only that partition."""
    periods = list_stored_periods(spark, workspace.table("tlv"))
    selected_period = dashboard.opening_period(periods) if period is None else period
    if selected_period not in periods:
        raise FileNotFoundError(
            f"There is no such TLV table to report on; delivered periods: {periods}"
        )
    return _build_report(
        spark.read.parquet(workspace.table("tlv")).filter(
            col("period_no") == selected_period
        )
    )


def build_file_report(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> Report:
    """Build the report for one TLV export in ``folder``, defaulting to the last file in name order."""
    paths = [
        path
        for path in list_tlv(spark, folder)
        if file_name in (None, path.rpartition("/")[2])
    ]
    if not paths:
        raise FileNotFoundError(
            f"There is no {file_name or 'TLV file'} in {folder} to report on"
        )
    file_period = regexp_extract("file_name", r"_(-?[0-9]+)\.csv\z", 1).try_cast("int")
    return _build_report(
        read_tlv(spark, paths[-1:]).withColumn("period_no", file_period)
    )


def build_all_file_reports(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Build one table of reports for all TLV exports in the workspace, by ``source`` and ``file_name``."""
    tlv_df = union_all(
        read_tlv(spark, list_tlv(spark, folder)).withColumn("source", lit(source))
        for source, folder in workspace.tlv_folders.items()
    )
    return dashboard.sections(tlv_df, ["source", "file_name"])


def _build_report(tlv_df: DataFrame) -> Report:
    return Report(
        dashboard.headline_figures(tlv_df).drop("is_default"),
        dashboard.group_profile(tlv_df).orderBy(GROUP),
        dashboard.top_rows(tlv_df).orderBy("place"),
    )
