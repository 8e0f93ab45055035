"""Streaming job that scores extract rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from propensa.models.registry import Model
from propensa.operators.cleaning import clean_extract
from propensa.operators.priority import with_tlv_factors, with_tlv
from propensa.plans.scoring import score_table_rows
from propensa.plans.workspace import Workspace
from propensa.schema import TLV
from propensa.sources.sinks import read_or_empty
from propensa.sources.tables import KEYS_SCHEMA
from propensa.streaming.runner import start

_TABLE = "live_scores"
_SCHEMA = (
    f"{KEYS_SCHEMA}, key_value string, model_folder string, score double, {TLV} double"
)


def start_scoring_stream(
    extract_df: DataFrame,
    model: Model,
    workspace: Workspace,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each streamed extract row, exactly once, to a table of scores and TLVs partitioned by period."""
    scores_df = score_table_rows(clean_extract(extract_df), model)
    tlv_df = with_tlv(with_tlv_factors(scores_df)).select(
        *StructType.fromDDL(_SCHEMA).names
    )

    def configure_parquet_sink(writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy("period_no")
            .option("path", workspace.table(_TABLE))
        )

    return start(tlv_df, configure_parquet_sink, _TABLE, workspace, trigger_interval)


def live_scores(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """Read the rows scored so far."""
    return read_or_empty(spark, workspace.table(_TABLE), _SCHEMA)
