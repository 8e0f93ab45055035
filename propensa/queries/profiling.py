"""Queries that profile the values, labels, clients and features of the raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from propensa.operators import clients, profiling, redundancy
from propensa.queries.inputs import load_post_rows
from propensa.runtime import union_all
from propensa.sources.tables import read_table


def feature_cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing, unparseable and numeric values per period, to show what cleaning imputes."""
    return profiling.profile_features(read_table(spark, data_dir, "period_rows"))


def lender_encoding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw lender's encoded category and its row count per period."""
    return profiling.count_lenders(read_table(spark, data_dir, "period_rows"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positive (buyer), negative and unlabelled rows in each training and scoring period."""
    return union_all(
        profiling.compute_class_balance(read_table(spark, data_dir, table)).select(
            lit(source).alias("source"), "*"
        )
        for source, table in (("training", "train_rows"), ("scoring", "period_rows"))
    )


def month_stamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would be delivered with a wrong, malformed or missing month (``codmes``)."""
    return profiling.audit_partition_months(read_table(spark, data_dir, "period_rows"))


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift from training, in both distribution (PSI) and missing-value rate."""
    train_df = read_table(spark, data_dir, "train_rows")
    return profiling.compute_feature_drift(
        train_df, read_table(spark, data_dir, "period_rows")
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by predictive strength, based on univariate AUC on the training rows."""
    return profiling.rank_features_by_auc(read_table(spark, data_dir, "train_rows"))


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations on the training rows to identify redundant features."""
    return redundancy.compute_rank_correlations(
        read_table(spark, data_dir, "train_rows")
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every feature per period, to detect shifts in scale or range."""
    return profiling.estimate_quantiles(read_table(spark, data_dir, "period_rows"))


def approx_client_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-period and cumulative distinct client counts."""
    return clients.estimate_distinct_clients(load_post_rows(spark, data_dir))


def approx_repeated_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find client document IDs with a large share of a period's rows, before the replica deduplicates them."""
    return clients.find_frequent_clients(load_post_rows(spark, data_dir))
