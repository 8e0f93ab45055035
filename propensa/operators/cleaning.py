"""Convert the raw strings of a client extract to the typed, fixed schema that the model expects."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BooleanType, FractionalType, IntegralType, StructField

from propensa.functions.cells import as_feature, as_label, as_text, lender_flags
from propensa.functions.sql import array_of, quote_identifier
from propensa.schema import (
    EXTRACT_COLUMNS,
    FEATURES,
    LENDER,
    LENDER_FLAGS,
    POST_COLUMNS,
    TARGET,
)

ROW_KEYS = ("row_id", "period_no")

# Model inputs are rounded to four decimal places.
_DECIMAL_SCALE = 10_000


def ensure_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to string, adding any missing ones as null."""
    dtypes = dict(df.dtypes)
    casts = {
        name: expr(f"string({quote_identifier(name) if name in dtypes else 'NULL'})")
        for name in columns
        if dtypes.get(name) != "string"
    }
    return df.withColumns(casts) if casts else df


def clean_post(df: DataFrame, keep: Sequence[str] = ROW_KEYS) -> DataFrame:
    """Select the ``keep`` columns, ``label`` and the post columns, converting missing values to null."""
    return ensure_string_columns(df, [TARGET, *POST_COLUMNS]).select(
        *keep, *_label_and_post_columns()
    )


def clean_extract(df: DataFrame, keep: Sequence[str] = ROW_KEYS) -> DataFrame:
    """Select the ``clean_post`` columns, followed by non-null float features and lender flags.

    The transformation is stateless, so it also works on streams. Each output column depends on one
    input column, so column pruning lets a job read and parse only the columns it uses.
    """
    features = (as_feature(name).alias(name) for name in FEATURES)
    return ensure_string_columns(df, EXTRACT_COLUMNS).select(
        *keep, *_label_and_post_columns(), *features, *lender_flags(LENDER)
    )


def pack_features(cleaned_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pack the feature columns of cleaned rows into a single ``features`` array."""
    return cleaned_df.select(
        *keep, *POST_COLUMNS, array_of(FEATURES).alias("features"), *LENDER_FLAGS
    )


def normalize_types(df: DataFrame, only: Sequence[str] | None = None) -> DataFrame:
    """Cast booleans to 0/1, widen integers to bigint and round fractional types to four decimal places."""

    def normalize_field(field: StructField) -> str:
        name = quote_identifier(field.name)
        if only is not None and field.name not in only:
            return name
        if isinstance(field.dataType, BooleanType):
            return f"int({name}) AS {name}"
        if isinstance(field.dataType, IntegralType):
            return f"bigint({name}) AS {name}"
        if isinstance(field.dataType, FractionalType):
            # Round the scaled double half to even; bround would round its decimal string representation.
            return (
                f"rint(double({name}) * {_DECIMAL_SCALE}) / {_DECIMAL_SCALE} AS {name}"
            )
        return name

    return df.selectExpr(*map(normalize_field, df.schema.fields))


def align_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` followed by ``columns`` in order, filling any missing from ``df`` with 0."""
    existing_columns = set(df.columns)
    aligned_exprs = (
        (
            quote_identifier(name)
            if name in existing_columns
            else f"0 AS {quote_identifier(name)}"
        )
        for name in columns
    )
    return df.selectExpr(*map(quote_identifier, keep), *aligned_exprs)


def _label_and_post_columns() -> list[Column]:
    return [
        as_label(TARGET).alias("label"),
        *(as_text(name).alias(name) for name in POST_COLUMNS),
    ]
