"""Tests for classifying clients by their presence in a model's training data. All document IDs are synthetic."""

from propensa.operators.clients import with_client_kind
from propensa.runtime import create_local_df


def test_only_clients_in_train_split_are_classified_as_fitted(spark):
    training = [
        ("a", "train"),
        ("a", "test"),
        ("b", "test"),
        ("c", "holdout"),
        ("000000000", "train"),
        (None, "train"),
    ]
    expected = {
        "a": "fitted",
        "b": "tested",
        "c": "new",
        "a ": "new",
        "000000000": "placeholder",
        None: "missing",
    }
    clients_df = create_local_df(
        spark, enumerate([*expected] * 3), "row_id bigint, key_value string"
    )
    actual = with_client_kind(
        clients_df, create_local_df(spark, training, "key_value string, split string")
    ).collect()
    assert len(actual) == 18 and {row[1:] for row in actual} == set(expected.items())
