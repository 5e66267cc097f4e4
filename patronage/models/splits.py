"""Hold-out and cross-validation splits. They hash the customer id, so they are deterministic and need no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.hashing import uniform_hash
from patronage.functions.parsing import parse_whole_number
from patronage.operators.target import get_trainable_customers
from patronage.settings import DEFAULTS, RunSettings

N_FOLDS = 5


def with_split(customers: DataFrame, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Add `is_test` and, for training rows, a `fold_no` from 1 to `N_FOLDS`."""
    hash_cols = [F.col("customer_id")]
    if dict(customers.dtypes)["customer_id"] == "string":
        # Hashing skips nulls, so the string "17" gets the same assignment as the number 17.
        numeric_id = parse_whole_number(hash_cols[0])
        hash_cols = [numeric_id, F.when(numeric_id.isNull(), hash_cols[0])]
    is_test = (
        uniform_hash("holdout", settings.random_state, *hash_cols) < settings.test_size
    )
    fold = F.ceil(
        uniform_hash("fold", settings.random_state, *hash_cols) * N_FOLDS
    ).cast("int")
    return customers.withColumns(
        {"is_test": is_test, "fold_no": F.when(~is_test, fold)}
    )


def labelled_split(metrics: DataFrame, settings: RunSettings = DEFAULTS) -> DataFrame:
    """Return the trainable customers with their target `clv` and split assignment."""
    return with_split(get_trainable_customers(metrics), settings)


def training_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(~F.col("is_test"))


def held_out_rows(split_df: DataFrame) -> DataFrame:
    return split_df.filter(F.col("is_test"))


def split_by_fold(split_df: DataFrame, fold_no: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation rows, using `fold_no` as the validation fold. Test rows are excluded."""
    return split_df.filter(F.col("fold_no") != fold_no), split_df.filter(
        F.col("fold_no") == fold_no
    )
