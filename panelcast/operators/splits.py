"""Per-series train/test splits and cross-validation folds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.long_series import LENGTH, POSITION
from panelcast.operators.panel import Panel

TEST_FRACTION = 0.2
FOLDS = 5
SEED = 42

N_TRAIN = "n_train"
N_TEST = "n_test"


def training_size(count_sql: str, test_share: float = TEST_FRACTION) -> Column:
    """Compute `floor(count_sql * (1 - test_share))` with integer arithmetic. `count_sql` is a SQL expression."""
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}.")
    train_share = 1 - Fraction(test_share).limit_denominator(10_000)
    return F.expr(
        f"(({count_sql}) * {train_share.numerator}) div {train_share.denominator}"
    )


def split_chronologically(
    panel: Panel,
    test_share: float = TEST_FRACTION,
    min_train: int = 1,
    min_rows: int = 1,
) -> Panel:
    """Add `n_train` and `n_test`, assigning the earliest rows to training. Drops series that are too short."""
    n_train = training_size(LENGTH, test_share)
    with_sizes = panel.numbered().with_columns(
        {N_TRAIN: n_train, N_TEST: F.col(LENGTH) - n_train}
    )
    return with_sizes.section(
        (F.col(N_TRAIN) >= min_train) & (F.col(LENGTH) >= min_rows)
    )


def is_training() -> Column:
    """Return whether a row of a split panel is in the training set."""
    return F.col(POSITION) < F.col(N_TRAIN)


def split_name() -> Column:
    """Return the row's split label: 'train' or 'test'."""
    return F.when(is_training(), "train").otherwise("test")


def steps_ahead() -> Column:
    """Return a test row's forecast horizon, in rows after the last training row."""
    return F.col(POSITION) - F.col(N_TRAIN) + 1


def get_train_split(split: Panel) -> Panel:
    """Return the training rows of a split panel."""
    return split.section(is_training())


def get_test_split(split: Panel) -> Panel:
    """Return the test rows of a split panel."""
    return split.section(~is_training())


def drop_constant_series(panel: Panel) -> Panel:
    """Keep only series whose price is not constant."""
    with_bounds = panel.with_totals({"_low": F.min("price"), "_high": F.max("price")})
    return with_bounds.section(F.col("_low") < F.col("_high")).drop("_low", "_high")


def expanding_fold(count_sql: str, n_folds: int = FOLDS) -> Column:
    """Return the 1-based validation fold for each of the first `count_sql` rows, or 0 before the first fold.

    The folds are the last blocks of `count_sql // (n_folds + 1)` rows, and each trains on all preceding rows.
    """
    return F.expr(
        f"int(greatest({n_folds} - ({count_sql} - 1 - {POSITION}) div nullif({count_sql} div {n_folds + 1}, 0), 0))"
    )


def contiguous_fold(count_sql: str, n_folds: int = FOLDS) -> Column:
    """Return the 0-based fold when the first `count_sql` rows form near-equal contiguous folds, larger ones first."""
    fold_size = f"({count_sql} div {n_folds})"
    remainder = f"({count_sql} % {n_folds})"
    return F.expr(
        f"int(greatest({POSITION} div ({fold_size} + 1), ({POSITION} - {remainder}) div nullif({fold_size}, 0)))"
    )


def assign_random_folds(panel: Panel, n_folds: int = FOLDS, seed: int = SEED) -> Panel:
    """Order each series by a seeded hash and assign its rows round-robin to a 0-based `fold`."""
    shuffled = panel.with_columns(
        {"_draw": F.xxhash64(F.lit(seed), *panel.keys, panel.order)}
    ).reordered("_draw")
    return shuffled.numbered().with_columns(
        {"fold": (F.col(POSITION) % n_folds).cast("int")}
    )


def describe_expanding_folds(panel: Panel, n_folds: int = FOLDS) -> DataFrame:
    """Return one row per series and fold with the size and time range of its training and test sets."""
    length = F.col(LENGTH)
    fold_size = F.expr(f"{LENGTH} div {n_folds + 1}")

    def get_timestamp_at(position: Column | int) -> Column:
        return F.max(F.when(F.col(POSITION) == position, F.col(panel.order)))

    def describe_fold(fold: int) -> Column:
        n_train = length - (n_folds + 1 - fold) * fold_size
        return F.struct(
            F.lit(fold).alias("fold"),
            F.max(n_train).alias(N_TRAIN),
            F.max(fold_size).alias(N_TEST),
            get_timestamp_at(0).alias("train_start"),
            get_timestamp_at(n_train - 1).alias("train_end"),
            get_timestamp_at(n_train).alias("test_start"),
            get_timestamp_at(n_train + fold_size - 1).alias("test_end"),
        )

    fold_structs = F.array(*[describe_fold(fold) for fold in range(1, n_folds + 1)])
    per_series = (
        panel.numbered().section(length > n_folds).aggregate({"folds": fold_structs})
    )
    return per_series.select(*panel.keys, F.inline("folds"))
