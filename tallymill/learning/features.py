"""Encode a DataFrame as feature vectors, fitting all statistics on the training split only."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from tallymill.functions.names import column, columns, quoted
from tallymill.functions.randomness import DEFAULT_SEED, random_fraction
from tallymill.operators.encoding import fit_scaling
from tallymill.operators.reshape import melt
from tallymill.parallel import run_concurrently
from tallymill.sources.workspace import checkpoint

FEATURES = "features"
TARGET = "target"
WEIGHT = "weight"

# Feature vector for tree models, with categorical features indexed instead of one-hot encoded.
INDEXED_FEATURES = "coded_features"
# Validation flag column and the fraction of training rows held out for early stopping in boosting.
WATCHED, WATCHED_SHARE = "is_watched", 0.2

# Categorical values are hashed into this many buckets to bound model size without dropping any value.
LEVEL_BUCKETS = 1 << 20

# A fit runs hundreds of short jobs, so tasks need enough cells to amortise launch overhead but must fit in memory.
_MIN_CELLS_PER_TASK = 250_000
_MAX_CELLS_PER_TASK = 16_000_000


@dataclass(frozen=True)
class FeatureSpec:
    """Feature column specification. By default, numeric features are imputed with the training mean and standardised."""

    numeric: Sequence[str]
    categorical: Sequence[str] = ()
    unscaled: Sequence[str] = ()
    zero_if_missing: Sequence[str] = ()


def _level(name: str) -> str:
    """Return SQL that hashes a categorical column to its level. Null is also assigned a level."""
    return f"string(pmod(xxhash64({quoted(name)}), {LEVEL_BUCKETS}))"


def _collect_category_levels(train: DataFrame, names: Sequence[str]) -> list[list[str]]:
    """Collect the sorted levels of each categorical column.

    MLlib requires at least one level, so a column with none gets a placeholder that matches no row.
    """
    if not names:
        return []
    level_rows = (
        melt(train, {name: F.expr(_level(name)) for name in names}, "name", "level")
        .distinct()
        .collect()
    )
    return [
        sorted(level for col_name, level in level_rows if col_name == name) or ["none"]
        for name in names
    ]


def fit_encoder(train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit a pipeline that adds the feature vector: numeric features in order, then one-hot encoded categoricals.

    Every level in the training data gets an indicator regardless of frequency; unseen levels encode as all zeros.
    If there are categorical features, the pipeline also adds ``INDEXED_FEATURES``.
    """
    scaling, levels = run_concurrently(
        train.sparkSession,
        fit_scaling(train, spec.numeric).collect,
        lambda: _collect_category_levels(train, spec.categorical),
    )

    def build_numeric_expr(name: str, mean: float, scale: float) -> str:
        imputed = f"coalesce(double({quoted(name)}), {0.0 if name in spec.zero_if_missing else mean!r}D)"
        return (
            imputed
            if name in spec.unscaled
            else f"({imputed} - {mean!r}D) / {scale!r}D"
        )

    numeric_exprs = {
        name: build_numeric_expr(name, mean or 0.0, scale)
        for name, mean, scale in scaling
    }
    numeric_cols = [f"_number_{i}" for i in range(len(spec.numeric))]
    hash_cols, index_cols, ohe_cols = (
        [f"_{kind}_{i}" for i in range(len(levels))]
        for kind in ("level", "code", "flags")
    )
    exprs = [
        *(numeric_exprs[name] for name in spec.numeric),
        *map(_level, spec.categorical),
    ]
    select_list = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(exprs, numeric_cols + hash_cols)
    )
    stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
    if levels:
        stages += [
            StringIndexerModel.from_labels(*args, handleInvalid="keep")
            for args in zip(levels, hash_cols, index_cols)
        ]
        stages.append(
            OneHotEncoder(inputCols=index_cols, outputCols=ohe_cols).fit(
                PipelineModel(stages).transform(train)
            )
        )
        stages.append(
            VectorAssembler(
                inputCols=numeric_cols + index_cols, outputCol=INDEXED_FEATURES
            )
        )
    return PipelineModel(
        [
            *stages,
            VectorAssembler(inputCols=numeric_cols + ohe_cols, outputCol=FEATURES),
        ]
    )


def validation_flag(identity: Sequence[str]) -> Column:
    """Return the ``WATCHED`` validation flag, hashed from the key columns so duplicates land in the same split."""
    return (
        random_fraction(identity, DEFAULT_SEED, "early stopping") < WATCHED_SHARE
    ).alias(WATCHED)


def checkpoint_training_rows(
    df: DataFrame,
    identity: Sequence[str],
    n_cells: int,
    n_fits: int = 1,
    max_cells: int = _MAX_CELLS_PER_TASK,
) -> DataFrame:
    """Repartition and sort training rows by ``identity``, then checkpoint them so seeded fits are reproducible.

    In tree training, each task sends a histogram per node regardless of its row count. The ``n_fits`` concurrent fits
    therefore split the available cores, with extra partitions only when one would exceed ``max_cells``.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    cores_per_fit = max(math.ceil(cores / n_fits), min(cores, 2))
    n_partitions = max(
        min(math.ceil(n_cells / _MIN_CELLS_PER_TASK), cores_per_fit),
        math.ceil(n_cells / max_cells),
        1,
    )
    return checkpoint(
        df.repartition(n_partitions, *columns(identity)).sortWithinPartitions(
            *columns(identity)
        )
    )


def chain_models(*steps: Transformer) -> PipelineModel:
    """Flatten transformers, such as an encoder and a model, into one pipeline that can be saved to score raw rows."""
    return PipelineModel(
        [stage for step in steps for stage in getattr(step, "stages", [step])]
    )


@dataclass(frozen=True)
class PreparedDataset:
    """An encoded dataset: all ``rows`` with features and target, and the ``train`` split partitioned for fitting."""

    encoder: PipelineModel
    rows: DataFrame
    train: DataFrame
    n_train: int
    n_cells: int
    train_mean: float

    def part(self, name: str) -> DataFrame:
        """Return the rows in the named split."""
        return self.rows.filter(col("split") == name)

    def watching_valid(self, identity: Sequence[str]) -> DataFrame:
        """Return the ``train`` and ``valid`` splits for boosting, with ``valid`` rows flagged for early stopping."""
        train_valid_df = (
            self.rows.filter(col("split").isin("train", "valid"))
            if self.n_train
            else self.train
        )
        return checkpoint_training_rows(
            train_valid_df.withColumn(WATCHED, col("split") == "valid"),
            identity,
            self.n_cells,
        )

    def mean_baseline(self) -> Column:
        """Return a regression baseline that always predicts the training mean."""
        return lit(self.train_mean)

    def majority_baseline(self) -> Column:
        """Return a binary classification baseline that always predicts the majority training label (0 or 1)."""
        return lit(int(self.train_mean > 0.5))

    def pipeline(self, model: Transformer) -> PipelineModel:
        """Chain this dataset's encoder with a model fitted on the dataset."""
        return chain_models(self.encoder, model)


def prepare_dataset(
    df: DataFrame,
    identity: Sequence[str],
    target: str,
    spec: FeatureSpec,
    n_fits: int = 1,
) -> PreparedDataset:
    """Encode a DataFrame with a ``split`` column for ``n_fits`` concurrent fits. The input is evaluated only once."""
    labelled_df = checkpoint(df.withColumn(TARGET, column(target).cast("double")))
    is_train = col("split") == "train"
    encoder, (n_train, train_mean) = run_concurrently(
        df.sparkSession,
        lambda: fit_encoder(labelled_df.filter(is_train), spec),
        labelled_df.filter(is_train).agg(count("*"), avg(TARGET)).first,
    )
    vector_cols = [FEATURES, INDEXED_FEATURES] if spec.categorical else [FEATURES]
    encoded_df = encoder.transform(labelled_df).select(
        *columns(labelled_df.columns), *vector_cols, validation_flag(identity)
    )
    n_cells = n_train * (len(spec.numeric) + len(spec.categorical))
    train = checkpoint_training_rows(
        encoded_df.filter(is_train).drop(*spec.numeric, *spec.categorical),
        identity,
        n_cells,
        n_fits,
    )
    return PreparedDataset(
        encoder, encoded_df, train, n_train, n_cells, train_mean or 0.0
    )
