"""The modelling table: column roles, complete cases, the season split, standardisation.

Roles come from the dataset's schema: a fixed set of identifier names, the label, every
other numeric column as a feature and non-numeric columns dropped. Rows must be complete
(no null or NaN feature, label or trailing 3-game mean) to train or score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import naming
from panelcast.operators.filters import complete_rows

# Inclusive season ranges of the time-based split.
SPLITS = (("train", 2015, 2021), ("validation", 2022, 2022), ("test", 2023, 2024))

ROLE_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType(), False),
    T.StructField("ordinal", T.IntegerType(), True),
    T.StructField("role", T.StringType(), False),
])


@dataclass(frozen=True)
class Roles:
    ids: tuple[str, ...]
    features: tuple[str, ...]
    label: str
    dropped: tuple[str, ...]

    @property
    def frame_columns(self) -> list[str]:
        return [*self.ids, *self.features, self.label]


def model_roles(df: DataFrame, label: str = naming.LABEL,
                id_columns: Sequence[str] = naming.MODEL_ID_COLUMNS) -> Roles:
    """Identifier, feature, label and dropped columns of a dataset, in dataset order."""
    ids, features, dropped = [], [], []
    id_set = set(id_columns)
    for f in df.schema.fields:
        if f.name == label:
            continue
        if f.name in id_set:
            ids.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            features.append(f.name)
        else:
            dropped.append(f.name)
    ordered_ids = [c for c in id_columns if c in ids]
    return Roles(tuple(ordered_ids), tuple(features), label, tuple(dropped))


def feature_roles(spark: SparkSession, df: DataFrame, label: str = naming.LABEL) -> DataFrame:
    """One row per dataset column: its role and its position in the model frame (1-based)."""
    roles = model_roles(df, label)
    ordinal = {c: i + 1 for i, c in enumerate(roles.frame_columns)}
    role_of = {**{c: "id" for c in roles.ids}, **{c: "feature" for c in roles.features},
               label: "label", **{c: "dropped" for c in roles.dropped}}
    rows = [(c, ordinal.get(c), role_of[c]) for c in df.columns if c in role_of]
    return spark.createDataFrame(rows, ROLE_SCHEMA)


def complete_cases(df: DataFrame, label: str = naming.LABEL) -> DataFrame:
    """Rows with every ``*_rolling_3`` column, every feature and the label present."""
    roles = model_roles(df, label)
    rolling3 = [c for c in df.columns if c.endswith("_rolling_3")]
    required = list(dict.fromkeys([*rolling3, *roles.features, label]))
    return complete_rows(df, required)


def model_frame(df: DataFrame, label: str = naming.LABEL) -> DataFrame:
    """Complete rows with ids, then features in dataset order, then the label."""
    roles = model_roles(df, label)
    return complete_cases(df, label).select(*roles.frame_columns)


def split_column(splits: Sequence[tuple[str, int, int]] = SPLITS, season: str = "season"):
    expr = None
    for name, lo, hi in splits:
        cond = F.col(season).between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def time_split(df: DataFrame, splits: Sequence[tuple[str, int, int]] = SPLITS) -> DataFrame:
    """Add ``split`` by inclusive season range; rows of other seasons are dropped."""
    return df.withColumn("split", split_column(splits)).filter(F.col("split").isNotNull())


def _moments(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row: arrays ``mean`` and ``std_pop`` of the features over complete training rows.

    MLlib's ``Summarizer`` aggregates one vector column (a single compact aggregate however
    many features there are); population deviations follow from its sample variance and
    the row count.
    """
    vectors = VectorAssembler(inputCols=[f"_f{i}" for i in range(len(features))], outputCol="_v") \
        .transform(train.select(*[F.col(f).cast("double").alias(f"_f{i}") for i, f in enumerate(features)]))
    summary = vectors.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("_v")).alias("s"))
    n = F.col("s.count").cast("double")
    pop = F.transform(vector_to_array(F.col("s.variance")),
                      lambda v: F.sqrt(F.greatest(v * (n - F.lit(1.0)) / n, F.lit(0.0))))
    return summary.select(vector_to_array(F.col("s.mean")).alias("mean"), pop.alias("std_pop"))


def standardize_stats(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: mean, population deviation and scale (the deviation, or 1 if it is 0).

    One aggregation over the (complete) training rows, unpivoted to one row per feature.
    """
    names = F.array(*[F.lit(f) for f in features])
    rows = _moments(train, features).select(
        F.posexplode(F.arrays_zip(F.col("mean").alias("mean"), F.col("std_pop").alias("std_pop"))).alias("_pos", "r"))
    out = rows.select(F.element_at(names, F.col("_pos") + 1).alias("feature"), "_pos",
                      F.col("r.mean").alias("mean"), F.col("r.std_pop").alias("std_pop"))
    return (out.withColumn("scale", F.when(F.col("std_pop") == 0, F.lit(1.0)).otherwise(F.col("std_pop")))
            .orderBy("_pos").drop("_pos"))


@dataclass(frozen=True)
class Standardizer:
    """Training means and scales; applied unchanged to every other split."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    std_pop: tuple[float, ...]

    def columns(self) -> list:
        return [((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f)
                for f, m, s in zip(self.features, self.means, self.scales)]


def fit_standardizer(train: DataFrame, features: Sequence[str]) -> Standardizer:
    """Collect the per-feature statistics (two numbers per feature) to the driver."""
    row = _moments(train, features).first()
    if row is None or row["mean"] is None or not len(row["mean"]):
        raise ValueError("no training rows to standardise")
    means = tuple(float(v) for v in row["mean"])
    std = tuple(float(v) for v in row["std_pop"])
    scales = tuple(1.0 if s == 0 else s for s in std)
    return Standardizer(tuple(features), means, scales, std)
