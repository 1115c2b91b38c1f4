"""A two-layer ReLU regressor trained data-parallel with mini-batch Adam.

Training rows are standardised in Spark, hashed into a fixed number of shards (so the
result does not depend on how Spark partitions the data), sorted by a row hash inside
each shard and checkpointed once. Every shard has a task of its own and an equal share of the
rows, so the number of shards is the number of tasks that train side by side.

Every round is one Spark job: ``mapInPandas`` streams each shard's Arrow batches, trains a local
copy of the network (a few epochs of mini-batch Adam, batches shuffled per epoch within blocks of
rows) and returns its weights and Adam moments; the driver averages them by row count (federated
averaging, McMahan et al. 2017; Adam, Kingma and Ba 2015). The same job scores the held-out rows with
the incoming weights, which drives early stopping on held-out R-squared. Only weights and a few
sums per shard reach the driver; the rows never do.

Loss per batch: half the mean squared error plus ``l2 / 2 * |W|^2 / batch rows``.
Initialisation: Glorot-uniform weights and biases, seeded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.models.frame import Standardizer

EPOCH_SCHEMA = T.StructType([
    T.StructField("n_train", T.LongType()),
    T.StructField("ho_n", T.LongType()),
    T.StructField("ho_sse", T.DoubleType()),
    T.StructField("ho_sy", T.DoubleType()),
    T.StructField("ho_syy", T.DoubleType()),
    T.StructField("steps", T.DoubleType()),
    T.StructField("state", T.BinaryType()),
])

SAVED_SCHEMA = ("features array<string>, means array<double>, scales array<double>, std_pop array<double>, "
                "hidden array<int>, weights binary")


@dataclass(frozen=True)
class MLPConfig:
    hidden: tuple[int, ...] = (64, 32)
    l2: float = 1e-4
    batch_size: int = 256
    max_epochs: int = 200
    learning_rate: float = 1e-3
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-8
    holdout_fraction: float = 0.1
    patience: int = 10
    tol: float = 1e-4
    seed: int = 0
    shards: int = 4  # copies trained side by side, each in a task of its own
    shard_rows: int = 16384  # rows of a shard that a task holds at once
    local_epochs: int = 4  # epochs that a copy trains before the copies are averaged


def layer_sizes(n_inputs: int, hidden: Sequence[int]) -> list[int]:
    return [n_inputs, *hidden, 1]


def init_params(sizes: Sequence[int], seed: int) -> list[np.ndarray]:
    """Glorot-uniform weights and biases: [W1, b1, W2, b2, ...]."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = math.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        params.append(rng.uniform(-bound, bound, fan_out))
    return params


def forward(params: Sequence[np.ndarray], x: np.ndarray) -> list[np.ndarray]:
    """Activations of every layer; the last is the (n, 1) prediction."""
    acts = [x]
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = acts[-1] @ params[2 * i] + params[2 * i + 1]
        acts.append(np.maximum(z, 0.0) if i < n_layers - 1 else z)
    return acts


def predict(params: Sequence[np.ndarray], x: np.ndarray) -> np.ndarray:
    return forward(params, x)[-1][:, 0]


def loss_and_grads(params: Sequence[np.ndarray], x: np.ndarray, y: np.ndarray, l2: float
                   ) -> tuple[float, list[np.ndarray]]:
    """Half mean squared error plus the L2 penalty, and its gradients."""
    n = x.shape[0]
    acts = forward(params, x)
    pred = acts[-1][:, 0]
    n_layers = len(params) // 2
    weights = [params[2 * i] for i in range(n_layers)]
    loss = 0.5 * float(np.mean((pred - y) ** 2)) + 0.5 * l2 * sum(float(np.sum(w * w)) for w in weights) / n
    grads: list = [None] * len(params)
    delta = (pred - y)[:, None]
    for i in range(n_layers - 1, -1, -1):
        grads[2 * i] = (acts[i].T @ delta + l2 * params[2 * i]) / n
        grads[2 * i + 1] = delta.mean(axis=0)
        if i > 0:
            delta = (delta @ params[2 * i].T) * (acts[i] > 0)
    return loss, grads


def pack(arrays: Sequence[np.ndarray]) -> bytes:
    return np.concatenate([a.ravel() for a in arrays]).astype(np.float64).tobytes()


def unpack(blob: bytes, like: Sequence[np.ndarray]) -> list[np.ndarray]:
    flat = np.frombuffer(blob, dtype=np.float64)
    out, pos = [], 0
    for a in like:
        out.append(flat[pos:pos + a.size].reshape(a.shape).copy())
        pos += a.size
    return out


@dataclass
class MLPModel:
    scaler: Standardizer
    params: list[np.ndarray]
    config: MLPConfig
    history: list[tuple[int, float, float]] = field(default_factory=list)  # epoch, holdout r2, best

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    def prediction(self) -> Column:
        """Arrow-batched scoring of the standardised features."""
        params = [p.copy() for p in self.params]

        @F.pandas_udf(T.DoubleType())
        def score(x: pd.DataFrame) -> pd.Series:
            return pd.Series(predict(params, x.to_numpy(dtype=np.float64)))

        return score(F.struct(*[c.alias(f"_x{i}") for i, c in enumerate(self.scaler.columns())]))

    def prediction_from_columns(self, raw: Sequence[Column]) -> Column:
        """Score unstandardised feature columns (in ``features`` order)."""
        params = [p.copy() for p in self.params]
        means = np.asarray(self.scaler.means)
        scales = np.asarray(self.scaler.scales)

        @F.pandas_udf(T.DoubleType())
        def score(x: pd.DataFrame) -> pd.Series:
            return pd.Series(predict(params, (x.to_numpy(dtype=np.float64) - means) / scales))

        return score(F.struct(*[c.alias(f"_r{i}") for i, c in enumerate(raw)]))


def save_network(model: MLPModel, spark: SparkSession, path: str) -> None:
    """Write the weights, the feature order and the standardisation as a one-row table."""
    scaler = model.scaler
    row = (list(scaler.features), *(list(map(float, v)) for v in (scaler.means, scaler.scales, scaler.std_pop)),
           list(model.config.hidden), pack(model.params))
    spark.createDataFrame([row], SAVED_SCHEMA).coalesce(1).write.parquet(path)


def load_network(spark: SparkSession, path: str) -> MLPModel:
    """A network written by :func:`save_network`, ready to score."""
    row = spark.read.parquet(path).first()
    scaler = Standardizer(*(tuple(row[c]) for c in ("features", "means", "scales", "std_pop")))
    config = MLPConfig(hidden=tuple(row["hidden"]))
    shapes = init_params(layer_sizes(len(scaler.features), config.hidden), config.seed)
    return MLPModel(scaler, unpack(row["weights"], shapes), config)


def _shard_key(seed: int, columns: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def prepare_training_rows(train: DataFrame, scaler: Standardizer, label: str, config: MLPConfig,
                          key_columns: Sequence[str]) -> DataFrame:
    """Standardised rows with shard, holdout flag and in-shard order; checkpointed once.

    Each partition is one shard.
    """
    h = _shard_key(config.seed, key_columns)
    holdout_cut = int(round(config.holdout_fraction * 10_000))
    rows = train.select(
        *[c.alias(f"_x{i}") for i, c in enumerate(scaler.columns())],
        F.col(label).cast("double").alias("y"),
        F.pmod(h, F.lit(config.shards)).cast("int").alias("shard"),
        (F.pmod(_shard_key(config.seed + 1, key_columns), F.lit(10_000)) < holdout_cut).alias("holdout"),
        _shard_key(config.seed + 2, key_columns).alias("order"),
    )
    rows = rows.repartitionById(config.shards, "shard").sortWithinPartitions("order", "y")
    return rows.checkpoint(eager=True)


class _Adam:
    """Adam state of one model copy."""

    def __init__(self, params, moments, step, config: MLPConfig):
        n = len(params)
        self.p = [q.copy() for q in params]
        self.m = [q.copy() for q in moments[:n]]
        self.v = [q.copy() for q in moments[n:]]
        self.t = step
        self.c = config

    def update(self, grads) -> None:
        c = self.c
        self.t += 1
        lr = c.learning_rate * math.sqrt(1 - c.beta2 ** self.t) / (1 - c.beta1 ** self.t)
        for i, g in enumerate(grads):
            self.m[i] = c.beta1 * self.m[i] + (1 - c.beta1) * g
            self.v[i] = c.beta2 * self.v[i] + (1 - c.beta2) * g * g
            self.p[i] = self.p[i] - lr * self.m[i] / (np.sqrt(self.v[i]) + c.epsilon)

    def epoch(self, x: np.ndarray, y: np.ndarray, epoch: int, shard: int, block: int) -> None:
        """One pass over a block of the shard in seeded random order, mini-batches of ``batch_size``."""
        order = np.random.default_rng([self.c.seed, epoch, shard, block]).permutation(len(y))
        size = min(self.c.batch_size, len(y))
        for i in range(0, len(y), size):
            idx = order[i:i + size]
            self.update(loss_and_grads(self.p, x[idx], y[idx], self.c.l2)[1])


def _holdout_sums(params, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    if not len(y):
        return np.zeros(4)
    err = y - predict(params, x)
    return np.array([len(y), float(err @ err), float(y.sum()), float(y @ y)])


def _r2_from_sums(sums: np.ndarray) -> float:
    n, sse, sy, syy = sums
    if n == 0:
        return float("nan")
    sst = syy - sy * sy / n
    if sst <= 0:
        return 1.0 if sse == 0 else 0.0
    return 1.0 - sse / sst


def _blocks(batches: Iterator[pd.DataFrame], n_inputs: int, block_rows: int):
    """Yield (shard, x_train, y_train, x_holdout, y_holdout) for every ``block_rows`` rows of each shard in order."""
    xcols = [f"_x{i}" for i in range(n_inputs)]
    current, parts, held = None, [], 0

    def done(shard, frames):
        pdf = pd.concat(frames, ignore_index=True)
        ho = pdf["holdout"].to_numpy(dtype=bool)
        x = pdf[xcols].to_numpy(dtype=np.float64)
        y = pdf["y"].to_numpy(dtype=np.float64)
        return int(shard), x[~ho], y[~ho], x[ho], y[ho]

    for pdf in batches:
        for shard, part in pdf.groupby("shard", sort=False):
            if parts and shard != current:
                yield done(current, parts)
                parts, held = [], 0
            current = shard
            while len(part):
                taken = part.iloc[:block_rows - held]
                part = part.iloc[len(taken):]
                parts.append(taken)
                held += len(taken)
                if held == block_rows:
                    yield done(current, parts)
                    parts, held = [], 0
    if parts:
        yield done(current, parts)


def _epoch_fn(params: list[np.ndarray], moments: list[np.ndarray], config: MLPConfig,
              epoch: int, step0: int):
    """One round from ``epoch`` on: every shard trains a copy for a few epochs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total_n, steps, ho = 0, 0.0, np.zeros(4)
        acc = None
        blocks = _blocks(batches, params[0].shape[0], config.shard_rows)
        for shard, held in groupby(blocks, key=lambda block: block[0]):
            opt, n = _Adam(params, moments, step0, config), 0
            for i, (_, x, y, hx, hy) in enumerate(held):
                ho += _holdout_sums(params, hx, hy)
                for passed in range(config.local_epochs if len(y) else 0):
                    opt.epoch(x, y, epoch + passed, shard, i)
                n += len(y)
            if not n:
                continue
            state = [a * n for a in opt.p + opt.m + opt.v]
            acc = state if acc is None else [a + b for a, b in zip(acc, state)]
            total_n += n
            steps += (opt.t - step0) * n
        if acc is None and not ho[0]:
            return
        yield pd.DataFrame({"n_train": [total_n], "ho_n": [int(ho[0])], "ho_sse": [ho[1]],
                            "ho_sy": [ho[2]], "ho_syy": [ho[3]], "steps": [steps],
                            "state": [pack(acc) if acc is not None else b""]})

    return run


def fit_mlp(train: DataFrame, scaler: Standardizer, label: str, key_columns: Sequence[str],
            config: MLPConfig = MLPConfig()) -> MLPModel:
    """Train on ``train`` with early stopping on a hashed 10% holdout; keep the best weights.

    Held-out R-squared is measured whenever the copies are averaged; training stops after
    ``patience`` epochs without an improvement of ``tol`` and returns the best weights seen.
    """
    data = prepare_training_rows(train, scaler, label, config, key_columns)
    params = init_params(layer_sizes(len(scaler.features), config.hidden), config.seed)
    moments = [np.zeros_like(p) for p in params] * 2
    best_params, best_score, stale, step = [p.copy() for p in params], -math.inf, 0, 0
    history: list[tuple[int, float, float]] = []
    n_params = len(params)
    for epoch in range(0, config.max_epochs + config.local_epochs, config.local_epochs):
        rows = data.mapInPandas(_epoch_fn(params, moments, config, epoch, step), EPOCH_SCHEMA).collect()
        # The held-out rows are scored with the weights that entered this round.
        score = _r2_from_sums(np.array([sum(r[k] for r in rows) for k in ("ho_n", "ho_sse", "ho_sy", "ho_syy")]))
        if epoch > 0:
            stale = 0 if score > best_score + config.tol else stale + config.local_epochs
            if score > best_score:
                best_score, best_params = score, [p.copy() for p in params]
            history.append((epoch, score, best_score))
            if stale > config.patience or epoch >= config.max_epochs:
                break
        total = sum(r["n_train"] for r in rows)
        if total == 0:
            break
        summed = None
        for r in rows:
            if r["n_train"]:
                st = unpack(r["state"], params + moments)
                summed = st if summed is None else [a + b for a, b in zip(summed, st)]
        merged = [a / total for a in summed]
        params, moments = merged[:n_params], merged[n_params:]
        step += max(int(round(sum(r["steps"] for r in rows) / total)), 1)
    return MLPModel(scaler, best_params, config, history)


def history_table(model: MLPModel, spark) -> DataFrame:
    """Training history: held-out R-squared whenever the copies were averaged, and the best so far."""
    return spark.createDataFrame(
        [(e, float(s), float(b)) for e, s, b in model.history],
        "epoch int, holdout_r2 double, best_holdout_r2 double")
