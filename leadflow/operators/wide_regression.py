"""L2-regularized regression on binary features, for models too large for a single machine.

Spark ML keeps dozens of copies of the weights in one process and broadcasts all weights to every task. Here
examples are partitioned into blocks and weights into shards, and both stay on the executors. In each conjugate
gradient iteration, a block receives the weights for its own feature indices (slots) and returns their
derivatives. Only five sums per iteration are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from leadflow.operators.skew import measure_crowding
from leadflow.sources.scratch import materialize, scratch_space

# Target number of nonzero entries per block, which bounds task memory.
BLOCK_ENTRIES = 6_000_000

# The most frequent features often co-occur, so they get a dense preconditioner. This only speeds up convergence.
COMMON_SLOTS = 256

# Convergence requires the loss to stay within the tolerance for this many iterations.
CALM_STEPS = 10

# Checkpoint interval for the shards, in iterations. Bounds recomputation after an executor is lost.
STEPS_PER_SAVE = 10

# Feature index of the intercept, present in every example, and ID of the shard with the most frequent features.
_INTERCEPT = -1
_COMMON = -1

_ROWS_AT_ONCE = 8192

# Maps margins and labels to the per-example loss and its first and second derivatives.
Loss = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    errors = margins - labels
    return errors**2 / 2, errors, np.ones_like(errors)


def logistic_loss(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the logistic loss and its first two derivatives, for 0/1 labels and log-odds margins."""
    normalizer = np.logaddexp(0, margins)
    probabilities = np.exp(margins - normalizer)
    return (
        normalizer - labels * margins,
        probabilities - labels,
        probabilities * (1 - probabilities),
    )


@dataclass(frozen=True)
class Objective:
    """The total ``loss`` plus an L2 term, ``penalty / 2 * ||w||^2``. ``start`` initializes the unpenalized intercept."""

    loss: Loss
    penalty: float
    start: float


def fit_margins(
    train_df: DataFrame,
    predict_df: DataFrame,
    objective: Objective,
    *,
    alike: str,
    tolerance: float,
    most_steps: int,
) -> tuple[DataFrame, int]:
    """Fit ``label`` on sparse binary ``features``. Return ``predict_df`` with a ``margin``, and the iteration count.

    Both DataFrames need a unique ``serial``. Rows with the same value in column ``alike`` should share their
    rare features. They are co-located so that fewer weights are shuffled, which does not affect the result.
    """
    columns = (
        "serial",
        alike,
        F.array_prepend(F.unwrap_udt("features")["indices"], _INTERCEPT).alias("slots"),
    )
    labelled = train_df.select(*columns, F.col("label").cast("double"))
    with scratch_space(train_df.sparkSession) as scratch:
        rows = scratch.keep(
            labelled.unionByName(predict_df.select(*columns), allowMissingColumns=True)
        )
        frequent_slots = _most_frequent_slots(rows)
        blocks = _build_blocks(rows, alike, frequent_slots).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            shards = _init_shards(blocks, frequent_slots, objective)
            shards, num_iterations = _minimize_loss(
                blocks, shards, objective, tolerance, most_steps, scratch.folder
            )
            block_margins = _with_weights(blocks, shards).map(
                lambda pair: pair[0].margins(pair[1], objective)
            )
            margins = rows.sparkSession.createDataFrame(
                block_margins, "serial array<long>, margin array<double>"
            )
            margins = materialize(
                margins.select(F.inline(F.arrays_zip("serial", "margin")))
            )
            shards.unpersist()
        finally:
            blocks.unpersist()
    return predict_df.join(margins, "serial"), num_iterations


@dataclass(frozen=True)
class _Examples:
    """A sparse binary matrix stored as concatenated block-local feature indices and row lengths. No row is empty."""

    places: np.ndarray
    lengths: np.ndarray

    def per_example(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.places], self.lengths.cumsum() - self.lengths
        )

    def per_slot(self, values: np.ndarray, num_slots: int) -> np.ndarray:
        return np.bincount(self.places, np.repeat(values, self.lengths), num_slots)


@dataclass(frozen=True)
class _Block:
    """A partition of examples and its sorted, distinct ``slots``. ``routes`` maps shard IDs to indices into ``slots``."""

    number: int
    slots: np.ndarray
    routes: dict[int, np.ndarray]
    training: _Examples
    labels: np.ndarray
    unseen: _Examples
    serials: np.ndarray

    def counts(self) -> Iterator[tuple]:
        """Emit, for each shard, its slots that occur in this block and their training example counts."""
        counts = np.bincount(self.training.places, minlength=len(self.slots))
        return (
            (shard_id, (self.number, self.slots[indices], counts[indices]))
            for shard_id, indices in self.routes.items()
        )

    def overlaps(self, frequent_slots: np.ndarray) -> np.ndarray:
        """Return the co-occurrence matrix of ``frequent_slots`` over the training examples."""
        columns = np.where(
            np.isin(self.slots, frequent_slots),
            np.searchsorted(frequent_slots, self.slots),
            len(frequent_slots),
        )
        cooccurrence = np.zeros((len(frequent_slots) + 1,) * 2)
        offset = 0
        for batch_start in range(0, len(self.labels), _ROWS_AT_ONCE):
            lengths = self.training.lengths[batch_start : batch_start + _ROWS_AT_ONCE]
            row_indices = np.repeat(np.arange(len(lengths)), lengths)
            indicators = np.zeros((len(lengths), len(cooccurrence)), np.float32)
            indicators[
                row_indices,
                columns[self.training.places[offset : offset + len(row_indices)]],
            ] = 1
            cooccurrence += indicators.T @ indicators
            offset += len(row_indices)
        return cooccurrence[:-1, :-1]

    def derivatives(
        self, messages: list[tuple], objective: Objective
    ) -> Iterator[tuple]:
        """Emit each shard's gradient and Hessian-vector product. Only one shard gets the loss, to avoid double counting."""
        weights, direction = self._received(messages)
        losses, gradients, hessians = objective.loss(
            objective.start + self.training.per_example(weights), self.labels
        )
        hessian_products = hessians * self.training.per_example(direction)
        derivatives = np.array(
            [
                self.training.per_slot(values, len(self.slots))
                for values in (gradients, hessian_products)
            ]
        )
        for shard_id, indices in self.routes.items():
            yield shard_id, (
                self.number,
                derivatives[:, indices],
                losses.sum() if shard_id == _COMMON else 0.0,
            )

    def margins(
        self, messages: list[tuple], objective: Objective
    ) -> tuple[list[int], list[float]]:
        weights, _ = self._received(messages)
        return (
            self.serials.tolist(),
            (objective.start + self.unseen.per_example(weights)).tolist(),
        )

    def _received(self, messages: list[tuple]) -> np.ndarray:
        weights_and_direction = np.zeros((2, len(self.slots)))
        for shard_id, values in messages:
            weights_and_direction[:, self.routes[shard_id]] = values
        return weights_and_direction


@dataclass(frozen=True)
class _Shard:
    """Optimizer state for a subset of slots. ``routes`` maps each block ID to the shard-local indices it uses.

    ``scale`` is the preconditioner, an approximate inverse Hessian: dense for the frequent slots, otherwise diagonal.
    ``bend`` is the Hessian-vector product with ``direction``, and ``earlier`` holds the weights before the last step.
    """

    number: int
    routes: dict[int, np.ndarray]
    penalty: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    direction: np.ndarray
    gradient: np.ndarray
    bend: np.ndarray
    loss: float = 0.0

    def messages(self) -> Iterator[tuple]:
        weights_and_direction = np.array([self.weights, self.direction])
        return (
            (block_id, (self.number, weights_and_direction[:, indices]))
            for block_id, indices in self.routes.items()
        )

    def with_derivatives(self, messages: list[tuple]) -> _Shard:
        derivatives = self.penalty * np.array([self.weights, self.direction])
        total_loss = derivatives[0] @ self.weights / 2
        for block_id, values, loss in messages:
            derivatives[:, self.routes[block_id]] += values
            total_loss += loss
        return replace(
            self, gradient=derivatives[0], bend=derivatives[1], loss=total_loss
        )

    def sums(self) -> np.ndarray:
        """Return the loss and the dot products of ``gradient`` and ``bend`` with ``direction`` and preconditioned ``bend``."""
        derivatives = np.array([self.gradient, self.bend])
        return np.array(
            [
                self.loss,
                *derivatives @ self.direction,
                *derivatives @ self._scaled(self.bend),
            ]
        )

    def advanced(self, length: float, momentum: float) -> _Shard:
        direction = momentum * self.direction - self._scaled(
            self.gradient + length * self.bend
        )
        return replace(
            self,
            weights=self.weights + length * self.direction,
            earlier=self.weights,
            direction=direction,
        )

    def halfway_back(self) -> _Shard:
        return replace(
            self,
            weights=(self.earlier + self.weights) / 2,
            direction=self.weights - self.earlier,
        )

    def _scaled(self, values: np.ndarray) -> np.ndarray:
        return self.scale @ values if self.number == _COMMON else self.scale * values


def _most_frequent_slots(rows: DataFrame) -> np.ndarray:
    """Return the most frequent slots in the training data, including the intercept, sorted by index."""
    counts = (
        rows.filter(F.col("label").isNotNull())
        .select(F.explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
    )
    return np.sort(
        [
            row.slot
            for row in counts.orderBy(F.desc("count"), "slot")
            .limit(COMMON_SLOTS)
            .collect()
        ]
    )


def _build_blocks(rows: DataFrame, alike: str, frequent_slots: np.ndarray) -> RDD:
    """Group examples into blocks keyed by ID, one per partition. The block count is a multiple of the core count."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = num_cores * math.ceil(
        rows.agg(F.sum(F.size("slots"))).first()[0] / BLOCK_ENTRIES / num_cores
    )
    serialized = (
        rows.select(
            _block_id(rows, alike, num_blocks).alias("block"),
            "serial",
            "label",
            "slots",
        )
        .repartitionById(num_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            _serialize_block,
            "block int, slots binary, places binary, lengths binary, labels binary, serials binary",
        )
    )
    return serialized.rdd.map(
        lambda row: (row.block, _deserialize_block(row, frequent_slots, num_blocks))
    ).partitionBy(num_blocks)


def _block_id(rows: DataFrame, alike: str, num_blocks: int) -> Column:
    skew_profile = measure_crowding(rows, [alike], "serial")
    salt = F.pmod(
        F.xxhash64("serial"), skew_profile.pieces_of_row() if skew_profile else 1
    )
    return F.pmod(F.xxhash64(alike, salt), num_blocks).cast("int")


def _serialize_block(rows: pa.Table) -> pa.Table:
    slot_lists = rows["slots"].combine_chunks()
    encoded = slot_lists.flatten().dictionary_encode()
    slots, ranks = np.unique(encoded.dictionary, return_inverse=True)
    arrays = {
        "slots": slots,
        "places": ranks.astype(np.int32)[encoded.indices.to_numpy()],
        "lengths": slot_lists.value_lengths().to_numpy(),
        "labels": rows["label"].to_numpy(),
        "serials": rows["serial"].to_numpy(),
    }
    return pa.table(
        {
            "block": rows["block"][:1],
            **{name: [array.tobytes()] for name, array in arrays.items()},
        }
    )


def _deserialize_block(row: Row, frequent_slots: np.ndarray, num_shards: int) -> _Block:
    slots, indices, lengths = (
        np.frombuffer(row[name], np.int32) for name in ("slots", "places", "lengths")
    )
    labels = np.frombuffer(row.labels)
    serials = np.frombuffer(row.serials, np.int64)
    shard_ids = np.where(np.isin(slots, frequent_slots), _COMMON, slots % num_shards)
    routes = {
        shard_id: np.flatnonzero(shard_ids == shard_id)
        for shard_id in np.unique(shard_ids).tolist()
    }
    has_label = ~np.isnan(labels)
    training, unseen = (
        _Examples(indices[np.repeat(mask, lengths)], lengths[mask])
        for mask in (has_label, ~has_label)
    )
    return _Block(
        row.block,
        slots,
        routes,
        training,
        labels[has_label],
        unseen,
        serials[~has_label],
    )


def _init_shards(blocks: RDD, frequent_slots: np.ndarray, objective: Objective) -> RDD:
    """Create the shards, keyed by ID, with a zero weight for every slot in use."""
    cooccurrence = (
        blocks.values()
        .map(lambda block: block.overlaps(frequent_slots))
        .treeReduce(add)
    )
    _, _, (curvature,) = objective.loss(np.array([objective.start]), np.zeros(1))

    def build_shard(shard_id: int, messages: Iterable[tuple]) -> tuple[int, _Shard]:
        block_ids, slots_per_block, counts = zip(*messages)
        slots, indices = np.unique(np.concatenate(slots_per_block), return_inverse=True)
        penalty = np.where(slots == _INTERCEPT, 0.0, objective.penalty)
        if shard_id == _COMMON:
            preconditioner = np.linalg.inv(curvature * cooccurrence + np.diag(penalty))
        else:
            preconditioner = 1 / (
                curvature * np.bincount(indices, np.concatenate(counts)) + penalty
            )
        routes = {
            block_id: np.searchsorted(slots, block_slots)
            for block_id, block_slots in zip(block_ids, slots_per_block)
        }
        return shard_id, _Shard(
            shard_id, routes, penalty, preconditioner, *np.zeros((5, len(slots)))
        )

    counts_by_shard = (
        blocks.values().flatMap(_Block.counts).groupByKey(blocks.getNumPartitions())
    )
    return counts_by_shard.map(
        lambda pair: build_shard(*pair), preservesPartitioning=True
    )


def _minimize_loss(
    blocks: RDD,
    shards: RDD,
    objective: Objective,
    tolerance: float,
    most_steps: int,
    checkpoint_dir: str,
) -> tuple[RDD, int]:
    """Run conjugate gradient until convergence or ``most_steps`` iterations. Return the shards and iteration count."""
    losses, candidate = [], shards
    for step in range(1, most_steps + 1):
        derivatives = _with_weights(blocks, candidate).flatMap(
            lambda pair: pair[0].derivatives(pair[1], objective)
        )
        previous = shards
        shards = _route_messages(candidate, derivatives).mapValues(
            lambda pair: _Shard.with_derivatives(*pair)
        )
        if step % STEPS_PER_SAVE == 0:
            shards.saveAsPickleFile(f"{checkpoint_dir}/step-{step}")
            shards = blocks.context.pickleFile(
                f"{checkpoint_dir}/step-{step}"
            ).partitionBy(blocks.getNumPartitions())
        shards.persist(StorageLevel.MEMORY_AND_DISK)
        loss, slope, curvature, momentum_base, momentum_slope = (
            shards.values().map(_Shard.sums).sum()
        )
        previous.unpersist()

        if losses and not loss <= losses[-1] * (1 + tolerance):
            candidate = shards.mapValues(_Shard.halfway_back)
            continue
        losses.append(loss)
        if (
            len(losses) > CALM_STEPS
            and losses[-CALM_STEPS - 1] - loss <= tolerance * loss
        ):
            break
        # The search direction starts at zero, so the first iteration only initializes it.
        step_size = -slope / curvature if curvature else 0.0
        momentum = (
            (momentum_base + step_size * momentum_slope) / curvature
            if curvature
            else 0.0
        )
        candidate = shards.mapValues(
            partial(_Shard.advanced, length=step_size, momentum=momentum)
        )
    return shards, step


def _with_weights(blocks: RDD, shards: RDD) -> RDD:
    return _route_messages(blocks, shards.values().flatMap(_Shard.messages)).values()


def _route_messages(receivers: RDD, messages: RDD) -> RDD:
    """Pair each block or shard with its messages, sorted by sender. Co-partitioning means only messages are shuffled."""

    def split_receiver_and_messages(items: Iterable) -> tuple:
        (receiver,) = (item for item in items if not isinstance(item, tuple))
        return receiver, sorted(
            (item for item in items if isinstance(item, tuple)),
            key=lambda message: message[0],
        )

    num_partitions = receivers.getNumPartitions()
    return (
        receivers.union(messages.partitionBy(num_partitions))
        .groupByKey(num_partitions)
        .mapValues(split_receiver_and_messages)
    )
