"""Block storage for training data, and the one Spark job that training runs on it: summing over a round's blocks.

Rows are hash-partitioned into blocks by key. Each block is therefore a random sample whose size doesn't grow with the
dataset and whose contents don't depend on row order or storage layout. Blocks are written to shared storage and
tasks are stateless, so Spark can reload or recompute data after an executor failure.

Spark sizes its buffers by row count, so each block is stored as several small slices that a task streams through.
When shared storage is mounted on every node, Spark distributes file paths and each task reads its files directly.
This avoids copying every slice through the JVM on each pass.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from coursecast.functions.sql import array_expr, quoted
from coursecast.learning.model import Model
from coursecast.learning.objectives import Sums
from coursecast.learning.recipe import TrainingConfig
from coursecast.schema import ROW_KEY
from coursecast.session import new_session_with_settings, get_shuffle_partitions
from coursecast.sources.folders import scratch_tables

TRAIN, VALIDATION = "train", "validation"

# Block size for full-batch training, where the gradient doesn't depend on how rows are partitioned.
ROWS_PER_BLOCK = 16_384
_BLOCKS_PER_FILE = 64
# Maximum number of partial sums merged by one task or collected to the driver.
FAN_IN = 64
_GC_FREEZE_THRESHOLD = 20_000
_VALIDATION_ROUND = -1

SLICE_BYTES = 256 << 10
_CACHED_BYTES_PER_CORE = 64 << 20
_WRITE_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "4",
    "maxRecordsPerFile": "0",
}
_READ_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "1",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
    # Prevent file splitting so that a block's slices reach one task in order, and spread files evenly across cores.
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionBytes": str(1 << 62),
    # A round's tasks are known in advance, so adaptive query execution would only add overhead.
    "spark.sql.adaptive.enabled": "false",
}

_MATRICES = ("inputs", "targets", "weights")
_SLICE_SCHEMA = "number bigint, split string, slice bigint, rows bigint, inputs binary, targets binary, weights binary"
_PARTIAL_SUMS_SCHEMA = StructType(
    [StructField("task", LongType()), StructField("sums", BinaryType())]
)


class Block(NamedTuple):
    """A block of rows, stored as input, target and weight matrices with the same row count."""

    number: int
    inputs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def shuffled(self, rng: np.random.Generator) -> Block:
        indices = rng.permutation(len(self.inputs))
        return Block(
            self.number, *(matrix.take(indices, axis=0) for matrix in self[1:])
        )

    def pieces(self, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start in range(0, len(self.inputs), rows):
            row_slice = slice(start, start + rows)
            yield self.inputs[row_slice], self.targets[row_slice], self.weights[
                row_slice
            ]


class SequentialTask(NamedTuple):
    """A task that sequentially processes all blocks assigned to a worker in one round."""

    through: Callable[[Iterable[Block]], Sums]


BlockTask = Callable[[Block], Sums] | SequentialTask


def block_count(rows: int, recipe: TrainingConfig) -> int:
    """Compute the block count from only the row count and config, so that cluster size doesn't affect the model."""
    num_shards = recipe.workers * recipe.rounds(rows)
    rows_per_block = (
        recipe.steps_per_round * recipe.batch_size
        if recipe.batch_size
        else ROWS_PER_BLOCK
    )
    return num_shards * math.ceil(rows / (num_shards * rows_per_block))


def _file_count(spark: SparkSession, blocks: int) -> int:
    """Choose a file count that is balanced across cores and grows with the data, up to about the shuffle partition count."""
    num_cores = spark.sparkContext.defaultParallelism
    target_file_count = min(
        math.ceil(blocks / _BLOCKS_PER_FILE), get_shuffle_partitions(spark)
    )
    return min(blocks, num_cores * math.ceil(target_file_count / num_cores))


def _serialize_block(block: Block, split: str, single_slice: bool) -> pa.Table:
    rows_per_slice = (
        len(block.inputs)
        if single_slice
        else max(1, SLICE_BYTES // sum(matrix[0].nbytes for matrix in block[1:]))
    )
    slices = [
        {
            "number": block.number,
            "split": split,
            "slice": slice_index,
            "rows": len(matrices[0]),
        }
        | {name: matrix.tobytes() for name, matrix in zip(_MATRICES, matrices)}
        for slice_index, matrices in enumerate(block.pieces(rows_per_slice))
    ]
    return pa.Table.from_pylist(slices)


def _has_local_paths(df: DataFrame) -> bool:
    """Check whether all input files have local filesystem paths, which any process can open directly."""
    return all(urlsplit(uri)[:2] == ("file", "") for uri in df.inputFiles())


def _read_slices(listings: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (
        uri for listing in listings for uri in listing["file_path"].to_pylist()
    ):
        with pq.ParquetFile(
            unquote(urlsplit(uri).path), memory_map=True
        ) as parquet_file:
            yield from parquet_file.iter_batches(batch_size=1, use_threads=False)


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], precision: str
) -> Iterator[tuple[str, Block]]:
    """Reassemble a stream of slices into ``(split, block)`` pairs, holding one block in memory at a time."""

    def iter_slices() -> Iterator[tuple[str, int, list[np.ndarray]]]:
        for batch in batches:
            for split, block_id, num_rows, *buffers in zip(
                *(batch[c] for c in ("split", "number", "rows", *_MATRICES))
            ):
                matrices = [
                    np.frombuffer(b.as_buffer(), precision).reshape(
                        num_rows.as_py(), -1
                    )
                    for b in buffers
                ]
                yield split.as_py(), block_id.as_py(), matrices

    for (split, block_id), slices in groupby(iter_slices(), itemgetter(0, 1)):
        yield split, Block(
            block_id, *map(np.concatenate, zip(*map(itemgetter(2), slices)))
        )


def _merge_sums(partials: Iterable[Mapping[str, Sums]]) -> dict[str, Sums]:
    totals: dict[str, Sums] = {}
    for partial in partials:
        for split, sums in partial.items():
            total = totals.setdefault(split, {})
            total |= {
                name: total[name] + value if name in total else value
                for name, value in sums.items()
            }
    return totals


def _merge_partial_sums(partials: pa.Table) -> dict[str, Sums]:
    """Merge partial sums in task order so that results are bitwise reproducible."""
    return _merge_sums(
        pickle.loads(sums.as_buffer()) for sums in partials.sort_by("task")["sums"]
    )


def _freeze_imports() -> None:
    """Freeze imported library objects to exclude them from later garbage collections.

    Spark's Python workers collect garbage after every task and spend most of that time scanning imported libraries.
    Freezing them once saves about 60 ms of CPU time per task.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


@dataclass(frozen=True)
class Blocks:
    """A table of serialized block slices, with separate files for each of the ``rounds``.

    With multiple rounds, validation blocks also get their own partition, so each job scans only the rows it needs.
    If ``tasks_open_files`` is set, tasks receive file paths instead of slices and read the files directly.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    rounds: int
    precision: str
    workers: int
    tasks_open_files: bool = False
    _scans: dict[str, tuple[DataFrame, int]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def has_validation(self) -> bool:
        return bool(self.sizes.get(VALIDATION))

    def _needed(
        self, splits: Collection[str], round_index: int | None
    ) -> tuple[DataFrame, int]:
        """Return a job's input DataFrame and partition count, memoized because every epoch repeats the same scans."""
        train_condition = (
            "round >= 0" if round_index is None else f"round = {round_index}"
        )
        conditions = {
            TRAIN: train_condition,
            VALIDATION: f"round = {_VALIDATION_ROUND}",
        }
        condition = (
            "true"
            if self.rounds == 1
            else " OR ".join(conditions[split] for split in splits)
        )
        if condition not in self._scans:
            scan_df = self.table.filter(condition)
            if self.tasks_open_files:
                scan_df = scan_df.filter("_metadata.row_index = 0").select(
                    "_metadata.file_path"
                )
            self._scans[condition] = scan_df, scan_df.rdd.getNumPartitions()
        return self._scans[condition]

    def total(
        self, tasks: Mapping[str, BlockTask], round_index: int | None = None
    ) -> dict[str, Sums]:
        """Run each split's task on its blocks in one Spark job, and sum the results with a tree aggregation."""
        precision = self.precision
        num_shards = self.rounds * self.workers
        scan_df, num_partitions = self._needed(tasks, round_index)
        read_slices = _read_slices if self.tasks_open_files else iter

        def compute_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[dict[str, Sums]]:
            selected_blocks = (
                (split, block)
                for split, block in _deserialize_blocks(read_slices(batches), precision)
                if split in tasks
            )
            for (split, _), shard in groupby(
                selected_blocks, lambda pair: (pair[0], pair[1].number % num_shards)
            ):
                task = tasks[split]
                blocks = map(itemgetter(1), shard)
                for sums in (
                    [task.through(blocks)]
                    if isinstance(task, SequentialTask)
                    else map(task, blocks)
                ):
                    yield {split: sums}

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _freeze_imports()
            sums = pickle.dumps(
                _merge_sums(compute_sums(batches)), pickle.HIGHEST_PROTOCOL
            )
            yield pa.record_batch(
                {"task": [TaskContext.get().partitionId()], "sums": [sums]}
            )

        def merge_group(key: tuple[pa.Scalar], partials: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "task": [key[0].as_py()],
                    "sums": [pickle.dumps(_merge_partial_sums(partials))],
                }
            )

        partials_df = scan_df.mapInArrow(aggregate_partition, _PARTIAL_SUMS_SCHEMA)
        # Rounds return full models with their optimizer moments, so reduce them to one result on the executors.
        while num_partitions > (
            1 if round_index is not None and self.rounds > 1 else FAN_IN
        ):
            num_partitions = math.ceil(num_partitions / FAN_IN)
            repartitioned_df = partials_df.withColumn(
                "group", F.expr(f"int(task DIV {FAN_IN})")
            ).repartitionById(num_partitions, "group")
            partials_df = repartitioned_df.groupBy("group").applyInArrow(
                merge_group, _PARTIAL_SUMS_SCHEMA
            )
        return _merge_partial_sums(partials_df.toArrow())


@contextmanager
def cached_blocks(
    rows: DataFrame,
    sizes: Mapping[str, int],
    model: Model,
    recipe: TrainingConfig,
    targets: Sequence[str],
    weight: str = "1",
    vector: str | None = None,
) -> Iterator[Blocks]:
    """Encode the train and validation rows for a model, and materialize them as blocks until the context exits.

    ``rows`` must have a unique ``row_id`` and a ``split`` column, and ``sizes`` holds the row count per split.
    ``targets`` and ``weight`` are SQL expressions. The weight applies only to training rows, and missing targets or
    weights are filled with 0.
    """
    if not sizes.get(TRAIN):
        raise ValueError(f"There are no rows to train {model.name!r} on.")
    num_blocks = block_count(sizes[TRAIN], recipe)
    num_rounds = recipe.rounds(sizes[TRAIN])
    precision = recipe.precision
    spark = rows.sparkSession
    num_files = (
        num_rounds * recipe.workers
        if recipe.batch_size
        else _file_count(spark, num_blocks)
    )
    size_bytes = (
        (sizes[TRAIN] + sizes.get(VALIDATION, 0))
        * len(model.inputs)
        * np.dtype(precision).itemsize
    )
    # Cache small tables that every job scans in full. Other tables are read repeatedly, so write them uncompressed.
    should_cache = (
        num_rounds == 1
        and size_bytes <= _CACHED_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    write_options = (
        _WRITE_OPTIONS if should_cache else _WRITE_OPTIONS | {"compression": "none"}
    )
    # With a single short round, each worker buffers only a few blocks, so slicing is unnecessary.
    single_slice = should_cache and recipe.batch_size is not None

    def encode_block(
        key: tuple[pa.Scalar, pa.Scalar], block_rows: pa.Table
    ) -> pa.Table:
        block_rows = block_rows.sort_by(ROW_KEY)
        arrays = {
            "inputs": model.input_matrix(block_rows, vector),
            "targets": np.nan_to_num(
                pc.list_flatten(block_rows["_targets"]).to_numpy()
            ),
            "weights": np.nan_to_num(block_rows["_weight"].to_numpy()),
        }
        matrices = {
            name: array.astype(precision).reshape(len(block_rows), -1)
            for name, array in arrays.items()
        }
        return _serialize_block(
            Block(key[1].as_py(), **matrices), key[0].as_py(), single_slice
        )

    slices_df = (
        rows.filter(f"split IN ('{TRAIN}', '{VALIDATION}')")
        .selectExpr(
            f"int(pmod(xxhash64('block', {recipe.seed}, {ROW_KEY}), {num_blocks})) AS _block",
            "split",
            ROW_KEY,
            f"CAST({array_expr(targets)} AS ARRAY<DOUBLE>) AS _targets",
            f"if(split = '{TRAIN}', double({weight}), 1D) AS _weight",
            *map(quoted, model.input_columns(vector)),
        )
        .repartitionById(num_files, "_block")
        .groupBy("split", "_block")
        .applyInArrow(encode_block, _SLICE_SCHEMA)
    )
    # With a single round, slices are written as they are produced, so tasks don't have to buffer them for a sort.
    if num_rounds > 1:
        train_round = f"number % {num_rounds * recipe.workers} DIV {recipe.workers}"
        slices_df = slices_df.withColumn(
            "round",
            F.expr(f"if(split = '{TRAIN}', {train_round}, {_VALIDATION_ROUND})"),
        )
        slices_df = slices_df.sortWithinPartitions("round", "split", "number", "slice")
    with scratch_tables(
        new_session_with_settings(spark, _READ_SETTINGS), "blocks"
    ) as materialize:
        table = materialize(
            slices_df,
            partition_by="round" if num_rounds > 1 else None,
            options=write_options,
        )
        tasks_open_files = not should_cache and _has_local_paths(table)
        try:
            yield Blocks(
                table.persist() if should_cache else table,
                sizes,
                num_rounds,
                precision,
                recipe.workers,
                tasks_open_files,
            )
        finally:
            table.unpersist()
