"""Training examples and deterministic, hash-based splits.

Splits use a hash of the example's key instead of a random number. Assignments are therefore stable
when the input is reordered or a lost task is recomputed, and do not need to be stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat_ws,
    explode,
    floor,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from commentlab.functions.counting import sum_if
from commentlab.functions.labels import LABEL_CLASSES, MAIN_TARGET, POLARITIES, truth
from commentlab.operators.corpus import (
    COPIES_COLUMN,
    COPIES_PER_BLOCK,
    block_offsets,
    class_column,
)
from commentlab.operators.partitioning import deal

DEFAULT_SEED = 42
FETCH_KEY = ("id", "retrieved_on")
# Up to this many examples from one fetch can share a split without skewing the train/test ratio.
MAX_UNSPLIT_EXAMPLES = 4


def build_example_blocks(
    weighted_pairs: DataFrame, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Group weighted pairs into evenly partitioned rows, each with a ``body`` and a block of examples.

    Add columns derived from the body before ``explode_example_blocks``, so they are computed once
    per block.
    """
    class_combos = [
        ",".join(classes) for classes in product(LABEL_CLASSES, repeat=len(targets))
    ]
    combo_position = array_position(
        lit(class_combos), concat_ws(",", *map(class_column, targets))
    )
    cumulative_counts = [
        sum_if(col("kind") <= i + 1, COPIES_COLUMN) for i in range(len(class_combos))
    ]
    fetches = weighted_pairs.withColumn("kind", combo_position).groupBy(
        *FETCH_KEY, "body"
    )
    fetches = fetches.agg(array(*cumulative_counts).alias("kind_ends"))
    return deal(
        fetches.withColumn("start", explode(block_offsets(array_max("kind_ends"))))
    )


def explode_example_blocks(
    blocks: DataFrame, targets: Sequence[str] = (MAIN_TARGET,)
) -> DataFrame:
    """Explode ``build_example_blocks`` rows into examples with label classes and sampling keys.

    Examples are indexed across their whole fetch, and the sampling keys (``lot``, ``side_lot``) do
    not include labels. Labels therefore never affect how many of a fetch's examples are used for
    training, and affect which ones only if the fetch has many examples.
    """
    copy_index = col("copy")
    cumulative_counts = col("kind_ends")
    n_examples = array_max(cumulative_counts)
    copy_indices = sequence(
        "start", least(col("start") + COPIES_PER_BLOCK, n_examples) - 1
    )
    combo_index = size(F.filter(cumulative_counts, lambda end: end <= copy_index))
    classes_by_target = zip(*product(LABEL_CLASSES, repeat=len(targets)))
    class_columns = {
        class_column(target): lit(list(classes))[combo_index]
        for target, classes in zip(targets, classes_by_target)
    }
    split_salt = when(n_examples > MAX_UNSPLIT_EXAMPLES, copy_index).otherwise(0)
    sampling_keys = {
        "lot": xxhash64(*FETCH_KEY, copy_index),
        "side_lot": xxhash64(*FETCH_KEY, split_salt),
    }
    examples = blocks.drop("body").withColumn("copy", explode(copy_indices))
    return examples.withColumns(class_columns | sampling_keys).drop(
        "kind_ends", "start", "copy"
    )


@dataclass(frozen=True)
class ClassificationTask:
    """The target and polarity that one classifier predicts. Each task is split independently.

    Judgements from one fetch share a train/test split unless there are more than
    ``MAX_UNSPLIT_EXAMPLES``. Folds are assigned per example and fetches are split independently, so
    a comment can appear in both training and test data, which inflates the AUC. ``by_comment``
    prevents this leakage by assigning whole comments, at the cost of uneven splits if one comment
    has very many examples.
    """

    polarity: str
    target: str = MAIN_TARGET
    seed: int = DEFAULT_SEED
    by_comment: bool = False

    @cached_property
    def truth(self) -> Column:
        """The example's 0/1 target, or null if its label is invalid."""
        return truth(col(class_column(self.target)), self.polarity)

    @cached_property
    def training_half(self) -> Column:
        """Whether the example is in the training split, which has probability 0.5."""
        return self._draw("split", "side_lot") < 0.5

    @property
    def test_half(self) -> Column:
        """Whether the example is in the test split."""
        return ~self.training_half

    @property
    def side(self) -> Column:
        """The name of the example's split: ``train`` or ``test``."""
        return when(self.training_half, "train").otherwise("test")

    def folds(self, n_folds: int) -> list[Column]:
        """Return a boolean membership column for each cross-validation fold."""
        fold_index = floor(self._draw("fold") * n_folds)
        return [fold_index == i for i in range(n_folds)]

    def subset(self, fraction: float) -> Column:
        """Return whether the example is in a random sample. Smaller samples nest in larger ones."""
        return self._draw("subset") < fraction

    def _draw(self, purpose: str, key_col: str = "lot") -> Column:
        """Return a deterministic hash value, uniformly distributed over [0, 1)."""
        salt = f"{self.seed}:{self.target}:{self.polarity}:{purpose}"
        sampling_key = "id" if self.by_comment else key_col
        return shiftrightunsigned(xxhash64(lit(salt), sampling_key), 11) / float(2**53)


def build_tasks(
    targets: Sequence[str] = (MAIN_TARGET,),
    seed: int = DEFAULT_SEED,
    by_comment: bool = False,
) -> list[ClassificationTask]:
    """Return a positive and a negative task for each target."""
    return [
        ClassificationTask(polarity, target, seed, by_comment)
        for target in targets
        for polarity in POLARITIES
    ]


def assign_splits(
    examples: DataFrame, tasks: Sequence[ClassificationTask]
) -> DataFrame:
    """Return one row per task and validly labeled example, with its ``truth`` and ``side``."""
    task_structs = [
        struct(
            lit(task.target).alias("target"),
            lit(task.polarity).alias("polarity"),
            task.truth.alias("truth"),
            task.side.alias("side"),
        )
        for task in tasks
    ]
    assignments = examples.select(*FETCH_KEY, inline(array(*task_structs)))
    return assignments.filter(col("truth").isNotNull())
