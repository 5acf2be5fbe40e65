"""Preparing examples for the learners."""

from pyspark.sql import DataFrame

from innledger.sources.scratch import checkpoint_dataframe


def prepare_training_set(examples: DataFrame, *key: str) -> DataFrame:
    """Examples computed once, in the order of their ``key``.

    Floating-point sums and random starts depend on the order of rows. With a fixed one, a model
    doesn't change with the layout of the files or with how earlier steps were shuffled.
    """
    return checkpoint_dataframe(examples.repartition(*key).sortWithinPartitions(*key))
