"""Tables that the jobs of this package write and read back, and choosing rows of a corpus."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce
from operator import and_

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, new_work_dir

# Most keys, of an id and a hash each, that are sent whole to every executor.
BROADCAST_KEYS = 200_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Shared:
    """A value that tasks read from `value`, sent to every executor once.

    Spark would send an object by the name of its class, which executors without this package can't find."""

    def __init__(self, spark: SparkSession, value: object):
        self._sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self):
        return cloudpickle.loads(self._sent.value)


def where_texts(documents: DataFrame, text: str, holds: Callable[[pa.Array], list[bool]]) -> DataFrame:
    """The rows of `documents` whose text passes `holds`, all columns unchanged. Only the texts go through Python."""

    def passes(texts: pa.Array) -> pa.Array:
        return pa.array(holds(texts), pa.bool_())

    passes.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return documents.where(F.arrow_udf(passes, "boolean")(F.col(text)))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet under the shared checkpoint folder and read it back, so that it is
    computed once and a lost executor costs no recomputation of what came before."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and everything else as it is; NULL counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def keep_rows(documents: DataFrame, keys: dict[str, Column], decided: DataFrame) -> DataFrame:
    """The rows of `documents` whose keys are kept, once each, with all columns unchanged.

    `keys` gives an expression over `documents` for the key columns of `decided`, which has a row with `kept` for every
    row of `documents`; NULL equals NULL, and rows that share all keys share `kept`. Only the dropped keys are sent to
    the executors, as most rows stay, and if they are many both sides are shuffled. Kept rows that share
    all keys take a further shuffle, which is done only if there are any."""
    decided = saved(decided.select(*keys, "kept"), "decided-rows")
    dropped = broadcast_if_small(decided.where("NOT kept").select(F.struct(*keys).alias("dropped_keys")).distinct(), BROADCAST_KEYS)
    rows = documents.select(F.struct("*").alias("row"), F.struct(*[c.alias(k) for k, c in keys.items()]).alias("keys"))
    same = [F.col(f"keys.{k}").eqNullSafe(F.col(f"dropped_keys.{k}")) for k in keys]
    rows = rows.join(dropped, reduce(and_, same), "left_anti")
    if not decided.where("kept").groupBy(*keys).count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["keys"])
    return rows.select("row.*")
