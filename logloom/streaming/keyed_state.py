"""State kept for every key of a stream and changed by a function of the caller.

Spark's own aggregates cover sums, counts and extremes.  Where the order of a key's
rows matters, or a state machine runs over them, :func:`fold_by_key` calls a plain
function once for each key that has new rows in a micro-batch.

Handing a single key and its state to Python costs milliseconds, far more than most
folds.  Keys are therefore dealt by their hash to a fixed number of shards; a shard's
rows and states are handed over together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, BooleanType, IntegralType, StringType, StructField, StructType

Fold = Callable[[dict[str, list], "tuple | None"], "tuple | None"]

SHARDS = 4096
SHARD_COLUMN = "_shard"


def fold_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], fold: Fold, state_schema: str, shards: int = SHARDS
) -> DataFrame:
    """The keys with new rows in each micro-batch, and their state after them.

    ``fold(new_rows, state)`` gets a key's new rows sorted by ``order`` (nulls last), as a
    list for each column, and the key's state so far (None for a new key).  It returns the
    state from then on, a tuple that fits ``state_schema``, or None to forget the key, which
    then has no row in the result.  Keys are texts, whole numbers or booleans.  States live
    in the query's checkpoint, so a restarted query goes on where the last finished batch ended.

    A shard's rows of one micro-batch are sorted in memory.  Select only the columns that
    ``fold`` needs, and bound the micro-batches at the source.  A micro-batch writes the
    states of all keys in the shards that it touches: take more ``shards`` for many millions
    of keys and small micro-batches.  A checkpoint is bound to its number of shards.
    """
    if not all(isinstance(rows.schema[k].dataType, (StringType, IntegralType, BooleanType)) for k in keys):
        raise ValueError("fold_by_key takes texts, whole numbers and booleans as keys; cast others")
    columns = rows.columns
    key_places, order_places = ([columns.index(c) for c in names] for names in (keys, order))
    # Pandas would round whole numbers beside nulls, so they travel as text.
    whole = [isinstance(f.dataType, IntegralType) for f in rows.schema]
    result = StructType([*(rows.schema[k] for k in keys), *StructType.fromDDL(state_schema)])
    shard_type = StructType([StructField(f.name, ArrayType(f.dataType)) for f in result])

    def rank(row: tuple) -> list[tuple]:
        # What differs from itself is pandas' mark for a null.
        return [(True,) if row[i] is None or row[i] != row[i] else (False, row[i]) for i in order_places]

    def rows_by_key(parts: Iterator[pd.DataFrame]) -> dict[tuple, list[tuple]]:
        found = defaultdict(list)
        for part in parts:
            values = [part[c].tolist() for c in columns]
            values = [[v if v is None else int(v) for v in c] if is_whole else c for c, is_whole in zip(values, whole)]
            for row in zip(*values):
                found[tuple([row[i] for i in key_places])].append(row)
        return found

    def update(_: tuple, parts: Iterator[pd.DataFrame], shard: GroupState) -> Iterator[pd.DataFrame]:
        stored = zip(*shard.get) if shard.exists else ()
        states = {entry[: len(keys)]: entry[len(keys) :] for entry in stored}
        changed = []
        for key, new_rows in rows_by_key(parts).items():
            if len(new_rows) > 1:
                new_rows.sort(key=rank)
            state = fold(dict(zip(columns, map(list, zip(*new_rows)))), states.pop(key, None))
            if state is not None:
                # The store takes Python's own numbers only.
                states[key] = tuple([v.item() if hasattr(v, "item") else v for v in state])
                changed.append(key + states[key])
        if states:
            shard.update(tuple(map(list, zip(*(key + state for key, state in states.items())))))
        elif shard.exists:
            shard.remove()
        yield pd.DataFrame(changed, columns=result.names, dtype=object)

    sent = [F.col(c).cast("string").alias(c) if is_whole else F.col(c) for c, is_whole in zip(columns, whole)]
    shard = F.pmod(F.xxhash64(*keys), F.lit(shards))
    dealt = rows.select(*sent, shard.alias(SHARD_COLUMN)).groupBy(SHARD_COLUMN)
    return dealt.applyInPandasWithState(update, result, shard_type, "update", GroupStateTimeout.NoTimeout)
