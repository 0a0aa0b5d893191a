"""Running a function over whole texts inside tasks, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import types as T

TEXTS_AT_ONCE = 500
ROWS_AT_ONCE = 1000
ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BYTES_AT_ONCE = 8 << 20     # of text that a task splits into words together
WORDS_AT_ONCE = 5000
LONG_WORD = 64              # characters of a word that is not remembered
WORD_COST = 25              # characters that the rest of a remembered word weighs as much as
KNOWN_CHARS = 16_000_000


def map_texts(docs: DataFrame, keep: list[str], fields: list[T.StructField],
              start: Callable[[], Callable[[list], list]], reads: tuple[str, ...] = ("text",),
              bytes_at_once: int | None = None) -> DataFrame:
    """Columns ``keep`` of ``docs`` with new columns ``fields``.

    ``start()`` runs once per task and returns the function that turns lists of the values of
    ``reads`` into one list per new field. A new column replaces a kept one of the same name. The
    lists have up to ``TEXTS_AT_ONCE`` values, or those of about ``bytes_at_once`` bytes of rows.
    """
    new = {f.name for f in fields}
    kept = [c for c in keep if c not in new]
    out = T.StructType([docs.schema[c] for c in kept] + fields)

    def run(batches) -> Iterator:
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        work, schema = start(), to_arrow_schema(out)
        for whole in joined(batches, bytes_at_once) if bytes_at_once else batches:
            step = whole.num_rows if bytes_at_once else TEXTS_AT_ONCE
            for at in range(0, whole.num_rows, step or 1):
                batch = whole.slice(at, step)
                made = work(*[batch.column(c).to_pylist() for c in reads])
                arrays = [batch.column(c) for c in kept] + [pa.array(v, schema.field(f.name).type)
                                                            for v, f in zip(made, fields)]
                yield pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, schema)], schema=schema)

    return in_small_batches(docs.select(*dict.fromkeys([*kept, *reads]))).mapInArrow(run, out)


def joined(batches, size: int) -> Iterator:
    """Arrow batches joined until they hold ``size`` bytes."""
    import pyarrow as pa

    held, total = [], 0
    for batch in batches:
        held.append(batch)
        total += batch.nbytes
        if total >= size:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held, total = [], 0
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands tasks no more than ``ROWS_AT_ONCE`` rows at a time.

    Spark's default suits rows of numbers; as many whole texts take hundreds of megabytes in
    the executor and again in its Python worker.
    """
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(ROWS_SETTING)) <= ROWS_AT_ONCE:
        conf.set(ROWS_SETTING, ROWS_AT_ONCE)
    return docs


def byte_slices(batch, column: str, size: int = BYTES_AT_ONCE) -> Iterator:
    """Slices of an Arrow batch with about ``size`` bytes in a text column, one text at least."""
    import numpy as np
    import pyarrow.compute as pc

    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    filled = np.cumsum(lengths, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
    for first, last in pairwise(cuts):
        yield batch.slice(first, last - first)


class KnownWords:
    """What ``encode`` gives for each word; a worker forgets the words when they take too many characters."""

    def __init__(self, encode: Callable[[list[str]], list]):
        self.encode, self.held, self.chars = encode, {}, 0

    def look_up(self, words: list[str]) -> list:
        """The value of every one of the distinct ``words``."""
        if self.chars > KNOWN_CHARS:
            self.held, self.chars = {}, 0
        known, long = self.held, {}
        fresh = [w for w in words if w not in known]
        for at in range(0, len(fresh), WORDS_AT_ONCE):
            part = fresh[at:at + WORDS_AT_ONCE]
            for word, value in zip(part, self.encode(part)):
                if len(word) > LONG_WORD:
                    long[word] = value  # rarely met again
                else:
                    known[word] = value
                    self.chars += len(word) + WORD_COST
        return [known[w] if w in known else long[w] for w in words]
