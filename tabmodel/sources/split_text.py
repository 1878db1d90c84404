"""Reading one large delimited file with many tasks, quoted line breaks included.

A task that starts in the middle of a file can't tell whether it starts inside
a quoted value.  Counting quotes tells: a place lies inside one exactly if an
odd number of quotes stands before it.  So the quotes of every block of the
file are counted first, which takes one cheap pass, and the sums before each
block then let all blocks be cut into records side by side.  Only records that
reach over the end of a block are put together from parts.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabmodel.session import materialize

WHOLE, ENDS, BEGINS, PASSES = range(4)    # how a piece of text lies in its record


def _segments(batch: pa.RecordBatch):
    """Stretches of the batch that come from one block."""
    file, block = (batch.column(i).to_numpy() for i in (0, 1))
    cuts = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
    for a, z in zip([0, *cuts.tolist()], [*cuts.tolist(), len(file)]):
        if a < z:
            yield (int(file[a]), int(block[a])), batch.slice(a, z - a)


def _cut_records(batches, quote: str):
    """Join lines that a quoted line break tore apart; ``part`` tells what is missing of the record."""
    place, held, kind = None, [], WHOLE

    def pack(texts, parts):
        return pa.RecordBatch.from_arrays(
            [pa.array([place[i]] * len(texts), pa.int64()) for i in (0, 1)] + [pa.array(parts, pa.int32()), texts],
            names=["file", "block", "part", "record"])

    def rest():
        return pack(pa.array(["\n".join(held)], pa.string()), [PASSES if kind == ENDS else BEGINS])

    for batch in batches:
        for at, lines in _segments(batch):
            if at != place:
                if held:
                    yield rest()
                inside = lines.column(2)[0].as_py()
                place, held, kind = at, [], ENDS if inside else WHOLE
                lines = lines.slice(1 if at[1] == 0 else 0)  # without the header
            text = lines.column(3)
            open_after = (np.cumsum(pc.count_substring(text, quote).to_numpy()) % 2 == 1) ^ inside
            if not inside and not open_after.any():
                yield pack(text, [WHOLE] * len(text))
                continue
            out, parts, a, texts = [], [], 0, text.to_pylist()
            for z in np.flatnonzero(~open_after).tolist():
                out.append("\n".join([*held, *texts[a:z + 1]]))
                parts.append(kind)
                held, kind, a = [], WHOLE, z + 1
            held, inside = held + texts[a:], bool(np.r_[inside, open_after][-1])
            if out:
                yield pack(pa.array(out, pa.string()), parts)
    if held:
        yield rest()


def split_records(spark: SparkSession, path: str, quote: str = '"') -> DataFrame:
    """Every record of delimited text files as one row of the column ``record``.

    Files are read in blocks of ``spark.sql.files.maxPartitionBytes``, also
    within one file.  Quotes may stand around values, and doubled inside them,
    but not elsewhere.  Records end with a line feed, which a carriage return
    may precede.  The first line of each file is its header and is left out, as
    are empty lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    quotes = (F.length("value") - F.length(F.replace("value", F.lit(quote), F.lit("")))) % 2
    counted = lines.groupBy("file", "block").agg((F.sum(quotes) % 2).alias("odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("file").orderBy("block")
    # Three numbers for each block of text, so even a petabyte's table is small enough to broadcast.
    blocks = materialize(counted.select("file", "block", (F.coalesce(F.sum("odd").over(before), F.lit(0)) % 2 == 1).alias("inside"),
                                        (F.sum("odd").over(after) % 2 == 1).alias("goes_on")))
    same_blocks = F.coalesce("inside", F.raise_error("the file was split anew; keep spark.sql.files settings while reading").cast("boolean"))

    def cut(some: DataFrame) -> DataFrame:
        return some.select("file", "block", same_blocks.alias("inside"), "value").mapInArrow(
            partial(_cut_records, quote=quote), "file long, block long, part int, record string")

    placed = lines.join(F.broadcast(blocks), ["file", "block"], "left")
    records = cut(placed).where(F.col("part") == WHOLE)
    torn = blocks.where("inside or goes_on")
    if not torn.isEmpty():
        parts = cut(placed.where("inside is null or inside or goes_on")).where(F.col("part") != WHOLE)
        begins = (F.col("part") == BEGINS).cast("int")
        nth = F.sum(begins).over(Window.partitionBy("file").orderBy("block", begins))  # at most two parts a block
        joined = parts.withColumn("nth", nth).groupBy("file", "nth").agg(
            F.min("block").alias("block"), F.array_sort(F.collect_list(F.struct("block", begins, "record"))).alias("parts"))
        records = records.unionByName(joined.select("file", "block", F.lit(WHOLE).alias("part"), F.array_join(
            F.transform("parts", lambda p: p["record"]), "\n").alias("record")))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")
