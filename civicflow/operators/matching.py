"""One-to-one matching of two lists by nearest times.

The wanted matching takes all pairs of a key from the closest to the farthest
and keeps a pair if neither of its rows is matched yet. That order never has to
be made: a pair is kept at once when each row is the nearest one left for the
other, since no closer pair can take either of them. Each pass keeps all such
pairs and goes on with the rest. No pairs are formed but the nearest ones, and
a key with very many rows is split by day (see ``sequences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.functions import dates as D
from civicflow.operators import sequences as S
from civicflow.session import materialize


def _nearest(name: str, earlier_first: bool) -> Column:
    """Id of the nearest row of side ``name``. Of two at the same distance, the
    earlier one counts, or that with the smaller rank."""
    options = []
    for place, side in enumerate((F.col(f"{name}_before"), F.col(f"{name}_after"))):
        gap = F.abs(side["micros"] - F.col("micros")).alias("gap")
        tie = F.lit(place).cast("long") if earlier_first else side["rank"]
        options.append(F.when(side.isNotNull(), F.struct(gap, tie.alias("tie"), side["id"].alias("id"))))
    return F.least(*options)["id"]


def match_nearest(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (left_id, right_id) of rows with one key, matched by nearest times.

    Both sides have key, ts, rank and id (a number, unique in its side). Pairs
    at the same distance go by the smaller rank on the left, then the earlier
    time and the smaller rank on the right, then the ids. Rows with a NULL key
    or time match nothing."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    sides = {"l": left.filter("key is not null and ts is not null"), "r": right.filter("key is not null and ts is not null")}
    rest = None
    for side, other in (("l", "r"), ("r", "l")):
        rows = sides[side].join(sides[other].select("key").distinct(), "key", "left_semi").select(
            "key", "ts", F.col("rank").cast("long"), "id", F.lit(side).alias("side"), D.micros_between(epoch, "ts").alias("micros")
        )
        rest = rows if rest is None else rest.unionByName(rows)
    rest = materialize(rest, "matching")
    pairs = None
    while True:
        value = {n: F.when(F.col("side") == n, F.struct("micros", "rank", "id")) for n in "lr"}
        on_left = F.col("side") == "l"
        nearest = F.when(on_left, _nearest("r", True)).otherwise(_nearest("l", False))
        # A row that finds nobody has no other side left, and is done with.
        seen = S.surrounding(rest, "key", "ts", value).withColumn("nearest", nearest).filter("nearest is not null")
        seen = materialize(seen.select(*rest.columns, "nearest"), "matching")
        wanted = seen.select(
            F.when(on_left, F.col("id")).otherwise(F.col("nearest")).alias("left_id"),
            F.when(on_left, F.col("nearest")).otherwise(F.col("id")).alias("right_id"),
        )
        # A pair that both of its rows want is there twice.
        new = materialize(wanted.groupBy("left_id", "right_id").count().filter("count = 2").drop("count"), "matching")
        if new.isEmpty():
            return new if pairs is None else pairs
        pairs = new if pairs is None else pairs.unionByName(new)
        gone = new.select(F.explode(F.array(
            F.struct(F.lit("l").alias("side"), F.col("left_id").alias("id")),
            F.struct(F.lit("r").alias("side"), F.col("right_id").alias("id")),
        )).alias("m")).select("m.*")
        rest = seen.join(gone, ["side", "id"], "left_anti").select(*rest.columns)
