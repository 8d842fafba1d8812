"""What the relay's heartbeat loop would have signalled under other pane lengths.

In the loop every pane publishes a heartbeat as it closes, which opens the next
pane, so panes follow each other without gaps from a stream's first message on.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.payload import is_heartbeat
from tidewire.functions.timecols import MICROS_PER_SECOND, micros
from tidewire.session import checkpoint_dir

PANE_LENGTHS = (5, 10, 30, 60, 300, 600)


def pane_length_what_if(messages: DataFrame, lengths: tuple[int, ...] = PANE_LENGTHS) -> DataFrame:
    """Panes, idle signals and unbroken silences of each subscription by pane
    length in seconds, up to the last message of any subscription.

    The first pane signals if it holds one message, any other if it holds
    nothing but its heartbeat.  Recorded heartbeats are left out.  Rows are
    counted once, in panes of the lengths' common divisor; what follows works on
    those counts, whose number depends on time and not on traffic.
    """
    checkpoint_dir(messages.sparkSession)
    real = messages.filter(~is_heartbeat("payload")).select("subscription", micros("arrival_ts").alias("at")).dropna(subset="at")
    spans = real.groupBy("subscription").agg(F.min("at").alias("first"), F.max("at").alias("last")).checkpoint()
    end = F.lit(spans.agg(F.max("last")).first()[0]).cast("long")
    unit = gcd(*lengths)

    same = F.col("r.subscription").eqNullSafe(F.col("s.subscription"))
    fine = F.expr(f"(at - first) div {unit * MICROS_PER_SECOND}").alias("fine")
    counts = real.alias("r").join(spans.alias("s"), same).select("r.subscription", "first", fine).groupBy("subscription", "first", "fine").count()
    length = F.explode(F.array(*[F.lit(n).cast("long") for n in lengths])).alias("pane_seconds")
    panes = (
        counts.select("*", length)
        .groupBy("subscription", "first", "pane_seconds", F.expr(f"fine div (pane_seconds div {unit})").alias("pane"))
        .agg(F.sum("count").alias("n"))
    )
    following = F.lead("pane").over(Window.partitionBy("subscription", "pane_seconds").orderBy("pane"))
    final = F.floor((end - F.col("first")) / (F.col("pane_seconds") * MICROS_PER_SECOND))
    panes = panes.withColumn("empty_after", F.coalesce(following, final + 1) - F.col("pane") - 1)
    alone = (F.col("pane") == 0) & (F.col("n") == 1)
    return panes.groupBy("subscription", "pane_seconds").agg(
        F.first(final + 1).alias("panes"),
        F.sum(F.col("empty_after") + alone.cast("long")).alias("signals"),
        F.sum((alone | (F.col("empty_after") > 0)).cast("long")).alias("silences"),
    )
