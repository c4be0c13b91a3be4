"""As-of look-ups for every row: the last value of the row's own key at or before one or more instants.

Questions and answers are put into one stream per key and read in order of time, so each question sees
the last answer before it and no row meets all others of its key. A key with very many rows is cut into
days: every day starts from the last value of the days before, which one row per key and day carries over.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook.functions.dates import MICROS_PER_DAY, date_back, utc_date
from pricebook.functions.order import packed, long_rank
from pricebook.operators import skew

# Places in the order of one instant: questions about earlier times only, answers, all other questions.
_BEFORE, _ANSWER, _UPTO = 0, 1, 2


def last_values(rows: DataFrame, keys: Sequence[str], time: Column, ident: str, value: str,
                upto: Mapping[str, Column], before: Mapping[str, Column] | None = None,
                rows_per_slice: int = skew.MIN_ROWS_PER_SPLIT) -> DataFrame:
    """``rows`` with one more column per question: the ``value`` of the key's last row by then.

    ``upto`` and ``before`` name the new columns and give the instants in epoch microseconds; ``upto``
    takes rows of the very instant too, ``before`` does not. Among rows of one instant (``time``) the
    one with the highest ``ident`` is last. A look-up is NULL without an earlier row, and for rows whose
    key has a NULL part. Rows must differ from each other, and ``value`` must not be NULL.
    """
    questions = [(name, at, _BEFORE) for name, at in (before or {}).items()] + [(name, at, _UPTO) for name, at in upto.items()]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    whole = rows.where(complete)
    counts = whole.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    hot = skew.hot_keys(counts, keys, "_rows", rows_per_slice).select(*keys, F.lit(True).alias("_hot"))
    timed = whole.withColumn("_time", time).join(F.broadcast(hot), list(keys), "left")

    events = F.array(F.struct(F.lit("").alias("_asks"), F.col("_time").alias("_at"), F.lit(_ANSWER).alias("_turn")),
                     *[F.struct(F.lit(name).alias("_asks"), at.alias("_at"), F.lit(turn).alias("_turn")) for name, at, turn in questions])
    day = F.floor(F.col("_at") / MICROS_PER_DAY)
    stream = timed.select(*rows.columns, "_hot", F.inline(events)) \
        .withColumn("_day", F.when(F.col("_hot"), day).otherwise(F.lit(0)))
    so_far = Window.partitionBy(*keys, "_day").orderBy("_at", "_turn", ident).rowsBetween(Window.unboundedPreceding, 0)
    answered = stream.withColumn("_found", F.last(F.when(F.col("_turn") == _ANSWER, F.col(value)), ignorenulls=True).over(so_far))

    carried = _carried_over(timed.where("_hot"), keys, ident, value)
    found = answered.join(carried, [*keys, "_day"], "left").withColumn(
        "_found", F.coalesce("_found", F.when(F.col("_hot"), F.col("_carried"))))
    looked = found.groupBy(*rows.columns).agg(
        *[F.max(F.when(F.col("_asks") == name, F.col("_found"))).alias(name) for name, _, _ in questions])
    kind = rows.schema[value].dataType
    return looked.unionByName(rows.where(~complete).select("*", *[F.lit(None).cast(kind).alias(name) for name, _, _ in questions]))


def _carried_over(timed: DataFrame, keys: Sequence[str], ident: str, value: str) -> DataFrame:
    """Per key and day up to its last one, the last value of all days before."""
    last = timed.groupBy(*keys, F.floor(F.col("_time") / MICROS_PER_DAY).alias("_from")).agg(
        F.max_by(value, packed(F.col("_time"), long_rank(F.col(ident)))).alias("_carried"))
    following = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    return last.withColumn("_next", following).where("_next IS NOT NULL").select(
        *keys, F.explode(F.sequence(F.col("_from") + 1, F.col("_next"))).alias("_day"), "_carried")


def last_values_back(rows: DataFrame, keys: Sequence[str], time: str, ident: str, value: str,
                     periods: Mapping[str, tuple[int, int]], before: str) -> DataFrame:
    """Like ``last_values``, for calendar periods back from each row's own ``time`` and, as ``before``, for any
    earlier time. ``periods`` gives the days and months to go back. Rows are shuffled and sorted once.

    Rows are ordered in a calendar whose months all have 32 days. There a period has only a few lengths: a month
    is 32 days, and up to 3 more where its end is clamped. Each length is a range of one window over the key.
    """
    def place(day: Column) -> Column:
        return (F.year(day) * 12 + F.month(day)) * 32 + F.dayofmonth(day)

    today = utc_date(F.col(time))
    within = F.pmod(F.unix_micros(F.col(time)), F.lit(MICROS_PER_DAY))
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    placed = rows.where(complete).repartition(*keys).withColumn("_at", place(today).cast("long") * MICROS_PER_DAY + within)
    # Rows of one instant all stand for the last of them.
    instant = Window.partitionBy(*keys, "_at").orderBy(ident).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    own = Window.partitionBy(*keys).orderBy("_at")

    def back(micros: int) -> Column:
        return F.last("_value").over(own.rangeBetween(Window.unboundedPreceding, -micros))

    answers = {before: back(1)}
    for name, (days, months) in periods.items():
        lengths = [32 * months + n for n in range(4)] if months else [days, *[days + 32 - n for n in range(28, 32)]]
        gone = place(today) - place(date_back(today, days, months))
        answers[name] = F.coalesce(*[F.when(gone == n, back(n * MICROS_PER_DAY)) for n in lengths])
    found = placed.withColumn("_value", F.last(value).over(instant)).select(*rows.columns, *[c.alias(name) for name, c in answers.items()])
    kind = rows.schema[value].dataType
    return found.unionByName(rows.where(~complete).select("*", *[F.lit(None).cast(kind).alias(name) for name in answers]))
