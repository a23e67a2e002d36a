"""Per-entity event selection: latest row as of a date and top-k rows.

All are built so that a very large entity never has to fit in one task:

* ``latest_per_key`` is a ``max`` over a struct, which Spark aggregates
  partially on the map side before the shuffle.
* ``latest_dated`` does the same for date-ordered rows with fixed-width
  columns, packing the order into one long so the aggregate is hash-based.
* ``top_k_per_key`` filters on a rank, which Spark turns into a partial
  window-group limit before the shuffle, so at most ``k`` rows per key leave
  each map task.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def latest_per_key(events: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """One row per key holding the greatest ``order`` tuple and the payload of that same row.

    NULL sorts lowest in every ordering column, so a row with a next date beats
    one without on the same day.  Ties on the whole tuple pick the greatest payload.
    """
    fields = list(dict.fromkeys([*order, *payload]))
    agg = F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_m")
    out = events.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"_m.{c}").alias(prefix + c) for c in fields])


def earliest_per_key(events: DataFrame, keys: Sequence[str], order: Sequence[str],
                     payload: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Mirror of :func:`latest_per_key`: the smallest ``order`` tuple (NULL lowest)."""
    fields = list(dict.fromkeys([*order, *payload]))
    agg = F.min(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_m")
    out = events.groupBy(*keys).agg(agg)
    return out.select(*keys, *[F.col(f"_m.{c}").alias(prefix + c) for c in fields])


_EPOCH = _dt.date(1970, 1, 1)
_NEXT_BITS = 25
_TIE_BITS = 11


def _days(c: Column) -> Column:
    return F.datediff(c, F.lit(_EPOCH)).cast("long")


def date_order_key(date_col: str, next_col: str | None = None, tie_col: str | None = None) -> Column:
    """One long ordered like (date, next date NULL lowest, small int NULL lowest).

    Every Spark date is within 2^22 days of 1970, so the fields pack without
    overlap.  Integer tie-breakers are exact in 0..2045; values outside that
    range share one code at either end.
    """
    key = _days(F.col(date_col))
    if next_col is not None:
        nxt = F.when(F.col(next_col).isNull(), F.lit(0).cast("long")) \
            .otherwise(_days(F.col(next_col)) + (1 << (_NEXT_BITS - 2)) + 1)
        key = key * (1 << _NEXT_BITS) + nxt
    if tie_col is not None:
        t = F.col(tie_col)
        code_ = (F.when(t.isNull(), 0).when(t < 0, 1).when(t <= 2045, t + 2).otherwise(2047)).cast("long")
        key = key * (1 << _TIE_BITS) + code_
    return key


def latest_dated(events: DataFrame, keys: Sequence[str], date_col: str, next_col: str | None = None,
                 tie_col: str | None = None, extra: Sequence[str] = ()) -> DataFrame:
    """Per key, the row with the latest date, then latest next date (NULL lowest), then ``tie_col``.

    The ordering is packed into one long so the aggregate is a hash aggregate
    with map-side combining; each returned column is ``max_by`` that long, so
    all values come from the chosen row.  ``extra`` columns must be fixed-width
    (dates, numbers) to keep the hash path.
    """
    order = date_order_key(date_col, next_col, tie_col)
    cols = [c for c in dict.fromkeys([date_col, next_col, tie_col, *extra])
            if c is not None and c not in keys]
    return (events.withColumn("_ord", order).groupBy(*keys)
            .agg(*[F.max_by(c, "_ord").alias(c) for c in cols]))


def top_k_per_key(events: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                  rank_col: str = "rank", distinct_ties: bool = False) -> DataFrame:
    """Rows ranked 1..k per key by ``order``.

    With ``distinct_ties`` exact copies share a rank (``dense_rank``); the
    ordering then has to cover every column that distinguishes two events.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if distinct_ties else F.row_number()
    return events.withColumn(rank_col, fn.over(w)).filter(F.col(rank_col) <= k)


def line_up(events: DataFrame, moments: DataFrame, keys: Sequence[str], event_date: str, moment_date: str,
            later: bool = False) -> tuple[DataFrame, WindowSpec]:
    """Events and moments of each key in one sequence by date, for carrying values from one to the other.

    Each row holds its columns as ``_event`` or ``_moment``, the other being NULL.  The window
    covers a moment's row and the events on or before its date, or, with ``later``, those after
    it.  A running aggregate over it answers every moment in one sorted pass: work grows with
    the number of rows, where a join would pair each moment with every event of its key.
    Rows without a date come first.
    """
    def side(df: DataFrame, name: str, date: str, turn: int) -> DataFrame:
        return df.select(*keys, F.struct(*df.columns).alias(name), F.col(date).alias("_date"), F.lit(turn).alias("_turn"))

    rows = side(events, "_event", event_date, int(later)).unionByName(
        side(moments, "_moment", moment_date, int(not later)), allowMissingColumns=True)
    order = ([F.col("_date").desc(), F.col("_turn"), F.col("_event").desc()] if later
             else [F.col("_date"), F.col("_turn"), F.col("_event")])
    return rows, Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)


def dates_array(dates: Sequence) -> Column:
    return F.array(*[F.lit(_dt.date.fromisoformat(d) if isinstance(d, str) else d) for d in dates])


def latest_on_or_before(events: DataFrame, entities: DataFrame, keys: Sequence[str],
                        date_col: str, cutoff_col: str, next_col: str | None = None,
                        entity_keys: Sequence[str] = ()) -> DataFrame:
    """Per entity, the latest event dated on or before the entity's own cutoff date.

    An equi-join on ``keys`` with a range residual, then a hash aggregate on
    the packed (date, next date) order per entity.  ``entity_keys`` are extra
    entity columns (for example a months parameter) that make several cutoffs
    per key.  Entities without a qualifying event get no row; join the result
    back with a left join.
    """
    ent = entities.select(*keys, *entity_keys, cutoff_col)
    j = events.join(ent, list(keys), "inner").filter(F.col(date_col) <= F.col(cutoff_col))
    return latest_dated(j, [*keys, *entity_keys], date_col, next_col)
