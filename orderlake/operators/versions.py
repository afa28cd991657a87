"""Operators over append-only version histories.

Every sync appends a row, so the current state of a record is its newest version, and
a child row that stopped being re-synced after its parent changed was removed (a ghost).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.values import json_text

BY_SYNC = ("synced_at", "updated_at")
BY_UPDATE = ("updated_at", "synced_at")


def _desc(cols: Sequence) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def tiebreak_columns(df: DataFrame, keys: Sequence[str], order_by: Sequence) -> list[str]:
    """The remaining columns, in table order, that settle ties between equal clocks."""
    taken = set(keys) | {c for c in order_by if isinstance(c, str)}
    return [f.name for f in df.schema.fields
            if f.name not in taken and f.dataType.typeName() != "map"]


def latest_version(df: DataFrame, keys: Sequence[str] | str = "id",
                   order_by: Sequence = BY_SYNC) -> DataFrame:
    """The newest row per key, by the given clocks, newest first, nulls last.

    Rows with equal clocks are ordered by their remaining columns (greatest first), so the
    choice is a total order: a partition recomputed after a lost executor picks the same
    row. Expressed as ``row_number() = 1`` so the optimizer inserts a partial per-key limit
    before the shuffle: replayed and superseded versions are dropped map-side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = list(order_by) + tiebreak_columns(df, keys, order_by)
    w = Window.partitionBy(*keys).orderBy(*_desc(order))
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def latest_of(df: DataFrame, cols: Sequence[str], keys: Sequence[str] | str = "id",
              order_by: Sequence[str] = BY_SYNC) -> DataFrame:
    """``latest_version`` over only the columns a job needs.

    Projecting first keeps the scan to those columns (the tiebreak then uses ``cols`` in
    the given order), so a two-column question never reads the whole history row.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return latest_version(df.select(*keys, *order_by, *[c for c in cols if c not in keys]), keys, order_by)


def known_spans(df: DataFrame, seen: Column, end: int, cols: Sequence[str], keys: Sequence[str] | str = "id",
                order_by: Sequence[str] = BY_SYNC) -> DataFrame:
    """For which past reports each version was the newest one known.

    ``seen`` numbers the first report that a row could appear in and never falls as ``order_by`` rises;
    reports end before ``end``. Versions that were never the newest in a report drop out. The others carry
    ``since`` and ``until``: the first report that shows them, and the first one that no longer does.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = [c for c in cols if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in [*order_by, *cols]])
    rows = df.select(*keys, *order_by, *cols, seen.alias("since"))
    return rows.withColumn("until", F.coalesce(F.lead("since").over(w), F.lit(end))).filter(F.col("since") < F.col("until"))


def live_children(children: DataFrame, parents: DataFrame, fk: str = "order_id",
                  parent_key: str = "id", child_clock: str = "synced_at",
                  parent_clock: str = "updated_at", parent_cols: Sequence[str] = ()) -> DataFrame:
    """Children (already at their latest version) that survived their parent's last edit.

    A child is live when its ``child_clock`` is at or after the ``parent_clock`` of the
    parent's latest version. Orphans and null clocks drop out. ``parent_cols`` are carried
    over from the parent, prefixed with ``parent_``.
    """
    p = parents.select(F.col(parent_key).alias("_pk"), F.col(parent_clock).alias("_pclock"),
                       *[F.col(c).alias(f"parent_{c}") for c in parent_cols])
    joined = children.join(p, children[fk] == p["_pk"], "inner")
    return joined.filter(F.col(child_clock) >= F.col("_pclock")).drop("_pk", "_pclock")


def latest_attributes(attrs: DataFrame, owner_type: str, keys: Sequence[str],
                      order_by: Sequence = BY_UPDATE, value: str = "value",
                      raw: bool = False) -> DataFrame:
    """One row per owner with the latest value of each key as a column.

    The latest row per (owner, key) wins, whatever its attribute id, so an owner with two
    attribute ids for one key still yields one value. Soft deletes are ignored. Values are
    JSON text, unquoted unless ``raw``. Done as a single aggregation on the owner, with a
    map-side partial step, rather than one scan and join per key.
    """
    rows = attrs.filter((F.col("type") == owner_type) & F.col("key").isin(list(keys)))
    clock = F.struct(*[F.col(c) for c in order_by],
                     *[F.col(c) for c in tiebreak_columns(rows, ["type", "owner_id", "key"], order_by)])
    aggs = []
    for k in keys:
        hit = F.col("key") == k
        aggs.append(F.max_by(F.when(hit, F.col(value)), F.when(hit, clock)).alias(k))
    out = rows.groupBy("owner_id").agg(*aggs)
    if not raw:
        out = out.select("owner_id", *[json_text(k).alias(k) for k in keys])
    return out


def latest_attribute_rows(attrs: DataFrame, owner_type: str, key: str,
                          order_by: Sequence = BY_UPDATE) -> DataFrame:
    """The latest attribute row per owner for one key, with all its columns."""
    rows = attrs.filter((F.col("type") == owner_type) & (F.col("key") == key))
    return latest_version(rows, "owner_id", order_by)


def pivot_attributes(entities: DataFrame, attrs: DataFrame, owner_type: str,
                     keys: Sequence[str], entity_key: str = "id",
                     order_by: Sequence = BY_UPDATE) -> DataFrame:
    """Entities with one column per attribute key ('-' becomes '_'); null when absent."""
    piv = latest_attributes(attrs, owner_type, keys, order_by)
    piv = piv.select(F.col("owner_id").alias("_owner"),
                     *[F.col(f"`{k}`").alias(k.replace("-", "_")) for k in keys])
    return (entities.join(piv, entities[entity_key] == piv["_owner"], "left").drop("_owner"))
