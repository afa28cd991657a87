"""Change sync and reconciliation between a source extract and a target copy.

All operators are keyed joins and aggregations: a fresh extract against the previous
snapshot and the id map, a source against a target, pages against their source keys.
Nothing is collected per record; summaries are single aggregations over the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import canonical_text, strip_ws
from orderlake.operators.versions import latest_version

MONEY = "decimal(18,2)"


def snapshot_diff(fresh: DataFrame, baseline: DataFrame, id_map: DataFrame, fields: Sequence[str],
                  key: str = "id", map_key: str = "source_id") -> DataFrame:
    """Classify every fresh record as new, updated or unchanged, listing changed fields.

    A record is new when its id is not in the id map. Otherwise each field is compared
    with the previous snapshot as canonical text; a mapped id missing from the snapshot
    compares as all blank. Blank ids are skipped. ``changed_fields`` keeps the declared
    field order and is empty for new and unchanged records.
    """
    f = fresh.filter(F.col(key).isNotNull() & (strip_ws(key) != "")).select(
        F.col(key).alias("_k"), *[canonical_text(c).alias(f"_f_{c}") for c in fields])
    b = baseline.select(F.col(key).alias("_k"), *[canonical_text(c).alias(f"_b_{c}") for c in fields])
    m = id_map.select(F.col(map_key).alias("_k"), F.lit(True).alias("_mapped")).distinct()
    j = f.join(m, "_k", "left").join(b, "_k", "left")
    diffs = F.array_compact(F.array(*[
        F.when(F.col(f"_f_{c}") != F.coalesce(F.col(f"_b_{c}"), F.lit("")), F.lit(c)) for c in fields]))
    mapped = F.col("_mapped").isNotNull()
    change = (F.when(~mapped, F.lit("new")).when(F.size(diffs) > 0, F.lit("updated"))
              .otherwise(F.lit("unchanged")))
    return j.select(F.col("_k").alias(key), change.alias("change_type"),
                    F.when(mapped, diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def ghost_keys(id_map: DataFrame, fresh_keys: DataFrame, map_key: str = "source_id",
               key: str = "id", page: str = "page_id") -> DataFrame:
    """Mapped ids missing from the fresh extract, with the target page to archive."""
    present = fresh_keys.select(F.col(key).alias(map_key)).distinct()
    return id_map.join(present, map_key, "left_anti").select(map_key, page)


def sync_counts(changes: DataFrame, entity: str, ghosts: DataFrame | None = None) -> DataFrame:
    """One summary row: fresh records by change type plus the ghost count."""
    rows = changes.select("change_type")
    if ghosts is not None:
        rows = rows.unionByName(ghosts.select(F.lit("ghost").alias("change_type")))
    t = F.col("change_type")
    g = rows.agg(
        F.count_if(t != "ghost").alias("total"), F.count_if(t == "new").alias("new"),
        F.count_if(t == "updated").alias("updated"), F.count_if(t == "unchanged").alias("unchanged"),
        F.count_if(t == "ghost").alias("ghost"))
    return g.select(F.lit(entity).alias("entity"), "total", "new", "updated", "unchanged", "ghost")


def reconcile(source: DataFrame, target: DataFrame, key: str = "order_id", amount: str = "total",
              tolerance: float = 0.01) -> DataFrame:
    """Label each key source-only, target-only, mismatched (gap strictly above tolerance) or matched.

    Amounts are compared as exact decimals, so a one-cent gap within the tolerance matches.
    Delta is source minus target.
    """
    s = source.select(F.col(key), F.col(amount).cast(MONEY).alias("source_total"))
    t = target.select(F.col(key), F.col(amount).cast(MONEY).alias("target_total"))
    j = s.join(t, key, "full_outer")
    delta = (F.col("source_total") - F.col("target_total")).cast(MONEY)
    status = (F.when(F.col("target_total").isNull(), F.lit("source_only"))
              .when(F.col("source_total").isNull(), F.lit("target_only"))
              .when(F.abs(delta) > F.lit(tolerance).cast(MONEY), F.lit("mismatched"))
              .otherwise(F.lit("matched")))
    return j.select(key, "source_total", "target_total", delta.alias("delta"), status.alias("status"))


def reconcile_summary(result: DataFrame) -> DataFrame:
    """Counts and totals per side, the overall delta and a count per label, in one row."""
    g = result.agg(
        F.count("source_total").alias("source_count"),
        F.coalesce(F.sum("source_total"), F.lit(0)).cast(MONEY).alias("source_total"),
        F.count("target_total").alias("target_count"),
        F.coalesce(F.sum("target_total"), F.lit(0)).cast(MONEY).alias("target_total"),
        *[F.count_if(F.col("status") == s).alias(s)
          for s in ("matched", "mismatched", "source_only", "target_only")])
    return g.select("source_count", "source_total", "target_count", "target_total",
                    (F.col("source_total") - F.col("target_total")).cast(MONEY).alias("delta"),
                    "matched", "mismatched", "source_only", "target_only")


def find_duplicates(pages: DataFrame, key: str = "key", page: str = "page_id",
                    created: str = "created_time", archived: str = "archived") -> DataFrame:
    """Among unarchived pages sharing a non-blank key, keep the earliest created.

    Returns one row per other page, with the page kept. Ties go to the smaller page id.
    """
    p = pages.filter(~F.coalesce(F.col(archived), F.lit(False))
                     & F.col(key).isNotNull() & (strip_ws(key) != ""))
    w = Window.partitionBy(key).orderBy(F.col(created).asc_nulls_last(), F.col(page))
    r = p.select(key, page, created, F.row_number().over(w).alias("_n"),
                 F.first(page).over(w).alias("kept_page_id"))
    return r.filter(F.col("_n") > 1).select(key, page, "kept_page_id", created)


def duplicate_report(pages: DataFrame, duplicates: DataFrame, key: str = "key",
                     page: str = "page_id", created: str = "created_time",
                     archived: str = "archived") -> DataFrame:
    """Pages scanned, keys duplicated, pages to archive, and distinct creation minutes."""
    p = pages.filter(~F.coalesce(F.col(archived), F.lit(False))
                     & F.col(key).isNotNull() & (strip_ws(key) != ""))
    per_key = p.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    kept = (duplicates.select(F.col("kept_page_id").alias(page)).distinct()
            .join(p.select(page, created), page))
    minute = F.date_trunc("minute", F.col(created))
    rows = (per_key.select(F.lit("k").alias("kind"), F.col("n"), F.lit(None).cast("timestamp").alias("m"))
            .unionByName(duplicates.select(F.lit("s").alias("kind"), F.lit(None).cast("bigint").alias("n"),
                                           minute.alias("m")))
            .unionByName(kept.select(F.lit("p").alias("kind"), F.lit(None).cast("bigint").alias("n"),
                                     minute.alias("m"))))
    g = rows.agg(
        F.sum(F.when(F.col("kind") == "k", F.col("n"))).alias("pages_scanned"),
        F.count_if((F.col("kind") == "k") & (F.col("n") >= 2)).alias("ids_duplicated"),
        F.count_if(F.col("kind") == "s").alias("pages_to_archive"),
        F.count_distinct(F.when(F.col("kind") == "p", F.col("m"))).alias("kept_minutes"),
        F.count_distinct(F.when(F.col("kind") == "s", F.col("m"))).alias("surplus_minutes"))
    return g.select(F.coalesce("pages_scanned", F.lit(0)).cast("bigint").alias("pages_scanned"),
                    "ids_duplicated", "pages_to_archive", "kept_minutes", "surplus_minutes")


def repair_id_map(id_map: DataFrame, duplicates: DataFrame, map_key: str = "source_id",
                  page: str = "page_id") -> DataFrame:
    """Point each duplicated source id at its kept page, adding missing entries.

    ``changed`` flags entries whose page differs from the one mapped before (or that
    were missing).
    """
    keep = duplicates.select(F.col("key").alias(map_key), "kept_page_id").distinct()
    j = id_map.select(map_key, F.col(page).alias("_old")).join(keep, map_key, "full_outer")
    new = F.coalesce(F.col("kept_page_id"), F.col("_old"))
    return j.select(map_key, new.alias(page), F.col("_old").alias("previous_page_id"),
                    (~F.col("_old").eqNullSafe(new)).alias("changed"))


def upsert_by_key(current: DataFrame, updates: DataFrame, key: Sequence[str] | str = "id",
                  order_by: Sequence[str] = ()) -> DataFrame:
    """``current`` with every key in ``updates`` replaced and the other updates inserted.

    An anti join keeps the untouched rows and a union adds the updates, so rows of
    ``current`` are never rewritten one by one. When ``updates`` repeats a key, the latest
    by ``order_by`` wins (every column settles ties). Write the result to a new folder:
    replacing the folder ``current`` is read from would lose it on a failed write.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ups = updates.select(*current.columns)
    if order_by:
        ups = latest_version(ups, keys, list(order_by))
    kept = current.join(ups.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(ups)
