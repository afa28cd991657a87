"""Pricing and invoice history over name-keyed invoice lines.

Invoice lines carry customer and product *names*; products are bridged by normalised
name containment (see ``operators.matching``). Per-group answers avoid holding a whole
group in one task: top-1 answers are partial aggregations (``max_by``), top-k answers
are rank filters that the optimizer limits map-side, and medians and trends work on
pre-aggregated price or date histograms rather than on every line of a hot product.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import months_before
from orderlake.functions.text import contains_any, normalize_product_name, strip_ws
from orderlake.functions.values import exact, rounded
from orderlake.operators.joins import bounded_broadcast
from orderlake.operators.matching import match_names, match_products
from orderlake.session import checkpoint_root, prepare
from orderlake.sources.tables import read_table

PRICING_AS_OF = dt.date(2025, 11, 15)
# Terms marking internal accounts (staff, samples, tests, miscellaneous).
EXCLUDED_NAME_TERMS = ("staff", "sample", "test", "misc")
MARGIN_TARGET_PCT = 15.0
TREND_THRESHOLD = 0.05


def customer_key(c: str = "customer_name") -> Column:
    """A customer as identified in requests: the name trimmed and lower-cased."""
    return F.lower(strip_ws(c))


def normalize_product_names(lines: DataFrame) -> DataFrame:
    """Canonical spelling of every distinct item name."""
    names = lines.select("item_name").filter(F.col("item_name").isNotNull()).distinct()
    return names.select("item_name", normalize_product_name("item_name").alias("normalized"))


def exclude_names(lines: DataFrame, terms=EXCLUDED_NAME_TERMS, col: str = "customer_name") -> DataFrame:
    """Distinct names left after dropping internal accounts (a term anywhere, any case)."""
    names = lines.select(col).distinct()
    return names.filter(F.col(col).isNotNull() & ~contains_any(col, terms))


def matched_lines(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Invoice lines with the cost-sheet product each one names (one row per pair)."""
    return match_products(lines, costs.select("item_id", "product"), out_key="matched_item_id")


def product_line_pairs(lines: DataFrame, costs: DataFrame) -> DataFrame:
    return matched_lines(lines.select("line_id", "item_name"), costs).select(
        "line_id", F.col("matched_item_id").alias("item_id"))


def cost_inputs(costs: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Every cost row of a requested product id; an unknown id gives nothing."""
    ids = requested_ids.select("item_id").filter(F.col("item_id").isNotNull()).distinct()
    return costs.join(ids, "item_id", "left_semi")


def margin_check(quotes: DataFrame, costs: DataFrame) -> DataFrame:
    """Profit over cost for each quote against each cost row of its product.

    At or above the floor passes, below needs approval, no price skips the check and a
    missing or zero cost gives no verdict.
    """
    q = quotes.filter(F.col("item_id").isNotNull()).select("line_id", "item_id", "unit_price")
    c = bounded_broadcast(costs.select("item_id", "unit", "landed_cost", "min_margin_pct"))
    j = q.join(c, "item_id")
    profit = F.try_divide(F.col("unit_price") - F.col("landed_cost"), F.col("landed_cost")) * 100
    verdict = (F.when(F.col("unit_price").isNull(), F.lit("skipped"))
               .when(F.col("landed_cost").isNull() | (F.col("landed_cost") == 0), F.lit(None))
               .when(profit >= F.col("min_margin_pct"), F.lit("pass"))
               .otherwise(F.lit("needs_approval")))
    return j.select("line_id", "item_id", "unit", "unit_price", "landed_cost", "min_margin_pct",
                    F.round(profit, 2).alias("profit_pct"), verdict.alias("verdict"))


def last_invoiced_price(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """For every customer and matched product, the newest invoiced unit price."""
    return _last_prices(matched_lines(lines.filter(F.col("unit_price").isNotNull()), costs))


def _last_prices(m: DataFrame) -> DataFrame:
    best = F.max_by(F.struct("txn_date", "unit_price", "line_id", "item_name"),
                    F.struct("txn_date", "unit_price", "line_id"))
    g = (m.groupBy(customer_key().alias("customer_key"), F.col("matched_item_id").alias("item_id"))
         .agg(best.alias("b")))
    return g.select("customer_key", "item_id", F.col("b.txn_date").alias("last_invoiced_date"),
                    F.col("b.unit_price").alias("last_invoiced_price"), "b.line_id", "b.item_name")


def peer_last_prices(lines: DataFrame, costs: DataFrame, k: int = 3) -> DataFrame:
    """For every product, the ``k`` newest invoiced unit prices across all customers."""
    return _peer_prices(matched_lines(lines.filter(F.col("unit_price").isNotNull()), costs), k)


def _peer_prices(m: DataFrame, k: int = 3) -> DataFrame:
    w = Window.partitionBy("matched_item_id").orderBy(F.col("txn_date").desc(), F.col("line_id").desc())
    r = m.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select(F.col("matched_item_id").alias("item_id"), "rank", "txn_date", "unit_price",
                    "customer_name", "line_id")


def _recent_prices(lines: DataFrame, costs: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    since = as_of - dt.timedelta(days=days)
    recent = lines.filter((F.col("txn_date") >= F.lit(since)) & F.col("unit_price").isNotNull())
    return matched_lines(recent.select("item_name", "unit_price"), costs)


PEER_MEDIAN_DAYS = 180


def peer_median(lines: DataFrame, costs: DataFrame, as_of: dt.date, days: int = PEER_MEDIAN_DAYS) -> DataFrame:
    """Exact lower median of recent unit prices per product, across all customers.

    The median is read off a per-product price histogram: prices are counted per
    (product, price) with a map-side partial count, a running count over the distinct
    prices finds the smallest price with at least half of the lines at or below it.
    """
    return _median_prices(_recent_prices(lines, costs, as_of, days), costs)


def _median_prices(m: DataFrame, costs: DataFrame) -> DataFrame:
    hist = m.groupBy("matched_item_id", "unit_price").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("matched_item_id").orderBy("unit_price")
    run = hist.select("matched_item_id", "unit_price", "c",
                      F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                      F.sum("c").over(Window.partitionBy("matched_item_id")).alias("n"))
    med = (run.filter(F.col("cum") * 2 >= F.col("n")).groupBy("matched_item_id")
           .agg(F.min("unit_price").alias("median_unit_price"), F.first("n").alias("n_lines")))
    ids = costs.select("item_id").distinct()
    j = ids.join(med, ids["item_id"] == med["matched_item_id"], "left")
    return j.select("item_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "median_unit_price")


def peer_median_approx(lines: DataFrame, costs: DataFrame, as_of: dt.date, days: int = 180,
                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median of recent unit prices per product from a bounded-memory sketch."""
    m = _recent_prices(lines, costs, as_of, days)
    g = m.groupBy("matched_item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.percentile_approx("unit_price", 0.5, accuracy).alias("median_unit_price"))
    ids = costs.select("item_id").distinct()
    j = ids.join(g, ids["item_id"] == g["matched_item_id"], "left")
    return j.select("item_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), "median_unit_price")


def invoice_history(lines: DataFrame, as_of: dt.date, months: int = 12, limit: int = 200) -> DataFrame:
    """Per customer, their newest invoice lines of the last ``months`` months."""
    since = months_before(as_of, months)
    recent = lines.filter(F.col("txn_date") >= F.lit(since)).withColumn("customer_key", customer_key())
    w = Window.partitionBy("customer_key").orderBy(F.col("txn_date").desc(), F.col("line_id").desc())
    r = recent.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return r.select("customer_key", "rank", "line_id", "invoice", "txn_date", "item_name", "qty",
                    "unit_price", "amt")


HISTORY_COLUMNS = ("line_id", "invoice", "txn_date", "item_name", "qty", "unit_price", "amt")


def _newest_matched(m: DataFrame, keys: list[str], limit: int, columns) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("txn_date").desc(), F.col("line_id").desc())
    return m.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit).select(*keys, "rank", *columns)


def _product_lines(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """Lines under every product they name, with that product's id instead of the stored one."""
    m = matched_lines(lines.drop("item_id"), costs)
    return m.withColumnRenamed("matched_item_id", "item_id").withColumn("customer_key", customer_key())


def customer_product_history(lines: DataFrame, costs: DataFrame, limit: int = 10) -> DataFrame:
    """Per customer and product, the newest invoice lines, however old."""
    return _newest_matched(_product_lines(lines, costs), ["customer_key", "item_id"], limit, HISTORY_COLUMNS)


def product_history(lines: DataFrame, costs: DataFrame, as_of: dt.date, months: int = 12, limit: int = 200) -> DataFrame:
    """Per product, its newest invoice lines of the last ``months`` months across all customers."""
    recent = lines.filter(F.col("txn_date") >= F.lit(months_before(as_of, months)))
    return _newest_matched(_product_lines(recent, costs), ["item_id"], limit, ("line_id", "customer_name", *HISTORY_COLUMNS[1:]))


def top_customers(lines: DataFrame, costs: DataFrame, as_of: dt.date, months: int = 12) -> DataFrame:
    """Per product, its customers of the last ``months`` months ranked by invoiced amount."""
    recent = lines.filter(F.col("txn_date") >= F.lit(months_before(as_of, months)))
    g = _product_lines(recent, costs).groupBy("item_id", "customer_key").agg(
        rounded(F.sum(exact("amt")), 2).alias("total_amt"), rounded(F.sum(exact("qty")), 2).alias("total_qty"),
        F.try_divide(F.sum(exact("unit_price")).cast("double"), F.count("unit_price")).alias("avg_price"))
    w = Window.partitionBy("item_id").orderBy(F.col("total_amt").desc(), "customer_key")
    return g.select("item_id", F.row_number().over(w).alias("rank"), "customer_key", "total_amt", "total_qty", "avg_price")


def _customer_items(lines: DataFrame) -> DataFrame:
    return (lines.filter(F.col("item_name").isNotNull())
            .withColumn("customer_key", customer_key())
            .withColumn("item", normalize_product_name("item_name")))


def invoice_stats(lines: DataFrame) -> DataFrame:
    """Per customer and normalised item: lines, mean unit price and quantity per month present."""
    ci = _customer_items(lines).withColumn("month", F.trunc("txn_date", "month"))
    monthly = ci.groupBy("customer_key", "item", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact("unit_price")).alias("ps"),
        F.count("unit_price").alias("pn"), F.sum(exact("qty")).alias("q"))
    g = monthly.groupBy("customer_key", "item").agg(
        F.sum("n").alias("rows"), F.sum("ps").alias("ps"), F.sum("pn").alias("pn"),
        F.count(F.lit(1)).alias("months"), F.sum("q").alias("q"))
    return g.select("customer_key", "item", "rows",
                    rounded(F.try_divide(F.col("ps"), F.col("pn")), 2).alias("avg_unit_price"),
                    "months", rounded(F.col("q") / F.col("months"), 2).alias("qty_per_month"))


def price_trend(lines: DataFrame, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Rising, declining or stable: mean price of the newer half against the older half.

    Lines are ordered by date then line id and the older half takes the extra line. The
    split is found on a per-day histogram of each customer's item, so only the lines of
    the one day that straddles the split are ranked individually.
    """
    ci = _customer_items(lines.filter(F.col("unit_price").isNotNull()))
    keys = ["customer_key", "item"]
    daily = ci.groupBy(*keys, "txn_date").agg(F.count(F.lit(1)).alias("c"),
                                              F.sum(exact("unit_price")).alias("s"))
    w = Window.partitionBy(*keys).orderBy("txn_date")
    daily = daily.select(
        *keys, "txn_date", "c", "s",
        F.coalesce(F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("c").over(Window.partitionBy(*keys)).alias("n"))
    daily = daily.withColumn("half", F.ceil(F.col("n") / 2))
    whole = daily.filter((F.col("before") + F.col("c") <= F.col("half")) | (F.col("before") >= F.col("half")))
    whole = whole.select(*keys, "n", F.when(F.col("before") < F.col("half"), F.lit(True))
                         .otherwise(F.lit(False)).alias("older"), "c", "s")
    split_days = daily.filter((F.col("before") < F.col("half")) & (F.col("before") + F.col("c") > F.col("half")))
    split_lines = ci.join(split_days.select(*keys, "txn_date", "before", "half", "n"), keys + ["txn_date"])
    wd = Window.partitionBy(*keys, "txn_date").orderBy("line_id")
    split_lines = split_lines.select(
        *keys, "n", (F.col("before") + F.row_number().over(wd) <= F.col("half")).alias("older"),
        F.lit(1).cast("bigint").alias("c"), exact("unit_price").cast("decimal(34,6)").alias("s"))
    parts = whole.unionByName(split_lines)
    g = parts.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.sum(F.when(F.col("older") == half, F.col(c))).alias(f"{name}_{c}")
          for name, half in (("older", True), ("newer", False)) for c in ("s", "c")])
    # The means are compared as exact decimals, multiplied out by both counts: a rise of
    # exactly the threshold is stable.
    older, newer = (F.col(f"{a}_s").cast("decimal(24,6)") * F.col(f"{b}_c").cast("decimal(9,0)")
                    for a, b in (("older", "newer"), ("newer", "older")))
    per_cent = round(threshold * 100)
    trend = (F.when(newer * 100 > older * (100 + per_cent), F.lit("rising"))
             .when(newer * 100 < older * (100 - per_cent), F.lit("declining")).otherwise(F.lit("stable")))
    mean = [F.try_divide(F.col(f"{h}_s").cast("double"), F.col(f"{h}_c")).alias(f"{h}_avg") for h in ("older", "newer")]
    return g.select(*keys, "n", *mean, trend.alias("trend"))


def top_by_amount(lines: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's ``k`` largest items by invoiced amount, with quantity and mean price."""
    g = _customer_items(lines).groupBy("customer_key", "item").agg(
        rounded(F.sum(exact("amt")), 2).alias("total_amt"),
        rounded(F.sum(exact("qty")), 2).alias("total_qty"),
        rounded(F.avg(exact("unit_price")), 2).alias("avg_price"))
    w = Window.partitionBy("customer_key").orderBy(F.col("total_amt").desc(), F.col("item"))
    r = g.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("customer_key", "rank", "item", "total_amt", "total_qty", "avg_price")


# ---------------------------------------------------------------- jobs over landed tables

def _lines(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "invoice_lines")


def _costs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "cost_sheet")


def run_normalize_product_names(spark: SparkSession, base: str) -> DataFrame:
    return normalize_product_names(_lines(spark, base))


def run_exclude_names(spark: SparkSession, base: str) -> DataFrame:
    return exclude_names(_lines(spark, base))


def run_match_products(spark: SparkSession, base: str) -> DataFrame:
    return product_line_pairs(_lines(spark, base), _costs(spark, base))


def run_cost_inputs(spark: SparkSession, base: str) -> DataFrame:
    return cost_inputs(_costs(spark, base), _lines(spark, base))


def run_margin_check(spark: SparkSession, base: str) -> DataFrame:
    return margin_check(_lines(spark, base), _costs(spark, base))


def run_last_invoiced_price(spark: SparkSession, base: str) -> DataFrame:
    return last_invoiced_price(_lines(spark, base), _costs(spark, base))


def run_peer_last_prices(spark: SparkSession, base: str) -> DataFrame:
    return peer_last_prices(_lines(spark, base), _costs(spark, base))


def run_peer_median(spark: SparkSession, base: str) -> DataFrame:
    return peer_median(_lines(spark, base), _costs(spark, base), PRICING_AS_OF)


def run_peer_median_approx(spark: SparkSession, base: str) -> DataFrame:
    return peer_median_approx(_lines(spark, base), _costs(spark, base), PRICING_AS_OF)


def run_invoice_history(spark: SparkSession, base: str) -> DataFrame:
    return invoice_history(_lines(spark, base), PRICING_AS_OF)


def run_customer_product_history(spark: SparkSession, base: str) -> DataFrame:
    return customer_product_history(_lines(spark, base), _costs(spark, base))


def run_product_history(spark: SparkSession, base: str) -> DataFrame:
    return product_history(_lines(spark, base), _costs(spark, base), PRICING_AS_OF)


def run_top_customers(spark: SparkSession, base: str) -> DataFrame:
    return top_customers(_lines(spark, base), _costs(spark, base), PRICING_AS_OF)


def run_invoice_stats(spark: SparkSession, base: str) -> DataFrame:
    return invoice_stats(_lines(spark, base))


def run_price_trend(spark: SparkSession, base: str) -> DataFrame:
    return price_trend(_lines(spark, base))


def run_top_by_amount(spark: SparkSession, base: str) -> DataFrame:
    return top_by_amount(_lines(spark, base))


def catalogue_texts(variants: DataFrame) -> DataFrame:
    """Every product and pack of the catalogue as it is asked for in words, each text once."""
    pack = normalize_product_name(strip_ws("name"))
    text = F.regexp_replace(F.concat_ws(" ", F.lower(strip_ws("product_name")), pack), r"[ \t\n\x0b\f\r]+", " ")
    return variants.select(text.alias("search_text")).distinct()


def cost_search(texts: DataFrame, costs: DataFrame) -> DataFrame:
    """The cost rows whose product or unit contains a ``search_text`` literally, in any case.

    A text may find several rows, and a row several texts; a text that finds nothing gives no row.
    """
    names = costs.select(F.explode(F.array(F.lower("product"), F.lower("unit"))).alias("_name"))
    asked = texts.select("search_text", F.lower("search_text").alias("_text")).distinct()
    pairs = match_names(names, asked, name="_name", product="_text", product_key="search_text").withColumnRenamed("name", "_name")
    by_product, by_unit = (costs.withColumn("_name", F.lower(c)).join(pairs, "_name") for c in ("product", "unit"))
    # A row that holds the text in both columns is found once.
    also = F.coalesce(F.contains(F.lower("product"), F.lower("search_text")), F.lit(False))
    return by_product.unionByName(by_unit.filter(~also)).select("search_text", *costs.columns)


def run_cost_search(spark: SparkSession, base: str) -> DataFrame:
    """Cost rows for every product of the catalogue, found by name and pack."""
    prepare(spark)
    return cost_search(catalogue_texts(read_table(spark, base, "variant_versions")), _costs(spark, base))


def pricing_sheet(requests: DataFrame, lines: DataFrame, costs: DataFrame, as_of: dt.date,
                  sales_rep: bool = False) -> DataFrame:
    """Per request (customer_key, item_id): cost inputs, last invoiced price, three peer prices, median.

    Missing parts stay null. ``cost_inputs`` lists every cost row of the product, one per unit it
    is costed in. The sales-rep variant leaves out cost and margin floor.
    Priced lines are matched to products once and written to the checkpoint folder; the
    last price, the peer prices and the median are then read from that table, so the
    invoice history is scanned and matched once, not once per part.
    """
    checkpoint_root(requests.sparkSession)
    req = requests.select("customer_key", "item_id").distinct()
    inputs = ["unit", "recommended_price"] + ([] if sales_rep else ["landed_cost", "min_margin_pct"])
    cost = costs.groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct(*inputs))).alias("cost_inputs"))
    priced = lines.filter(F.col("unit_price").isNotNull()).select(
        "line_id", "customer_name", "item_name", "txn_date", "unit_price")
    m = matched_lines(priced, costs).checkpoint()
    last = _last_prices(m).select("customer_key", "item_id", "last_invoiced_date", "last_invoiced_price")
    peers = _peer_prices(m).groupBy("item_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "unit_price"))), lambda x: x["unit_price"])
        .alias("peer_prices"))
    since = as_of - dt.timedelta(days=PEER_MEDIAN_DAYS)
    med = _median_prices(m.filter(F.col("txn_date") >= F.lit(since)), costs).select("item_id", "median_unit_price")
    j = (req.join(last, ["customer_key", "item_id"], "left").join(peers, "item_id", "left")
         .join(med, "item_id", "left").join(cost, "item_id", "left"))
    return j.select("customer_key", "item_id", "last_invoiced_date", "last_invoiced_price", "peer_prices",
                    "median_unit_price", "cost_inputs")


def _query_tokens(c) -> Column:
    return F.split(F.lower(F.col(c) if isinstance(c, str) else c), r"[^a-z0-9]+")


def token_search(names: DataFrame, requests: DataFrame, k: int = 10, name_col: str = "name",
                 query_col: str = "query", normalize: bool = False) -> DataFrame:
    """Top ``k`` names per free-text query by exact match, token hits, then shorter name.

    The query is lower-cased and split on non-alphanumerics; each token found in the
    lower-cased name (as a substring) is a hit, repeats counted. Candidates are found by
    equi-joins on name substrings of the token's length (three for longer tokens, then
    checked with ``contains``), so only names with at least one hit are compared; empty
    tokens add a hit to every candidate.
    """
    norm = normalize_product_name if normalize else (lambda c: F.lower(F.col(c)))
    n = names.select(F.col(name_col).alias("name"), norm(name_col).alias("_n")).filter(
        F.col("name").isNotNull()).distinct()
    q = requests.select(F.col(query_col).alias("query")).filter(F.col("query").isNotNull()).distinct()
    toks = q.select("query", F.posexplode(_query_tokens("query")).alias("pos", "tok"))
    empty = toks.filter(F.col("tok") == "").groupBy("query").agg(F.count(F.lit(1)).alias("empties"))
    toks = toks.filter(F.col("tok") != "").withColumn("_len", F.least(F.length("tok"), F.lit(3)))
    toks = toks.withColumn("_probe", F.substring("tok", 1, 3))
    def substrings(length: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length("_n") - length + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.struct(F.lit(length).alias("len"),
                                                      F.substring("_n", i, length).alias("g")))

    grams = n.select("name", "_n", F.explode(F.array_distinct(F.flatten(F.array(
        *[substrings(length) for length in (1, 2, 3)])))).alias("x")).select("name", "_n", "x.len", "x.g")
    cand = toks.join(bounded_broadcast(grams), (toks["_len"] == grams["len"]) & (toks["_probe"] == grams["g"]))
    hits = cand.filter(F.col("_n").contains(F.col("tok"))).groupBy("query", "name", "_n").agg(
        F.count(F.lit(1)).alias("hits"))
    hits = hits.join(empty, "query", "left").withColumn(
        "hits", F.col("hits") + F.coalesce(F.col("empties"), F.lit(0)))
    exact = F.lower(F.col("name")) == F.lower(F.col("query"))
    w = Window.partitionBy("query").orderBy(exact.desc(), F.col("hits").desc(), F.length("name"), F.col("name"))
    r = hits.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("query", "rank", "name", "hits", exact.alias("exact"))


EMBED_DIM = 512


def embed_text(c) -> Column:
    """A sparse text vector: hashed character trigrams of the padded lower-cased text, counted."""
    t = F.concat(F.lit("  "), F.lower(F.col(c) if isinstance(c, str) else c), F.lit("  "))
    grams = F.transform(F.sequence(F.lit(1), F.length(t) - 2), lambda i: F.substring(t, i, 3))
    return F.transform(grams, lambda g: F.pmod(F.xxhash64(g), F.lit(EMBED_DIM)).cast("int"))


def _features(df: DataFrame, key: str, text: str) -> DataFrame:
    f = df.select(key, F.explode(embed_text(text)).alias("f")).groupBy(key, "f").agg(
        F.count(F.lit(1)).cast("double").alias("w"))
    norm = f.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return f.join(norm, key)


def similar_pairs(qf: DataFrame, nf: DataFrame, threshold: float) -> DataFrame:
    """Every (query, name) pair whose cosine is at least ``threshold``, with its score.

    Prefix filtering (exact): features are ranked from rarest to most common among the
    names, and each name is indexed only on the leading features whose remaining suffix
    still has norm at least ``threshold``. A pair below that prefix shares nothing there,
    and its cosine is then below the threshold, so a query probing the index with all of
    its features finds every pair that can reach it. Common features, shared by nearly
    every name, stay out of the index, so the probe never fans out to all pairs. The
    ranking table has at most one row per hashed feature.

    A pair is scored where it is found: at the first prefix feature that both share, from the two
    whole vectors. So no pair below the threshold is ever grouped, sorted or sent on.
    """
    t2 = max(threshold, 0.0) ** 2 - 1e-9
    rarity = nf.groupBy("f").agg(F.count(F.lit(1)).alias("_df"))
    ranked = nf.join(F.broadcast(rarity), "f")
    unit2 = F.pow(F.col("nw") / F.col("nn"), 2)
    suffix = Window.partitionBy("name").orderBy(F.col("_df").desc(), F.col("f").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    vector = lambda w: F.map_from_entries(F.collect_list(F.struct("f", w)))
    n = (ranked.withColumn("_rest", F.sum(unit2).over(suffix)).groupBy("name", "nn")
         .agg(vector("nw").alias("_nv"), F.collect_list(F.when(F.col("_rest") >= F.lit(t2), F.col("f"))).alias("_prefix")))
    q = qf.groupBy("query", "qn").agg(vector("qw").alias("_qv"))
    # Few and short rows make many pairs, so the number of tasks must not follow their size.
    tasks = int(qf.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = q.select("*", F.explode(F.map_keys("_qv")).alias("f")).repartition(tasks, "f")
    index = n.select("*", F.explode("_prefix").alias("f")).repartition(tasks, "f")
    found = probes.join(index, "f").filter(F.array_min(F.array_intersect("_prefix", F.map_keys("_qv"))) == F.col("f"))
    shared = F.array_intersect(F.map_keys("_qv"), F.map_keys("_nv"))
    dot = F.aggregate(shared, F.lit(0.0), lambda total, f: total + F.col("_qv")[f] * F.col("_nv")[f])
    return found.select("query", "name", (dot / (F.col("qn") * F.col("nn"))).alias("score")).filter(F.col("score") >= F.lit(threshold - 1e-12))


def vector_search(names: DataFrame, requests: DataFrame, k: int = 5, clear_at: float = 0.8,
                  margin: float = 0.1, floor: float = 0.5, name_col: str = "name",
                  query_col: str = "query", excluded_terms=EXCLUDED_NAME_TERMS) -> DataFrame:
    """Resolve free text to names by cosine similarity of hashed-trigram vectors.

    Internal accounts are excluded first. A query resolves to a clear match (top score
    at least ``clear_at`` and ``margin`` ahead of the next), to up to ``k`` candidates
    above ``floor``, or to none. Only scores of at least ``min(floor, clear_at - margin)``
    can change that answer, so candidate pairs come from prefix filtering at that
    threshold (``similar_pairs``) and their cosine is then summed exactly.
    """
    n = names.select(F.col(name_col).alias("name")).filter(
        F.col("name").isNotNull() & ~contains_any("name", excluded_terms)).distinct()
    q = requests.select(F.col(query_col).alias("query")).filter(F.col("query").isNotNull()).distinct()
    nf = _features(n, "name", "name").select("name", "f", F.col("w").alias("nw"), F.col("norm").alias("nn"))
    qf = _features(q, "query", "query").select("query", "f", F.col("w").alias("qw"), F.col("norm").alias("qn"))
    dot = similar_pairs(qf, nf, min(floor, clear_at - margin))
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("name"))
    top = dot.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    g = top.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "name", "score"))).alias("c"))
    s1 = F.col("c")[0]["score"]
    s2 = F.coalesce(F.get(F.col("c"), 1)["score"], F.lit(0.0))
    status = (F.when((s1 >= clear_at) & (s1 - s2 >= margin), F.lit("clear"))
              .when(s1 >= floor, F.lit("candidates")).otherwise(F.lit("none")))
    kept = F.filter("c", lambda x: x["score"] >= floor)
    out = q.join(g, "query", "left")
    status = F.when(F.col("c").isNull(), F.lit("none")).otherwise(status)
    return out.select("query", status.alias("status"),
                      F.when(status == "clear", F.col("c")[0]["name"]).alias("match"),
                      F.transform(F.coalesce(kept, F.array().cast("array<struct<rank:int,name:string,score:double>>")),
                                  lambda x: F.struct(x["name"].alias("name"),
                                                     F.round(x["score"], 4).alias("score"))).alias("candidates"))


def run_pricing_sheet(spark: SparkSession, base: str) -> DataFrame:
    """A pricing sheet for every customer and every product they have been invoiced for."""
    lines, costs = _lines(spark, base), _costs(spark, base)
    req = matched_lines(lines, costs).select(customer_key().alias("customer_key"),
                                             F.col("matched_item_id").alias("item_id"))
    return pricing_sheet(req, lines, costs, PRICING_AS_OF)


def run_token_search(spark: SparkSession, base: str) -> DataFrame:
    """Resolve every distinct invoice item name to catalogue products by token search."""
    lines, costs = _lines(spark, base), _costs(spark, base)
    return token_search(costs.select(F.col("product").alias("name")),
                        lines.select(F.col("item_name").alias("query")), normalize=True)


def run_vector_search(spark: SparkSession, base: str) -> DataFrame:
    """Resolve every distinct invoiced customer name against the customer list by similarity."""
    lines = _lines(spark, base)
    names = lines.select(strip_ws("customer_name").alias("name"))
    return vector_search(names, lines.select(F.lower(strip_ws("customer_name")).alias("query")))
