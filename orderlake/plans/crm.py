"""Flattening the CRM export: activities with the contacts and accounts they touch.

The export repeats whole records across overlapping pages, so every record kind is
de-duplicated on its id first. Link lists are exploded with their positions, joined to
the named records and gathered back per activity; each activity's list is small, so
gathering it stays cheap no matter how large the export grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import strip_ws
from orderlake.session import prepare
from orderlake.sources.tables import read_table

LINK_KINDS = ("comments", "accounts", "contacts")


def records_of(crm: DataFrame, kind: str) -> DataFrame:
    """One row per id of the given kind (repeated export rows are copies)."""
    return crm.filter(F.col("kind") == kind).dropDuplicates(["id"])


def _joined(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, F.array_join(arr, ", "))


def flatten_activity_pages(crm: DataFrame) -> DataFrame:
    """One flat row per activity, link id lists joined with ', ' (null when empty)."""
    a = records_of(crm, "activities")
    return a.select(
        "id", F.col("kind").alias("type"), "name",
        F.timestamp_seconds("start_time").alias("start_time"),
        F.timestamp_seconds("end_time").alias("end_time"), "transcription", "is_logged",
        "is_cancelled", "agenda", *[_joined(F.col(f"links.{k}")).alias(k) for k in LINK_KINDS])


def _links(activities: DataFrame, kind: str) -> DataFrame:
    return activities.select(F.col("id").alias("activity_id"),
                             F.posexplode(f"links.{kind}").alias("pos", "link_id"))


def _names(crm: DataFrame, kind: str) -> DataFrame:
    return records_of(crm, kind).select(F.col("id").alias("link_id"), F.col("name").alias("link_name"))


def resolve_link_names(crm: DataFrame) -> DataFrame:
    """Direct account and contact links as names, ordered by the numeric id prefix, plus comment counts."""
    acts = records_of(crm, "activities")
    comments = F.col("links.comments")
    out = acts.select("id", F.when(comments.isNull(), F.lit(0)).otherwise(F.size(comments))
                      .alias("comment_count"))
    for kind, col in (("accounts", "account_names"), ("contacts", "contact_names")):
        hits = _links(acts, kind).join(_names(crm, kind), "link_id")
        prefix = F.regexp_extract("link_id", r"^([0-9]+)", 1).try_cast("long")
        g = hits.groupBy("activity_id").agg(
            F.array_sort(F.collect_list(F.struct(prefix.alias("p"), F.col("link_id"), F.col("link_name"))))
            .alias("xs"))
        g = g.select(F.col("activity_id").alias("id"),
                     _joined(F.array_distinct(F.transform("xs", lambda x: x["link_name"]))).alias(col))
        out = out.join(g, "id", "left")
    return out.select("id", "account_names", "contact_names", F.col("comment_count").cast("int"))


def flatten_by_links(crm: DataFrame) -> DataFrame:
    """Per activity: contact names in link order and the sorted names of all touched accounts.

    Accounts are those linked directly plus those the linked contacts belong to. Unknown
    ids are dropped; an empty result is ''.
    """
    acts = records_of(crm, "activities")
    contacts = records_of(crm, "contacts").select(
        F.col("id").alias("link_id"), F.col("name").alias("contact_name"),
        F.col("links.accounts").alias("contact_accounts"))
    c = _links(acts, "contacts").join(contacts, "link_id")
    names = c.groupBy("activity_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "contact_name"))).alias("xs"))
    names = names.select("activity_id", F.array_join(F.transform("xs", lambda x: x["contact_name"]), ", ")
                         .alias("contact_names"))
    via = c.select("activity_id", F.explode("contact_accounts").alias("link_id"))
    direct = _links(acts, "accounts").select("activity_id", "link_id")
    accts = direct.unionByName(via).join(_names(crm, "accounts"), "link_id")
    accts = accts.groupBy("activity_id").agg(
        F.array_join(F.array_sort(F.collect_set("link_name")), ", ").alias("account_names"))
    out = (acts.select(F.col("id").alias("activity_id"))
           .join(names, "activity_id", "left").join(accts, "activity_id", "left"))
    return out.select(F.col("activity_id").alias("id"),
                      F.coalesce("contact_names", F.lit("")).alias("contact_names"),
                      F.coalesce("account_names", F.lit("")).alias("account_names"))


def account_activity(crm: DataFrame) -> DataFrame:
    """Per account: how many activities touch it, directly or through a contact, and the last one to start.

    Cancelled activities don't count. An activity touches an account once, however many links lead there,
    and accounts that nothing touches are kept with 0.
    """
    acts = records_of(crm, "activities").filter(~F.coalesce("is_cancelled", F.lit(False)))
    of_contact = records_of(crm, "contacts").select(F.col("id").alias("link_id"), F.col("links.accounts").alias("accounts"))
    links = lambda kind: acts.select("id", "start_time", F.explode(f"links.{kind}").alias("link_id"))
    via = links("contacts").join(of_contact, "link_id").select("id", "start_time", F.explode("accounts").alias("link_id"))
    touched = links("accounts").unionByName(via).dropDuplicates(["link_id", "id"])
    # The smallest of negated start and id: the latest start, and at equal starts the smaller id.
    last = F.min(F.when(F.col("start_time").isNotNull(), F.struct((-F.col("start_time")).alias("before"), "id")))
    g = touched.groupBy("link_id").agg(F.count("*").alias("activity_count"), last.alias("last"))
    return _names(crm, "accounts").join(g, "link_id", "left").select(
        F.col("link_id").alias("account_id"), F.col("link_name").alias("account_name"),
        F.coalesce("activity_count", F.lit(0)).cast("long").alias("activity_count"), F.col("last.id").alias("last_activity_id"),
        F.timestamp_seconds(-F.col("last.before")).alias("last_start_time"))


def match_coverage(flat: DataFrame, cols=("contact_names", "account_names")) -> DataFrame:
    """How many flattened rows found contacts, accounts or both, with percentages."""
    has_c = F.coalesce(strip_ws(cols[0]), F.lit("")) != ""
    has_a = F.coalesce(strip_ws(cols[1]), F.lit("")) != ""
    g = flat.agg(F.count(F.lit(1)).alias("total"), F.count_if(has_c).alias("with_contacts"),
                 F.count_if(has_a).alias("with_accounts"), F.count_if(has_c & has_a).alias("with_both"))

    def pct(c: str) -> Column:
        return F.round(F.try_divide(F.col(c) * 100.0, F.col("total")), 1)

    return g.select("total", "with_contacts", "with_accounts", "with_both",
                    pct("with_contacts").alias("pct_contacts"), pct("with_accounts").alias("pct_accounts"),
                    pct("with_both").alias("pct_both"))


# ---------------------------------------------------------------- jobs over landed tables

def _crm(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, "crm_records")


def run_flatten_activity_pages(spark: SparkSession, base: str) -> DataFrame:
    return flatten_activity_pages(_crm(spark, base))


def run_resolve_link_names(spark: SparkSession, base: str) -> DataFrame:
    return resolve_link_names(_crm(spark, base))


def run_flatten_by_links(spark: SparkSession, base: str) -> DataFrame:
    return flatten_by_links(_crm(spark, base))


def run_match_coverage(spark: SparkSession, base: str) -> DataFrame:
    return match_coverage(flatten_by_links(_crm(spark, base)))


def run_account_activity(spark: SparkSession, base: str) -> DataFrame:
    """How often and when last someone was in touch with each account."""
    return account_activity(_crm(spark, base))


def flatten_by_participants(activities: DataFrame, crm: DataFrame, participants: str = "participants") -> DataFrame:
    """Per activity: participant names split on commas, and the accounts of exactly matching contacts.

    Blank names are dropped and the rest kept in order. A participant matches a contact
    with exactly that name (the last contact by id wins when names repeat); the matched
    contacts' accounts are given distinct and sorted.
    """
    contacts = records_of(crm, "contacts")
    by_name = contacts.groupBy("name").agg(
        F.max_by(F.col("links.accounts"), F.col("id")).alias("accounts"))
    accounts = _names(crm, "accounts")
    parts = activities.select("id", F.posexplode(F.split(F.coalesce(F.col(participants), F.lit("")), ","))
                              .alias("pos", "raw"))
    parts = parts.select("id", "pos", strip_ws("raw").alias("participant")).filter(F.col("participant") != "")
    j = parts.join(by_name, parts["participant"] == by_name["name"], "left")
    acc = j.select("id", F.explode_outer("accounts").alias("link_id")).join(accounts, "link_id", "left")
    names = j.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("pos", "participant"))).alias("xs"))
    accs = acc.groupBy("id").agg(F.array_sort(F.collect_set("link_name")).alias("account_names"))
    out = activities.select("id").join(names, "id", "left").join(accs, "id", "left")
    return out.select("id", F.array_join(F.transform(F.coalesce("xs", F.array().cast(
        "array<struct<pos:int,participant:string>>")), lambda x: x["participant"]), ", ").alias("participants"),
        F.array_join(F.coalesce("account_names", F.array().cast("array<string>")), ", ").alias("account_names"))


LEGACY_COLUMNS = ("creator", "created_time", "status", "is_all_day", "is_flagged", "is_timed", "description",
                  "participants", "leads", "note", "follow_up_activity_id")


def merge_activity_exports(crm: DataFrame, legacy: DataFrame) -> DataFrame:
    """Flattened activities, with their link names, joined with the columns of a second, legacy export.

    The two type columns become ``record_type`` (this export) and ``activity_type`` (the
    legacy one); unmatched legacy columns are ''.
    """
    acts = flatten_activity_pages(crm).withColumnRenamed("type", "record_type").join(flatten_by_links(crm), "id")
    leg = legacy.select(F.col("id").alias("_lid"), F.col("type").cast("string").alias("activity_type"),
                        *[F.col(c).cast("string").alias(c) for c in LEGACY_COLUMNS]).dropDuplicates(["_lid"])
    j = acts.join(leg, F.col("id") == F.col("_lid"), "left").drop("_lid")
    return j.select(*acts.columns, *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("activity_type",) + LEGACY_COLUMNS])
