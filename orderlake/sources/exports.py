"""Readers for exported files: keyed CSV snapshots, query-result envelopes, id maps and
pages read back from the page store.

Exports arrive as files or as a column of JSON documents (one document per row); each
reader turns them into an ordinary table with Spark's own parsers (``read.csv``,
``from_json``, variant paths), so parsing runs in the tasks that read the files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.functions.text import strip_ws
from orderlake.operators.versions import latest_version

BOM = "\ufeff"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_keyed_csv(spark: SparkSession, path: str, schema: StructType | None, key: str,
                   order_by: Sequence[str] = ()) -> DataFrame:
    """A headed CSV snapshot keyed by ``key``: one row per non-blank key.

    Quoted fields may hold line breaks and doubled quotes. A byte-order mark before the
    header is ignored. When a key repeats, the row that is latest by ``order_by`` wins, or,
    with no ``order_by``, the last one in file order (files by path, then rows in order).
    A missing file gives an empty table.
    """
    if not _path_exists(spark, path):
        return spark.createDataFrame([], schema or StructType([StructField(key, StringType())]))
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("encoding", "UTF-8"))
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    first = df.columns[0]
    if first.startswith(BOM):
        df = df.withColumnRenamed(first, first[len(BOM):])
    df = df.filter(F.coalesce(strip_ws(F.col(key).cast("string")), F.lit("")) != "")
    if order_by:
        return latest_version(df, key, list(order_by))
    # Position in file order: each file is read whole (multi-line CSV is not split), so the
    # row id increases with the row's place in its file and is the same on recomputation.
    pos = df.select("*", F.col("_metadata.file_path").alias("_file"),
                    F.monotonically_increasing_id().alias("_pos"))
    return latest_version(pos, key, ["_file", "_pos"]).drop("_file", "_pos")


def _field_names(schema: StructType | Sequence[str]) -> list[tuple[str, object]]:
    if isinstance(schema, StructType):
        return [(f.name, f.dataType) for f in schema.fields]
    return [(n, StringType()) for n in schema]


ENVELOPE = ("struct<schema: struct<fields: array<struct<name: string>>>, "
            "rows: array<struct<f: array<struct<v: string>>>>>")


def read_result_envelopes(docs: DataFrame, schema: StructType | Sequence[str],
                          doc_col: str = "json") -> DataFrame:
    """Rows of exported query results, typed by ``schema``.

    A document is either an envelope ``{"schema": {"fields": [{"name"}]}, "rows":
    [{"f": [{"v"}]}]}``, whose values pair with the field names by position, or a plain
    array of objects. Fields the schema asks for but a document lacks are null; values
    that do not fit their type are null.
    """
    text = strip_ws(F.col(doc_col))
    env = F.from_json(text, ENVELOPE)
    names = F.transform(env["schema"]["fields"], lambda f: f["name"])
    envelope_rows = F.transform(env["rows"], lambda r: F.map_from_arrays(
        F.slice(names, 1, F.size(r["f"])), F.transform(r["f"], lambda c: c["v"])))
    plain_rows = F.from_json(text, "array<map<string, string>>")
    rows = F.when(text.startswith("["), plain_rows).otherwise(envelope_rows)
    exploded = docs.select(F.explode(rows).alias("_r"))
    return exploded.select(*[F.col("_r")[n].try_cast(t).alias(n) for n, t in _field_names(schema)])


def read_id_maps(docs: DataFrame, doc_col: str = "json") -> DataFrame:
    """Source key to target page lookups from ``{id: page_id}`` or ``{email: {page_id, name}}``
    documents: one row per key with ``source_id``, ``page_id`` and ``name`` (null when the
    document gives none)."""
    pairs = docs.select(F.explode(F.from_json(F.col(doc_col), "map<string, string>")).alias("source_id", "_v"))
    nested = strip_ws(F.col("_v")).startswith("{")
    return pairs.select(
        "source_id",
        F.when(nested, F.get_json_object("_v", "$.page_id")).otherwise(F.col("_v")).alias("page_id"),
        F.when(nested, F.get_json_object("_v", "$.name")).alias("name"))


def _prop_path(name: str, *rest: str) -> str:
    quoted = name.replace("'", "\\'")
    return "$['" + quoted + "']" + "".join(f".{r}" for r in rest)


def _fragments_text(v: Column, path: str) -> Column:
    """Text of a property value: the joined ``plain_text`` (or ``text.content``) of its
    fragments, or the value itself when it is a plain string."""
    frags = F.try_variant_get(v, path, "array<struct<plain_text: string, text: struct<content: string>>>")
    joined = F.array_join(F.transform(frags, lambda x: F.coalesce(x["plain_text"], x["text"]["content"],
                                                                  F.lit(""))), "")
    is_array = F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")).startswith("ARRAY"), F.lit(False))
    return F.when(is_array, joined).otherwise(F.try_variant_get(v, path, "string"))


def property_value(v: Column, name: str, kind: str) -> Column:
    """One property of a parsed page (a variant) as a plain value.

    ``text`` reads title or rich-text fragments, ``number`` reads a number, formula or rollup
    number, ``select`` a select name, ``date`` a date start, ``checkbox`` a boolean. A
    missing property or an unexpected tag gives '' for text and 0.0 for numbers.
    """
    tag = F.try_variant_get(v, _prop_path(name, "type"), "string")
    if kind == "text":
        out = (F.when(tag == "title", _fragments_text(v, _prop_path(name, "title")))
               .when(tag == "rich_text", _fragments_text(v, _prop_path(name, "rich_text"))))
        return F.coalesce(out, F.lit(""))
    if kind == "number":
        out = (F.when(tag == "number", F.try_variant_get(v, _prop_path(name, "number"), "double"))
               .when(tag == "formula", F.try_variant_get(v, _prop_path(name, "formula", "number"), "double"))
               .when(tag == "rollup", F.try_variant_get(v, _prop_path(name, "rollup", "number"), "double")))
        return F.coalesce(out, F.lit(0.0))
    if kind == "select":
        p = _prop_path(name, "select")
        obj = F.try_variant_get(v, p + ".name", "string")
        return F.coalesce(F.when(tag == "select", F.coalesce(obj, F.try_variant_get(v, p, "string"))), F.lit(""))
    if kind == "date":
        p = _prop_path(name, "date")
        obj = F.try_variant_get(v, p + ".start", "string")
        return F.coalesce(F.when(tag == "date", F.coalesce(obj, F.try_variant_get(v, p, "string"))), F.lit(""))
    if kind == "checkbox":
        return F.coalesce(F.when(tag == "checkbox", F.try_variant_get(v, _prop_path(name, "checkbox"), "boolean")),
                          F.lit(False))
    raise ValueError(f"unknown property kind {kind!r}")


def flatten_property_pages(pages: DataFrame, spec: Mapping[str, tuple[str, str]],
                           properties_col: str = "properties", keep: Sequence[str] = ("page_id",)) -> DataFrame:
    """Pages read back from the page store as columns.

    ``spec`` maps an output column to (property name, kind); see ``property_value``. The
    properties are parsed once per page into a variant and every column reads its path.
    """
    parsed = pages.select(*keep, F.try_parse_json(F.col(properties_col)).alias("_v"))
    return parsed.select(*keep, *[property_value(F.col("_v"), name, kind).alias(out)
                                  for out, (name, kind) in spec.items()])
