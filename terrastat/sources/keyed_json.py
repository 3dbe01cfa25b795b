"""JSON documents keyed by entity, read back into rows.

Published documents come in two shapes: a wrapped table ``{"metadata": ...,
"states": {STATE: record}}`` keyed by state, and per-state documents
``{KEY: record}`` whose file name (its stem) is the state. Each file is one
document, read whole with the text source (a document is bounded by one
state's entities) and parsed with ``from_json`` against the record schema.

Documents that this library publishes have one entry to a line, so neither writing nor
reading them holds more than an entry at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_keyed_json(spark: SparkSession, path: str, record: T.StructType,
                    wrapper: str = "states", key_name: str = "key") -> DataFrame:
    """Rows (file, state, key, record fields...) of every JSON document below ``path``.

    A document whose top level holds ``wrapper`` is keyed by state (``key`` is
    null); any other document is keyed by entity and takes its state from the
    upper-cased file stem.
    """
    docs = (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
            .select(F.col("_metadata.file_name").alias("file"), "value"))
    keyed = T.MapType(T.StringType(), record)
    wrapped = F.from_json("value", T.StructType([T.StructField(wrapper, keyed)]))
    plain = F.from_json("value", keyed)
    parsed = docs.select("file", wrapped[wrapper].alias("_w"), plain.alias("_p"))
    stem = F.upper(F.regexp_extract("file", r"^([^.]+)", 1))
    by_state = parsed.filter(F.col("_w").isNotNull()).select(
        "file", F.explode("_w").alias("state", "_r")).select(
        "file", "state", F.lit(None).cast("string").alias(key_name), "_r")
    by_key = parsed.filter(F.col("_w").isNull() & F.col("_p").isNotNull()).select(
        "file", stem.alias("state"), F.explode("_p").alias(key_name, "_r"))
    return by_state.unionByName(by_key).select("file", "state", key_name, "_r.*")


def write_keyed_documents(rows: DataFrame, out_dir: str, document: str = "state", key: str = "name_key") -> None:
    """Write one JSON object per value of ``document``, with an entry of all other columns for
    each ``key``, as ``out_dir/<document>=<value>/part-*.txt`` in UTF-8.

    Documents that ``rows`` do not mention stay as they are. Entries stand in key order, one to
    a line, and are streamed to the file from sorted rows, so a document may be far larger than
    memory; only one entry has to fit. Nulls are written, and line breaks escaped.
    """
    record = F.struct(*[c for c in rows.columns if c not in (document, key)])
    pair = F.to_json(F.create_map(F.col(key), record), {"ignoreNullFields": "false"})
    order = Window.partitionBy(document).orderBy(key)
    first, last = F.lag(key).over(order).isNull(), F.lead(key).over(order).isNull()
    entries = rows.filter(F.col(key).isNotNull()).select(document, key, pair.alias("pair"), first.alias("first"), last.alias("last"))
    line = F.concat(F.when(F.col("first"), "{\n").otherwise(""), F.expr("substring(pair, 2, length(pair) - 2)"),
                    F.when(F.col("last"), "\n}").otherwise(","))
    (entries.sortWithinPartitions(document, key).select(document, line.alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(document).text(out_dir))


def read_keyed_documents(spark: SparkSession, out_dir: str, record: str, document: str = "state",
                         key: str = "name_key") -> DataFrame:
    """The rows that ``write_keyed_documents`` wrote: the document's name, the key and the fields
    of ``record``, written like ``name:type, ...``. Large documents are split among tasks by their lines."""
    lines = spark.read.schema(f"value string, `{document}` string").text(out_dir)
    entry = F.concat(F.lit("{"), F.regexp_replace("value", ",$", ""), F.lit("}"))
    parsed = F.from_json(entry, f"map<string, struct<{record}>>")
    return (lines.filter(~F.col("value").isin("{", "}")).select(document, F.explode(parsed).alias(key, "_record"))
            .select(document, key, "_record.*"))
