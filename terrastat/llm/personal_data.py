"""Personal data in texts: rules, and boosted trees over high-recall candidates.

Rules find e-mail addresses, IP addresses, payment cards and phone numbers whose form can
be checked. Generators of high recall also propose everything that merely resembles
these, with overlaps. Boosted trees learn from the accepted spans which forms and contexts
go with personal data. A candidate that no rule accepted is unlabelled, not a negative
example: it is added if it looks as much like personal data as nearly all accepted spans
of its kind that were held out of training.

Everything is DataFrame functions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.llm.columns import unused
from terrastat.llm.storage import landed
from terrastat.sources.tables import table

KINDS = ("email", "ip", "card", "phone")
#: Where a run of name characters or digits begins, or goes on after the last match. Other
#: places in it cannot match if this one does not, and trying them all takes for ever.
NAME_START, NUMBER_START = r"(?:(?<![A-Za-z0-9._%+-])|\G)", r"(?:(?<![0-9])|\G)"
#: What each rule looks for; matches that fail the check below are dropped.
RULES = {
    "email": NAME_START + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": NUMBER_START + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What resembles each kind: addresses with a spelt-out or spaced at sign, four numbers
#: with any separator, long groups of digits, and numbers without a country code.
GENERATORS = {
    "email": NAME_START + r"[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]+)*+",
    "ip": r"[0-9]{1,3}(?:[.:,]\x20?[0-9]{1,3}){3}",
    "card": r"[0-9]{3,}(?:[\x20.-]?[0-9]{2,})*+",
    "phone": r"[+(]?[0-9][\x20()./0-9-]{5,}[0-9]",
}
CONTEXT_CHARACTERS = 24
BLOCK_MATCHES = 200
#: Share of a kind's held-out accepted spans that its threshold must let through.
RECALL = 0.95
#: Examples that learning and each kind's threshold need.
LEAST_EXAMPLES = 20
FEATURES = ("length", "digits", "letters", "separators", "groups", "longest", "dots",
            "word_before", "word_after", "cue", *(f"is_{kind}" for kind in KINDS))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` (exclusive, in code points) and ``found`` of every match from left to
    right, and the characters ``before`` and ``after`` it: the gaps between matches give
    the places, and gaps and neighbouring matches the context."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kind = "array<struct<start:int,end:int,found:string,before:string,after:string>>"
    empty, others = F.array().cast(kind), F.greatest(F.size(found) - 1, F.lit(0))
    previous = F.concat(F.array(F.lit("")), F.slice(found, 1, others))
    items = F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap"), previous.alias("previous"),
                         F.slice(gaps, 2, F.size(found)).alias("next_gap"), F.slice(found, 2, others).alias("next"))
    nothing = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(sofar: Column, m: Column) -> Column:
        start = sofar.at + F.length(m.gap)
        end = start + F.length(m.found)
        before = F.concat(F.right(m.previous, F.lit(CONTEXT_CHARACTERS)), F.right(m.gap, F.lit(CONTEXT_CHARACTERS)))
        after = F.concat(F.left(m.next_gap, F.lit(1)), F.left(F.coalesce(m.next, F.lit("")), F.lit(1)))
        span = F.struct(start.alias("start"), end.alias("end"), m.found.alias("found"),
                        F.right(before, F.lit(CONTEXT_CHARACTERS)).alias("before"), F.left(after, F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(sofar.spans, F.array(span)).alias("spans"))

    def append(sofar: Column, block: Column) -> Column:
        moved = F.transform(block.spans, lambda s: F.struct(
            (s.start + sofar.at).alias("start"), (s.end + sofar.at).alias("end"), s.found.alias("found"), s.before.alias("before"), s.after.alias("after")))
        return F.struct((sofar.at + block.at).alias("at"), F.concat(sofar.spans, moved).alias("spans"))

    # Appending copies what is there, so matches are walked in blocks, and then the blocks.
    blocks = F.transform(F.array(items), lambda every: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(BLOCK_MATCHES)),
        lambda first: F.aggregate(F.slice(every, first, BLOCK_MATCHES), nothing, step)))[0]
    walked = F.aggregate(blocks, nothing, append, lambda sofar: sofar.spans)
    return F.when(text.rlike(pattern), walked).otherwise(empty)


def passes(kind: str, found: Column) -> Column:
    """Whether a rule's match can be what it looks like."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def spans_of(kind: str, text: Column, pattern: str, checked: bool) -> Column:
    """The matches of one kind as ``kind``, ``start``, ``end``, ``found``, ``before``, ``after``."""
    found = matches(text, pattern)
    if checked:
        found = F.filter(found, lambda m: passes(kind, m.found))
    return F.transform(found, lambda m: F.struct(
        F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("start", "end", "found", "before", "after"))))


def rule_spans(text: Column) -> Column:
    """All spans that the rules accept, by kind as listed and then by start."""
    signs = {"email": text.contains("@"), "phone": text.contains("+")}
    return F.concat(*(spans_of(kind, F.when(signs.get(kind, text.rlike("[0-9]")), text), RULES[kind], True) for kind in KINDS))


def plain_form(kind: Column, found: Column) -> Column:
    """A candidate as the rules would write it, so that its form does not tell whether a rule
    accepted it: addresses with @ and dots, IP addresses with dots, and phone numbers
    without country code and trunk zero."""
    address = F.regexp_replace(F.regexp_replace(found, r"\x20?(?:@|[(\[]at[)\]])\x20?", "@"), r"\x20?(?:\.|[(\[]dot[)\]])\x20?", ".")
    return (F.when(kind == "email", address).when(kind == "ip", F.regexp_replace(found, r"[.:,]\x20?", "."))
            .when(kind == "phone", F.regexp_replace(found, r"^(?:\+[0-9]{1,3})?[\x20()./0-]*", "")).otherwise(found))


def candidates(df: DataFrame) -> DataFrame:
    """One row per proposed span, with its form and context as numbers; ``accepted``, whether it
    overlaps a span of its kind in ``spans``; and ``open``, whether it overlaps none there and
    can be what it looks like. ``df`` has ``doc_id``, ``text_key``, ``text`` and ``spans``."""
    text = F.col("text")
    proposed = F.concat(*(spans_of(kind, text, GENERATORS[kind], False) for kind in KINDS))
    spans = F.concat(F.transform(proposed, lambda s: F.struct(s.alias("c"), F.lit(False).alias("rule"))),
                     F.transform("spans", lambda s: F.struct(s.alias("c"), F.lit(True).alias("rule"))))
    rows = df.where(text.rlike(r"[0-9@]|[(\[]at[)\]]")).select("doc_id", "text_key", F.inline(spans))
    found, start, end = F.col("c.found"), F.col("c.start"), F.col("c.end")
    before, after = F.col("c.before"), F.col("c.after")

    def overlaps(*group: str) -> Column:
        """Whether a rule's span in the same group begins earlier and reaches into the row's
        span, or begins within it."""
        group = Window.partitionBy("doc_id", "text_key", *group)
        reached = F.max(F.when(F.col("rule"), end)).over(group.orderBy("c.start").rangeBetween(Window.unboundedPreceding, 0))
        following = F.min(F.when(F.col("rule"), start)).over(group.orderBy(F.desc("c.start")).rangeBetween(Window.unboundedPreceding, 0))
        return F.coalesce(reached > start, F.lit(False)) | F.coalesce(following < end, F.lit(False))

    rows = rows.withColumns({"accepted": overlaps("c.kind"), "taken": overlaps()}).where("NOT rule")
    form = plain_form(F.col("c.kind"), found)

    def count(pattern: str) -> Column:
        return F.regexp_count(form, F.lit(pattern))

    groups = F.split(form, "[^0-9]+")
    numbers = {
        "length": F.length(form), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "separators": count("[^0-9A-Za-z]"),
        "groups": count("[0-9]+"), "longest": F.array_max(F.transform(groups, F.length)), "dots": count("[.]"),
        "word_before": before.rlike(r"\w$"), "word_after": after.rlike(r"^\w"),
        "cue": before.rlike(r"(?i)mail|phone|tel|call|fax|card|visa|host|server|\bip\b|contact"),
        **{f"is_{kind}": F.col("c.kind") == kind for kind in KINDS}}
    possible = F.when(F.col("c.kind") == "email", form.rlike(f"^(?:{RULES['email']})$"))
    for kind in KINDS[1:]:
        possible = possible.when(F.col("c.kind") == kind, passes(kind, found if kind == "phone" else form))
    return rows.select("doc_id", "text_key", F.struct("c.kind", "c.start", "c.end").alias("span"),
                       F.col("accepted").cast("double").alias("accepted"), (~F.col("taken") & possible).alias("open"),
                       *(column.cast("double").alias(name) for name, column in numbers.items()))


def likely_candidates(proposed: DataFrame) -> DataFrame | None:
    """The open candidates whose probability passes the threshold of their kind; None if there
    are not enough examples to learn and calibrate. The candidates of half of the texts, all
    of them, teach the trees, and those of the other half set the thresholds."""
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(proposed)
    examples = vectors.select("features", "accepted", "span.kind", (F.xxhash64("doc_id", "text_key") % 2 == 0).alias("fit"))
    sizes = {(r.fit, r.accepted) for r in examples.groupBy("fit", "accepted").count().where(f"count >= {LEAST_EXAMPLES}").collect()}
    if not {(True, 0.0), (True, 1.0), (False, 1.0)} <= sizes:
        return None
    trees = GBTClassifier(labelCol="accepted", maxIter=5, maxDepth=4, seed=7)
    model = trees.fit(examples.where("fit"))
    chance = F.round(vector_to_array("probability")[1], 3)
    held_out = (model.transform(examples.where("NOT fit AND accepted = 1")).groupBy("kind")
                .agg(F.count("*").alias("n"), F.percentile(chance, F.lit(1 - RECALL)).alias("threshold"))
                .where(F.col("n") >= LEAST_EXAMPLES).collect())
    likely = F.lit(False)
    for row in held_out:  # one per kind
        likely = likely | ((F.col("span.kind") == row.kind) & (chance >= row.threshold))
    return model.transform(vectors.where("open")).where(likely)


def with_personal_data(df: DataFrame, name: str = "personal_data") -> DataFrame:
    """``df`` (``doc_id``, ``text``) with a struct column ``name``: ``rules``, the spans that the
    rules accept, and ``spans``, these and the likely candidates beside them.

    A span has ``kind``, ``start`` and ``end`` (exclusive) in code points; both lists go by
    kind and start. Null and empty texts have none. Other columns pass through.
    """
    found = df.select("doc_id", F.xxhash64("text").alias("text_key"), "text").where("text IS NOT NULL")
    proposed, _ = landed(candidates(found.withColumn("spans", rule_spans(F.col("text")))), "candidates")
    likely = likely_candidates(proposed)
    plain = "array<struct<kind:string,start:int,end:int>>"
    rules = F.coalesce(F.transform(rule_spans(F.col("text")), lambda s: F.struct(
        s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))), F.array().cast(plain))
    by_rules, of, more = unused(df, "by_rules", "of", "more")
    rows = df.withColumn(by_rules, rules)
    if likely is None:
        return rows.withColumn(name, F.struct(F.col(by_rules).alias("rules"), F.col(by_rules).alias("spans"))).drop(by_rules)
    added = likely.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("added"))
    added = added.select(F.struct("doc_id", "text_key").alias(of), F.col("added").cast(plain).alias(more))
    rows = rows.withColumn(of, F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    every = F.concat(by_rules, F.coalesce(more, F.array().cast(plain)))
    in_order = F.concat(*(F.array_sort(of_kind(every, kind)) for kind in KINDS))
    return (rows.join(added, rows[of] == added[of], "left").drop(of)
            .withColumn(name, F.struct(F.col(by_rules).alias("rules"), in_order.alias("spans"))).drop(by_rules, more))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the
    first one's kind stands for all."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    return F.aggregate(
        by_start, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda sofar, s: F.when(s.start < sofar.at, F.struct(
            sofar.done.alias("done"), F.greatest(sofar.at, s.end).alias("at"))).otherwise(F.struct(
                F.concat(sofar.done, F.substring(text, sofar.at + 1, s.start - sofar.at), F.lit("["), s.kind, F.lit("]")).alias("done"),
                s.end.alias("at"))),
        lambda sofar: F.concat(sofar.done, F.substring(text, sofar.at + 1, F.length(text))))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s.kind == kind)


def span_list(spans: Column) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all spans."""
    found = with_personal_data(table(spark, base_dir, "documents").select("doc_id", "text"))
    rules = F.col("personal_data.rules")
    return found.select(
        "doc_id",
        *(F.size(of_kind(rules, kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_list(rules), 256).alias("base_sha256"), span_list(F.col("personal_data.spans")).alias("spans"))
