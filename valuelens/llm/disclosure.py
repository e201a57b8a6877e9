"""Remove personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Other words can still reveal them: a name that mostly stands next to one phone
number tells whose number was removed.  Co-occurrence over the whole corpus
measures this.  A term reveals a value if, of the documents that have the term,
so many have the value beside it that seeing the term makes the value likely.
Such terms are removed wherever they occur.

Everything here is a Spark expression or aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuelens.llm.frames import broadcast_if_small, packed_row, read_table, unpacked
from valuelens.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "term")

#: A match can only begin where the run before it ends, so a long run that fails
#: is tried once, and possessive repeats keep Java from recursing.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character without which a text has no match; other texts are not searched.
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
_TO_255 = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_IP_VALUE = rf"^{_TO_255}(?:\.{_TO_255}){{3}}$"

#: Terms are runs of at least three letters or digits, in lower case.
TERM = r"[\p{L}\p{N}]{3,}"
#: Characters on each side of a value in which terms count as beside it.
BESIDE = 80

SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid(kind: str, value: Column) -> Column:
    """Whether a match is a value of its kind."""
    if kind == "ip":
        return value.rlike(_IP_VALUE)
    if kind == "card":
        return F.length(_digits(value)).between(14, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches as spans; places are the lengths of what lies before."""
    gaps = F.transform(F.split(text, pattern, -1), lambda part: F.length(part))
    values = F.regexp_extract_all(text, pattern, F.lit(0))
    number = F.lit(KINDS.index(kind))

    def step(state: Column, i: Column) -> Column:
        start = state["at"] + F.get(state["gaps"], i)
        value = F.get(state["values"], i)
        end = start + F.length(value)
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), value.alias("value"))
        found = F.when(_is_valid(kind, value), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), state["gaps"].alias("gaps"), state["values"].alias("values"), found.alias("found"))

    start = F.struct(F.lit(0).alias("at"), gaps.alias("gaps"), values.alias("values"), F.array().cast(SPANS).alias("found"))
    count = F.size(values)
    return F.when(count > 0, F.aggregate(F.sequence(F.lit(0), count - 1), start, step, lambda s: s["found"])).otherwise(
        F.array().cast(SPANS)
    )


def personal_spans(text: Column) -> Column:
    """Spans of personal data in order; a null text has none.

    Each kind is matched on its own, leftmost first and without overlap; a
    match that is no valid value is dropped.
    """
    found = [
        _located(F.when(text.contains(SIGNS.get(kind, "")), text), F.lit(pattern), kind) for kind, pattern in PATTERNS.items()
    ]
    return F.array_sort(F.concat(*found))


def revealing_terms(documents: DataFrame, *, least_contexts: int, likely: float) -> DataFrame:
    """Terms that reveal a value: ``term`` of ``documents`` (``text``, ``spans``).

    Equal surroundings, as in copies, count once for the support, so copying a
    document does not make its words revealing.  A document counts once for a
    value and a term, however often it has them together.
    """
    valued = documents.where(F.size("spans") > 0)

    def named(span: Column) -> Column:
        return F.sha2(F.concat_ws(":", span["kind"], span["value"]), 256)

    def context(text: Column, span: Column) -> Column:
        before = F.substring(text, F.greatest(F.lit(1), span["start"] + 1 - BESIDE), F.least(F.lit(BESIDE), span["start"]))
        return F.lower(F.concat_ws(" ", before, F.substring(text, span["end"] + 1, F.lit(BESIDE))))

    def terms(context: Column) -> Column:
        return F.array_distinct(F.regexp_extract_all(context, F.lit(TERM), F.lit(0)))

    around = F.transform("spans", lambda s: F.struct(named(s).alias("value"), context(F.col("text"), s).alias("context")))
    around = valued.select(around.alias("around"))
    beside = around.select(F.inline("around")).distinct()
    supported = (
        beside.select("value", F.explode(terms(F.col("context"))).alias("term"))
        .groupBy("value", "term")
        .agg(F.count("*").alias("contexts"))
        .where(F.col("contexts") >= least_contexts)
    )
    # a value's name has 64 characters, the term follows
    met = F.flatten(F.transform("around", lambda s: F.transform(terms(s["context"]), lambda t: F.concat(s["value"], t))))
    counted = around.select(F.explode(F.array_distinct(met)).alias("met")).groupBy("met").agg(F.count("*").alias("together"))
    counted = counted.select(F.substring("met", 1, 64).alias("value"), F.expr("substring(met, 65)").alias("term"), "together")
    together = counted.join(broadcast_if_small(cut_lineage(supported.select("value", "term"))), ["value", "term"])
    together = cut_lineage(together)
    wanted = broadcast_if_small(together.select("term").distinct())
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))
    frequency = documents.select(F.explode(words).alias("term")).groupBy("term").agg(F.count("*").alias("all"))
    told = together.join(frequency.join(wanted, "term"), "term").where(F.col("together") >= F.col("all") * likely)
    return told.select("term").distinct()


def _term_pattern(term: Column) -> Column:
    return F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])"), term, F.lit(r"(?![\p{L}\p{N}])"))


def _without(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def step(state: Column, s: Column) -> Column:
        between = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        more = F.when(s["start"] >= state["at"], F.concat(state["out"], between, F.get(names, s["kind"]))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), more.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def sanitise(
    documents: DataFrame, *, id_column: str = "doc_id", text: str = "text", least_contexts: int = 3, likely: float = 0.5
) -> DataFrame:
    """Documents with personal data and revealing terms removed.

    ``text`` has each span replaced by its kind, as ``[EMAIL]``; texts without
    spans stay as they are, null and empty ones too.  ``spans`` lists what was
    removed: ``start`` and ``end`` (characters of the old text, end excluded),
    ``kind`` (its place in ``KINDS``) and ``value``.

    A term is removed if it stands beside one value in at least
    ``least_contexts`` different surroundings and in at least the share
    ``likely`` of all documents that have it.
    """
    rows = documents.select(packed_row(documents))
    body = F.col("__row").getField(text)
    found = rows.select("__row", personal_spans(body).alias("spans"))
    terms = revealing_terms(found.select(body.alias("text"), "spans"), least_contexts=least_contexts, likely=likely)
    terms = broadcast_if_small(cut_lineage(terms))
    words = F.array_distinct(F.regexp_extract_all(F.lower(body), F.lit(TERM), F.lit(0)))
    having = (
        rows.select(F.col("__row").getField(id_column).alias("key"), F.explode(words).alias("term"))
        .join(terms, "term")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("term")).alias("terms"))
    )
    marked = found.withColumn("key", F.col("__row").getField(id_column)).join(broadcast_if_small(cut_lineage(having)), "key", "left")
    told = F.flatten(F.transform("terms", lambda t: _located(body, _term_pattern(t), "term")))
    every = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", told)))
    done = marked.select("__row", every.alias("spans"))
    clean = F.when(F.size("spans") > 0, _without(body, F.col("spans"))).otherwise(body)
    return unpacked(done, documents.columns, {text: clean, "spans": F.col("spans")})


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _only(number: int):
    return lambda kind: F.when(kind == number, kind)


def personal_data_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"] < KINDS.index("term"))
    counts = [
        F.size(F.array_compact(F.transform(spans["kind"], _only(k)))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS[:-1])
    ]
    digest = F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256")
    return sanitise(documents).select("doc_id", *counts, digest, _listed(spans).alias("spans"))
