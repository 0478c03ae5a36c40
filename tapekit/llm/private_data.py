"""Personal data in texts: fixed formats, and identifiers learned from the company they keep.

Everything here is made of DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapekit.session import stage

KINDS = ("email", "ip", "card", "phone")

# Each expression finds the leftmost longest matches of the plain format in the
# comment. Lookbehinds and possessive quantifiers only keep the time linear in
# the length of a run of letters or digits; \G lets a match follow the last one.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([ -]?[0-9])+ with 12 to 19 digits in all
    "card": r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    # \+[0-9][ ().0-9-]+[0-9]
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Tokens of six characters or more with a digit among them, candidates for identifiers of other formats.
CANDIDATE = r"(?<![A-Za-z0-9@._%+-])(?=[A-Za-z@._%+-]*+[0-9])[A-Za-z0-9@._%+-]{6,}+"


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _valid_spans(kind: str) -> Column:
    valid = F.filter(kind, lambda span: _holds(kind, span["value"]))
    return F.transform(valid, lambda span: F.struct(
        span["start"], F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), span["end"]))


def _located(found: Column, gaps: Column) -> Column:
    """Matches with their start, end and the texts on both sides; positions count code points from 0."""
    nothing = F.array().cast("array<struct<start:int,end:int,value:string,before:string,after:string>>")

    def add(state: Column, at: Column) -> Column:
        start = state["end"] + F.length(gaps[at])
        end = start + F.length(found[at])
        return F.struct(end.alias("end"), F.array_append(state["spans"], F.struct(
            start.alias("start"), end.alias("end"), found[at].alias("value"), gaps[at].alias("before"), gaps[at + 1].alias("after"))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(
        F.sequence(F.lit(0), F.size(found) - 1), F.struct(F.lit(0).alias("end"), nothing.alias("spans")), add, lambda state: state["spans"])).otherwise(nothing)


def _with_spans(docs: DataFrame, name: str, pattern: str) -> DataFrame:
    docs = docs.withColumn("found", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    docs = docs.withColumn("gaps", F.when(F.size("found") > 0, F.split("text", pattern, -1)))
    return docs.withColumn(name, _located(F.col("found"), F.col("gaps"))).drop("found", "gaps")


def learn_contexts(tokens: DataFrame, threshold: float = 0.8, rounds: int = 6, support: int = 5) -> DataFrame:
    """Score lexical patterns by the identifiers they surround; returns ``pattern, trust``.

    ``tokens(token, seed, patterns)`` holds candidate tokens and the patterns
    around them; ``seed`` is true for a known identifier, false for a token
    that looks like one but fails its check, and null for an unknown format.
    Each round judges the patterns that surround at least ``support`` different
    identifiers: a pattern is trusted as much as its tokens on average, a token
    of unknown format as much as its judged patterns on average. A token
    trusted to ``threshold`` is an identifier for the next round, so what is
    found leads to further patterns.
    """
    edges = stage(tokens.select("token", "seed", F.explode("patterns").alias("pattern")).groupBy("token", "pattern").agg(
        F.max("seed").alias("seed")), "token-patterns")
    frequent = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("pattern")
    edges = stage(edges.join(frequent, "pattern"), "frequent-patterns")
    believed = edges.select("pattern", F.coalesce(F.col("seed").cast("double"), F.lit(0.0)).alias("belief"))
    for _ in range(rounds):
        trust = stage(believed.groupBy("pattern").agg(
            F.avg("belief").alias("trust"), F.count_if(F.col("belief") >= threshold).alias("n")).where(F.col("n") >= support).drop("n"), "pattern-trust")
        beliefs = edges.where("seed IS NULL").join(trust, "pattern").groupBy("token").agg(F.avg("trust").alias("belief"))
        believed = edges.join(beliefs, "token", "left").select(
            "pattern", F.coalesce(F.col("seed").cast("double"), "belief", F.lit(0.0)).alias("belief"))
    return trust


def find_private_data(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Spans of personal data per row of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``base`` (spans of the four fixed formats) and
    ``spans`` (those and the learned ones), arrays of ``(start, order, kind,
    end)`` sorted by start and then by kind; positions count code points, ends
    are exclusive. Spans of different kinds may overlap. Null and empty texts
    have none. Other columns are ignored, repeated rows get equal spans.

    Learned spans have the kind ``id``. The known formats are the seeds: the
    words next to them become patterns, and a token of unknown format, of six
    characters or more with a digit among them, counts as an identifier if the
    patterns around it are trusted to ``threshold`` on average. Identifiers
    found that way are seeds for further patterns. Only spans and their
    neighbouring words are shuffled, never texts.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for kind in KINDS:
        texts = _with_spans(texts, kind, FORMATS[kind])
    texts = _with_spans(texts, "tokens", CANDIDATE)
    base = F.concat(*map(_valid_spans, KINDS))
    formatted = F.concat(*(F.transform(kind, lambda span: F.struct(span["start"], span["end"])) for kind in KINDS))

    def around(span: Column) -> Column:
        left = F.lower(F.regexp_extract(span["before"], r"(?<!\S)(\S++)\s*+$", 1))
        right = F.lower(F.regexp_extract(span["after"], r"^\s*+(\S++)", 1))
        return F.filter(F.array(F.when(left != "", F.concat(F.lit("after "), left)), F.when(right != "", F.concat(F.lit("before "), right))), F.isnotnull)

    tokens = F.transform("tokens", lambda s: F.struct(s["start"], s["end"], F.xxhash64(s["value"]).alias("token"), around(s).alias("patterns")))
    found = stage(texts.select("doc_id", "text_key", F.array_sort(base).alias("base"), formatted.alias("formatted"), tokens.alias("tokens")), "private-spans")

    def overlaps(spans: str) -> Column:
        return F.exists(spans, lambda span: (span["start"] < F.col("t.end")) & (span["end"] > F.col("t.start")))

    each = found.where(F.size("tokens") > 0).select("doc_id", "text_key", "base", "formatted", F.explode("tokens").alias("t")).select(
        "doc_id", "text_key", "t.*", F.when(overlaps("base"), True).when(overlaps("formatted"), False).alias("seed"))
    trust = learn_contexts(each, threshold)
    new = each.where("seed IS NULL").select("doc_id", "text_key", "start", "end", F.explode("patterns").alias("pattern")).join(
        trust, "pattern").groupBy("doc_id", "text_key", "start", "end").agg(F.avg("trust").alias("trust")).where(F.col("trust") >= threshold)
    new = new.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
        "start", F.lit(len(KINDS)).alias("order"), F.lit("id").alias("kind"), "end")).alias("learned")).withColumnsRenamed(
        {"doc_id": "new_id", "text_key": "new_key"})
    return found.join(new, F.col("doc_id").eqNullSafe(F.col("new_id")) & (F.col("text_key") == F.col("new_key")), "left").select(
        "doc_id", "base", F.when(F.col("learned").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "learned"))).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
