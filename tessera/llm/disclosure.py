"""Personal data, and the terms that give it away, found and masked in texts.

Mail addresses, IP addresses, card and phone numbers are matched by form. Other
terms may disclose them too: a name that stands with the same number in text
after text says as much as the number. How many texts hold a term and a value, over
the whole corpus, gives the share of the value's information that a term reveals: 1 if
the term leaves no doubt about the value, 0 if it tells nothing. Terms above
a threshold are masked wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import bind
from tessera.session import stage

# Each pattern may only begin where a match from the left would begin: at the start of a
# run of its characters or right after the match before. Possessive repeats keep
# matching linear in the text.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Words under four letters count if written like names: with a capital, or in a script without case.
TERM = r"(?<![\p{L}\p{N}])(?:[\p{L}\p{N}]{4,}+|[\p{Lu}\p{Lo}][\p{L}\p{N}]{0,2}+)"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
SPANS = "array<struct<start:int,end:int,value:string>>"


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def passes_luhn(number: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double, less 9 above 9."""
    def total(x: Column) -> Column:
        doubled = F.translate(x, "0123456789", "0246813579")
        return F.aggregate(F.sequence(F.lit(1), F.length(x)), F.lit(0), lambda acc, i: acc + F.substring(
            F.when(i % 2 == 0, doubled).otherwise(x), i, 1).cast("int"))
    return bind(F.reverse(number), total) % 10 == 0


def find(text: Column, pattern: Column, valid=lambda value: F.lit(True)) -> Column:
    """Spans of all matches from left to right that are ``valid``, in code points.

    The pieces between the matches give the places of the matches.
    """
    parts = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern),
                       lambda value, before: F.struct(value.alias("value"), F.length(before).alias("before")))
    none = F.array().cast(SPANS)

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + part["before"]
        end = start + F.length(part["value"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value")))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            part["value"].isNotNull() & valid(part["value"]), F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])


def personal_data(text: Column) -> dict[str, Column]:
    """Spans of each kind of personal data; kinds may overlap."""
    none = F.array().cast(SPANS)
    n = lambda value: F.length(digits(value))
    return {
        "email": F.when(text.contains("@"), find(text, F.lit(EMAIL))).otherwise(none),
        "ip": F.when(text.rlike(r"[0-9]\.[0-9]"), find(text, F.lit(IP), lambda v: v.rlike(
            rf"^{BYTE}(?:\.{BYTE}){{3}}$"))).otherwise(none),
        "card": F.when(text.rlike("[0-9]"), find(text, F.lit(CARD), lambda v: F.when(
            n(v).between(13, 19), passes_luhn(digits(v))).otherwise(False))).otherwise(none),
        "phone": F.when(text.contains("+"), find(text, F.lit(PHONE), lambda v: n(v).between(9, 15))).otherwise(none)}


def labelled(found: dict[str, Column], fields: list[str]) -> Column:
    """All spans in one array, with their ``kind`` and the named fields."""
    def label(kind: str) -> Column:
        return F.transform(found[kind], lambda x: F.struct(F.lit(kind).alias("kind"), *[x[f].alias(f) for f in fields]))
    return F.concat(*map(label, found))


def wordings(docs: DataFrame) -> DataFrame:
    """Each text with personal data: its ``entities`` and the ``terms`` outside them; copies share the ``wording``."""
    spans = labelled(personal_data(F.col("text")), ["start", "end", "value"])
    held = stage(docs.select("text", spans.alias("spans")).where(F.size("spans") > 0), "disclosure-values")
    outside = F.regexp_replace(mask(F.col("text"), F.col("spans")), r"\[(?:EMAIL|IP|CARD|PHONE)\]", " ")
    return held.select(
        F.xxhash64("text").alias("wording"), F.array_distinct(F.transform("spans", lambda s: F.concat_ws(
            ":", s["kind"], s["value"]))).alias("entities"),
        F.array_distinct(F.regexp_extract_all(outside, F.lit(TERM), F.lit(0))).alias("terms"))


def terms_in(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per document, by its ``key``, and listed term in it."""
    present = docs.select("key", F.explode(F.array_distinct(F.regexp_extract_all(
        "text", F.lit(TERM), F.lit(0)))).alias("term"))
    return present.join(terms, "term")


def disclosing_terms(docs: DataFrame, threshold: float = 0.9, min_wordings: int = 3) -> DataFrame:
    """Terms that reveal at least ``threshold`` of the information in some value.

    For a value with probability p in the corpus and p' beside the term, that share is
    1 - log(p') / log(p). Evidence must come from ``min_wordings`` different texts,
    so copies of one text prove nothing. Terms count wherever in the text they stand.
    """
    total = max(docs.count(), 2)

    def share(of_term: str) -> Column:
        """Part of the value's information that the term reveals if it occurs ``of_term`` times."""
        beside = F.log(F.least(F.col("together") / F.col(of_term), F.lit(1.0)))
        return 1 - beside / F.log(F.least(F.col("of_entity") / total, F.lit(1 - 1 / total)))

    texts = stage(wordings(docs), "disclosure-wordings")
    # Only values of several texts can be disclosed; the others need no pairs.
    entities = stage(texts.select("wording", F.explode("entities").alias("entity")).groupBy("entity", "wording").agg(
        F.count("*").alias("n")).groupBy("entity").agg(F.sum("n").alias("of_entity"), F.count("*").alias("wordings")).where(
        F.col("wordings") >= min_wordings).drop("wordings"), "disclosure-entities")
    # A term of many texts with values reveals none of them; only the others are counted in all texts.
    beside_any = stage(texts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("beside_any")), "disclosure-terms")
    rarest = entities.agg(F.min("of_entity"), F.max("of_entity")).first()
    if rarest[0] is None:
        return beside_any.select("term").limit(0)
    # The share needs together / beside_any >= p ** (1 - threshold), and together is at most of_entity.
    most = max(n * (n / total) ** (threshold - 1) for n in rarest)
    rare = beside_any.where(F.col("beside_any").between(min_wordings, most + 1))
    # Both sides are filtered before they meet, so that long lists of numbers and names make few pairs.
    values = texts.select("wording", F.explode("entities").alias("entity")).join(entities, "entity").distinct()
    names = texts.select("wording", F.explode("terms").alias("term")).join(rare, "term").groupBy(
        "wording", "term", "beside_any").agg(F.count("*").alias("n"))
    pairs = values.join(names, "wording").groupBy(
        "entity", "of_entity", "term", "beside_any").agg(F.sum("n").alias("together"), F.count("*").alias("wordings"))
    likely = stage(pairs.where((F.col("wordings") >= min_wordings) & (share("beside_any") >= threshold)), "disclosure-candidates")
    in_texts = terms_in(docs, likely.select("term").distinct()).groupBy("term").agg(F.count("*").alias("in_texts"))
    return stage(likely.join(in_texts, "term").withColumn("of_term", F.greatest("beside_any", "in_texts")).where(
        share("of_term") >= threshold).select("term").distinct(), "disclosing-terms")


def find_personal(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **thresholds) -> DataFrame:
    """Each row as struct ``doc``, with its ``text`` (NULL: empty) and ``spans`` of kind, start and end.

    Spans are ordered by kind, then start; ends are exclusive. Repeated rows are
    treated alike, rows without an id like all others, and no column of the input can clash with the added ones.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # Terms are found by text alone, so rows that share the key can share them.
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("doc_id"), body.alias("text"), F.xxhash64(doc_id, body).alias("key"))
    bare = rows.select("key", "text")
    listed = disclosing_terms(bare, **thresholds)
    hits = stage(terms_in(bare, listed).groupBy("key").agg(F.collect_set("term").alias("terms")), "disclosure-hits")
    body = F.col("text")
    alternatives = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    found = personal_data(body) | {"term": F.when(F.col("terms").isNotNull(), find(body, alternatives)).otherwise(
        F.array().cast(SPANS))}
    return rows.join(hits, "key", "left").select("doc", "doc_id", "text", labelled(found, ["start", "end"]).alias("spans"))


def mask(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(acc: Column, s: Column) -> Column:
        piece = F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(
            s["start"] >= acc["at"], F.concat(acc["parts"], piece)).otherwise(acc["parts"]).alias("parts"))

    masked = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), step,
                         lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
