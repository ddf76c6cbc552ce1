"""Personal data in texts: fixed patterns, then identifiers that only their context gives away.

Addresses of mail and network, card and phone numbers with a telling form are
found by patterns. They are the seeds of a bootstrapped extraction for numbers
without such a form ("phone 555-0100"): the word before a number is its lexical
pattern. Over the whole corpus, a pattern is trustworthy if its known numbers
agree on one kind and make up at least half of its different numbers; what is
known to be of another kind, or has too many or too few digits, speaks against it.
Numbers in trustworthy patterns become known of that kind, wherever they stand,
and lend weight to further patterns in the next round.

All of it is DataFrame operations. Only numbers and the word before them leave
the texts; patterns are scored from partial counts, so a very common word costs
no more than a rare one.

Positions are code points from 0, ends exclusive. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgraph.llm.words import stored
from tripgraph.operators.skew import join_split
from tripgraph.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Each part of a pattern that repeats does so without backtracking, so long runs of one character stay cheap.
#: Card numbers: whole runs of 12 to 19 digits; an address starts where its run of letters does.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A number of at least 7 digits, with up to two separators between digits.
NUMBER = r"(?<![0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
CONTEXT = 64
DIGITS = {"card": (12, 19), "phone": (7, 15)}
ROUNDS = 3
MIN_KNOWN = 5
#: The least share of one kind among a word's known numbers, and of known numbers among all of them.
MIN_AGREEING = 0.9
MIN_SHARE = 0.5
#: Long lists of matches are walked in stretches of this many, as appending to a list copies it.
STRETCH = 256
MATCHES = "array<struct<start:int,end:int,value:string,before:string>>"


def located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` as (start, end, value, before): ``before`` is what precedes it since the last match."""
    found = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                       lambda value, before: F.struct(value.alias("value"), before.alias("before")))

    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + F.length(match["before"])
        end = begin + F.length(match["value"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), match["value"].alias("value"),
            F.substring(match["before"], -CONTEXT, CONTEXT).alias("before")))).alias("out"))

    def walked(matches: Column) -> Column:
        def stretch(done: Column, k: Column) -> Column:
            start = F.struct(F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0)).alias("at"), F.array().cast(MATCHES).alias("out"))
            return F.concat(done, F.array(F.aggregate(F.slice(matches, k * STRETCH + 1, F.lit(STRETCH)), start, step)))

        done = F.aggregate(stretches(matches), F.array().cast(f"array<struct<at:int,out:{MATCHES}>>"), stretch)
        return F.flatten(F.transform(done, lambda part: part["out"]))

    matches = F.filter(found, lambda match: match["value"].isNotNull())
    return F.when(text.rlike(pattern), bound(matches, walked)).otherwise(F.array().cast(MATCHES))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def stretches(items: Column) -> Column:
    """The numbers of the stretches that ``items`` fall into, from 0."""
    return F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.size(items) - 1) / STRETCH).cast("int")))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    def weighed(character: Column, k: Column) -> Column:
        doubled = character.cast("int") * F.when(k % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.transform(F.split(F.reverse(number), ""), weighed), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return total % 10 == 0


def _as_span(rank: int, kind: str) -> Callable[[Column], Column]:
    return lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"),
                              F.lit(kind).alias("kind"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def base_spans(text: Column) -> Column:
    """The matches of all PATTERNS that hold up, by start and then by kind: (start, rank, end, kind)."""
    holds = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: F.forall(F.split(m["value"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike("^[0-9]{1,3}$")
                                 & (F.substring(F.regexp_replace(part, "^0+(?=.)", ""), 1, 4).cast("int") <= 255)),
        "card": lambda m: luhn(digits(m["value"])),
        "phone": lambda m: F.length(digits(m["value"])).between(9, 15),
    }
    sign = {"email": text.contains("@"), "phone": text.contains("+")}
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    parts = []
    for rank, kind in enumerate(KINDS):
        matches = located(text, PATTERNS[kind])
        matches = F.when(sign[kind], matches).otherwise(none) if kind in sign else matches
        parts.append(F.transform(F.filter(matches, holds[kind]), _as_span(rank, kind)))
    return F.array_sort(F.concat(*parts))


def _numbers(marked: DataFrame) -> DataFrame:
    """(id, start, end, number, word, kind) for every NUMBER of (id, text, base); kind is null where no pattern knows it.

    Numbers and base spans are laid out by their start, so each number only looks at the spans next to it.
    """
    base = F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["end"].alias("end"), F.lit(None).cast("string").alias("value"),
                                                  F.lit(None).cast("string").alias("before"), b["kind"].alias("kind")))
    numbers = F.transform(located(F.col("text"), NUMBER), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before"), F.lit(None).cast("string").alias("kind")))
    laid = marked.where(F.col("text").rlike(NUMBER)).select("id", F.xxhash64("text").alias("tie"), F.concat(base, numbers).alias("laid"))
    to_here = "rows between unbounded preceding and current row)"
    near = laid.select("id", "tie", F.inline("laid")).select("*", F.expr(f"max(if(kind is null, null, struct(end, kind))) over (partition by id, tie order by start, kind desc {to_here}").alias("last"),
                       F.expr(f"min(if(kind is null, null, struct(start, kind))) over (partition by id, tie order by start desc, kind {to_here}").alias("next"))
    word = F.regexp_extract(F.lower("before"), r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D(+]*$", 1)
    known = F.coalesce(F.when(F.col("last.end") > F.col("start"), F.col("last.kind")), F.when(F.col("next.start") < F.col("end"), F.col("next.kind")))
    return near.where("kind is null").select("id", "start", "end", digits(F.col("value")).alias("number"), word.alias("word"), known.alias("kind"))


def discovered(numbers: DataFrame) -> DataFrame:
    """The rows of (id, start, end, number, word, kind) without a kind that trustworthy words give one, with it."""
    facts = stored(numbers.groupBy("number", "word").agg(F.max("kind").alias("kind")), "facts")
    for _ in range(ROUNDS):
        words = facts.where("word != ''").groupBy("word").agg(
            F.count(F.lit(1)).alias("all"), F.count("kind").alias("known"), *(F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in DIGITS),
            *(F.count(F.when(F.col("kind").isNull() & ~F.length("number").between(*sizes), 1)).alias(f"not_{kind}") for kind, sizes in DIGITS.items()))
        trusted = words.select("word", F.coalesce(*(
            F.when((F.col(kind) >= MIN_KNOWN) & (F.col(kind) >= MIN_AGREEING * (F.col("known") + F.col(f"not_{kind}")))
                   & (F.col(kind) >= MIN_SHARE * F.col("all")), kind) for kind in DIGITS)).alias("says")
            ).where("says is not null")
        fits = F.lit(False)
        for kind, (least, most) in DIGITS.items():
            fits |= (F.col("says") == kind) & F.length("number").between(least, most)
        told = (join_split(facts, trusted, "word", spread_by="number", how="left")
                .withColumn("kind", F.coalesce("kind", F.when(fits, F.col("says")))))
        everywhere = told.groupBy("number").agg(F.max("kind").alias("known"))
        facts = stored(join_split(told, everywhere, "number", spread_by="word")
                       .select("number", "word", F.coalesce("kind", "known").alias("kind")), "facts")
    new = facts.where("kind is not null").select("number", F.col("kind").alias("found")).groupBy("number").agg(F.max("found").alias("found"))
    return (join_split(numbers.where("kind is null"), new, "number", spread_by="id")
            .select("id", "start", "end", F.col("found").alias("kind")))


def with_spans(docs: DataFrame) -> DataFrame:
    """(row, text, base, spans) for each row of ``docs`` (doc_id, text, ...); ``row`` holds its columns.

    ``spans`` has the base spans and those that the contexts add. Rows repeated
    under one doc_id share what is added; a row without doc_id gets base spans only.
    """
    texts = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    marked = texts.withColumn("base", base_spans(F.col("text")))
    added = (discovered(stored(_numbers(marked.select(F.col("row.doc_id").alias("id"), "text", "base")
                                        .where("id is not null")), "numbers"))
             .groupBy("id").agg(F.collect_set(F.struct(
                 "start", F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int").alias("rank"), "end", "kind")).alias("added")))
    return (marked.join(stored(added, "added"), F.col("row.doc_id") == F.col("id"), "left")
            .select("row", "text", "base", F.when(F.col("added").isNull(), F.col("base"))
                    .otherwise(F.array_sort(F.concat("base", F.coalesce("added", F.array())))).alias("spans")))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the first names them."""
    return F.when(F.size(spans) == 0, text).otherwise(bound(spans, lambda known: _masked(text, known)))


def _masked(text: Column, spans: Column) -> Column:
    def stretch(state: Column, k: Column) -> Column:
        """Goes on up to where the next stretch begins, within that part of the text only."""
        begin = F.when(k == 0, 0).otherwise(F.get(spans, k * STRETCH)["start"])
        end = F.coalesce(F.get(spans, (k + 1) * STRETCH)["start"], F.length(text))
        part = F.struct(begin.alias("begin"), end.alias("end"), F.substring(text, begin + 1, end - begin).alias("text"))

        def between(part: Column, at: Column, to: Column) -> Column:
            return F.substring(part["text"], at - part["begin"] + 1, F.greatest(F.lit(0), to - at))

        def step(part: Column) -> Callable[[Column, Column], Column]:
            return lambda now, s: F.struct(F.greatest(now["at"], s["end"]).alias("at"), F.when(s["start"] >= now["at"], F.concat(
                now["out"], F.array(between(part, now["at"], s["start"]), F.concat(F.lit("["), s["kind"], F.lit("]"))))).otherwise(now["out"]).alias("out"))

        def finished(part: Column) -> Callable[[Column], Column]:
            return lambda now: F.struct(F.greatest(now["at"], part["end"]).alias("at"), F.concat(
                state["out"], F.array(F.array_join(F.concat(now["out"], F.array(between(part, now["at"], part["end"]))), ""))).alias("out"))

        start = F.struct(state["at"].alias("at"), F.array().cast("array<string>").alias("out"))
        return bound(part, lambda p: F.aggregate(F.slice(spans, k * STRETCH + 1, F.lit(STRETCH)), start, step(p), finished(p)))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(stretches(spans), begin, stretch, lambda done: F.array_join(done["out"], ""))


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked and ``n_chars``, if there, brought up to date; null texts stay null."""
    found = with_spans(docs).select("row", F.when(F.col("row.text").isNotNull(), masked(F.col("text"), F.col("spans"))).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return found.select(*(new[c].alias(c) if c in new else F.col(f"row.`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: how many of each kind the patterns find, a digest of those spans, and all spans."""
    found = with_spans(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", *(_count("base", kind) for kind in KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
