"""Personal data in texts: fixed forms, and identifiers learned from their surroundings.

E-mail addresses, IP addresses, card and phone numbers are found by their form.  They
seed a bootstrap for identifiers of other forms: the one or two words before them make
patterns, alone and with the shape of their characters; patterns and the tokens they match
form a graph, on which scores go back and forth; tokens that trusted patterns match are
added.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.sources.tables import read_table

# The forms below, written so that a search passes a long run of characters only once:
# repeats never give back what they took, and a match starts where such a run starts or
# where the match before it ended.
LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A number of at most 255, with any zeros before it.
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Tokens that can be identifiers: words with a digit.
TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
CONTEXT_CHARS = 48
# A pattern is trusted from this many known identifiers on, and a token from this score.
LEAST_SUPPORT = 3
TRUSTED = 0.8
ROUNDS = 3

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start: int, end: int>>"
TOKENS = "array<struct<start: int, end: int, value: string, before: string, covered: boolean>>"
# Matches whose positions are added up together.
BLOCK = 64


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def valid_card(found: Column) -> Column:
    digits = digits_of(found)
    return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def with_context(matches: Column) -> Column:
    """Adds the text ``before`` each match, which reaches back over the two matches before it."""

    def extend(match: Column, k: Column) -> Column:
        last = F.get(matches, k - 1)
        parts = (F.get(matches, k - 2)["value"], last["gap"], last["value"], match["gap"])
        before = F.right(F.concat(*(F.coalesce(part, F.lit("")) for part in parts)), F.lit(CONTEXT_CHARS))
        return F.struct(match["value"].alias("value"), match["gap"].alias("gap"), before.alias("before"))

    return F.transform(matches, extend)


def located(text: Column, pattern: str, finish: Callable[[Column], Column], context: bool = False) -> Column:
    """All matches in order, as ``finish`` turns arrays of them into results.

    A match has its ``value``, ``start`` and ``end`` in characters, and the text since the
    match before it as ``gap``; with ``context`` also the text ``before``.  Positions are running sums, taken over blocks of matches
    and then inside each block, so that texts with very many matches stay cheap.
    """
    kept = ("value", "before") if context else ("value",)
    fields = ", ".join(f"{name}: string" for name in kept)
    none = F.array().cast(f"array<struct<{fields}, start: int, end: int>>")

    def length(match: Column) -> Column:
        return F.length(match["gap"]) + F.length(match["value"])

    def place(state: Column, match: Column) -> Column:
        end = state["at"] + length(match)
        start = (end - F.length(match["value"])).alias("start")
        item = F.struct(*(match[name].alias(name) for name in kept), start, end.alias("end"))
        return F.struct(end.alias("at"), F.concat(state["items"], F.array(item)).alias("items"))

    def place_block(block: Column, at: Column) -> Column:
        return finish(F.aggregate(block, F.struct(at.alias("at"), none.alias("items")), place, lambda state: state["items"]))

    def place_all(blocks: Column) -> Column:
        def move(starts: Column, block: Column) -> Column:
            return F.concat(starts, F.array(F.element_at(starts, -1) + F.aggregate(block, F.lit(0), lambda n, m: n + length(m))))

        starts = F.slice(F.aggregate(blocks, F.array(F.lit(0)), move), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, starts, place_block))

    def cut(matches: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(matches), F.lit(1)), F.lit(BLOCK))
        return F.transform(firsts, lambda first: F.slice(matches, first, F.lit(BLOCK)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    matches = F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    if context:
        matches = bind(matches, with_context)
    return bind(bind(matches, cut), place_all)


def spans(text: Column, pattern: str, valid: Callable[[Column], Column], present: Column) -> Column:
    """Spans of the valid matches; texts without a needed character are not searched."""

    def finish(items: Column) -> Column:
        return F.transform(F.filter(items, lambda m: valid(m["value"])), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))

    return F.when(present, located(text, pattern, finish)).otherwise(F.array().cast(SPANS))


def listed(kind: str, found: Column) -> Column:
    """Spans as strings kind:start:end."""
    return F.transform(found, lambda s: F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")))


def find_by_form(documents: DataFrame) -> DataFrame:
    """Adds the spans of each kind of :data:`KINDS`."""
    text = F.col("text")
    digit = text.rlike("[0-9]")
    octets = F.lit(rf"{OCTET}(?:\.{OCTET}){{3}}")
    return documents.withColumns(
        {
            "email": spans(text, EMAIL, lambda m: F.lit(True), text.contains("@")),
            "ip": spans(text, IP, lambda m: F.regexp(m, F.concat(F.lit("^"), octets, F.lit("$"))), digit),
            "card": spans(text, CARD, valid_card, digit),
            "phone": spans(text, PHONE, lambda m: F.length(digits_of(m)).between(8, 15), text.contains("+")),
        }
    )


def find_tokens(found: DataFrame) -> DataFrame:
    """Every word with a digit: where it stands, its patterns, and whether a known span covers it."""

    known = F.concat(*KINDS)

    def finish(items: Column) -> Column:
        def overlap(near: Column) -> Column:
            return F.transform(
                items,
                lambda m: F.struct(
                    m["start"].alias("start"),
                    m["end"].alias("end"),
                    m["value"].alias("value"),
                    m["before"].alias("before"),
                    F.exists(near, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])).alias("covered"),
                ),
            )

        first, last = F.get(items, F.lit(0)), F.element_at(items, -1)
        near = F.filter(known, lambda s: (s["start"] < last["end"]) & (s["end"] > first["start"]))
        return F.when(F.size(items) > 0, bind(near, overlap)).otherwise(F.array().cast(TOKENS))

    searched = found.filter(F.col("text").rlike("[0-9]"))
    rows = searched.select("text_key", F.explode(located(F.col("text"), TOKEN, lambda items: bind(items, finish), context=True)).alias("item"))
    # One and two words before, and the token's characters by class with repeats joined.
    one, two = (F.lower(F.regexp_extract("item.before", rf"({words})\s+$", 1)) for words in (r"\S+", r"\S+\s+\S+"))
    letters = F.regexp_replace(F.regexp_replace("item.value", "[0-9]+", "9"), r"\p{L}+", "a")
    return rows.select(
        "text_key",
        F.col("item.start").alias("start"),
        F.col("item.end").alias("end"),
        F.xxhash64("item.value").alias("token"),
        F.array_compact(F.array(*(F.when(c != "", F.xxhash64(c, *shape)) for c in (one, two) for shape in ((), (letters,))))).alias("patterns"),
        "item.covered",
    )


def score_tokens(tokens: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Tokens (``token``, ``score``) by the patterns that match them, known ones being 1.

    A pattern is worth the mean score of its distinct tokens if at least
    ``LEAST_SUPPORT`` of that is there; a token is trusted if one of its patterns is right.
    The patterns of one place say much the same, so only the best of them counts there.
    """
    edges = tokens.select("token", "covered", F.xxhash64("patterns").alias("place"), F.explode("patterns").alias("pattern"))
    edges = edges.groupBy("pattern", "token", "place").agg(F.max("covered").alias("covered"))
    edges = stored(edges.withColumn("score", F.col("covered").cast("double")), "pattern-graph")
    for _ in range(rounds):
        worth = F.when(F.sum("score") >= LEAST_SUPPORT, F.avg("score")).otherwise(0.0)
        scores = edges.groupBy("pattern", "token").agg(F.max("score").alias("score"))
        patterns = scores.groupBy("pattern").agg(worth.alias("worth"), F.count("*").alias("n")).filter("worth > 0")
        matched = edges.join(stored(patterns, "patterns"), "pattern").groupBy("token", "place")
        best = matched.agg(F.max(F.struct("worth", "n", "pattern")).alias("best")).select("token", "best").distinct()
        doubt = F.sum(F.log(1 - 0.999 * F.col("best.worth")))
        found = best.groupBy("token").agg((1 - F.exp(doubt)).alias("new_score"))
        edges = edges.join(stored(found, "pattern-tokens"), "token", "left")
        score = F.when(F.col("covered"), 1.0).otherwise(F.coalesce("new_score", F.lit(0.0)))
        edges = stored(edges.withColumn("score", score).select("pattern", "token", "place", "covered", "score"), "pattern-graph")
    return edges.groupBy("token").agg(F.max("score").alias("score"))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id``, an array of spans for each kind, and ``context``, the learned ones.

    Spans count characters from 0, the end excluded.  Learned spans never overlap those
    found by form.  A null text counts as empty; null and repeated ids keep their rows.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = documents.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = find_by_form(texts)
    tokens = stored(find_tokens(found), "identifier-tokens")
    trusted = stored(score_tokens(tokens).filter(F.col("score") >= TRUSTED).select("token"), "identifiers")
    learned = tokens.filter(~F.col("covered")).join(trusted, "token", "left_semi").groupBy("text_key")
    learned = learned.agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("context"))
    rows = stored(found.select("doc_id", "text_key", *KINDS), "personal-data")
    return (
        rows.join(stored(learned, "learned-spans"), "text_key", "left")
        .withColumn("context", F.coalesce("context", F.array().cast(SPANS)))
        .drop("text_key")
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and spans of personal data in all documents, with a digest of those found by form."""
    found = find_personal_data(read_table(spark, root, "documents"))
    by_form = F.concat(*(listed(kind, F.col(kind)) for kind in KINDS))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(by_form, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(by_form, listed("context", F.col("context"))), ",").alias("spans"),
    )
