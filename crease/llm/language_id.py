"""Language of documents and pages from several kinds of evidence.

The text's likelihood under each language's byte trigrams is combined, by Bayes' rule,
with the language that the markup or the record declares, the country suffix of the
address, and what the host publishes.  A host's prior is smoothed towards its parent
domain's, and that towards the whole corpus', from counts that Spark adds up.

One more candidate, ``und``, stands for text in none of the languages: every trigram is
equally likely there.  Texts that it explains best are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.storage import stored
from crease.llm.words import _LOWER, runs, text_bytes
from crease.sources.tables import read_table

UNDETERMINED = "und"
TRIGRAM_BITS = 16
NEUTRAL = 1 << TRIGRAM_BITS
_SPOKEN = np.zeros(256, bool)
_SPOKEN[[32, *range(65, 91), *range(97, 123), *range(128, 256)]] = True
# Labelled texts that the trigram model is fitted on: a bounded sample for each language.
SAMPLE_PER_LANGUAGE = 400
# Neighbouring trigrams depend on each other, so a text counts as at most this many.
TEXT_WEIGHT = 40
# How often a declared language and a country suffix are right.
DECLARED_RIGHT = 0.9
SUFFIX_RIGHT = 0.8
# Rows of its parent's distribution that are added to a host's own.
HOST_STRENGTH = 20.0
# Country suffixes that stand for one language.
SUFFIX_LANGUAGE = {"de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "uk": "en", "us": "en", "au": "en"}


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigrams of letters and blanks, A-Z in lower case.

    Trigrams with a digit or another sign have the number ``NEUTRAL``: numbers, addresses
    and codes say nothing about the language around them.
    """
    low = _LOWER[data].astype(np.uint32)
    code = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    spoken = _SPOKEN[data]
    return np.where(
        spoken[:-2] & spoken[1:-1] & spoken[2:], (code * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS), NEUTRAL
    )


def fit_trigrams(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of trigrams in each, ``und`` last.

    ``labelled`` has ``text`` and ``language``; at most ``per_language`` texts of each
    language are used, those whose hashes are the lowest.  The hashes are chosen first, so
    that only the sample's own texts leave the executors, a repeated text once.
    """
    usable = labelled.filter("text is not null and language is not null")
    usable = usable.select("language", "text", F.xxhash64("text").alias("place"))
    lowest = F.row_number().over(Window.partitionBy("language").orderBy("place"))
    places = usable.select("language", "place").distinct().withColumn("rank", lowest).filter(F.col("rank") <= per_language)
    # Sent to every task: at most ``per_language`` hashes of each language.
    sample = usable.join(F.broadcast(places.drop("rank")), ["language", "place"]).dropDuplicates(["language", "place"])
    totals: dict[str, np.ndarray] = {}
    for row in sample.collect():
        counts = totals.setdefault(row.language, np.full(1 << TRIGRAM_BITS, 0.02))
        found = trigrams(np.frombuffer(row.text.encode(), np.uint8))
        found = found[found != NEUTRAL]
        counts += np.bincount(found, minlength=len(counts)) / max(1, len(found)) * 1000
    names = sorted(totals)
    logs = [np.log(totals[name] / totals[name].sum()) for name in names]
    logs.append(np.full(1 << TRIGRAM_BITS, -TRIGRAM_BITS * np.log(2)))
    model = np.append(np.array(logs, np.float32), np.zeros((len(logs), 1), np.float32), axis=1)
    return [*names, UNDETERMINED], model.T.copy()


def text_evidence(records: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``text`` by ``evidence``, its log-likelihood in each language."""
    shared = records.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        logs = shared.value
        data, offsets = text_bytes(texts)
        rows = []
        for low, high in runs(offsets, 1 << 20):
            bounds = offsets[low : high + 1] - offsets[low]
            body = data[offsets[low] : offsets[high]]
            if len(body) < 3:
                rows.append(np.zeros((high - low, logs.shape[1])))
                continue
            found = trigrams(body)
            ends = np.minimum(np.maximum(bounds[1:] - 2, bounds[:-1]), len(found))
            starts = np.minimum(bounds[:-1], len(found))
            telling = np.concatenate([[0], np.cumsum(found != NEUTRAL)])
            counts = telling[ends] - telling[starts]
            sums = np.empty((high - low, logs.shape[1]))
            for k in range(logs.shape[1]):
                total = np.concatenate([[0.0], np.cumsum(logs[found, k], dtype=np.float64)])
                sums[:, k] = total[ends] - total[starts]
            weight = np.minimum(counts, TEXT_WEIGHT) / np.maximum(counts, 1)
            rows.append(sums * weight[:, None])
        return pa.array(list(np.concatenate(rows)) if rows else [], pa.list_(pa.float64()))

    return records.withColumn("evidence", evidence("text")).drop("text")


def softmax(logs: Column) -> Column:
    """Probabilities from an array of log-weights."""
    shares = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    total = F.aggregate(shares, F.lit(0.0), lambda a, x: a + x)
    return F.transform(shares, lambda x: x / total)


def claim(stated: Column, languages: list[str], right: float) -> Column:
    """Log-likelihood of a stated language under each true one; none if it isn't known."""
    other = (1 - right) / max(1, len(languages) - 2)
    known = stated.isin(languages[:-1])
    return F.array(*(F.when(known, F.when(stated == name, np.log(right)).otherwise(np.log(other))).otherwise(0.0) for name in languages))


def add_arrays(*arrays: Column) -> Column:
    return reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), arrays)


def smoothed_priors(scored: DataFrame, languages: list[str]) -> DataFrame:
    """Log-prior of each language for every host: own counts, then its domain's, then all."""
    weights = [F.sum(F.col("share")[k]).alias(f"n{k}") for k in range(len(languages))]
    hosts = scored.groupBy("domain", "host").agg(*weights)
    sums = [F.sum(f"n{k}").alias(f"d{k}") for k in range(len(languages))]
    domains = hosts.groupBy("domain").agg(*sums)
    totals = domains.agg(*(F.sum(f"d{k}") for k in range(len(languages)))).first()
    rows = sum(v or 0.0 for v in totals)
    overall = [((v or 0.0) + 1) / (rows + len(languages)) for v in totals]

    def smooth(own: list[str], parent: list) -> list[Column]:
        total = reduce(lambda a, b: a + b, (F.col(c) for c in own))
        return [(F.col(c) + HOST_STRENGTH * p) / (total + HOST_STRENGTH) for c, p in zip(own, parent)]

    size = range(len(languages))
    of_domain = smooth([f"d{k}" for k in size], [F.lit(p) for p in overall])
    domains = domains.select("domain", *(c.alias(f"p{k}") for k, c in enumerate(of_domain)))
    of_host = smooth([f"n{k}" for k in size], [F.col(f"p{k}") for k in size])
    known = hosts.join(domains, hosts.domain.eqNullSafe(domains.domain)).drop(domains.domain)
    return known.select("host", F.array(*(F.log(c) for c in of_host)).alias("prior"))


def identify_languages(records: DataFrame, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Adds ``language``, ``confidence`` and ``accepted`` to every record and drops its text.

    ``records`` has ``text``, ``declared`` (a language code), ``suffix`` (last label of
    the address) and ``host``, each of which may be null and then says nothing; other
    columns are kept, but for ``evidence``, ``share``, ``domain`` and ``prior``.  A text
    that is null or has no three letters in a row is judged by the other evidence.  Rejected
    are records whose most likely language is ``und``; none are if no text is labelled.
    Repeated rows are judged alike.
    """
    languages, model = fit_trigrams(labelled, per_language)
    host = F.coalesce(F.lower("host"), F.lit(""))
    suffix = F.create_map(*(F.lit(x) for pair in SUFFIX_LANGUAGE.items() for x in pair))[F.lower("suffix")]
    declared = F.lower(F.regexp_extract(F.coalesce("declared", F.lit("")), "^[A-Za-z]+", 0))
    kept = [c for c in records.columns if c not in ("evidence", "share", "domain", "prior", "language", "confidence", "accepted")]
    judged = text_evidence(records.select(*kept), model).withColumn("host", host)
    judged = judged.withColumn("domain", F.regexp_extract("host", r"[^.]*\.?[^.]*$", 0)).withColumn(
        "evidence",
        add_arrays(F.col("evidence"), claim(declared, languages, DECLARED_RIGHT), claim(suffix, languages, SUFFIX_RIGHT)),
    )
    judged = stored(judged.withColumn("share", softmax(F.col("evidence"))), "language-evidence")
    priors = stored(smoothed_priors(judged, languages), "host-priors")
    posterior = softmax(add_arrays(F.col("evidence"), F.col("prior")))
    fused = judged.join(priors, "host").withColumn("posterior", posterior)
    names = F.array(*map(F.lit, languages))
    best = F.array_position("posterior", F.array_max("posterior")).cast("int")
    return (
        fused.withColumn("language", F.element_at(names, best))
        .withColumn("confidence", F.array_max("posterior"))
        .withColumn("accepted", (F.col("language") != UNDETERMINED) | F.lit(languages == [UNDETERMINED]))
        .drop("evidence", "share", "domain", "prior", "posterior")
    )


def page_text(html: Column) -> Column:
    """What a page shows, without scripts, styles, comments and tags."""
    hidden = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*+>"
    return F.regexp_replace(html, hidden, " ")


def corpus_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents (``doc_id``) and all web pages (``page_id``).

    A document declares its ``lang`` and comes from its ``source``; a page declares the
    language of its markup and comes from the host of its address.
    """
    documents, pages = read_table(spark, root, "documents"), read_table(spark, root, "pages")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://([^/:?#]+)", 1))
    records = documents.select(
        F.col("doc_id").cast("long"), F.lit(None).cast("long").alias("page_id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host")
    ).union(
        pages.select(
            F.lit(None).cast("long"), F.col("page_id").cast("long"), page_text(F.col("html")), F.regexp_extract("html", r"""(?i)<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]+)""", 1), F.regexp_extract(host, r"([^.]*)$", 1), host
        )
    )
    labelled = documents.select("text", F.col("lang").alias("language"))
    found = identify_languages(records, labelled)
    return found.select("doc_id", "page_id", "host", "language", "confidence", "accepted")
