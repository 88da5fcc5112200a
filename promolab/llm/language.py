"""Language of web pages by Bayesian fusion of text and context.

Four pieces of evidence are combined: how likely the page's characters are in each
language, the language its markup declares, the suffix of its address, and what
other pages of the same host are written in. How far markup and suffix can be
trusted, and what each host tends to, is counted over all pages; a host with few
pages leans on its domain, and a domain on the whole crawl.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import table
from promolab.session import materialize

ship_with_tasks(__name__)

#: Labelled documents the character model is learned from, at most.
LABELLED_SAMPLE = 20_000
BINS = 1 << 15
#: Neighbouring trigrams repeat each other's evidence; each counts this much.
TRIGRAM_WEIGHT = 0.2
#: Pages that a host or domain needs before its own counts outweigh the level above.
HOST_STRENGTH = 5.0

_HIDDEN = re.compile(rb"<!--.*?-->|<(script|style|head|nav)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", re.DOTALL | re.IGNORECASE)
_LETTERS = bytes(32 if i < 65 or 91 <= i < 97 or 123 <= i < 128 else i + 32 if i < 91 else i for i in range(256))


def trigram_counts(raw: bytes) -> np.ndarray:
    """Counts of hashed byte trigrams of the letters of a text."""
    text = np.frombuffer(b" " + b" ".join(raw.translate(_LETTERS).split()) + b" ", np.uint8).astype(np.int64)
    if len(text) < 3:
        return np.zeros(BINS, np.int64)
    code = text[:-2] * 65536 + text[1:-1] * 256 + text[2:]
    return np.bincount(code * 40503 % 1_000_003 % BINS, minlength=BINS)


@dataclass
class LanguageModel:
    languages: list[str]
    log_likelihood: np.ndarray

    def posterior(self, html: bytes) -> np.ndarray:
        """Probability of each language from the visible text alone."""
        counts = trigram_counts(_HIDDEN.sub(b" ", html))
        used = np.flatnonzero(counts)
        score = TRIGRAM_WEIGHT * (counts[used] @ self.log_likelihood[used])
        p = np.exp(score - score.max()) + 1e-6
        return p / p.sum()


def fit_languages(docs: DataFrame, sample: int = LABELLED_SAMPLE) -> LanguageModel:
    """Character trigrams of at most ``sample`` documents with a known ``lang``."""
    @F.pandas_udf("array<int>")
    def bins(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda x: np.flatnonzero(trigram_counts(bytes(x))).astype(np.int32))

    chosen = (docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "lang")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows, so this side is small at any corpus size.
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), "doc_id"))
    seen = (rows.select("lang", F.explode(bins(F.col("text").cast("binary"))).alias("bin"))
            .groupBy("lang", "bin").count().toPandas())
    if seen.empty:
        return LanguageModel(["und"], np.zeros((BINS, 1)))
    languages = sorted(seen["lang"].unique())
    counts = np.full((BINS, len(languages)), 0.5)
    np.add.at(counts, (seen["bin"].to_numpy(), seen["lang"].map(languages.index).to_numpy()), seen["count"].to_numpy())
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)))


def page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """``page_id, host, domain, suffix, declared`` and a probability per language in ``p``."""
    @F.pandas_udf("array<double>")
    def posterior(html: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in html:
            yield batch.map(lambda x: model.posterior(bytes(x) if x is not None else b""))

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(
        F.coalesce("html", F.lit("")), r"(?i)<html\b[^>]*?\slang\s*=\s*[\"']?([A-Za-z]{2,3})", 1))
    return (pages.select("page_id", host.alias("host"), declared.alias("declared"),
                         posterior(F.col("html").cast("binary")).alias("p"))
            .withColumn("domain", F.substring_index("host", ".", -2))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def fuse_evidence(evidence: DataFrame, languages: list[str]) -> DataFrame:
    """Add ``lang`` and ``confidence`` to the rows of ``page_evidence``."""
    n = range(len(languages))

    def sums(by: list[str], name: str) -> DataFrame:
        return evidence.groupBy(*by).agg(F.array(*[F.sum(F.col("p")[i]) for i in n]).alias(name))

    def total(name: str) -> Column:
        return F.aggregate(name, F.lit(0.0), lambda a, x: a + x)

    everything = sums([], "all").first()
    overall = [(x or 0.0) + 1.0 for x in (everything["all"] if everything else [0.0] * len(languages))]
    share = [x / sum(overall) for x in overall]

    def given_language(name: str, i: int) -> Column:
        """Share of the language's pages with this value, smoothed by one page."""
        return F.log((F.col(name)[i] + total(name) / F.lit(sum(overall)) + 1e-9) / F.lit(overall[i] + 1.0))

    def leaning(own: Column, above: Column, name: str) -> Column:
        return (own + F.lit(HOST_STRENGTH) * above) / (F.greatest(total(name) - 1.0, F.lit(0.0)) + HOST_STRENGTH)

    joined = (evidence.join(sums(["declared"], "_declared"), "declared").join(sums(["suffix"], "_suffix"), "suffix")
              .join(sums(["domain"], "_domain"), "domain").join(sums(["host"], "_host"), "host"))
    scores = []
    for i in n:
        # A page's own text is taken out of its host's and domain's counts.
        domain = leaning(F.greatest(F.col("_domain")[i] - F.col("p")[i], F.lit(0.0)), F.lit(share[i]), "_domain")
        host = leaning(F.greatest(F.col("_host")[i] - F.col("p")[i], F.lit(0.0)), domain, "_host")
        scores.append(F.log(F.col("p")[i]) + given_language("_declared", i) + given_language("_suffix", i)
                      + F.log(host))
    best = F.array_max(F.array(*[F.struct(s.alias("score"), F.lit(name).alias("lang"))
                                 for s, name in zip(scores, languages, strict=True)]))
    weights = F.array(*[F.exp(s - F.col("_best.score")) for s in scores])
    return (joined.withColumn("_best", best).withColumn("_weights", weights)
            .withColumn("lang", F.col("_best.lang")).withColumn("confidence", 1 / total("_weights"))
            .drop("_best", "_weights", "_declared", "_suffix", "_domain", "_host"))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """``page_id, host, declared, text_lang, lang, confidence`` for every page.

    Takes ``page_id, url, html``. A page without text, address or markup language
    is judged by what it has; one with nothing gets the crawl's commonest language
    with low confidence. ``text_lang`` is the verdict of the text alone.
    """
    found = fuse_evidence(materialize(page_evidence(pages, model)), model.languages)
    names = F.array(*[F.lit(x) for x in model.languages])
    by_text = F.element_at(names, F.array_position("p", F.array_max("p")).cast("int"))
    return found.select("page_id", "host", "declared", by_text.alias("text_lang"), "lang", "confidence")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page in ``pages``, with characters learned from ``documents``."""
    model = fit_languages(table(spark, data_dir, "documents"))
    return identify_languages(table(spark, data_dir, "pages"), model)
