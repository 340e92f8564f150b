"""Allow or block URLs by rule, falling back to logistic regression when no rule matches.

The model's features are the hashed character n-grams of the host and path. It is fitted with Spark
ML and converted to a column expression with a fixed number of weights, so classifying URLs is a
single projection in the JVM: no Python, join or shuffle, regardless of host skew.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 16
MAX_EXAMPLES = 200_000

_MAX_ITERATIONS = 500


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    @classmethod
    def parse(cls, text: str) -> "Rule":
        """Read a rule such as `block example.org/es/`."""
        verdict, _, name = text.partition(" ")
        host, slash, path = name.partition("/")
        if verdict not in ("allow", "block") or not host:
            raise ValueError(f"{text!r} is not `allow` or `block` followed by a host")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        # A single string is sent to the JVM much faster than an array, and is parsed only once.
        serialized = ",".join(f"{weight:.7g}" for weight in self.weights)
        weights = split(lit(serialized), ",").cast("array<float>")
        buckets = _hash_ngrams(host, path, len(self.weights))
        margin = aggregate(
            buckets, lit(self.intercept), lambda acc, idx: acc + weights[idx]
        )
        return 1 / (1 + exp(-margin))


def url_host(url: Column | str) -> Column:
    """Extract the host after the first `://` up to `/`, `?` or `#`, lowercasing A-Z; else empty."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path up to `?` or `#`; empty if the URL is null or has no `://`."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _hash_ngrams(host: Column, path: Column, buckets: int) -> Column:
    """Return the distinct hash buckets of the host and path n-grams, in a shared feature space."""
    # Drop the top-level domain so that a reputable one such as "org" cannot outweigh the name.
    host = regexp_replace(host, r"\.\p{L}+\z", "")
    # Collapse consecutive separators into one dot so a word has the same n-grams in any position.
    normalized = lower(concat_ws(".", lit(""), host, path, lit("")))
    normalized = regexp_replace(normalized, r"[^\p{L}\p{N}]+", ".")
    # Normalize all numbers to avoid overitting to page numbers in a small training set.
    normalized = regexp_replace(normalized, r"\p{N}+", "0")
    ngrams = (
        regexp_extract_all(normalized, lit(f"(?=(.{{{n}}}))")) for n in GRAM_LENGTHS
    )
    return array_distinct(
        transform(concat(*ngrams), lambda ngram: pmod(F.hash(ngram), buckets))
    )


def fit_url_model(
    labelled_urls: DataFrame,
    buckets: int = BUCKETS,
    regularization: float = 0.003,
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Fit a model on a hash-based sample of at most `max_examples` rows of `url` and `blocked`.

    Rows with nulls are dropped and the rest are deduplicated. Unless both classes are present,
    the model is constant: it blocks everything if all examples are blocked, and nothing otherwise.
    """
    examples = labelled_urls.select("url", col("blocked").cast("double").alias("label"))
    examples = (
        examples.dropna()
        .distinct()
        .orderBy(xxhash64("url"), "label")
        .limit(max_examples)
    )
    block_rate = examples.agg(avg("label")).first()[0] or 0
    weights = [0.0] * buckets
    if block_rate in (0, 1):
        return UrlModel(tuple(weights), 20.0 if block_rate else -20.0)

    ngrams = _hash_ngrams(url_host("url"), url_path("url"), buckets).cast(
        "array<string>"
    )
    examples = examples.withColumn("grams", ngrams)
    vectorizer = CountVectorizer(
        inputCol="grams", outputCol="features", vocabSize=buckets
    )
    vectorizer_model = vectorizer.fit(examples)
    lr_model = LogisticRegression(
        regParam=regularization,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    ).fit(vectorizer_model.transform(examples))
    if lr_model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            "the URL model did not converge; try a stronger regularization"
        )
    for bucket, weight in zip(
        vectorizer_model.vocabulary, lr_model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = weight
    return UrlModel(tuple(weights), lr_model.intercept)


def classify_urls(
    df: DataFrame, model: UrlModel, rules: Iterable[Rule] = (), url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, `block_probability` and the `verdict`.

    The verdict, `allow` or `block`, comes from the matching rule. If none matches, a URL is blocked
    when its probability exceeds 0.5. Block rules win ties between rules of equal length. `rules`
    are inlined into the query plan, so they should be a small, manually maintained list.

    A null URL, or one without `://`, has an empty host and path. Long URLs are not truncated.
    Each input row produces one output row, including duplicates. Existing columns with the names
    above are overwritten.
    """
    host, path = col("host"), col("path")
    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_names = [when(rule.fits(host, path), rule.name) for rule in ranked]
    rule_verdicts = [when(col("rule") == rule.name, rule.verdict) for rule in ranked]
    model_verdict = when(col("block_probability") > 0.5, "block").otherwise("allow")
    return (
        df.withColumns({"host": url_host(url_column), "path": url_path(url_column)})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, model_verdict))
    )
