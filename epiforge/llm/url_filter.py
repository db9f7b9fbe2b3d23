"""Allow or block web addresses: by rules where one fits, else by logistic regression on hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``host/path``: fits the host and its subdomains where the address's path starts with the rule's."""

    pattern: str
    verdict: str  # allow or block

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.pattern.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for null and for texts without ``://``."""
    rest = F.substring_index(F.substring_index(F.substr(url, F.position(F.lit("://"), url) + 3), "#", 1), "?", 1)
    rest = F.when(F.contains(url, F.lit("://")), rest).otherwise("")
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.substr(rest, F.char_length(host) + 1)


def apply_rules(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Pattern and verdict of the longest rule that fits, else nulls."""
    longest = sorted(rules, key=lambda rule: (-len(rule.pattern), rule.pattern))
    return tuple(F.coalesce(F.lit(None).cast("string"), *(F.when(rule.fits(host, path), F.lit(value(rule))) for rule in longest))
                 for value in (lambda rule: rule.pattern, lambda rule: rule.verdict))


def _ngrams(host: Column, path: Column, sizes: tuple[int, ...]) -> Column:
    """Character n-grams of host and path, each marked with the part it is from and with that part's ends."""
    def grams(part: str, text: Column, n: int) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.char_length(marked) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(part), F.substr(marked, i, F.lit(n))))

    return F.concat(*(grams(part, text, n) for part, text in (("h", host), ("p", path)) for n in sizes))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               sizes: tuple[int, ...] = (2, 3, 4), buckets: int = 1 << 14) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``labelled`` is a small table of ``url, verdict`` to train on. Null and malformed addresses have
    an empty host and path and are judged like any other; repeated rows are judged alike. Without labels of both
    kinds, addresses that no rule fits get the one label there is, or allow. An empty table gives an empty result. Other
    columns are ignored.
    """
    def parts(table: DataFrame, url: str, *keep: Column) -> DataFrame:
        host, path = split_url(F.col(url))
        return table.select(*keep, host.alias("host"), path.alias("path")).withColumn("ngrams", _ngrams(F.col("host"), F.col("path"), sizes))

    hashing = HashingTF(numFeatures=buckets, binary=True, inputCol="ngrams", outputCol="features")
    known = labelled.where(F.col("verdict").isin("allow", "block"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    judged = parts(pages, url_col, F.col(id_col).alias("page_id"))
    found = [row.verdict for row in known.select("verdict").distinct().collect()]  # two values at most
    if len(found) == 2:
        train = hashing.transform(parts(known, "url", (F.col("verdict") == "block").cast("double").alias("label")))
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(train)
        judged = model.transform(hashing.transform(judged))
        learnt = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    else:
        learnt = F.lit(found[0] if found else "allow")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learnt).alias("verdict"))


def labels_from_rules(pages: DataFrame, rules: list[Rule], url_col: str = "url", most: int = 20_000) -> DataFrame:
    """A small labelled table (``url, verdict``): at most ``most`` different addresses that a rule decides, chosen by hash."""
    host, path = split_url(F.col(url_col))
    _, verdict = apply_rules(host, path, rules)
    return pages.select(F.col(url_col).alias("url"), verdict.alias("verdict")).where("verdict IS NOT NULL").distinct().orderBy(F.xxhash64("url"), "url").limit(most)
