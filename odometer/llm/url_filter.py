"""Judge URLs by host and path rules, and those without a rule by character statistics.

The model is two smoothed Markov models of variable order over characters, one of
accepted and one of rejected URLs. A URL's score is the difference of its log
probabilities under the two, divided by its length. Everything runs as DataFrame
operations: counts, smoothing and scores are groupings and joins on short strings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from odometer.workspace import run_folder, table_path

#: Characters per window: the judged character and up to four before it.
ORDER = 5
#: Equally likely characters below the lowest order.
ALPHABET = 256
START, END = "\x02", "\x03"
#: Kinds of windows that are sent to every task; more are joined by a shuffle.
SENT_WINDOWS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host and its subdomains, under paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


WEB_RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: behind the first ``://`` up to a slash, question mark, hash or the end, A-Z in lower case.

    Path: from there up to a question mark, hash or the end. Both are empty for null and without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judged_text(url: Column, host: Column) -> Column:
    """What the character models read: the whole URL, its scheme and host with A-Z in lower case; empty for null."""
    at = F.instr(url, "://")
    end = F.when(at > 0, at + 2 + F.length(host)).otherwise(0)
    return F.coalesce(F.concat(F.translate(F.substring(url, F.lit(1), end), UPPER, LOWER), F.substring(url, end + 1, F.length(url))), F.lit(""))


def matched(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r.text), r.text))
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def windows(urls: DataFrame) -> DataFrame:
    """A row per character of each url, and one for its end: the ``window`` of it and the ORDER - 1 before it.

    Rows carry the url's ``key`` and ``label``, never the url.
    """
    padded = F.split(F.concat(F.lit(START * (ORDER - 1)), "url", F.lit(END)), "")
    ended = urls.select("key", "label", F.length("url").alias("length"), padded.alias("letters"))
    window = F.transform(F.sequence(F.lit(0), F.col("length")), lambda i: F.concat(*[F.get("letters", i + j) for j in range(ORDER)]))
    return ended.select("key", "label", F.explode(window).alias("window"))


def log_ratios(counts: DataFrame) -> DataFrame:
    """For each window, ln P(last character | those before it) under the accepted minus under the rejected URLs.

    ``counts`` holds every window to be judged with its number of occurrences in either
    class (0 if it has none). The probability at each order mixes the counts of the
    context with the next lower order, by the number of different characters seen after
    the context (Witten-Bell smoothing), so unseen contexts fall back to shorter ones.
    """
    sides = ("accepted", "rejected")
    judged = counts.select("window")
    chance = {side: F.lit(1 / ALPHABET) for side in sides}
    for order in range(1, ORDER + 1):
        gram, context = f"gram{order}", f"context{order}"
        judged = judged.withColumn(gram, F.substring("window", ORDER - order + 1, order)).withColumn(context, F.substring("window", ORDER - order + 1, order - 1))
        seen = counts.groupBy(F.substring("window", ORDER - order + 1, order).alias(gram)).agg(*(F.sum(s).alias(f"{s}{order}") for s in sides))
        after = seen.groupBy(F.substring(gram, 1, order - 1).alias(context)).agg(
            *(F.sum(f"{s}{order}").alias(f"{s}_all{order}") for s in sides), *(F.count_if(F.col(f"{s}{order}") > 0).alias(f"{s}_kinds{order}") for s in sides)
        )
        judged = judged.join(seen, gram).join(after, context)
        for s in sides:
            everything, kinds = F.col(f"{s}_all{order}"), F.col(f"{s}_kinds{order}")
            judged = judged.withColumn(f"{s}_p{order}", F.when(everything == 0, chance[s]).otherwise((F.col(f"{s}{order}") + kinds * chance[s]) / (everything + kinds)))
            chance[s] = F.col(f"{s}_p{order}")
    return judged.select("window", (F.ln(chance["accepted"]) - F.ln(chance["rejected"])).alias("ratio"))


def score_urls(urls: DataFrame) -> DataFrame:
    """Score each distinct ``url``; ``label`` is allow or block for the URLs to learn from and null for others.

    Returns key (the url's xxhash64), label and score: the log-likelihood difference per
    character, minus the midpoint of the two classes' mean, so that 0 separates them. If a
    class has no URLs, every score is 0.
    """
    spark = urls.sparkSession

    def written(df: DataFrame, name: str, schema: str) -> DataFrame:
        path = run_folder(spark, name)
        df.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    dealt = windows(urls.groupBy("url").agg(F.min("label").alias("label")).withColumn("key", F.xxhash64("url")))
    counts = dealt.groupBy("window").agg(F.count_if(F.col("label") == "allow").alias("accepted"), F.count_if(F.col("label") == "block").alias("rejected"))
    ratios = written(log_ratios(written(counts, "url-windows", "window string, accepted long, rejected long")), "url-ratios", "window string, ratio double")
    # Windows that most URLs share stay with their URLs, unless there are too many kinds to send to every task.
    joined = dealt.join(F.broadcast(ratios) if ratios.count() <= SENT_WINDOWS else ratios, "window")
    raw = written(joined.groupBy("key").agg(F.first("label").alias("label"), F.avg("ratio").alias("raw")), "url-scores", "key long, label string, raw double")
    middle = raw.agg(((F.avg(F.when(F.col("label") == "allow", F.col("raw"))) + F.avg(F.when(F.col("label") == "block", F.col("raw")))) / 2)).first()[0]
    return raw.select("key", "label", (F.lit(0.0) if middle is None else F.col("raw") - middle).alias("score"))


def judge_urls(df: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """One row per input row: the id, host, path, rule, verdict and score.

    URLs that a rule decides train the model and keep the rule's verdict; their score is
    null. The others are allowed if their score is 0 or more. The score is that of the whole
    URL, with its query string and fragment. Null and URLs without ``://`` have empty host
    and path; null is judged as an empty text. Equal URLs get equal verdicts; other input
    columns are ignored.
    """
    host, path = host_and_path(F.col("__url"))
    rows = df.select(F.col(id_column), F.col(url_column).alias("__url")).select(id_column, host.alias("host"), path.alias("path"), judged_text(F.col("__url"), host).alias("__text"))
    rows = rows.withColumn("__match", matched(rules, F.col("host"), F.col("path")))
    scores = score_urls(rows.select(F.col("__text").alias("url"), F.col("__match.verdict").alias("label")))
    open_scores = scores.where(F.col("label").isNull()).select(F.col("key").alias("__key"), "score")
    joined = rows.withColumn("__key", F.xxhash64("__text")).drop("__text").join(open_scores, "__key", "left")
    learned = F.when(F.col("score") >= 0, "allow").otherwise("block")
    return joined.select(id_column, "host", "path", F.col("__match.rule").alias("rule"), F.coalesce("__match.verdict", learned).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the address of every crawled page."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")), WEB_RULES)
