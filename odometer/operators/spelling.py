"""Find names that are probably misspelt forms of much more frequent ones.

Two names are one slip apart if one turns into the other by inserting, deleting or
replacing one character or by swapping two neighbours. Such names have a form in common:
a name itself, or one with a character left out. Names are joined on a hash of these
forms, so only names that are a slip apart meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def forms(names: DataFrame) -> DataFrame:
    """Each name's forms: hash, the place ``at`` and character ``gone`` left out (null for the whole name), and the next character."""
    name, length = F.col("name"), F.length("name")
    left_out = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(
            F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length))).alias("form"),
            i.alias("at"), F.substring(name, i, F.lit(1)).alias("gone"), F.substring(name, i + 1, F.lit(1)).alias("next"),
        ),
    )
    whole = F.array(F.struct(F.xxhash64("name").alias("form"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("gone"), F.lit(None).cast("string").alias("next")))
    every = F.when(length > 0, F.concat(whole, left_out)).otherwise(whole)
    return names.select("name", "n_rows", F.explode(every).alias("f")).select("name", "n_rows", "f.*")


def likely_misspellings(names: DataFrame, times: int = 10) -> DataFrame:
    """Names with a form ``times`` as frequent or more that is one slip away: name, n_rows, likely_name and likely_rows.

    ``names`` has distinct names and their ``n_rows``. Slips that concern a digit do not
    count, as numbers tell names apart. Of several likely names the most frequent is
    taken, then the first in code point order.
    """
    word = lambda c: ~c.rlike(r"\p{Nd}")
    held = forms(names)
    a, b = held.alias("a"), held.where(F.col("n_rows") >= times).alias("b")
    of = lambda side, column: F.col(f"{side}.{column}")

    def swapped(x: str, y: str) -> Column:
        """x has the two characters of y's place the other way round."""
        return (of(y, "at") == of(x, "at") + 1) & (of(x, "gone") == of(y, "gone")) & word(of(x, "gone")) & word(of(x, "next"))

    one_longer = (of("a", "at").isNull() & word(of("b", "gone"))) | (of("b", "at").isNull() & word(of("a", "gone")))
    replaced = (of("a", "at") == of("b", "at")) & word(of("a", "gone")) & word(of("b", "gone"))
    slip = F.coalesce(one_longer, F.lit(False)) | F.coalesce(replaced, F.lit(False)) | F.coalesce(swapped("a", "b"), F.lit(False)) | F.coalesce(swapped("b", "a"), F.lit(False))
    rarer = (of("b", "n_rows") >= times * of("a", "n_rows")) & (of("a", "name") != of("b", "name"))
    pairs = a.join(b, (of("a", "form") == of("b", "form")) & rarer & slip)
    best = F.min(F.struct((-of("b", "n_rows")).alias("rank"), of("b", "name").alias("likely_name"))).alias("best")
    found = pairs.groupBy(of("a", "name"), of("a", "n_rows")).agg(best)
    return found.select("name", "n_rows", "best.likely_name", (-F.col("best.rank")).alias("likely_rows"))
