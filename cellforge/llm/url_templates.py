"""Judge pages by their address: host and path rules first, learned path templates for the rest.

The templates of a host form a tree over path segments.  A segment that few of
its siblings' pages share is variable and becomes the wildcard ``*``.  Frequent
segments stay apart where bad pages are clearly more frequent than among their
siblings.  The others are merged, ``{de,en,fr}``: those with clearly fewer bad
pages into one branch, those that don't differ into another.  A template is
rejected when most of its labelled pages are bad, after smoothing towards the
share expected of any page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellforge.functions.joins import broadcast_bounded
from cellforge.llm.frames import WORD, stored
from cellforge.llm.quality_rules import SYMBOLS

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# What a reader doesn't see of a page.
HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"


def host_of(url: Column) -> Column:
    """From the first ``://`` to the path, ASCII letters in lower case; empty without one."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, PARTS, 1), letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules ``host/path`` that fits the page, or null.

    A rule holds for its host, the hosts under it, and paths that start with its path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def looks_bad(html: Column, least_words: int = 20, most_symbols: float = 0.1) -> Column:
    """1 for a page with hardly any words or with many symbols among them, else 0; null for null."""
    seen = F.replace(F.regexp_replace(html, HIDDEN, " "), F.lit("&amp;"), F.lit("&"))
    # Both counts come from one visible text.
    counts = F.transform(
        F.array(seen),
        lambda text: F.struct(
            F.regexp_count(text, F.lit(WORD)).alias("words"), F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("symbols")
        ),
    )
    bad = F.transform(counts, lambda n: (n.words < least_words) | (n.symbols > most_symbols * n.words))
    return F.get(bad, F.lit(0)).cast("int")


def url_verdicts(
    urls: DataFrame,
    depth: int = 6,
    least_pages: int = 5,
    least_share: float = 0.05,
    deviation: float = 3.0,
    weight: float = 5.0,
    expected: float = 0.1,
    most_bad: float = 0.5,
) -> DataFrame:
    """``host, path, template, bad_share, rejected`` for each distinct host and path.

    ``urls`` has ``host, path, bad``: 1 or 0 for labelled pages, else null.
    Repeated rows count as pages of their own.  Segments beyond ``depth`` count as
    one.  A segment is variable if fewer than ``least_pages`` pages, or less than
    ``least_share`` of those at its place, have it.  Labels count as ``weight``
    more pages with the ``expected`` share, so templates without labelled pages stay.
    """
    segments = F.split(F.regexp_replace("path", "^/|/$", ""), "/", depth)
    paths = stored(
        urls.groupBy("host", "path")
        .agg(F.count("*").alias("n"), F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .withColumn("segments", segments)
        .withColumn("template", F.lit(""))
    )
    sums = [F.sum(c).alias(c) for c in ("n", "labelled", "bad")]
    for level in range(depth):
        segment = F.get("segments", F.lit(level))
        open_ = paths.withColumn("segment", segment)
        children = stored(open_.where("segment is not null").groupBy("host", "template", "segment").agg(*sums))
        if children.isEmpty():
            break
        parents = children.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in ("n", "labelled", "bad")))
        share = F.coalesce(F.try_divide("all_bad", "all_labelled"), F.lit(0.0))
        gap = F.col("bad") - F.col("labelled") * share
        chance = deviation * F.sqrt(F.col("labelled") * share * (1 - share))
        frequent = stored(
            children.join(parents, ["host", "template"])
            .where((F.col("n") >= least_pages) & (F.col("n") >= least_share * F.col("all_n")))
            .select(
                "host",
                "template",
                "segment",
                F.when(gap > chance, 1).when(gap < -chance, -1).otherwise(0).alias("side"),
            )
        )
        # At most 1 / least_share segments of a place are frequent, so the lists are short.
        merged = (
            frequent.where("side < 1")
            .groupBy("host", "template", "side")
            .agg(F.array_sort(F.collect_list("segment")).alias("names"))
            .select(
                "host",
                "template",
                F.explode("names").alias("segment"),
                F.when(F.size("names") == 1, F.get("names", F.lit(0)))
                .otherwise(F.concat(F.lit("{"), F.array_join("names", ","), F.lit("}")))
                .alias("name"),
            )
        )
        apart = frequent.where("side = 1").select("host", "template", "segment", F.col("segment").alias("name"))
        named = broadcast_bounded(stored(apart.union(merged)))
        paths = stored(
            open_.join(named, ["host", "template", "segment"], "left").select(
                *[c for c in paths.columns if c != "template"],
                F.when(F.col("segment").isNull(), F.col("template"))
                .otherwise(F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*"))))
                .alias("template"),
            )
        )

    judged = (
        paths.groupBy("host", "template")
        .agg(*sums)
        .select(
            "host", "template", ((F.col("bad") + weight * expected) / (F.col("labelled") + weight)).alias("bad_share")
        )
    )
    return paths.join(broadcast_bounded(judged), ["host", "template"]).select(
        "host", "path", "template", "bad_share", (F.col("bad_share") > most_bad).alias("rejected")
    )
