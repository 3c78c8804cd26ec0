"""Terms of posts: what sets an account apart from others, and what a day from the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.text import normalize_text
from feedlens.session import new_work_dir

# A link runs from its scheme over all printable ASCII characters that follow.
LINK_PATTERN = r"(?i)https?://[\x21-\x7E]*"


def post_terms(text: Column) -> Column:
    """The words of a text without its links, normalised; repeats are kept. Null texts have none."""
    normal = normalize_text(F.regexp_replace(F.coalesce(text, F.lit("")), LINK_PATTERN, " "))
    return F.filter(F.split(normal, " "), lambda term: term != "")


def account_terms(posts: DataFrame, followed: DataFrame) -> DataFrame:
    """(user_id, term, uses, posts, score) for the followed accounts' own words, retweets left out.

    The score is the number of uses times the logarithm of how few of the accounts with any terms use it; a term of all
    scores 0. ``followed`` (user_id) has a bounded number of ids.
    """
    own = posts.where("retweeted_status_id is null").join(F.broadcast(followed.select("user_id").distinct()), "user_id", "left_semi")
    # Sorted, so a term's first place in a post stands out.
    terms = own.select("user_id", F.array_sort(post_terms(F.col("text"))).alias("terms"))
    each = terms.select("user_id", F.explode(F.transform("terms", lambda term, i: F.struct(
        term.alias("term"), ((i == 0) | (F.get("terms", i - 1) != term)).alias("first")))).alias("t"))
    counted = each.groupBy("user_id", "t.term").agg(F.count("*").alias("uses"), F.count_if("t.first").alias("posts"))
    folder = new_work_dir(posts.sparkSession, "account-terms")
    counted.write.parquet(folder)
    counted = posts.sparkSession.read.schema("user_id bigint, term string, uses bigint, posts bigint").parquet(folder)
    accounts = counted.agg(F.count_distinct("user_id")).first()[0]
    # A term has one row for each account at most.
    users = F.count("*").over(Window.partitionBy("term"))
    return counted.select("user_id", "term", "uses", "posts", (F.col("uses") * F.log(F.lit(float(accounts)) / users)).alias("score"))


def trending_terms(posts: DataFrame, lang: str, span: int = 7) -> DataFrame:
    """(day, term, posts, expected, lift): how many posts of a day have a term, against its share in the days before.

    The share is that of the term in all posts of the ``span`` calendar days before; expected is null if these have no posts, and 0 for a new
    term. lift is null in both cases.
    """
    chosen = posts.where(F.col("lang") == lang).select(F.unix_date(F.to_date("created_at")).alias("day"), "text")
    terms = chosen.select("day", F.explode(F.array_distinct(post_terms(F.col("text")))).alias("term"))
    daily = terms.groupBy("day", "term").agg(F.count("*").alias("posts"))
    # A term has one row for each day at most.
    before = Window.partitionBy("term").orderBy("day").rangeBetween(-span, -1)
    daily = daily.withColumn("earlier", F.coalesce(F.sum("posts").over(before), F.lit(0)))
    days = chosen.groupBy("day").agg(F.count("*").alias("all"))
    spans = (days.select(F.explode(F.sequence(F.col("day") + 1, F.col("day") + span)).alias("day"), "all")
             .groupBy("day").agg(F.sum("all").alias("all_earlier")))
    expected = F.col("all") * F.col("earlier") / F.col("all_earlier")
    return (daily.join(days.join(spans, "day", "left"), "day")
            .select(F.date_format(F.date_from_unix_date("day"), "yyyy-MM-dd").alias("day"), "term", "posts", expected.alias("expected"))
            .withColumn("lift", F.when(F.col("expected") > 0, F.col("posts") / F.col("expected"))))
