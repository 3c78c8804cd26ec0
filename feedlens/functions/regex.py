"""Regular-expression rules as column expressions.

Rule tables are small, hand-written control inputs. They are validated on
the JVM (``java.util.regex.Pattern.compile`` through ``try_reflect``, so a
bad pattern gives null rather than an error), collected once, and turned
into literal ``rlike`` predicates: Spark compiles a literal pattern once per
task, and all rules are evaluated in a single projection over the posts.
"""

from __future__ import annotations

from collections import OrderedDict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Case-insensitive with Unicode case folding, '.' matching newlines.
IGNORE_CASE_FLAGS = "(?isu)"
# Predicates per array expression, keeping generated methods small.
CHUNK = 64


@dataclass(frozen=True, order=True)
class Rule:
    category: str
    tag: str
    regex: str


def compiles(pattern: Column) -> Column:
    """True when the JVM accepts ``pattern`` as a regular expression."""
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def valid_rules(rules: DataFrame) -> DataFrame:
    """Rules whose regex compiles, one row per distinct (category, tag, regex)."""
    return (rules.select("category", "tag", "regex")
            .filter(F.col("regex").isNotNull() & compiles(F.col("regex")))
            .distinct())


def collect_rules(rules: DataFrame) -> list[Rule]:
    """The valid rules as a list, in a stable order."""
    rows = valid_rules(rules).collect()
    return sorted(Rule(r["category"], r["tag"], r["regex"]) for r in rows)


def by_regex(rules: list[Rule]) -> "OrderedDict[str, list[Rule]]":
    """Rules grouped by pattern, so a regex serving two categories runs once."""
    grouped: OrderedDict[str, list[Rule]] = OrderedDict()
    for r in rules:
        grouped.setdefault(r.regex, []).append(r)
    return grouped


def rule_matches(rules: list[Rule], fields: list[Column], flags: str = "",
                 only: dict[str, Column] | None = None) -> Column:
    """Array of struct(category, tag, regex) of the rules matching any field.

    ``only`` may give a condition for a regex; where it fails, the regex isn't run.
    """
    pieces = []
    for regex, rs in by_regex(rules).items():
        pattern = flags + regex
        hit = None
        for f in fields:
            m = F.coalesce(f.rlike(pattern), F.lit(False))
            hit = m if hit is None else (hit | m)
        if only and regex in only:
            hit = only[regex] & hit
        for r in rs:
            pieces.append(F.when(hit, F.struct(F.lit(r.category).alias("category"),
                                               F.lit(r.tag).alias("tag"),
                                               F.lit(r.regex).alias("regex"))))
    if not pieces:
        return F.array().cast("array<struct<category:string,tag:string,regex:string>>")
    chunks = [F.array_compact(F.array(*pieces[i:i + CHUNK])) for i in range(0, len(pieces), CHUNK)]
    return chunks[0] if len(chunks) == 1 else F.concat(*chunks)
