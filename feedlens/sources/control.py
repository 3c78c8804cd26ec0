"""Control inputs written by hand: rule files and search catalogues.

Rules come as CSV with the headers ``Category, Tag, Regex``. A search
catalogue comes as XML, one ``search`` element per search with ``type`` and
``name`` attributes and ``term`` elements below it, possibly nested inside
other elements. Both become DataFrames for the classifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RULES_CSV_SCHEMA = "Category string, Tag string, Regex string"

# One search element, attributes and body included.
_SEARCH_ELEMENT = r"(?s)<search\b[^>]*?(?:/>|>.*?</search>)"


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """(category, tag, regex) from CSV files with a header row."""
    raw = spark.read.schema(RULES_CSV_SCHEMA).option("header", True).option("encoding", "UTF-8").csv(path)
    return raw.select(F.col("Category").alias("category"), F.col("Tag").alias("tag"),
                      F.col("Regex").alias("regex"))


def read_search_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """(type, name, terms) per ``search`` element of XML catalogue files.

    Each file is cut into its search elements; XPath then reads the two
    attributes and every ``term`` text below the element, at any depth.
    """
    files = spark.read.text(path, wholetext=True)
    elements = files.select(F.explode(F.regexp_extract_all("value", F.lit(_SEARCH_ELEMENT), 0)).alias("xml"))
    return elements.select(
        F.xpath_string("xml", F.lit("/search/@type")).alias("type"),
        F.xpath_string("xml", F.lit("/search/@name")).alias("name"),
        F.xpath("xml", F.lit("//term/text()")).alias("terms"))
