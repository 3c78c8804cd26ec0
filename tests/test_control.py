"""Reading rule files and search catalogues."""

import os

from feedlens.operators.classify import search_rules
from feedlens.sources.control import read_rules_csv, read_search_catalogue

# A made-up catalogue for the test.
CATALOGUE = """<?xml version="1.0" encoding="UTF-8"?>
<searches>
  <search type="Parteien" name="Ampel">
    <term>Rot-Grün</term>
    <group><term> Anna Muster </term></group>
  </search>
  <search type="person inaktiv" name="Alt"><term>x</term></search>
  <search type="Themen" name="Leer"/>
</searches>
"""


def test_catalogue_reads_nested_terms_and_compiles(spark, tmp_dir):
    path = os.path.join(tmp_dir, "searches.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CATALOGUE)
    cat = read_search_catalogue(spark, path)
    got = sorted((r["type"], r["name"], sorted(r["terms"])) for r in cat.collect())
    assert got == [("Parteien", "Ampel", [" Anna Muster ", "Rot-Grün"]), ("Themen", "Leer", []),
                   ("person inaktiv", "Alt", ["x"])]
    assert [tuple(r) for r in search_rules(cat).collect()] == [("Parteien", "Ampel", r"(anna.*muster|rot\-grün)")]


def test_rules_csv(spark, tmp_dir):
    path = os.path.join(tmp_dir, "rules.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Category,Tag,Regex\nParteien,BU,b(ü|ue)rgerunion\nThemen,Steuern,steuer(n|reform\n")
    rules = [tuple(r) for r in read_rules_csv(spark, path).collect()]
    assert rules == [("Parteien", "BU", "b(ü|ue)rgerunion"), ("Themen", "Steuern", "steuer(n|reform")]
