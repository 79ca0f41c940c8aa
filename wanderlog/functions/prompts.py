"""Prompt texts for the topic labeller, built as column expressions.

Each prompt asks for one JSON object and embeds its data (visits, pages or
topics) as a JSON array after a heading line, so replies can be parsed and
prompts can be keyed by a hash of their text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISCOVER = (
    "You are organising the browsing history of one website, {domain}.\n"
    "Suggest at most 10 topics that together describe the visits below.\n"
    "Answer with a single JSON object and nothing else. Each key is a topic name; each value "
    "is an object with \"description\" (one sentence), \"example_domains\" (a list of "
    "strings) and \"example_titles\" (a list of strings).\n"
    "VISITS (JSON list of title and url):\n"
)

REFINE = (
    "These topics were found in the browsing history of {domain}, several batches at a time, "
    "so some overlap.\n"
    "Merge them into between 5 and 15 broader topics that cover all of them.\n"
    "Answer with a single JSON object and nothing else. Each key is a topic name; each value "
    "is an object with \"description\", \"example_domains\" and \"example_titles\".\n"
    "TOPICS (JSON list of name and description):\n"
)

ASSIGN = (
    "Label each page of {domain} below with topics from the catalog.\n"
    "Give each page at most 3 topic names from the catalog, \"Other\" when no topic fits, and "
    "an empty list when the page has no meaningful content.\n"
    "Answer with a single JSON object and nothing else: each key is a page url exactly as "
    "given, each value is {{\"classes\": [topic names]}}.\n"
    "CATALOG (JSON list of name and description):\n"
)

PAGES_HEADING = "\nPAGES (JSON list of title and url):\n"


def _head(template: str, domain: Column) -> Column:
    before, after = template.split("{domain}")
    return F.concat(F.lit(before), domain, F.lit(after.replace("{{", "{").replace("}}", "}")))


def discover_prompt(domain: Column, visits_json: Column) -> Column:
    return F.concat(_head(DISCOVER, domain), visits_json)


def refine_prompt(domain: Column, topics_json: Column) -> Column:
    return F.concat(_head(REFINE, domain), topics_json)


def assign_prompt(domain: Column, catalog_json: Column, pages_json: Column) -> Column:
    return F.concat(_head(ASSIGN, domain), F.coalesce(catalog_json, F.lit("[]")),
                    F.lit(PAGES_HEADING), pages_json)
