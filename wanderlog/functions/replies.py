"""Reading language-model replies as JSON objects, leniently, with built-ins.

A reply is meant to be one JSON object, but arrives wrapped in prose or code
fences, with single quotes, trailing commas or a second object after it. The
object read is the one starting at the reply's first '{': ``from_json`` reads
exactly one value and ignores what follows, accepts single quotes, and
rejects an unclosed object. Trailing commas are removed first, outside
string literals only. Values are parsed as VARIANT, so each key's value keeps
its JSON type and can be written back as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string literal (group 1, kept) or a comma followed only by space and a
# closing bracket (dropped).
TRAILING_COMMA = r"""("(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+')|,(?=\s*[}\]])"""

# Pieces of an object, for replies whose object as a whole cannot be read:
# strings (either quote), single brackets, commas and quotes, and other text.
_STR = r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'"""
TOKEN_PATTERN = rf"""(?s){_STR}|[{{}}\[\],"']|[^{{}}\[\],"']++"""
MEMBER_PATTERN = rf"""(?s)^\s*+({_STR}|[^\s:"']++)\s*+:\s*+(.++)$"""

NO_OBJECT = "no JSON object in reply"
UNREADABLE = "unreadable JSON object"


def _dedupe_last(entries):
    """Keep the last entry of each key, in order.

    The entries are bound as the only element of a list first: an expression named within a
    lambda would be computed again for every element."""
    def last_of_each(bound):
        return F.filter(bound, lambda e, i: ~F.exists(
            F.slice(bound, i + 2, F.greatest(F.size(bound) - i - 1, F.lit(0))),
            lambda later: later["key"] == e["key"]))

    return F.get(F.transform(F.array(entries), last_of_each), F.lit(0))


def _members(text):
    """The texts between the commas of the object that ``text`` starts with,
    nested objects and lists kept whole at any depth; NULL if it is not closed."""
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("member"),
                     F.array().cast("array<string>").alias("members"), F.lit(False).alias("over"))

    def step(state, token):
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        closed = depth == 0
        ends = closed | ((token == ",") & (depth == 1))
        opens = state["depth"] == 0
        return F.when(state["over"], state).otherwise(F.struct(
            depth.alias("depth"),
            F.when(opens | ends, F.lit("")).otherwise(F.concat(state["member"], token)).alias("member"),
            F.when(ends, F.array_append(state["members"], state["member"]))
            .otherwise(state["members"]).alias("members"),
            # A quote that nothing closes ends the reading, with no closed object.
            (closed | token.isin('"', "'")).alias("over")))

    return F.aggregate(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), start, step,
                       lambda state: F.when(state["over"] & (state["depth"] == 0), state["members"]))


def _member_entries(cleaned):
    """Entries read member by member from a closed object: a value that
    cannot be read becomes NULL; a key that cannot be read voids the object."""
    members = F.filter(_members(cleaned), lambda m: m.rlike(r"\S"))
    entries = F.transform(members, lambda m: F.struct(
        F.try_element_at(F.from_json(F.concat(
            F.lit("["), F.regexp_extract(m, MEMBER_PATTERN, 1), F.lit("]")), "array<string>"),
            F.lit(1)).alias("key"),
        F.try_element_at(F.from_json(F.concat(
            F.lit("["), F.regexp_extract(m, MEMBER_PATTERN, 2), F.lit("]")), "array<variant>"),
            F.lit(1)).alias("value")))
    return F.when(F.forall(entries, lambda e: e["key"].isNotNull()), entries)


def parse_object(reply: Column) -> Column:
    """The reply's object as an array of (key, value VARIANT) entries, one per
    distinct key, a repeated key keeping its last value; NULL if unreadable.

    The object is read whole; when that fails but the object is closed, it is
    read member by member, so one unreadable value costs only that value."""
    start = F.instr(reply, "{")
    text = F.when(start > 0, reply.substr(start, F.length(reply)))
    cleaned = F.regexp_replace(text, TRAILING_COMMA, "$1")
    whole = F.map_entries(F.from_json(cleaned, "map<string,variant>"))
    return _dedupe_last(F.coalesce(whole, _member_entries(cleaned)))


def parse_error(reply: Column) -> Column:
    """Why a non-NULL reply yields no object, else NULL."""
    return (F.when(F.instr(reply, "{") == 0, F.lit(NO_OBJECT))
            .when(parse_object(reply).isNull(), F.lit(UNREADABLE)))


def variant_string(v: Column, path: str) -> Column:
    """The string at ``path`` of a VARIANT, NULL when absent or not a string."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(field, "$", "string"))


def variant_strings(v: Column, path: str) -> Column:
    """The string elements of the list at ``path``, in order; NULL when the
    path is absent, JSON null or not a list."""
    items = F.try_variant_get(v, path, "array<variant>")
    strings = F.filter(items, lambda x: F.schema_of_variant(x) == "STRING")
    return F.transform(strings, lambda x: F.variant_get(x, "$", "string"))
