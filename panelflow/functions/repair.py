"""Repair of event payloads that are wrong in form only: key case, quoted values, spelling."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.functions.codec import STRICT_JSON
from panelflow.schema import DOMAINS, EVENT_SCHEMA

#: A JSON number, true or false, and nothing else.
PLAIN_VALUE = r"\A(-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|true|false)\z"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def listed_spelling(field: str, text: Column) -> Column:
    """The listed value that ``text`` equals but for spaces around it and case, else ``text``.

    A referrer is compared without its query string.
    """
    compared = F.substring_index(text, "?", 1) if field == "referrer" else text
    listed = F.create_map(*[F.lit(v) for value in DOMAINS[field] for v in (value.lower(), value)])
    return F.coalesce(F.try_element_at(listed, ascii_lower(F.trim(compared))), text)


def repaired_event(payload: Column) -> Column:
    """Struct of the 18 event fields of a JSON payload after repair.

    Keys match in any case of A-Z; one in the right case wins, then the last one.
    Numbers and booleans may be quoted.  Null unless the payload is a JSON object.
    """
    entries = F.map_entries(F.from_json(payload, "map<string, string>", STRICT_JSON))

    def value(field: str) -> Column:
        exact = F.filter(entries, lambda e: e["key"] == field)
        alike = F.filter(entries, lambda e: ascii_lower(e["key"]) == field)
        return F.try_element_at(F.when(F.size(exact) > 0, exact).otherwise(alike), F.lit(-1))["value"]

    typed = [f for f in EVENT_SCHEMA if f.dataType != T.StringType()]
    plain = [F.when(value(f.name).rlike(PLAIN_VALUE), F.concat(F.lit(f'"{f.name}":'), value(f.name))) for f in typed]
    read = F.from_json(F.concat(F.lit("{"), F.concat_ws(",", *plain), F.lit("}")), T.StructType(typed), STRICT_JSON)
    return F.struct(*[
        (read[f.name] if f in typed else listed_spelling(f.name, value(f.name)) if f.name in DOMAINS else value(f.name)).alias(f.name)
        for f in EVENT_SCHEMA
    ])
