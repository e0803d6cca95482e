"""Strict payload inspection, for data-quality reports on topic records.

Spark's JSON reader is deliberately lenient (it reads the first object and
ignores trailing text), so telling a broken payload from a mistyped one needs
a strict parser.  This is a small Arrow-batched helper; the grouping and
counting around it stay in Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelflow.schema import EVENT_SCHEMA

_KIND = {}
for _f in EVENT_SCHEMA.fields:
    if isinstance(_f.dataType, T.StringType):
        _KIND[_f.name] = "string"
    elif isinstance(_f.dataType, T.IntegerType):
        _KIND[_f.name] = "integer"
    elif isinstance(_f.dataType, T.DoubleType):
        _KIND[_f.name] = "number"
    else:
        _KIND[_f.name] = "boolean"


def _reject_constant(name):
    raise ValueError(name)


def _fits(kind: str, value) -> bool:
    if kind == "string":
        return isinstance(value, str)
    if kind == "boolean":
        return isinstance(value, bool)
    if isinstance(value, bool):
        return False
    if kind == "integer":
        return isinstance(value, int)
    return isinstance(value, (int, float))


def _valid(key: str) -> str:
    """The key with lone surrogates, which are no text, replaced by U+FFFD."""
    return key.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def inspect_one(text):
    """(class, keys) of one payload; class is missing/unparseable/mistyped/ok."""
    if text is None or text == "":
        return "missing", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "unparseable", None
    if not isinstance(obj, dict):
        return "unparseable", None
    mistyped = any(
        k in _KIND and v is not None and not _fits(_KIND[k], v) for k, v in obj.items()
    )
    return ("mistyped" if mistyped else "ok"), [_valid(k) for k in obj]


PAYLOAD_SHAPE = T.StructType(
    [T.StructField("payload_class", T.StringType()), T.StructField("keys", T.ArrayType(T.StringType()))]
)


@F.pandas_udf(PAYLOAD_SHAPE)
def inspect_payload(texts: pd.Series) -> pd.DataFrame:
    classes, keys = [], []
    for t in texts:
        c, k = inspect_one(None if t is None or (isinstance(t, float)) else t)
        classes.append(c)
        keys.append(k)
    return pd.DataFrame({"payload_class": classes, "keys": keys})

